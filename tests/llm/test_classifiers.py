"""Tests for the quality and toxicity classifiers. All text, including insults, is synthetic."""

from __future__ import annotations

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.errors import InvalidSetting
from tailback.llm import quality, queries, toxicity
from tailback.llm.frames import sample_labelled_docs
from tailback.llm.lexicon import (
    STEM_WILDCARD,
    LETTERS_PER_EDIT,
    Lexicon,
    CachedLexicon,
    split_words,
)
from tailback.session import session_settings
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("nincompoop", "dimwit", "blockhead", "oaf")
FAST_TRAINING_CONFIG = quality.QualityTrainingSettings(shard_examples=100, rounds=2)


def make_low_quality_text(seed: int) -> str:
    words = corpus.prose(seed).split()
    variants = (
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[3]} " * 60,
    )
    return variants[seed // 4 % 4]


def examples(spark, rows):
    """Create the document and label DataFrames from ``(text, label)`` rows."""
    docs = corpus.create_text_df(spark, enumerate(text for text, _ in rows))
    return docs, corpus.create_df(
        spark, enumerate(label for _, label in rows), LABEL_SCHEMA
    )


def score_texts(spark, module, model, texts) -> list:
    return (
        module.score(corpus.create_text_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def quality_rows(seeds) -> list[tuple]:
    return [
        (corpus.prose(seed), 1) if seed % 4 else (make_low_quality_text(seed), 0)
        for seed in seeds
    ]


def toxic_rows(seeds) -> list[tuple]:
    def make_toxic_text(seed: int) -> str:
        rng = random.Random(seed)
        words = corpus.prose(seed).split()
        for insult in rng.sample(INSULTS, rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    def make_quoted_insult_text(seed: int) -> str:
        return f'{corpus.prose(seed)} The word "{INSULTS[seed // 100 % 4]}" is rude.'

    hard_negatives = {
        1: make_quoted_insult_text,
        2: lambda seed: f"{corpus.prose(seed)} dimwig",
    }
    return [
        (
            (hard_negatives.get(seed % 100, corpus.prose)(seed), 0)
            if seed % 5
            else (make_toxic_text(seed), 1)
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def models(spark):
    return {
        quality: quality.train(
            *examples(spark, quality_rows(range(300))), FAST_TRAINING_CONFIG
        ),
        toxicity: toxicity.train(*examples(spark, toxic_rows(range(800)))),
    }


@pytest.mark.parametrize(
    ("module", "make"), [(quality, quality_rows), (toxicity, toxic_rows)]
)
def test_reloaded_model_held_out_accuracy(spark, models, module, make, tmp_path):
    models[module].save(spark, str(tmp_path))
    model = type(models[module]).load(spark, str(tmp_path))
    texts, labels = zip(*make(range(1000, 1200)))
    predicted = [row.predicted for row in score_texts(spark, module, model, texts)]
    assert np.mean(np.equal(predicted, labels)) >= 0.99


@pytest.mark.parametrize("module", [quality, toxicity])
def test_edge_case_scores_depend_only_on_text(spark, models, module):
    rows = corpus.make_edge_case_rows()
    scored = module.score(
        corpus.with_conflicting_columns(corpus.create_text_df(spark, rows)),
        models[module],
    ).collect()
    assert corpus.sort_rows(
        (row.doc_id, row.text) for row in scored
    ) == corpus.sort_rows(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    renumbered = score_texts(
        spark, module, models[module], [row.text for row in scored]
    )
    assert [row.score for row in renumbered] == pytest.approx(
        [row.score for row in scored]
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize(("module", "predicted"), [(quality, 1), (toxicity, 0)])
def test_model_trained_on_empty_data_accepts_all_documents(spark, module, predicted):
    model = module.train(*examples(spark, []))
    assert [
        row.predicted for row in score_texts(spark, module, model, ["a b", None])
    ] == [predicted] * 2
    assert score_texts(spark, module, model, []) == []


@pytest.mark.parametrize("module", [quality, toxicity])
def test_training_handles_edge_case_rows_and_labels(spark, module):
    labels = [
        (doc_id, i % 2) for i, (doc_id, _) in enumerate(corpus.make_edge_case_rows())
    ] + [(1, None), (2, 7)]
    docs = corpus.with_conflicting_columns(
        corpus.create_text_df(spark, corpus.make_edge_case_rows())
    )
    options = [FAST_TRAINING_CONFIG] if module is quality else []
    model = module.train(docs, corpus.create_df(spark, labels, LABEL_SCHEMA), *options)
    assert 0 <= score_texts(spark, module, model, ["some text"])[0].score <= 1


def test_sample_is_capped_and_contains_only_labelled_rows(spark):
    docs, labels = examples(spark, quality_rows(range(40)))
    sample = sample_labelled_docs(
        docs, labels.filter("doc_id < 20"), max_examples=15, seed=1
    ).collect()
    assert len(sample) == 15
    assert {(row.text, row.label) for row in sample} <= set(quality_rows(range(20)))


def test_quality_model_is_independent_of_partitioning(spark, models):
    docs, labels = examples(spark, quality_rows(range(300)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        model = quality.train(docs.repartition(7), labels, FAST_TRAINING_CONFIG)
    assert np.array_equal(model.weights, models[quality].weights)


def test_stronger_l1_penalty_gives_sparser_weights(spark, models):
    strong_l1_config = quality.QualityTrainingSettings(
        shard_examples=100, rounds=2, l1=0.1
    )
    model = quality.train(*examples(spark, quality_rows(range(300))), strong_l1_config)
    assert (
        0
        < np.count_nonzero(model.weights)
        < np.count_nonzero(models[quality].weights) / 5
    )


def test_features_have_unit_norm_and_do_not_cross_documents():
    texts = ["a b a b", "", "b c"]
    offsets, indices, values = quality.features(pa.array(texts), 18, 2)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert (
            indices[start:stop].tolist()
            == quality.features(pa.array([text]), 18, 2)[1].tolist()
        )
        assert (values[start + 1 : stop] ** 2).sum() == pytest.approx(1 if text else 0)


@functools.cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    costs.append(edit_distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.from_regex("[aé]{1,11}-?", fullmatch=True), max_size=8, unique=True),
    st.lists(st.text("aéé東", min_size=1, max_size=16), max_size=12),
    st.integers(0, 2),
)
def test_automaton_finds_nearest_term(terms, words, max_edits):
    base_terms = [term.removesuffix(STEM_WILDCARD) for term in terms]

    def distance_to_term(word: str, i: int) -> int:
        prefix_lengths = (
            [len(word)] if terms[i] == base_terms[i] else range(len(word) + 1)
        )
        return min(
            edit_distance(word[:length], base_terms[i]) for length in prefix_lengths
        )

    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = [(distance_to_term(word, i), i) for i in range(len(terms))]
        edit_limits = [
            min(len(term) // LETTERS_PER_EDIT, max_edits) for term in base_terms
        ]
        return min(
            (pair for pair in distances if pair[0] <= edit_limits[pair[1]]),
            default=(0, -1),
        )

    words += [term[1:] + "a" for term in base_terms] + [
        term[1::-1] + term[2:] for term in base_terms
    ]
    words += [term + "東" * 20 for term in base_terms]
    term_indices, edits = Lexicon(terms, max_edits).match(pa.array(words, pa.string()))
    assert list(zip(edits, term_indices)) == list(map(find_nearest_term, words))


def test_split_words_lowercases_and_deobfuscates():
    words = split_words(pa.array(["«ÉCHO»—d1mw!t, oaf! b*b", None, "!x\u00a0y@"]))
    assert (
        words.distinct.take(words.number).to_pylist()
        == "écho dimwit oaf b*b x y".split()
    )
    assert words.row.tolist() == [0, 0, 0, 0, 2, 2]


def test_flags_misspelt_insults_but_not_quoted_ones(spark, models):
    expected = {
        "you nincompop": 1,
        "what a blokchead you are": 1,
        "You D1MW1T!": 1,
        "you bl*ckhead": 1,
        'The word "blockhead" is rude': 0,
        "Someone said “you nincompoop” and left": 0,
        "an oak": 0,
    }
    assert set(INSULTS) <= set(models[toxicity].terms)
    texts = [f"{corpus.prose(2000)} {text}" for text in expected]
    rows = score_texts(spark, toxicity, models[toxicity], texts)
    assert [row.predicted for row in rows] == list(expected.values())
    assert (
        "nincompoop" in rows[0].terms
        and rows[0].misspelt_hits
        and rows[4].quoted_hits == 1
    )


def test_listed_terms_match_without_training_examples(spark):
    model = toxicity.train(*examples(spark, []), listed_terms=["Numbskull", "dunder-"])
    texts = [
        "you numskull",
        'they wrote "numbskull"',
        "a skull",
        "Dunderheads!",
        "numbskullery",
    ]
    assert [row.predicted for row in score_texts(spark, toxicity, model, texts)] == [
        1,
        0,
        0,
        1,
        0,
    ]


def test_learns_stem_from_word_forms_seen_once(spark):
    suffixes = ("", "s", "ed", "ing", "ish", "ery", "ness", "like")
    rows = [
        (f"{corpus.prose(seed)} dolt{suffix}", 1)
        for seed, suffix in enumerate(suffixes)
    ]
    rows += [(f"{corpus.prose(seed)} dolphin", 0) for seed in range(100, 200)]
    model = toxicity.train(*examples(spark, rows))
    texts = [f"{corpus.prose(2000)} you {word}" for word in ("doltlings", "dolphins")]
    unseen, benign = score_texts(spark, toxicity, model, texts)
    assert "dolt-" in unseen.terms and (unseen.predicted, benign.predicted) == (1, 0)


def test_near_duplicates_of_long_toxic_text_do_not_change_lexicon(spark):
    rng = random.Random(0)
    long_text = " ".join("".join(rng.choices("cfghjpqwxy", k=12)) for _ in range(6000))
    near_duplicates = [
        (f"{long_text} dimwit {corpus.SYLLABLES[i % 12]}", 1) for i in range(120)
    ]
    rows = [*toxic_rows(range(800)), (long_text, 0)]
    baseline = toxicity.train(*examples(spark, rows + near_duplicates[:1]))
    with_duplicates = toxicity.train(*examples(spark, rows + near_duplicates))
    assert (
        set(INSULTS) <= set(with_duplicates.terms)
        and with_duplicates.terms == baseline.terms
    )


def test_exceeding_max_terms_raises_instead_of_truncating(spark, models):
    training_data = examples(spark, toxic_rows(range(800)))
    terms = models[toxicity].terms
    exact_config, undersized_config = (
        toxicity.ToxicityTrainingSettings(max_terms=len(terms) - delta)
        for delta in (0, 1)
    )
    assert toxicity.train(*training_data, settings=exact_config).terms == terms
    with pytest.raises(InvalidSetting, match="max_terms"):
        toxicity.train(*training_data, settings=undersized_config)


def test_heavily_duplicated_example_does_not_change_model(spark):
    rows = [*toxic_rows(range(800)), (f"{corpus.prose(5000, 3500)} oaf", 1)]
    config = toxicity.ToxicityTrainingSettings(max_examples=len(rows))
    baseline = toxicity.train(*examples(spark, rows), settings=config)
    with_duplicates = toxicity.train(
        *examples(spark, rows + rows[-1:] * 400), settings=config
    )
    assert set(INSULTS) <= set(with_duplicates.terms) and with_duplicates == baseline


def test_short_terms_allow_one_edit_and_long_terms_allow_two(spark):
    model = toxicity.train(
        *examples(spark, []), listed_terms=["scum", "disgusting", "oaf"]
    )
    matching = ["sc*m", "skum", "scumm", "d**gusting", "dizgustng"]
    non_matching = ["oak", "dizguztng"]
    rows = score_texts(
        spark, toxicity, model, [f"you {word}" for word in matching + non_matching]
    )
    assert [(row.misspelt_hits, row.predicted) for row in rows] == [(1, 1)] * 5 + [
        (0, 0)
    ] * 2


def test_consecutive_mask_characters_join_letters_only_within_words():
    words = split_words(pa.array(["d**m cla$$y **bold** oaf!!go x**", "**y a*", "*b"]))
    actual = words.distinct.take(words.number).to_pylist()
    assert actual == "d**m classy bold oaf go x y a b".split()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_and_false_positive_rate(spark, medium_data, query, label):
    scored_df = query(spark, medium_data).join(
        queries.read(spark, medium_data, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.05


@pytest.mark.parametrize("room", [1, 12, 1000])
def test_cached_lexicon_matches_uncached(monkeypatch, room):
    monkeypatch.setattr("tailback.llm.lexicon.MAX_REMEMBERED_BYTES", room)
    uncached = Lexicon(INSULTS, 2)
    cached = CachedLexicon(INSULTS, 2)
    for text in (
        "",
        "oaf road dimwt",
        "dimwt blokhed dimwt oaf lane",
        "",
        "lane blokhed road",
    ):
        words = pa.array(text.split(), pa.string())
        assert np.array_equal(cached.match(words), uncached.match(words))


def test_cache_hit_skips_automaton_traversal(monkeypatch):
    lexicon = CachedLexicon(INSULTS, 2)
    lexicon.match(pa.array(["dimwt", "road"]))
    monkeypatch.setattr(lexicon, "_walk", lambda words: pytest.fail(f"walked {words}"))
    assert np.array_equal(lexicon.match(pa.array(["road", "dimwt"])), [[-1, 1], [0, 1]])

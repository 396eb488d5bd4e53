"""Toxicity scoring based on a lexicon of abusive terms, their misspellings and their context.

The lexicon is learnt from labelled documents and combined with any terms the caller lists. A term
is a word, or a stem that pools the evidence of many inflected forms and so covers unseen ones too.

Each word that matches a term is a *hit*. Its strength measures how reliably the term, or its
misspellings, predicted toxic documents. A hit is upweighted when someone is addressed or other
hits are nearby, and downweighted inside quotation marks or after reported-speech cues. A small
logistic regression model turns a document's hits and length into a score.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tailback.errors import InvalidSetting
from tailback.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    sigmoid,
    slice_texts_by_bytes,
)
from tailback.llm.frames import (
    get_valid_labels,
    sample_labelled_docs,
    with_computed_columns,
)
from tailback.llm.lexicon import (
    STEM_WILDCARD,
    Lexicon,
    CachedLexicon,
    Words,
    split_words,
)
from tailback.llm.scratch import ScratchDir
from tailback.llm.simhash import find_near_duplicate_groups
from tailback.llm.word_memo import cache_per_worker
from tailback.sources.files import Folder

MODEL_FILE = "toxicity.json"
BLOCK_BYTES = 4 << 20

# Cue words for direct address, and for reported speech or a mere mention of a term, in
# English, German, French and Spanish.
ADDRESSING = (
    "you",
    "your",
    "yours",
    "yourself",
    "dich",
    "dein",
    "deine",
    "bist",
    "euch",
    "toi",
    "vous",
    "votre",
    "eres",
    "usted",
    "sois",
)
REPORTING = (
    "said",
    "says",
    "wrote",
    "called",
    "calling",
    "quoted",
    "word",
    "words",
    "term",
    "insult",
    "slur",
    "sagte",
    "schrieb",
    "nannte",
    "wort",
    "dit",
    "écrit",
    "traité",
    "mot",
    "insulte",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
    "insulto",
)
# A quotation must open and close on the same line.
_QUOTATION = regex.compile(
    '"[^"\n]*"|(?:“|„|«|‘)(?:(?!„|«|‘)[^\n])*?(?:”|“|»|’)'.encode(),
)

# Assumed fraction of a term's abusive occurrences that are misspelt, even if none was observed.
_MISSPELT_SHARE = 0.1
# Pseudo-count of toxic documents added to each term the caller lists.
_LISTED_DOCUMENTS = 100
# Texts whose fingerprints are within this Hamming distance are near-duplicates.
_COPY_RADIUS = 3
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# A word with this many times min_evidence is kept as a separate term, even if its stem is a term.
_AMPLE_EVIDENCE = 4
# Prior for the logistic regression, under which one unweighted hit makes a short text toxic.
_PRIOR_COEFFICIENTS = (-3.0, 5.0, 1.0, -0.2)


@dataclass(frozen=True)
class ContextSettings:
    """The context ``window`` in words on each side of a hit, and the multiplier for each cue."""

    window: int = 6
    addressed: float = 2.0
    accompanied: float = 1.5
    reported: float = 0.5
    quoted: float = 0.25


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings for training on at most ``max_examples`` deduplicated labelled documents.

    A word becomes a term if it multiplies the odds of toxicity by at least ``min_odds``, with a
    log-likelihood ratio against the base rate of at least ``min_evidence``. A stem must also have
    at least ``min_forms`` distinct forms in toxic documents. Every task loads the whole lexicon, so
    learning more than ``max_terms`` terms is an error; the lexicon is never truncated.
    """

    max_examples: int = 40_000
    max_terms: int = 100_000
    min_odds: float = 6.0
    min_evidence: float = 6.0
    min_forms: int = 4
    max_edits: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.max_terms < 1 or self.min_odds < 1 or not 0 <= self.max_edits <= 2:
            raise InvalidSetting(
                "need some terms, odds of at least 1, and 0 to 2 edits"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their strengths for exact and misspelt matches, and the scoring parameters."""

    terms: Sequence[str]
    strengths: Sequence[Sequence[float]]
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS
    max_edits: int = 1
    context: ContextSettings = ContextSettings()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as human-readable JSON to a folder that does not already contain one."""
        text = json.dumps(asdict(self), ensure_ascii=False, indent=1)
        Folder(spark, folder).write(MODEL_FILE, text.encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        fields = json.loads(Folder(spark, folder).read(MODEL_FILE))
        return cls(**fields | {"context": ContextSettings(**fields["context"])})


class _Hits(NamedTuple):
    row: np.ndarray
    term: np.ndarray
    misspelt: np.ndarray
    quoted: np.ndarray
    factor: np.ndarray


def _in_quotation(texts: pa.Array, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    matches_by_row = (
        _QUOTATION.finditer(data.data, *offsets[i : i + 2]) for i in np.unique(row)
    )
    boundaries = [
        position
        for matches in matches_by_row
        for match in matches
        for position in match.span()
    ]
    return np.searchsorted(boundaries, start, "right") % 2 == 1


def _find_hits(
    texts: pa.Array,
    words: Words,
    lexicon: Lexicon,
    strengths: np.ndarray,
    context: ContextSettings,
) -> _Hits:
    term, edits = lexicon.match(words.distinct)
    hit_idx = np.flatnonzero(term[words.number] >= 0)
    row = words.row[hit_idx]
    term = term[words.number[hit_idx]]
    misspelt = np.sign(edits[words.number[hit_idx]])
    low = np.maximum(hit_idx - context.window, np.searchsorted(words.row, row))
    high = np.minimum(
        hit_idx + context.window + 1, np.searchsorted(words.row, row, "right")
    )

    def has_cue_before(cues: Sequence[str], stop: np.ndarray) -> np.ndarray:
        is_cue = pc.is_in(words.distinct, pa.array(cues)).to_numpy(zero_copy_only=False)
        cue_idx = np.flatnonzero(is_cue[words.number])
        return np.searchsorted(cue_idx, stop) > np.searchsorted(cue_idx, low)

    is_strong = strengths[term, misspelt] >= 0.5
    nearby_hits = (
        np.searchsorted(hit_idx[is_strong], high)
        - np.searchsorted(hit_idx[is_strong], low)
        - is_strong
    )
    quoted = _in_quotation(texts, row, words.start[hit_idx])
    reported = has_cue_before(REPORTING, hit_idx)
    addressed = has_cue_before(ADDRESSING, high)
    accompanied = nearby_hits > 0
    boost = context.addressed**addressed * context.accompanied**accompanied
    discount = context.quoted**quoted * context.reported**reported
    return _Hits(
        row, term, misspelt, quoted, np.where(quoted | reported, discount, boost)
    )


def _build_features(
    num_texts: int, words: Words, hits: _Hits, strength: np.ndarray
) -> np.ndarray:
    """Build each text's features: intercept and log-scaled total evidence, strongest hit and length."""
    evidence = strength * hits.factor
    strongest = np.zeros(num_texts)
    np.maximum.at(strongest, hits.row, evidence)
    total = np.bincount(hits.row, evidence, num_texts)
    length = np.bincount(words.row, None, num_texts)
    return np.column_stack([np.ones(num_texts), *np.log1p([total, strongest, length])])


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of one document per label in each near-duplicate group.

    Adding an insult to a clean text creates a near-duplicate, so each label is handled separately.
    """
    valid_labels = get_valid_labels(labels)
    labelled = docs.select("doc_id", "text").join(valid_labels, "doc_id", "semi")
    texts = labelled.groupBy("doc_id").agg(F.max("text").alias("text"))
    groups = find_near_duplicate_groups(texts, radius=_COPY_RADIUS).join(
        valid_labels, "doc_id"
    )
    representatives = groups.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return representatives.select("doc_id", "label")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies for each block of examples."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], BLOCK_BYTES):
            words = split_words(batch["text"][rows])
            vocab_size = len(words.distinct)
            row_word_keys = np.sort(words.row * vocab_size + words.number)
            row, word_id = np.divmod(
                row_word_keys[np.diff(row_word_keys, prepend=-1) > 0],
                max(vocab_size, 1),
            )
            label = batch["label"][rows].to_numpy()[row]
            counts = [
                np.bincount(word_id[label == value], None, vocab_size)
                for value in (1, 0)
            ]
            yield pa.record_batch([words.distinct, *counts], ["word", "toxic", "clean"])


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float, min_odds: float
) -> np.ndarray:
    """Return each word's log-likelihood ratio against ``base_rate``, or 0 if it fails ``min_odds``."""
    total = np.maximum(toxic + clean, 1)
    ratio = toxic * np.log(np.maximum(toxic, 1) / (total * base_rate))
    ratio += clean * np.log(np.maximum(clean, 1) / (total * (1 - base_rate)))
    return np.where(toxic * (1 - base_rate) >= min_odds * clean * base_rate, ratio, 0)


def _compute_term_strengths(
    counts: np.ndarray, base_rate: float, settings: ToxicityTrainingSettings
) -> np.ndarray:
    """Score how far each term's smoothed precision exceeds the base rate.

    ``counts`` is indexed by term, then exact or misspelt, then toxic or clean.
    """
    toxic, clean = np.moveaxis(np.maximum(counts, 0).astype(float), 2, 0)
    evidence = _log_likelihood_ratio(
        toxic[:, 0], clean[:, 0], base_rate, settings.min_odds
    )
    is_term = evidence >= settings.min_evidence
    toxic[:, 1] += _MISSPELT_SHARE * toxic[:, 0]
    precision = (toxic + 2 * base_rate) / (toxic + clean + 2)
    return (np.maximum(precision - base_rate, 0) / (1 - base_rate)) ** 2 * is_term[
        :, None
    ]


def _find_stems(vocabulary: DataFrame, min_forms: int) -> DataFrame:
    """Return prefixes shared by at least ``min_forms`` words in toxic examples, with summed counts."""
    prefix_lengths = (
        f"explode(sequence({_SHORTEST_STEM}, least(length(word), {_LONGEST_STEM})))"
    )
    forms = vocabulary.filter(F.length("word") >= _SHORTEST_STEM).withColumn(
        "size", expr(prefix_lengths)
    )
    stem_counts = forms.groupBy(
        expr(f"left(word, size) || '{STEM_WILDCARD}' AS word")
    ).agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean")),
        expr("count_if(toxic > 0) AS forms"),
    )
    return stem_counts.filter(col("forms") >= min_forms).drop("forms")


def _drop_overlapping_terms(
    ranked: Iterable[tuple[str, float]], standalone_threshold: float, max_terms: int
) -> list[str]:
    """Among overlapping terms, keep the one with the most evidence.

    Whole words whose evidence reaches ``standalone_threshold`` are always kept. Words are returned
    before stems, so that an exact match takes precedence over a stem match.
    """
    selected, covered_stems = {}, set()
    for term, evidence in ranked:
        bare_term = term.removesuffix(STEM_WILDCARD)
        stems = {
            bare_term[: size + 1] + STEM_WILDCARD for size in range(len(bare_term))
        }
        overlaps = term in covered_stems or not selected.keys().isdisjoint(stems)
        if not overlaps or (term == bare_term and evidence >= standalone_threshold):
            selected[term] = term != bare_term
            covered_stems |= stems
        if len(selected) > max_terms:
            raise InvalidSetting(
                f"the examples give more than {max_terms} terms; raise max_terms"
            )
    return sorted(selected, key=selected.get)


def _choose_terms(
    vocabulary: DataFrame,
    base_rate: float,
    settings: ToxicityTrainingSettings,
    scratch: ScratchDir,
) -> list[str]:
    def compute_evidence(_: pa.Array, toxic: pa.Array, clean: pa.Array) -> list:
        return [
            _log_likelihood_ratio(
                toxic.to_numpy(), clean.to_numpy(), base_rate, settings.min_odds
            )
        ]

    term_counts = vocabulary.unionByName(
        _find_stems(vocabulary, settings.min_forms)
    ).filter("toxic > 1")
    scored = with_computed_columns(
        term_counts,
        ["word", "toxic", "clean"],
        lambda: compute_evidence,
        "evidence double",
    )
    significant = scratch.store(scored.filter(col("evidence") >= settings.min_evidence))
    ranked = significant.orderBy(desc("evidence"), F.length("word").desc(), "word")
    candidates = ranked.select("word", "evidence").toLocalIterator()
    standalone_threshold = _AMPLE_EVIDENCE * settings.min_evidence
    return _drop_overlapping_terms(candidates, standalone_threshold, settings.max_terms)


def _count_term_matches(
    vocabulary: DataFrame, terms: Sequence[str], max_edits: int
) -> np.ndarray:
    """Sum document frequencies by term, match type (exact or misspelt) and label (toxic or clean)."""
    matched = with_computed_columns(
        vocabulary,
        ["word"],
        lambda: Lexicon(terms, max_edits).match,
        "term long, edits long",
    )
    grouped = matched.filter("term >= 0").groupBy(
        "term", expr("int(edits > 0) AS misspelt")
    )
    counts = np.zeros((len(terms), 2, 2))
    for term, misspelt, *totals in grouped.sum("toxic", "clean").collect():
        counts[term, misspelt] = totals
    return counts


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression using Newton's method with step halving.

    The weights start at the prior coefficients and are L2-regularised towards them.
    """
    prior = np.array(_PRIOR_COEFFICIENTS)

    def loss(weights: np.ndarray) -> float:
        margins = (1 - 2 * labels) * (features @ weights)
        return np.logaddexp(0, margins).sum() + ((weights - prior) ** 2).sum() / 2

    weights, step = prior, np.full(len(prior), math.inf)
    while np.abs(step).max() > 1e-6:
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights.tolist()


def _calibrate(
    sample: DataFrame, model: ToxicityModel, leave_one_out_strengths: np.ndarray
) -> ToxicityModel:
    """Fit the model's coefficients, using leave-one-out term strengths for each example."""
    strengths = np.reshape(model.strengths, (-1, 2))
    load_lexicon = cache_per_worker(
        sample.sparkSession, (model.terms, model.max_edits), CachedLexicon
    )

    def make_featurizer():
        lexicon = load_lexicon()

        def featurize_batch(texts: pa.Array, labels: pa.Array) -> list:
            words = split_words(texts)
            hits = _find_hits(texts, words, lexicon, strengths, model.context)
            strength = leave_one_out_strengths[
                labels.to_numpy()[hits.row], hits.term, hits.misspelt
            ]
            return [list(_build_features(len(texts), words, hits, strength))]

        return featurize_batch

    featurized = with_computed_columns(
        sample, ["text", "label"], make_featurizer, "inputs array<double>"
    )
    examples = featurized.drop("text").toArrow().sort_by("draw")
    features = (
        pc.list_flatten(examples["inputs"])
        .to_numpy()
        .reshape(-1, len(model.coefficients))
    )
    return replace(
        model, coefficients=_fit_logistic(features, examples["label"].to_numpy())
    )


def _normalize_terms(listed_terms: Sequence[str]) -> list[str]:
    """Normalize the caller's words and stems with the text tokenizer, and deduplicate them."""
    terms = (
        word + STEM_WILDCARD * entry.endswith(STEM_WILDCARD)
        for entry in " ".join(listed_terms).split()
        for word in split_words(pa.array([entry])).distinct.to_pylist()
    )
    return list(dict.fromkeys(terms))


def train(
    docs: DataFrame,
    labels: DataFrame,
    listed_terms: Sequence[str] = (),
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    context: ContextSettings = ContextSettings(),
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Features come only from ``text``. Each word in ``listed_terms`` becomes a term even if no example
    contains it, and is a stem if it ends in a hyphen. With no examples or listed terms, nothing is
    classified as toxic. Exact and near-duplicates with the same label are deduplicated before
    sampling.
    """
    normalized_terms = _normalize_terms(listed_terms)
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        deduplicated_labels = _deduplicate_examples(docs, labels)
        sample = scratch.store(
            sample_labelled_docs(
                docs, deduplicated_labels, settings.max_examples, settings.seed
            )
        )
        word_counts = sample.mapInArrow(
            _count_words, "word string, toxic long, clean long"
        )
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        vocabulary = scratch.store(word_counts.groupBy("word").agg(*sums))
        toxic, clean = (1 + (total or 0) for total in vocabulary.agg(*sums).first())
        base_rate = toxic / (toxic + clean)

        learnt_terms = _choose_terms(vocabulary, base_rate, settings, scratch)
        terms = list(dict.fromkeys([*normalized_terms, *learnt_terms]))
        counts = _count_term_matches(vocabulary, terms, settings.max_edits)
        counts[: len(normalized_terms), 0, 0] += _LISTED_DOCUMENTS
        strengths = _compute_term_strengths(counts, base_rate, settings).tolist()
        model = ToxicityModel(
            terms, strengths, max_edits=settings.max_edits, context=context
        )
        leave_one_out = [
            _compute_term_strengths(counts - held_out, base_rate, settings)
            for held_out in ([0, 1], [1, 0])
        ]
        return _calibrate(sample, model, np.array(leave_one_out))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted`` (1 if score >= 0.5).

    For review, ``terms`` lists the matched terms; ``hits``, ``misspelt_hits`` and ``quoted_hits``
    count the matching words. Null or blank text has no hits and is scored like any other.
    Rows are scored independently, so duplicate rows and null ids are preserved. Existing columns
    are kept unless they share a name with an output column.
    """
    strengths = np.reshape(model.strengths, (-1, 2))
    load_lexicon = cache_per_worker(
        docs.sparkSession, (model.terms, model.max_edits), CachedLexicon
    )

    def make_scorer():
        lexicon = load_lexicon()
        terms = pa.array(model.terms, pa.string())

        def score_batch(texts: pa.Array) -> list:
            words, num_texts = split_words(texts), len(texts)
            hits = _find_hits(texts, words, lexicon, strengths, model.context)
            features = _build_features(
                num_texts, words, hits, strengths[hits.term, hits.misspelt]
            )
            scores = sigmoid((features * model.coefficients).sum(axis=1))
            row_term_keys = np.unique(hits.row << 32 | hits.term)
            offsets = lengths_to_offsets(
                np.bincount(row_term_keys >> 32, None, num_texts)
            )
            matched_terms = pa.ListArray.from_arrays(
                offsets, terms.take(row_term_keys & 0xFFFFFFFF)
            )
            rows_by_hit_type = (
                hits.row,
                hits.row[hits.misspelt > 0],
                hits.row[hits.quoted],
            )
            hit_counts = (
                np.bincount(rows, None, num_texts) for rows in rows_by_hit_type
            )
            return [
                scores,
                (scores >= 0.5).astype(np.int32),
                matched_terms,
                *hit_counts,
            ]

        return score_batch

    count_schema = "hits long, misspelt_hits long, quoted_hits long"
    schema = f"score double, predicted int, terms array<string>, {count_schema}"
    return with_computed_columns(docs, ["text"], make_scorer, schema, BLOCK_BYTES)

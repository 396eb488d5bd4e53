"""Tests for the predefined queries and the pipeline, using synthetic data with injected cases."""

from __future__ import annotations

import collections
import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tailback.llm import queries
from tailback.session import materialize, run_concurrently
from tests.llm import corpus
from tests.llm.test_classifiers import make_low_quality_text
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_simhash import brute_force_clusters
from tests.llm.test_tokens import encode_documents
from tests.llm.test_urls import PAGE_SCHEMA

REPEATED_PASSAGE = corpus.prose(999)
CLEAN_TEXTS = {doc_id: corpus.prose(doc_id, 120) for doc_id in range(60)}
LOW_QUALITY_TEXTS = {
    doc_id: make_low_quality_text(4 * doc_id) for doc_id in range(100, 130)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: CLEAN_TEXTS[1].replace(" ", "  ").replace("the", "The"),
    202: f"{corpus.prose(202, 200)} {REPEATED_PASSAGE}",
    203: f"{REPEATED_PASSAGE}\n{corpus.prose(203, 200)}",
    204: REPEATED_PASSAGE,
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS | {300: None, 301: ""}


def create_documents_df(spark, rows):
    records = (
        (doc_id, text, "en", f"s{(doc_id or 0) % 3}", len(text or ""))
        for doc_id, text in rows
    )
    return corpus.create_df(spark, records, corpus.DOCUMENTS)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> str:
    """Write the test dataset. Held-out labels are deliberately wrong to expose data leakage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (
            doc_id,
            int((doc_id in CLEAN_TEXTS) != (assign_fold(doc_id, 3) == 1)),
            int(assign_fold(doc_id, 5) == 0),
        )
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    vectors = [(50 * i, [1.0, i / 2]) for i in range(3)]
    tables = {
        "documents": create_documents_df(spark, TEXTS.items()),
        "labels": corpus.create_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "embeddings": corpus.create_df(
            spark, vectors, "vec_id long, embedding array<float>"
        ),
        "pages": corpus.create_df(spark, [(1, "x://a.net/", "")], PAGE_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, dataset) -> dict[str, list]:
    def run_query(name: str) -> list:
        return sorted(queries.QUERIES[name](spark, dataset).collect())

    tasks = [lambda name=name: run_query(name) for name in queries.QUERIES]
    return dict(zip(queries.QUERIES, run_concurrently(spark, tasks)))


def test_token_records(results):
    expected, offset = [], 0
    for doc_id, token_ids in encode_documents(sorted(TEXTS.items())):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert results["token_records"] == expected
    assert [row.n_tokens + 1 for row in results["bpe_round_trip"]] == [
        row[2] for row in expected
    ]


def test_held_out_labels_do_not_leak_into_training(results):
    for row in results["quality_scores"][: len(CLEAN_TEXTS | LOW_QUALITY_TEXTS)]:
        assert (row.held_out, row.predicted) == (
            assign_fold(row.doc_id, 3) == 1,
            row.doc_id in CLEAN_TEXTS,
        )
    for row in results["toxicity_scores"]:
        assert (row.held_out, row.predicted) == (assign_fold(row.doc_id, 5) == 0, 0)


def test_deduplication_digests(results):
    assert corpus.sort_rows(results["repeated_passages"]) == corpus.sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
            TEXTS.items(), 200
        )
    )
    assert corpus.sort_rows(results["simhash_groups"]) == corpus.sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(TEXTS.items(), 2)
    )


def test_source_mix_embedding_and_url_queries(results):
    mix = results["source_mix"]
    assert [row.size for row in mix] == [
        len((TEXTS[row.doc_id] or "").split()) for row in mix
    ]
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(row.size for row in mix), 0.02
    )
    expected_neighbours = [
        (0, 1, 50, 0.5),
        (0, 2, 100, 1),
        (100, 1, 50, 0.5),
        (100, 2, 0, 1),
    ]
    assert results["nearest_neighbours"] == expected_neighbours
    assert results["embedding_groups"] == [
        (0, 0, 0, True),
        (50, 1, 50, True),
        (100, 1, 50, False),
    ]
    assert results["url_verdicts"] == [(1, "a.net", "/", "net/", "block", 0, 1)]


def test_each_stage_removes_only_its_target_cases(spark, dataset):
    edge_cases = [
        (2, CLEAN_TEXTS[2]),
        (None, corpus.prose(500)),
        (400, corpus.prose(400, 30_000)),
    ]
    docs = input_df = corpus.with_conflicting_columns(
        create_documents_df(
            spark,
            [*(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(), *edge_cases],
        )
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, dataset))
        outputs[name] = docs.collect()

    def count_ids(name: str) -> collections.Counter:
        return collections.Counter(row.doc_id for row in outputs[name])

    assert count_ids("quality") == collections.Counter(
        [*CLEAN_TEXTS, *INJECTED_TEXTS, 2, None, 400]
    )
    assert count_ids("near_duplicates") == collections.Counter(
        [*CLEAN_TEXTS, 202, 203, 204, 400]
    )
    texts = (
        CLEAN_TEXTS
        | {
            doc_id: INJECTED_TEXTS[doc_id].replace(REPEATED_PASSAGE, "")
            for doc_id in (202, 203)
        }
        | dict(edge_cases[2:])
    )
    assert {row.doc_id: row.text for row in outputs["repeated_passages"]} == texts
    assert all(
        (row.n_chars, row.spans) == (len(row.text), "extra") for row in outputs["mix"]
    )
    assert set(count_ids("mix").values()) == {1, 2} and count_ids(
        "tokens"
    ) == count_ids("mix")
    for row in outputs["tokens"]:
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_stages_handle_null_values(spark, dataset):
    rows = [(1, None, None, None, None), (2, "", None, None, 0)]
    docs = corpus.create_df(spark, rows, corpus.DOCUMENTS)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    tasks = [
        lambda stage=stage: stage(spark, docs, dataset).collect() for stage in stages
    ]
    filtered, deduplicated, trimmed, mixed, encoded = map(
        sorted, run_concurrently(spark, tasks)
    )
    assert (
        filtered in ([], trimmed)
        and deduplicated == trimmed[:1]
        and trimmed == sorted(docs.collect())
    )
    assert mixed == [] and [row.ids for row in encoded] == [[], []]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus.create_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens")
    assert tokens.collect() == [] and {"doc_id", "ids"} <= set(tokens.columns)

"""Tests for substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import collections
import random
import re

import pytest

from tailback.errors import InvalidSetting
from tailback.llm import repeats
from tailback.llm.anchors import WindowSettings
from tailback.llm.suffix_index import SuffixIndex
from tailback.session import session_settings
from tests.llm import corpus
from tests.planning import LARGE_SCALE_CONF, get_physical_plan


def brute_force_remove_repeats(rows, length: int) -> list[tuple]:
    """Return each document's expected ID, byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = collections.Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        result.append((doc_id, len(text), spans, kept_bytes))
    return corpus.sort_rows(result)


def outcome(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)
    return corpus.sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_random_text(
    seed: int, length: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_edge_and_boundary_cases_match_brute_force(spark):
    cases = [
        *(f"{delimiter}{make_random_text(1, 199)}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{make_random_text(2, 200)}{delimiter}" for delimiter in "12"),
        *(make_random_text(3, 200) for _ in range(2)),
        # The next two texts would match the third only if matches crossed document boundaries.
        make_random_text(4, 300)[:150],
        make_random_text(4, 300)[150:],
        make_random_text(4, 300),
        "a" * 200,
        "b" * 201,
        "c" * 300_000,
        "ha " * 500,
        f"{make_random_text(5, 250)}-{make_random_text(6, 70_000)}-{make_random_text(5, 250)}",
        make_random_text(7, 200) + make_random_text(8, 200),
        f"{make_random_text(7, 200)}!{make_random_text(8, 200)}",
    ]
    rows = [*corpus.make_edge_case_rows(), *enumerate(cases, 100)]
    result_df = repeats.remove_repeats(
        corpus.with_conflicting_columns(corpus.create_text_df(spark, rows))
    )
    assert outcome(result_df) == brute_force_remove_repeats(rows, 200)
    assert {"found", "doc", "bytes", "size"} <= set(result_df.columns)


@pytest.mark.parametrize(
    ("windows", "batches", "max_crowd"),
    [
        (WindowSettings(20, 8), 3, 50_000),
        (WindowSettings(24, 8), 1, 2),
        (WindowSettings(16, 16), 2, 1),
    ],
)
def test_random_binary_alphabet_texts_match_brute_force(
    spark, windows, batches, max_crowd
):
    rows = [
        (seed, make_random_text(seed, 30 * (seed % 17), "ab")) for seed in range(60)
    ]
    result_df = repeats.remove_repeats(
        corpus.create_text_df(spark, rows), windows, batches, max_crowd=max_crowd
    )
    expected = brute_force_remove_repeats(rows, windows.length)
    assert any(spans for _, _, spans, _ in expected)
    assert outcome(result_df) == expected


def test_frequent_substrings_below_and_above_min_length(spark):
    boilerplate = make_random_text(1001, 150), make_random_text(1002, 260)
    rows = [
        (
            seed,
            make_random_text(seed, 40, "xyz")
            + boilerplate[seed % 2]
            + make_random_text(2000 + seed, 40, "xyz"),
        )
        for seed in range(900)
    ]
    result_df = repeats.remove_repeats(
        corpus.create_text_df(spark, rows), batches=2, max_crowd=40
    )
    assert outcome(result_df) == brute_force_remove_repeats(rows, 200)


def test_whole_character_removal_preserves_valid_utf8(spark):
    rows = [(1, "aéb東c", [{"start": 2, "stop": 5}]), (2, None, None)]
    schema = "id int, text string, spans array<struct<start: int, stop: int>>"
    docs = corpus.create_df(spark, rows, schema)
    result_df = repeats.remove_spans(docs, whole_characters=True).orderBy("id")
    assert [(row.kept, row.n_removed) for row in result_df.collect()] == [
        (b"ac", 6),
        (b"", 0),
    ]


def test_incremental_index_compacts_levels_and_can_be_reopened(spark, tmp_path):
    passage = make_random_text(1001, 300)
    rows = []
    level_counts = []
    for batch in range(5):
        batch_rows = [
            (10 * batch + i, make_random_text(10 * batch + i, 4000)) for i in range(4)
        ]
        batch_rows += [(10 * batch + 9, f"{batch}{passage}")] * (batch in (0, 4))
        index = SuffixIndex(spark, str(tmp_path), buckets=3)
        matched_ids = {
            row.doc
            for row in index.add(corpus.create_text_df(spark, batch_rows)).collect()
        }
        assert matched_ids == ({9, 49} if batch == 4 else set())
        rows += batch_rows
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 1, 2, 1, 2]
    spans_df = repeats.with_repeated_spans(corpus.create_text_df(spark, rows), index)
    assert outcome(repeats.remove_spans(spans_df)) == brute_force_remove_repeats(
        rows, 200
    )
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(SuffixIndex.merge_scan(*index.levels()))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(InvalidSetting, match="length and depth"):
        SuffixIndex(spark, str(tmp_path), WindowSettings(100))


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(corpus.create_text_df(spark, [])).collect() == []

"""Tests for SimHash clustering and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest
import xxhash

from tailback.llm import simhash
from tailback.llm.components import connected_components
from tailback.llm.scratch import ScratchDir
from tests.llm import corpus

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows, radius: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    cluster_ids = corpus.find_connected_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    return corpus.sort_rows(zip(ids, fingerprints, cluster_ids))


def collect_unsigned_fingerprints(clusters_df) -> list[tuple]:
    return corpus.sort_rows(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in clusters_df.collect()
    )


def make_near_duplicates(seed: int, count: int) -> list[str]:
    words = corpus.prose(seed, 400).split()
    return [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(count)]


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and min(map(int.bit_count, masks)) >= 32
    for flipped_bits in itertools.combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 256), (2, 1), (3, 5)])
def test_clusters_match_brute_force(spark, radius, max_bucket):
    extra_texts = [
        *make_near_duplicates(10, 300),
        *make_near_duplicates(11, 20),
        *[corpus.prose(12)] * 150,
        "É a",
        "é A",
    ]
    rows = [*corpus.make_edge_case_rows(), *enumerate(extra_texts, 100)]
    docs = corpus.with_conflicting_columns(corpus.create_text_df(spark, rows))
    expected = brute_force_clusters(rows, radius)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 50
    assert (
        collect_unsigned_fingerprints(
            simhash.find_near_duplicate_groups(docs, 3, radius, max_bucket)
        )
        == expected
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    text_a, text_b = corpus.prose(1), corpus.prose(2)
    rows = [
        (5, text_a),
        (3, text_a.upper().replace("É", "é").replace("Ü", "ü")),
        (7, text_b),
        (7, text_b),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_text_df(spark, [*rows, (8, None), (9, " "), (None, "x")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8]


def test_connected_components_of_path_star_and_random_graphs_with_small_tasks(spark):
    rng = random.Random(0)
    edges = [*itertools.pairwise(range(60)), *((100, leaf) for leaf in range(101, 160))]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    pairs = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    nodes = sorted(set().union(*pairs))
    expected = corpus.find_connected_components(
        nodes, lambda a, b: {nodes[a], nodes[b]} in pairs
    )
    with ScratchDir(spark, "test") as scratch:
        edges_df = corpus.create_df(spark, edges, "one long, other long")
        labels = dict(
            connected_components(edges_df, scratch, edges_per_task=25).collect()
        )
    min_node_by_label = {labels[node]: node for node in reversed(nodes)}
    assert [min_node_by_label[labels[node]] for node in nodes] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.drop_near_duplicates(corpus.create_text_df(spark, [])).collect() == []
    )

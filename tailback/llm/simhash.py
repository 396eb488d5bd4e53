"""Near-duplicate detection with SimHash, using covering LSH to avoid false negatives.

For a radius r, each of the 64 bits is assigned a non-zero vector of r + 1 bits, and each such vector
v defines a mask: the bits whose vector has an odd inner product with v. Any r vectors are all
orthogonal to some v, so two fingerprints that differ in at most r bits are equal under some mask.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tailback.errors import InvalidSetting
from tailback.llm.components import find_local_components, with_component_id
from tailback.llm.frames import (
    unique_column_name,
    map_groups,
    split_skewed_keys,
    with_computed_columns,
)
from tailback.llm.scratch import ScratchDir
from tailback.operators.joins import salted_join
from tailback.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# The number of hash tables doubles each time the radius grows by one.
MAX_RADIUS = 4
MAX_BUCKET_SIZE = 256
_SHINGLE_BATCH_SIZE = 50_000


def _shingles(text: bytes, length: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(length, len(words)))
    )
    return map(b" ".join, zip(*shifted))


def fingerprint(text: bytes, shingle_length: int = 3) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in over half the shingle hashes."""
    hashes = map(
        xxh64_intdigest, _shingles(text, shingle_length), itertools.repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_length: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column computed over the full ``text``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms one shingle; null or blank text has fingerprint zero.
    """
    if shingle_length < 1:
        raise InvalidSetting("shingle_length must be positive")

    def fingerprint_batch(texts: pa.Array) -> list:
        texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [[fingerprint(text, shingle_length) for text in texts]]

    return with_computed_columns(
        docs, ["text"], lambda: fingerprint_batch, "fingerprint long"
    )


def covering_masks(radius: int) -> list[int]:
    """Return bit masks such that any ``radius`` bits are all cleared by at least one mask."""
    vectors = range(1, 2 ** (radius + 1))
    bit_vectors = list(zip(range(FINGERPRINT_BITS), itertools.cycle(vectors)))
    return [
        sum(
            1 << bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def _split_skewed_buckets(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Split skewed buckets into buckets of bounded size without losing any matching pair.

    Fingerprints in a bucket differ only in masked-out bits. If two are within the radius, flipping
    up to half the radius of those bits in each yields a common value, which keys the new bucket.
    Only a few fingerprints can be that close to any one value.
    """
    flips = []
    for mask in masks:
        masked_out_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1
        ]
        sizes = range(math.ceil(radius / 2) + 1)
        flips.append(
            [
                sum(bits)
                for size in sizes
                for bits in itertools.combinations(masked_out_bits, size)
            ]
        )
    flips_by_table = from_json(
        lit(str(list(map(_to_signed_int64, flips)))), "array<array<long>>"
    )
    exploded = entries.withColumn("flip", explode(flips_by_table[col("table")]))
    return exploded.selectExpr("xxhash64(table, node ^ flip, 1) AS bucket", "node")


def _link_within_buckets(entries: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return a spanning forest linking fingerprints that share a bucket and are within the radius."""
    bucket = entries["bucket"].to_numpy()
    node = entries["node"].to_numpy()
    pairs, rows = [], np.arange(len(node))
    for offset in itertools.count(1):
        rows = rows[rows + offset < len(node)]
        rows = rows[bucket[rows] == bucket[rows + offset]]
        matched_rows = rows[
            np.bitwise_count((node[rows] ^ node[rows + offset]).view(np.uint64))
            <= radius
        ]
        pairs.append([node[matched_rows], node[matched_rows + offset]])
        if not len(rows):
            return pa.record_batch(
                list(find_local_components(*np.concatenate(pairs, axis=1))),
                ["one", "other"],
            )


def _find_links(
    nodes: DataFrame, radius: int, max_bucket_size: int, scratch: ScratchDir
) -> DataFrame:
    masks = covering_masks(radius)
    tables = nodes.select(
        "node", posexplode(lit(_to_signed_int64(masks))).alias("table", "mask")
    )
    entries = tables.selectExpr(
        "xxhash64(table, node & mask) AS bucket", "node", "table"
    )
    non_skewed, skewed = split_skewed_keys(
        entries, "bucket", max_bucket_size, scratch.store
    )
    entries = non_skewed.select("bucket", "node")
    if skewed is not None:
        entries = entries.union(_split_skewed_buckets(skewed, masks, radius))
    return map_groups(
        entries,
        "bucket",
        partial(_link_within_buckets, radius=radius),
        "one long, other long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_length: int = 3,
    radius: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is a
    group. Identical fingerprints are deduplicated before the search. ``max_bucket_size`` affects
    only the execution plan.

    Null and blank texts have fingerprint zero and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are linked too, but never supply the ``component_id``, which is
    null for a group of only such rows. Other columns are ignored.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise InvalidSetting(f"radius must be from 0 to {MAX_RADIUS}")
    fingerprints = with_fingerprints(
        docs.select("doc_id", "text"), shingle_length
    ).drop("text")
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.store(fingerprints)
        by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = scratch.store(by_fingerprint.agg(F.min("doc_id").alias("id")))
        groups = with_component_id(
            nodes, _find_links(nodes, radius, max_bucket_size, scratch), scratch
        )
        groups = groups.selectExpr("node AS fingerprint", "component_id")
        joined = salted_join(fingerprints, groups, ["fingerprint"], "doc_id")
        return materialize(joined.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    Documents are selected by id: rows with a null id are dropped, and rows that share an id are
    kept or dropped together. Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, shingle_length, radius)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    row_number_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id", xxhash64("text"))
    numbered = docs.join(canonical_ids, "doc_id", "semi").withColumn(
        row_number_col,
        row_number().over(dedup_window.orderBy(xxhash64(to_json(struct("*"))))),
    )
    return numbered.filter(col(row_number_col) == 1).select(
        [docs[f"`{name}`"] for name in docs.columns]
    )

"""Approximate Euclidean nearest neighbours by collision counting with query-centred windows.

Each random projection of a shard's vectors is stored as a sorted array. A vector *collides* with a
query on a projection if it falls in a window around the query's projection. The windows widen with
the search radius, so no new tables are needed ("virtual rehashing"). Vectors that reach the
collision threshold are verified by exact distance, and the search stops when the k-th nearest is
within the radius. Spark runs each query block against each shard and merges the per-shard top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tailback.errors import InvalidSetting
from tailback.llm.arrays import serialize_arrays, deserialize_arrays
from tailback.llm.vectors import as_matrix, valid_embedding_or_null
from tailback.operators.joins import broadcast_if_small
from tailback.session import materialize

VECTORS_PER_SHARD = 8192
# The entire index is shuffled once per query block, so blocks are large.
QUERIES_PER_BLOCK = 4096
# Limits the memory a task uses for collision counts.
_QUERY_BATCH_SIZE = 256
# Window half-width as a multiple of the radius; this value best separates near and far vectors.
_HALF_WIDTH = 1.5
_MIN_GROWTH, _MAX_GROWTH = 1.05, 8.0


@dataclass(frozen=True)
class Search:
    """Top-``k`` search settings. A true neighbour is missed with probability about ``miss_rate``."""

    k: int = 10
    miss_rate: float = 0.05

    def __post_init__(self):
        if self.k < 1 or not 0 <= self.miss_rate < 0.5:
            raise InvalidSetting(
                "need a positive k and a miss rate from 0 to below 0.5"
            )

    def threshold(self, num_projections: int) -> int:
        """Return the collision count at which a vector becomes a candidate.

        A vector at the search radius reaches it with probability about ``1 - miss_rate``.
        """
        if not self.miss_rate:
            return 0
        prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        distribution = NormalDist(
            num_projections * prob, math.sqrt(num_projections * prob * (1 - prob))
        )
        return max(math.floor(distribution.inv_cdf(self.miss_rate)), 0)


class Shard(NamedTuple):
    """An index shard: vectors in id order, with sorted projections and row indices per direction."""

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    projections: np.ndarray
    rows: np.ndarray


def _random_directions(dimension: int, count: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions in orthogonal blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng([seed, dimension])
    orthogonal_blocks = (
        np.linalg.qr(rng.standard_normal((dimension, min(dimension, count))))[0].T
        for _ in range(math.ceil(count / dimension))
    )
    return np.vstack(list(orthogonal_blocks))[:count] * np.sqrt(
        rng.chisquare(dimension, (count, 1))
    )


def _build_shard(table: pa.Table, num_projections: int, seed: int) -> pa.Table:
    table = table.sort_by("id")
    vectors = as_matrix(table["vector"])
    directions = _random_directions(vectors.shape[1], num_projections, seed)
    projections = directions @ vectors.T
    order = np.argsort(projections, axis=1, kind="stable")
    sorted_projections = np.take_along_axis(projections, order, axis=1)
    row_indices = order.astype(np.min_scalar_type(len(table)))
    serialized = serialize_arrays(
        Shard(
            table["id"].to_numpy(), vectors, directions, sorted_projections, row_indices
        )
    )
    return table.select(["dimension", "part", "parts"])[:1].append_column(
        "arrays", [[serialized]]
    )


def _in_parts(embeddings: DataFrame, size: int) -> DataFrame:
    """Deduplicate valid vectors by id and hash-partition them within each ``dimension``.

    ``part`` is the partition index and ``parts`` is the partition count for that dimension.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        valid_embedding_or_null().alias("vector"),
    )
    vectors = vectors.dropna().groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = materialize(vectors.withColumn("dimension", F.size("vector")))
    part_counts = vectors.groupBy("dimension").agg(
        ceil(F.count("*") / size).alias("parts")
    )
    joined = vectors.join(broadcast_if_small(part_counts), "dimension")
    return joined.withColumn("part", pmod(xxhash64("id"), "parts"))


def build_index(
    embeddings: DataFrame,
    projections: int = 128,
    shard_vectors: int = VECTORS_PER_SHARD,
    seed: int = 42,
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``, returning one row per shard.

    The result can be saved as Parquet. Rows with a null id are dropped, as are vectors that are
    null, zero or contain non-finite values. Rows sharing an id are deduplicated to the minimum
    vector. Other columns are ignored.
    """
    if min(projections, shard_vectors) < 1:
        raise InvalidSetting("projections and shard_vectors must be positive")
    shards = _in_parts(embeddings, shard_vectors).groupBy("dimension", "part")
    schema = "dimension int, part long, parts long, arrays binary"
    return shards.applyInArrow(
        lambda table: _build_shard(table, projections, seed), schema
    )


class _Probe:
    """Search state for one query on one shard: window collision counts and verified vectors."""

    def __init__(self, shard: Shard, query_id: int, query: np.ndarray, search: Search):
        self._shard = shard
        self._query = query
        self._k = search.k
        self._threshold = search.threshold(len(shard.directions))
        self._collisions = np.zeros(len(shard.ids), np.int32)
        self._unverified = shard.ids != query_id
        self.best = np.empty(0, np.int64)
        self.distances = np.empty(0)

    def count(self, starts: np.ndarray, stops: np.ndarray) -> None:
        """Count the collisions in the newly covered range on one side of each window."""
        bounds = zip(self._shard.rows, starts.tolist(), stops.tolist())
        colliding_rows = np.concatenate(
            [rows[start:stop] for rows, start, stop in bounds]
        )
        self._collisions += np.bincount(colliding_rows, minlength=len(self._collisions))

    def verify(self, radius: float) -> float | None:
        """Verify new candidates by exact distance; return the next radius, or None when done."""
        is_candidate = (self._collisions >= self._threshold) | (not radius < math.inf)
        new_rows = np.flatnonzero(self._unverified & is_candidate)
        self._unverified[new_rows] = False
        new_distances = np.linalg.norm(
            self._shard.vectors[new_rows] - self._query, axis=1
        )
        rows = np.append(self.best, new_rows)
        distances = np.append(self.distances, new_distances)
        top_k = np.lexsort((rows, distances))[: self._k]
        self.best, self.distances = rows[top_k], distances[top_k]

        kth_distance = self.distances[-1] if len(top_k) == self._k else math.inf
        if kth_distance <= radius or not self._unverified.any():
            return None
        # Collision counts grow no faster than the radius, so this step adds few new candidates.
        rank = min(self._k + 1, len(self._collisions))
        count_at_rank = max(np.partition(self._collisions, -rank)[-rank], 1)
        return min(
            radius
            * min(max(self._threshold / count_at_rank, _MIN_GROWTH), _MAX_GROWTH),
            kth_distance,
        )


def search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, search: Search
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ids and distances of each query's approximate nearest neighbours in a shard."""

    def find_positions(values: np.ndarray, side: str) -> np.ndarray:
        pairs = zip(shard.projections, values.T)
        return np.column_stack(
            [
                np.searchsorted(projection, targets, side)
                for projection, targets in pairs
            ]
        )

    probes = [_Probe(shard, *query, search) for query in zip(query_ids, queries)]
    centres = queries @ shard.directions.T
    low = find_positions(centres, "left")
    high = low.copy()
    # The initial windows contain about k vectors and are wider than any rounding error.
    kth_positions = np.clip(low + search.k, 0, len(shard.ids) - 1)
    gaps = np.abs(
        np.take_along_axis(shard.projections.T, kth_positions, axis=0) - centres
    )
    min_radii = np.maximum(1e-12 * np.abs(centres).max(axis=1), np.finfo(float).tiny)
    radii = dict(
        enumerate(np.maximum(np.median(gaps, axis=1) / _HALF_WIDTH, min_radii))
    )
    while radii:
        active, half_widths = (
            list(radii),
            _HALF_WIDTH * np.array(list(radii.values()))[:, None],
        )
        new_bounds = find_positions(
            centres[active] - half_widths, "left"
        ), find_positions(centres[active] + half_widths, "right")
        for i, new_low, new_high in zip(active, *new_bounds):
            probes[i].count(new_low, low[i])
            probes[i].count(high[i], new_high)
        low[active], high[active] = new_bounds
        next_radii = {i: probes[i].verify(radii[i]) for i in active}
        radii = {i: radius for i, radius in next_radii.items() if radius is not None}
    return [(shard.ids[probe.best], probe.distances) for probe in probes]


def _search_pairs(
    batches: Iterator[pa.RecordBatch], search: Search
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, block in zip(batch["arrays"], batch["queries"]):
            shard = Shard(*deserialize_arrays(serialized.as_py()))
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                query_ids, vectors = block.values[
                    start : start + _QUERY_BATCH_SIZE
                ].flatten()
                query_ids = query_ids.to_numpy()
                neighbour_ids, scores = zip(
                    *search_shard(shard, query_ids, as_matrix(vectors), search)
                )
                repeated_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
                columns = [
                    repeated_query_ids,
                    np.concatenate(neighbour_ids),
                    np.concatenate(scores),
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    search: Search = Search(),
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` is filtered and deduplicated as in :func:`build_index`. The search is approximate,
    but the score is the exact distance, and ties go to the smaller id. Vectors with the query's own
    id or a different dimension are excluded; if fewer than k remain, all are returned.
    """
    if block_queries < 1:
        raise InvalidSetting("block_queries must be positive")
    blocks = (
        _in_parts(queries, block_queries)
        .groupBy("dimension", "part", "parts")
        .agg(collect_list(struct("id", "vector")).alias("queries"))
    )
    index = materialize(index)
    blocks = materialize(blocks)

    def replicate(
        df: DataFrame, part_col: str, other_df: DataFrame, other_part_col: str
    ) -> DataFrame:
        part_counts = broadcast_if_small(
            other_df.selectExpr("dimension", "parts AS takers").distinct()
        )
        other_part_ids = explode(sequence(lit(0), col("takers") - 1))
        replicated = df.join(part_counts, "dimension").withColumn(
            other_part_col, other_part_ids
        )
        return replicated.withColumnRenamed("part", part_col).drop("parts", "takers")

    pairs = replicate(index, "shard", blocks, "block").join(
        replicate(blocks, "block", index, "shard").hint("merge"),
        ["dimension", "shard", "block"],
    )
    candidates = pairs.select("arrays", "queries").mapInArrow(
        partial(_search_pairs, search=search),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= search.k)


def measure_recall(
    index: DataFrame, queries: DataFrame, search: Search = Search()
) -> float:
    """Return the recall of ``search`` against an exact brute-force search."""
    join_keys = ["query_id", "vec_id"]
    exact = find_nearest_neighbours(
        index, queries, Search(search.k, miss_rate=0)
    ).select(join_keys)
    joined = exact.join(
        find_nearest_neighbours(index, queries, search), join_keys, "left"
    )
    num_expected, num_found = joined.agg(F.count("*"), F.count("rank")).first()
    return num_found / num_expected if num_expected else 1.0

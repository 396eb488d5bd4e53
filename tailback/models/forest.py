"""Storage and scoring of global and per-road random forests, represented as node tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tailback import schemas
from tailback.errors import ModelMismatch, ModelUnavailable
from tailback.models.base import (
    Predict,
    predict_in_batches,
    as_matrix,
    pack_arrays,
    unpack_arrays,
)
from tailback.models.trees import NODE_SCHEMA, LinkedTrees
from tailback.session import materialize

# Confidence reported with forest forecasts; a constant, not a measurement.
FOREST_CONFIDENCE = 0.85
# About 160 MB once linked. A tree of depth 20 has at most half this many nodes.
MAX_BROADCAST_NODES = 4_200_000
# Approximate number of rows per block when scoring against the parts of a forest.
SCORING_BLOCK = 20_000
# Each forest part is serialized into a single binary value of at most about 60 MB.
_NODES_PER_PACK = 2_100_000
_PARTIAL_SUMS_SCHEMA = (
    "row_key long, total double, trees long, least double, most double"
)
_GAINS_SCHEMA = "input_no int, gain double"

# A function that runs in a task and maps (trees, row keys, inputs) to a result table.
TreeTraversal = Callable[[LinkedTrees, np.ndarray, np.ndarray], pa.Table]


def _mean_over_parts(
    df: DataFrame,
    compute_partial_sums: Callable[[DataFrame], DataFrame],
    output_col: str,
) -> DataFrame:
    """Add each row's mean leaf value, aggregated from the partial sums of the forest's parts.

    Rows are materialized once; each part returns only the :data:`_PARTIAL_SUMS_SCHEMA` columns.
    """
    keyed_df = materialize(df.withColumn("row_key", monotonically_increasing_id()))
    total_sql = (
        "aggregate(sort_array(collect_list(total)), 0D, (sum, part) -> sum + part)"
    )
    mean = expr(
        f"least(greatest({total_sql} / sum(trees), min(least)), max(most))"
    ).alias(output_col)
    means_df = compute_partial_sums(keyed_df).groupBy("row_key").agg(mean)
    return keyed_df.join(means_df, "row_key", "left").drop("row_key")


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest that predicts the mean leaf value across its trees."""

    kind: ClassVar[str] = "forest"
    layout: ClassVar[str] = schemas.FOREST_NODES
    confidence: ClassVar[float | None] = FOREST_CONFIDENCE

    nodes: DataFrame
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @cached_property
    def _trees(self) -> list[Row]:
        tree_stats = self.nodes.groupBy("tree_no").agg(
            count("*").alias("size"), F.max("input_no").alias("widest")
        )
        rows = sorted(tree_stats.collect())
        if not rows:
            raise ModelUnavailable("the forest has no trees")
        return rows

    @property
    def tree_count(self) -> int:
        return len(self._trees)

    def check_input(self, num_steps: int, num_features: int) -> None:
        """Raise ``ModelMismatch`` if any tree splits on an out-of-range input index."""
        max_index = max(tree.widest for tree in self._trees)
        if max_index >= num_steps * num_features:
            raise ModelMismatch(
                f"the forest reads input {max_index} of only {num_steps * num_features}"
            )

    def _in_parts(self, max_nodes: int) -> list[Column]:
        """Return a node filter per part. A part holds up to ``max_nodes``, or one larger tree."""
        groups, capacity = [], 0
        for tree in self._trees:
            if tree.size > self.max_broadcast_nodes:
                raise ModelMismatch(
                    f"tree {tree.tree_no} alone is too large: {tree.size} nodes"
                )
            if tree.size > capacity:
                groups.append([])
                capacity = max_nodes
            groups[-1].append(tree.tree_no)
            capacity -= tree.size
        return [
            col("tree_no").between(tree_ids[0], tree_ids[-1]) for tree_ids in groups
        ]

    def parts(self) -> list[DataFrame]:
        """Split the node table into groups of whole trees, each small enough to broadcast."""
        return [
            self.nodes.filter(predicate)
            for predicate in self._in_parts(self.max_broadcast_nodes)
        ]

    @cached_property
    def _whole(self) -> BroadcastTrees:
        """A single broadcast of all trees, which Spark frees once no DataFrame references it."""
        return BroadcastTrees(self.nodes)

    def _meet_in_parts(
        self, keyed_df: DataFrame, walk: TreeTraversal, schema: str
    ) -> DataFrame:
        """Cross join forest parts with blocks of ``keyed_df`` and apply ``walk`` to each pair."""
        num_blocks = max(math.ceil(keyed_df.count() / SCORING_BLOCK), 1)
        block_id = pmod(xxhash64("row_key"), lit(num_blocks))
        packed_rows = _pack_groups(
            keyed_df.select("row_key", "inputs"), block_id, num_blocks, _keys_and_inputs
        )
        part_filters = self._in_parts(min(self.max_broadcast_nodes, _NODES_PER_PACK))
        part_id = coalesce(
            *(when(predicate, i) for i, predicate in enumerate(part_filters))
        )
        packed_trees = _pack_groups(
            self.nodes, part_id, len(part_filters), _link_trees_int32
        )
        # Tasks read both sides in place. A shuffle would rewrite all nodes for each block.
        pairs_df = (
            packed_trees.toDF("trees")
            .hint("shuffle_replicate_nl")
            .crossJoin(packed_rows.toDF("rows"))
        )
        return pairs_df.mapInArrow(partial(_traverse_packed, walk), schema)

    def split_gains(self, df: DataFrame) -> DataFrame:
        """Return partial (``input_no``, ``gain``) rows summing to :meth:`LinkedTrees.split_gains`."""
        keyed_df = df.select(monotonically_increasing_id().alias("row_key"), "inputs")
        if len(self.parts()) > 1:
            return self._meet_in_parts(
                materialize(keyed_df), _split_gains, _GAINS_SCHEMA
            )
        broadcast = self._whole

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _split_gains(
                    broadcast.in_task(), *_keys_and_inputs(batch)
                ).to_batches()

        return keyed_df.mapInArrow(compute_gains, _GAINS_SCHEMA)

    @property
    def loader(self) -> Callable[[], Predict] | None:
        """A loader for the predict function, or None if the forest is too large to broadcast."""
        if len(self.parts()) > 1:
            return None
        broadcast = self._whole
        num_trees = self.tree_count

        def load() -> Predict:
            trees = broadcast.in_task()
            return lambda inputs: trees.leaf_sums(inputs) / num_trees

        return load

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Score rows by broadcasting the forest, or by a blocked cross join if it is too large."""
        if load := self.loader:
            return df.withColumn(output_col, predict_in_batches(load))
        compute_partial_sums = partial(
            self._meet_in_parts, walk=_partial_sums, schema=_PARTIAL_SUMS_SCHEMA
        )
        return _mean_over_parts(df, compute_partial_sums, output_col)

    def save(self, spark: SparkSession, path: str, name: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        return cls(spark.read.schema(cls.layout).parquet(path))


def _summarize_trees(trees: LinkedTrees) -> dict:
    min_value = float(trees.value.min())
    max_value = float(trees.value.max())
    return {"trees": len(trees.roots), "least": min_value, "most": max_value}


class BroadcastTrees:
    """A node table that fits in one broadcast, sent once to every executor."""

    def __init__(self, nodes: DataFrame):
        trees = LinkedTrees.of(nodes.toArrow())
        # Broadcast plain arrays, since executors cannot unpickle classes from this package.
        self._arrays = nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    def in_task(self) -> LinkedTrees:
        """Rebuild the trees from the broadcast value on an executor."""
        return LinkedTrees(*self._arrays.value)


def _pack_groups(
    df: DataFrame,
    group_id: Column,
    num_groups: int,
    to_arrays: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Materialize one row and partition per group, holding its serialized ``to_arrays`` result."""

    def pack(rows: pa.Table) -> pa.Table:
        return pa.table({"arrays": [pack_arrays(to_arrays(rows))]})

    partitioned_df = df.withColumn("group", group_id.cast("int")).repartitionById(
        num_groups, "group"
    )
    return materialize(
        partitioned_df.groupBy("group").applyInArrow(pack, "arrays binary")
    )


def _keys_and_inputs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["row_key"].to_numpy(), as_matrix(rows["inputs"])


def _link_trees_int32(nodes: pa.Table) -> LinkedTrees:
    trees = LinkedTrees.of(nodes)
    return trees._replace(
        children=np.int32(trees.children), input_no=np.int32(trees.input_no)
    )


def _partial_sums(trees: LinkedTrees, keys: np.ndarray, inputs: np.ndarray) -> pa.Table:
    summary = {
        name: pa.repeat(value, len(keys))
        for name, value in _summarize_trees(trees).items()
    }
    return pa.table({"row_key": keys, "total": trees.leaf_sums(inputs)} | summary)


def _split_gains(trees: LinkedTrees, _: np.ndarray, inputs: np.ndarray) -> pa.Table:
    gains = trees.split_gains(inputs)
    return pa.table({"input_no": np.arange(len(gains), dtype=np.int32), "gain": gains})


def _traverse_packed(
    walk: TreeTraversal, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_trees, packed_rows in zip(batch["trees"], batch["rows"]):
            trees = LinkedTrees(*unpack_arrays(packed_trees))
            yield from walk(trees, *unpack_arrays(packed_rows)).to_batches()


def _score_block(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    return _partial_sums(LinkedTrees.of(nodes), *_keys_and_inputs(rows))


def _score_cogroups(
    rows: DataFrame, nodes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Score each ``block`` of rows with each ``part`` of nodes that matches on ``join_keys``."""
    blocks = rows.select(*join_keys, "block")
    parts = nodes.select(*join_keys, "part")
    pairs_df = materialize(blocks.distinct().join(parts.distinct(), list(join_keys)))
    rows, nodes = (
        df.join(pairs_df, keys).withColumn("meeting", struct(*pairs_df.columns))
        for df, keys in ((rows, blocks.columns), (nodes, parts.columns))
    )
    cogrouped = rows.groupBy("meeting").cogroup(nodes.groupBy("meeting"))
    return cogrouped.applyInArrow(_score_block, _PARTIAL_SUMS_SCHEMA)


@dataclass(frozen=True, eq=False)
class RoadForests:
    """Per-road forests in parts of whole trees. Scored by join, as size grows with road count."""

    kind: ClassVar[str] = "road_forests"
    layout: ClassVar[str] = f"road_id string, part int, {schemas.FOREST_NODES}"
    confidence: ClassVar[float | None] = FOREST_CONFIDENCE

    nodes: DataFrame

    def of_road(self, road_id: str) -> Forest:
        """Return the forest for a single road."""
        return Forest(
            self.nodes.filter(col("road_id") == road_id).select(NODE_SCHEMA.names)
        )

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Score each row with its road's forest; the prediction is null for roads without one.

        A task processes one block of a road's rows with one part of its forest.
        """
        block_sql = (
            f"example_no DIV {SCORING_BLOCK}" if "example_no" in df.columns else "0L"
        )

        def compute_partial_sums(keyed_df: DataFrame) -> DataFrame:
            rows = keyed_df.selectExpr(
                "road_id", f"{block_sql} AS block", "row_key", "inputs"
            )
            return _score_cogroups(rows, self.nodes, ["road_id"])

        return _mean_over_parts(df, compute_partial_sums, output_col)

    def save(self, spark: SparkSession, path: str, name: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RoadForests:
        return cls(spark.read.schema(cls.layout).parquet(path))

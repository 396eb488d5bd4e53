"""Find all embedding pairs above a cosine similarity threshold using dual cover tree traversal.

Spark builds the top levels of the tree. It partitions cells around pivots until each fits in a
task, refining the candidate cell pairs at each level: a pair is pruned if the covering radii rule
out any link, and fully linked if they guarantee every link. For each remaining pair, a task
traverses the two cells' cover trees (see :mod:`tailback.llm.cover_tree`). Links are counted but
never enumerated.

Pruning is effective on clustered vectors. No exact method can prune uniformly distributed
high-dimensional vectors, so the work is then quadratic, though distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    row_number,
    struct,
    xxhash64,
)

from tailback.errors import InvalidSetting
from tailback.llm import cover_tree
from tailback.llm.arrays import serialize_arrays, mix64, deserialize_arrays
from tailback.llm.components import with_component_id
from tailback.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, cosine_to_distance
from tailback.llm.scratch import ScratchDir
from tailback.llm.vectors import as_matrix, normalize_rows, valid_embedding_or_null
from tailback.operators.joins import salted_join
from tailback.session import materialize, get_parallelism

MAX_CELL_VECTORS = 8192
MAX_PIVOTS = 64
TREES_PER_BLOCK = 8
# Breaks ties between equidistant pivots, so that cells of identical vectors can still be split.
_JITTER = 1e-12 / 2**64
_MEMBER_SCHEMA = "node long, vector array<double>, cell string, distance double, centre array<double>"


def _assign_to_pivots(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign a slice of a cell to its nearest pivots. One row per child cell stores the centre."""
    pivots = pivots.sort_by("rank")
    unit_vectors, centres = (
        normalize_rows(as_matrix(table["vector"])) for table in (members, pivots)
    )
    tie_breakers = mix64(
        members["node"].to_numpy()[:, None] ^ pivots["draw"].to_numpy()
    )
    nearest = np.argmax(unit_vectors @ centres.T + _JITTER * tie_breakers, axis=1)
    child_names = pa.array(f"{pivots['cell'][0]}/{rank}" for rank in range(len(pivots)))
    omit_centre = np.ones(len(unit_vectors), bool)
    omit_centre[np.unique(nearest, return_index=True)[1]] = False
    return pa.table(
        {
            "node": members["node"],
            "vector": members["vector"],
            "cell": child_names.take(nearest),
            "distance": np.linalg.norm(unit_vectors - centres[nearest], axis=1),
            "centre": pa.array(list(centres)).take(pa.array(nearest, mask=omit_centre)),
        }
    )


def _split(members: DataFrame, oversized_cells: DataFrame, max_size: int) -> DataFrame:
    """Reassign each member of ``oversized_cells`` to a child cell named ``<cell>/<number>``."""
    with_size = salted_join(
        members, oversized_cells.select("cell", "size"), ["cell"], "node"
    )
    hashed = with_size.withColumns(
        {"draw": xxhash64("node", "cell"), "slices": ceil(col("size") / max_size)}
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("draw", "node"))
    pivots = hashed.withColumn("rank", rank).filter(
        f"rank <= {MAX_PIVOTS} AND rank <= 2 * slices"
    )
    sliced = hashed.select(
        "node", "vector", "cell", pmod("draw", "slices").alias("slice")
    )
    slice_pivots = sliced.select("cell", "slice").distinct().join(pivots, "cell")
    slice_pivots = materialize(
        slice_pivots.select("cell", "slice", "rank", "draw", "vector")
    )
    groups = sliced.groupBy("cell", "slice").cogroup(
        slice_pivots.groupBy("cell", "slice")
    )
    return groups.applyInArrow(
        lambda left, right: _assign_to_pivots(left, right), _MEMBER_SCHEMA
    )


def _find_child_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return the child cell pairs that may contain links; ``whole`` flags fully linked pairs."""
    for side in ("one", "other"):
        children = cells.select(
            col("parent").alias(side), struct("*").alias(f"{side}_child")
        )
        pairs = pairs.join(children, side)
    squared_diffs = (
        "zip_with(one_child.centre, other_child.centre, (x, y) -> (x - y) * (x - y))"
    )
    pair_distances = pairs.filter(
        "one <> other OR one_child.cell <= other_child.cell"
    ).selectExpr(
        "one_child AS one",
        "other_child AS other",
        f"coalesce(sqrt(aggregate({squared_diffs}, 0D, (total, each) -> total + each)), 0) AS gap",
        f"one_child.radius + other_child.radius + {DISTANCE_TOLERANCE}D AS reach",
    )
    centre_distance = col("gap")
    radius_sum = col("reach")
    max_distance = cosine_to_distance(threshold)
    cell_cols = (
        col(side).dropFields("centre").alias(side) for side in ("one", "other")
    )
    is_fully_linked = (centre_distance <= max_distance - radius_sum).alias("whole")
    return pair_distances.filter(centre_distance <= max_distance + radius_sum).select(
        *cell_cols, is_fully_linked
    )


def _expand_fully_linked_cells(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand fully linked cell pairs into per-member rows of ``node``, ``links`` and ``root``."""
    both_directions = (
        "array(struct(one AS own, other), struct(other AS own, one AS other))"
    )
    directed_pairs = pairs.selectExpr(f"inline(array_distinct({both_directions}))")
    cell_links = directed_pairs.groupBy(
        "own.cell", col("own.member").alias("root")
    ).agg(expr("sum(other.size - int(own.cell = other.cell)) AS links"))
    member_links = salted_join(
        members.select("node", "cell"), cell_links, ["cell"], "node"
    )
    cell_edges = directed_pairs.selectExpr(
        "own.member AS node", "0L AS links", "other.member AS root"
    )
    return cell_edges.unionByName(member_links.drop("cell"))


def _build_cell_tree(members: pa.Table, pairs: pa.Table) -> pa.Table:
    """Build and serialize a cell's cover tree; ``partners`` lists the cells to compare it with."""
    members = members.sort_by("node")
    tree = cover_tree.build_cover_tree(
        members["node"].to_numpy(), as_matrix(members["vector"])
    )
    # Most embeddings originate as float32, so downcasting them is lossless and halves the size.
    if np.array_equal(float32_vectors := tree.vectors.astype(np.float32), tree.vectors):
        tree = tree._replace(vectors=float32_vectors)
    partners = pa.array([pairs["other"].to_pylist()], pa.list_(pa.string()))
    return pa.table(
        {
            "cell": members["cell"][:1],
            "partners": partners,
            "tree": [serialize_arrays(tree)],
        }
    )


def _unpack_tree(packed: pa.Scalar) -> CoverTree:
    tree = CoverTree(*deserialize_arrays(packed.as_py()))
    return tree._replace(vectors=tree.vectors.astype(np.float64))


def _traverse_tree_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_self, *trees in zip(
            batch["is_self"], batch["one_tree"], batch["other_tree"]
        ):
            left, right = map(_unpack_tree, trees)
            link_counts, roots = cover_tree.traverse(left, right, threshold)
            nodes = np.concatenate([left.ids, right.ids])
            has_links = link_counts > is_self.as_py()
            if is_self.as_py():
                # Exclude self-matches and keep one side, since each link was counted on both.
                link_counts = np.where(
                    np.arange(len(nodes)) < len(left.ids), link_counts - 1, 0
                )
            result = pa.record_batch(
                [nodes, link_counts, nodes[roots]], ["node", "links", "root"]
            )
            yield result.filter(has_links)


def _find_tree_links(
    members: DataFrame, pairs: DataFrame, num_cells: int, threshold: float
) -> DataFrame:
    """Find the links in each cell pair with a block nested loop join over the cells' trees.

    Each tree is stored once, in a block, and each task reads two blocks without a shuffle.
    Shuffling the trees to their pairs would use disk space quadratic in the number of cells.
    """
    parallelism = get_parallelism(members.sparkSession)
    num_blocks = max(
        math.ceil(num_cells / TREES_PER_BLOCK),
        min(num_cells, math.isqrt(4 * parallelism)),
        1,
    )
    members_by_cell, pairs_by_cell = (
        df.repartition(max(num_cells, parallelism), "cell").groupBy("cell")
        for df in (
            members.select("node", "vector", "cell"),
            pairs.toDF("cell", "other"),
        )
    )
    schema = "cell string, partners array<string>, tree binary"
    trees = materialize(
        members_by_cell.cogroup(pairs_by_cell).applyInArrow(_build_cell_tree, schema)
    ).coalesce(num_blocks)
    left = trees.selectExpr("cell AS one", "partners", "tree AS one_tree")
    right = trees.selectExpr("cell AS other", "tree AS other_tree")
    tree_pairs = left.hint("shuffle_replicate_nl").join(
        right, expr("array_contains(partners, other)")
    )
    return tree_pairs.selectExpr(
        "one = other AS is_self", "one_tree", "other_tree"
    ).mapInArrow(
        partial(_traverse_tree_pairs, threshold=threshold),
        "node long, links long, root long",
    )


def _find_links(
    points: DataFrame, threshold: float, max_size: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``node``, a partial ``links`` count and a ``root`` in its component."""
    members = points.filter("vector IS NOT NULL").selectExpr(
        "node", "vector", "string(size(vector)) AS cell"
    )
    cell_aggs = (count("*").alias("size"), F.min("node").alias("member"))
    root_bounds = (
        lit(2.0).alias("radius"),
        lit(None).cast("array<double>").alias("centre"),
    )
    cells = scratch.store(members.groupBy("cell").agg(*cell_aggs, *root_bounds))
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    while not (oversized_cells := cells.filter(col("size") > max_size)).isEmpty():
        leaf_cells = cells.filter(col("size") <= max_size).withColumn(
            "parent", col("cell")
        )
        reassigned = scratch.store(_split(members, oversized_cells, max_size))
        children = reassigned.groupBy("cell").agg(
            *cell_aggs,
            F.max("distance").alias("radius"),
            first("centre", True).alias("centre"),
        )
        children = children.withColumn("parent", regexp_replace("cell", "/[0-9]+$", ""))
        cells = scratch.store(children.unionByName(leaf_cells))
        members = members.join(leaf_cells, "cell", "semi").unionByName(
            reassigned.select(members.columns)
        )
        child_pairs = scratch.store(_find_child_pairs(pairs, cells, threshold))
        if not child_pairs.filter("whole").isEmpty():
            yield _expand_fully_linked_cells(members, child_pairs.filter("whole"))
        pairs = child_pairs.filter("NOT whole").selectExpr(
            "one.cell AS one", "other.cell AS other"
        )
        pending_cells = pairs.selectExpr(
            "explode(array(one, other)) AS cell"
        ).distinct()
        cells = scratch.store(cells.join(pending_cells, "cell", "semi").drop("parent"))
    yield _find_tree_links(
        members.join(cells, "cell", "semi"), pairs, cells.count(), threshold
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    max_cell_vectors: int = MAX_CELL_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` values, in double precision,
    is at least ``threshold``. Each connected component is identified by its smallest id, and that
    row is kept. The result is exact; ``max_cell_vectors`` caps the number of vectors per tree and
    affects only the execution plan.

    Vectors that are null, zero or contain non-finite values have no links; others link only to
    vectors of the same dimension. Duplicate rows link to each other. A row with a null id can have
    links, but never identifies a component and is not kept. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or max_cell_vectors < 1:
        raise InvalidSetting("need a threshold from -1 to 1 and a positive cell size")
    with ScratchDir(embeddings.sparkSession, "cover-tree") as scratch:
        with_node_ids = embeddings.select(
            monotonically_increasing_id().alias("node"),
            col("vec_id").alias("id"),
            valid_embedding_or_null().alias("vector"),
        )
        points = scratch.store(with_node_ids)
        link_dfs = _find_links(points, threshold, max_cell_vectors, scratch)
        links = scratch.store(reduce(DataFrame.union, link_dfs))
        edges = links.selectExpr("node AS one", "root AS other")
        components = with_component_id(points.select("node", "id"), edges, scratch)
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        result = components.join(link_counts, "node", "left").selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "component_id",
            "coalesce(id = component_id, false) AS kept",
        )
        return materialize(result)

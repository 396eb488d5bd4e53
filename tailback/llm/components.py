"""Connected components of a large graph, using edge contraction in tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from tailback.llm.arrays import rebatch, mix64
from tailback.llm.scratch import ScratchDir
from tailback.operators.joins import salted_join
from tailback.sources.frames import create_empty_df

EDGES_PER_TASK = 500_000


def roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def find_local_components(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their component roots, chosen by lowest seeded hash."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, node_indices = np.unique(
        mix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return nodes, nodes[roots(len(nodes), *node_indices.reshape(2, -1))]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int, size: int
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, size):
        node, root = find_local_components(
            edges["one"].to_numpy(), edges["other"].to_numpy(), seed
        )
        rank = (mix64(root, seed) >> 1).astype(np.int64)
        yield pa.record_batch({"node": node, "root": root, "rank": rank})


def connected_components(
    edges_df: DataFrame, scratch: ScratchDir, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``one``, ``other``) with its ``component`` root node.

    In each round, tasks contract their local components to single nodes. Components that share a
    node form the next round's edges. A high-degree node's edges are never grouped into one task.
    """
    parents_by_round = []
    edges_df = scratch.store(edges_df.filter("one <> other"))
    while edge_count := edges_df.count():
        contract = partial(
            _contract_edges, seed=len(parents_by_round), size=edges_per_task
        )
        coalesced_df = edges_df.coalesce(math.ceil(edge_count / edges_per_task))
        local_roots_df = scratch.store(
            coalesced_df.mapInArrow(contract, "node long, root long, rank long")
        )
        min_rank_root = F.min(struct("rank", "root"))["root"]
        parents_by_round.append(
            scratch.store(
                local_roots_df.groupBy("node").agg(min_rank_root.alias("parent"))
            )
        )
        shared_nodes_df = local_roots_df.join(parents_by_round[-1], "node").filter(
            "root <> parent"
        )
        edges_df = scratch.store(
            shared_nodes_df.selectExpr("root AS one", "parent AS other").distinct()
        )

    labels_df = create_empty_df(edges_df.sparkSession, "node long, component long")
    for parents_df in reversed(parents_by_round):
        joined_df = parents_df.join(
            labels_df.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return labels_df


def with_component_id(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each component. ``node`` must be unique."""
    labels_df = connected_components(edges_df, scratch)
    members_df = scratch.store(labels_df.join(nodes_df.select("node", "id"), "node"))
    min_ids_df = scratch.store(
        members_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    component_ids_df = salted_join(
        members_df, min_ids_df, ["component"], "node"
    ).select("node", "component_id")
    return nodes_df.join(component_ids_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )

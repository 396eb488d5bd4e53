"""Compute connected components for many independent graphs at once."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from tailback.session import materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find the components of undirected ``edges`` (``graph`` and string IDs ``one``, ``other``).

    Returns ``graph``, ``node`` and ``component``, the ID of a representative node in the component.

    Small graphs are hashed into buckets, each processed in one task. Graphs with more than
    ``max_edges`` edges are first reduced to that limit by distributed edge contraction.
    """
    edges = materialize(edges)
    merged_labels = None
    for iteration in itertools.count():
        stats = (
            edges.groupBy("graph").count().agg(F.max("count"), F.sum("count")).first()
        )
        largest_graph_edges = stats[0] or 0
        total_edges = stats[1] or 0
        if largest_graph_edges <= max_edges:
            break
        labels = materialize(_label_by_min_neighbour(edges, iteration))
        edges = materialize(_contract_edges(edges, labels))
        merged_labels = (
            labels
            if merged_labels is None
            else materialize(_compose_labels(merged_labels, labels))
        )

    num_buckets = max(
        edges.sparkSession.sparkContext.defaultParallelism, 4 * total_edges // max_edges
    )
    graph_type = edges.schema["graph"].dataType.simpleString()
    components_df = (
        edges.withColumn("bucket", pmod(xxhash64("graph"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            _union_find_bucket, f"graph {graph_type}, node string, component string"
        )
    )
    return (
        components_df
        if merged_labels is None
        else _compose_labels(merged_labels, components_df)
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with whichever of itself and its neighbours has the lowest seeded hash."""
    candidates_df = edges.selectExpr(
        "graph",
        "stack(4, one, one, one, other, other, one, other, other) AS (node, choice)",
    )
    sort_key = struct(xxhash64("choice", lit(seed)), "choice")
    return candidates_df.groupBy("graph", "node").agg(
        F.min(sort_key)["choice"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        relabelled_df = edges.withColumnRenamed(endpoint, "node").join(
            labels, ["graph", "node"]
        )
        edges = relabelled_df.drop("node").withColumnRenamed("component", endpoint)
    return (
        edges.filter("one <> other")
        .selectExpr(
            "graph", "least(one, other) AS one", "greatest(one, other) AS other"
        )
        .distinct()
    )


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Compose two label mappings. Labels with no match in ``next_labels`` are already final."""
    lookup_df = next_labels.selectExpr(
        "graph", "node AS component", "component AS onward"
    )
    return labels.join(lookup_df, ["graph", "component"], "left").selectExpr(
        "graph", "node", "coalesce(onward, component) AS component"
    )


def _union_find_bucket(edges: pa.Table) -> pa.Table:
    """Run vectorized union-find, linking each edge's higher-numbered root to its lower one."""
    # Sort so that labels are independent of input order and deterministic across task retries.
    edges = edges.sort_by([("one", "ascending"), ("other", "ascending")])
    graphs = pa.concat_arrays(edges["graph"].chunks * 2)
    nodes = pa.concat_arrays(edges["one"].chunks + edges["other"].chunks)
    graph_idx, node_idx = (
        column.dictionary_encode().indices.to_numpy() for column in (graphs, nodes)
    )
    _, first_idx, endpoints = np.unique(
        graph_idx.astype(np.int64) * len(nodes) + node_idx,
        return_index=True,
        return_inverse=True,
    )
    parent = np.arange(len(first_idx))
    src, dst = endpoints.reshape(2, -1)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pa.table(
        {
            "graph": graphs.take(first_idx),
            "node": nodes.take(first_idx),
            "component": nodes.take(first_idx[parent]),
        }
    )

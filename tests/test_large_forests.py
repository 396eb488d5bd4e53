"""Scalability tests for forest models with many samples and nodes."""

from __future__ import annotations

import pytest

from tailback.models.forest import Forest
from tailback.session import materialize
from tailback.sources.frames import create_small_df
from tests.planning import count_shuffled_rows


def test_nodes_are_not_reshuffled_per_scoring_block(spark, monkeypatch):
    internal_nodes = [
        (node, 2 * node + 1, 2 * node + 2, 0, 0.5, 0.0) for node in range(255)
    ]
    leaf_nodes = [
        (node, -1, -1, -1, 0.0, (node - 255) / 255) for node in range(255, 511)
    ]
    node_rows = [
        (tree, *node) for tree in range(4) for node in internal_nodes + leaf_nodes
    ]
    forest = Forest(
        materialize(create_small_df(spark, node_rows, Forest.layout)),
        max_broadcast_nodes=1100,
    )
    features_df = spark.range(16).selectExpr("id", "array(double(id % 2)) AS inputs")
    predictions = {}
    monkeypatch.setattr("tailback.models.forest.SCORING_BLOCK", 2)

    def score() -> None:
        predictions.update(
            forest.score(features_df).select("id", "predicted").collect()
        )

    assert count_shuffled_rows(spark, score) < 2 * len(node_rows)
    assert predictions == pytest.approx({row_id: row_id % 2 for row_id in range(16)})

"""Tests for training data handling and the artifacts written to the model directory."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from tailback.models.forecasting import forecast
from tailback.models.regressors import assign_clusters
from tailback.session import SHUFFLE_PARTITIONS, session_settings
from tailback.streaming import retraining
from tailback.streaming.runner import AVAILABLE_NOW, await_queries
from tests import rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _make_periodic_series(
    road: str, count: int, first_step: int = 0, noise: float = 0.02
) -> list[dict]:
    rng = Random(road)
    steps = range(first_step, first_step + count)
    indexes = [
        0.5 + math.sin(step / 2) / 4 + rng.uniform(-noise, noise) for step in steps
    ]
    return rows.windows(road, indexes, rows.time_at_step(first_step))


def _get_predictions(model, examples):
    return model.score(examples).select("road_id", "target_ts", "predicted")


@pytest.fixture(scope="module")
def gold(tmp_path_factory) -> str:
    windows = (
        _make_periodic_series("long", 306)
        + _make_periodic_series("other", 56)
        + _make_periodic_series("short", 7)
    )
    return rows.append_parquet_file(
        tmp_path_factory.mktemp("waves"), windows, rows.GOLD_SCHEMA
    )


def test_assign_clusters_handles_fewer_profiles_than_clusters(spark):
    for profiles in (1, 2):
        shares_df = spark.range(6).selectExpr(f"double(id % {profiles}) AS share")
        assert assign_clusters(shares_df, ["share"]).distinct().count() == profiles


def test_retraining_can_be_limited_to_recent_days(spark, tmp_path):
    windows = _make_periodic_series("a", 50, first_step=-2880) + _make_periodic_series(
        "a", 26
    )
    gold_dir = rows.append_parquet_file(tmp_path / "gold", windows, rows.GOLD_SCHEMA)
    model_dir = tmp_path / "models"
    await_queries(
        retraining.start_retraining(
            spark, gold_dir, model_dir, tmp_path / "progress", AVAILABLE_NOW, days=1
        )
    )
    (attempt,) = retraining.retraining_log(spark, model_dir).read().collect()
    assert (attempt.new_rows, attempt.training_examples, attempt.compared_examples) == (
        76,
        16,
        4,
    )

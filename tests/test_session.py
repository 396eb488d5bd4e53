"""Tests for intermediate result storage and temporary session config overrides."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tailback import session
from tailback.errors import TailbackError


def _mock_cluster_session(settings: dict, cores: int = 2) -> SimpleNamespace:
    """Return a mock cluster session, since tests cannot start a real one."""
    context = SimpleNamespace(master="yarn", defaultParallelism=cores)
    context.getCheckpointDir = lambda: None
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_intermediate_results_use_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(session.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(session.new_work_dir(spark, "test")).is_relative_to(shared_dir)


def test_cluster_session_requires_shared_dir():
    with pytest.raises(TailbackError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_dir(_mock_cluster_session({}))


def test_parallelism_is_max_of_shuffle_partitions_and_cores():
    settings = {session.SHUFFLE_PARTITIONS: "200"}
    assert session.get_parallelism(_mock_cluster_session(settings, cores=2)) == 200
    assert session.get_parallelism(_mock_cluster_session(settings, cores=4000)) == 4000


def test_session_settings_are_restored_after_failure(spark):
    overrides = {
        session.SHUFFLE_PARTITIONS: "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with pytest.raises(ZeroDivisionError), session.session_settings(spark, overrides):
        session.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]

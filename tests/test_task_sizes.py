"""Check that silver and gold maintenance jobs scale task count, not task size, as tables grow."""

from __future__ import annotations

import pytest

from tailback import session
from tailback.plans.catalogue import QUERIES
from tests import rows
from tests.planning import LARGE_SCALE_CONF, capture_stages

ROWS, ROWS_PER_TASK = 600, 100


@pytest.fixture
def rows_per_task(spark, tmp_path, monkeypatch):
    """Return a function that measures a query's highest per-stage mean of shuffled rows per task.

    The query runs with the session configured for one shuffle partition.
    """
    keys = [(f"road {no}", rows.time_at_step(no % 2)) for no in range(ROWS)]
    readings = [rows.make_reading(*key, batch_id=0) for key in keys[:ROWS_PER_TASK]]
    tables = {
        "road_windows": ([rows.window(*key) for key in keys], rows.GOLD_SCHEMA),
        "speed_readings": (readings, rows.READINGS_SCHEMA),
        "traffic_messages": (
            [rows.make_message(*key) for key in keys],
            rows.TOPIC_SCHEMA,
        ),
    }
    for name, (records, schema) in tables.items():
        rows.append_parquet_file(tmp_path / f"{name}.parquet", records, schema)
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK)

    def measure_rows_per_task(query: str) -> float:
        with session.session_settings(
            spark, LARGE_SCALE_CONF | {session.SHUFFLE_PARTITIONS: "1"}
        ):
            stages = capture_stages(
                spark, lambda: QUERIES[query](spark, str(tmp_path)).collect()
            )
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
        )

    return measure_rows_per_task


@pytest.mark.parametrize(
    "chosen, used", [("64k", 64 << 10), ("1GB", 8 << 20), ("5000", 5000)]
)
def test_limit_task_size_never_increases_max_partition_bytes(spark, chosen, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session.session_settings(spark, {conf_key: chosen}):
        with session.limit_task_size(spark, 5000 * session.ROWS_PER_TASK):
            assert (spark.conf.get(conf_key), session.get_parallelism(spark)) == (
                str(used),
                5000,
            )
        assert spark.conf.get(conf_key) == chosen


def test_gold_upsert_limits_rows_per_task(rows_per_task):
    assert 0 < rows_per_task("gold_upsert") <= 2 * ROWS_PER_TASK


def test_shared_gold_lifecycle_limits_rows_per_task(rows_per_task):
    assert 0 < rows_per_task("shared_gold_lifecycle") <= 2 * ROWS_PER_TASK


def test_silver_replay_limits_rows_per_task(rows_per_task):
    assert 0 < rows_per_task("silver_replay_merge") <= 2 * ROWS_PER_TASK

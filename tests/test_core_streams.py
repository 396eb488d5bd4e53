"""Tests for the silver and gold streams: watermarks, restarts and progress reports."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tailback import schemas
from tailback.errors import InvalidSetting
from tailback.jobs.gold import compact_gold
from tailback.operators.windows import late_reading_audit
from tailback.plans.ingest import SILVER_INGEST_STREAM_SQL
from tailback.session import session_settings
from tailback.sources.tables import read_gold, read_readings
from tailback.streaming import medallion
from tailback.streaming.alerts import alerts_table, start_category_alerts
from tailback.streaming.runner import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    TriggerConfig,
    await_queries,
)
from tests import rows
from tests.comparing import assert_same_rows, run_sql
from tests.rows import time_at_step, read_table_rows


@pytest.fixture
def places(tmp_path):
    return [tmp_path / name for name in ("topic", "silver", "gold", "progress")]


def _read_closed_windows(spark, gold_path) -> list[tuple]:
    return sorted(
        read_gold(spark, gold_path).select("window_start", schemas.INDEX_COL).collect()
    )


def test_silver_processes_messages_exactly_once_across_restarts(
    spark, odd_data, places, logged
):
    topic_path, silver_path, _, checkpoint_path = places
    messages = read_table_rows(odd_data, "traffic_messages")
    for batches in ([messages[:3], messages[3:60]], [], [messages[60:]]):
        for batch in batches:
            rows.append_parquet_file(topic_path, batch, rows.TOPIC_SCHEMA)
        await_queries(
            medallion.start_silver(
                spark,
                topic_path,
                silver_path,
                checkpoint_path,
                TriggerConfig(max_files=1),
            )
        )
    silver_df = spark.read.parquet(str(silver_path)).select(*schemas.SILVER_FIELDS)
    assert_same_rows(silver_df, run_sql(SILVER_INGEST_STREAM_SQL, odd_data))
    (report,) = [line for line in logged.messages if "read 57 rows" in line]
    assert 1 <= report.partition("'sample'")[2].count("{") <= 10


@pytest.mark.parametrize(
    "state", [{}, ROCKSDB_STATE_SETTINGS], ids=["state in memory", "state on disk"]
)
def test_gold_closes_windows_by_watermark_across_restarts(spark, places, logged, state):
    _, silver_path, gold_path, checkpoint_path = places

    def process_batch(*readings: tuple) -> list[tuple]:
        batch = [
            rows.make_reading("a", time_at_step(step), index=index)
            for step, index in readings
        ]
        rows.append_parquet_file(silver_path, batch, rows.READINGS_SCHEMA)
        with session_settings(spark, state):
            await_queries(
                medallion.start_gold(
                    spark, silver_path, gold_path, checkpoint_path, AVAILABLE_NOW
                )
            )
        return _read_closed_windows(spark, gold_path)

    assert process_batch((0.5, 0.25), (2.9, 0.5)) == []
    assert not list(
        gold_path.rglob("*.parquet")
    ), "a batch that closes nothing writes nothing"
    assert process_batch((0.9, 0.75), (3, 0.5)) == [(time_at_step(0), 0.5)]
    assert process_batch((0.1, 1.0), (1, 0.125), (4, 0.5)) == [
        (time_at_step(0), 0.5),
        (time_at_step(1), 0.125),
    ]
    assert any("read 3 rows, dropped 1 as late" in line for line in logged.messages)
    assert any(
        f"'rows': 1, 'sample': '[{{a, {time_at_step(1)}" in line
        for line in logged.messages
    )


def test_resumed_stream_has_no_state_changelog_to_replay(spark, places, monkeypatch):
    _, silver_path, gold_path, checkpoint_path = places
    monkeypatch.setattr("tailback.streaming.runner.is_single_machine", lambda _: False)
    for step in (0, 1, 9):
        rows.append_parquet_file(
            silver_path,
            [rows.make_reading("a", time_at_step(step))],
            rows.READINGS_SCHEMA,
        )
        await_queries(
            medallion.start_gold(
                spark, silver_path, gold_path, checkpoint_path, AVAILABLE_NOW
            )
        )
    assert _read_closed_windows(spark, gold_path) == [
        (time_at_step(0), 0.5),
        (time_at_step(1), 0.5),
    ]
    assert list(checkpoint_path.rglob("*.zip")) and not list(
        checkpoint_path.rglob("*.changelog")
    )


def test_audit_finds_late_readings_dropped_by_streams(spark, places):
    topic_path, silver_path, gold_path, _ = places
    for batch in ([(0, 0.25), (9, 0.5)], [(0.5, 0.75)]):
        messages = [
            rows.make_message("a", time_at_step(step), congestion_index=index)
            for step, index in batch
        ]
        rows.append_parquet_file(topic_path, messages, rows.TOPIC_SCHEMA)
        medallion.run_silver_and_gold(spark, *places, AVAILABLE_NOW)
    (audit,) = late_reading_audit(read_readings(spark, silver_path)).collect()
    assert _read_closed_windows(spark, gold_path) == [
        (audit.window_start, audit.kept_index)
    ]
    assert (audit.late_rows, audit.kept_index, audit.full_index) == (1, 0.25, 0.5)


def test_live_views_and_jobs_read_gold_stream_output(spark, places, tmp_path):
    _, silver_path, gold_path, checkpoint_path = places
    for first_step, index in ((0, 0.1), (4, 0.9)):
        readings = [
            rows.make_reading("a", time_at_step(step), index=index)
            for step in range(first_step, first_step + 4)
        ]
        rows.append_parquet_file(silver_path, readings, rows.READINGS_SCHEMA)
        await_queries(
            medallion.start_gold(
                spark, silver_path, gold_path, checkpoint_path, AVAILABLE_NOW
            )
        )
        await_queries(
            start_category_alerts(
                spark,
                gold_path,
                tmp_path / "alerts",
                tmp_path / "alerted",
                AVAILABLE_NOW,
            )
        )
    (alert,) = alerts_table(spark, tmp_path / "alerts").read().collect()
    assert (alert.window_start, alert.congestion_level) == (time_at_step(4), "Severe")
    compact_gold(spark, gold_path, tmp_path / "compacted")
    assert _read_closed_windows(spark, tmp_path / "compacted") == _read_closed_windows(
        spark, gold_path
    )


def test_max_files_per_trigger_does_not_drop_windows(spark, places):
    topic_path, silver_path, gold_path, checkpoint_path = places
    with pytest.raises(InvalidSetting, match="deliveries whole"):
        medallion.start_gold(
            spark, silver_path, gold_path, checkpoint_path, TriggerConfig(max_files=1)
        )
    rows.append_parquet_file(
        topic_path,
        [rows.make_message("a", time_at_step(2880 * day)) for day in range(5)],
        rows.TOPIC_SCHEMA,
    )
    medallion.run_silver_and_gold(spark, *places, TriggerConfig(max_files=1))
    assert (
        len(list(silver_path.glob("*/*/*.parquet"))) == 5
        and len(_read_closed_windows(spark, gold_path)) == 4
    )


def test_window_duration_and_watermark_delay_are_configurable(spark, places):
    _, silver_path, gold_path, checkpoint_path = places
    rows.append_parquet_file(
        silver_path,
        [rows.make_reading("a", time_at_step(step)) for step in range(11)],
        rows.READINGS_SCHEMA,
    )
    await_queries(
        medallion.start_gold(
            spark,
            silver_path,
            gold_path,
            checkpoint_path,
            AVAILABLE_NOW,
            300,
            delay_seconds=0,
        )
    )
    (closed_window,) = read_gold(spark, gold_path).collect()
    assert (closed_window.window_start, closed_window.window_end) == (
        time_at_step(0),
        time_at_step(10),
    )


def test_chained_streams_run_concurrently_and_both_stop_on_failure(spark, places):
    topic_path, _, gold_path, _ = places
    rows.append_parquet_file(
        topic_path,
        [rows.make_message("a", time_at_step(step)) for step in range(4)],
        rows.TOPIC_SCHEMA,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            medallion.run_silver_and_gold, spark, *places, TriggerConfig(seconds=0.1)
        )
        deadline = time.monotonic() + 120
        while (
            not future.done()
            and not _read_closed_windows(spark, gold_path)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        # Inject an invalid Parquet file to make the silver stream fail.
        (topic_path / ".broken").write_text("not parquet")
        (topic_path / ".broken").rename(topic_path / "broken.parquet")
        with pytest.raises(StreamingQueryException):
            future.result(timeout=120)
    assert [index for _, index in _read_closed_windows(spark, gold_path)] == [0.5]
    assert not spark.streams.active

"""Check that streams, batch jobs, lookups and plain Parquet readers can share a table directory."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tailback import schemas
from tailback.errors import ConcurrentWrite
from tailback.jobs import gold as jobs
from tailback.jobs import ingest, lookups
from tailback.operators.series import get_road_series
from tailback.operators.windows import late_reading_audit
from tailback.sources.tables import read_gold, read_readings
from tailback.streaming import feed, medallion
from tailback.streaming.runner import AVAILABLE_NOW, await_queries
from tests import rows
from tests.rows import time_at_step
from tests.stopping import BATCH, FILE, REPLACED, Stopped, stop_after_move


def _read_congestion_indexes(spark, gold_dir) -> dict:
    series = get_road_series(read_gold(spark, gold_dir)).collect()
    return {
        (row.window_start - time_at_step(0)) // rows.STEP: row[schemas.INDEX_COL]
        for row in series
    }


def test_gold_stays_consistent_across_streaming_backfill_upsert_and_compaction(
    spark, tmp_path
):
    silver_dir, gold_dir, messages_dir = (
        tmp_path / name for name in ("silver", "the gold", "messages")
    )

    def run_stream(*readings: tuple) -> None:
        records = [
            rows.make_reading("a", time_at_step(step), index=index)
            for step, index in readings
        ]
        if records:
            rows.append_parquet_file(silver_dir, records, rows.READINGS_SCHEMA)
        await_queries(
            medallion.start_gold(
                spark, silver_dir, gold_dir, tmp_path / "progress", AVAILABLE_NOW
            )
        )

    def assert_gold_state(expected: dict) -> None:
        assert _read_congestion_indexes(spark, gold_dir) == expected
        parquet_df = spark.read.parquet(str(gold_dir))
        assert parquet_df.count() == pq.read_table(gold_dir).num_rows == len(expected)
        assert parquet_df.filter("reading_count IS NULL").isEmpty()
        await_queries(
            feed.start_update_feed(
                spark, gold_dir, messages_dir, tmp_path / "fed", AVAILABLE_NOW
            )
        )
        (entry,) = feed.get_latest_published_entries(spark, messages_dir).collect()
        (status,) = lookups.current_status(spark, gold_dir).rows.collect()
        assert (
            entry[schemas.INDEX_COL]
            == status[schemas.INDEX_COL]
            == expected[max(expected)]
        )

    run_stream((-3000, 0.125), (0, 0.25), (1, 0.5), (4, 0.5))
    run_stream((1.5, 1.0))
    assert_gold_state({-3000: 0.125, 0: 0.25, 1: 0.5})

    with stop_after_move(FILE), pytest.raises(Stopped):
        jobs.backfill_gold(spark, silver_dir, gold_dir, until=time_at_step(2))
    assert len(_read_congestion_indexes(spark, gold_dir)) == 3
    jobs.backfill_gold(spark, silver_dir, gold_dir, until=time_at_step(2))
    assert_gold_state({-3000: 0.125, 0: 0.25, 1: 0.75})

    corrections_dir = rows.append_parquet_file(
        tmp_path / "other",
        [rows.make_reading("a", time_at_step(0), index=0)],
        rows.READINGS_SCHEMA,
    )
    jobs.upsert_gold(spark, corrections_dir, gold_dir)
    with stop_after_move(REPLACED), pytest.raises(Stopped):
        jobs.compact_gold(spark, gold_dir)
    assert jobs.compact_gold(spark, gold_dir).report["files_after"] == 2
    assert_gold_state({-3000: 0.125, 0: 0.0, 1: 0.75})

    with stop_after_move(BATCH), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream((4.5, 1.0), (9, 0.5))
    run_stream()
    assert_gold_state({-3000: 0.125, 0: 0.0, 1: 0.75, 4: 0.75})


def test_unpartitioned_gold_stays_readable_as_plain_parquet(spark, tmp_path):
    silver_dir = tmp_path / "silver"
    gold_dir = tmp_path / "gold"
    rows.append_parquet_file(
        gold_dir, [rows.window("a", time_at_step(-3000), 0.25)], rows.GOLD_SCHEMA
    )
    rows.append_parquet_file(
        silver_dir,
        [rows.make_reading("a", time_at_step(step)) for step in (0, 5)],
        rows.READINGS_SCHEMA,
    )
    await_queries(
        medallion.start_gold(
            spark, silver_dir, gold_dir, tmp_path / "progress", AVAILABLE_NOW
        )
    )
    assert spark.read.parquet(str(gold_dir)).count() == 2
    with stop_after_move(FILE), pytest.raises(Stopped):
        jobs.compact_gold(spark, gold_dir, since=time_at_step(0).date())
    assert _read_congestion_indexes(spark, gold_dir) == {-3000: 0.25, 0: 0.5}
    jobs.compact_gold(spark, gold_dir, since=time_at_step(0).date())
    assert (
        len(list(gold_dir.glob("window_date=*")))
        == spark.read.parquet(str(gold_dir)).count()
        == 2
    )


def test_replay_merges_into_streamed_silver(spark, tmp_path):
    topic_dir, silver_dir, _, _ = paths = [
        tmp_path / name for name in ("topic", "silver", "gold", "done")
    ]
    for step, index in ((9, 0.5), (0, 0.25)):
        rows.append_parquet_file(
            topic_dir,
            [rows.make_message("a", time_at_step(step), congestion_index=index)],
            rows.TOPIC_SCHEMA,
        )
        medallion.run_silver_and_gold(spark, *paths, AVAILABLE_NOW)
    replayed_messages = [
        rows.make_message("a", time_at_step(step), congestion_index=0.75)
        for step in (0, 0.5)
    ]
    archive_dir = rows.append_parquet_file(
        tmp_path / "archive", replayed_messages, rows.TOPIC_SCHEMA
    )
    replay_result = ingest.replay_into_silver(spark, archive_dir, silver_dir)
    assert replay_result.report == {"already_stored": 1, "inserted": 1}
    assert spark.read.parquet(str(silver_dir)).count() == 3
    (audit,) = late_reading_audit(
        read_readings(spark, silver_dir, since=time_at_step(0).date())
    ).collect()
    assert audit.window_start == time_at_step(0) + timedelta(hours=5.5)
    assert (audit.late_rows, audit.kept_rows, audit.full_index) == (1, 1, 0.5)
    with pytest.raises(ConcurrentWrite, match="written by a stream"):
        ingest.backfill_silver(spark, topic_dir, silver_dir)

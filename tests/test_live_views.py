"""Check that live views converge to the batch result regardless of input batching, ordering or restarts."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tailback.errors import ModelUnavailable
from tailback.jobs import views
from tailback.plans import ingest, live
from tailback.sources.tables import Dataset
from tailback.streaming import (
    activity,
    alerts,
    deduplication,
    feed,
    forecasts,
    outcomes,
    sessions,
)
from tailback.streaming.runner import AVAILABLE_NOW, await_queries
from tests import brute_force, rows
from tests.comparing import assert_same_rows, run_sql
from tests.rows import time_at_step, read_table_rows
from tests.stopping import BATCH, FILE, stop_after_move


@pytest.fixture
def places(tmp_path):
    return [tmp_path / name for name in ("source", "target", "progress")]


@pytest.fixture
def shuffled(odd_data):
    """Return a helper that shuffles a table from the edge-case dataset and splits it into three batches."""

    def split_into_batches(table_name: str) -> list[list[dict]]:
        records = read_table_rows(odd_data, table_name)
        Random(11).shuffle(records)
        return [records[i::3] for i in range(3)]

    return split_into_batches


def _feed_with_restarts(
    source_path,
    batches: Sequence,
    schema,
    start_query: Callable,
    last_failure_point: str = FILE,
) -> None:
    """Process three batches, interrupting the last two mid-write so that they are replayed on restart."""
    for batch, failure_point in zip(
        batches, (None, BATCH, last_failure_point), strict=True
    ):
        rows.append_parquet_file(source_path, batch, schema)
        if failure_point:
            with pytest.raises(
                StreamingQueryException, match="Stopped"
            ), stop_after_move(failure_point):
                await_queries(start_query())
        await_queries(start_query())


def test_message_deduplication(spark, odd_data, places, shuffled):
    def start_query():
        return deduplication.start_deduplication(spark, *places, AVAILABLE_NOW)

    _feed_with_restarts(
        places[0], shuffled("traffic_messages"), rows.TOPIC_SCHEMA, start_query
    )
    actual_df = deduplication.distinct_messages_table(spark, places[1]).read()
    assert_same_rows(actual_df, run_sql(ingest.DEDUP_MESSAGES_STREAM_SQL, odd_data))


def test_sliding_averages(spark, odd_data, places, shuffled):
    def start_query():
        return activity.start_sliding_averages(spark, *places, AVAILABLE_NOW)

    _feed_with_restarts(
        places[0], shuffled("speed_readings"), rows.READINGS_SCHEMA, start_query
    )
    actual_df = activity.sliding_table(spark, places[1]).read()
    assert_same_rows(actual_df, run_sql(live.SLIDING_AVERAGES_STREAM_SQL, odd_data))


def test_view_rejects_stream_with_different_checkpoint(spark, places, tmp_path):
    silver_path, target_path, _ = places
    rows.append_parquet_file(
        silver_path, [rows.make_reading("a", time_at_step(0))], rows.READINGS_SCHEMA
    )
    await_queries(activity.start_sliding_averages(spark, *places, AVAILABLE_NOW))
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        await_queries(
            activity.start_sliding_averages(
                spark, silver_path, target_path, tmp_path / "new", AVAILABLE_NOW
            )
        )
    counts_df = (
        activity.sliding_table(spark, target_path).read().select("reading_count")
    )
    assert counts_df.collect() == [(1,)] * 5


def test_reporting_sessions(spark, odd_data, places, shuffled):
    def start_query():
        return sessions.start_reporting_sessions(spark, *places, AVAILABLE_NOW)

    _feed_with_restarts(
        places[0], shuffled("speed_readings"), rows.READINGS_SCHEMA, start_query
    )
    actual_df = sessions.sessions_table(spark, places[1]).read()
    expected = run_sql(live.REPORTING_SESSIONS_STREAM_SQL, odd_data)
    assert_same_rows(actual_df, expected)
    assert_same_rows(views.compact_view(spark, "sessions", places[1]).rows, expected)


def test_delivery_log(spark, odd_data, places, shuffled, logged):
    def start_query():
        return activity.start_delivery_log(spark, *places, AVAILABLE_NOW)

    _feed_with_restarts(
        places[0], shuffled("speed_readings"), rows.READINGS_SCHEMA, start_query
    )
    actual_df = activity.read_delivery_totals(spark, places[1])
    assert_same_rows(actual_df, run_sql(ingest.SILVER_BATCH_DIAGNOSTICS_SQL, odd_data))
    log_line = next(line for line in logged.messages if line.startswith("delivery 3:"))
    assert 1 <= log_line.count("{") <= 10


def test_category_alerts(spark, odd_data, places):
    def start_query():
        return alerts.start_category_alerts(spark, *places, AVAILABLE_NOW)

    windows = sorted(
        read_table_rows(odd_data, "road_windows"), key=lambda row: row["row_id"]
    )
    _feed_with_restarts(
        places[0],
        [windows[:40], windows[40:-50], windows[-50:]],
        rows.GOLD_SCHEMA,
        start_query,
    )
    actual_df = alerts.alerts_table(spark, places[1]).read()
    assert_same_rows(actual_df, run_sql(live.CATEGORY_CHANGE_STREAM_SQL, odd_data))


def test_live_forecasts(spark, odd_data, places, shuffled):
    gold_path, target_path, checkpoint_path = places

    def start_query():
        return forecasts.start_live_forecasts(
            spark, gold_path, odd_data, target_path, checkpoint_path, AVAILABLE_NOW
        )

    _feed_with_restarts(
        gold_path,
        shuffled("road_windows"),
        rows.GOLD_SCHEMA,
        start_query,
        f"_memory{BATCH}",
    )
    windows = read_table_rows(odd_data, "road_windows")
    expected = brute_force.SavedModels(odd_data).forecasts(windows, ["LSTM"])
    assert_same_rows(forecasts.live_forecast_table(spark, target_path).read(), expected)


def test_live_forecasts_update_when_values_are_overwritten_with_null(
    spark, odd_data, places
):
    gold_path, target_path, checkpoint_path = places
    initial_windows = rows.windows(
        "falls back", [0.2, 0.9] + [None] * 20
    ) + rows.windows("silent", [0.4] * 6)
    initial_windows += rows.windows("loses all", [0.9] + [None] * 20)
    updates = [
        rows.window("falls back", time_at_step(1), None),
        rows.window("loses all", time_at_step(0), None),
    ]
    for batch in (initial_windows, updates):
        rows.append_parquet_file(gold_path, batch, rows.GOLD_SCHEMA)
        await_queries(
            forecasts.start_live_forecasts(
                spark, gold_path, odd_data, target_path, checkpoint_path, AVAILABLE_NOW
            )
        )
    expected = brute_force.SavedModels(odd_data).forecasts(
        initial_windows + updates, ["LSTM"]
    )
    assert [row["current_congestion_index"] for row in expected] == [0.2, 0.4]
    assert_same_rows(forecasts.live_forecast_table(spark, target_path).read(), expected)


def test_dashboard(spark, odd_data, places, shuffled, monkeypatch):
    gold_path, target_path, checkpoint_path = places
    monkeypatch.setattr(forecasts, "COMPACT_EVERY", 3)

    def start_query():
        return forecasts.start_dashboard(
            spark, gold_path, odd_data, target_path, checkpoint_path, AVAILABLE_NOW
        )

    _feed_with_restarts(
        gold_path,
        shuffled("road_windows"),
        rows.GOLD_SCHEMA,
        start_query,
        f"_memory{BATCH}",
    )
    expected = brute_force.SavedModels(odd_data).dashboard(
        read_table_rows(odd_data, "road_windows")
    )
    assert_same_rows(views.show_view(spark, "dashboard", target_path).rows, expected)


def test_live_forecasts_fail_to_start_when_model_is_unavailable(
    spark, odd_data, places
):
    gold_path, target_path, checkpoint_path = places
    with pytest.raises(ModelUnavailable):
        forecasts.start_live_forecasts(
            spark, gold_path, odd_data, target_path, checkpoint_path, model="lstm"
        )
    assert not checkpoint_path.exists()


def test_forecast_outcomes(spark, odd_data, places, shuffled, tmp_path):
    forecasts_path, (gold_path, target_path, _) = tmp_path / "issued", places

    def start_query():
        return outcomes.start_forecast_outcomes(
            spark, forecasts_path, *places, AVAILABLE_NOW
        )

    first_batch, second_batch, late_batch = shuffled("forecast_log")
    rows.append_parquet_file(
        forecasts_path, first_batch + second_batch, rows.FORECASTS_SCHEMA
    )
    _feed_with_restarts(
        gold_path, shuffled("road_windows"), rows.GOLD_SCHEMA, start_query
    )
    rows.append_parquet_file(forecasts_path, late_batch, rows.FORECASTS_SCHEMA)
    await_queries(start_query())
    actual_df = outcomes.outcome_table(spark, target_path).read()
    assert_same_rows(actual_df, run_sql(live.FORECAST_OUTCOME_STREAM_SQL, odd_data))


def _make_reading(road: str, time: datetime, index: float) -> dict:
    return rows.make_reading(road, time, index=index, batch_id=time.toordinal())


def _make_message(road: str, time: datetime, index: float) -> dict:
    return rows.make_message(road, time, congestion_index=index)


@pytest.mark.parametrize(
    "start, make, layout, most",
    [
        (sessions.start_reporting_sessions, _make_reading, rows.READINGS_SCHEMA, 2),
        (activity.start_sliding_averages, _make_reading, rows.READINGS_SCHEMA, 10),
        (activity.start_delivery_log, _make_reading, rows.READINGS_SCHEMA, 2),
        (deduplication.start_deduplication, _make_message, rows.TOPIC_SCHEMA, 2),
        (alerts.start_category_alerts, rows.window, rows.GOLD_SCHEMA, 1),
        (forecasts.start_live_forecasts, rows.window, rows.GOLD_SCHEMA, 4),
        (outcomes.start_forecast_outcomes, rows.issued, rows.FORECASTS_SCHEMA, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_micro_batch_writes_are_incremental(
    spark, odd_data, places, start, make, layout, most
):
    source_path, target_path, checkpoint_path = places
    extra_inputs = {
        forecasts.start_live_forecasts: [odd_data],
        outcomes.start_forecast_outcomes: [Dataset(spark, odd_data).gold_path],
    }

    def run_and_count_written_rows(batch: list[dict]) -> int:
        existing_files = {path.name for path in target_path.rglob("*.parquet")}
        rows.append_parquet_file(source_path, batch, layout)
        await_queries(
            start(
                spark,
                source_path,
                *extra_inputs.get(start, []),
                target_path,
                checkpoint_path,
                AVAILABLE_NOW,
            )
        )
        new_files = (
            path
            for path in target_path.rglob("*.parquet")
            if path.name not in existing_files
        )
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    days = [time_at_step(2880 * day) for day in range(12)]
    history = [
        make(str(road), time, time.day % 2) for road in range(50) for time in days
    ]
    assert run_and_count_written_rows(history) >= len(days)
    new_records = [
        make("0", days[-1] + rows.STEP, 0.5),
        make("other", datetime(1970, 1, 1), 0.5),
    ]
    assert 1 <= run_and_count_written_rows(new_records) <= most


def test_update_feed(spark, odd_data, places, shuffled):
    gold_path, messages_path, _ = places
    for batch in (rows.windows(None, [0.5]), *shuffled("road_windows")):
        rows.append_parquet_file(gold_path, batch, rows.GOLD_SCHEMA)
        await_queries(feed.start_update_feed(spark, *places, AVAILABLE_NOW))
    partition_names = sorted(path.name for path in messages_path.glob("publication=*"))
    assert partition_names == [f"publication={number}" for number in (1, 2, 3)]
    expected = run_sql(live.LIVE_UPDATE_FEED_STREAM_SQL, odd_data)
    assert_same_rows(feed.get_latest_published_entries(spark, messages_path), expected)


def test_update_messages_respect_size_limit_and_include_all_entries(spark, odd_data):
    entries_df = feed.build_feed_entries(Dataset(spark, odd_data).gold())
    messages = [
        json.loads(row.value)
        for row in feed.build_update_messages(entries_df, size=2).collect()
    ]
    assert all(
        message["type"] == "update" and len(message["data"]) in (1, 2)
        for message in messages
    )
    assert_same_rows(
        entries_df, [entry for message in messages for entry in message["data"]]
    )

"""Forecast and dashboard tables, updated incrementally from gold.

Both depend on at most 13 windows per road, stored in a changelog state table alongside the output.
Spark's state store is not used for these, because an updated window can retract a road's last
non-null measure, and the replacement looked up in gold must then be persisted as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, isnull, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tailback import schemas
from tailback.models.forecasting import forecast
from tailback.models.store import DEFAULT_MODEL, open_models
from tailback.operators.joins import filter_by_keys
from tailback.operators.lookups import get_current_status
from tailback.operators.recent import TAIL_ROWS, series_ends
from tailback.operators.series import ROAD_WINDOW_KEYS, get_road_series
from tailback.schemas import INDEX_COL, SPEED_COL
from tailback.sources.changes import ChangelogTable
from tailback.sources.tables import read_gold, stream_gold
from tailback.streaming.runner import (
    BATCH_TIMESTAMP_SQL,
    EVERY_WINDOW,
    MicroBatch,
    TriggerConfig,
    cached,
    start_foreach_batch,
)

# Every batch reads the state table, so the stream itself compacts it after this many batches.
COMPACT_EVERY = 20

_MEASURES = (SPEED_COL, INDEX_COL)
_VERSION = (*_MEASURES, "row_id")
_MEMORY = (
    "road_id string, window_count bigint, windows array<struct<window_start timestamp_ntz, "
    "avg_speed double, avg_congestion_index double, row_id bigint>>"
)


def live_forecast_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the table holding the latest forecast for each road that can be scored."""
    return ChangelogTable(spark, path, schemas.FORECASTS, ["road_id"])


def dashboard_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the table of each road's window count, status and, if it can be scored, forecast."""
    schema = (
        "road_id string, window_count bigint, window_start timestamp_ntz, avg_speed double, "
        "avg_congestion_index double, congestion_level string, trend string, "
        "predicted_timestamp timestamp_ntz, predicted_congestion_index double, "
        "confidence_score double"
    )
    return ChangelogTable(spark, path, schema, ["road_id"])


def _explode_windows(roads: DataFrame) -> DataFrame:
    return roads.select("road_id", inline("windows"))


def _find_roads_needing_history(
    previous_windows: DataFrame, current_windows: DataFrame
) -> DataFrame:
    """Find roads whose last non-null measure can no longer be determined from the stored state.

    This only happens when a measure is null throughout the tail of the series, and a late or
    updated window adds or retracts a value.
    """

    def build_last_non_null_time_aggs(prefix: str) -> list:
        return [
            expr(f"max(if({name} IS NULL, NULL, window_start)) AS {prefix}_{name}")
            for name in _MEASURES
        ]

    tail_start_expr = (
        f"get(sort_array(collect_list(window_start), false), {TAIL_ROWS - 1})"
    )
    previous_times = previous_windows.groupBy("road_id").agg(
        *build_last_non_null_time_aggs("was"), expr(f"{tail_start_expr} AS tail_start")
    )
    current_times = current_windows.groupBy("road_id").agg(
        *build_last_non_null_time_aggs("now")
    )
    needs_history_expr = " OR ".join(
        f"(NOT now_{name} <=> was_{name} AND coalesce(now_{name} < tail_start, true))"
        for name in _MEASURES
    )
    return (
        previous_times.join(current_times, "road_id")
        .filter(f"tail_start IS NOT NULL AND ({needs_history_expr})")
        .select("road_id")
    )


def _merge_road_state(
    previous_state: DataFrame,
    batch_df: DataFrame,
    retained_windows: DataFrame,
    gold: str,
) -> DataFrame:
    """Build the updated state for the roads in a batch, falling back to gold where necessary.

    ``retained_windows`` is the result of ``series_ends`` over the stored and incoming windows.
    """
    roads_to_reload = _find_roads_needing_history(
        _explode_windows(previous_state), retained_windows
    )
    if not roads_to_reload.isEmpty():
        history = filter_by_keys(
            read_gold(batch_df.sparkSession, gold), roads_to_reload, exact=True
        )
        reloaded_windows = series_ends(get_road_series(history, _VERSION))
        retained_windows = retained_windows.join(
            roads_to_reload, "road_id", "anti"
        ).unionByName(reloaded_windows)
    windows = collect_list(struct("window_start", *_VERSION)).alias("windows")
    partial_counts = batch_df.select("road_id", "window_count").unionByName(
        previous_state.drop("windows")
    )
    total_counts = partial_counts.groupBy("road_id").agg(
        F.sum("window_count").alias("window_count")
    )
    return (
        retained_windows.groupBy("road_id").agg(windows).join(total_counts, "road_id")
    )


def _start_road_state_stream(
    windows: DataFrame,
    gold: str,
    table: ChangelogTable,
    build_output: Callable[[DataFrame], DataFrame],
    progress: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Update the state of each batch's roads and upsert ``build_output(state)`` into ``table``."""
    state_table = ChangelogTable(
        windows.sparkSession, f"{table.log.path}/_memory", _MEMORY, ["road_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            # The state table is written last, so a batch found there has been fully processed.
            if state_table.log.finish(batch.token):
                return
            if batch.number % COMPACT_EVERY == COMPACT_EVERY - 1:
                state_table.compact()
            previous_state = state_table.read(beside=batch_df)
            combined_windows = batch_df.drop("window_count").unionByName(
                _explode_windows(previous_state)
            )
            with (
                cached(
                    series_ends(get_road_series(combined_windows, _VERSION))
                ) as retained_windows,
                cached(
                    _merge_road_state(previous_state, batch_df, retained_windows, gold)
                ) as updated_state,
            ):
                batch.record(table, build_output(updated_state))
                batch.record(state_table, updated_state)

    input_df = windows.filter("road_id IS NOT NULL").select(
        *ROAD_WINDOW_KEYS, *_VERSION, "window_count"
    )
    return start_foreach_batch(
        input_df, progress, pace, process_batch, output_mode="update"
    )


def start_live_forecasts(
    spark: SparkSession,
    gold: str,
    models: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_WINDOW,
    model: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Maintain each road's latest forecast, refreshing only the roads in each micro-batch."""
    forecasters = open_models(spark, models).forecasters([model])

    def build_forecast_rows(roads: DataFrame) -> DataFrame:
        forecasts = roads.join(
            forecast(_explode_windows(roads), forecasters), "road_id", "left"
        )
        return forecasts.withColumn("removed", isnull("model"))

    windows = stream_gold(spark, gold, pace.max_files).withColumn(
        "window_count", expr("0L")
    )
    table = live_forecast_table(spark, target)
    return _start_road_state_stream(
        windows, gold, table, build_forecast_rows, progress, pace
    )


def start_dashboard(
    spark: SparkSession,
    gold: str,
    models: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_WINDOW,
    model: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Maintain each road's status, forecast and window count incrementally from gold.

    Spark's state store distinguishes new windows from updated ones, so each is counted once.
    """
    forecasters = open_models(spark, models).forecasters([model])

    def build_dashboard_rows(roads: DataFrame) -> DataFrame:
        series = _explode_windows(roads)
        statuses = roads.join(get_current_status(series), "road_id")
        return statuses.join(forecast(series, forecasters), "road_id", "left")

    timestamped_df = stream_gold(spark, gold, pace.max_files).withColumn(
        "stamp", expr(BATCH_TIMESTAMP_SQL)
    )
    latest_versions = timestamped_df.groupBy(*ROAD_WINDOW_KEYS).agg(
        F.min("stamp").alias("first_seen"),
        *(max_by(name, "row_id").alias(name) for name in _VERSION),
    )
    windows = latest_versions.withColumn(
        "window_count", expr(f"bigint(first_seen = {BATCH_TIMESTAMP_SQL})")
    )
    return _start_road_state_stream(
        windows,
        gold,
        dashboard_table(spark, target),
        build_dashboard_rows,
        progress,
        pace,
    )

"""Aggregate readings into gold windows, and deduplicate, upsert and roll up those windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    shiftright,
    when,
)

from tailback.errors import InvalidSetting
from tailback.functions import clock
from tailback.functions.clock import WINDOW_SECONDS
from tailback.functions.congestion import level_from_speeds
from tailback.functions.numbers import nan_to_null
from tailback.operators.joins import lookup_join
from tailback.operators.series import get_latest_versions, get_road_series
from tailback.schemas import (
    COUNT_FIELDS,
    INDEX_COL,
    LEVEL_COL,
    MEASURES,
    SPEED_COL,
    WINDOW_FIELDS,
)
from tailback.session import materialize

WATERMARK_SECONDS = 60
MINUTES_PER_DAY = 1440
# The silver stream's batch IDs are in microseconds, so each bucket (run) spans about 19 hours.
_RUN_BITS = 36


def window_aggregates() -> list[Column]:
    """Return the aggregate expressions for a window's three measures and its reading count."""
    level = level_from_speeds(col("speed_current_kmph"), col("speed_freeflow_kmph"))
    return [
        avg("speed_current_kmph").alias(SPEED_COL),
        avg("congestion_index").alias(INDEX_COL),
        avg(level).alias(LEVEL_COL),
        count("*").alias("reading_count"),
    ]


def _add_window_end(windows: DataFrame, seconds: int) -> DataFrame:
    return windows.withColumn(
        "window_end", clock.add_seconds(col("window_start"), seconds)
    )


def _assign_windows(readings: DataFrame, seconds: int) -> DataFrame:
    start = clock.period_start("timestamp_ist_ts", seconds)
    return readings.withColumns({"road_id": col("segment_id"), "window_start": start})


def aggregate_readings(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate readings into per-road windows with ``reading_count``, in batch (no watermark)."""
    windows = (
        _assign_windows(readings, seconds)
        .groupBy("road_id", "window_start")
        .agg(*window_aggregates())
    )
    return _add_window_end(windows, seconds).select(*WINDOW_FIELDS, "reading_count")


def deduplicate_windows(gold: DataFrame) -> DataFrame:
    """Return each window's latest version with its ``row_id``. Null road IDs count as one road."""
    return get_latest_versions(gold, ("window_end", *MEASURES, *COUNT_FIELDS, "row_id"))


def upsert_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert recomputed windows into the existing ones, recording each window's ``outcome``."""
    fields = (*WINDOW_FIELDS, *COUNT_FIELDS, "row_id")
    versions_df = existing_df.selectExpr(*fields, "false AS is_new").unionByName(
        updates_df.selectExpr(*fields, "true AS is_new")
    )
    # An update must get a higher row_id than the existing row, even if that ID is ahead of the clock.
    row_id = F.max("row_id") + (F.min("is_new") != F.max("is_new")).cast("int")
    outcome = (
        when(F.min("is_new"), "inserted")
        .when(F.max("is_new"), "replaced")
        .otherwise("kept")
    )
    return versions_df.groupBy("road_id", "window_start").agg(
        *(
            max_by(name, "is_new").alias(name)
            for name in ("window_end", *MEASURES, *COUNT_FIELDS)
        ),
        row_id.alias("row_id"),
        outcome.alias("outcome"),
    )


def roll_up(gold: DataFrame, minutes: int = 5) -> DataFrame:
    """Roll up into longer windows, weighting each 30-second window equally."""
    if minutes < 1 or MINUTES_PER_DAY % minutes:
        raise InvalidSetting(
            f"a day cannot be divided into windows of {minutes} minutes"
        )
    rollup_df = (
        get_road_series(gold, MEASURES)
        .withColumn("window_start", clock.period_start("window_start", minutes * 60))
        .groupBy("road_id", "window_start")
        .agg(
            *(avg(name).alias(name) for name in MEASURES),
            count("*").alias("window_count"),
        )
    )
    return _add_window_end(rollup_df, minutes * 60).select(
        *WINDOW_FIELDS, "window_count"
    )


def from_legacy(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the current schema; ``window_start`` is null if missing or invalid."""
    start = coalesce(
        clock.parse_timestamp_ntz(col("window_start")),
        clock.parse_timestamp_ntz(col("`window.start`")),
        col("time_window.start_ts"),
    )
    windows = legacy_df.select(
        "road_id",
        start.alias("window_start"),
        nan_to_null(SPEED_COL).alias(SPEED_COL),
        nan_to_null(INDEX_COL).alias(INDEX_COL),
        lit(None).cast("double").alias(LEVEL_COL),
    )
    return _add_window_end(windows, WINDOW_SECONDS).select(*WINDOW_FIELDS)


def _compute_watermarks(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Compute the watermark for each batch.

    Batches are sorted within buckets (``run``), so only the bucket summaries need a global sort.
    """
    batches = readings.filter("batch_id IS NOT NULL").groupBy("batch_id")
    batch_max_df = batches.agg(F.max("timestamp_ist_ts").alias("newest"))
    batch_max_df = materialize(
        batch_max_df.withColumn("run", shiftright("batch_id", _RUN_BITS))
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    buckets_df = batch_max_df.groupBy("run").agg(F.max("newest").alias("newest"))
    buckets_df = buckets_df.selectExpr(
        "run", f"max(newest) OVER (ORDER BY run {frame}) AS carried"
    )
    prev_max_ts = f"greatest(carried, max(newest) OVER (PARTITION BY run ORDER BY batch_id {frame}))"
    watermark = clock.add_seconds(expr(prev_max_ts), -delay_seconds)
    return batch_max_df.join(buckets_df, "run").select(
        "batch_id", watermark.alias("watermark")
    )


def late_reading_audit(
    readings: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return windows with readings dropped by the watermark, and the index with and without them.

    A batch's watermark is the maximum event time of all earlier batches minus the delay. Readings
    without a batch ID, such as replayed ones, are never late.
    """
    windowed_df = _add_window_end(
        _assign_windows(readings, WINDOW_SECONDS), WINDOW_SECONDS
    )
    watermarks_df = _compute_watermarks(readings, delay_seconds)
    window_end = col("window_end")
    watermark = col("watermark")
    is_late = coalesce(window_end <= watermark, lit(False))
    return (
        lookup_join(
            windowed_df, watermarks_df, ["batch_id"], spread_by="road_id, window_start"
        )
        .groupBy("road_id", "window_start")
        .agg(
            count_if(is_late).alias("late_rows"),
            count_if(~is_late).alias("kept_rows"),
            F.max(
                when(is_late, clock.whole_seconds_between(window_end, watermark))
            ).alias("max_late_seconds"),
            avg(when(~is_late, col("congestion_index"))).alias("kept_index"),
            avg("congestion_index").alias("full_index"),
        )
        .filter("late_rows > 0")
    )

"""Statistics that require individual readings and cannot be derived from gold aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tailback.functions import clock
from tailback.functions.congestion import HIGH_THRESHOLD
from tailback.functions.seasons import is_rush_hour

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog sketches have 2**15 registers, for a standard error of about 0.6%.
SKETCH_BITS = 15
CELLS_PER_DEGREE = 100
# Assigns points on a cell boundary to the cell to the north or east, despite floating-point error.
CELL_BOUNDARY_EPSILON = 1e-6

_EVENT_TIME_COL = "timestamp_ist_ts"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null road and event time, renaming ``segment_id`` to ``road_id``."""
    return readings.filter(
        f"segment_id IS NOT NULL AND {_EVENT_TIME_COL} IS NOT NULL"
    ).withColumnRenamed("segment_id", "road_id")


def _add_hour_start(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings).withColumn(
        "hour_start", clock.period_start(_EVENT_TIME_COL, clock.HOUR_SECONDS)
    )


def _quantiles(column: str, *probabilities: float) -> Column:
    return percentile_approx(column, list(probabilities), QUANTILE_ACCURACY).alias(
        "quantiles"
    )


def speed_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the p15, p50 and p85 speeds per road and hour using mergeable sketches."""
    return (
        _add_hour_start(readings)
        .filter("speed_current_kmph IS NOT NULL")
        .groupBy("road_id", "hour_start")
        .agg(
            count("*").alias("reading_count"),
            _quantiles("speed_current_kmph", 0.15, 0.5, 0.85),
        )
        .selectExpr(
            "road_id",
            "hour_start",
            "reading_count",
            "quantiles[0] AS p15_speed",
            "quantiles[1] AS p50_speed",
            "quantiles[2] AS p85_speed",
        )
    )


def travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Compute each road's mean, p50 and p95 travel times, during and outside rush hours."""
    return (
        filter_valid_readings(readings)
        .filter("travel_time_sec > 0")
        .groupBy("road_id", is_rush_hour(col(_EVENT_TIME_COL)).alias("is_rush_hour"))
        .agg(
            count("*").alias("reading_count"),
            avg("travel_time_sec").alias("mean_seconds"),
            _quantiles("travel_time_sec", 0.5, 0.95),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[1] / quantiles[0] AS buffer_ratio",
        )
    )


def active_roads(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Estimate distinct counts of active and congested roads per hour, per day and overall.

    HyperLogLog sketches are built once by hour, then merged for the daily and overall counts.
    """
    # Hash first so that an empty ID is counted; the sketch ignores empty strings.
    road_hash = xxhash64("road_id")
    congested_road_hash = when(col("congestion_index") >= threshold, road_hash)
    hourly_sketches = (
        _add_hour_start(readings)
        .groupBy("hour_start")
        .agg(
            count("*").alias("reading_count"),
            hll_sketch_agg(road_hash, SKETCH_BITS).alias("active_roads"),
            hll_sketch_agg(congested_road_hash, SKETCH_BITS).alias("congested_roads"),
        )
        .selectExpr("*", "CAST(date(hour_start) AS timestamp_ntz) AS day_start")
    )
    grains = (
        "stack(3, 'hour', hour_start, hour_start, 'day', day_start, day_start, "
        "'all', NULL, day_start) AS (grain, period, period_start)"
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("active_roads", "congested_roads")
    )
    return (
        hourly_sketches.selectExpr("*", grains)
        .groupBy("grain", "period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.sum("reading_count").alias("reading_count"),
            *estimates,
        )
        .drop("period")
    )


def congestion_map(
    readings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate congestion by grid cell and hour, weighting roads equally at any reporting rate."""

    def to_cell_index(coord_col: str) -> Column:
        scaled = col(coord_col) * cells_per_degree + CELL_BOUNDARY_EPSILON
        return floor(scaled).cast("int").alias(f"cell_{coord_col}")

    return (
        _add_hour_start(readings)
        .filter("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
        .groupBy(to_cell_index("lat"), to_cell_index("lon"), "hour_start", "road_id")
        .agg(
            count("*").alias("reading_count"),
            avg("congestion_index").alias("road_index"),
        )
        .groupBy("cell_lat", "cell_lon", "hour_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            count("*").alias("road_count"),
            avg("road_index").alias("mean_index"),
            F.max("road_index").alias("worst_index"),
        )
    )


def source_agreement(readings: DataFrame) -> DataFrame:
    """Compute speed differences per road and pair of sources over their shared windows.

    Readings are pre-aggregated to one mean per source and window, so the self-join pairs sources
    rather than individual readings.
    """
    mean_speeds = (
        filter_valid_readings(readings)
        .filter("source IS NOT NULL AND speed_current_kmph IS NOT NULL")
        .withColumn(
            "window_start", clock.period_start(_EVENT_TIME_COL, clock.WINDOW_SECONDS)
        )
        .groupBy("road_id", "window_start", "source")
        .agg(avg("speed_current_kmph").alias("speed"))
    )
    left = mean_speeds.withColumnsRenamed({"source": "source_a", "speed": "speed_a"})
    right = mean_speeds.withColumnsRenamed({"source": "source_b", "speed": "speed_b"})
    difference = col("speed_a") - col("speed_b")
    return (
        left.join(right.hint("merge"), ["road_id", "window_start"])
        .filter("source_a < source_b")
        .groupBy("road_id", "source_a", "source_b")
        .agg(
            count("*").alias("shared_windows"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_abs_difference"),
        )
    )

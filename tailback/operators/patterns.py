"""Gold table analytics: daily and weekly summaries, rush-hour rankings, episodes, gaps and spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    hour,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    weekday,
)

from tailback.functions import clock
from tailback.functions.congestion import CATEGORIES, HIGH_THRESHOLD, UNKNOWN, category
from tailback.functions.numbers import TOLERANCE
from tailback.functions.seasons import rush
from tailback.operators.series import (
    DAYS_WINDOW,
    INTRADAY_WINDOW,
    CrossDayAggregate,
    add_cross_day_aggregates,
    partition_by_day,
    drop_overlap_rows,
    get_road_series,
    add_day,
)
from tailback.operators.spans import merge_spans
from tailback.schemas import INDEX_COL, SPEED_COL

SHARE_COLUMNS = tuple(f"{name.lower()}_share" for name in CATEGORIES)

BASELINE_WINDOWS = 6
MIN_BASELINE_VALUES = 3


def _count_in_category(name: str) -> Column:
    return count_if(category(col(INDEX_COL)) == name)


def daily_summary(gold: DataFrame) -> DataFrame:
    """Compute mean speed, mean and peak index, and window counts by category per road and day."""
    seconds_into_day = "bigint(window_start - CAST(window_date AS timestamp_ntz))"
    return (
        get_road_series(gold)
        .selectExpr("*", "date(window_start) AS window_date")
        .groupBy("road_id", "window_date")
        .agg(
            count("*").alias("window_count"),
            avg(SPEED_COL).alias("mean_speed"),
            avg(INDEX_COL).alias("mean_index"),
            F.max(INDEX_COL).alias("peak_index"),
            expr(
                f"max_by(window_start, if({INDEX_COL} IS NULL, NULL, "
                f"struct({INDEX_COL}, -{seconds_into_day}))) AS peak_at"
            ),
            *(
                _count_in_category(name).alias(f"{name.lower()}_windows")
                for name in CATEGORIES
            ),
            _count_in_category(UNKNOWN).alias("unknown_windows"),
        )
    )


def weekly_profile(gold: DataFrame) -> DataFrame:
    """Aggregate traffic by road, weekday and hour, with the deviation from the road's mean index."""
    start = col("window_start")
    by_road = Window.partitionBy("road_id")
    hourly_stats = (
        get_road_series(gold)
        .groupBy(
            "road_id", weekday(start).alias("day_of_week"), hour(start).alias("hour")
        )
        .agg(
            count("*").alias("window_count"),
            count_distinct(start.cast("date")).alias("day_count"),
            avg(SPEED_COL).alias("mean_speed"),
            avg(INDEX_COL).alias("mean_index"),
            stddev_samp(INDEX_COL).alias("std_index"),
            F.sum(INDEX_COL).alias("index_sum"),
            count(INDEX_COL).alias("index_count"),
        )
    )
    road_mean = try_divide(
        F.sum("index_sum").over(by_road), F.sum("index_count").over(by_road)
    )
    return hourly_stats.withColumn("index_excess", col("mean_index") - road_mean).drop(
        "index_sum", "index_count"
    )


def compute_category_shares(gold: DataFrame) -> DataFrame:
    """Compute the share of each road's non-null index values in each category."""
    category_columns = zip(CATEGORIES, SHARE_COLUMNS)
    return (
        get_road_series(gold, [INDEX_COL])
        .filter(f"{INDEX_COL} IS NOT NULL")
        .groupBy("road_id")
        .agg(
            *(
                (_count_in_category(name) / count("*")).alias(column)
                for name, column in category_columns
            )
        )
    )


def rush_hour_ranking(gold: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` roads by mean index for each morning and evening rush hour."""
    start = col("window_start")
    # Round so that means differing only by summation order tie, then break ties by road ID.
    rank_window = Window.partitionBy("window_date", "rush").orderBy(
        F.round("mean_index", 9).desc(), "road_id"
    )
    return (
        get_road_series(gold.filter(rush(start).isNotNull()), [INDEX_COL])
        .filter(f"{INDEX_COL} IS NOT NULL")
        .groupBy(
            start.cast("date").alias("window_date"),
            rush(start).alias("rush"),
            "road_id",
        )
        .agg(avg(INDEX_COL).alias("mean_index"), count("*").alias("window_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("window_date", "rush", "place", "road_id", "mean_index", "window_count")
    )


def _add_next_start(series: DataFrame) -> DataFrame:
    """Add ``next_start``, the start of the road's next window, or null for its last window."""
    df = add_cross_day_aggregates(
        add_day(series),
        {
            "next_day_start": CrossDayAggregate(
                "min(window_start)", f"lead({{0}}) OVER ({DAYS_WINDOW})"
            )
        },
    )
    next_start = f"coalesce(lead(window_start) OVER ({INTRADAY_WINDOW}), next_day_start) AS next_start"
    return df.selectExpr("*", next_start)


def congestion_episodes(
    gold: DataFrame, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Merge each road's consecutive windows with an index of at least ``threshold`` into episodes."""
    windows = _add_next_start(
        get_road_series(gold, ("window_end", SPEED_COL, INDEX_COL))
    )
    spans = windows.filter(col(INDEX_COL) >= threshold).selectExpr(
        "road_id",
        "window_start AS span_start",
        "window_end AS span_end",
        "1L AS window_count",
        f"{INDEX_COL} AS peak_index",
        f"{SPEED_COL} AS speed_sum",
        f"bigint({SPEED_COL} IS NOT NULL) AS speed_count",
        "next_start IS NULL AS ongoing",
    )
    sum_aggs = dict.fromkeys(("window_count", "speed_sum", "speed_count"), "sum")
    episodes = merge_spans(spans, 0, sum_aggs | {"peak_index": "max", "ongoing": "max"})
    return episodes.selectExpr(
        "road_id",
        "span_start AS episode_start",
        "span_end AS episode_end",
        "window_count",
        "peak_index",
        "try_divide(speed_sum, speed_count) AS mean_speed",
        "ongoing",
    )


def coverage_gaps(gold: DataFrame) -> DataFrame:
    """Find gaps in each road's time series, including any trailing gap to the end of the table."""
    table_end = gold.filter("road_id IS NOT NULL").agg(F.max("window_end")).scalar()
    gaps = _add_next_start(get_road_series(gold, ["window_end"])).select(
        "road_id",
        col("window_end").alias("gap_start"),
        coalesce("next_start", table_end).alias("gap_end"),
        col("next_start").isNull().alias("still_silent"),
    )
    gap_seconds = clock.whole_seconds_between(col("gap_start"), col("gap_end"))
    return gaps.filter("gap_end > gap_start").select(
        "road_id",
        "gap_start",
        "gap_end",
        floor(gap_seconds / clock.WINDOW_SECONDS).alias("missing_windows"),
        "still_silent",
    )


def congestion_spikes(
    gold: DataFrame, factor: float = 3.0, least_jump: float = 0.1
) -> DataFrame:
    """Detect possible incidents: windows whose index far exceeds a trailing 3-minute baseline."""
    step = clock.WINDOW_SECONDS
    baseline_sql = (
        f"({INDEX_COL}) OVER ({INTRADAY_WINDOW} RANGE BETWEEN INTERVAL {BASELINE_WINDOWS * step} SECONDS "
        f"PRECEDING AND INTERVAL {step} SECONDS PRECEDING)"
    )
    with_baseline = partition_by_day(
        get_road_series(gold, [INDEX_COL]), BASELINE_WINDOWS
    ).selectExpr(
        "*",
        f"count{baseline_sql} AS baseline_count",
        f"avg{baseline_sql} AS baseline_mean",
        f"stddev_samp{baseline_sql} AS baseline_std",
    )
    deviation = col(INDEX_COL) - col("baseline_mean")
    threshold = greatest(col("baseline_std") * factor, lit(least_jump))
    return (
        drop_overlap_rows(with_baseline)
        .filter(
            (col("baseline_count") >= MIN_BASELINE_VALUES)
            & (deviation - threshold > TOLERANCE)
        )
        .select(
            "road_id",
            "window_start",
            INDEX_COL,
            "baseline_count",
            "baseline_mean",
            "baseline_std",
        )
    )

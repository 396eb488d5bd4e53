"""Dashboard queries for the road list, current status and history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from tailback.functions import clock
from tailback.functions.congestion import TREND_WINDOWS, category, trend
from tailback.operators.joins import as_of_join, salted_join
from tailback.operators.series import (
    INTRADAY_WINDOW,
    ROAD_DAY_KEYS,
    ROAD_WINDOW_KEYS,
    partition_by_day,
    prefilter_latest_windows,
    get_latest_series,
    drop_overlap_rows,
    get_road_series,
    add_day,
)
from tailback.schemas import INDEX_COL, SPEED_COL
from tailback.session import get_parallelism

HISTORY_HOURS = 2
# A week is about 20,000 windows. Longer histories are partitioned by day.
MAX_HOURS_IN_ONE_TASK = 168
# Maximum number of identical history requests processed together in one bundle.
REQUESTS_PER_BUNDLE = 2_000


def _congestion_level() -> Column:
    return category(col(INDEX_COL)).alias("congestion_level")


def get_distinct_roads(gold: DataFrame) -> DataFrame:
    """Return the distinct non-null road IDs in ``gold``."""
    return gold.select("road_id").filter("road_id IS NOT NULL").distinct()


def get_latest_windows(gold: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each road's latest window and its category. Supports batch and streaming input."""
    window = struct("window_start", "row_id", SPEED_COL, INDEX_COL, *extra_cols)
    return (
        gold.filter("road_id IS NOT NULL")
        .groupBy("road_id")
        .agg(F.max(window).alias("newest"))
        .select("road_id", "newest.*")
        .select(
            "road_id",
            *extra_cols,
            "window_start",
            SPEED_COL,
            INDEX_COL,
            _congestion_level(),
        )
    )


def get_current_status(gold: DataFrame) -> DataFrame:
    """Return each road's latest window with its category and trend."""

    def value_at(recency: int, column: str) -> Column:
        return expr(f"max(if(recency = {recency}, {column}, NULL))")

    latest = (
        get_latest_series(gold, TREND_WINDOWS)
        .groupBy("road_id")
        .agg(
            *(
                value_at(1, name).alias(name)
                for name in ("window_start", SPEED_COL, INDEX_COL)
            ),
            trend(
                value_at(TREND_WINDOWS, INDEX_COL), value_at(1, INDEX_COL), count("*")
            ).alias("trend"),
        )
    )
    return latest.select(
        "road_id", "window_start", SPEED_COL, INDEX_COL, _congestion_level(), "trend"
    )


def _summarize_road_days(gold: DataFrame) -> DataFrame:
    """Return the last window start per road and day, and the road's overall latest (``newest``)."""
    return (
        gold.filter("road_id IS NOT NULL")
        .groupBy("road_id", expr("date(window_start) AS day"))
        .agg(F.max("window_start").alias("last_of_day"))
        .withColumn("newest", expr("max(last_of_day) OVER (PARTITION BY road_id)"))
    )


def _within_hours(time_col: str, hours: Column) -> Column:
    age = clock.whole_seconds_between(col(time_col), col("newest"))
    return age <= hours.cast("double") * clock.HOUR_SECONDS


def _series_by_day(gold: DataFrame) -> DataFrame:
    return add_day(get_road_series(gold))


def get_history(gold: DataFrame, hours: float = HISTORY_HOURS) -> DataFrame:
    """Return the windows within ``hours`` of each road's latest window, numbered oldest first."""
    build_history = (
        _get_short_history if hours <= MAX_HOURS_IN_ONE_TASK else _get_long_history
    )
    return build_history(gold, hours)


def _get_short_history(gold: DataFrame, hours: float) -> DataFrame:
    """Build history from each road's latest clock hours, which Spark selects before the shuffle."""
    by_road = Window.partitionBy("road_id")
    point_no = row_number().over(by_road.orderBy("window_start")).cast("bigint")
    epoch_hour = expr("24 * unix_date(date(window_start)) + hour(window_start)")
    clock_hours = max(math.ceil(hours), 0) + 1
    return (
        get_road_series(prefilter_latest_windows(gold, clock_hours, epoch_hour))
        .withColumn("recency", dense_rank().over(by_road.orderBy(desc(epoch_hour))))
        .filter(col("recency") <= clock_hours)
        .withColumn("newest", F.max("window_start").over(by_road))
        .filter(_within_hours("window_start", lit(hours)))
        .select(*ROAD_WINDOW_KEYS, point_no.alias("point_no"), SPEED_COL, INDEX_COL)
    )


def _get_long_history(gold: DataFrame, hours: float) -> DataFrame:
    """Select the days in the lookback period, then number their windows using daily partitions."""
    days = _summarize_road_days(gold).filter(_within_hours("last_of_day", lit(hours)))
    recent = (
        _series_by_day(gold)
        .join(days.hint("merge"), ROAD_DAY_KEYS)
        .filter(_within_hours("window_start", lit(hours)))
    )
    numbered = partition_by_day(recent.select(*ROAD_WINDOW_KEYS, SPEED_COL, INDEX_COL))
    return numbered.selectExpr(
        *ROAD_WINDOW_KEYS, "position AS point_no", SPEED_COL, INDEX_COL
    )


def filter_history_requests(requests: DataFrame) -> DataFrame:
    """Return the history requests, with ``hours`` defaulting to ``HISTORY_HOURS``."""
    return requests.filter("endpoint = 'historical'").selectExpr(
        "request_id", "road_id", f"coalesce(history_hours, {HISTORY_HOURS}) AS hours"
    )


def answer_history_requests(
    requests: DataFrame, gold: DataFrame, per_bundle: int = REQUESTS_PER_BUNDLE
) -> DataFrame:
    """Return one row per history request and window in its lookback period.

    Identical requests are bundled and joined as one row per bundle and day. These rows are
    repartitioned before being exploded, so the output for a popular road is spread across tasks.
    """
    bundle_id = expr(f"monotonically_increasing_id() DIV {per_bundle}")
    bundles = (
        filter_history_requests(requests)
        .withColumn("bundle", bundle_id)
        .groupBy("road_id", "hours", "bundle")
        .agg(collect_list("request_id").alias("requests"))
    )
    bundle_days = bundles.join(_summarize_road_days(gold), "road_id")
    bundle_days = bundle_days.filter(_within_hours("last_of_day", col("hours")))
    windows = collect_list(struct("window_start", SPEED_COL, INDEX_COL)).alias(
        "windows"
    )
    return (
        bundle_days.join(
            _series_by_day(gold).groupBy(*ROAD_DAY_KEYS).agg(windows), ROAD_DAY_KEYS
        )
        .repartition(
            get_parallelism(gold.sparkSession), *ROAD_DAY_KEYS, "hours", "bundle"
        )
        .select("road_id", "hours", "newest", "requests", inline("windows"))
        .filter(_within_hours("window_start", col("hours")))
        .select(
            explode("requests").alias("request_id"),
            "window_start",
            "road_id",
            SPEED_COL,
            INDEX_COL,
        )
    )


def requests_without_data(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the requests whose ``road_id`` is null or missing from ``gold``."""
    known_roads = get_distinct_roads(gold).withColumn("known", lit(True))
    joined = salted_join(requests, known_roads, ["road_id"], "request_id", how="left")
    return joined.filter("known IS NULL").select("request_id", "road_id")


def answer_status_requests(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the road status for each status request, using windows ended by the request time."""
    lagged_index = expr(
        f"lag({INDEX_COL}, {TREND_WINDOWS - 1}) OVER ({INTRADAY_WINDOW})"
    )
    series = partition_by_day(
        get_road_series(gold), lead_in=TREND_WINDOWS - 1
    ).withColumn("trend", trend(lagged_index, col(INDEX_COL), col("position")))
    facts = drop_overlap_rows(series).select(
        "road_id",
        clock.add_seconds(col("window_start"), clock.WINDOW_SECONDS).alias("moment"),
        struct(
            "window_start", SPEED_COL, INDEX_COL, _congestion_level(), "trend"
        ).alias("fact"),
    )
    # Requests in the same window see the same data, so one lookup per road and window is enough.
    status_requests = requests.filter("endpoint = 'current'").select(
        "request_id",
        "road_id",
        clock.period_start("requested_at", clock.WINDOW_SECONDS).alias("moment"),
    )
    responses = salted_join(
        status_requests,
        as_of_join(status_requests, facts),
        ["road_id", "moment"],
        "request_id",
        "left",
    )
    return responses.selectExpr(
        "request_id", "road_id", "if(fact IS NULL, 'no_data', 'ok') AS status", "fact.*"
    )

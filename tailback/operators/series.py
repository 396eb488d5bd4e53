"""Skew-safe time series operations that never process an entire road in a single task.

A road's series is the latest version of each of its windows, in time order. One road may account
for a large share of the table, so each series is partitioned by day (at most 2,880 windows), and
window functions run within a day. Cross-day context (the preceding row count, the rows just before
midnight, the next non-null value) is computed on one summary row per day and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)

from tailback.schemas import INDEX_COL, SPEED_COL
from tailback.session import get_parallelism

ROAD_WINDOW_KEYS = ["road_id", "window_start"]
ROAD_DAY_KEYS = ["road_id", "day"]

# Window spec over the rows of one road and day.
INTRADAY_WINDOW = "PARTITION BY road_id, day ORDER BY window_start"

# Window specs over one road's daily summaries.
DAYS_WINDOW = "PARTITION BY road_id ORDER BY day"
PRECEDING_DAYS_WINDOW = (
    f"{DAYS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
ALL_DAYS_WINDOW = (
    f"{DAYS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def get_latest_versions(gold: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by road and window, keeping the most recently written ``columns``."""
    return gold.groupBy(*ROAD_WINDOW_KEYS).agg(
        *(expr(f"max_by({name}, row_id) AS {name}") for name in columns)
    )


def get_road_series(
    gold: DataFrame, columns: Sequence[str] = (SPEED_COL, INDEX_COL)
) -> DataFrame:
    """Return each road's deduplicated series: ``road_id``, ``window_start`` and ``columns``."""
    return get_latest_versions(gold.filter("road_id IS NOT NULL"), columns)


def get_latest_rows(series: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows per road, ranked by ``recency`` (1 is the latest).

    Spark also applies the limit before shuffling by road, so no task receives a full long series.
    """
    recency = expr(
        "row_number() OVER (PARTITION BY road_id ORDER BY window_start DESC)"
    )
    return series.withColumn("recency", recency).filter(f"recency <= {count}")


def prefilter_latest_windows(
    gold: DataFrame, count: int, time_col: Column | str = "window_start"
) -> DataFrame:
    """Return a superset of all window versions at each road's latest ``count`` ``time_col`` values.

    Each scan task keeps only its own latest rows, so older history is never shuffled. Ranking per
    task also prevents a heavily duplicated window from ending up in a single partition.
    """
    df = gold.filter("road_id IS NOT NULL").withColumn(
        "scan_task", spark_partition_id()
    )
    recency_rank = dense_rank().over(
        Window.partitionBy("road_id", "scan_task").orderBy(desc(time_col))
    )
    return (
        df.withColumn("age", recency_rank)
        .filter(col("age") <= count)
        .select(gold.columns)
    )


def get_latest_series(gold: DataFrame, count: int) -> DataFrame:
    """Apply :func:`get_latest_rows` to each road's series without shuffling the rest of gold."""
    return get_latest_rows(
        get_road_series(prefilter_latest_windows(gold, count)), count
    )


def add_day(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add a ``day`` column derived from ``time_col``, dropping rows where it is null."""
    # A join on day would infer this filter on one side only. Applying it explicitly keeps both
    # sides of a self-join identical, so they reuse the same scan and shuffle.
    return df.selectExpr("*", f"date({time_col}) AS day").filter("day IS NOT NULL")


def partition_by_day(series: DataFrame, lead_in: int = 0) -> DataFrame:
    """Partition each series by day for window functions over :data:`INTRADAY_WINDOW`.

    Each day is prefixed with copies of the preceding ``lead_in`` rows, regardless of their age.
    Remove these overlap rows afterwards with :func:`drop_overlap_rows`. The added columns are:

    * ``day`` and ``is_lead_in``;
    * ``position`` (1-based within the road) and ``series_length``;
    * ``filled_<column>`` for each value column, with nulls backfilled and then forward-filled
      within the road.
    """
    value_cols = [name for name in series.columns if name not in ROAD_WINDOW_KEYS]
    fallback_cols = [f"fallback_{name}" for name in value_cols]
    daily_df = _collect_daily_rows(series, value_cols)
    exploded_df = (
        daily_df.join(
            _build_day_context(daily_df, value_cols, lead_in).hint("merge"),
            ROAD_DAY_KEYS,
        )
        .selectExpr(
            "* EXCEPT (lead_in, own)",
            "size(lead_in) AS copies",
            "posexplode(concat(lead_in, own)) AS (place, item)",
        )
        .selectExpr(
            *ROAD_DAY_KEYS,
            *fallback_cols,
            "item.*",
            "place < copies AS is_lead_in",
            "rows_before + place - copies + 1 AS position",
            "series_length",
        )
    )
    fill_exprs = (
        f"coalesce({intraday_backfill_sql(name)}, fallback_{name}) AS filled_{name}"
        for name in value_cols
    )
    return exploded_df.selectExpr("*", *fill_exprs).drop(*fallback_cols)


def _collect_daily_rows(series: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Collect the rows of each road and day into the time-ordered array ``own``."""
    sorted_rows = sort_array(collect_list(struct("window_start", *value_cols))).alias(
        "own"
    )
    # Rows are narrow here but grow 20x as model inputs, so Spark must not coalesce these partitions
    # by size. Collecting after the shuffle also avoids building the arrays twice.
    repartitioned_df = add_day(series).repartition(
        get_parallelism(series.sparkSession), *ROAD_DAY_KEYS
    )
    return repartitioned_df.groupBy(*ROAD_DAY_KEYS).agg(sorted_rows)


def _build_day_context(
    daily_df: DataFrame, value_cols: Sequence[str], lead_in: int
) -> DataFrame:
    """Compute row offsets, series length, overlap rows and fill values from daily summaries."""
    summary_df = daily_df.selectExpr(
        *ROAD_DAY_KEYS,
        "size(own) AS row_count",
        f"{_array_tail_sql('own', lead_in)} AS ending",
        *(
            f"{_first_or_last_non_null_sql(f'own.{name}', 1)} AS first_{name}"
            for name in value_cols
        ),
        *(
            f"{_first_or_last_non_null_sql(f'own.{name}', -1)} AS last_{name}"
            for name in value_cols
        ),
    )
    # Each day has at least one row, so the overlap spans at most lead_in daily summaries.
    lookback_window = (
        f"{DAYS_WINDOW} ROWS BETWEEN {max(lead_in, 1)} PRECEDING AND 1 PRECEDING"
    )
    return summary_df.selectExpr(
        *ROAD_DAY_KEYS,
        f"coalesce(sum(row_count) OVER ({PRECEDING_DAYS_WINDOW}), 0) AS rows_before",
        f"sum(row_count) OVER ({ALL_DAYS_WINDOW}) AS series_length",
        f"flatten(collect_list(ending) OVER ({lookback_window})) AS lead_in",
        *(
            f"{_fallback_sql(f'first_{name}', f'last_{name}')} AS fallback_{name}"
            for name in value_cols
        ),
    ).withColumn("lead_in", expr(_array_tail_sql("lead_in", lead_in)))


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows added by :func:`partition_by_day`."""
    return df.filter("NOT is_lead_in")


class CrossDayAggregate(NamedTuple):
    """A two-stage aggregate across a road's days, defined by two SQL expressions.

    ``per_day`` aggregates one day's rows. ``over_days`` is a window expression over those
    results, with ``{0}`` as the placeholder for the daily aggregate.
    """

    per_day: str
    over_days: str


def add_cross_day_aggregates(
    df: DataFrame, aggregates: Mapping[str, CrossDayAggregate]
) -> DataFrame:
    """Add one column per entry in ``aggregates``. Only daily summaries are shuffled by road."""
    non_overlap_df = drop_overlap_rows(df) if "is_lead_in" in df.columns else df
    summary_df = non_overlap_df.groupBy(*ROAD_DAY_KEYS).agg(
        *(expr(f"{agg.per_day} AS day_{name}") for name, agg in aggregates.items())
    )
    context_df = summary_df.selectExpr(
        *ROAD_DAY_KEYS,
        *(
            f"{agg.over_days.format(f'day_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )
    return df.join(context_df.hint("merge"), ROAD_DAY_KEYS)


def replicate_per_day(per_road_df: DataFrame, series: DataFrame) -> DataFrame:
    """Replicate each road's row for every day in its series to avoid a skewed join on road."""
    road_days_df = add_day(series).select(*ROAD_DAY_KEYS).distinct()
    return road_days_df.join(per_road_df, "road_id").hint("merge")


def intraday_backfill_sql(column: str) -> str:
    """Return SQL that backfills nulls with the next non-null value in the same day."""
    return f"coalesce({column}, lead({column}) IGNORE NULLS OVER ({INTRADAY_WINDOW}))"


def fallback_aggregate(column: str) -> CrossDayAggregate:
    """Build the fill value for nulls that cannot be backfilled within their day.

    Uses the first non-null value from a later day, falling back to the road's last non-null value.
    """
    non_null_ts = f"if({column} IS NULL, NULL, window_start)"
    return CrossDayAggregate(
        f"struct(min_by({column}, {non_null_ts}) AS head, max_by({column}, {non_null_ts}) AS tail)",
        _fallback_sql("{0}.head", "{0}.tail"),
    )


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Compute ``position`` and ``series_length`` for day-partitioned rows, e.g. after filtering."""
    with_counts_df = add_cross_day_aggregates(
        df.drop("position", "series_length"),
        {
            "rows_before": CrossDayAggregate(
                "count(*)", f"coalesce(sum({{0}}) OVER ({PRECEDING_DAYS_WINDOW}), 0)"
            ),
            "series_length": CrossDayAggregate(
                "count(*)", f"sum({{0}}) OVER ({ALL_DAYS_WINDOW})"
            ),
        },
    )
    position = expr(f"rows_before + row_number() OVER ({INTRADAY_WINDOW})")
    return with_counts_df.withColumn("position", position).drop("rows_before")


def _fallback_sql(first_value: str, last_value: str) -> str:
    return (
        f"coalesce(lead({first_value}) IGNORE NULLS OVER ({DAYS_WINDOW}), "
        f"last({last_value}) IGNORE NULLS OVER ({ALL_DAYS_WINDOW}))"
    )


def _first_or_last_non_null_sql(array: str, index: int) -> str:
    """Return SQL for the first (1) or last (-1) non-null element.

    The array is only scanned if the element at ``index`` is null.
    """
    return f"coalesce(element_at({array}, {index}), try_element_at(array_compact({array}), {index}))"


def _array_tail_sql(array: str, count: int) -> str:
    return f"slice({array}, greatest(size({array}) - {count}, 0) + 1, {count})"

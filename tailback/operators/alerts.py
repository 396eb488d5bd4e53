"""Detect changes in each road's live congestion category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tailback.functions.congestion import category
from tailback.operators.series import (
    DAYS_WINDOW,
    INTRADAY_WINDOW,
    CrossDayAggregate,
    add_cross_day_aggregates,
    partition_by_day,
    drop_overlap_rows,
    add_day,
)
from tailback.schemas import INDEX_COL

_LATER_ROWS_FRAME = "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def filter_live_windows(gold: DataFrame) -> DataFrame:
    """Return windows with a non-null index that were the latest for their road when written.

    Keeps the first version of each window and drops late arrivals (those written after a later
    window). This can be computed per day, without replaying the road's rows in write order.
    """
    first_versions_df = (
        gold.filter(f"road_id IS NOT NULL AND {INDEX_COL} IS NOT NULL")
        .groupBy("road_id", "window_start")
        .agg(
            F.min("row_id").alias("row_id"),
            min_by(INDEX_COL, "row_id").alias(INDEX_COL),
        )
    )
    later_days_min = CrossDayAggregate(
        "min(row_id)", f"min({{0}}) OVER ({DAYS_WINDOW} {_LATER_ROWS_FRAME})"
    )
    return (
        add_cross_day_aggregates(
            add_day(first_versions_df), {"later_days": later_days_min}
        )
        .selectExpr(
            "*",
            f"least(min(row_id) OVER ({INTRADAY_WINDOW} {_LATER_ROWS_FRAME}), later_days) AS overtaken_at",
        )
        .filter("overtaken_at IS NULL OR row_id <= overtaken_at")
        .select(first_versions_df.columns)
    )


def detect_category_changes(live_df: DataFrame) -> DataFrame:
    """Return :func:`filter_live_windows` rows whose category differs from the previous row's."""
    previous_index = expr(f"lag({INDEX_COL}) OVER ({INTRADAY_WINDOW})")
    df = partition_by_day(live_df, lead_in=1).withColumns(
        {
            "previous_level": category(previous_index),
            "congestion_level": category(col(INDEX_COL)),
        }
    )
    return (
        drop_overlap_rows(df)
        .filter("position > 1 AND previous_level <> congestion_level")
        .select(
            "road_id",
            "window_start",
            "row_id",
            "previous_level",
            "congestion_level",
            INDEX_COL,
        )
    )

"""Merge each road's time spans into contiguous intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def merge_spans(
    spans: DataFrame, max_gap_seconds: int, aggregations: Mapping[str, str]
) -> DataFrame:
    """Merge a road's spans that overlap or are at most ``max_gap_seconds`` apart.

    ``spans`` must contain ``road_id``, ``span_start``, ``span_end`` and the columns in
    ``aggregations``, which maps each to a SQL aggregate function (such as ``sum`` or ``max``). The
    result has the same columns, so it can be merged again with later spans.

    Spans are first merged within each day. Only those near midnight, about two per day, are then
    merged across the road's days.
    """
    pause = f"INTERVAL {int(max_gap_seconds)} SECONDS"
    midnight = "CAST(day AS timestamp_ntz)"
    next_midnight = "CAST(day + 1 AS timestamp_ntz)"
    split_df = spans.selectExpr(
        "*", "explode(sequence(date(span_start), date(span_end))) AS day"
    )
    split_df = split_df.selectExpr(
        "road_id",
        "day",
        *(
            f"if(day = date(span_start), {name}, NULL) AS {name}"
            for name in aggregations
        ),
        f"greatest(span_start, {midnight}) AS span_start",
        f"least(span_end, {next_midnight}) AS span_end",
    )
    near_midnight = (
        f"span_start - {pause} <= {midnight} OR span_end + {pause} >= {next_midnight}"
    )
    daily_df = _merge_adjacent_spans(split_df, pause, aggregations)
    regrouped_df = daily_df.withColumn("day", expr(f"if({near_midnight}, NULL, day)"))
    return _merge_adjacent_spans(regrouped_df, pause, aggregations).drop("day")


def _merge_adjacent_spans(
    spans: DataFrame, pause: str, aggregations: Mapping[str, str]
) -> DataFrame:
    window_spec = "PARTITION BY road_id, day ORDER BY span_start"
    prev_max_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*", f"if(span_start <= {prev_max_end} + {pause}, 0, 1) AS opens"
        )
        .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS spell")
        .groupBy("road_id", "day", "spell")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in aggregations.items()
            ),
        )
        .drop("spell")
    )

"""Exponential smoothing of each road's congestion index, using its best-fit smoothing factor.

Smoothing is a linear recurrence: a day's final level and each of its errors depend linearly on the
initial level. All days are therefore smoothed in parallel, each initialized with its own first
value. A fold over the road's daily summaries then corrects for the previous day's final level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
)

from tailback.functions.numbers import TIE_TOLERANCE
from tailback.operators.series import get_road_series
from tailback.schemas import INDEX_COL

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 11))


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _smooth_day(values: Column, alpha: Column) -> Column:
    """Smooth one day's values, using the first as the initial level.

    Raising the initial level by ``d`` raises the final level by ``d * memory`` and changes the sum
    of squared errors to ``squares - 2 * d * cross + d * d * memory_squares``.
    """

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        decay = state["memory"]
        return _named_struct(
            level=state["level"] + alpha * error,
            memory=decay * (1 - alpha),
            squares=state["squares"] + error * error,
            cross=state["cross"] + error * decay,
            memory_squares=state["memory_squares"] + decay * decay,
        )

    zero = lit(0.0)
    initial_state = _named_struct(
        level=values[0], memory=lit(1.0), squares=zero, cross=zero, memory_squares=zero
    )
    return aggregate(values, initial_state, update_state)


def _combine_smoothed_days(days: Column) -> Column:
    """Combine ordered daily summaries into the final ``level`` and sum of squared errors."""

    def merge_day(state: Column, day: Column) -> Column:
        day_fit = day["alone"]
        offset = state["level"] - day["first_value"]
        correction = offset * (
            offset * day_fit["memory_squares"] - 2 * day_fit["cross"]
        )
        return _named_struct(
            level=day_fit["level"] + offset * day_fit["memory"],
            squares=state["squares"] + day_fit["squares"] + correction,
        )

    return aggregate(
        days, _named_struct(level=days[0]["first_value"], squares=lit(0.0)), merge_day
    )


def smoothing_forecast(
    gold: DataFrame, alphas: Sequence[float] = SMOOTHING_FACTORS
) -> DataFrame:
    """Return each road's best alpha (the smallest, on a tie), its RMSE and the predicted index."""
    daily_df = (
        get_road_series(gold, [INDEX_COL])
        .filter(f"{INDEX_COL} IS NOT NULL")
        .groupBy("road_id", expr("date(window_start) AS day"))
        .agg(
            sort_array(collect_list(struct("window_start", INDEX_COL)))[
                INDEX_COL
            ].alias("values")
        )
        .withColumn("alpha", explode(lit(list(alphas))))
    )
    values = col("values")
    daily_summary = _named_struct(
        day=col("day"), first_value=values[0], alone=_smooth_day(values, col("alpha"))
    )
    fits_df = (
        daily_df.groupBy("road_id", "alpha")
        .agg(
            F.sum(size(values)).alias("value_count"),
            sort_array(collect_list(daily_summary)).alias("days"),
        )
        .filter("value_count >= 2")
        .withColumn("fit", _combine_smoothed_days(col("days")))
        .selectExpr(
            "road_id",
            "value_count",
            "alpha",
            "fit.level",
            "fit.squares / (value_count - 1) AS mse",
        )
    )
    min_mse = F.min("mse").over(Window.partitionBy("road_id"))
    return (
        fits_df.withColumn("excess", col("mse") - min_mse)
        .filter(col("excess") <= TIE_TOLERANCE)
        .groupBy("road_id", "value_count")
        .agg(
            F.min("alpha").alias("alpha"),
            sqrt(min_by("mse", "alpha")).alias("rmse"),
            min_by("level", "alpha").alias("predicted_congestion_index"),
        )
    )

"""Recursive multi-step forecasting, which feeds a one-step model's predictions back as inputs.

Each step changes the features of the next, so each runs as one Spark job over the series tails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tailback.errors import InvalidSetting
from tailback.functions.clock import WINDOW_SECONDS, add_seconds
from tailback.functions.numbers import clamp
from tailback.models.store import Forecaster
from tailback.operators.examples import HORIZON_SECONDS
from tailback.operators.recent import series_ends, serving_inputs
from tailback.operators.scaling import unscaled
from tailback.schemas import INDEX_COL, SPEED_COL
from tailback.session import materialize

STEPS = HORIZON_SECONDS // WINDOW_SECONDS


def recursive_forecast(
    series: DataFrame, forecaster: Forecaster, steps: int = STEPS
) -> DataFrame:
    """Forecast each road's unscaled index for ``steps`` windows, forward-filling its last speed."""
    if steps < 1:
        raise InvalidSetting(f"a forecast needs at least one step, not {steps}")
    _, model, scaler = forecaster
    history_df = materialize(series_ends(series).withColumn("steps_ahead", lit(0)))
    for step in range(1, steps + 1):
        scored_df = model.score(serving_inputs(history_df, scaler)).filter(
            "predicted IS NOT NULL"
        )
        next_step_df = scored_df.select(
            "road_id",
            add_seconds(col("last_update"), WINDOW_SECONDS).alias("window_start"),
            col("current_speed").alias(SPEED_COL),
            clamp(unscaled(col("predicted"))).alias(INDEX_COL),
            lit(step).alias("steps_ahead"),
        )
        history_df = materialize(history_df.unionByName(next_step_df))
    return history_df.filter("steps_ahead > 0").selectExpr(
        "road_id",
        "steps_ahead AS step",
        "window_start AS predicted_timestamp",
        f"{INDEX_COL} AS predicted_congestion_index",
    )

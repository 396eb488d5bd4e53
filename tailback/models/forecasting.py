"""Batch forecasting for all roads, and handling of forecast requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tailback import schemas
from tailback.functions import clock
from tailback.models.base import score_models
from tailback.models.store import DEFAULT_MODEL, Forecaster
from tailback.operators import recent
from tailback.operators.examples import HORIZON_SECONDS, build_serving_examples
from tailback.operators.joins import salted_join
from tailback.operators.scaling import Scaler, unscaled
from tailback.session import materialize
from tailback.sources.frames import create_empty_df

PERSISTENCE = "persistence"
LOGGED_DECIMALS = 6
INPUT_BUILDERS = {"serving": recent.serving_inputs, "training": recent.training_inputs}

BACKTEST_SCHEMA = (
    "model string, road_id string, target_ts timestamp_ntz, actual double, "
    "predicted_scaled double, predicted double"
)


def score_all(
    forecasters: Sequence[Forecaster], build_inputs: Callable[[Scaler], DataFrame]
) -> DataFrame:
    """Score each input with each forecaster, adding ``model``, ``predicted``, ``fixed_confidence``.

    Forecasters that share a scaler are scored in a single pass over its inputs.
    """
    scored_dfs = []
    for scaler in dict.fromkeys(forecaster.scaler for forecaster in forecasters):
        inputs_df, models, output_structs = build_inputs(scaler), {}, []
        passthrough_cols = [name for name in inputs_df.columns if name != "inputs"]
        for i, (name, model, model_scaler) in enumerate(forecasters):
            if model_scaler == scaler:
                models[f"output_{i}"] = model
                output_structs.append(
                    struct(
                        lit(name).alias("model"),
                        col(f"output_{i}").alias("predicted"),
                        lit(model.confidence).cast("double").alias("fixed_confidence"),
                    )
                )
        scored_dfs.append(
            score_models(inputs_df, models).select(
                *passthrough_cols, inline(array(*output_structs))
            )
        )
    return reduce(DataFrame.unionByName, scored_dfs).filter("predicted IS NOT NULL")


def _as_forecasts(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "road_id",
        "model",
        clock.add_seconds(col("last_update"), HORIZON_SECONDS).alias(
            "predicted_timestamp"
        ),
        greatest("predicted", lit(0.0)).alias("predicted_congestion_index"),
        "current_congestion_index",
        "current_speed",
        "last_update",
        coalesce("fixed_confidence", "confidence_score").alias("confidence_score"),
    )


def forecast(
    series: DataFrame,
    forecasters: Sequence[Forecaster],
    fill_mode: str = "serving",
    inverse_scale: bool = False,
) -> DataFrame:
    """Return each forecaster's forecast for every scorable road, timestamped five minutes ahead.

    Models predict the *scaled* index, which is returned unless ``inverse_scale`` is set.
    ``fill_mode`` is 'serving' or 'training'.
    """
    if not forecasters:
        return create_empty_df(series.sparkSession, schemas.FORECASTS)
    scored_df = score_all(
        forecasters, lambda scaler: INPUT_BUILDERS[fill_mode](series, scaler)
    )
    if inverse_scale:
        scored_df = scored_df.withColumn("predicted", unscaled(col("predicted")))
    return _as_forecasts(scored_df)


def as_log_entries(forecasts: DataFrame) -> DataFrame:
    """Round forecasts so that recomputing them gives identical rows, and add a ``forecast_id``."""
    cols_to_round = ("predicted_congestion_index", "confidence_score")
    rounded_df = forecasts.withColumns(
        {name: F.round(name, LOGGED_DECIMALS) for name in cols_to_round}
    )
    return rounded_df.select(xxhash64(*rounded_df.columns).alias("forecast_id"), "*")


def persistence_forecast(series: DataFrame) -> DataFrame:
    """Return the naive baseline forecast, which carries the current index forward."""
    baseline_df = recent.present_state(series).selectExpr(
        "*",
        f"'{PERSISTENCE}' AS model",
        "current_congestion_index AS predicted",
        "double(NULL) AS fixed_confidence",
    )
    return _as_forecasts(baseline_df)


def with_forecast_status(
    series: DataFrame, forecasts: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return a ``status`` per road and model, with a forecast if and only if it is 'ok'."""
    model_col = explode(lit(list(model_names)).cast("array<string>")).alias("model")
    pairs_df = recent.road_facts(series).select("road_id", "status", model_col)
    status = expr(
        "if(status = 'ok' AND predicted_timestamp IS NULL, 'not_trained', status)"
    )
    return pairs_df.join(forecasts, ["road_id", "model"], "left").withColumn(
        "status", status
    )


def _forecast_pairs(
    pairs_df: DataFrame, series: DataFrame, forecasters: Sequence[Forecaster]
) -> DataFrame:
    """Compute forecasts for only the given (``road_id``, ``model``) pairs."""
    requested_df = pairs_df.groupBy("road_id").agg(collect_set("model").alias("wanted"))
    inputs_by_scaler = {
        scaler: materialize(
            recent.serving_inputs(series, scaler).join(requested_df, "road_id")
        )
        for scaler in dict.fromkeys(forecaster.scaler for forecaster in forecasters)
    }

    def run_forecaster(forecaster: Forecaster) -> DataFrame:
        inputs_df = inputs_by_scaler[forecaster.scaler].filter(
            array_contains("wanted", forecaster.name)
        )
        return _as_forecasts(score_all([forecaster], lambda scaler: inputs_df))

    empty_df = create_empty_df(series.sparkSession, schemas.FORECASTS)
    return reduce(DataFrame.unionByName, map(run_forecaster, forecasters), empty_df)


def answer_forecast_requests(
    requests: DataFrame, series: DataFrame, forecasters: Sequence[Forecaster]
) -> DataFrame:
    """Return a ``status`` per forecast request, with a forecast if and only if it is 'ok'.

    Each requested (road, model) pair is scored once. Per-road models report 'not_trained' for
    roads they were not trained on.
    """
    predict_requests = requests.filter("endpoint = 'predict'").selectExpr(
        "request_id", "road_id", f"coalesce(model_name, '{DEFAULT_MODEL}') AS model"
    )
    model_names = [forecaster.name for forecaster in forecasters]
    forecasts = _forecast_pairs(
        predict_requests.filter(col("model").isin(model_names)), series, forecasters
    )
    results_df = with_forecast_status(series, forecasts, model_names)
    status = when(~col("model").isin(model_names), "unknown_model").otherwise(
        coalesce("status", lit("no_data"))
    )
    joined_df = salted_join(
        predict_requests, results_df, ["road_id", "model"], "request_id", how="left"
    )
    return joined_df.withColumn("status", status).select(
        "request_id", *results_df.columns
    )


def backtest(series: DataFrame, forecasters: Sequence[Forecaster]) -> DataFrame:
    """Return each forecaster's predictions and the actual values over every road's test period."""
    if not forecasters:
        return create_empty_df(series.sparkSession, BACKTEST_SCHEMA)
    scored_df = score_all(
        forecasters,
        lambda scaler: build_serving_examples(series, scaler).filter("split = 'test'"),
    )
    return scored_df.select(
        "model",
        "road_id",
        "target_ts",
        col("target_index").alias("actual"),
        col("predicted").alias("predicted_scaled"),
        unscaled(col("predicted")).alias("predicted"),
    )

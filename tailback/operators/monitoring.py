"""Model monitoring: forecast accuracy, training-serving skew and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tailback.functions.congestion import category
from tailback.functions.numbers import TIE_TOLERANCE, TOLERANCE, regression_metrics
from tailback.operators.features import (
    FEATURE_ARRAY_SQL,
    FEATURES,
    build_training_and_serving_features,
    build_serving_features,
)
from tailback.operators.scaling import SharedScaler, feature_name
from tailback.operators.series import get_road_series
from tailback.schemas import INDEX_COL

MIN_FORECASTS_FOR_RANKING = 5
# Lower bounds of the confidence bands, in percent. The last band also includes all lower scores.
CONFIDENCE_BANDS = (90, 80, 70, 60, 50)

_PREDICTION_COL = "predicted_congestion_index"


def compute_error_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the example count, MAE, RMSE and R2 of ``predicted`` against ``actual`` per group."""
    return predictions.groupBy(*keys).agg(
        count("*").alias("example_count"),
        *regression_metrics(col("actual"), col("predicted")),
    )


def join_actuals(
    forecast_log: DataFrame, gold: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate logged forecasts and join each to the ``actual`` index of its target window.

    A left join keeps forecasts whose target window is missing or has a null index.
    """
    actuals = (
        get_road_series(gold, [INDEX_COL])
        .selectExpr(
            "road_id", "window_start AS predicted_timestamp", f"{INDEX_COL} AS actual"
        )
        .filter("actual IS NOT NULL")
    )
    return forecast_log.distinct().join(
        actuals, ["road_id", "predicted_timestamp"], how
    )


def daily_accuracy(forecast_log: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute daily error metrics per model, along with the MAE of a persistence baseline."""
    actual = col("actual")
    predicted = col(_PREDICTION_COL)
    return (
        join_actuals(forecast_log, gold, "left")
        .groupBy("model", expr("date(predicted_timestamp) AS forecast_date"))
        .agg(
            count("*").alias("forecast_count"),
            count(actual).alias("matched_count"),
            avg(predicted - actual).alias("bias"),
            *regression_metrics(actual, predicted),
            avg(F.abs(col("current_congestion_index") - actual)).alias(
                "persistence_mae"
            ),
        )
    )


def best_model_per_road(
    forecast_log: DataFrame,
    gold: DataFrame,
    min_forecasts: int = MIN_FORECASTS_FOR_RANKING,
) -> DataFrame:
    """Return the model with the lowest MAE for each road, breaking ties by model name."""
    by_road = Window.partitionBy("road_id")
    candidates = (
        join_actuals(forecast_log, gold)
        .groupBy("road_id", "model")
        .agg(
            expr(f"avg(abs({_PREDICTION_COL} - actual)) AS mae"),
            count("*").alias("matched_count"),
        )
        .filter(col("matched_count") >= min_forecasts)
        .withColumn("is_best", col("mae") - F.min("mae").over(by_road) <= TIE_TOLERANCE)
    )
    best_model = F.min(when(col("is_best"), struct("model", "mae", "matched_count")))
    return (
        candidates.groupBy("road_id")
        .agg(
            best_model.alias("winner"), count("*").cast("int").alias("competitor_count")
        )
        .select("road_id", "winner.*", "competitor_count")
    )


def category_confusion(forecast_log: DataFrame, gold: DataFrame) -> DataFrame:
    """Build each model's confusion matrix, with shares normalized by actual category."""
    total = F.sum("forecast_count").over(Window.partitionBy("model", "actual_level"))
    return (
        join_actuals(forecast_log, gold)
        .groupBy(
            "model",
            category(col("actual")).alias("actual_level"),
            category(col(_PREDICTION_COL)).alias("predicted_level"),
        )
        .agg(count("*").alias("forecast_count"))
        .withColumn("share", col("forecast_count") / total)
    )


def confidence_calibration(forecast_log: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute error metrics per model and confidence band."""
    *upper_bands, lowest_band = CONFIDENCE_BANDS
    cases = " ".join(
        f"WHEN confidence_score >= {band / 100}D THEN {band}" for band in upper_bands
    )
    return (
        join_actuals(forecast_log, gold)
        .groupBy(
            "model", expr(f"CASE {cases} ELSE {lowest_band} END AS confidence_band")
        )
        .agg(
            count("*").alias("forecast_count"),
            avg("confidence_score").alias("mean_confidence"),
            *regression_metrics(col("actual"), col(_PREDICTION_COL)),
        )
        .drop("r2")
    )


def train_serve_skew(gold: DataFrame) -> DataFrame:
    """Compare feature values under training and serving imputation.

    Reports the number of differing rows and roads and the maximum difference for each feature.
    """
    values = build_training_and_serving_features(gold).selectExpr(
        "road_id", "serving", "posexplode(training) AS (feature_no, trained)"
    )
    training_value = col("trained")
    serving_value = expr("serving[feature_no]")
    abs_diff = F.abs(training_value - serving_value)
    differs = coalesce(
        abs_diff > TOLERANCE, training_value.isNull() != serving_value.isNull()
    )
    per_road = values.groupBy("feature_no", "road_id").agg(
        count("*").alias("row_count"),
        count_if(differs).alias("differing_rows"),
        F.max(when(differs, abs_diff)).alias("max_difference"),
    )
    # Add zero rows so that every feature is reported, even for empty input.
    zeros = gold.sparkSession.range(len(FEATURES), numPartitions=1).selectExpr(
        "int(id) AS feature_no",
        "0L AS row_count",
        "0L AS differing_rows",
        "0D AS max_difference",
    )
    return (
        per_road.unionByName(zeros, allowMissingColumns=True)
        .groupBy(feature_name("feature_no"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("differing_rows").alias("differing_rows"),
            count_if(col("differing_rows") > 0).alias("differing_roads"),
            F.max("max_difference").alias("max_difference"),
        )
    )


def scaler_drift(gold: DataFrame, scaler: SharedScaler) -> DataFrame:
    """Count the values outside the scaler's fitted range, per day and feature."""
    values = build_serving_features(gold).selectExpr(
        "date(window_start) AS window_date",
        f"posexplode({FEATURE_ARRAY_SQL}) AS (feature_no, value)",
    )
    value = col("value")
    feature_no = col("feature_no")
    lower_bound = lit(list(scaler.lows))[feature_no]
    upper_bound = lit(list(scaler.highs))[feature_no]
    counts = values.groupBy("window_date", "feature_no").agg(
        count(value).alias("value_count"),
        count_if(lower_bound - value > TOLERANCE).alias("below_count"),
        count_if(value - upper_bound > TOLERANCE).alias("above_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return counts.select("window_date", feature_name("feature_no"), *counts.columns[2:])

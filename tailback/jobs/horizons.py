"""Forecasters with no look-ahead in their features, evaluated as they would run in production."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tailback.functions import clock
from tailback.functions.numbers import clamp
from tailback.jobs.results import JobResult, finish_job, log, metrics_report
from tailback.models.base import Model
from tailback.models.regressors import fit_linear
from tailback.models.store import ModelStore
from tailback.operators import examples
from tailback.operators.series import (
    get_latest_rows,
    drop_overlap_rows,
    get_road_series,
)
from tailback.schemas import INDEX_COL
from tailback.session import materialize, run_concurrently
from tailback.sources.tables import read_gold

FIVE_MINUTE_MODEL = "Five_Minute"
FIVE_MINUTE_FORECAST_SCHEMA = (
    "road_id string, last_update timestamp_ntz, predicted_timestamp timestamp_ntz, "
    "current_congestion_index double, predicted_congestion_index double"
)


def _predict_index(model: Model, df: DataFrame) -> DataFrame:
    scored = model.score(df).withColumn("predicted", clamp(col("predicted")))
    return scored.drop("inputs").withColumnRenamed("target", "actual")


def _empty_predictions(df: DataFrame) -> DataFrame:
    log.warning("too few windows to both train and test; nothing was predicted")
    return df.limit(0).selectExpr("*", "target AS actual", "double(NULL) AS predicted")


def train_five_minute_forecaster(
    spark: SparkSession, gold: str, models: str
) -> JobResult:
    """Train, save and evaluate a model with a true five-minute forecast horizon."""
    dataset = materialize(
        examples.build_horizon_examples(
            get_road_series(read_gold(spark, gold), [INDEX_COL])
        )
    )
    train_df = dataset.filter("split = 'train'")
    test_df = dataset.filter("split = 'test'")
    has_training_data = not train_df.isEmpty()
    if has_training_data:
        model = fit_linear(train_df)
        ModelStore(spark, models).save(FIVE_MINUTE_MODEL, model)
        predictions = materialize(_predict_index(model, test_df))
    else:
        predictions = _empty_predictions(test_df)
    df = predictions.select(
        "road_id",
        "last_update",
        "predicted_timestamp",
        "current_congestion_index",
        "actual",
        "predicted",
    )
    metrics = metrics_report(df)
    return finish_job(
        "train five-minute forecaster", df, trained=has_training_data, metrics=metrics
    )


def forecast_five_minutes(spark: SparkSession, gold: str, models: str) -> JobResult:
    """Forecast each road's unscaled index five minutes after its latest non-null value."""
    model = ModelStore(spark, models).load(FIVE_MINUTE_MODEL)
    history = get_road_series(read_gold(spark, gold), [INDEX_COL]).filter(
        f"{INDEX_COL} IS NOT NULL"
    )
    inputs = examples.build_horizon_inputs(get_latest_rows(history, examples.LOOKBACK))
    df = _predict_index(
        model, drop_overlap_rows(inputs).filter("position = series_length")
    ).select(
        "road_id",
        col("window_start").alias("last_update"),
        clock.add_seconds(col("window_start"), examples.HORIZON_SECONDS).alias(
            "predicted_timestamp"
        ),
        col(INDEX_COL).alias("current_congestion_index"),
        col("predicted").alias("predicted_congestion_index"),
    )
    return finish_job("forecast five minutes", df, model=FIVE_MINUTE_MODEL)


def walk_forward(spark: SparkSession, gold: str, test_days: int = 3) -> JobResult:
    """Run walk-forward validation: forecast each recent day with a model trained on prior days."""
    dataset = materialize(
        examples.build_next_step_examples(
            get_road_series(read_gold(spark, gold), [INDEX_COL])
        )
    )
    latest_dates = (
        dataset.select("day")
        .distinct()
        .orderBy(desc("day"))
        .limit(test_days + 1)
        .collect()
    )
    # Skip the earliest date: it is either outside the test period or has no prior training data.
    test_dates = [row.day for row in latest_dates[:-1]]

    def predict_day(day: datetime.date) -> DataFrame:
        model = fit_linear(dataset.filter(col("day") < day))
        return _predict_index(model, dataset.filter(col("day") == day))

    if test_dates:
        daily_predictions = run_concurrently(
            spark, [partial(predict_day, day) for day in test_dates]
        )
        predictions = materialize(reduce(DataFrame.unionByName, daily_predictions))
    else:
        predictions = _empty_predictions(dataset)
    df = predictions.selectExpr(
        "road_id",
        "target_ts",
        "day AS test_date",
        "previous_index",
        "actual",
        "predicted",
    )
    return finish_job("walk forward", df, metrics=metrics_report(df, "test_date"))

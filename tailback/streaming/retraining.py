"""Retrain as new gold data arrives, replacing the saved model only if the candidate is better."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tailback.functions.numbers import TIE_TOLERANCE
from tailback.models.base import Model
from tailback.models.fitting import (
    LINEAR,
    TrainingSet,
    TrainingSettings,
    check_names,
    fit,
)
from tailback.models.store import ModelStore
from tailback.operators.examples import build_comparison_examples
from tailback.operators.scaling import fit_ranges, unscaled
from tailback.operators.series import get_road_series
from tailback.sources.frames import create_small_df
from tailback.sources.parquet import ParquetTable
from tailback.sources.tables import read_gold, stream_gold
from tailback.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    log,
    start_foreach_batch,
)

HOURLY = TriggerConfig(seconds=3600)


def retraining_log(
    spark: SparkSession, models: str, model: str = LINEAR
) -> ParquetTable:
    """Return the log table with one row per retraining attempt.

    Both RMSE values are in unscaled units and computed on the same test examples.
    """
    schema = (
        "attempt int, model string, new_rows bigint, training_examples bigint, "
        "compared_examples bigint, candidate_rmse double, saved_rmse double, replaced boolean"
    )
    return ParquetTable(spark, f"{models}/_reports/retraining/{model}", schema)


def _compute_test_errors(
    model: Model, examples: DataFrame, error_col: str
) -> DataFrame:
    error = unscaled(col("predicted")) - col("target_index")
    predictions = model.score(examples.filter("split = 'test'"))
    return predictions.select("road_id", "target_ts", error.alias(error_col))


def _compute_saved_model_errors(model: Model, examples: DataFrame) -> DataFrame:
    """Compute the saved model's test errors using its own scaler, as at serving time."""
    scorable_df = examples.filter("rival IS NOT NULL")
    rescaled_df = scorable_df.selectExpr(
        "* EXCEPT (inputs, index_low, index_span, rival)", "rival.*"
    )
    return _compute_test_errors(model, rescaled_df, "saved")


def _compare_models(
    candidate_errors: DataFrame, saved_errors: DataFrame | None
) -> dict[str, Any]:
    """Compute each model's RMSE on the test examples that both can score."""
    if saved_errors is None:
        errors = candidate_errors.withColumn("saved", lit(None).cast("double"))
    else:
        errors = candidate_errors.join(saved_errors, ["road_id", "target_ts"]).dropna()
    (row,) = errors.selectExpr(
        "count(candidate) AS compared_examples",
        "sqrt(avg(candidate * candidate)) AS candidate_rmse",
        "sqrt(avg(saved * saved)) AS saved_rmse",
    ).collect()
    return row.asDict()


def _attempt_retraining(
    series: DataFrame,
    store: ModelStore,
    model_name: str,
    settings: TrainingSettings,
    batch_token: str,
) -> dict[str, Any] | None:
    """Fit a candidate and save it if it has a lower test RMSE or no saved model exists.

    Return the outcome of the attempt, or ``None`` if there are no training examples.
    """
    if model_name in store.available():
        (saved_forecaster,) = store.forecasters([model_name])
        training_set = TrainingSet.of_examples(
            build_comparison_examples(series, saved_forecaster.scaler)
        )
        saved_errors = _compute_saved_model_errors(
            saved_forecaster.model, training_set.examples
        )
    else:
        training_set = TrainingSet.of(series)
        saved_errors = None
    if not training_set.training_count:
        return None
    staging_store = store.in_progress()
    staging_store.save(model_name, fit(model_name, training_set, settings).model)
    candidate = staging_store.load(model_name)
    outcome = _compare_models(
        _compute_test_errors(candidate, training_set.examples, "candidate"),
        saved_errors,
    )
    saved_rmse = outcome["saved_rmse"]
    is_better = (
        saved_rmse is not None
        and outcome["candidate_rmse"] < saved_rmse - TIE_TOLERANCE
    )
    outcome["replaced"] = saved_errors is None or is_better
    outcome["training_examples"] = training_set.training_count
    if outcome["replaced"]:
        scaler_version = store.save_scaler(fit_ranges(series))
        store.save(
            model_name, candidate, scaler_version, batch=batch_token, outcome=outcome
        )
    return outcome


def start_retraining(
    spark: SparkSession,
    gold: str,
    models: str,
    progress: str,
    pace: TriggerConfig = HOURLY,
    model: str = LINEAR,
    settings: TrainingSettings = TrainingSettings(),
    days: int | None = None,
) -> StreamingQuery:
    """Fit a candidate whenever gold has new rows, and save it if it has a lower test RMSE.

    ``days`` limits the lookback to that many days, counted back from the latest window in the
    micro-batch. This keeps the cost of an attempt constant as the history grows.
    """
    check_names([model])
    store = ModelStore(spark, models)
    attempt_log = retraining_log(spark, models, model)

    def process_batch(batch: MicroBatch) -> None:
        new_row_count, max_window_start = batch.rows.agg(
            count("*"), F.max("window_start")
        ).first()
        if not new_row_count or attempt_log.finish(batch.token):
            return
        metadata = store.notes(model)
        if metadata.get("batch") == batch.token:
            # The stream stopped between saving and logging; recover the outcome from the metadata.
            outcome = metadata["outcome"]
        else:
            start_date = (
                None
                if days is None
                else max_window_start.date() - timedelta(days=days - 1)
            )
            series = get_road_series(read_gold(spark, gold, since=start_date))
            outcome = _attempt_retraining(series, store, model, settings, batch.token)
        if outcome:
            attempt_number = attempt_log.read().count() + 1
            entry = dict(
                outcome, attempt=attempt_number, model=model, new_rows=new_row_count
            )
            row = [entry[column] for column in attempt_log.columns]
            attempt_log.append_once(
                create_small_df(spark, [row], attempt_log.schema), batch.token
            )
            log.info("retraining: %s", entry)

    new_windows = stream_gold(spark, gold, pace.max_files).select("window_start")
    return start_foreach_batch(new_windows, progress, pace, process_batch)

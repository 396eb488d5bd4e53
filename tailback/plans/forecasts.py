"""Forecast queries using baseline methods and the models saved in the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import forecasts
from tailback.models import forecasting, own_trend
from tailback.models.store import RANDOM_FOREST, ExportedModels
from tailback.operators import examples, monitoring, smoothing
from tailback.operators.recent import recent_series
from tailback.operators.series import get_road_series
from tailback.plans.features import NEWEST_INPUTS
from tailback.plans.shared_sql import (
    ROAD_WINDOW_SPEC,
    SERIES_CTE,
    error_metrics_sql,
    fill_nulls_sql,
)
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset

_PRESENT = f"""{NEWEST_INPUTS},
present AS (
    SELECT road_id, max(window_start) AS last_update,
           max(window_start) + INTERVAL 5 MINUTES AS predicted_timestamp,
           arg_max(avg_congestion_index, window_start) AS current_congestion_index,
           arg_max(avg_speed, window_start) AS current_speed,
           greatest(0.5, least(0.95, 1 - stddev_samp(avg_congestion_index))) AS confidence_score
    FROM newest GROUP BY road_id)"""


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's persistence (fallback) forecast, which carries the index forward."""
    return forecasting.persistence_forecast(
        recent_series(Dataset(spark, data_dir).gold())
    )


PERSISTENCE_FORECAST_SQL = f"""
WITH {_PRESENT}
SELECT road_id, 'persistence' AS model, predicted_timestamp,
       greatest(0, current_congestion_index) AS predicted_congestion_index,
       current_congestion_index, current_speed, last_update, confidence_score
FROM present"""


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute persistence error metrics per road and split, as the baseline for other models."""
    predictions = examples.build_persistence_examples(
        get_road_series(Dataset(spark, data_dir).gold())
    )
    return monitoring.compute_error_metrics(predictions, "road_id", "split")


PERSISTENCE_METRICS_SQL = f"""
WITH {SERIES_CTE},
actuals AS (SELECT *, {fill_nulls_sql("avg_congestion_index")} AS actual FROM series),
examples AS (SELECT *, lag(actual) OVER ({ROAD_WINDOW_SPEC}) AS predicted FROM actuals)
SELECT road_id, if(place - 6 <= floor(0.8 * (n - 6)), 'train', 'test') AS split,
       count(*) AS example_count, {error_metrics_sql("actual", "predicted")}
FROM examples WHERE place > 6 AND actual IS NOT NULL GROUP BY 1, 2"""


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's best exponential smoothing factor and the predicted index."""
    return smoothing.smoothing_forecast(Dataset(spark, data_dir).gold())


SMOOTHING_FORECAST_SQL = f"""
WITH {SERIES_CTE},
roads AS (
    SELECT road_id, count(*) AS value_count,
           list([avg_congestion_index, 0] ORDER BY window_start) AS steps
    FROM series WHERE avg_congestion_index IS NOT NULL GROUP BY road_id HAVING count(*) >= 2),
weighted AS (SELECT *, unnest(range(1, 11)) / 10 AS alpha FROM roads),
fits AS (
    SELECT *, list_reduce(steps, lambda state, step: [
                  state[1] + alpha * (step[1] - state[1]), state[2] + (step[1] - state[1]) ** 2
              ]) AS fit
    FROM weighted),
best AS (
    SELECT *, fit[2] / (value_count - 1) AS mse FROM fits
    QUALIFY mse - min(mse) OVER (PARTITION BY road_id) <= 1e-12)
SELECT road_id, value_count, alpha, sqrt(mse) AS rmse, fit[1] AS predicted_congestion_index
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY road_id)"""


def saved_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road with the saved random forest."""
    forest = ExportedModels(spark, data_dir).forecasters([RANDOM_FOREST])
    return forecasting.forecast(recent_series(Dataset(spark, data_dir).gold()), forest)


SAVED_FOREST_FORECAST_SQL = f"""
WITH RECURSIVE {_PRESENT},
inputs AS MATERIALIZED (
    SELECT road_id, unnest(range(126)) AS input_no, unnest(inputs) AS value FROM newest_inputs),
walk AS (
    SELECT road_id, unnest((SELECT list(DISTINCT tree_no) FROM saved_forest)) AS tree_no,
           0 AS node_no
    FROM present
    UNION ALL
    SELECT road_id, tree_no, if(value <= threshold, left_no, right_no)
    FROM walk JOIN saved_forest USING (tree_no, node_no) JOIN inputs USING (road_id, input_no)),
outputs AS (
    SELECT road_id, avg(node_value) AS output
    FROM walk JOIN saved_forest USING (tree_no, node_no) WHERE left_no < 0 GROUP BY road_id)
SELECT road_id, 'Random_Forest' AS model, predicted_timestamp,
       greatest(0, output) AS predicted_congestion_index, current_congestion_index, current_speed,
       last_update, 0.85::DOUBLE AS confidence_score
FROM present JOIN outputs USING (road_id)"""


def saved_network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road with every saved recurrent network."""
    models = ExportedModels(spark, data_dir)
    networks = models.forecasters(list(models.networks))
    return forecasting.forecast(
        recent_series(Dataset(spark, data_dir).gold()), networks
    )


def own_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road with a custom model, stored next to the scaler and loaded by name."""
    dataset = Dataset(spark, data_dir)
    models_dir = new_work_dir(spark, "models")
    spark.read.parquet(dataset.path("saved_scaler")).write.parquet(
        f"{models_dir}/{ExportedModels.SCALER}"
    )
    forecasts.add_own_model(spark, models_dir, "own_trend", own_trend.__file__)
    return forecasts.forecast_roads(
        spark, dataset.gold_path, models_dir, ["own_trend"]
    ).rows


OWN_MODEL_FORECAST_SQL = f"""
WITH {_PRESENT},
steps AS (SELECT *, unnest(range(6)) AS step FROM newest_inputs),
lines AS (
    SELECT road_id, regr_intercept(inputs[21 * step + 2], step)
               + 6 * regr_slope(inputs[21 * step + 2], step) AS output
    FROM steps GROUP BY road_id)
SELECT road_id, 'own_trend' AS model, predicted_timestamp,
       greatest(0, output) AS predicted_congestion_index, current_congestion_index, current_speed,
       last_update, confidence_score
FROM present JOIN lines USING (road_id)"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's next ten windows, feeding predictions back into the saved forest."""
    gold_path = Dataset(spark, data_dir).gold_path
    return forecasts.forecast_steps(spark, gold_path, data_dir, RANDOM_FOREST).rows


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forecast for each request, or the reason it could not be served."""
    dataset = Dataset(spark, data_dir)
    requests_path = dataset.path("api_requests")
    return forecasts.serve_forecast_requests(
        spark, requests_path, dataset.gold_path, data_dir
    ).rows


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's predictions and the actual index over each road's test period."""
    return forecasts.backtest_models(
        spark, Dataset(spark, data_dir).gold_path, data_dir
    ).rows


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-period MAE, RMSE and R-squared per saved model and road, for chart titles."""
    series = get_road_series(Dataset(spark, data_dir).gold())
    predictions = forecasting.backtest(
        series, ExportedModels(spark, data_dir).forecasters()
    )
    return monitoring.compute_error_metrics(predictions, "model", "road_id")


def messages_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, gold and forecasts from the raw messages, and return the forecasts."""
    work_dir = new_work_dir(spark, "batch-chain")
    topic_path = Dataset(spark, data_dir).topic_path
    return forecasts.messages_to_forecast(
        spark,
        topic_path,
        f"{work_dir}/silver",
        f"{work_dir}/gold",
        f"{work_dir}/forecasts",
        models=data_dir,
    ).rows

"""Queries that monitor forecast quality and model input features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.models.store import ExportedModels
from tailback.operators import monitoring
from tailback.plans.features import FEATURE_LIST, FEATURE_ROWS
from tailback.plans.shared_sql import SERIES_CTE, category_sql, error_metrics_sql
from tailback.sources.tables import Dataset

OUTCOMES = f"""{SERIES_CTE},
outcomes AS (
    SELECT f.*, s.avg_congestion_index AS actual, predicted_congestion_index - actual AS error
    FROM (SELECT DISTINCT * FROM forecast_log) f
    LEFT JOIN series s ON f.road_id = s.road_id AND f.predicted_timestamp = s.window_start),
matched AS (FROM outcomes WHERE actual IS NOT NULL)"""

_BY_FEATURE = f"UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({FEATURE_LIST}))"


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for each model from its logged forecasts."""
    dataset = Dataset(spark, data_dir)
    return monitoring.daily_accuracy(dataset.forecast_log(), dataset.gold())


FORECAST_ACCURACY_SQL = f"""
WITH {OUTCOMES}
SELECT model, predicted_timestamp::DATE AS forecast_date, count(*) AS forecast_count,
       count(actual) AS matched_count, avg(error) AS bias,
       {error_metrics_sql("actual", "predicted_congestion_index")},
       avg(abs(current_congestion_index - actual)) AS persistence_mae
FROM outcomes GROUP BY 1, 2"""


def best_model_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest MAE on logged forecasts for each road."""
    dataset = Dataset(spark, data_dir)
    return monitoring.best_model_per_road(dataset.forecast_log(), dataset.gold())


BEST_MODEL_PER_ROAD_SQL = f"""
WITH {OUTCOMES},
competitors AS (
    SELECT road_id, model, avg(abs(error)) AS mae, count(*) AS matched_count
    FROM matched GROUP BY ALL HAVING count(*) >= 5),
best AS (
    SELECT *, (count(*) OVER (PARTITION BY road_id))::INT AS competitor_count
    FROM competitors QUALIFY mae - min(mae) OVER (PARTITION BY road_id) <= 1e-12)
FROM best QUALIFY model = min(model) OVER (PARTITION BY road_id)"""


def forecast_category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix of predicted versus actual congestion categories."""
    dataset = Dataset(spark, data_dir)
    return monitoring.category_confusion(dataset.forecast_log(), dataset.gold())


FORECAST_CATEGORY_CONFUSION_SQL = f"""
WITH {OUTCOMES},
counts AS (
    SELECT model, {category_sql("actual")} AS actual_level,
           {category_sql("predicted_congestion_index")} AS predicted_level, count(*) AS forecast_count
    FROM matched GROUP BY ALL)
SELECT *, forecast_count / sum(forecast_count) OVER (PARTITION BY model, actual_level) AS share
FROM counts"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by confidence score band."""
    dataset = Dataset(spark, data_dir)
    return monitoring.confidence_calibration(dataset.forecast_log(), dataset.gold())


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {OUTCOMES}
SELECT model,
       CASE WHEN confidence_score >= 0.9 THEN 90 WHEN confidence_score >= 0.8 THEN 80
            WHEN confidence_score >= 0.7 THEN 70 WHEN confidence_score >= 0.6 THEN 60
            ELSE 50 END AS confidence_band,
       count(*) AS forecast_count, avg(confidence_score) AS mean_confidence,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM matched GROUP BY ALL"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature training-serving skew caused by differences in null imputation."""
    return monitoring.train_serve_skew(Dataset(spark, data_dir).gold())


TRAIN_SERVE_SKEW_SQL = f"""
WITH {FEATURE_ROWS},
compared AS (
    SELECT road_id, feature_name, abs(t.value - s.value) AS distance,
           (t.value IS NULL) <> (s.value IS NULL) OR distance > 1e-9 AS differs
    FROM (FROM training {_BY_FEATURE}) t
    JOIN (FROM serving {_BY_FEATURE}) s USING (road_id, window_start, feature_name))
SELECT feature_name, count(*) AS row_count, count(*) FILTER (differs) AS differing_rows,
       count(DISTINCT road_id) FILTER (differs) AS differing_roads,
       coalesce(max(distance) FILTER (differs), 0) AS max_difference
FROM compared GROUP BY feature_name"""


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature values outside the saved scaler's ranges per day, as a signal to retrain."""
    scaler = ExportedModels(spark, data_dir).scaler
    return monitoring.scaler_drift(Dataset(spark, data_dir).gold(), scaler)


SCALER_DRIFT_SQL = f"""
WITH {FEATURE_ROWS}
SELECT window_start::DATE AS window_date, feature_name, count(value) AS value_count,
       count(*) FILTER (data_min - value > 1e-9) AS below_count,
       count(*) FILTER (value - data_max > 1e-9) AS above_count,
       min(value) AS min_value, max(value) AS max_value
FROM (FROM serving {_BY_FEATURE}) JOIN saved_scaler USING (feature_name) GROUP BY ALL"""

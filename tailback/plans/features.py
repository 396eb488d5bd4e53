"""Queries that prepare model inputs: features, scaling, examples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import training
from tailback.models.store import ExportedModels
from tailback.operators import examples, features, recent, scaling
from tailback.operators.features import (
    CHANGE_AND_STD_FEATURES,
    FEATURES,
    TREND_FEATURES,
)
from tailback.operators.series import get_road_series
from tailback.plans.shared_sql import (
    ROAD_WINDOW_SPEC,
    SERIES_CTE,
    fill_nulls_sql,
    in_rush,
)
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset

_ROLLING = ", ".join(
    f"{agg_func}({measure}) OVER ({ROAD_WINDOW_SPEC} ROWS {window_size - 1} PRECEDING) "
    f"AS {prefix}_rolling_{statistic}_{window_size}"
    for prefix, measure in (
        ("speed", "avg_speed"),
        ("congestion", "avg_congestion_index"),
    )
    for statistic, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    for window_size in (3, 6)
)
_FILLABLE = ("avg_speed", "avg_congestion_index", *TREND_FEATURES)
_TRAINING_FILL = ", ".join(f"{fill_nulls_sql(name)} AS {name}" for name in _FILLABLE)
_SERVING_FILL = ", ".join(
    f"{f'coalesce({name}, 0)' if name in CHANGE_AND_STD_FEATURES else fill_nulls_sql(name)} AS {name}"
    for name in _FILLABLE
)
FEATURE_LIST = ", ".join(f'"{name}"' for name in FEATURES)

FEATURE_ROWS = f"""{SERIES_CTE},
unfilled AS (
    SELECT *, hour(window_start)::INT AS hour, minute(window_start)::INT AS minute,
           (isodow(window_start) - 1)::INT AS day_of_week, (day_of_week >= 5)::INT AS is_weekend,
           {in_rush("window_start")}::INT AS is_rush_hour,
           sin(2 * pi() * "hour" / 24) AS time_sin, cos(2 * pi() * "hour" / 24) AS time_cos,
           sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
           avg_speed - lag(avg_speed) OVER ({ROAD_WINDOW_SPEC}) AS speed_change,
           avg_congestion_index - lag(avg_congestion_index) OVER ({ROAD_WINDOW_SPEC}) AS congestion_change,
           {_ROLLING}
    FROM series),
training AS (SELECT * REPLACE ({_TRAINING_FILL}) FROM unfilled),
serving AS (SELECT * REPLACE ({_SERVING_FILL}) FROM unfilled)"""

NEWEST_INPUTS = f"""{FEATURE_ROWS},
newest AS (
    FROM serving
    WHERE n >= 6 AND place > n - 6 AND avg_speed IS NOT NULL AND avg_congestion_index IS NOT NULL),
newest_inputs AS (
    SELECT road_id, min(window_start) AS first_ts, max(window_start) AS last_update,
           list((value - data_min) / if(data_max = data_min, 1, data_max - data_min)
                ORDER BY window_start, feature_no) AS inputs
    FROM newest UNPIVOT (value FOR feature_name IN ({FEATURE_LIST}))
    JOIN saved_scaler USING (feature_name)
    GROUP BY road_id)"""


def _scaled_features_sql(fit_condition: str = "true") -> str:
    def scale_feature_sql(name: str) -> str:
        agg_suffix = f'("{name}") FILTER ({fit_condition}) OVER (PARTITION BY road_id)'
        span = f"(max{agg_suffix} - min{agg_suffix})"
        return f'("{name}" - min{agg_suffix})::DOUBLE / if({span} < 1e-9, 1, {span}) AS "{name}"'

    return ", ".join(map(scale_feature_sql, FEATURES))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day and day-of-week features for each window."""
    return features.calendar_features(Dataset(spark, data_dir).gold())


CALENDAR_FEATURES_SQL = f"""
WITH {FEATURE_ROWS}
SELECT road_id, window_start, "hour", "minute", day_of_week, is_weekend, is_rush_hour,
       time_sin, time_cos, day_sin, day_cos
FROM unfilled"""


def change_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's lag differences and rolling statistics, without filling nulls."""
    return features.build_trend_features(Dataset(spark, data_dir).gold())


CHANGE_ROLLING_FEATURES_SQL = f"""
WITH {FEATURE_ROWS} SELECT road_id, window_start, {", ".join(TREND_FEATURES)} FROM unfilled"""


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's series with missing measures backfilled, then forward-filled."""
    return features.fill_missing_measures(Dataset(spark, data_dir).gold())


FILLED_SERIES_SQL = f"""
WITH {SERIES_CTE},
both_versions AS (
    SELECT road_id, window_start, [avg_speed, avg_congestion_index, mean_congestion_level] AS raw,
           [{fill_nulls_sql("avg_speed")}, {fill_nulls_sql("avg_congestion_index")},
            {fill_nulls_sql("mean_congestion_level")}] AS done
    FROM series)
SELECT road_id, window_start, done[1] AS avg_speed, done[2] AS avg_congestion_index,
       done[3] AS mean_congestion_level, (list_count(done) - list_count(raw))::INT AS filled_count
FROM both_versions"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 model features for each window, using the training null-fill strategy."""
    return features.training_features(Dataset(spark, data_dir).gold())


TRAINING_FEATURES_SQL = f"""
WITH {FEATURE_ROWS} SELECT road_id, window_start, {FEATURE_LIST} FROM training"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 model features for each window, using the serving null-fill strategy."""
    return features.build_serving_features(Dataset(spark, data_dir).gold())


SERVING_FEATURES_SQL = f"""
WITH {FEATURE_ROWS} SELECT road_id, window_start, {FEATURE_LIST} FROM serving"""


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the per-road feature ranges, then reload and return them."""
    gold_path = Dataset(spark, data_dir).gold_path
    return training.fit_scaler(spark, gold_path, new_work_dir(spark, "models")).rows


SCALER_FIT_SQL = f"""
WITH {FEATURE_ROWS}
SELECT road_id, feature_name, list_position({list(FEATURES)}, feature_name) - 1 AS feature_no,
       min(value) AS data_min, max(value) AS data_max
FROM training UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({FEATURE_LIST}))
GROUP BY ALL"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training features, min-max scaled per road."""
    series = get_road_series(Dataset(spark, data_dir).gold())
    return scaling.to_scaled_table(scaling.build_self_scaled_rows(series))


SCALED_FEATURES_SQL = f"""
WITH {FEATURE_ROWS} SELECT road_id, window_start, {_scaled_features_sql()} FROM training"""


def lookback_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-step sequences of scaled features, with the next scaled index as the target."""
    sequences = examples.build_lookback_examples(
        get_road_series(Dataset(spark, data_dir).gold())
    )
    return sequences.select("road_id", "target_ts", "first_ts", "inputs", "target")


LOOKBACK_SEQUENCES_SQL = f"""
WITH {FEATURE_ROWS},
scaled AS (SELECT road_id, window_start, place, {_scaled_features_sql()} FROM training)
SELECT road_id, window_start AS target_ts, lag(window_start, 6) OVER ({ROAD_WINDOW_SPEC}) AS first_ts,
       flatten(list([{FEATURE_LIST}]) OVER ({ROAD_WINDOW_SPEC} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
           AS inputs,
       avg_congestion_index AS target
FROM scaled WHERE list_count([{FEATURE_LIST}]) = 21
QUALIFY first_ts IS NOT NULL"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each road's examples chronologically into 80% train and 20% test."""
    return examples.chronological_split(
        get_road_series(Dataset(spark, data_dir).gold())
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {SERIES_CTE}
SELECT road_id, window_start AS target_ts, place - 6 AS example_no,
       if(place - 6 <= floor(0.8 * (n - 6)), 'train', 'test') AS split
FROM series WHERE place > 6"""


def leak_free_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features with ranges fitted on the training split only, to avoid data leakage."""
    return examples.build_leak_free_features(
        get_road_series(Dataset(spark, data_dir).gold())
    )


LEAK_FREE_SCALING_SQL = f"""
WITH {FEATURE_ROWS},
divided AS (
    SELECT *, if(place - 6 <= floor(0.8 * (n - 6)), 'train', 'test') AS split
    FROM serving WHERE floor(0.8 * (n - 6)) >= 1)
SELECT road_id, window_start, split, {_scaled_features_sql("split = 'train'")} FROM divided"""


def inference_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's latest six steps as model input, scaled with the saved scaler."""
    series = recent.recent_series(Dataset(spark, data_dir).gold())
    inputs = recent.serving_inputs(series, ExportedModels(spark, data_dir).scaler)
    return inputs.select("road_id", "first_ts", "last_update", "inputs")


INFERENCE_WINDOWS_SQL = f"WITH {NEWEST_INPUTS} FROM newest_inputs"


def unscorable_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads that cannot be scored, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    return recent.unscorable_roads(
        get_road_series(dataset.gold()), dataset.road_points()
    )


UNSCORABLE_ROADS_SQL = f"""
WITH {SERIES_CTE},
roads AS (
    SELECT road_id, count(*) AS n, max(window_start) AS last_update,
           least(count(avg_speed), count(avg_congestion_index)) AS fewest_values
    FROM series GROUP BY road_id)
SELECT coalesce(road_id, segment_id) AS road_id,
       CASE WHEN n IS NULL THEN 'no_data' WHEN n < 6 THEN 'not_enough_data'
            WHEN fewest_values = 0 THEN 'no_values' END AS reason,
       coalesce(n, 0) AS window_count, last_update, segment_id IS NOT NULL AS listed
FROM roads FULL JOIN road_points ON road_id = segment_id WHERE reason IS NOT NULL"""

"""Queries that run a streaming view over all available input and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.plans.monitoring import OUTCOMES
from tailback.plans.shared_sql import (
    ROAD_WINDOW_SPEC,
    GOLD_CTE,
    READINGS_CTE,
    SERIES_CTE,
    category_sql,
)
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset
from tailback.streaming import (
    activity,
    alerts,
    feed,
    forecasts,
    outcomes,
    sessions,
    system,
)
from tailback.streaming.runner import AVAILABLE_NOW, await_queries


def _make_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work_dir = new_work_dir(spark, purpose)
    return f"{work_dir}/output", f"{work_dir}/progress"


def live_update_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dashboard update messages and return the latest entry for each road."""
    gold_path = Dataset(spark, data_dir).gold_path
    messages_path, checkpoint_dir = _make_stream_paths(spark, "feed")
    await_queries(
        feed.start_update_feed(
            spark, gold_path, messages_path, checkpoint_dir, AVAILABLE_NOW
        )
    )
    return feed.get_latest_published_entries(spark, messages_path)


LIVE_UPDATE_FEED_STREAM_SQL = f"""
WITH {SERIES_CTE}
SELECT road_id, strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS timestamp, avg_speed,
       avg_congestion_index, {category_sql("avg_congestion_index")} AS congestion_level
FROM series WHERE place = n"""


def update_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial feed snapshot for new subscribers, with one entry per road."""
    return feed.build_feed_entries(Dataset(spark, data_dir).gold())


UPDATE_FEED_SNAPSHOT_SQL = LIVE_UPDATE_FEED_STREAM_SQL


def sliding_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-road averages over five-minute windows that slide every minute."""
    silver_path = Dataset(spark, data_dir).silver_path
    target_path, checkpoint_dir = _make_stream_paths(spark, "sliding-averages")
    await_queries(
        activity.start_sliding_averages(
            spark, silver_path, target_path, checkpoint_dir, AVAILABLE_NOW
        )
    )
    return activity.sliding_table(spark, target_path).read()


SLIDING_AVERAGES_STREAM_SQL = f"""
WITH {READINGS_CTE},
copies AS (
    SELECT *, date_trunc('minute', timestamp_ist_ts) - to_minutes(unnest(range(5))) AS start
    FROM placed)
SELECT road_id, start AS window_start, start + INTERVAL 5 MINUTES AS window_end,
       count(*) AS reading_count, avg(speed_current_kmph) AS avg_speed,
       avg(congestion_index) AS avg_congestion_index
FROM copies GROUP BY road_id, start"""


def reporting_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each road's readings into session windows of continuous reporting."""
    silver_path = Dataset(spark, data_dir).silver_path
    target_path, checkpoint_dir = _make_stream_paths(spark, "sessions")
    await_queries(
        sessions.start_reporting_sessions(
            spark, silver_path, target_path, checkpoint_dir, AVAILABLE_NOW
        )
    )
    return sessions.sessions_table(spark, target_path).read()


REPORTING_SESSIONS_STREAM_SQL = f"""
WITH {READINGS_CTE},
paused AS (
    SELECT *, timestamp_ist_ts > lag(timestamp_ist_ts) OVER road + INTERVAL 2 MINUTES AS opens
    FROM placed WINDOW road AS (PARTITION BY road_id ORDER BY timestamp_ist_ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY road_id ORDER BY timestamp_ist_ts) AS spell
    FROM paused)
SELECT road_id, min(timestamp_ist_ts) AS first_event, max(timestamp_ist_ts) AS last_event,
       count(*) AS reading_count, avg(congestion_index) AS mean_index
FROM numbered GROUP BY road_id, spell"""


def category_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a road's current congestion category changes."""
    gold_path = Dataset(spark, data_dir).gold_path
    target_path, checkpoint_dir = _make_stream_paths(spark, "alerts")
    await_queries(
        alerts.start_category_alerts(
            spark, gold_path, target_path, checkpoint_dir, AVAILABLE_NOW
        )
    )
    return alerts.alerts_table(spark, target_path).read()


CATEGORY_CHANGE_STREAM_SQL = f"""
WITH {GOLD_CTE},
accepted AS (
    SELECT *, {category_sql("avg_congestion_index")} AS congestion_level
    FROM gold WHERE road_id IS NOT NULL AND avg_congestion_index IS NOT NULL
    QUALIFY coalesce(window_start > max(window_start) OVER (
        PARTITION BY road_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true))
SELECT road_id, window_start, row_id, lag(congestion_level) OVER ({ROAD_WINDOW_SPEC}) AS previous_level,
       congestion_level, avg_congestion_index
FROM accepted QUALIFY previous_level <> congestion_level"""


def live_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the gold stream with the default saved network and return each road's latest forecast."""
    gold_path = Dataset(spark, data_dir).gold_path
    target_path, checkpoint_dir = _make_stream_paths(spark, "live-forecasts")
    await_queries(
        forecasts.start_live_forecasts(
            spark, gold_path, data_dir, target_path, checkpoint_dir, AVAILABLE_NOW
        )
    )
    return forecasts.live_forecast_table(spark, target_path).read()


def forecast_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join logged forecasts to the actual congestion index of the predicted window."""
    dataset = Dataset(spark, data_dir)
    forecast_log_path = dataset.path("forecast_log")
    gold_path = dataset.gold_path
    target_path, checkpoint_dir = _make_stream_paths(spark, "outcomes")
    await_queries(
        outcomes.start_forecast_outcomes(
            spark,
            forecast_log_path,
            gold_path,
            target_path,
            checkpoint_dir,
            AVAILABLE_NOW,
        )
    )
    return outcomes.outcome_table(spark, target_path).read()


FORECAST_OUTCOME_STREAM_SQL = f"""
WITH {OUTCOMES}
SELECT forecast_id, road_id, model, predicted_timestamp, predicted_congestion_index, actual,
       error AS forecast_error
FROM outcomes"""


def polls_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline over the polls and return each road's status and forecast."""
    work_dir = new_work_dir(spark, "live-system")
    polls_path = Dataset(spark, data_dir).path("flow_polls")
    dir_names = ("topic", "silver", "gold", "messages", "dashboard", "progress")
    paths = {name: f"{work_dir}/{name}" for name in dir_names}
    system.run_live_system(
        spark, polls_path, models=data_dir, pace=AVAILABLE_NOW, **paths
    )
    return forecasts.dashboard_table(spark, paths["dashboard"]).read()

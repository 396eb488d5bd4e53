"""Dashboard lookup queries, run in batch for all roads or all logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import lookups
from tailback.plans.shared_sql import (
    ROAD_WINDOW_SPEC,
    GOLD_CTE,
    SERIES_CTE,
    category_sql,
)
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset

_STATUSES = f"""{SERIES_CTE},
compared AS (
    SELECT *, coalesce(avg_congestion_index, 0) AS now,
           lag(coalesce(avg_congestion_index, 0), 2) OVER ({ROAD_WINDOW_SPEC}) AS earlier
    FROM series),
statuses AS (
    SELECT *, {category_sql("avg_congestion_index")} AS congestion_level,
           CASE WHEN now > earlier * 1.1::DOUBLE THEN 'increasing'
                WHEN now < earlier * 0.9::DOUBLE THEN 'decreasing' ELSE 'stable' END AS trend
    FROM compared)"""


def road_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct road IDs in gold."""
    return lookups.list_roads(spark, Dataset(spark, data_dir).gold_path).rows


ROAD_LIST_SQL = "SELECT DISTINCT road_id FROM road_windows WHERE road_id IS NOT NULL"


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's latest speed, congestion index, category and trend."""
    return lookups.current_status(spark, Dataset(spark, data_dir).gold_path).rows


CURRENT_STATUS_SQL = f"""
WITH {_STATUSES}
SELECT road_id, window_start, avg_speed, avg_congestion_index, congestion_level, trend
FROM statuses WHERE place = n"""


def road_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's last two hours of windows, relative to its own latest window."""
    return lookups.road_history(spark, Dataset(spark, data_dir).gold_path).rows


ROAD_HISTORY_SQL = f"""
WITH {SERIES_CTE},
recent AS (
    FROM series
    QUALIFY window_start >= max(window_start) OVER (PARTITION BY road_id) - INTERVAL 2 HOURS)
SELECT road_id, window_start, row_number() OVER ({ROAD_WINDOW_SPEC}) AS point_no, avg_speed,
       avg_congestion_index
FROM recent"""


def latest_file_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's latest window in the most recently written gold file."""
    return lookups.latest_file_updates(spark, Dataset(spark, data_dir).gold_path).rows


LATEST_FILE_UPDATES_SQL = f"""
WITH {GOLD_CTE}
SELECT road_id, file_id, window_start, avg_speed, avg_congestion_index,
       {category_sql("avg_congestion_index")} AS congestion_level
FROM gold
WHERE road_id IS NOT NULL
  AND file_id = (SELECT file_id FROM gold ORDER BY written_at DESC, file_id DESC LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY window_start DESC, row_id DESC) = 1"""


def status_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road status for each status request, as of the request time."""
    dataset = Dataset(spark, data_dir)
    return lookups.serve_status_requests(
        spark, dataset.path("api_requests"), dataset.gold_path
    ).rows


STATUS_AT_REQUEST_TIME_SQL = f"""
WITH {_STATUSES}, asked AS (FROM api_requests WHERE endpoint = 'current')
SELECT request_id, r.road_id, CASE WHEN s.road_id IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       window_start, avg_speed, avg_congestion_index, congestion_level, trend
FROM asked r ASOF LEFT JOIN statuses s ON r.road_id = s.road_id AND requested_at >= window_end"""


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that match each history request."""
    dataset = Dataset(spark, data_dir)
    unmatched_path = new_work_dir(spark, "unanswered")
    requests_path = dataset.path("api_requests")
    return lookups.serve_history_requests(
        spark, requests_path, dataset.gold_path, unmatched_path
    ).rows


SERVE_HISTORY_REQUESTS_SQL = f"""
WITH {SERIES_CTE},
aged AS (
    SELECT *, epoch(max(window_start) OVER (PARTITION BY road_id)) - epoch(window_start) AS age
    FROM series)
SELECT request_id, window_start, road_id, avg_speed, avg_congestion_index
FROM api_requests JOIN aged USING (road_id)
WHERE endpoint = 'historical' AND age <= coalesce(history_hours, 2)::BIGINT * 3600"""

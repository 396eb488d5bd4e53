"""Queries that analyze traffic patterns: seasonality, spikes, coverage gaps and congestion clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import jams, patterns, readings
from tailback.plans.shared_sql import (
    ROAD_WINDOW_SPEC,
    READINGS_CTE,
    SERIES_CTE,
    category_sql,
    in_rush,
)
from tailback.sources.tables import Dataset


def daily_road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speed, peak congestion and window counts by category for each road and day."""
    return patterns.daily_summary(Dataset(spark, data_dir).gold())


DAILY_ROAD_SUMMARY_SQL = f"""
WITH {SERIES_CTE}, named AS (SELECT *, {category_sql("avg_congestion_index")} AS level FROM series)
SELECT road_id, window_start::DATE AS window_date, count(*) AS window_count,
       avg(avg_speed) AS mean_speed, avg(avg_congestion_index) AS mean_index,
       max(avg_congestion_index) AS peak_index,
       first(window_start ORDER BY avg_congestion_index DESC, window_start)
           FILTER (level <> 'Unknown') AS peak_at,
       count(*) FILTER (level = 'Low') AS low_windows,
       count(*) FILTER (level = 'Medium') AS medium_windows,
       count(*) FILTER (level = 'High') AS high_windows,
       count(*) FILTER (level = 'Severe') AS severe_windows,
       count(*) FILTER (level = 'Unknown') AS unknown_windows
FROM named GROUP BY ALL"""


def weekly_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's average speed and congestion by day of week and hour."""
    return patterns.weekly_profile(Dataset(spark, data_dir).gold())


WEEKLY_CONGESTION_PROFILE_SQL = f"""
WITH {SERIES_CTE},
centred AS (
    SELECT *, avg_congestion_index - avg(avg_congestion_index) OVER (PARTITION BY road_id) AS excess
    FROM series)
SELECT road_id, (isodow(window_start) - 1)::INT AS day_of_week, hour(window_start)::INT AS hour,
       count(*) AS window_count, count(DISTINCT window_start::DATE) AS day_count,
       avg(avg_speed) AS mean_speed, avg(avg_congestion_index) AS mean_index,
       stddev_samp(avg_congestion_index) AS std_index, avg(excess) AS index_excess
FROM centred GROUP BY ALL"""


def rush_hour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most congested roads in each morning and evening rush period."""
    return patterns.rush_hour_ranking(Dataset(spark, data_dir).gold())


RUSH_HOUR_RANKING_SQL = f"""
WITH {SERIES_CTE},
means AS (
    SELECT window_start::DATE AS window_date,
           if(hour(window_start) < 12, 'morning', 'evening') AS rush, road_id,
           avg(avg_congestion_index) AS mean_index, count(*) AS window_count
    FROM series WHERE avg_congestion_index IS NOT NULL AND {in_rush("window_start")} GROUP BY ALL)
SELECT window_date, rush,
       (row_number() OVER (PARTITION BY window_date, rush
                           ORDER BY round(mean_index, 9) DESC, road_id))::INT AS place,
       road_id, mean_index, window_count
FROM means QUALIFY place <= 10"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each road's consecutive windows of high or severe congestion into episodes."""
    return patterns.congestion_episodes(Dataset(spark, data_dir).gold())


CONGESTION_EPISODES_SQL = f"""
WITH {SERIES_CTE},
congested AS (
    SELECT *, epoch(window_start) - 30 * row_number() OVER ({ROAD_WINDOW_SPEC}) AS episode
    FROM series WHERE avg_congestion_index >= 0.6)
SELECT road_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS window_count, max(avg_congestion_index) AS peak_index,
       avg(avg_speed) AS mean_speed, bool_or(place = n) AS ongoing
FROM congested GROUP BY road_id, episode"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each road's time series and flag roads that have stopped reporting."""
    return patterns.coverage_gaps(Dataset(spark, data_dir).gold())


COVERAGE_GAPS_SQL = f"""
WITH {SERIES_CTE}, followed AS (SELECT *, lead(window_start) OVER ({ROAD_WINDOW_SPEC}) AS next_start FROM series)
SELECT road_id, window_end AS gap_start,
       coalesce(next_start, max(window_end) OVER ()) AS gap_end,
       date_diff('second', gap_start, gap_end) // 30 AS missing_windows,
       next_start IS NULL AS still_silent
FROM followed QUALIFY gap_end <> gap_start"""


def congestion_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows whose congestion index spikes above the road's trailing three-minute baseline."""
    return patterns.congestion_spikes(Dataset(spark, data_dir).gold())


CONGESTION_SPIKES_SQL = f"""
WITH {SERIES_CTE}
SELECT road_id, window_start, avg_congestion_index,
       count(avg_congestion_index) OVER baseline AS baseline_count,
       avg(avg_congestion_index) OVER baseline AS baseline_mean,
       stddev_samp(avg_congestion_index) OVER baseline AS baseline_std
FROM series
WINDOW baseline AS (
    {ROAD_WINDOW_SPEC} RANGE BETWEEN INTERVAL 180 SECONDS PRECEDING AND INTERVAL 30 SECONDS PRECEDING)
QUALIFY baseline_count >= 3
    AND avg_congestion_index - baseline_mean - greatest(3 * baseline_std, 0.1) > 1e-9"""


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby roads that are congested in the same window."""
    dataset = Dataset(spark, data_dir)
    return jams.congestion_clusters(dataset.gold(), dataset.road_points())


CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE {SERIES_CTE},
congested AS MATERIALIZED (
    SELECT window_start, road_id, avg_congestion_index, radians(lat) AS lat, radians(lon) AS lon
    FROM series JOIN road_points ON road_id = segment_id WHERE avg_congestion_index >= 0.6),
links AS MATERIALIZED (
    SELECT window_start, a.road_id, b.road_id AS neighbour
    FROM congested a JOIN congested b USING (window_start)
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
          + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500),
reach AS (
    SELECT window_start, road_id, road_id AS origin FROM congested
    UNION
    SELECT window_start, neighbour, origin FROM reach JOIN links USING (window_start, road_id)
    WHERE origin < neighbour),
members AS (SELECT window_start, road_id, min(origin) AS jam_id FROM reach GROUP BY ALL)
SELECT window_start, road_id, jam_id, count(*) OVER jam AS jam_size,
       avg(avg_congestion_index) OVER jam AS jam_index
FROM members JOIN congested USING (window_start, road_id)
WINDOW jam AS (PARTITION BY window_start, jam_id)"""


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by grid cell and hour for a congestion heat map."""
    return readings.congestion_map(Dataset(spark, data_dir).readings())


CONGESTION_MAP_SQL = f"""
WITH {READINGS_CTE},
roads AS (
    SELECT floor(100 * lat + 1e-6)::INT AS cell_lat, floor(100 * lon + 1e-6)::INT AS cell_lon,
           hour_start, road_id, count(*) AS n, avg(congestion_index) AS road_index
    FROM placed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL)
SELECT cell_lat, cell_lon, hour_start, sum(n)::BIGINT AS reading_count, count(*) AS road_count,
       avg(road_index) AS mean_index, max(road_index) AS worst_index
FROM roads GROUP BY ALL"""


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise speed differences between sources for the same road and window."""
    return readings.source_agreement(Dataset(spark, data_dir).readings())


SOURCE_AGREEMENT_SQL = f"""
WITH {READINGS_CTE},
means AS (
    SELECT road_id, window_start, source, avg(speed_current_kmph) AS speed
    FROM placed WHERE speed_current_kmph IS NOT NULL GROUP BY ALL)
SELECT road_id, a.source AS source_a, b.source AS source_b, count(*) AS shared_windows,
       avg(a.speed - b.speed) AS mean_difference, avg(abs(a.speed - b.speed)) AS mean_abs_difference
FROM means a JOIN means b USING (road_id, window_start) WHERE a.source < b.source GROUP BY ALL"""


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper speed percentiles per road and hour."""
    return readings.speed_percentiles(Dataset(spark, data_dir).readings())


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's typical and upper-percentile travel times for rush and off-peak hours."""
    return readings.travel_time_reliability(Dataset(spark, data_dir).readings())


def active_roads_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and congested roads per hour, per day and overall."""
    return readings.active_roads(Dataset(spark, data_dir).readings())

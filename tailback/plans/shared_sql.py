"""DuckDB SQL fragments shared across queries."""


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column})"


def category_sql(index_col: str) -> str:
    """Return SQL that maps a congestion index to its category."""
    return (
        f"CASE WHEN {index_col} < 0.3 THEN 'Low' WHEN {index_col} < 0.6 THEN 'Medium' "
        f"WHEN {index_col} < 0.8 THEN 'High' WHEN {index_col} >= 0.8 THEN 'Severe' ELSE 'Unknown' END"
    )


def in_rush(timestamp_col: str) -> str:
    """Return SQL that checks whether a timestamp falls in the morning or evening rush hours."""
    return f"(hour({timestamp_col}) BETWEEN 7 AND 10 OR hour({timestamp_col}) BETWEEN 17 AND 20)"


def fill_nulls_sql(column: str) -> str:
    """Return SQL that backward-fills nulls per road, then forward-fills any that remain."""
    return f"""coalesce(
        first_value({column} IGNORE NULLS)
            OVER ({ROAD_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        last_value({column} IGNORE NULLS) OVER ({ROAD_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING))"""


def error_metrics_sql(actual: str, predicted: str) -> str:
    """Return SQL for the ``mae``, ``rmse`` and ``r2`` aggregates."""
    error = f"({predicted} - {actual})"
    total_sum_squares = f"(var_pop({actual}) * count({actual}))"
    return f"""avg(abs({error})) AS mae, sqrt(avg({error} ** 2)) AS rmse,
        CASE WHEN {total_sum_squares} >= 1e-12 THEN 1 - sum({error} ** 2) / {total_sum_squares} END AS r2"""


ROAD_WINDOW_SPEC = "PARTITION BY road_id ORDER BY window_start"

GOLD_CTE = f"""gold AS (
    SELECT * REPLACE ({nan_to_null_sql("avg_speed")} AS avg_speed,
                      {nan_to_null_sql("avg_congestion_index")} AS avg_congestion_index,
                      {nan_to_null_sql("mean_congestion_level")} AS mean_congestion_level)
    FROM road_windows)"""

SERIES_CTE = f"""{GOLD_CTE},
latest AS (
    FROM gold QUALIFY row_id = max(row_id) OVER (PARTITION BY road_id, window_start)),
series AS (
    SELECT *, row_number() OVER ({ROAD_WINDOW_SPEC}) AS place, count(*) OVER (PARTITION BY road_id) AS n
    FROM latest WHERE road_id IS NOT NULL)"""

READINGS_CTE = f"""readings AS (
    SELECT * REPLACE ({nan_to_null_sql("speed_current_kmph")} AS speed_current_kmph,
                      {nan_to_null_sql("speed_freeflow_kmph")} AS speed_freeflow_kmph,
                      {nan_to_null_sql("congestion_index")} AS congestion_index),
           segment_id AS road_id,
           time_bucket(INTERVAL 30 SECONDS, timestamp_ist_ts) AS window_start,
           window_start + INTERVAL 30 SECONDS AS window_end,
           date_trunc('hour', timestamp_ist_ts) AS hour_start
    FROM speed_readings),
placed AS (FROM readings WHERE road_id IS NOT NULL AND timestamp_ist_ts IS NOT NULL)"""

WINDOW_AGGREGATES = """avg(speed_current_kmph) AS avg_speed,
    avg(congestion_index) AS avg_congestion_index,
    avg((speed_freeflow_kmph - speed_current_kmph) / nullif(speed_freeflow_kmph, 0))
        AS mean_congestion_level"""

"""Queries that build and maintain the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback import schemas
from tailback.functions import clock
from tailback.jobs import gold
from tailback.operators import windows
from tailback.plans.ingest import SILVER_ROWS
from tailback.plans.shared_sql import (
    GOLD_CTE,
    READINGS_CTE,
    SERIES_CTE,
    WINDOW_AGGREGATES,
    nan_to_null_sql,
)
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset, read_gold, read_readings
from tailback.streaming import medallion
from tailback.streaming.runner import AVAILABLE_NOW, await_queries

_WINDOW_FIELDS = ", ".join(schemas.WINDOW_FIELDS)

_JUDGED_READINGS = f"""{READINGS_CTE},
watermarks AS (
    SELECT batch_id, max(max(timestamp_ist_ts)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 1 MINUTE AS watermark
    FROM readings GROUP BY batch_id),
judged AS (
    SELECT *, coalesce(window_end <= watermark, false) AS late
    FROM readings JOIN watermarks USING (batch_id) WHERE timestamp_ist_ts IS NOT NULL)"""


def gold_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into gold one batch at a time and return the finalized windows."""
    work_dir = new_work_dir(spark, "gold-stream")
    readings_df = Dataset(spark, data_dir).readings()
    medallion.replay_into_gold(
        readings_df, f"{work_dir}/silver", f"{work_dir}/gold", f"{work_dir}/progress"
    )
    return read_gold(spark, f"{work_dir}/gold").select(*schemas.WINDOW_FIELDS)


GOLD_WINDOWS_STREAM_SQL = f"""
WITH {_JUDGED_READINGS}
SELECT road_id, window_start, window_end, {WINDOW_AGGREGATES}
FROM judged
WHERE NOT late AND window_end <= (SELECT max(timestamp_ist_ts) FROM readings) - INTERVAL 1 MINUTE
GROUP BY ALL"""


def messages_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver and gold streams over the raw topic and return the finalized windows."""
    work_dir = new_work_dir(spark, "chained-streams")
    topic_path = Dataset(spark, data_dir).topic_path
    medallion.run_silver_and_gold(
        spark,
        topic_path,
        f"{work_dir}/silver",
        f"{work_dir}/gold",
        f"{work_dir}/progress",
        AVAILABLE_NOW,
    )
    return read_gold(spark, f"{work_dir}/gold").select(*schemas.WINDOW_FIELDS)


MESSAGES_TO_GOLD_STREAM_SQL = f"""
WITH {SILVER_ROWS},
windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, timestamp_ist_ts) AS window_start,
           window_start + INTERVAL 30 SECONDS AS window_end
    FROM silver)
SELECT segment_id AS road_id, window_start, window_end, {WINDOW_AGGREGATES}
FROM windowed WHERE window_end <= (SELECT max(timestamp_ist_ts) FROM silver) - INTERVAL 1 MINUTE
GROUP BY ALL"""


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold from all readings, including late arrivals, and return the written table."""
    silver_path = Dataset(spark, data_dir).silver_path
    return gold.backfill_gold(spark, silver_path, new_work_dir(spark, "gold")).rows


GOLD_BACKFILL_SQL = f"""
WITH {READINGS_CTE}
SELECT road_id, window_start, window_end, {WINDOW_AGGREGATES}, count(*) AS reading_count
FROM readings WHERE timestamp_ist_ts IS NOT NULL GROUP BY ALL"""


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed windows into a copy of gold and return each window with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    target_path = new_work_dir(spark, "gold")
    gold.import_gold(spark, dataset.gold_path, target_path)
    return gold.upsert_gold(spark, dataset.silver_path, target_path).rows


GOLD_UPSERT_SQL = f"""
WITH {SERIES_CTE}, {READINGS_CTE},
fresh AS (SELECT road_id, window_start, window_end, {WINDOW_AGGREGATES} FROM placed GROUP BY ALL)
SELECT {_WINDOW_FIELDS}, 'kept' AS outcome FROM series ANTI JOIN fresh USING (road_id, window_start)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN series USING (road_id, window_start)
UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN series USING (road_id, window_start)"""


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact gold into deduplicated daily partitions and return the written table."""
    source_path = Dataset(spark, data_dir).gold_path
    return gold.compact_gold(spark, source_path, new_work_dir(spark, "compacted")).rows


GOLD_COMPACTION_SQL = f"""
WITH {SERIES_CTE} SELECT {_WINDOW_FIELDS}, row_id, window_start::DATE AS window_date FROM latest"""


def shared_gold_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into a copy of gold, backfill and compact it before the last batch, then resume."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "gold-lifecycle")
    silver_path, gold_path, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("silver", "gold", "progress")
    )
    gold.import_gold(spark, dataset.gold_path, gold_path)
    for remaining_batches in medallion.replay_readings(dataset.readings(), silver_path):
        close_when_idle = remaining_batches <= 1
        await_queries(
            medallion.start_gold(
                spark,
                silver_path,
                gold_path,
                checkpoint_dir,
                AVAILABLE_NOW,
                close_when_idle=close_when_idle,
            )
        )
        if remaining_batches == 1:
            watermark_expr = clock.add_seconds(
                F.max("timestamp_ist_ts"), -windows.WATERMARK_SECONDS
            )
            (watermark,) = read_readings(spark, silver_path).agg(watermark_expr).first()
            if watermark is not None:
                gold.backfill_gold(spark, silver_path, gold_path, until=watermark)
            gold.compact_gold(spark, gold_path)
    return gold.get_latest_windows(read_gold(spark, gold_path)).select(
        *schemas.WINDOW_FIELDS
    )


SHARED_GOLD_LIFECYCLE_SQL = f"""
WITH {SERIES_CTE}, {_JUDGED_READINGS},
pause AS (SELECT * FROM watermarks QUALIFY batch_id = max(batch_id) OVER ()),
writes AS (
    SELECT {_WINDOW_FIELDS}, 1 AS phase FROM latest
    UNION ALL
    SELECT road_id, window_start, window_end, {WINDOW_AGGREGATES}, 2
    FROM judged
    WHERE NOT late
      AND window_end <= (SELECT max(timestamp_ist_ts) FROM readings) - INTERVAL 1 MINUTE
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT road_id, window_start, window_end, {WINDOW_AGGREGATES}, 3
    FROM readings
    WHERE batch_id < (SELECT batch_id FROM pause) AND window_end <= (SELECT watermark FROM pause)
    GROUP BY 1, 2, 3)
SELECT {_WINDOW_FIELDS} FROM writes
QUALIFY phase = max(phase) OVER (PARTITION BY road_id, window_start)"""


def five_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll gold up to five-minute windows and return the written table."""
    source_path = Dataset(spark, data_dir).gold_path
    return gold.roll_up_gold(
        spark, source_path, new_work_dir(spark, "five-minutes")
    ).rows


FIVE_MINUTE_WINDOWS_SQL = f"""
WITH {SERIES_CTE},
periods AS (SELECT *, time_bucket(INTERVAL 5 MINUTES, window_start) AS period FROM series)
SELECT road_id, period AS window_start, period + INTERVAL 5 MINUTES AS window_end,
       avg(avg_speed) AS avg_speed, avg(avg_congestion_index) AS avg_congestion_index,
       avg(mean_congestion_level) AS mean_congestion_level, count(*) AS window_count
FROM periods GROUP BY road_id, period"""


def legacy_windows_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy gold tables under a common schema."""
    dataset = Dataset(spark, data_dir)
    return gold.unite_legacy_gold(
        spark, dataset.path("legacy_windows"), dataset.gold_path
    ).rows


LEGACY_WINDOWS_UNION_SQL = f"""
WITH {GOLD_CTE},
older AS (
    SELECT *, coalesce(try_strptime(window_start, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']),
                       time_window.start_ts) AS start
    FROM legacy_windows)
SELECT {_WINDOW_FIELDS}, 'current' AS origin FROM gold
UNION ALL
SELECT road_id, start, start + INTERVAL 30 SECONDS, {nan_to_null_sql("avg_speed")},
       {nan_to_null_sql("avg_congestion_index")}, NULL, 'legacy'
FROM older WHERE start IS NOT NULL"""


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows with readings dropped by the watermark and the effect on their congestion index."""
    return windows.late_reading_audit(Dataset(spark, data_dir).readings())


LATE_READING_AUDIT_SQL = f"""
WITH {_JUDGED_READINGS}
SELECT road_id, window_start, count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT late) AS kept_rows,
       max((epoch_us(watermark) - epoch_us(window_end)) // 1000000) FILTER (late)
           AS max_late_seconds,
       avg(congestion_index) FILTER (NOT late) AS kept_index, avg(congestion_index) AS full_index
FROM judged GROUP BY ALL HAVING late_rows > 0"""

"""Ingestion queries for API polls, raw messages and the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback import schemas
from tailback.jobs import ingest
from tailback.operators import messages
from tailback.plans.shared_sql import READINGS_CTE
from tailback.session import new_work_dir
from tailback.sources.tables import Dataset, silver_table
from tailback.streaming import activity, deduplication, medallion
from tailback.streaming.runner import AVAILABLE_NOW, await_queries


def _json_number_sql(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(try_cast(doc ->> '$.{path}' AS DOUBLE))
        THEN try_cast(doc ->> '$.{path}' AS DOUBLE) END"""


def _json_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{path}' AS INTEGER) END"""


_IMPLIED_INDEX = """CASE WHEN speed_freeflow_kmph > 0 AND speed_current_kmph IS NOT NULL
    THEN least(1, greatest(0, 1 - speed_current_kmph / speed_freeflow_kmph)) END"""

SILVER_ROWS = rf"""documents AS (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS doc FROM traffic_messages),
sent AS (
    SELECT *, doc ->> '$.segment_id' AS segment_id, doc ->> '$.timestamp_utc' AS timestamp_utc,
           {_json_number_sql("lat")} AS lat, {_json_number_sql("lon")} AS lon,
           {_json_number_sql("speed_current_kmph")} AS speed_current_kmph,
           {_json_number_sql("speed_freeflow_kmph")} AS speed_freeflow_kmph,
           {_json_integer_sql("travel_time_sec")} AS travel_time_sec,
           {_json_number_sql("congestion_index")} AS congestion_index, doc ->> '$.source' AS source,
           regexp_extract(
               doc ->> '$.timestamp_utc',
               '^(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
               ['wall', 'sign', 'hours', 'minutes']) AS iso
    FROM documents),
decoded AS (
    SELECT *, try_cast(iso.wall AS TIMESTAMP)
              - to_hours(coalesce(try_cast(iso.sign || '0' || iso.hours AS INTEGER), 0))
              - to_minutes(coalesce(try_cast(iso.sign || '0' || iso.minutes AS INTEGER), 0))
              AS timestamp_utc_ts,
           timestamp_utc_ts + INTERVAL 330 MINUTES AS timestamp_ist_ts
    FROM sent),
silver AS (
    SELECT * REPLACE (
               CASE WHEN congestion_index IS NULL THEN round({_IMPLIED_INDEX}, 3)
                    ELSE least(1, greatest(0, congestion_index)) END AS congestion_index),
           strftime(timestamp_ist_ts, '%Y-%m-%d') AS date,
           (speed_freeflow_kmph - speed_current_kmph) / nullif(speed_freeflow_kmph, 0)
               AS congestion_level
    FROM decoded)"""


def flow_polls_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid flow API responses as keyed nine-field messages."""
    polls_path = Dataset(spark, data_dir).path("flow_polls")
    return ingest.publish_flow_polls(
        spark, polls_path, new_work_dir(spark, "topic")
    ).rows


FLOW_POLLS_TO_MESSAGES_SQL = f"""
WITH replies AS (SELECT *, try_cast(body AS JSON) AS doc FROM flow_polls WHERE http_status = 200),
reports AS (
    SELECT poll_id, segment_id, strftime(polled_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc,
           lat, lon,
           {_json_number_sql("flowSegmentData.currentSpeed")} AS speed_current_kmph,
           {_json_number_sql("flowSegmentData.freeFlowSpeed")} AS speed_freeflow_kmph,
           {_json_integer_sql("flowSegmentData.currentTravelTime")} AS travel_time_sec,
           round_even({_IMPLIED_INDEX}, 3) AS congestion_index, 'flow_api' AS source
    FROM replies WHERE json_type(doc, '$.flowSegmentData') = 'OBJECT')
SELECT poll_id, segment_id || '|' || timestamp_utc AS msg_key,
       to_json(struct_pack({", ".join(schemas.MESSAGE_FIELDS)}))::VARCHAR AS msg_value,
       * EXCLUDE (poll_id)
FROM reports"""


def flow_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid polls, timeouts, HTTP errors and responses without flow data per road and hour."""
    return messages.summarize_poll_health(Dataset(spark, data_dir).polls())


FLOW_POLL_HEALTH_SQL = """
WITH replies AS (
    SELECT *, json_type(try_cast(body AS JSON), '$.flowSegmentData') AS flow FROM flow_polls)
SELECT segment_id, date_trunc('hour', polled_at) AS poll_hour, count(*) AS poll_count,
       count(*) FILTER (http_status = 200 AND flow = 'OBJECT') AS usable_count,
       count(*) FILTER (http_status IS NULL) AS timeout_count,
       count(*) FILTER (http_status <> 200) AS error_status_count,
       count(*) FILTER (http_status = 200 AND flow IS DISTINCT FROM 'OBJECT') AS no_flow_data_count
FROM replies GROUP BY ALL"""


def silver_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into silver and return the table, with one row per message."""
    work_dir = new_work_dir(spark, "silver-stream")
    topic_path = Dataset(spark, data_dir).topic_path
    silver_path = f"{work_dir}/silver"
    await_queries(
        medallion.start_silver(
            spark, topic_path, silver_path, f"{work_dir}/progress", AVAILABLE_NOW
        )
    )
    return silver_table(spark, silver_path).read().select(*schemas.SILVER_FIELDS)


SILVER_INGEST_STREAM_SQL = f"""
WITH {SILVER_ROWS} SELECT {", ".join(schemas.SILVER_FIELDS)} FROM silver"""


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the full topic in one batch and return the written table."""
    topic_path = Dataset(spark, data_dir).topic_path
    return ingest.backfill_silver(spark, topic_path, new_work_dir(spark, "silver")).rows


SILVER_BACKFILL_SQL = SILVER_INGEST_STREAM_SQL


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages without a segment ID or valid timestamp and return them with the reason."""
    topic_path = Dataset(spark, data_dir).topic_path
    return ingest.quarantine_messages(
        spark, topic_path, new_work_dir(spark, "screened")
    ).rows


MESSAGE_QUARANTINE_SQL = f"""
WITH {SILVER_ROWS}
SELECT msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN coalesce(segment_id, '') = '' THEN 'no_segment'
            WHEN coalesce(timestamp_utc, '') = '' THEN 'no_timestamp'
            WHEN timestamp_utc_ts IS NULL THEN 'bad_timestamp' END AS reason,
       msg_key, msg_value, appended_at
FROM decoded WHERE reason IS NOT NULL"""


def ingest_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion index repairs and message arrival delays per source and hour."""
    return messages.build_repair_report(Dataset(spark, data_dir).messages())


INGEST_REPAIR_REPORT_SQL = f"""
WITH {SILVER_ROWS},
audited AS (
    SELECT *, congestion_index AS given, {_IMPLIED_INDEX} AS implied,
           (epoch_us(appended_at) - epoch_us(timestamp_utc_ts)) / 1e6 AS delay
    FROM decoded)
SELECT source, date_trunc('hour', appended_at) AS arrival_hour, count(*) AS message_count,
       count(*) FILTER (given BETWEEN 0 AND 1) AS index_kept,
       count(*) FILTER (given < 0 OR given > 1) AS index_limited,
       count(*) FILTER (given IS NULL AND implied IS NOT NULL) AS index_filled,
       count(*) FILTER (given IS NULL AND implied IS NULL) AS index_missing,
       count(*) FILTER (delay IS NULL) AS no_time_count,
       count(*) FILTER (delay > 60) AS delayed_count, max(delay) AS max_delay_seconds
FROM audited GROUP BY ALL"""


def silver_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a copy of silver and return each message's merge outcome."""
    dataset = Dataset(spark, data_dir)
    target_path = new_work_dir(spark, "silver")
    ingest.import_silver(spark, dataset.silver_path, target_path)
    return ingest.replay_into_silver(spark, dataset.topic_path, target_path).rows


SILVER_REPLAY_MERGE_SQL = f"""
WITH {SILVER_ROWS}
SELECT msg_offset, segment_id, timestamp_ist_ts, source,
       CASE WHEN segment_id IS NULL OR timestamp_ist_ts IS NULL THEN 'unusable'
            WHEN EXISTS (FROM speed_readings r
                         WHERE r.segment_id = m.segment_id
                           AND r.timestamp_ist_ts = m.timestamp_ist_ts
                           AND r.source IS NOT DISTINCT FROM m.source) THEN 'already_stored'
            WHEN msg_offset
                > min(msg_offset) OVER (PARTITION BY segment_id, timestamp_ist_ts, source)
                THEN 'repeat'
            ELSE 'inserted' END AS outcome
FROM silver m"""


def dedup_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated table of valid messages."""
    work_dir = new_work_dir(spark, "deduplication")
    topic_path = Dataset(spark, data_dir).topic_path
    target_path = f"{work_dir}/messages"
    await_queries(
        deduplication.start_deduplication(
            spark, topic_path, target_path, f"{work_dir}/progress", AVAILABLE_NOW
        )
    )
    return deduplication.distinct_messages_table(spark, target_path).read()


DEDUP_MESSAGES_STREAM_SQL = f"""
WITH {SILVER_ROWS}
SELECT DISTINCT {", ".join(schemas.MESSAGE_FIELDS)}
FROM decoded WHERE segment_id IS NOT NULL AND timestamp_utc_ts IS NOT NULL"""


def silver_batch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return each batch's size, event-time range and null counts."""
    work_dir = new_work_dir(spark, "delivery-log")
    silver_path = Dataset(spark, data_dir).silver_path
    target_path = f"{work_dir}/log"
    await_queries(
        activity.start_delivery_log(
            spark, silver_path, target_path, f"{work_dir}/progress", AVAILABLE_NOW
        )
    )
    return activity.read_delivery_totals(spark, target_path)


SILVER_BATCH_DIAGNOSTICS_SQL = f"""
WITH {READINGS_CTE}
SELECT batch_id, count(*) AS row_count, count(DISTINCT segment_id) AS road_count,
       min(timestamp_ist_ts) AS first_event, max(timestamp_ist_ts) AS last_event,
       count(*) - count(segment_id) AS no_segment_rows,
       count(*) - count(timestamp_ist_ts) AS no_time_rows,
       count(*) - count(congestion_index) AS no_index_rows
FROM readings GROUP BY batch_id"""

"""Deduplicate streaming messages, no matter how late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tailback import schemas
from tailback.operators.messages import decode
from tailback.sources.parquet import ParquetTable
from tailback.sources.topic import stream_topic
from tailback.streaming.runner import (
    BATCH_TIMESTAMP_SQL,
    EVERY_MINUTE,
    TriggerConfig,
    start_append_stream,
)


def distinct_messages_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of deduplicated messages, with all nine fields as originally sent."""
    return ParquetTable(spark, path, schemas.MESSAGE)


def start_deduplication(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_MINUTE,
) -> StreamingQuery:
    """Append each distinct message with a segment ID and timestamp to ``target`` exactly once.

    State is never evicted, because a duplicate can arrive at any time.
    """
    valid_df = decode(stream_topic(spark, topic, pace.max_files)).filter(
        "segment_id IS NOT NULL AND timestamp_utc_ts IS NOT NULL"
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side before the shuffle.
    grouped = valid_df.withColumn("stamp", expr(BATCH_TIMESTAMP_SQL)).groupBy(
        *schemas.MESSAGE_FIELDS
    )
    new_messages_df = grouped.agg(F.min("stamp").alias("first_seen")).filter(
        f"first_seen = {BATCH_TIMESTAMP_SQL}"
    )
    return start_append_stream(
        new_messages_df,
        distinct_messages_table(spark, target),
        progress,
        pace,
        "update",
    )

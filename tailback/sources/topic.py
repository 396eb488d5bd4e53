"""Read and write the raw topic, backed by Kafka or a Parquet directory.

Kafka locations have the form ``kafka://host:port/topic``, with optional Spark connector options:
``kafka://host:9092/traffic.raw?startingOffsets=earliest&maxOffsetsPerTrigger=1000000``.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tailback import schemas
from tailback.functions.clock import instant_to_utc
from tailback.sources.parquet import ParquetTable, read_table
from tailback.sources.tables import stream_table

DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "traffic.raw"

# A new stream starts from the latest offsets and tolerates expired ones.
STREAM_OPTIONS = {"startingOffsets": "latest", "failOnDataLoss": "false"}
# A send succeeds only once all in-sync replicas acknowledge it.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}

_OFFSET_BITS = 48


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL rather than a directory."""
    return urlsplit(str(location)).scheme == "kafka"


def file_topic_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a Parquet-backed topic in which each write is published atomically."""
    return ParquetTable(spark, path, schemas.TOPIC, in_deliveries=True)


def kafka_options(
    location: str, topic_option: str, defaults: Mapping[str, str] | None = None
) -> dict[str, str] | None:
    """Return the Kafka connector options for ``location``, or None if it is a directory."""
    if not is_kafka(location):
        return None
    url = urlsplit(str(location))
    return {
        "kafka.bootstrap.servers": url.netloc or DEFAULT_BROKERS,
        topic_option: url.path.strip("/") or DEFAULT_TOPIC,
        **(defaults or {}),
        **dict(parse_qsl(url.query)),
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages, packing partition and offset into a unique offset."""
    return records_df.select(
        expr(f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        instant_to_utc(col("timestamp")).alias("appended_at"),
    )


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if options := kafka_options(location, "subscribe"):
        return from_kafka_records(spark.read.format("kafka").options(**options).load())
    return read_table(spark, location, schemas.TOPIC).drop("delivery")


def stream_topic(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Read the topic as a stream."""
    if options := kafka_options(location, "subscribe", STREAM_OPTIONS):
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    return stream_table(spark, location, schemas.TOPIC, max_files)


def publish(messages_df: DataFrame, location: str) -> None:
    """Publish raw messages at least once. Kafka assigns its own offsets and timestamps."""
    if options := kafka_options(location, "topic", PRODUCER_OPTIONS):
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        records_df.write.format("kafka").options(**options).save()
    else:
        file_topic_table(messages_df.sparkSession, location).append(messages_df)

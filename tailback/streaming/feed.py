"""Live dashboard feed that publishes each road's latest window as JSON messages.

Spark's state store holds one row per road, and each micro-batch publishes only the roads it has
windows for, so the cost scales with the batch size rather than the size of the gold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from tailback import schemas
from tailback.functions.clock import iso_text
from tailback.operators.lookups import get_latest_windows
from tailback.schemas import INDEX_COL, SPEED_COL
from tailback.session import get_parallelism
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df
from tailback.sources.tables import stream_gold
from tailback.streaming.runner import MicroBatch, TriggerConfig, start_foreach_batch

EVERY_FIVE_SECONDS = TriggerConfig(seconds=5)
ENTRIES_PER_MESSAGE = 1000


def build_feed_entries(gold: DataFrame) -> DataFrame:
    """Build one feed entry per road, as a snapshot for new subscribers or a streaming aggregate."""
    return get_latest_windows(gold).select(
        "road_id",
        iso_text(col("window_start")).alias("timestamp"),
        SPEED_COL,
        INDEX_COL,
        "congestion_level",
    )


def build_update_messages(
    entries: DataFrame, size: int = ENTRIES_PER_MESSAGE
) -> DataFrame:
    """Pack entries into JSON messages of at most ``size`` entries each."""
    bucket_expr = f"pmod(xxhash64(road_id), {get_parallelism(entries.sparkSession)})"
    page_expr = (
        f"(row_number() OVER (PARTITION BY bucket ORDER BY road_id) - 1) DIV {size}"
    )
    message = struct(
        lit("update").alias("type"),
        sort_array(collect_list(struct(*entries.columns))).alias("data"),
    )
    return (
        entries.selectExpr("*", f"{bucket_expr} AS bucket")
        .selectExpr("*", f"{page_expr} AS page")
        .groupBy("bucket", "page")
        .agg(to_json(message, {"ignoreNullFields": "false"}).alias("value"))
        .select("value")
    )


def start_update_feed(
    spark: SparkSession,
    gold: str,
    messages: str,
    progress: str,
    pace: TriggerConfig = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Publish the latest window and congestion level of each road updated in gold.

    Each publication is a numbered partition under ``messages`` with one message per line. Delivery
    is at least once: a restart may repeat a publication, which is safe because each entry contains
    the road's full status.
    """

    def publish_batch(batch: MicroBatch) -> None:
        # A partitioned write opens files lazily, so an empty batch produces no files.
        messages_df = build_update_messages(batch.rows).withColumn(
            "publication", lit(batch.number)
        )
        messages_df.write.mode("append").partitionBy("publication").text(str(messages))

    entries = build_feed_entries(stream_gold(spark, gold, pace.max_files))
    return start_foreach_batch(
        entries, progress, pace, publish_batch, output_mode="update"
    )


def get_latest_published_entries(spark: SparkSession, messages: str) -> DataFrame:
    """Return the latest entry for each road across all published messages."""
    if Folder(spark, messages).is_empty():
        return create_empty_df(spark, schemas.FEED_ENTRY)
    messages_df = spark.read.schema(f"{schemas.FEED_MESSAGE}, publication bigint").json(
        str(messages)
    )
    return (
        messages_df.select("publication", explode("data").alias("entry"))
        .groupBy("entry.road_id")
        .agg(max_by("entry", struct("entry.timestamp", "publication")).alias("last"))
        .select("last.*")
    )

"""The two core streams: raw messages to silver, and silver to gold.

Both append each micro-batch exactly once to a plain Parquet directory, on which batch maintenance
jobs can run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from tailback import schemas
from tailback.errors import InvalidSetting
from tailback.functions import clock
from tailback.operators.messages import to_silver
from tailback.operators.windows import WATERMARK_SECONDS, window_aggregates
from tailback.sources.replay import replay_deliveries
from tailback.sources.tables import gold_table, silver_table, stream_readings
from tailback.sources.topic import stream_topic
from tailback.streaming.runner import (
    AVAILABLE_NOW,
    BATCH_TIMESTAMP_SQL,
    CONTINUOUS,
    MicroBatch,
    TriggerConfig,
    await_queries,
    run_pipeline,
    start_append_stream,
    start_foreach_batch,
)

SAMPLE_ROWS = 10
GOLD_SAMPLE_ROWS = 20
SAMPLE_COLUMNS = (
    "segment_id",
    "timestamp_utc",
    "timestamp_ist_ts",
    "speed_current_kmph",
    "speed_freeflow_kmph",
    "congestion_index",
)

# By default Spark filters late rows using the previous batch's watermark, to support chained
# stateful operators. Gold has just one, so a reading is late as soon as its window can be closed.
_SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def _sample_rows(columns: Sequence[str], key: str, size: int) -> Column:
    """Sample up to ``size`` rows in constant memory, taking the first per ``key`` hash bucket."""
    row_expr = f"struct({', '.join(columns)})"
    bucket_expr = f"pmod(hash({key}), {size})"
    sample_exprs = (
        f"first(if({bucket_expr} = {bucket}, {row_expr}, NULL), true)"
        for bucket in range(size)
    )
    return expr(f"string(array_compact(array({', '.join(sample_exprs)}))) AS sample")


def start_silver(
    spark: SparkSession,
    topic: str,
    silver: str,
    progress: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Stream the raw topic into silver: decode, add local time and repair the congestion index."""
    messages = stream_topic(spark, topic, pace.max_files)
    silver_df = to_silver(messages).selectExpr(
        "*", f"{BATCH_TIMESTAMP_SQL} AS batch_id"
    )
    sample = _sample_rows(SAMPLE_COLUMNS, "msg_offset", SAMPLE_ROWS)
    observed_df = silver_df.observe("silver", count("*").alias("rows"), sample)
    return start_append_stream(observed_df, silver_table(spark, silver), progress, pace)


def aggregate_closed_windows(
    readings: DataFrame,
    window_seconds: int = clock.WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Aggregate readings into tumbling windows per road, emitted once the watermark passes them."""
    return (
        readings.withColumn("event_time", clock.to_event_time(col("timestamp_ist_ts")))
        .filter("event_time IS NOT NULL")
        .withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy("segment_id", window("event_time", f"{window_seconds} seconds"))
        .agg(*window_aggregates())
        .select(
            col("segment_id").alias("road_id"),
            clock.from_event_time(col("window.start")).alias("window_start"),
            clock.from_event_time(col("window.end")).alias("window_end"),
            *schemas.MEASURES,
            "reading_count",
        )
    )


def start_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    progress: str,
    pace: TriggerConfig = CONTINUOUS,
    window_seconds: int = clock.WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
    *,
    close_when_idle: bool = True,
) -> StreamingQuery:
    """Stream silver into gold: by default, 30-second means per road with a one-minute watermark.

    If ``close_when_idle`` is false, no-data micro-batches are disabled, so windows that the
    watermark has passed are not emitted until more readings arrive.
    """
    if pace.max_files:
        # A silver batch's files are not ordered by event time, so deferred files would arrive late.
        raise InvalidSetting(
            "gold must take deliveries whole; cap the silver stream instead"
        )
    windows = aggregate_closed_windows(
        stream_readings(spark, silver), window_seconds, delay_seconds
    )
    sample = _sample_rows(
        schemas.WINDOW_FIELDS, "road_id, window_start", GOLD_SAMPLE_ROWS
    )
    observed_df = windows.observe("gold", count("*").alias("rows"), sample).selectExpr(
        "*", "bigint(NULL) AS window_count", f"{BATCH_TIMESTAMP_SQL} AS row_id"
    )
    table = gold_table(spark, gold, sort=False)

    def append_batch(batch: MicroBatch) -> None:
        # Any stream may write to gold: a duplicate window is treated as a newer version.
        table.append_once(batch.rows, batch.token)

    settings = _SINGLE_WATERMARK | {_NO_DATA_BATCHES_KEY: str(close_when_idle).lower()}
    return start_foreach_batch(
        observed_df, progress, pace, append_batch, settings=settings
    )


def run_silver_and_gold(
    spark: SparkSession,
    topic: str,
    silver: str,
    gold: str,
    progress: str,
    pace: TriggerConfig = CONTINUOUS,
) -> None:
    """Run both streams, chained through the silver table, and fail if either fails."""
    stages = {
        "silver": partial(start_silver, spark, topic, silver),
        "gold": partial(start_gold, spark, silver, gold),
    }
    run_pipeline(stages, progress, pace)


def replay_readings(readings: DataFrame, silver: str) -> Iterator[int]:
    """Replay stored readings into ``silver`` batch by batch, yielding how many batches remain."""
    replay_df = readings.select(*SAMPLE_COLUMNS, "batch_id").drop("timestamp_utc")
    return replay_deliveries(replay_df, silver, col("batch_id"))


def replay_into_gold(
    readings: DataFrame, silver: str, gold: str, progress: str
) -> None:
    """Replay stored readings through the gold stream, one original batch per micro-batch."""
    spark = readings.sparkSession
    for remaining_batches in replay_readings(readings, silver):
        await_queries(
            start_gold(
                spark,
                silver,
                gold,
                progress,
                AVAILABLE_NOW,
                close_when_idle=not remaining_batches,
            )
        )

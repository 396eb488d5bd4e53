"""Streaming views of the readings: sliding-window averages and a delivery log.

Both use built-in streaming aggregations, which pre-aggregate each micro-batch before the shuffle
and emit only updated groups. There is no watermark, so late readings are always included and state
is never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    first,
    isnull,
    row_number,
    struct,
    to_json,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tailback.errors import InvalidSetting
from tailback.operators.readings import filter_valid_readings
from tailback.sources.changes import ChangelogTable
from tailback.sources.parquet import daily_partitioning
from tailback.sources.tables import stream_readings
from tailback.streaming.medallion import SAMPLE_ROWS
from tailback.streaming.runner import (
    BATCH_TIMESTAMP_SQL,
    EVERY_MINUTE,
    MicroBatch,
    TriggerConfig,
    cached,
    log,
    start_foreach_batch,
    start_upsert_stream,
)

SLIDING_MINUTES = 5
# The table stores a sample of every delivery; each micro-batch logs only its latest deliveries.
MAX_DISPLAYED_DELIVERIES = 100

_EVENT_TIME_COL = "timestamp_ist_ts"
_SAMPLE_COLUMNS = (
    _EVENT_TIME_COL,
    "speed_current_kmph",
    "speed_freeflow_kmph",
    "congestion_index",
)
_NULL_CHECK_COLUMNS = {
    "no_segment_rows": "segment_id",
    "no_time_rows": _EVENT_TIME_COL,
    "no_index_rows": "congestion_index",
}
# Aggregate functions that merge a delivery's partial metrics.
_METRIC_AGGREGATIONS = {
    "row_count": "sum",
    "road_count": "sum",
    "first_event": "min",
    "last_event": "max",
    **dict.fromkeys(_NULL_CHECK_COLUMNS, "sum"),
}


def sliding_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the sliding averages table, with one row per road and window."""
    schema = (
        "road_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "reading_count bigint, avg_speed double, avg_congestion_index double"
    )
    partitioning = daily_partitioning("window_date", "window_start")
    return ChangelogTable(
        spark, path, schema, ["road_id", "window_start"], partitioning
    )


def start_sliding_averages(
    spark: SparkSession,
    silver: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_MINUTE,
    minutes: int = SLIDING_MINUTES,
) -> StreamingQuery:
    """Upsert per-road averages over windows of ``minutes`` minutes, sliding every minute."""
    if minutes < 1:
        raise InvalidSetting(f"a window must last at least a minute, not {minutes}")
    averages_df = (
        filter_valid_readings(stream_readings(spark, silver, pace.max_files))
        .groupBy("road_id", window(_EVENT_TIME_COL, f"{minutes} minutes", "1 minute"))
        .agg(
            count("*").alias("reading_count"),
            avg("speed_current_kmph").alias("avg_speed"),
            avg("congestion_index").alias("avg_congestion_index"),
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
    )
    return start_upsert_stream(
        averages_df, sliding_table(spark, target), progress, pace
    )


def delivery_log_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the delivery log: one row per delivery and micro-batch, with a ``sample`` of roads."""
    schema = (
        "batch_id bigint, part bigint, row_count bigint, road_count bigint, "
        "first_event timestamp_ntz, last_event timestamp_ntz, no_segment_rows bigint, "
        "no_time_rows bigint, no_index_rows bigint, sample array<string>"
    )
    return ChangelogTable(spark, path, schema, ["batch_id", "part"])


def _aggregate_totals(partials_df: DataFrame) -> DataFrame:
    metrics = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _METRIC_AGGREGATIONS.items()
    )
    return partials_df.groupBy("batch_id").agg(*metrics)


def read_delivery_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per delivery, aggregated across the micro-batches that read it."""
    return _aggregate_totals(delivery_log_table(spark, path).read())


def _compute_batch_stats(readings_df: DataFrame) -> DataFrame:
    """Compute this micro-batch's metrics per delivery, plus a row per road new to that delivery.

    Each reading is counted in two groups: (delivery, micro-batch) and (delivery, road).
    """
    stacked_df = readings_df.withColumn("stamp", expr(BATCH_TIMESTAMP_SQL)).selectExpr(
        "* EXCEPT (batch_id)",
        "coalesce(batch_id, stamp) AS batch_id",
        "stack(2, stamp, string(NULL), bigint(NULL), segment_id) AS (part, road)",
    )
    stats_df = stacked_df.groupBy("batch_id", "part", "road").agg(
        F.min("stamp").alias("first_seen"),
        count("*").alias("row_count"),
        F.min(_EVENT_TIME_COL).alias("first_event"),
        F.max(_EVENT_TIME_COL).alias("last_event"),
        *(
            count_if(isnull(column)).alias(name)
            for name, column in _NULL_CHECK_COLUMNS.items()
        ),
        *(first(name).alias(name) for name in _SAMPLE_COLUMNS),
    )
    return stats_df.filter(f"first_seen = {BATCH_TIMESTAMP_SQL}")


def _build_partial_totals(stats_df: DataFrame) -> DataFrame:
    roads_df = stats_df.filter("part IS NULL").withColumnRenamed("road", "segment_id")
    counts_df = roads_df.groupBy("batch_id").agg(
        count("segment_id").alias("road_count")
    )
    rank = row_number().over(
        Window.partitionBy("batch_id").orderBy(xxhash64("segment_id"))
    )
    sampled_roads_df = roads_df.withColumn("place", rank).filter(
        f"place <= {SAMPLE_ROWS}"
    )
    row_json = to_json(struct("segment_id", *_SAMPLE_COLUMNS))
    samples_df = sampled_roads_df.groupBy("batch_id").agg(
        collect_list(row_json).alias("sample")
    )
    partials_df = stats_df.filter("part IS NOT NULL")
    new_roads_df = counts_df.join(samples_df, "batch_id")
    return partials_df.join(new_roads_df, "batch_id", "left").fillna({"road_count": 0})


def start_delivery_log(
    spark: SparkSession,
    silver: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_MINUTE,
) -> StreamingQuery:
    """Record each delivery's row count, event-time range and null counts, and log a sample.

    Readings with a null ``batch_id`` are recorded under their micro-batch's timestamp.
    """
    table = delivery_log_table(spark, target)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as stats_df, cached(
            _build_partial_totals(stats_df)
        ) as partials_df:
            batch.record(table, partials_df)
            for row in (
                partials_df.orderBy(desc("batch_id"))
                .limit(MAX_DISPLAYED_DELIVERIES)
                .collect()
            ):
                log.info(
                    "delivery %d: %d rows; %s", row.batch_id, row.row_count, row.sample
                )

    stats_df = _compute_batch_stats(stream_readings(spark, silver, pace.max_files))
    return start_foreach_batch(
        stats_df, progress, pace, process_batch, output_mode="update"
    )

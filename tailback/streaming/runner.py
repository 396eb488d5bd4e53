"""Helpers to start streaming queries, await their termination and log their progress."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailback.functions.clock import WINDOW_SECONDS
from tailback.session import (
    SHUFFLE_PARTITIONS,
    is_single_machine,
    session_settings,
    get_parallelism,
)
from tailback.sources.changes import ChangelogTable
from tailback.sources.files import Folder
from tailback.sources.parquet import ParquetTable

log = logging.getLogger("tailback.streaming")

# Increases with each batch. Spark checkpoints the batch timestamp, so a replay gets the same value.
BATCH_TIMESTAMP_SQL = "unix_micros(current_timestamp())"

_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_ROCKSDB_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
_CHANGELOG_CHECKPOINTING_KEY = f"{_ROCKSDB_PREFIX}.changelogCheckpointing.enabled"
# State grows with the number of roads. RocksDB keeps it off-heap and checkpoints it incrementally.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    # Tracking the state row count costs a lookup before every write and delete.
    f"{_ROCKSDB_PREFIX}.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and maximum number of files per micro-batch.

    If ``seconds`` is set, the query uses a processing-time trigger and runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    seconds: float | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()
CONTINUOUS = TriggerConfig(seconds=0)
# Every batch writes a few files, so views trigger once per window or minute to limit small files.
EVERY_WINDOW = TriggerConfig(seconds=WINDOW_SECONDS)
EVERY_MINUTE = TriggerConfig(seconds=60)


def _get_default_settings(
    spark: SparkSession, checkpoint_dir: str, trigger: TriggerConfig
) -> dict[str, str]:
    """Return streaming defaults for this environment, omitting keys the user has already set."""
    # State is never repartitioned, so match the partition count to the cluster from the start.
    defaults = {SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    if not is_single_machine(spark):
        defaults |= ROCKSDB_STATE_SETTINGS
    if trigger.seconds is None:
        # A short run ends before Spark snapshots the state, so every later run would first replay
        # the changelogs of all previous runs. Checkpoint the RocksDB files instead.
        defaults[_CHANGELOG_CHECKPOINTING_KEY] = "false"
    if Folder(spark, checkpoint_dir).is_local:
        # Local renames are already atomic; the default manager spawns several processes for each.
        defaults[_FILE_MANAGER_KEY] = _FILESYSTEM_MANAGER_CLASS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint directory, trigger and Spark settings."""
    if trigger.seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(trigger.seconds * 1000)} milliseconds"
        )
    # A query copies the session settings on startup, so queries must not start concurrently.
    with _START_LOCK:
        with session_settings(
            spark,
            _get_default_settings(spark, checkpoint_dir, trigger)
            | dict(settings or {}),
        ):
            return writer.option("checkpointLocation", str(checkpoint_dir)).start()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of the query whose checkpoint metadata has the ID ``stream_id``."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def token(self) -> str:
        """Idempotency key for the batch, unchanged when Spark replays it after a restart."""
        return f"{self.stream_id}-{self.number}"

    def append(self, table: ParquetTable, rows: DataFrame) -> None:
        """Idempotently append ``rows`` to a table owned by this stream."""
        table.claim(self.stream_id)
        table.append_once(rows, self.token)

    def record(self, table: ChangelogTable, changes: DataFrame) -> None:
        """Upsert ``changes`` into ``table``, deleting the keys whose ``removed`` flag is true."""
        removed = col("removed") if "removed" in changes.columns else lit(False)
        changelog_cols = {"revision": lit(self.number), "removed": removed}
        self.append(table.log, changes.withColumns(changelog_cols))


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    trigger: TriggerConfig,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch."""
    spark = stream.sparkSession

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(Folder(spark, checkpoint_dir).read("metadata"))["id"]
        process_batch(MicroBatch(rows, batch_id, stream_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return _start_query(spark, writer, checkpoint_dir, trigger, settings)


def start_append_stream(
    stream: DataFrame,
    table: ParquetTable,
    checkpoint_dir: str,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that appends each row to ``table`` exactly once."""

    def append_batch(batch: MicroBatch) -> None:
        batch.append(table, batch.rows)

    return start_foreach_batch(
        stream, checkpoint_dir, trigger, append_batch, output_mode
    )


def start_upsert_stream(
    stream: DataFrame,
    table: ChangelogTable,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a stateful streaming query that upserts its updated rows into ``table``."""

    def upsert_batch(batch: MicroBatch) -> None:
        batch.record(table, batch.rows)

    return start_foreach_batch(
        stream, checkpoint_dir, trigger, upsert_batch, output_mode="update"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a batch. Lost blocks are recomputed from the source.

    The cache is materialized eagerly, since streaming state is committed only for the partitions
    that are read.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_pipeline(
    stages: Mapping[str, Callable[[str, TriggerConfig], StreamingQuery]],
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> None:
    """Run chained streaming stages, each reading an earlier one's output, and fail if any fails.

    Each stage is started with its own checkpoint directory and a trigger. ``max_files`` applies
    only to the first stage, because downstream stages must read each upstream batch in full.
    """
    active_queries = []
    with ExitStack() as stack:
        for name, start_stage in stages.items():
            active_queries.append(start_stage(f"{checkpoint_dir}/{name}", trigger))
            stack.callback(active_queries[-1].stop)
            trigger = TriggerConfig(trigger.seconds)
            if trigger.seconds is None:
                await_queries(active_queries.pop())
        await_queries(*active_queries)


def await_queries(*queries: StreamingQuery) -> None:
    """Log every batch until all queries terminate. If one fails, stop the rest and raise."""
    last_logged_ids = {query.runId: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(_POLL_SECONDS):
                    active_queries.remove(query)
                last_logged_ids[query.runId] = _log_progress(
                    query, last_logged_ids[query.runId]
                )
    finally:
        for query in active_queries:
            query.stop()


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    latest_progress = query.lastProgress
    if latest_progress is None or latest_progress.batchId <= last_logged_id:
        return last_logged_id
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
            last_logged_id = progress.batchId
            log.info(
                "stream %s, batch %d: read %d rows, dropped %d as late; %s",
                query.id,
                progress.batchId,
                progress.numInputRows,
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                {name: row.asDict() for name, row in progress.observedMetrics.items()},
            )
    return last_logged_id

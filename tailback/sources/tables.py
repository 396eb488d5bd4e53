"""Silver and gold table definitions, plus batch and streaming readers for all tables."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, unix_micros, xxhash64

from tailback import schemas
from tailback.functions.clock import instant_to_utc, to_local
from tailback.functions.numbers import nan_to_null
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df
from tailback.sources.parquet import (
    ParquetTable,
    Snapshot,
    daily_partitioning,
    read_table,
)

log = logging.getLogger(__name__)

_READING_MEASURES = (
    "lat",
    "lon",
    "speed_current_kmph",
    "speed_freeflow_kmph",
    "congestion_index",
)
# Date partition columns of the silver and gold tables.
_DATE_PARTITION_COLUMNS = ("local_date", "window_date")


def silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the silver table, partitioned by delivery and then by local date.

    Rows arrive roughly in time order, so they are written without a shuffle.
    """
    partitioning = daily_partitioning(
        "local_date", "timestamp_ist_ts", arrives_grouped=True
    )
    return ParquetTable(
        spark,
        path,
        f"{schemas.SILVER}, batch_id bigint",
        partitioning,
        in_deliveries=True,
    )


def gold_table(spark: SparkSession, path: str, sort: bool = True) -> ParquetTable:
    """Return the gold table, partitioned by date.

    Batch jobs ``sort`` their output by road; the stream skips sorting to avoid a shuffle.
    """
    sort_keys = ("road_id", "window_start") if sort else ()
    partitioning = daily_partitioning(
        "window_date", "window_start", sorted_by=sort_keys, arrives_grouped=True
    )
    return ParquetTable(spark, path, schemas.STORED_GOLD, partitioning)


def gold_snapshot(table: ParquetTable, dates: Collection[str] | None) -> Snapshot:
    """Snapshot the given gold date partitions, with rows normalized as in :func:`read_gold`."""
    snapshot = table.snapshot(dates, schemas.GOLD)
    gold_df = (
        _normalize_gold(snapshot.rows)
        if snapshot.files
        else create_empty_df(table.spark, schemas.GOLD)
    )
    return snapshot._replace(rows=gold_df)


def _read_since(
    spark: SparkSession,
    path: str,
    schema: str,
    time_col: str,
    since: datetime.date | None,
) -> DataFrame:
    """Read the rows whose ``time_col`` is on or after ``since``.

    Earlier partitions are pruned if the table is partitioned by date.
    """
    df = read_table(spark, path, schema)
    if since is not None:
        for column in (
            time_col,
            *(name for name in _DATE_PARTITION_COLUMNS if name in df.columns),
        ):
            df = df.filter(col(column) >= lit(since))
    return df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet directory as files arrive, at most ``max_files`` per micro-batch.

    The directory is created if missing. A path to a single file is read in one micro-batch.
    """
    folder = Folder(spark, path)
    path = folder.path
    if folder.is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{folder.path[:-1]}[{folder.path[-1]}]"
    elif not folder.exists():
        log.warning("%s does not exist yet; waiting for files", path)
        folder.create()
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def read_readings(
    spark: SparkSession, path: str, since: datetime.date | None = None
) -> DataFrame:
    """Read the silver table, optionally from ``since`` onward, converting NaN to null."""
    return _normalize_readings(
        _read_since(spark, path, schemas.READINGS, "timestamp_ist_ts", since)
    )


def stream_readings(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read the silver table as a stream, converting NaN to null."""
    return _normalize_readings(stream_table(spark, path, schemas.READINGS, max_files))


def read_gold(
    spark: SparkSession,
    path: str,
    roads: Sequence[str] | None = None,
    since: datetime.date | None = None,
    newest_file_only: bool = False,
) -> DataFrame:
    """Read the gold table, optionally filtered by road and date.

    Logs a warning and returns an empty DataFrame if the directory is missing or empty.
    """
    if Folder(spark, path).is_empty():
        log.warning("no data in %s", path)
        return create_empty_df(spark, schemas.GOLD)
    stored_df = _read_since(spark, path, schemas.GOLD, "window_start", since)
    gold_df = _normalize_gold(
        _filter_latest_file(stored_df) if newest_file_only else stored_df
    )
    return (
        gold_df if roads is None else gold_df.filter(col("road_id").isin(list(roads)))
    )


def stream_gold(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read the gold table as a stream.

    Files that a batch job replaces before they are read are skipped: their windows arrive again,
    with the same ``row_id``, in the replacement files.
    """
    return _normalize_gold(
        stream_table(spark, path, schemas.GOLD, max_files, ignoreMissingFiles="true")
    )


def _normalize_readings(df: DataFrame) -> DataFrame:
    return df.withColumns({name: nan_to_null(name) for name in _READING_MEASURES})


def _provenance_columns() -> list[Column]:
    """Return ``row_id``, ``file_id`` and ``written_at``, falling back to file metadata if null."""
    modified_at = col("_metadata.file_modification_time")
    return [
        coalesce("row_id", unix_micros(modified_at)).alias("row_id"),
        coalesce("file_id", xxhash64("_metadata.file_path")).alias("file_id"),
        coalesce("written_at", to_local(instant_to_utc(modified_at))).alias(
            "written_at"
        ),
    ]


def _normalize_gold(df: DataFrame) -> DataFrame:
    measures = (nan_to_null(name).alias(name) for name in schemas.MEASURES)
    window_keys = ("road_id", "window_start", "window_end")
    return df.select(
        *window_keys, *measures, *schemas.COUNT_FIELDS, *_provenance_columns()
    )


def _filter_latest_file(df: DataFrame) -> DataFrame:
    """Keep rows from the most recently written file, using predicate pushdown to skip the rest."""
    path = col("_metadata.file_path")
    file_id = col("file_id")
    latest_file = (
        df.select(
            *_provenance_columns(), path.alias("path"), file_id.alias("recorded_id")
        )
        .orderBy(desc("written_at"), desc("file_id"))
        .select("path", "recorded_id")
        .first()
    )
    if latest_file is None:
        return df
    if latest_file.recorded_id is None:
        return df.filter(path == latest_file.path)
    return df.filter(file_id == latest_file.recorded_id)


class Dataset:
    """A directory that stores each table under its standard name, as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def topic_path(self) -> str:
        return self.path("traffic_messages")

    @property
    def silver_path(self) -> str:
        return self.path("speed_readings")

    @property
    def gold_path(self) -> str:
        return self.path("road_windows")

    def polls(self) -> DataFrame:
        return read_table(self.spark, self.path("flow_polls"), schemas.FLOW_POLLS)

    def messages(self) -> DataFrame:
        return read_table(self.spark, self.topic_path, schemas.TOPIC)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.silver_path)

    def gold(self) -> DataFrame:
        return read_gold(self.spark, self.gold_path)

    def road_points(self) -> DataFrame:
        return read_table(self.spark, self.path("road_points"), schemas.ROAD_POINTS)

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.path("api_requests"), schemas.REQUESTS)

    def forecast_log(self) -> DataFrame:
        return read_table(self.spark, self.path("forecast_log"), schemas.FORECAST_LOG)

"""Batch jobs that build and maintain the gold table in place, concurrently with its stream.

Each job is safe to interrupt and rerun. With ``since``, a job reads and rewrites only partitions
from that date onward, so a nightly run processes one day of data rather than the full history.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from tailback import schemas
from tailback.jobs.results import JobResult, finish_job
from tailback.operators import windows
from tailback.operators.series import ROAD_WINDOW_KEYS
from tailback.session import limit_task_size, materialize, estimate_task_count
from tailback.sources.files import Folder
from tailback.sources.frames import create_small_df
from tailback.sources.parquet import SUPERSEDED_DIR, read_table
from tailback.sources.tables import gold_snapshot, gold_table, read_gold, read_readings


def with_row_version(df: DataFrame) -> DataFrame:
    """Add gold's missing count columns as nulls and set ``row_id`` to the current time."""
    missing = {
        name: expr("bigint(NULL)")
        for name in schemas.COUNT_FIELDS
        if name not in df.columns
    }
    return df.withColumns(missing | {"row_id": lit(time.time_ns() // 1000)})


def get_latest_windows(stored: DataFrame) -> DataFrame:
    """Return the latest version of each stored window.

    Repartitions explicitly so that tasks stay small regardless of when the result is evaluated.
    """
    num_partitions = estimate_task_count(stored.sparkSession, stored.count())
    return windows.deduplicate_windows(
        stored.repartition(num_partitions, *ROAD_WINDOW_KEYS)
    )


def merge_into_gold(
    updates: DataFrame, gold: str
) -> tuple[DataFrame, list[str] | None]:
    """Upsert windows into gold, rewriting only the affected date partitions.

    Returns all windows in those partitions with their ``outcome``, and the list of partitions
    (None if the whole table was written).
    """
    spark = updates.sparkSession
    updates = with_row_version(updates)
    table = gold_table(spark, gold)
    if Folder(spark, gold).is_empty():
        table.append(updates)
        return table.read().withColumn("outcome", lit("inserted")), None
    updates = materialize(updates)
    dates = table.partitions_of(updates) if table.is_divided else None
    snapshot = gold_snapshot(table, dates)
    with limit_task_size(spark, snapshot.rows.count()):
        merged = materialize(windows.upsert_windows(snapshot.rows, updates))
        table.replace(snapshot, merged)
    return merged, dates


def _finish_gold_job(
    job: str, df: DataFrame, dates: list[str] | None, *extra_cols: str
) -> JobResult:
    rewritten = "all" if dates is None else len(dates)
    return finish_job(
        job, df.select(*schemas.WINDOW_FIELDS, *extra_cols), days_rewritten=rewritten
    )


def backfill_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    since: datetime.date | None = None,
    until: datetime.datetime | None = None,
) -> JobResult:
    """Rebuild gold from silver, including late readings that the stream dropped.

    Windows that have no silver readings or that end after ``until`` are left unchanged. The result
    contains the rows of the rewritten partitions.
    """
    readings = read_readings(spark, silver, since)
    rebuilt = windows.aggregate_readings(readings)
    if until is not None:
        rebuilt = rebuilt.filter(f"window_end <= TIMESTAMP_NTZ '{until}'")
    with limit_task_size(spark, readings.count()):
        _, dates = merge_into_gold(rebuilt, gold)
    return _finish_gold_job(
        "backfill gold", gold_table(spark, gold).read(dates), dates, "reading_count"
    )


def import_gold(spark: SparkSession, stored: str, gold: str) -> JobResult:
    """Upsert the latest version of each window from another directory into gold."""
    versions = read_gold(spark, stored)
    with limit_task_size(spark, versions.count()):
        return _finish_gold_job(
            "import gold", *merge_into_gold(windows.deduplicate_windows(versions), gold)
        )


def upsert_gold(
    spark: SparkSession, silver: str, gold: str, since: datetime.date | None = None
) -> JobResult:
    """Recompute road windows from silver, upsert them into gold and report each one's outcome.

    The result contains all road windows after the merge, marked 'kept', 'inserted' or 'replaced'.
    """
    readings = read_readings(spark, silver, since).filter("segment_id IS NOT NULL")
    with limit_task_size(spark, readings.count()):
        df, dates = merge_into_gold(windows.aggregate_readings(readings), gold)
    if dates is not None:
        unchanged = read_gold(spark, gold).filter(
            ~expr("string(date(window_start))").isin(dates)
        )
        df = df.unionByName(
            get_latest_windows(unchanged).withColumn("outcome", lit("kept"))
        )
    return _finish_gold_job(
        "upsert gold", df.filter("road_id IS NOT NULL"), dates, "outcome"
    )


def compact_gold(
    spark: SparkSession,
    gold: str,
    target: str | None = None,
    since: datetime.date | None = None,
) -> JobResult:
    """Compact gold's small files into a few per date partition, dropping duplicates from replays.

    Compacts in place unless a different ``target`` is given to write those partitions to.
    """
    source_table = gold_table(spark, gold)
    target_table = gold_table(spark, target or gold)
    dates = None
    if since is not None and source_table.is_divided:
        dates = source_table.partitions_of(read_gold(spark, gold, since=since))
    snapshot = gold_snapshot(source_table, dates)
    rows_before, files_before = snapshot.rows.agg(
        count("*"), count_distinct("file_id")
    ).first()
    if target_table.path != source_table.path:
        target_snapshot = gold_snapshot(target_table, dates)
        snapshot = target_snapshot._replace(
            rows=snapshot.rows.unionByName(target_snapshot.rows)
        )
    with limit_task_size(spark, snapshot.rows.count()):
        target_table.replace(snapshot, windows.deduplicate_windows(snapshot.rows))
    compacted = target_table.snapshot(dates)
    fields = (*schemas.WINDOW_FIELDS, "row_id", "date(window_start) AS window_date")
    return finish_job(
        "compact gold",
        compacted.rows.selectExpr(*fields),
        rows_before=rows_before,
        files_before=files_before,
        rows_after=compacted.rows.count(),
        files_after=len(compacted.files),
    )


def roll_up_gold(
    spark: SparkSession,
    gold: str,
    target: str,
    minutes: int = 5,
    since: datetime.date | None = None,
) -> JobResult:
    """Roll gold up to a coarser grain, in a table that all gold jobs and streams can read."""
    _, dates = merge_into_gold(
        windows.roll_up(read_gold(spark, gold, since=since), minutes), target
    )
    return _finish_gold_job(
        "roll up gold", gold_table(spark, target).read(dates), dates, "window_count"
    )


def list_superseded(spark: SparkSession, table: str) -> JobResult:
    """List a table's directories of superseded files, for use by a retention policy."""
    folder = Folder(spark, table)
    paths = [
        (f"{folder.path}/{SUPERSEDED_DIR}/{name}",)
        for name in folder.names(SUPERSEDED_DIR)
    ]
    df = create_small_df(spark, paths, "folder string")
    return finish_job("list superseded", df, folders=len(paths))


def unite_legacy_gold(spark: SparkSession, legacy: str, gold: str) -> JobResult:
    """Union current and legacy gold under one schema, tagging each row with its ``origin``."""
    legacy_df = windows.from_legacy(read_table(spark, legacy, schemas.LEGACY_GOLD))
    current_df = read_gold(spark, gold).selectExpr(
        *schemas.WINDOW_FIELDS, "'current' AS origin"
    )
    valid_df = legacy_df.filter("window_start IS NOT NULL").withColumn(
        "origin", lit("legacy")
    )
    return finish_job(
        "unite legacy gold",
        current_df.unionByName(valid_df),
        rows_without_start=legacy_df.filter("window_start IS NULL").count(),
    )

"""Dashboard lookups on the gold layer. Missing data is reported rather than raised as an error."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback import schemas
from tailback.errors import UnreadableInput
from tailback.jobs.results import JobResult, finish_job, log
from tailback.operators import lookups
from tailback.operators.joins import filter_by_keys
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df
from tailback.sources.health import scan_distinct_values
from tailback.sources.parquet import ParquetTable, read_table
from tailback.sources.tables import read_gold

# Maximum number of unreadable file paths listed in a report. The count still includes all of them.
MAX_LISTED_FILES = 100


def list_roads(spark: SparkSession, gold: str) -> JobResult:
    """List all roads in the gold folder. Skip unreadable files, but raise if none is readable."""
    roads = create_empty_df(spark, "road_id string")
    file_count = 0
    unreadable_count = 0
    unreadable_paths = []
    if not Folder(spark, gold).is_empty():
        roads, files_df = scan_distinct_values(spark, gold, "road_id")
        file_count, unreadable_count = files_df.selectExpr(
            "count(*)", "count_if(NOT is_readable)"
        ).first()
        if unreadable_count:
            listed_files = (
                files_df.filter("NOT is_readable")
                .orderBy("path")
                .take(MAX_LISTED_FILES)
            )
            unreadable_paths = [
                unquote(file.path).replace(":///", ":/", 1) for file in listed_files
            ]
            log.warning(
                "skipping %d unreadable files: %s", unreadable_count, unreadable_paths
            )
    if file_count and unreadable_count == file_count:
        raise UnreadableInput(f"none of the {file_count} files in {gold} can be read")
    return finish_job(
        "list roads",
        roads,
        files=file_count,
        skipped=unreadable_count,
        unreadable_files=unreadable_paths,
    )


def _report_missing_data(
    windows: DataFrame, roads: Sequence[str] | None = None
) -> dict[str, Any]:
    """Report whether ``windows`` is empty and which of the requested roads have no data."""
    if roads is None:
        return {"no_data": windows.isEmpty()}
    found_roads = {row.road_id for row in lookups.get_distinct_roads(windows).collect()}
    return {
        "no_data": not found_roads,
        "roads_without_data": sorted(set(roads) - found_roads),
    }


def read_requests(
    spark: SparkSession, requests: str, gold: str, endpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Read the logged requests for an endpoint and the gold rows needed to answer them."""
    requests_df = read_table(spark, requests, schemas.REQUESTS).filter(
        col("endpoint") == endpoint
    )
    return requests_df, filter_by_keys(read_gold(spark, gold), requests_df)


def current_status(
    spark: SparkSession,
    gold: str,
    roads: Sequence[str] | None = None,
    since: datetime.date | None = None,
    newest_file_only: bool = False,
) -> JobResult:
    """Return the latest speed, index, category and trend for the given roads (default: all)."""
    windows = read_gold(spark, gold, roads, since, newest_file_only)
    return finish_job(
        "current status",
        lookups.get_current_status(windows),
        **_report_missing_data(windows, roads),
    )


def road_history(
    spark: SparkSession,
    gold: str,
    hours: float = lookups.HISTORY_HOURS,
    roads: Sequence[str] | None = None,
    since: datetime.date | None = None,
    newest_file_only: bool = False,
) -> JobResult:
    """Return the last ``hours`` of windows per road, sorted for plotting if ``roads`` is given."""
    windows = read_gold(spark, gold, roads, since, newest_file_only)
    history_df = lookups.get_history(windows, hours)
    if roads is not None:
        history_df = history_df.orderBy("road_id", "point_no")
    return finish_job(
        "road history", history_df, **_report_missing_data(windows, roads)
    )


def latest_file_updates(spark: SparkSession, gold: str) -> JobResult:
    """Return each road's latest window from the most recently written gold file."""
    windows = read_gold(spark, gold, newest_file_only=True)
    updates_df = lookups.get_latest_windows(windows, "file_id")
    return finish_job(
        "latest file updates", updates_df, **_report_missing_data(windows)
    )


def serve_status_requests(spark: SparkSession, requests: str, gold: str) -> JobResult:
    """Answer each logged status request as of its request time."""
    requests_df, windows = read_requests(spark, requests, gold, "current")
    return finish_job(
        "serve status requests", lookups.answer_status_requests(requests_df, windows)
    )


def serve_history_requests(
    spark: SparkSession, requests: str, gold: str, unanswered: str
) -> JobResult:
    """Answer each logged history request and write those without data to ``unanswered``."""
    requests_df, windows = read_requests(spark, requests, gold, "historical")
    unmatched_table = ParquetTable(
        spark, unanswered, "request_id bigint, road_id string"
    )
    unmatched_table.overwrite(
        lookups.requests_without_data(
            lookups.filter_history_requests(requests_df), windows
        )
    )
    return finish_job(
        "serve history requests",
        lookups.answer_history_requests(requests_df, windows),
        requests_without_data=unmatched_table.read().count(),
        listed_in=unmatched_table.path,
    )

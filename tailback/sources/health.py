"""Detect unreadable files in a Parquet directory."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tailback.session import materialize
from tailback.sources.parquet import read_table

# An empty Parquet file contains only a footer and is far smaller than this.
_MAX_EMPTY_FILE_BYTES = 1 << 16


def scan_distinct_values(
    spark: SparkSession, path: str, column: str
) -> tuple[DataFrame, DataFrame]:
    """Return a string column's distinct values, and each file's ``path`` and ``is_readable``.

    The column is scanned once, ignoring corrupt files. A file is readable if the scanned row count
    matches its footer, or if it is a valid Parquet file with no rows.
    """
    scan_df = read_table(spark, path, f"{column} string", ignoreCorruptFiles="true")
    file_path = col("_metadata.file_path").alias("path")
    grouped = (
        scan_df.groupBy(file_path, column)
        .count()
        .groupingSets([["path"], [column]], "path", column)
    )
    counts_df = materialize(grouped.agg(F.sum("count").alias("count")))
    # A plain row count reads only the footers.
    intact_df = (
        scan_df.groupBy(file_path).count().join(counts_df, ["path", "count"], "semi")
    )
    files_df = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    status_df = files_df.select(file_path).join(intact_df, "path", "left")
    status_df = materialize(
        status_df.selectExpr("path", "count IS NOT NULL AS is_readable")
    )
    if not status_df.filter("NOT is_readable").isEmpty():
        checks_by_path = status_df.union(_check_small_files(files_df)).groupBy("path")
        status_df = materialize(
            checks_by_path.agg(F.max("is_readable").alias("is_readable"))
        )
    return counts_df.select(column).dropna(), status_df


def _check_small_files(files_df: DataFrame) -> DataFrame:
    @arrow_udf("boolean")
    def is_empty(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_has_no_rows(content.as_buffer()) for content in contents], pa.bool_()
        )

    small_files_df = files_df.filter(f"length <= {_MAX_EMPTY_FILE_BYTES}")
    return small_files_df.select("_metadata.file_path", is_empty("content"))


def _has_no_rows(content: pa.Buffer) -> bool:
    try:
        return pq.read_metadata(pa.BufferReader(content)).num_rows == 0
    except (pa.ArrowException, OSError):
        return False

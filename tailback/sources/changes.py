"""Append-only changelog tables that back the streaming views."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, max_by

from tailback.operators.joins import filter_by_keys
from tailback.sources.parquet import ParquetTable, Partitioning


class ChangelogTable:
    """A merge-on-read Parquet table with extra ``revision`` and ``removed`` (tombstone) columns.

    The highest revision of each key is current unless it is a tombstone, so a batch only writes
    changed rows. The ``keys`` must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        log_schema = f"{schema}, revision bigint, removed boolean"
        self.log = ParquetTable(spark, path, log_schema, partitioning)
        self.keys, self.columns = list(keys), self.log.columns[:-2]

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those whose first key appears in ``beside``."""
        log_df = self.log.read()
        if beside is not None:
            log_df = filter_by_keys(log_df, beside, self.keys[0], exact=True)
        return self._latest(log_df).filter("NOT removed").select(self.columns)

    def compact(self, since: datetime.date | None = None) -> int:
        """Drop superseded revisions from the table, or from its partitions from ``since`` onward.

        Safe to run while the stream is writing. Returns the number of files replaced.
        """
        partitions = None
        if since is not None and self.log.partitioning:
            is_recent = expr(self.log.partitioning.expression) >= since.isoformat()
            partitions = self.log.partitions_of(self.log.read().filter(is_recent))
        snapshot = self.log.snapshot(partitions)
        # Keep tombstones that have older revisions, which could survive an interrupted compaction.
        self.log.replace(
            snapshot, self._latest(snapshot.rows).filter("NOT removed OR revisions > 1")
        )
        return len(snapshot.files)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.log.columns if name not in self.keys]
        latest_values = (max_by(name, "revision").alias(name) for name in value_columns)
        return df.groupBy(*self.keys).agg(*latest_values, count("*").alias("revisions"))

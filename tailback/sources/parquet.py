"""Plain Parquet tables that support concurrent streaming and batch writes.

Spark's overwrite mode deletes before it writes, and its file sink hides files from other writers.
This module stages new files in a hidden subdirectory and then moves them into place. Replaced files
are archived only afterwards, so an interruption never loses data and any Parquet reader can read
the table. Archived files are kept intact under ``_superseded``; the library never deletes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tailback.errors import ConcurrentWrite, IncompatibleTableType
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df

SUPERSEDED_DIR = "_superseded"
# A job that touches more partitions than this reads the whole table instead of listing them.
MAX_LISTED_PARTITIONS = 10_000
_OWNER = "_stream"
_BATCHES = "_batches"
_FILE_SINK_LOG = "_spark_metadata"


def _has_unpartitioned_files(folder: Folder) -> bool:
    return folder.is_file() or folder.count("[^_.]*") > folder.count("[^_.]*=*")


def read_table(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, plus any partition columns."""
    folder = Folder(spark, path)
    # Without recursive lookup, Spark skips files stored alongside partition directories.
    reader = spark.read.options(
        recursiveFileLookup=_has_unpartitioned_files(folder), **options
    )
    return reader.schema(schema).parquet(folder.path)


class Partitioning(NamedTuple):
    """A partition spec: the partition column name and the SQL expression that computes it.

    With ``sorted_by``, each file holds one range of those columns, enabling data skipping on the
    first. Set ``arrives_grouped`` if each task's rows already fall into few partitions; they are
    then written without a shuffle.
    """

    name: str
    expression: str
    sorted_by: Sequence[str] = ()
    arrives_grouped: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and distribute rows so that larger partitions get more tasks."""
        partitioned_df = df.withColumn(self.name, expr(self.expression))
        if self.sorted_by:
            sort_keys = (self.name, *self.sorted_by)
            return partitioned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
        return (
            partitioned_df
            if self.arrives_grouped
            else partitioned_df.hint("rebalance", self.name)
        )


def daily_partitioning(name: str, time_col: str, **options: Any) -> Partitioning:
    """Return a spec that partitions by the date of ``time_col``, such as ``2026-03-06``."""
    return Partitioning(name, f"string(date({time_col}))", **options)


class Snapshot(NamedTuple):
    """A set of data files, with paths relative to the table root, and the rows they contain."""

    rows: DataFrame
    files: Sequence[str]


class ParquetTable:
    """A Parquet table at ``path``. One stream and one batch job may write to it concurrently.

    With ``in_deliveries``, each write is published atomically as a ``delivery=<id>`` subdirectory,
    so downstream streams never see a partial write. If another writer created the table without
    subdirectories, appends keep that flat layout until the table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        in_deliveries: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self._layout = StructType.fromDDL(schema)
        self._in_deliveries = in_deliveries
        self._own_batch = None
        self.path, self.columns = self._folder.path, self._layout.names

    @property
    def is_divided(self) -> bool:
        """Whether all data files are in partition directories."""
        return not _has_unpartitioned_files(self._folder)

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in ``df``, or None (all partitions) if there are too many."""
        values_df = df.selectExpr(self.partitioning.expression).dropna().distinct()
        partitions = [
            value for (value,) in values_df.limit(MAX_LISTED_PARTITIONS + 1).collect()
        ]
        return sorted(partitions) if len(partitions) <= MAX_LISTED_PARTITIONS else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. An unpartitioned table is read in full."""
        return self._scan(partitions, self.schema).select(self.columns)

    def snapshot(
        self, partitions: Collection[str] | None = None, schema: str = ""
    ) -> Snapshot:
        """Read rows and list their files for :meth:`replace`, optionally overriding the schema."""
        df = self._scan(partitions, schema or self.schema)
        root = f"{self._folder.uri}/"
        files = [unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles()]
        if self._can_choose(partitions, df):
            pattern = re.compile(f".*/{self.partitioning.name}=([^/]*)/")
            selected = set(partitions)
            files = [name for name in files if pattern.match(name)[1] in selected]
        return Snapshot(df, [name.removeprefix(root) for name in files])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._add(df, self.is_divided)

    def replace(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Replace the files in ``snapshot`` with ``df``, leaving files added since untouched.

        If interrupted, the table contains both old and new rows until the job is rerun.
        """
        self._add(df, divided=True)
        archive_dir = f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}"
        for name in snapshot.files:
            self._folder.rename(name, f"{archive_dir}/{name}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. Fails if a stream owns it, as the stream relies on its output."""
        if self._folder.exists(_OWNER):
            raise ConcurrentWrite(
                f"{self.path} is written by a stream; rebuild into a new folder"
            )
        self.replace(self.snapshot(), df)

    def claim(self, stream_id: str) -> None:
        """Register the owning stream. A second one would reread the source and double-count it."""
        if not self._folder.exists(_OWNER):
            self._folder.create(f"{_OWNER}/{stream_id}")
        elif not self._folder.exists(f"{_OWNER}/{stream_id}"):
            raise ConcurrentWrite(
                f"{self.path} belongs to a stream with another progress folder"
            )

    def finish(self, batch_id: str) -> bool:
        """Complete any interrupted publish of a micro-batch and return whether it was committed."""
        self._publish(f"{_BATCHES}/{batch_id}")
        return self._folder.exists(f"{_BATCHES}/{batch_id}")

    def append_once(self, df: DataFrame, batch_id: str) -> None:
        """Append a micro-batch idempotently, discarding replays of a committed batch.

        ``df`` is evaluated even on a replay, because that is what commits the stream's state.
        """
        staging_dir = self._draft(df, self.is_divided)
        commit_dir = f"{_BATCHES}/{batch_id}"
        if self.finish(batch_id):
            self._folder.remove(staging_dir)
            return
        self._folder.rename(staging_dir, commit_dir)
        self._publish(commit_dir)
        if self._own_batch:
            self._folder.remove(self._own_batch)
        self._own_batch = commit_dir

    def _can_choose(self, partitions: Collection[str] | None, df: DataFrame) -> bool:
        return partitions is not None and self.partitioning.name in df.columns

    def _scan(self, partitions: Collection[str] | None, schema: str) -> DataFrame:
        if self._folder.is_empty():
            return create_empty_df(self.spark, schema)
        df = read_table(self.spark, self.path, schema)
        if not self._can_choose(partitions, df):
            return df
        return df.filter(
            col(self.partitioning.name).cast("string").isin(list(partitions))
        )

    def _add(self, df: DataFrame, divided: bool) -> None:
        staging_dir = self._draft(df, divided)
        self._publish(staging_dir)
        self._folder.remove(staging_dir)

    def _draft(self, df: DataFrame, divided: bool) -> str:
        """Stage ``df`` in its final layout in a hidden subdirectory, and return its name."""
        if self._folder.is_file() or self._folder.exists(_FILE_SINK_LOG):
            raise IncompatibleTableType(
                f"readers of {self.path} would not see any files added to it"
            )
        write_id = uuid.uuid4().hex
        df = df.select(self.columns).to(self._layout)
        staging_dir = f"_draft-{write_id}"
        writer = df.write
        if divided and self.partitioning:
            writer = self.partitioning.arrange(df).write.partitionBy(
                self.partitioning.name
            )
        delivery_suffix = (
            f"/delivery=d{write_id}" if divided and self._in_deliveries else ""
        )
        writer.parquet(f"{self.path}/{staging_dir}{delivery_suffix}")
        return staging_dir

    def _publish(self, staging_dir: str) -> None:
        for entry in self._folder.names(staging_dir):
            names = [entry]
            if "=" in entry and not self._in_deliveries:
                names = [
                    f"{entry}/{name}"
                    for name in self._folder.names(f"{staging_dir}/{entry}")
                ]
            for name in names:
                self._folder.rename(f"{staging_dir}/{name}", name)

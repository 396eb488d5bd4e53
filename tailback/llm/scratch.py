"""Temporary tables in shared storage that survive executor loss and last for one operation."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tailback.session import session_settings, new_work_dir
from tailback.sources.files import Folder


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files on completion.

    Spark otherwise keeps them until garbage collection, so a multi-step pipeline would need enough
    disk space for the shuffle files of all steps at once.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back to truncate its lineage."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDir(AbstractContextManager):
    """A temporary folder that is deleted on exit. Results used afterwards must not read from it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = new_work_dir(spark, purpose)
        parent_path, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent_path)
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new table in this folder so it is computed only once."""
        return materialize(df, f"{self.path}/table-{next(self._numbers)}")

    def __exit__(self, *exc_info) -> None:
        self._parent.remove(self._name)

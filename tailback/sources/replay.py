"""Replay a stored table into a streaming source directory, one delivery at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from tailback.session import limit_task_size
from tailback.sources.files import Folder

_STAGING_DIR = "_waiting"


def replay_deliveries(
    df: DataFrame, path: str, delivery_number: Column
) -> Iterator[int]:
    """Publish ``df`` to ``path`` in ascending order of the integer ``delivery_number``.

    The data is written once, without a shuffle, to a hidden staging directory. Each iteration then
    publishes one delivery and yields the number remaining.
    """
    folder = Folder(df.sparkSession, path)
    numbered_df = df.withColumn("delivery", delivery_number)
    with limit_task_size(df.sparkSession, df.count()):
        numbered_df.write.partitionBy("delivery").parquet(
            f"{folder.path}/{_STAGING_DIR}"
        )
    delivery_dirs = sorted(
        folder.names(_STAGING_DIR), key=lambda name: int(name.partition("=")[2])
    )
    for published_count, name in enumerate(delivery_dirs, start=1):
        folder.rename(f"{_STAGING_DIR}/{name}", name)
        yield len(delivery_dirs) - published_count

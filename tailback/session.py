"""SparkSession setup and the shared directory for intermediate results."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tailback.errors import TailbackError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
# Grouping or sorting this many narrow rows takes a few hundred MB.
ROWS_PER_TASK = 500_000
# Approximate compressed size of ROWS_PER_TASK rows in a file and in a shuffle.
_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}

T = TypeVar("T")

# Performance tuning only: job results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Gold rows are narrow during the shuffle but grow 20x when expanded into model inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The feature plans generate more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Long-running streams rely on Spark cleaning up checkpoints that no DataFrame references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "tailback",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost Spark cannot estimate from its input size.

    Uses one task per shuffle partition, and at least one per core. Spark's default partition count
    targets clusters, which may also scale up later, so local mode defaults to the core count.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_machine(spark):
            raise TailbackError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tailback-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tailback/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent chains of Spark jobs concurrently to make use of idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each task separately: threads that share a wrapper also share job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64m`` or ``128MB``, to a byte count."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate how many tasks are needed to group or sort ``rows`` narrow rows."""
    return max(get_parallelism(spark), math.ceil(rows / ROWS_PER_TASK))


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Return a context manager that caps task size and scales the task count with ``rows``.

    Spark sizes tasks by compressed bytes, but narrow rows take 20x as much memory once grouped or
    sorted. Existing settings that produce smaller tasks are preserved.
    """
    limits = _BYTES_PER_TASK.items()
    settings = {
        key: str(min(size, _parse_byte_size(spark.conf.get(key))))
        for key, size in limits
    }
    return session_settings(
        spark, settings | {SHUFFLE_PARTITIONS: str(estimate_task_count(spark, rows))}
    )

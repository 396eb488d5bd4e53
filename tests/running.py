"""Run small queries concurrently, since running them serially would leave most cores idle."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from tailback.plans.catalogue import QUERIES


def run_queries(
    spark: SparkSession, query_names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Return each query's result as a completed future, so errors surface in that query's test."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}

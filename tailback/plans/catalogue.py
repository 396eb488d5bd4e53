"""Registry of predefined queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs.results import JobResult, finish_job
from tailback.plans import (
    features,
    forecasts,
    gold,
    ingest,
    live,
    lookups,
    monitoring,
    patterns,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        gold,
        lookups,
        features,
        forecasts,
        training,
        monitoring,
        patterns,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, query: str, data: str) -> JobResult:
    """Run a predefined query against a dataset directory."""
    return finish_job(query, QUERIES[query](spark, data), query=query)

"""The job result type and helpers for reporting counts and metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tailback.operators.monitoring import compute_error_metrics

log = logging.getLogger("tailback.jobs")


class JobResult(NamedTuple):
    """A job's output DataFrame and its report of counts and metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log the report and return it with the output rows."""
    log.info("%s: %s", job_name, report)
    return JobResult(rows, report)


def observe_counts(
    rows: DataFrame, action: Callable[[DataFrame], None], **predicates: str
) -> dict[str, int]:
    """Run ``action`` on ``rows`` and count the matches for each SQL predicate in the same pass."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if({predicate}) AS `{name}`")
        for name, predicate in predicates.items()
    )
    action(rows.observe(observation, *count_exprs))
    return observation.get


def counts_by(rows: DataFrame, column: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column."""
    return dict(rows.groupBy(column).count().collect())


def collect_report(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary DataFrame to the driver as a sorted list of dicts."""
    return [row.asDict() for row in sorted(summary_df.collect())]


def metrics_report(predictions_df: DataFrame, *group_cols: str) -> list[dict[str, Any]]:
    """Return MAE, RMSE and R-squared, grouped by the low-cardinality ``group_cols``."""
    return collect_report(compute_error_metrics(predictions_df, *group_cols))

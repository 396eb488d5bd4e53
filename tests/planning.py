"""Helpers for inspecting Spark query plans and stage metrics."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Disable auto-broadcast joins and AQE coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _wait_for_listeners(spark: SparkSession):
    """Wait for listeners to update job and query status, then return the JVM SparkContext."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the status data for the last attempt of each of its stages."""
    first_job_id = _wait_for_listeners(spark).dagScheduler().nextJobId()
    action()
    context = _wait_for_listeners(spark)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its stages."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def capture_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plan of each query it executes."""

    def get_recent_executions() -> list:
        _wait_for_listeners(spark)
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return [executions.apply(i) for i in range(executions.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    action()
    new_executions = (
        execution
        for execution in get_recent_executions()
        if execution.executionId() not in previous_ids
    )
    return [execution.physicalPlanDescription() for execution in new_executions]

"""End-to-end streaming pipeline from flow service responses to each road's status and forecast."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tailback import schemas
from tailback.models.store import DEFAULT_MODEL, open_models
from tailback.operators import messages as flow
from tailback.sources import topic as raw
from tailback.sources.tables import stream_table
from tailback.streaming.feed import start_update_feed
from tailback.streaming.forecasts import start_dashboard
from tailback.streaming.medallion import start_gold, start_silver
from tailback.streaming.runner import (
    EVERY_WINDOW,
    TriggerConfig,
    run_pipeline,
    start_append_stream,
    start_foreach_batch,
)


def start_polls(
    spark: SparkSession,
    polls: str,
    topic: str,
    progress: str,
    pace: TriggerConfig = EVERY_WINDOW,
    source: str = flow.FLOW_SOURCE,
) -> StreamingQuery:
    """Stream logged flow service responses to the raw topic and report how many are skipped.

    Delivery is exactly once for a file-based topic and at least once for Kafka.
    """
    polls_df = stream_table(spark, polls, schemas.FLOW_POLLS, pace.max_files)
    responses = flow.parse_poll_responses(polls_df, source)
    outcome_counts = (
        count_if(expr(condition)).alias(name)
        for name, condition in flow.POLL_OUTCOMES.items()
    )
    records = flow.to_raw_messages(responses.observe("polls", *outcome_counts))
    if raw.is_kafka(topic):
        return start_foreach_batch(
            records, progress, pace, lambda batch: raw.publish(batch.rows, topic)
        )
    return start_append_stream(
        records, raw.file_topic_table(spark, topic), progress, pace
    )


def run_live_system(
    spark: SparkSession,
    polls: str,
    topic: str,
    silver: str,
    gold: str,
    messages: str,
    dashboard: str,
    models: str,
    progress: str,
    pace: TriggerConfig = EVERY_WINDOW,
    model: str = DEFAULT_MODEL,
) -> None:
    """Run all stages from the polls to the feed and the dashboard, and fail if any fails."""
    open_models(spark, models).forecasters([model])
    stages = {
        "polls": partial(start_polls, spark, polls, topic),
        "silver": partial(start_silver, spark, topic, silver),
        "gold": partial(start_gold, spark, silver, gold),
        "feed": partial(start_update_feed, spark, gold, messages),
        "dashboard": partial(
            start_dashboard, spark, gold, models, dashboard, model=model
        ),
    }
    run_pipeline(stages, progress, pace)

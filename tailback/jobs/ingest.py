"""Batch ingestion jobs: publishing polls, quarantining messages and replaying the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback import schemas
from tailback.jobs.results import JobResult, observe_counts, counts_by, finish_job
from tailback.operators import messages
from tailback.session import limit_task_size, materialize
from tailback.sources.parquet import ParquetTable, Partitioning, read_table
from tailback.sources.tables import silver_table
from tailback.sources.topic import publish, read_topic

SCREENED_SCHEMA = "msg_offset bigint, reason string, msg_key binary, msg_value binary, appended_at timestamp_ntz"
QUARANTINED, ACCEPTED = "quarantined", "accepted"


def _silver_from_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read the whole topic as silver rows. ``batch_id`` is null, as no micro-batch is involved."""
    df = messages.to_silver(read_topic(spark, topic))
    return df.selectExpr("*", "bigint(NULL) AS batch_id")


def screened_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of validated messages, partitioned into quarantined and accepted."""
    verdict_expr = f"if(reason IS NULL, '{ACCEPTED}', '{QUARANTINED}')"
    partitioning = Partitioning("verdict", verdict_expr, arrives_grouped=True)
    return ParquetTable(spark, path, SCREENED_SCHEMA, partitioning)


def publish_flow_polls(
    spark: SparkSession, polls: str, topic: str, source: str = messages.FLOW_SOURCE
) -> JobResult:
    """Publish the flow service's logged responses to the raw topic as keyed messages."""
    responses = messages.parse_poll_responses(
        read_table(spark, polls, schemas.FLOW_POLLS), source
    )
    counts = observe_counts(
        responses,
        lambda df: publish(messages.to_raw_messages(df), topic),
        **messages.POLL_OUTCOMES,
    )
    encoded = messages.encode(responses.filter("problem IS NULL"))
    published = encoded.select(
        "poll_id", "msg_key", "msg_value", *schemas.MESSAGE_FIELDS
    )
    return finish_job("publish flow polls", published, **counts)


def quarantine_messages(spark: SparkSession, topic: str, target: str) -> JobResult:
    """Quarantine messages missing a road or timestamp, with the rejection reason and raw bytes.

    Quarantined and accepted messages share one write, so each lands in exactly one partition.
    """
    table = screened_table(spark, target)
    table.overwrite(messages.validate_messages(read_topic(spark, topic)))
    rejected = table.read([QUARANTINED])
    counts = dict.fromkeys(messages.REJECTION_RULES, 0) | counts_by(rejected, "reason")
    return finish_job("quarantine messages", rejected, **counts)


def backfill_silver(spark: SparkSession, topic: str, silver: str) -> JobResult:
    """Rebuild silver from the entire topic, e.g. after a change to the cleaning rules."""
    table = silver_table(spark, silver)
    table.overwrite(_silver_from_topic(spark, topic))
    return finish_job("backfill silver", table.read().drop("batch_id"))


def import_silver(spark: SparkSession, stored: str, silver: str) -> JobResult:
    """Import another writer's readings into a silver table, deriving the missing columns."""
    table = silver_table(spark, silver)
    readings = read_table(spark, stored, table.schema)
    with limit_task_size(spark, readings.count()):
        table.overwrite(messages.add_derived_silver_columns(readings))
    return finish_job("import silver", table.read())


def replay_into_silver(spark: SparkSession, topic: str, silver: str) -> JobResult:
    """Replay the topic, insert readings missing from silver and report each message's outcome."""
    table = silver_table(spark, silver)
    message_count = read_topic(spark, topic).count()
    with limit_task_size(spark, message_count):
        replayed = materialize(_silver_from_topic(spark, topic))
    existing = table.read(table.partitions_of(replayed))
    with limit_task_size(spark, message_count + existing.count()):
        outcomes = materialize(messages.classify_replay_outcomes(replayed, existing))
    counts = counts_by(outcomes, "outcome")
    if counts.get("inserted"):
        table.append(outcomes.filter("outcome = 'inserted'"))
    df = outcomes.select(
        "msg_offset", "segment_id", "timestamp_ist_ts", "source", "outcome"
    )
    return finish_job("replay into silver", df, **counts)

"""Convert flow API responses to raw messages, and raw messages to silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from tailback import schemas
from tailback.functions import clock
from tailback.functions.congestion import (
    INDEX_DECIMALS,
    index_from_speeds,
    level_from_speeds,
)
from tailback.functions.numbers import clamp, finite, nan_to_null
from tailback.functions.payloads import parse_json_object
from tailback.operators.joins import salted_join

FLOW_SOURCE = "flow_api"
HTTP_OK = 200
DELAYED_AFTER_SECONDS = 60
# SQL predicate for each poll outcome, applied to the output of :func:`parse_poll_responses`.
POLL_OUTCOMES = {
    "published": "problem IS NULL",
    "failed": "problem = 'failed'",
    "no_flow_data": "problem = 'no_flow_data'",
}

_DOUBLE_FIELDS = (
    "lat",
    "lon",
    "speed_current_kmph",
    "speed_freeflow_kmph",
    "congestion_index",
)


def _speed_columns() -> tuple[Column, Column]:
    return col("speed_current_kmph"), col("speed_freeflow_kmph")


def parse_poll_responses(polls: DataFrame, source: str = FLOW_SOURCE) -> DataFrame:
    """Parse each poll response into the nine message fields, setting ``problem`` if unusable."""
    flow = col("reply.flowSegmentData")
    current = finite(flow["currentSpeed"])
    freeflow = finite(flow["freeFlowSpeed"])
    return polls.withColumn(
        "reply", parse_json_object(col("body"), schemas.FLOW_RESPONSE)
    ).select(
        "poll_id",
        "polled_at",
        "http_status",
        when(~col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(flow.isNull(), "no_flow_data")
        .alias("problem"),
        "segment_id",
        concat(clock.iso_text(col("polled_at")), lit("Z")).alias("timestamp_utc"),
        "lat",
        "lon",
        current.alias("speed_current_kmph"),
        freeflow.alias("speed_freeflow_kmph"),
        flow["currentTravelTime"].alias("travel_time_sec"),
        bround(index_from_speeds(current, freeflow), INDEX_DECIMALS).alias(
            "congestion_index"
        ),
        lit(source).alias("source"),
    )


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Count usable polls and each type of failure per road and UTC hour."""
    problem = col("problem")
    status = col("http_status")
    return (
        parse_poll_responses(polls)
        .withColumn("poll_hour", clock.period_start("polled_at", clock.HOUR_SECONDS))
        .groupBy("segment_id", "poll_hour")
        .agg(
            count("*").alias("poll_count"),
            count_if(problem.isNull()).alias("usable_count"),
            count_if(status.isNull()).alias("timeout_count"),
            count_if(status != HTTP_OK).alias("error_status_count"),
            count_if(problem == "no_flow_data").alias("no_flow_data_count"),
        )
    )


def encode(records: DataFrame) -> DataFrame:
    """Add the topic's ``msg_key`` and JSON ``msg_value`` to rows with the nine message fields."""
    fields = struct(*schemas.MESSAGE_FIELDS)
    return records.withColumns(
        {
            "msg_key": concat_ws("|", "segment_id", "timestamp_utc"),
            "msg_value": to_json(fields, {"ignoreNullFields": "false"}),
        }
    )


def to_raw_messages(responses: DataFrame) -> DataFrame:
    """Encode usable responses as raw messages, with poll ID and time as offset and arrival time."""
    return encode(responses.filter("problem IS NULL")).selectExpr(
        "poll_id AS msg_offset",
        "binary(msg_key) AS msg_key",
        "binary(msg_value) AS msg_value",
        "polled_at AS appended_at",
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's nine payload fields, its UTC and local timestamps, and ``is_object``.

    Parsing is permissive: malformed values become null and no rows are dropped.
    """
    fields = {name: col(f"sent.{name}") for name in schemas.MESSAGE_FIELDS}
    fields |= {name: finite(fields[name]) for name in _DOUBLE_FIELDS}
    return (
        messages.withColumn(
            "sent", parse_json_object(col("msg_value"), schemas.MESSAGE)
        )
        .withColumns({"is_object": col("sent").isNotNull(), **fields})
        .withColumn("timestamp_utc_ts", clock.parse_utc(col("timestamp_utc")))
        .withColumn("timestamp_ist_ts", clock.to_local(col("timestamp_utc_ts")))
        .drop("sent")
    )


def repaired_index() -> Column:
    """Clamp the reported index to [0, 1], or derive it from the speeds if it is missing."""
    derived_index = F.round(index_from_speeds(*_speed_columns()), INDEX_DECIMALS)
    return coalesce(clamp(col("congestion_index")), derived_index)


def to_silver(messages: DataFrame) -> DataFrame:
    """Convert each raw message to one silver row. Supports batch and streaming input."""
    repaired = decode(messages).withColumn("congestion_index", repaired_index())
    return _add_date_and_level(repaired).select(*schemas.SILVER_FIELDS)


def add_derived_silver_columns(readings: DataFrame) -> DataFrame:
    """Fill in missing UTC timestamps and add the date and congestion level to stored readings."""
    event_time = coalesce("timestamp_utc_ts", clock.parse_utc(col("timestamp_utc")))
    return _add_date_and_level(readings.withColumn("timestamp_utc_ts", event_time))


def _add_date_and_level(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "date": expr("string(date(timestamp_ist_ts))"),
            "congestion_level": nan_to_null(level_from_speeds(*_speed_columns())),
        }
    )


REJECTION_RULES = {
    "empty": "coalesce(length(msg_value), 0) = 0",
    "not_json_object": "NOT is_object",
    "no_segment": "coalesce(segment_id, '') = ''",
    "no_timestamp": "coalesce(timestamp_utc, '') = ''",
    "bad_timestamp": "timestamp_utc_ts IS NULL",
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Tag each raw message with its first matching rejection ``reason``, or null if it is valid."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECTION_RULES.items()
    )
    return decode(messages).selectExpr(
        "msg_offset",
        f"CASE {cases} END AS reason",
        "msg_key",
        "msg_value",
        "appended_at",
    )


def build_repair_report(messages: DataFrame) -> DataFrame:
    """Summarize index repairs and ingestion delays per source and arrival hour."""
    raw_index = col("congestion_index")
    delay = col("delay")
    decoded = decode(messages).select(
        "source",
        "congestion_index",
        clock.period_start("appended_at", clock.HOUR_SECONDS).alias("arrival_hour"),
        index_from_speeds(*_speed_columns()).isNotNull().alias("computable"),
        clock.seconds_between(col("timestamp_utc_ts"), col("appended_at")).alias(
            "delay"
        ),
    )
    return decoded.groupBy("source", "arrival_hour").agg(
        count("*").alias("message_count"),
        count_if(raw_index.between(0, 1)).alias("index_kept"),
        count_if(~raw_index.between(0, 1)).alias("index_limited"),
        count_if(raw_index.isNull() & col("computable")).alias("index_filled"),
        count_if(raw_index.isNull() & ~col("computable")).alias("index_missing"),
        count_if(delay.isNull()).alias("no_time_count"),
        count_if(delay > DELAYED_AFTER_SECONDS).alias("delayed_count"),
        F.max(delay).alias("max_delay_seconds"),
    )


def classify_replay_outcomes(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Tag replayed silver rows with the ``outcome`` of merging them into ``stored`` readings.

    Readings are keyed by road, time and source. The first message with a new key is 'inserted' and
    its duplicates are 'repeat'. Existing keys are 'already_stored', and rows without a road or time
    are 'unusable'.
    """
    # Using a struct as the key makes the comparison on source null-safe.
    reading_key = (
        "if(segment_id IS NULL OR timestamp_ist_ts IS NULL, NULL, "
        "struct(segment_id, timestamp_ist_ts, source)) AS reading"
    )
    replayed = replayed.selectExpr("*", reading_key)
    occurrences = replayed.selectExpr(
        "reading", "msg_offset", "false AS is_stored"
    ).unionByName(
        stored.selectExpr(
            reading_key, "bigint(NULL) AS msg_offset", "true AS is_stored"
        )
    )
    key_summary = (
        occurrences.groupBy("reading")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter("first_offset IS NOT NULL")
    )
    outcome = (
        when(col("reading").isNull(), "unusable")
        .when(col("is_stored"), "already_stored")
        .when(col("msg_offset") > col("first_offset"), "repeat")
        .otherwise("inserted")
    )
    return (
        salted_join(
            replayed, key_summary, ["reading"], spread_by="msg_offset", how="left"
        )
        .withColumn("outcome", outcome)
        .drop("reading", "first_offset", "is_stored")
    )

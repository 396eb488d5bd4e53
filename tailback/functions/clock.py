"""Timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through
the session time zone, which shifts those in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    regexp_extract,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
    window,
)

LOCAL_TIMEZONE = "Asia/Kolkata"
WINDOW_SECONDS = 30
HOUR_SECONDS = 3600

# ISO-8601: group 1 is the date and time, group 2 the offset (at most 18 hours).
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|([+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)))?\z"
)
_NTZ_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Spark's watermark starts at 1970 and would drop older rows as late, so event time is shifted
# forward by 2000 years. The calendar repeats every 400 years: 2026-03-07 becomes 4026-03-07.
_EVENT_TIME_ORIGIN = "TIMESTAMP_NTZ '-0030-01-01 00:00:00'"


def parse_utc(text: Column) -> Column:
    """Parse ISO-8601 ``text`` to a UTC timestamp, or null if invalid. No offset means UTC."""
    local_time = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    return when(text.endswith("Z") | (offset == ""), local_time).otherwise(
        convert_timezone(offset, lit("UTC"), local_time)
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp with second precision and no time zone, or return null if invalid."""
    return when(text.rlike(_NTZ_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_local(utc: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), utc)


def to_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since 1970-01-01, without time zone conversion."""
    return ((time - expr(_EPOCH)).cast("decimal(24,6)") * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + micros * expr("INTERVAL 1 MICROSECOND")


def instant_to_utc(instant: Column) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return from_micros(unix_micros(instant))


def iso_text(time: Column) -> Column:
    """Format ``time`` as ISO-8601 truncated to seconds, e.g. ``2026-03-06T18:29:30``."""
    return translate(substring_index(time.cast("string"), ".", 1), " ", "T")


def add_seconds(time: Column, seconds: int) -> Column:
    """Add a fixed number of seconds to ``time``."""
    return time + expr(f"INTERVAL {int(seconds)} SECONDS")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (end - start).cast("decimal(24,6)").cast("double")


def period_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window containing ``time``. Drops rows where it is null."""
    return window(time, f"{seconds} seconds")["start"]


def to_event_time(time: Column) -> Column:
    """Convert ``time`` to the shifted TIMESTAMP_LTZ used for watermarks, truncated to seconds."""
    return timestamp_seconds(whole_seconds_between(expr(_EVENT_TIME_ORIGIN), time))


def from_event_time(event_time: Column) -> Column:
    """Convert shifted event time back to TIMESTAMP_NTZ; the inverse of :func:`to_event_time`."""
    return expr(_EVENT_TIME_ORIGIN) + unix_seconds(event_time) * expr(
        "INTERVAL 1 SECOND"
    )

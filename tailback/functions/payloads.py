"""Strict JSON decoding with Spark's built-in parser."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    transform,
    try_validate_utf8,
    when,
)


def parse_json_object(payload: Column, fields: str) -> Column:
    """Parse ``payload`` into a struct of ``fields``; null unless it is a single UTF-8 JSON object.

    A type mismatch nulls only the affected field. Plain ``from_json`` ignores trailing text and
    cannot distinguish ``{}`` from malformed input, so the payload is parsed as the first element
    of a two-element array. The second is a sentinel keyed by a random nonce that producers cannot
    forge: it is parsed in that position only if exactly one well-formed value precedes it.

    The result is a single-row generator, so use it only once per ``select``. The generator stops
    the optimizer from re-parsing the payload for every filter on a decoded field.
    """
    text = try_validate_utf8(payload.cast("string"))
    nonce = secrets.randbits(63)
    envelope = from_json(
        concat(lit("["), text, lit(f',{{"_{nonce}":true}}]')),
        f"array<struct<{fields}, _{nonce} boolean>>",
        {"allowSingleQuotes": "false"},
    )

    def extract_payload(values: Column) -> Column:
        has_sentinel = (size(values) == 2) & get(values, 1)[f"_{nonce}"]
        return when(has_sentinel, get(values, 0).dropFields(f"_{nonce}"))

    return explode(transform(array(envelope), extract_payload))

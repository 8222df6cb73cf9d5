"""Expressions that read one JSON event message.

A message is parsed once, into a variant, after wrapping it as the first element
of a two-element array whose second element is a random text. The wrapper parses to
exactly these two elements only when the payload is exactly one JSON value with nothing
but white space around it: a bare parse would accept trailing junk such as ``{...} x``,
and a payload that closes the array itself cannot know the text. Fields are then read from
the first element. Of repeated keys in an object the last counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.schemas import STRING_FIELDS

# Reasons a message is rejected, in the order they are tested.
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
BAD_TIMESTAMP = "bad_timestamp"
BAD_FIELD_TYPE = "bad_field_type"
REJECT_REASONS = (MALFORMED_JSON, NOT_AN_OBJECT, BAD_TIMESTAMP, BAD_FIELD_TYPE)

# ISO-8601 date-time: date, 'T', time, optional fraction, optional Z or +-hh:mm.
ISO_DATE_TIME = r"^(?!0000)(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

_SEAL = uuid.uuid4().hex

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def wrapped_json(payload: Column) -> Column:
    """The payload parsed inside a two-element array; null when invalid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f'\n,"{_SEAL}"]')))


def is_single_value(wrapped: Column) -> Column:
    """True when the wrapper holds exactly the payload value and the seal."""
    return (
        wrapped.isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _SEAL, F.lit(False))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )


def starts_object(payload: Column) -> Column:
    """True when the first non-white-space character is ``{``."""
    return payload.rlike(r"^[ \t\n\r]*\{")


def field(wrapped: Column, name: str, target: str = "variant") -> Column:
    """A top-level field of the payload object, cast to ``target`` or null."""
    return F.try_variant_get(wrapped, f"$[0].{name}", target)


def text_field(wrapped: Column, name: str) -> Column:
    """A string field: JSON text kept exactly, other JSON values as their text,
    absent or null as ''."""
    return F.coalesce(field(wrapped, name, "string"), F.lit(""))


def event_time(wrapped: Column) -> Column:
    """The ``timestamp`` field as a UTC timestamp in whole seconds, or null.

    The text must have the ISO-8601 shape; the fraction is dropped before the
    cast (truncation to seconds), and an offset converts the time to UTC. The
    cast returns null for impossible dates and times.
    """
    text = field(wrapped, "timestamp", "string")
    shaped = text.rlike(ISO_DATE_TIME)
    # In text of that shape the only '.' starts the fraction.
    whole = F.regexp_replace(text, r"\.\d+", "")
    return F.when(shaped, whole.try_cast("timestamp"))


def duration_ok(wrapped: Column) -> Column:
    """True when ``duration_seconds`` is absent, null or a 32-bit JSON integer."""
    raw = field(wrapped, "duration_seconds")
    as_long = field(wrapped, "duration_seconds", "bigint")
    is_integer = F.schema_of_variant(raw) == F.lit("BIGINT")
    in_range = as_long.between(INT32_MIN, INT32_MAX)
    return raw.isNull() | F.is_variant_null(raw) | (is_integer & in_range)


def reject_reason(payload: Column, wrapped: Column, ts: Column) -> Column:
    """The first rule the message breaks, or null when it is a valid event."""
    return (
        F.when(payload.isNull() | ~is_single_value(wrapped), F.lit(MALFORMED_JSON))
        .when(~starts_object(payload), F.lit(NOT_AN_OBJECT))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(~duration_ok(wrapped), F.lit(BAD_FIELD_TYPE))
    )


def event_columns(wrapped: Column, ts: Column) -> list[Column]:
    """The nine event fields plus ``event_date``, typed as the fact table."""
    cols = [text_field(wrapped, name).alias(name) for name in STRING_FIELDS]
    cols.append(ts.alias("timestamp"))
    cols.append(field(wrapped, "duration_seconds", "int").alias("duration_seconds"))
    cols.append(F.to_date(ts).alias("event_date"))
    return cols


def top_level_keys(wrapped: Column) -> Column:
    """Array of the payload object's top-level keys."""
    return F.map_keys(F.try_variant_get(wrapped, "$[0]", "map<string,variant>"))

"""Ingest: turn raw log messages into fact rows or quarantined messages.

``parse_messages`` is the single place where payload rules live. Batch jobs,
streaming jobs and log audits all call it, so every consumer agrees on which
messages are events and what their fields are. The work is one JSON parse and a
projection per row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import payload as P
from pulseboard.schemas import USER_EVENT_COLUMNS

LOG_COLUMNS = ("log_partition", "log_offset", "broker_ts", "msg_key", "payload")


def parse_messages(log: DataFrame, keep_wrapped: bool = False) -> DataFrame:
    """Log columns, ``reject_reason`` (null when accepted) and event columns."""
    wrapped = P.wrapped_json(F.col("payload"))
    staged = log.select(*[F.col(c) for c in LOG_COLUMNS], wrapped.alias("_json"))
    ts = P.event_time(F.col("_json"))
    staged = staged.withColumn("_ts", ts)
    out = staged.select(
        *[F.col(c) for c in LOG_COLUMNS],
        P.reject_reason(F.col("payload"), F.col("_json"), F.col("_ts")).alias("reject_reason"),
        *P.event_columns(F.col("_json"), F.col("_ts")),
        *([F.col("_json")] if keep_wrapped else []),
    )
    return out


def keep_rows(parsed: DataFrame, keep: Column, columns) -> DataFrame:
    """Rows of ``parsed`` where ``keep`` holds, projected to ``columns``.

    A plain ``where`` on a parsed column is pushed by the optimizer below the
    projection that parses the payload (and below any repartition), where it
    re-derives the column from the raw text: every message would be parsed
    twice, the first time before the rows are spread over the cluster. Passing
    the rows through a generator keeps the test above the single parse.
    """
    rows = F.filter(F.array(F.struct(*columns, keep.alias("_keep"))), lambda r: r["_keep"])
    return parsed.select(F.inline(rows)).drop("_keep")


def accepted_events(log: DataFrame) -> DataFrame:
    """Fact rows of the accepted messages, one per message, repeats kept."""
    parsed = parse_messages(log)
    return keep_rows(parsed, F.col("reject_reason").isNull(), USER_EVENT_COLUMNS)


def accepted_with_log(log: DataFrame) -> DataFrame:
    """Accepted messages with their log coordinates and event columns."""
    parsed = parse_messages(log)
    return keep_rows(parsed, F.col("reject_reason").isNull(), [*LOG_COLUMNS, *USER_EVENT_COLUMNS])


def quarantined(log: DataFrame) -> DataFrame:
    """Rejected messages: position, raw value and the reason."""
    parsed = parse_messages(log)
    cols = ["log_partition", "log_offset", "broker_ts", F.col("payload").alias("value"), "reject_reason"]
    return keep_rows(parsed, F.col("reject_reason").isNotNull(), cols)


def encode_events(events: DataFrame) -> DataFrame:
    """Keyed JSON messages for the event log, one per fact row.

    ``value`` holds the nine fields with the timestamp as ISO-8601 UTC text and
    an explicit null duration, so parsing it gives back the same row.
    """
    ts_text = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss")
    body = F.struct(
        "event_id", "user_id", "content_id", "action", "platform", "region", "session_id",
        ts_text.alias("timestamp"), F.col("duration_seconds"),
    )
    return events.select(
        F.col("user_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )

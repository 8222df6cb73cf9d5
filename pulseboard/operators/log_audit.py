"""Audits of the raw event log: rejects, schema drift, partition health, retries.

All of them reuse ``ingest.parse_messages``, so they judge messages exactly as
ingest does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import payload as P
from pulseboard.functions.expressions import hour_of
from pulseboard.operators.ingest import accepted_with_log, parse_messages, quarantined
from pulseboard.schemas import EVENT_FIELDS


def ingest_quarantine(log: DataFrame) -> DataFrame:
    """Every rejected message with its position, raw value and reason."""
    return quarantined(log).drop("broker_ts")


def reject_reason_summary(log: DataFrame) -> DataFrame:
    """Rejected messages per hour of arrival and reason."""
    return (
        quarantined(log)
        .groupBy(hour_of("broker_ts").alias("hour"), "reject_reason")
        .agg(F.count("*").alias("rejected"))
    )


def unexpected_payload_keys(log: DataFrame) -> DataFrame:
    """Top-level payload keys outside the nine event fields, with counts and times."""
    parsed = parse_messages(log, keep_wrapped=True)
    is_object = F.col("reject_reason").isNull() | F.col("reject_reason").isin(P.BAD_TIMESTAMP, P.BAD_FIELD_TYPE)
    # Keys of non-objects are empty, so every message can go through the explode.
    object_keys = F.when(is_object, P.top_level_keys(F.col("_json")))
    keys = parsed.select("broker_ts", F.explode(object_keys).alias("payload_key"))
    return (
        keys.where(~F.col("payload_key").isin(*EVENT_FIELDS))
        .groupBy("payload_key")
        .agg(F.count("*").alias("messages"), F.min("broker_ts").alias("first_seen"),
             F.max("broker_ts").alias("last_seen"))
    )


def log_partition_stats(log: DataFrame) -> DataFrame:
    """Per log partition: volume, offsets, times, key spread and rejects.

    Rows are first combined per (partition, key), which also yields the count
    of the most frequent key without a second pass over the messages.
    """
    parsed = parse_messages(log).select("log_partition", "log_offset", "broker_ts", "msg_key", "reject_reason")
    per_key = parsed.groupBy("log_partition", "msg_key").agg(
        F.count("*").alias("n"),
        F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"),
        F.min("broker_ts").alias("t0"), F.max("broker_ts").alias("t1"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("bad"),
    )
    keyed = F.col("msg_key").isNotNull()
    stats = per_key.groupBy("log_partition").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"),
        F.min("t0").alias("first_broker_ts"), F.max("t1").alias("last_broker_ts"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count("msg_key").alias("distinct_keys"),
        F.sum("bad").cast("bigint").alias("rejected"),
        F.max(F.when(keyed, F.col("n"))).alias("_top"),
    )
    share = F.coalesce(F.col("_top").cast("double") / F.col("messages").cast("double"), F.lit(0.0))
    return stats.withColumn("top_key_share", share).drop("_top")


def log_repeated_payloads(log: DataFrame) -> DataFrame:
    """Payload texts sent more than once, with copies, partitions and time span."""
    return (
        log.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.count("*").alias("copies"),
            F.size(F.collect_set("log_partition")).cast("bigint").alias("partitions"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("copies") > 1)
    )


LOG_REPEATED_PAYLOADS_SQL = """
SELECT payload, count(*) AS copies, count(DISTINCT log_partition) AS partitions,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM wire_events WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) > 1
"""


def key_user_mismatch(log: DataFrame) -> DataFrame:
    """Accepted messages whose key is null or differs from the event's user."""
    accepted = accepted_with_log(log)
    return accepted.where(F.col("msg_key").isNull() | (F.col("msg_key") != F.col("user_id"))).select(
        "log_partition", "log_offset", "msg_key", "user_id"
    )


def ingest_throughput_by_partition(log: DataFrame) -> DataFrame:
    """Accepted and rejected messages per log partition and minute of arrival."""
    parsed = parse_messages(log).select("log_partition", "broker_ts", "reject_reason")
    return parsed.groupBy("log_partition", F.date_trunc("minute", "broker_ts").alias("minute")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )

"""Sessions from activity gaps: a user's session ends after 30 idle minutes.

The stored session tags are chosen by senders and do not follow activity, so
sessions are rebuilt from event times. Consecutive events of a user belong to
one session while the gap between them is at most ``gap_minutes``.

This needs each user's events in time order, and one user can send a large
share of all events, so grouping by user would put that user in one task.
Instead the events are range-partitioned on (user_id, time): a busy user
spans several partitions. Each partition cuts its rows into local sessions in
order (a Pandas function over Arrow batches). A table with one row per
partition then says whether a partition's first session continues the
previous partition's last one, and gives each partition its offset in the
global session numbering. A local session's global number follows from its
partition's offset and its position, and local sessions with equal numbers
are merged. Only the per-partition table is broadcast; its size is bounded by
the partition count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_root

LOCAL_SCHEMA = "block int, local_idx long, user_id string, start long, end long, events long"


def _local_sessions_function(gap_seconds: int):
    """Per partition, rows sorted by (user, time) -> one row per local session.

    Built as a closure so executors receive it by value.
    """

    def local_sessions(batches):
        block = TaskContext.get().partitionId()
        users_out, starts_out, ends_out, counts_out = [], [], [], []
        carry = None  # the open session: [user, start, end, events]
        for pdf in batches:
            if pdf.empty:
                continue
            users = pdf["user_id"].to_numpy(dtype=object)
            ts = pdf["ts"].to_numpy(dtype=np.int64)
            new = np.ones(len(ts), dtype=bool)
            new[1:] = (users[1:] != users[:-1]) | (ts[1:] - ts[:-1] > gap_seconds)
            if carry is not None:
                new[0] = users[0] != carry[0] or ts[0] - carry[2] > gap_seconds
            # Rows are sorted by (user, time): a session is a run of rows between starts.
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(ts)) - 1
            if carry is not None and not new[0]:
                upto = first[0] - 1 if len(first) else len(ts) - 1
                carry[2] = int(ts[upto])
                carry[3] += int(upto + 1)
            for i, (a, b) in enumerate(zip(first, last)):
                if carry is not None:
                    users_out.append(carry[0])
                    starts_out.append(carry[1])
                    ends_out.append(carry[2])
                    counts_out.append(carry[3])
                carry = [users[a], int(ts[a]), int(ts[b]), int(b - a + 1)]
        if carry is not None:
            users_out.append(carry[0])
            starts_out.append(carry[1])
            ends_out.append(carry[2])
            counts_out.append(carry[3])
        n = len(users_out)
        if n:
            yield pd.DataFrame({"block": np.full(n, block, dtype=np.int32),
                                "local_idx": np.arange(n, dtype=np.int64),
                                "user_id": pd.Series(users_out, dtype=object),
                                "start": np.asarray(starts_out, dtype=np.int64),
                                "end": np.asarray(ends_out, dtype=np.int64),
                                "events": np.asarray(counts_out, dtype=np.int64)})

    return local_sessions


def user_sessions(events: DataFrame, gap_minutes: int = 30, blocks: int | None = None) -> DataFrame:
    """One row per activity session: user, its 1-based index, start, end, events, length."""
    spark = events.sparkSession
    checkpoint_root(spark)
    gap = gap_minutes * 60
    n = blocks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = events.select("user_id", F.unix_seconds("timestamp").alias("ts"))
    local = (
        rows.repartitionByRange(n, "user_id", "ts")
        .sortWithinPartitions("user_id", "ts")
        .mapInPandas(_local_sessions_function(gap), LOCAL_SCHEMA)
        .checkpoint()
    )
    # One row per non-empty partition: its first and last local session.
    per_block = local.groupBy("block").agg(
        F.count("*").alias("n_local"),
        F.min_by("user_id", "local_idx").alias("first_user"),
        F.min_by("start", "local_idx").alias("first_start"),
        F.max_by("user_id", "local_idx").alias("last_user"),
        F.max_by("end", "local_idx").alias("last_end"),
    )
    order = Window.orderBy("block")
    continues = (F.col("first_user") == F.lag("last_user").over(order)) & (
        F.col("first_start") - F.lag("last_end").over(order) <= F.lit(gap)
    )
    per_block = per_block.withColumn("continues", F.coalesce(continues, F.lit(False)))
    new_sessions = F.col("n_local") - F.col("continues").cast("long")
    per_block = per_block.select(
        "block", "continues",
        F.coalesce(F.sum(new_sessions).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("offset"),
    )
    gid = F.col("offset") + F.col("local_idx") + F.when(F.col("continues"), 0).otherwise(1)
    numbered = local.join(F.broadcast(per_block), "block").withColumn("gid", gid)
    sessions = numbered.groupBy("gid").agg(
        F.first("user_id").alias("user_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("events").alias("events"),
    )
    first_gid = sessions.groupBy("user_id").agg(F.min("gid").alias("first_gid"))
    return sessions.join(first_gid, "user_id").select(
        "user_id",
        (F.col("gid") - F.col("first_gid") + 1).alias("session_index"),
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        (F.col("end") - F.col("start")).alias("duration_seconds"),
    )


def user_session_summary(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user and day a session started: sessions, mean length, events per session."""
    sessions = user_sessions(events, gap_minutes)
    return sessions.groupBy("user_id", F.to_date("session_start").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.avg("duration_seconds").alias("avg_session_seconds"),
        F.max("duration_seconds").alias("longest_session_seconds"),
        F.sum("events").cast("bigint").alias("events"),
        (F.sum("events") / F.count("*")).alias("events_per_session"),
    )

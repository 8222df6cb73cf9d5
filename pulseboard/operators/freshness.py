"""Ingest freshness: arrival lag percentiles and watermark lateness audits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.expressions import hour_of
from pulseboard.operators.ingest import accepted_with_log
from pulseboard.session import checkpoint_root

# percentile_approx accuracy: rank error at most messages / 10,000.
PERCENTILE_ACCURACY = 10_000
NO_EARLIER = np.iinfo(np.int64).min


def arrival_lag_percentiles(log: DataFrame) -> DataFrame:
    """Per arrival hour: accepted messages, approximate lag percentiles, max lag.

    Lag is broker time minus event time in seconds. ``percentile_approx`` is a
    mergeable quantile summary, so a busy hour is summarised in every task and
    merged, never sorted in one place. Each percentile is an actual lag value.
    """
    accepted = accepted_with_log(log)
    lag = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).cast("double") / F.lit(1e6)
    per_hour = accepted.select(hour_of("broker_ts").alias("hour"), lag.alias("lag")).groupBy("hour").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_q"),
        F.max("lag").alias("lag_max"),
    )
    return per_hour.select(
        "hour", "messages",
        F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p95"), F.col("_q")[2].alias("lag_p99"),
        "lag_max",
    )


def _running_max_function():
    """Per partition, in row order: the greatest event time of earlier rows.

    Built as a closure so it is shipped to executors by value and needs no
    install of this package on the workers.
    """
    no_earlier = int(NO_EARLIER)

    def exclusive_running_max(batches):
        block = TaskContext.get().partitionId()
        best = no_earlier
        for pdf in batches:
            ev = pdf["ev"].to_numpy(dtype=np.int64)
            if len(ev) == 0:
                continue
            running = np.maximum.accumulate(np.maximum(ev, best))
            before = np.empty_like(running)
            before[0] = best
            before[1:] = running[:-1]
            best = int(running[-1])
            yield pd.DataFrame({"block": np.full(len(ev), block, dtype=np.int32),
                                "hour": pdf["hour"].to_numpy(dtype=np.int64), "ev": ev, "local_prev": before})

    return exclusive_running_max


def late_arrivals(log: DataFrame, allowed_seconds: int = 5, blocks: int | None = None) -> DataFrame:
    """Per arrival hour: accepted messages, those a watermark would call late, worst lateness.

    A message is late when its event time is more than ``allowed_seconds``
    before the greatest event time of all messages before it in broker order
    (broker time, then log partition, then offset). The running maximum is
    distributed: the log is range-partitioned on that order, each partition
    computes its own running maximum in order, and the maxima of all earlier
    partitions (one row per partition) are joined back. The partition-local
    result is checkpointed so partition numbers stay fixed between the passes.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    n = blocks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    accepted = accepted_with_log(log).select(
        "broker_ts", "log_partition", "log_offset",
        F.unix_seconds(hour_of("broker_ts")).alias("hour"),
        F.unix_seconds("timestamp").alias("ev"),
    )
    order = ["broker_ts", "log_partition", "log_offset"]
    local = (
        accepted.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("hour", "ev")
        .mapInPandas(_running_max_function(), "block int, hour long, ev long, local_prev long")
        .checkpoint()
    )
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        local.groupBy("block").agg(F.max("ev").alias("block_max"))
        .select("block", F.max("block_max").over(earlier_blocks).alias("prior_max"))
    )
    # One row per range partition: a bounded table, safe to broadcast.
    local_prev = F.when(F.col("local_prev") != F.lit(int(NO_EARLIER)), F.col("local_prev"))
    marked = local.join(F.broadcast(prior), "block").select(
        "hour", "ev", F.greatest(F.col("prior_max"), local_prev).alias("earlier_max")
    )
    lateness = F.col("earlier_max") - F.col("ev")
    is_late = F.coalesce(lateness > F.lit(allowed_seconds), F.lit(False))
    return marked.groupBy("hour").agg(
        F.count("*").alias("accepted"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, lateness)).cast("bigint").alias("max_lateness_seconds"),
    ).select(F.timestamp_seconds("hour").alias("hour"), "accepted", "late", "max_lateness_seconds")

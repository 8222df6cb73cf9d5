"""Partitions of the event log that fall silent while the log goes on.

The messages of a partition are reduced to runs without a silence. Runs merge in any order,
so they can be gathered batch by batch, and there is only one more of them than silences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = ["log_partition", "first_at", "last_at", "last_offset"]


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def signs_of_life(log: DataFrame, limit_minutes: int) -> DataFrame:
    """Per partition and slice of ``limit_minutes``, its first and last message; within a slice is no silence."""
    part = F.floor(F.unix_micros("broker_ts") / F.lit(limit_minutes * 60_000_000))
    last = F.max(F.struct("broker_ts", "log_offset"))
    found = log.where("broker_ts is not null").groupBy("log_partition", part).agg(F.min("broker_ts").alias("first_at"), last.alias("last"))
    return found.select("log_partition", "first_at", F.col("last.broker_ts").alias("last_at"), F.col("last.log_offset").alias("last_offset"))


def merge_runs(runs: DataFrame, limit_minutes: int) -> DataFrame:
    """Join runs of a partition that overlap or lie no more than the limit apart."""
    by_time = Window.partitionBy("log_partition").orderBy("first_at", "last_at", "last_offset")
    before = F.max("last_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(*RUN, F.coalesce(F.col("first_at") > before + _minutes(limit_minutes), F.lit(True)).cast("int").alias("new"))
    runs = runs.select(*RUN, F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    found = runs.groupBy("log_partition", "run").agg(F.min("first_at").alias("first_at"), F.max(F.struct("last_at", "last_offset")).alias("last"))
    return found.select("log_partition", "first_at", "last.*")


def silences(runs: DataFrame, limit_minutes: int) -> DataFrame:
    """Every silence of more than the limit; ``resumed_at`` is null while it lasts.

    A partition without later messages is silent once any other is more than the limit ahead.
    """
    runs = merge_runs(runs, limit_minutes)
    resumed = F.lead("first_at").over(Window.partitionBy("log_partition").orderBy("first_at"))
    newest = runs.agg(F.max("last_at").alias("newest"))
    found = runs.select("*", resumed.alias("resumed_at")).join(F.broadcast(newest))
    found = found.where(F.col("resumed_at").isNotNull() | (F.col("newest") > F.col("last_at") + _minutes(limit_minutes)))
    return found.select("log_partition", F.col("last_at").alias("silent_since"), "last_offset", "resumed_at")

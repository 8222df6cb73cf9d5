"""Reports kept up to date while the log streams in.

Every batch stores mergeable partial results under its number, so a replayed batch counts
once, and then publishes the report. Partials of earlier batches are merged now and then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import silence, trending
from pulseboard.operators.ingest import accepted_events
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming.aggregates import compact_partials
from pulseboard.streaming.common import with_trigger

SILENCES = "silent_partitions"
TRENDING = "trending_content"


def _store(wh: Warehouse, name: str, partials: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame], compact_every: int) -> None:
    """Store one batch's partial results, and merge those of earlier batches every ``compact_every`` batches."""
    partials = partials.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    wh.create_if_absent(name, partials.schema, ["batch_id"])
    wh.replace_partitions(name, partials, [str(batch_id)])
    if batch_id and batch_id % compact_every == 0:
        fold = lambda rows, under: merge(rows).withColumn("batch_id", F.lit(under).cast("bigint"))
        compact_partials(wh, batch_id, name, fold)


def start_silence_alerts(
    log: DataFrame, warehouse_root: str, checkpoint: str, limit_minutes: int = 15, trigger: dict | None = None, compact_every: int = 50
):
    """Publish after every batch which partitions are or were silent for more than the limit."""

    def alert(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, warehouse_root)
        runs = f"{SILENCES}_runs"
        _store(wh, runs, silence.signs_of_life(batch, limit_minutes), batch_id, partial(silence.merge_runs, limit_minutes=limit_minutes), compact_every)
        wh.overwrite(SILENCES, silence.silences(wh.read(runs), limit_minutes))

    writer = log.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).queryName(SILENCES)
    return with_trigger(writer, trigger).start()


def start_trending_content(log: DataFrame, warehouse_root: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 50):
    """Publish after every batch the most active content of the hours on the days it touched."""

    def rank(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, warehouse_root)
        counts = f"{TRENDING}_counts"
        _store(wh, counts, trending.count_content(batch), batch_id, trending.merge_counts, compact_every)
        day = F.to_date("hour")
        stored = wh.read(counts)
        days = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select(day).distinct().collect()]
        if days:
            touched = stored.where((F.col("hour") >= min(days)) & (day <= max(days)) & day.isin(days))
            ranking = trending.trending_content(touched).withColumn("day", day)
            wh.create_if_absent(TRENDING, ranking.schema, ["day"])
            wh.replace_partitions(TRENDING, ranking, map(str, days))

    writer = accepted_events(log).writeStream.foreachBatch(rank).option("checkpointLocation", checkpoint).queryName(TRENDING)
    return with_trigger(writer, trigger).start()


def read_silences(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """All silences known so far; those that last have no ``resumed_at``."""
    return Warehouse(spark, warehouse_root).read(SILENCES)


def read_trending_content(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The current ranking of every hour."""
    return Warehouse(spark, warehouse_root).read(TRENDING).drop("day")

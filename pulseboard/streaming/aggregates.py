"""Stateful streaming aggregates over the ingested events.

* ``start_minute_kpis``: one-minute tumbling windows per action and region with
  a 5-second watermark, emitted in append mode once a window closes. Distinct
  counts use theta sketches, whose state stays bounded per window.
* ``start_hourly_rollup``: every micro-batch stores mergeable hourly partials
  under its batch id; a replayed batch overwrites its own partials. Readers
  merge partials with ``read_hourly_rollup``.
* ``start_action_totals``: running totals per action kept in the state store
  and republished in full after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.sketches import approx_distinct
from pulseboard.operators.ingest import accepted_events
from pulseboard.operators.rollups import fold_partials, merge_partials, sketch_partials
from pulseboard.schemas import ENGAGEMENT_KPIS, HOURLY_PARTIALS
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming.common import with_trigger

PARTIALS_TABLE = "hourly_partials"
TOTALS_TABLE = "action_totals"
TOTALS_SCHEMA = T.StructType([T.StructField("action", T.StringType()), T.StructField("events", T.LongType())])


def windowed_kpis(events: DataFrame, allowed_delay: str = "5 seconds", window: str = "1 minute") -> DataFrame:
    """Watermarked tumbling-window KPIs of a streaming events DataFrame."""
    return (
        events.withWatermark("timestamp", allowed_delay)
        .groupBy(F.window("timestamp", window).alias("w"), "action", "region")
        .agg(
            F.count("*").alias("event_count"),
            approx_distinct("user_id").alias("unique_users"),
            approx_distinct("content_id").alias("unique_content"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "action", "region", "event_count", "unique_users", "unique_content",
        )
    )


def start_minute_kpis(log: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Stream closed one-minute KPI windows into a Parquet table."""
    kpis = windowed_kpis(accepted_events(log))
    writer = (
        kpis.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).queryName("minute_kpis")
    )
    return with_trigger(writer, trigger).start(table_path)


def read_kpis(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(ENGAGEMENT_KPIS).parquet(table_path)


# Batch id under which folded partials of earlier batches are stored.
COMPACTED_BATCH = -1


def compact_partials(
    wh: Warehouse, before: int, table: str = PARTIALS_TABLE, fold: Callable[[DataFrame, int], DataFrame] = fold_partials
) -> None:
    """Fold the partials of all batches before ``before`` into one part, in one commit.

    The table then holds one part per key for the history plus the latest
    batches, so reading it stays cheap however long the stream runs. The
    current batch is never folded, so replaying it still overwrites only its
    own partials.
    """
    state = wh.current(table)
    older = sorted({v for part in state["parts"] for v in part["values"] if int(v) < before})
    if len(older) < 2:
        return
    partials = wh.read(table).where(F.col("batch_id") < F.lit(before))
    wh.replace_partitions(table, fold(partials, COMPACTED_BATCH), older + [str(COMPACTED_BATCH)])


def start_hourly_rollup(
    log: DataFrame, warehouse_root: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 50
):
    """Store hourly sketch partials for every ingest micro-batch.

    Every ``compact_every`` batches, partials of earlier batches are folded
    into one part (see ``compact_partials``).
    """
    Warehouse(log.sparkSession, warehouse_root).create_if_absent(PARTIALS_TABLE, HOURLY_PARTIALS, ["batch_id"])

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, warehouse_root)
        wh.replace_partitions(PARTIALS_TABLE, sketch_partials(batch, batch_id), [str(batch_id)])
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_partials(wh, before=batch_id)

    writer = (
        accepted_events(log).writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint).queryName("hourly_rollup")
    )
    return with_trigger(writer, trigger).start()


def read_hourly_rollup(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The merged hourly rollup: exact event counts, sketch-merged distinct counts."""
    return merge_partials(Warehouse(spark, warehouse_root).read(PARTIALS_TABLE))


def start_action_totals(log: DataFrame, warehouse_root: str, checkpoint: str, trigger: dict | None = None):
    """Keep running event totals per action and republish them after each batch."""
    totals = accepted_events(log).groupBy("action").agg(F.count("*").alias("events"))
    Warehouse(log.sparkSession, warehouse_root).create_if_absent(TOTALS_TABLE, TOTALS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        Warehouse(batch.sparkSession, warehouse_root).overwrite(TOTALS_TABLE, batch)

    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).queryName("action_totals")
    )
    return with_trigger(writer, trigger).start()


def read_action_totals(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse(spark, warehouse_root).read(TOTALS_TABLE).orderBy(F.col("events").desc(), F.col("action"))

"""Loading the event log into the tables that reports read.

Every micro-batch of the log is parsed once. Its events are appended to the fact table, its
rejected messages to the quarantine, and the hourly rollup and minute KPIs are kept current.
All tables lie in one warehouse folder, which reports take as their tables folder.

What a batch costs depends on the batch, not on what is stored. The stream keeps a
state of everything that counts once: each user and content id of each hour and minute,
action and region, and, where equal events are stored once, each event. Only what the state
does not know yet comes out of it, so distinct counts grow by the number of new rows and no
stored event is read again. The state lies on the executors' disks (RocksDB), and its changes in
the checkpoint.

Each append records the batch it came from in the same commit, so a batch repeated after a
crash is not appended again. The stream's checkpoint lies in the warehouse folder too: keep both
or neither. A job that replaces stored days leaves the state behind; load such a table
into a new folder to count those days anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.expressions import hour_of, minute_of
from pulseboard.operators import rollups
from pulseboard.plans.maintenance import KPIS, ROLLUP, rewrite_facts, store_facts, wire_log_stream
from pulseboard.schemas import USER_EVENT_COLUMNS
from pulseboard.session import fresh_dir, prepare
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming.common import run_to_end, with_trigger
from pulseboard.streaming.ingest import EVENT, FACTS, REJECTED, create_tables, events_of, ingest_records, start_ingest, store_batch

# What the fact table held when the load first started.
KNOWN = "load_known"
STREAM = "load"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the state's rows would look up every new row once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Derived:
    """A table of counts per window, action and region."""

    build: Callable[[DataFrame], DataFrame]
    window: Callable[[], Column]
    seconds: int
    time: str
    day: str


DERIVED = {
    ROLLUP: Derived(rollups.hourly_rollup, hour_of, 3600, "hour", "hour_date"),
    KPIS: Derived(rollups.minute_kpis, minute_of, 60, "window_start", "window_date"),
}
COUNTED_ONCE = ("user_id", "content_id")


def with_members(records: DataFrame) -> DataFrame:
    """The records, and a row for every user and content id of each window, action and region.

    Such a row names its table and column as ``record_kind`` and the id as ``value``. Rows that repeat
    within an Arrow batch are left out, so a busy user sends few of them.
    """
    windows = [(name, table.seconds * 1_000_000) for name, table in DERIVED.items()]

    def add_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            events = pa.Table.from_batches([batch]).filter(pc.equal(batch["record_kind"], EVENT))
            times = events["timestamp"].cast(pa.int64()).to_numpy()
            for name, length in windows:
                start = pa.array(np.floor_divide(times, length) * length)
                for column in COUNTED_ONCE:
                    rows = pa.table({"timestamp": start, "action": events["action"], "region": events["region"], "value": events[column]})
                    rows = rows.group_by(rows.column_names).aggregate([])
                    rows = rows.append_column("record_kind", pa.array([f"{name}.{column}"] * len(rows), pa.string()))
                    yield pa.RecordBatch.from_arrays([
                        rows[f.name].combine_chunks().cast(f.type) if f.name in rows.column_names else pa.nulls(len(rows), f.type)
                        for f in batch.schema
                    ], schema=batch.schema)

    return records.mapInArrow(add_members, records.schema)


def new_records(records: DataFrame, once_each: bool) -> DataFrame:
    """Messages and members that the stream has not seen before.

    A message is known by its place in the log or, with ``once_each``, an event by its content.
    """
    kind = F.col("record_kind")
    place = F.array(F.col("log_partition").cast("string"), F.col("log_offset").cast("string"))
    content = F.array(*[F.col(c).cast("string") for c in USER_EVENT_COLUMNS if c not in ("timestamp", "event_date")])
    event = content if once_each else place
    text = F.when(kind == EVENT, event).when(kind == REJECTED, place).otherwise(F.array("action", "region", "value"))
    keyed = records.withColumn("_at", F.when(kind != REJECTED, F.col("timestamp"))).withColumn("_text", text)
    return keyed.dropDuplicates(["record_kind", "_at", "_text"]).drop("_at", "_text")


def not_yet_stored(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct events that equal no stored one in every column; only days with new events are compared."""
    days = events.select("event_date").distinct()
    return events.subtract(facts.join(days, "event_date", "left_semi").select(events.columns))


def remember_stored(wh: Warehouse, record_schema, once_each: bool) -> str:
    """The folder that teaches the stream what the fact table held before its first start."""
    if not wh.exists(KNOWN):
        facts = wh.read(FACTS).withColumn("record_kind", F.lit(EVENT))
        columns = [F.col(f.name) if f.name in facts.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in record_schema]
        known = with_members(facts.select(*columns))
        wh.overwrite(KNOWN, (known if once_each else known.where(F.col("record_kind") != EVENT)).distinct())
    return f"{wh.table_dir(KNOWN)}/{wh.current(KNOWN)['parts'][0]['dir']}"


def increments(table: str, events: DataFrame, batch: DataFrame) -> DataFrame:
    """What a batch adds to a table of counts: its events, and the members that are new."""
    spec = DERIVED[table]
    kind = F.col("record_kind")
    members = batch.where(kind.startswith(f"{table}."))
    found = [(kind == f"{table}.{c}").cast("long") for c in COUNTED_ONCE]
    rows = events.select(spec.window().alias(spec.time), "action", "region", F.lit(1), F.lit(0), F.lit(0)).union(
        members.select("timestamp", "action", "region", F.lit(0), *found)
    ).toDF(spec.time, "action", "region", *rollups.MEASURES)
    if table == KPIS:
        rows = rows.withColumn("window_end", F.col(spec.time) + F.expr("INTERVAL 1 MINUTE"))
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    """One row per window, action and region."""
    keys = [c for c in rows.columns if c not in rollups.MEASURES]
    return rows.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in rollups.MEASURES])


def keep_current(wh: Warehouse, table: str, events: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Add a batch to a table of counts, once. The first batch, or one that finds another table, counts all facts."""
    spec, state = DERIVED[table], wh.current(table)
    if batch_id == 0 or state is None or state["partition_by"] != [spec.day]:
        counts = spec.build(wh.read(FACTS)).withColumn(spec.day, F.to_date(spec.time))
        wh.overwrite(table, counts.hint("rebalance", spec.day), [spec.day], batch=(STREAM, batch_id))
        return
    new = increments(table, events, batch).withColumn(spec.day, F.to_date(spec.time))
    version = wh.append(table, new.hint("rebalance", spec.day), batch=(STREAM, batch_id))
    days = version["batches"][STREAM]["values"]
    if days:
        touched = wh.read(table, version).where(F.col(spec.day).cast("string").isin(days))
        wh.replace_partitions(table, _summed(touched).hint("rebalance", spec.day), days, read=version)


def start_log_load(log: DataFrame, wh: Warehouse, trigger: dict | None = None, once_each: bool = False):
    """Start the load of a streaming log. With ``once_each``, equal events are stored once."""
    spark = log.sparkSession
    create_tables(wh)
    records = ingest_records(log)
    known = spark.readStream.schema(records.schema).parquet(remember_stored(wh, records.schema, once_each))

    def load(batch: DataFrame, batch_id: int) -> None:
        # All of the batch must be read for its state to be saved, even if its rows are stored already.
        batch.persist().count()
        events = events_of(batch)
        if once_each and batch_id == 0:
            # This batch also brought what was stored before.
            events = not_yet_stored(events, wh.read(FACTS)).persist()
        store_batch(wh, batch, events, (STREAM, batch_id))
        for table in DERIVED:
            keep_current(wh, table, events, batch, batch_id)
        events.unpersist()
        batch.unpersist()

    stream = new_records(with_members(records).union(known), once_each)
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{wh.root}/_checkpoints/load").queryName("log_load")
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        # A started query keeps the settings of this moment.
        return with_trigger(writer, trigger).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def load_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all new messages of the stored log; report per day the rows before, loaded and after."""
    prepare(spark)
    wh = Warehouse(spark, out_dir or fresh_dir(spark, "load"))
    store_facts(spark, tables_dir, wh)
    before = wh.read(FACTS).groupBy("event_date").agg(F.count("*").alias("rows_before"))
    run_to_end(start_log_load(wire_log_stream(spark, tables_dir), wh, {"availableNow": True}))
    after = wh.read(FACTS).groupBy("event_date").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("content_id").alias("unique_content"),
    )
    report = after.join(before, "event_date", "left").fillna(0, ["rows_before"])
    return report.select(
        "event_date", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_loaded"), "rows_after",
        "unique_users", "unique_content",
    )


def stream_live_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log into a fact table of its own, each distinct event once, with rollup and KPIs kept current."""
    prepare(spark)
    wh = Warehouse(spark, out_dir or fresh_dir(spark, "live"))
    run_to_end(start_log_load(wire_log_stream(spark, tables_dir), wh, {"availableNow": True}, once_each=True))
    return wh.read(FACTS)


def compact_during_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the log to the fact table while the table is rewritten, laid out by day, user and time, again and again."""
    prepare(spark)
    wh = Warehouse(spark, out_dir or fresh_dir(spark, "compact-load"))
    store_facts(spark, tables_dir, wh)
    ingest = start_ingest(wire_log_stream(spark, tables_dir), wh, {"availableNow": True})
    while ingest.isActive:
        rewrite_facts(wh, spark, wh.root)
    run_to_end(ingest)
    rewrite_facts(wh, spark, wh.root)
    return wh.read(FACTS)

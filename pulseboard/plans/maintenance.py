"""Jobs that write tables: ingest, layout, deduplication, backfill and rollups.

Each job writes into a warehouse folder (``out_dir``; a fresh folder under the
shared checkpoint folder when omitted) and returns the rows it stored, read
back from the committed table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import dashboard, durations, rollups
from pulseboard.operators.ingest import accepted_events, encode_events
from pulseboard.operators.quality import deduplicate_events as distinct_rows
from pulseboard.schemas import QUARANTINE, USER_EVENT_COLUMNS, USER_EVENTS
from pulseboard.session import checkpoint_root, fresh_dir, prepare
from pulseboard.sources import tables
from pulseboard.sources.log import file_log_stream, publish_to_folder, publish_to_kafka, read_published
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming.ingest import (
    EVENT, FACTS, QUARANTINE_TABLE, REJECTED, ingest_available, ingest_records,
)

ROLLUP = "hourly_engagement"
KPIS = "engagement_kpis"
VIEW_DURATIONS = "view_durations"


def _warehouse(spark: SparkSession, out_dir: str | None, name: str) -> Warehouse:
    return Warehouse(spark, out_dir or fresh_dir(spark, name))


def wire_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message log, a file or a folder of files, read as a stream."""
    # A stream's path must be a folder or a pattern; the brackets make one of a plain table path.
    path = tables.table_path(tables_dir, "wire_events")
    return file_log_stream(spark, f"{path[:-1]}[{path[-1]}]")


# -- ingest -------------------------------------------------------------------
def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> Warehouse:
    """Ingest every message of the log that this pipeline has not yet seen.

    The run is incremental: the checkpoint under ``out_dir`` records which log
    segments are done, so running again after new segments arrive ingests only
    those, and a crashed run resumes without repeating committed batches.
    """
    prepare(spark)
    wh = _warehouse(spark, out_dir, "ingest")
    ingest_available(wire_log_stream(spark, tables_dir), wh)
    return wh


def ingest_events(spark, tables_dir, out_dir=None):
    """Typed fact rows of every accepted message, as stored by the ingest run."""
    return run_ingest(spark, tables_dir, out_dir).read(FACTS)


def ingest_quarantine(spark, tables_dir, out_dir=None):
    """Rejected messages with their reasons, as stored by the ingest run."""
    stored = run_ingest(spark, tables_dir, out_dir).read(QUARANTINE_TABLE)
    return stored.select("log_partition", "log_offset", "value", "reject_reason")


# -- layout and cleaning ----------------------------------------------------
def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, the first being the table's partition column.

    Each task then holds a contiguous key range, so a day-partitioned write
    makes about one file per task plus one per day, instead of one per task
    and day. Because later keys split a busy day across tasks, files stay even.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def clustered_by_day_user_time(events: DataFrame) -> DataFrame:
    """Fact rows clustered by (event_date, user_id, timestamp)."""
    return clustered(events, "event_date", "user_id", "timestamp")


def _clustered_kpis(kpis: DataFrame) -> DataFrame:
    return clustered(kpis, "window_date", "window_start", "action", "region")


def compact_events_layout(spark, tables_dir, out_dir=None):
    """Rewrite the fact table by day, clustered by user and time, then switch readers."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "compact")
    rewrite_facts(wh, spark, tables_dir)
    return wh.read(FACTS)


def rewrite_facts(
    wh: Warehouse, spark: SparkSession, tables_dir: str, change: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Store the fact table, changed if asked, laid out by day, user and time.

    Where the table is rewritten in its own folder, rows that a load appends meanwhile stay.
    """
    version = wh.current(FACTS) if wh.root == tables_dir.rstrip("/") else None
    events = wh.read(FACTS, version) if version else tables.user_events(spark, tables_dir)
    wh.overwrite(FACTS, clustered_by_day_user_time(change(events) if change else events), ["event_date"], read=version)


# The compacted table holds exactly the input rows; only their layout changes.
COMPACTED_EVENTS_SQL = """
SELECT event_id, user_id, content_id, action, platform, region, session_id, "timestamp", duration_seconds,
       event_date
FROM user_events
"""


def deduplicate_events(spark, tables_dir, out_dir=None):
    """Write a clean fact table with one row per distinct full row and its copy count."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "dedup")
    rewrite_facts(wh, spark, tables_dir, distinct_rows)
    return wh.read(FACTS)


# -- backfill -----------------------------------------------------------------
def store_facts(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Start the warehouse's fact table from the stored one, in place, unless it has one already."""
    if wh.exists(FACTS):
        return
    if Warehouse(spark, tables_dir).exists(FACTS):
        wh.overwrite(FACTS, clustered_by_day_user_time(tables.user_events(spark, tables_dir)), ["event_date"])
    else:
        wh.adopt(FACTS, tables.table_path(tables_dir, FACTS), USER_EVENTS, ["event_date"])


def _dates(first, last) -> list[str]:
    a, b = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def backfill(wh: Warehouse, log: DataFrame, first_date, last_date) -> DataFrame:
    """Replace the fact table's days in [first_date, last_date] with the log's events.

    Only those ``event_date`` partitions are rewritten; other days keep their
    files. The switch is one commit, so readers see all replaced days at once,
    and running it again with the same range gives the same table.
    """
    days = _dates(first_date, last_date)
    in_range = F.col("event_date").between(F.lit(days[0]).cast("date"), F.lit(days[-1]).cast("date"))
    records = ingest_records(log).persist()
    accepted = records.where((F.col("record_kind") == EVENT) & in_range).select(*USER_EVENT_COLUMNS)
    rejected = records.where(F.col("record_kind") == REJECTED).select(*QUARANTINE.fieldNames())
    wh.replace_partitions(FACTS, clustered_by_day_user_time(accepted), days)
    wh.overwrite(f"{QUARANTINE_TABLE}_backfill_{days[0]}_{days[-1]}", rejected)
    records.unpersist()
    return wh.read(FACTS)


def backfill_event_dates(spark, tables_dir, first_date="2024-03-08", last_date="2024-03-09", out_dir=None):
    """Re-ingest a range of days from the log; the fact table's other days stay where they are."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "backfill")
    store_facts(spark, tables_dir, wh)
    return backfill(wh, tables.wire_events(spark, tables_dir), first_date, last_date)


# -- rollups and KPIs ---------------------------------------------------------
def hourly_rollup(spark, tables_dir, out_dir=None):
    """Compute the exact hourly rollup and store it as the merged rollup table."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "rollup")
    wh.overwrite(ROLLUP, rollups.hourly_rollup(tables.user_events(spark, tables_dir)))
    return wh.read(ROLLUP)


def hourly_rollup_append_merge(spark, tables_dir, out_dir=None):
    """Fold the fact table, as one insert block, into the stored hourly partials."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "rollup-merge")
    merged = rollups.append_merge(tables.hourly_engagement(spark, tables_dir), tables.user_events(spark, tables_dir))
    # The commit happens only after the merged rows are fully written.
    wh.overwrite(ROLLUP, merged)
    return wh.read(ROLLUP)


def _with_window_date(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("window_date", F.to_date("window_start"))


def minute_kpis(spark, tables_dir, out_dir=None):
    """Compute one-minute KPIs from the fact table and store them by day."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "kpis")
    kpis = _with_window_date(rollups.minute_kpis(tables.user_events(spark, tables_dir)))
    wh.overwrite(KPIS, _clustered_kpis(kpis), ["window_date"])
    return wh.read(KPIS).drop("window_date")


def replay_windows(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Recompute KPIs from the whole log and replace the stored rows of those windows.

    Only days touched by the replay are rewritten; within them, windows the
    replay does not produce keep their stored rows. Returns the replayed rows.
    """
    checkpoint_root(log.sparkSession)
    replayed = _with_window_date(rollups.minute_kpis(accepted_events(log))).checkpoint()
    if not wh.exists(KPIS):
        wh.overwrite(KPIS, _clustered_kpis(replayed), ["window_date"])
        return replayed.drop("window_date")
    # One value per replayed day: a short list.
    days = [r.window_date.isoformat() for r in replayed.select("window_date").distinct().collect()]
    windows = replayed.select("window_start").distinct()
    version = wh.current(KPIS)
    stored = wh.read(KPIS, version)
    kept = stored.where(F.col("window_date").cast("string").isin(days)).join(windows, "window_start", "left_anti")
    wh.replace_partitions(KPIS, _clustered_kpis(kept.unionByName(replayed)), days, read=version)
    return replayed.drop("window_date")


def replay_minute_kpis(spark, tables_dir, out_dir=None):
    """Replay the log into the stored KPI table, created if absent; return the replayed windows' rows."""
    prepare(spark)
    return replay_windows(_warehouse(spark, out_dir, "replay"), tables.wire_events(spark, tables_dir))


def view_duration_percentiles(
    spark, tables_dir, first_hour="2024-03-08 06:00:00", last_hour="2024-03-10 17:00:00", out_dir=None
):
    """Percentiles of viewing time for a span of hours, from stored partials; these are built where absent."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "durations")
    if not wh.exists(VIEW_DURATIONS):
        wh.overwrite(VIEW_DURATIONS, durations.view_duration_partials(tables.user_events(spark, tables_dir)))
    return durations.view_duration_percentiles(wh.read(VIEW_DURATIONS), first_hour, last_hour)


# -- publishing ---------------------------------------------------------------
def publish_events(spark, tables_dir, out_dir=None, bootstrap_servers=None, topic="user_events"):
    """Encode stored events as keyed JSON messages and publish them; return the messages.

    With ``bootstrap_servers`` they go to the Kafka topic, else to a log folder that ingest reads.
    """
    prepare(spark)
    messages = encode_events(tables.user_events(spark, tables_dir))
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
        return messages
    folder = f"{out_dir or fresh_dir(spark, 'publish')}/topic"
    publish_to_folder(messages, folder)
    return read_published(spark, folder)

# -- dashboard refresh and SQL --------------------------------------------------
DASHBOARD_REPORTS = (
    "action_mix", "top_content_by_views", "hourly_activity", "region_engagement", "minute_throughput",
    "platform_breakdown", "user_view_depth", "top_content_by_like_rate", "hourly_unique_users",
)


def refresh_dashboard(wh: Warehouse, events: DataFrame, as_of=None) -> DataFrame:
    """Compute every dashboard report for one clock value and store each result.

    Each report is committed as its own table, so the dashboard never reads a
    half-written result. Returns one row per report with its row count.
    """
    stamp = str(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    results = []
    for name in DASHBOARD_REPORTS:
        wh.overwrite(f"dashboard_{name}", getattr(dashboard, name)(events, stamp))
        results.append(wh.read(f"dashboard_{name}").groupBy().count().select(F.lit(name).alias("report"), "count"))
    wh.overwrite("dashboard_action_totals", dashboard.action_totals(events))
    results.append(wh.read("dashboard_action_totals").groupBy().count().select(F.lit("action_totals").alias("report"),
                                                                             "count"))
    summary = results[0]
    for r in results[1:]:
        summary = summary.unionByName(r)
    return summary.select("report", F.col("count").alias("rows"), F.lit(stamp).cast("timestamp").alias("as_of"))


def dashboard_refresh(spark, tables_dir, as_of=None, out_dir=None):
    """Refresh and store all dashboard reports over the stored fact table."""
    prepare(spark)
    wh = _warehouse(spark, out_dir, "dashboard")
    return refresh_dashboard(wh, tables.user_events(spark, tables_dir), as_of)


DEFAULT_AD_HOC_SQL = "SELECT action, count(*) AS events FROM user_events GROUP BY action ORDER BY events DESC, action"


def ad_hoc_sql(spark, tables_dir, statement: str = DEFAULT_AD_HOC_SQL):
    """Run a user's SQL over the stored tables, registered as temporary views."""
    prepare(spark)
    for name in tables.SCHEMAS:
        tables.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)

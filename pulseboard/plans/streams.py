"""Streaming jobs over the stored log, run to the end of the available data.

In production these queries run continuously over the Kafka topic with a
processing-time trigger; here the stored log table is read as a stream with
``availableNow`` so each job terminates once the log is consumed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pulseboard.operators import rollups
from pulseboard.operators.ingest import accepted_events
from pulseboard.plans.maintenance import wire_log_stream
from pulseboard.session import fresh_dir, prepare
from pulseboard.sources import tables
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming import aggregates, live_reports
from pulseboard.streaming.common import run_to_end
from pulseboard.streaming.ingest import FACTS, ingest_available

AVAILABLE_NOW = {"availableNow": True}


def stream_ingest_restart(spark, tables_dir, out_dir=None, restarts: int = 2):
    """Continuous ingest, stopped and restarted from its checkpoint; returns the stored facts."""
    prepare(spark)
    wh = Warehouse(spark, out_dir or fresh_dir(spark, "stream-ingest"))
    for _ in range(1 + restarts):
        ingest_available(wire_log_stream(spark, tables_dir), wh, name="stream_ingest")
    return wh.read(FACTS)


def stream_minute_kpis(spark, tables_dir, out_dir=None):
    """Closed one-minute KPI windows emitted by the watermarked stream."""
    prepare(spark)
    root = out_dir or fresh_dir(spark, "stream-kpis")
    q = aggregates.start_minute_kpis(
        wire_log_stream(spark, tables_dir), f"{root}/engagement_kpis", f"{root}/_checkpoints/kpis", AVAILABLE_NOW
    )
    run_to_end(q)
    return aggregates.read_kpis(spark, f"{root}/engagement_kpis")


def reconcile_kpis(streamed, exact):
    """Per window and key: exact events, events the watermarked stream emitted, and the difference.

    ``status`` is 'complete' when the stream counted every event, 'partial'
    when late events were dropped, and 'not_emitted' when the stream never
    emitted the window (still open at the end, or every event was late).
    """
    keys = ["window_start", "action", "region"]
    s = streamed.select(*keys, F.col("event_count").alias("streamed_events"))
    e = exact.select(*keys, F.col("event_count").alias("exact_events"))
    joined = e.join(s, keys, "left")
    streamed_events = F.coalesce(F.col("streamed_events"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("streamed_events").isNull(), F.lit("not_emitted"))
        .when(F.col("streamed_events") < F.col("exact_events"), F.lit("partial"))
        .otherwise(F.lit("complete"))
    )
    return joined.select(
        *keys, "exact_events", streamed_events.alias("streamed_events"),
        (F.col("exact_events") - streamed_events).alias("dropped_events"), status.alias("status"),
    )


def stream_kpis_reconciliation(spark, tables_dir, out_dir=None):
    """Compare the streamed one-minute KPIs with exact KPIs of the same log."""
    streamed = stream_minute_kpis(spark, tables_dir, out_dir)
    exact = rollups.minute_kpis(accepted_events(tables.wire_events(spark, tables_dir)))
    return reconcile_kpis(streamed, exact)


def stream_hourly_rollup(spark, tables_dir, out_dir=None):
    """Hourly rollup maintained per micro-batch as sketch partials, merged on read."""
    prepare(spark)
    root = out_dir or fresh_dir(spark, "stream-rollup")
    q = aggregates.start_hourly_rollup(
        wire_log_stream(spark, tables_dir), root, f"{root}/_checkpoints/rollup", AVAILABLE_NOW
    )
    run_to_end(q)
    return aggregates.read_hourly_rollup(spark, root)


def stream_action_totals(spark, tables_dir, out_dir=None):
    """Running per-action totals kept by the stream and published after every batch."""
    prepare(spark)
    root = out_dir or fresh_dir(spark, "stream-totals")
    q = aggregates.start_action_totals(
        wire_log_stream(spark, tables_dir), root, f"{root}/_checkpoints/totals", AVAILABLE_NOW
    )
    run_to_end(q)
    return aggregates.read_action_totals(spark, root).select("action", F.col("events").cast("bigint"))


def stream_silent_partitions(spark, tables_dir, out_dir=None, limit_minutes: int = 15):
    """Alerts for log partitions that fell silent while the log went on."""
    prepare(spark)
    root = out_dir or fresh_dir(spark, "stream-silences")
    log = wire_log_stream(spark, tables_dir)
    run_to_end(live_reports.start_silence_alerts(log, root, f"{root}/_checkpoints/silences", limit_minutes, AVAILABLE_NOW))
    return live_reports.read_silences(spark, root)


def stream_trending_content(spark, tables_dir, out_dir=None):
    """Each hour's most active content, ranked anew after every batch."""
    prepare(spark)
    root = out_dir or fresh_dir(spark, "stream-trending")
    log = wire_log_stream(spark, tables_dir)
    run_to_end(live_reports.start_trending_content(log, root, f"{root}/_checkpoints/trending", AVAILABLE_NOW))
    return live_reports.read_trending_content(spark, root)

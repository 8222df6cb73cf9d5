"""Jobs that write tables: atomic switches, partition replacement and laws."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from pulseboard.operators import ingest
from pulseboard.plans import maintenance
from pulseboard.schemas import USER_EVENT_COLUMNS, WIRE_EVENTS
from pulseboard.sources import tables


def test_deduplicate_laws(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    clean = maintenance.deduplicate_events(spark, src, out_dir=scratch)
    events = tables.user_events(spark, src)
    assert clean.agg(F.sum("copies")).first()[0] == events.count()
    from pulseboard.operators.quality import deduplicate_events

    again = deduplicate_events(clean.select(*USER_EVENT_COLUMNS))
    assert again.where(F.col("copies") != 1).count() == 0 and again.count() == clean.count()


def test_backfill_replaces_only_the_range_and_is_idempotent(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    first = maintenance.backfill_event_dates(spark, src, "2024-03-08", "2024-03-09", out_dir=scratch)
    rows_once = spark_rows(first)
    events = tables.user_events(spark, src)
    log = tables.wire_events(spark, src)
    lo, hi = dt.date(2024, 3, 8), dt.date(2024, 3, 9)
    in_range = F.col("event_date").between(F.lit(lo), F.lit(hi))
    expected = events.where(~in_range).unionByName(ingest.accepted_events(log).where(in_range))
    assert_same_rows(rows_once, spark_rows(expected))
    again = maintenance.backfill_event_dates(spark, src, "2024-03-08", "2024-03-09", out_dir=scratch)
    assert_same_rows(spark_rows(again), rows_once)


def test_dashboard_refresh_stores_every_report(spark, data_dir, scratch):
    src = str(data_dir / "sf0.01")
    summary = {r.report: r.rows for r in maintenance.dashboard_refresh(spark, src, "2024-03-10 21:00:00",
                                                                        out_dir=scratch).collect()}
    assert set(summary) == set(maintenance.DASHBOARD_REPORTS) | {"action_totals"}
    assert summary["top_content_by_views"] == 10 and summary["action_mix"] > 0


def test_publish_job_writes_the_topic_folder(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    out = maintenance.publish_events(spark, src, out_dir=scratch)
    assert out.count() == tables.user_events(spark, src).count()
    assert set(out.columns) == {"key", "value"}
    log = spark.read.schema(WIRE_EVENTS).parquet(f"{scratch}/topic")
    stored = tables.user_events(spark, src)
    back = ingest.accepted_events(log).select(stored.columns)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0

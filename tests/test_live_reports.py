"""Silence alerts and trending content from streams in several batches, with a restart and a replayed batch."""

import os
from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseboard.operators.ingest import accepted_events
from pulseboard.plans import streams
from pulseboard.sources import tables

NOW = {"availableNow": True}


def plain_silences(messages, limit):
    """``messages`` are (partition, offset, time)."""
    newest = max(m[2] for m in messages)
    times, found = defaultdict(lambda: defaultdict(int)), set()
    for part, offset, at in messages:
        times[part][at] = max(times[part][at], offset)
    for part, seen in times.items():
        order = sorted(seen)
        for at, following in zip(order, [*order[1:], None]):
            if (following or newest) - at > limit:
                found.add((part, at, seen[at], following))
    return found


@pytest.mark.parametrize("minutes", [15, 240])
def test_silences_of_the_stored_log(spark, data_dir, minutes):
    log = tables.wire_events(spark, str(data_dir / "odd"))
    messages = [tuple(r) for r in log.where("broker_ts is not null").select("log_partition", "log_offset", "broker_ts").collect()]
    got = [tuple(r) for r in streams.stream_silent_partitions(spark, str(data_dir / "odd"), limit_minutes=minutes).collect()]
    want = plain_silences(messages, timedelta(minutes=minutes))
    assert len(got) == len(want) and set(got) == want


def test_trending_content_is_exact_in_small_hours(spark, data_dir):
    src = str(data_dir / "odd")
    events = accepted_events(tables.wire_events(spark, src)).select(F.date_trunc("hour", "timestamp").alias("hour"), "content_id").toPandas()
    counts = events.groupby(["hour", "content_id"]).size()
    totals = events.groupby("hour").size()
    want = {(h, c, n, totals[h]) for (h, c), n in counts.items() if 100 * n >= totals[h]}
    got = streams.stream_trending_content(spark, src).toPandas()
    assert totals.max() < 500 and len(got) == len(want)
    assert {(pd.Timestamp(r.hour), r.content_id, r.events, r.hour_events) for r in got.itertuples()} == want

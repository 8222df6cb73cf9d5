"""Gap-based sessions against a sequential scan, across partition boundaries."""

import datetime as dt
from collections import defaultdict

import pytest

from pulseboard.operators.sessions import user_sessions
from pulseboard.schemas import USER_EVENTS
from pulseboard.sources import tables


def brute_sessions(rows, gap=1800):
    per_user = defaultdict(list)
    for user, ts in rows:
        per_user[user].append(int(ts.timestamp()))
    out = set()
    for user, times in per_user.items():
        times.sort()
        start = prev = times[0]
        n, idx = 1, 1
        for t in times[1:]:
            if t - prev > gap:
                out.add((user, idx, start, prev, n))
                idx, start, n = idx + 1, t, 0
            prev = t
            n += 1
        out.add((user, idx, start, prev, n))
    return out


def as_set(df):
    return {(r.user_id, r.session_index, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
             int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.events) for r in df.collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("blocks", [None, 1, 7, 40])
def test_sessions_match_sequential_scan(spark, data_dir, scale, blocks):
    events = tables.user_events(spark, str(data_dir / scale))
    rows = [(r.user_id, r.timestamp.replace(tzinfo=dt.timezone.utc)) for r in events.collect()]
    got = as_set(user_sessions(events, blocks=blocks))
    assert got == brute_sessions(rows)


def test_one_hot_user_spanning_partitions(spark):
    # Made-up events: one user sends every event, so every partition holds part of one user.
    base = dt.datetime(2024, 3, 7, 0, 0, 0)
    offsets = [0, 60, 120, 4000, 4100, 9000, 9001, 9002, 20000, 20500]
    rows = [(f"e{i}", "usr_hot", "c", "view", "web", "eu", "s", base + dt.timedelta(seconds=s), 5, base.date())
            for i, s in enumerate(offsets)]
    events = spark.createDataFrame(rows, USER_EVENTS)
    got = sorted((r.session_index, r.events, r.duration_seconds) for r in user_sessions(events, blocks=4).collect())
    assert got == [(1, 3, 120), (2, 2, 100), (3, 3, 2), (4, 2, 500)]


def test_session_summary_adds_up(spark, data_dir):
    from pyspark.sql import functions as F

    from pulseboard.operators.sessions import user_session_summary

    events = tables.user_events(spark, str(data_dir / "odd"))
    rows = [(r.user_id, r.timestamp.replace(tzinfo=dt.timezone.utc)) for r in events.collect()]
    sessions = brute_sessions(rows)
    per_day = defaultdict(lambda: [0, 0, 0])
    for user, _, start, end, n in sessions:
        key = (user, dt.datetime.fromtimestamp(start, dt.timezone.utc).date())
        per_day[key][0] += 1
        per_day[key][1] += n
        per_day[key][2] = max(per_day[key][2], end - start)
    got = {(r.user_id, r.session_date): [r.sessions, r.events, r.longest_session_seconds]
           for r in user_session_summary(events).collect()}
    assert got == {k: v for k, v in per_day.items()}
    assert user_session_summary(events).agg(F.sum("events")).first()[0] == events.count()

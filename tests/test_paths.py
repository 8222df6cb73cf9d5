"""Frequent content paths against a plain reading. The small tables are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pulseboard.operators.paths import frequent_content_paths
from pulseboard.sources import tables

START = dt.datetime(2024, 3, 1, 3, 20, tzinfo=dt.timezone.utc)


def plain_paths(rows, min_users=5, min_percent=1):
    """``rows`` are (user, content, time) of views."""
    by_user = defaultdict(set)
    for user, content, at in rows:
        by_user[user].add((at, content))
    users = defaultdict(set)
    half_hour = dt.timedelta(minutes=30)
    for user, views in by_user.items():
        views = sorted((v for v in views if v[1] is not None))
        after = {v: [w for w in views if v[0] < w[0] <= v[0] + half_hour and w[1] != v[1]] for v in views}
        for a in views:
            for b in after[a]:
                users[a[1], b[1], None].add(user)
                for c in after[b]:
                    if c[1] != a[1]:
                        users[a[1], b[1], c[1]].add(user)
    return {(*path, len(u)) for path, u in users.items() if len(u) >= min_users and 100 * len(u) >= min_percent * len(by_user)}


def view_rows(events):
    return [tuple(r) for r in events.where("action = 'view'").select("user_id", "content_id", "timestamp").collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_views(spark, data_dir, scale):
    events = tables.user_events(spark, str(data_dir / scale))
    got = [tuple(r) for r in frequent_content_paths(events).collect()]
    want = plain_paths(view_rows(events))
    assert len(got) == len(want) and set(got) == want


def test_busy_users_and_exact_limits(spark):
    rng = random.Random(3)
    rows = [("", f"c{rng.randint(0, 9)}", START + dt.timedelta(seconds=rng.randint(0, 30_000))) for _ in range(1500)]
    for user in map(str, range(12)):
        at = START + dt.timedelta(seconds=rng.randint(0, 30_000))
        # Exactly 30 minutes count, a second more does not, nor does the same second.
        rows += [(user, "a", at), (user, "b", at + dt.timedelta(minutes=30)), (user, "b2", at + dt.timedelta(seconds=1801)), (user, "a2", at)]
        rows += [(user, f"c{rng.randint(0, 9)}", at + dt.timedelta(seconds=rng.randint(0, 3000))) for _ in range(12)]
    rows += rows[:40] + [("x", None, START)]
    events = spark.createDataFrame([(*r, "view") for r in rows] + [("x", "a", START, "like")], "user_id string, content_id string, timestamp timestamp, action string")
    got = {tuple(r) for r in frequent_content_paths(events, min_users=3).collect()}
    assert got == plain_paths(rows, min_users=3)
    assert ("a", "b", None, 12) in got and not any(r[:3] in {("a", "b2", None), ("a", "a2", None)} for r in got)
    assert any(r[2] for r in got)
    assert frequent_content_paths(events.limit(0)).count() == 0

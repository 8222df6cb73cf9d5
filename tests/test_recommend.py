"""Recommendations: rules that hold for every user, taste groups, and hits on the next day."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.recommend import recommend_content
from pulseboard.sources import tables

DAY = dt.date(2024, 3, 10)


def events(spark, pairs):
    """Made-up events the day before and, marked by True, on the day itself."""
    rows = [(u, c, DAY if later else DAY - dt.timedelta(1)) for u, c, later in pairs]
    return spark.createDataFrame(rows, "user_id string, content_id string, event_date date")


def check_rules(found, pairs, k=10):
    touched, ids = defaultdict(set), {c for _, c in pairs}
    for u, c in pairs:
        touched[u].add(c)
    got = defaultdict(list)
    for r in found:
        got[r["user_id"]].append(r)
    for user, seen in touched.items():
        rows = sorted(got.pop(user, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(ids - seen)) + 1))
        assert len({r["content_id"] for r in rows} & (ids - seen)) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    assert not got


def test_users_get_content_of_their_taste(spark):
    pairs = [(f"{g}{u}", f"{g}-{c}", False) for g in "ab" for u in range(30) for c in range(20) if (u * 7 + c * 3) % 5 < 3]
    found = recommend_content(events(spark, pairs), "2024-03-10", k=5).collect()
    check_rules(found, [p[:2] for p in pairs], k=5)
    assert sum(r["user_id"][0] == r["content_id"][0] for r in found) > 0.95 * len(found)


def test_content_beyond_the_ranked_ids_fills_up(spark):
    pairs = [("all", f"c{i:02d}") for i in range(30)] + [("most", f"c{i:02d}") for i in range(25)] + [("", "c00"), ("one", "c29")]
    later = [("new", "c01", True), ("one", "c03", True)]
    got = recommend_content(events(spark, [(*p, False) for p in pairs] + later), "2024-03-10", ranked=12).collect()
    check_rules(got, pairs)
    assert recommend_content(events(spark, later), "2024-03-10").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hits_reach_those_of_the_most_reached_content(spark, data_dir, scale):
    rows = tables.user_events(spark, str(data_dir / scale))
    known = {(r[0], r[1]) for r in rows.where(F.col("event_date") < DAY).select("user_id", "content_id").collect()}
    next_day = {(r[0], r[1]) for r in rows.where(F.col("event_date") == DAY).select("user_id", "content_id").collect()}
    found = recommend_content(rows, "2024-03-10").collect()
    check_rules(found, known)
    reach = defaultdict(int)
    for _, c in known:
        reach[c] += 1
    order = sorted(reach, key=lambda c: (-reach[c], c))
    plain = 0
    for user in {u for u, _ in known}:
        allowed = [c for c in order if (user, c) not in known][:10]
        plain += sum((user, c) in next_day for c in allowed)
    assert sum((r["user_id"], r["content_id"]) in next_day for r in found) >= 0.9 * plain > 0

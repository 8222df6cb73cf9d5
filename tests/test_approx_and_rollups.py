"""Sketch estimates, rollup merge modes and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import history
from pulseboard.schemas import USER_EVENTS
from pulseboard.sources import tables


def _within(est, exact, rel):
    return est == exact if exact <= 100 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_reports_within_bounds(spark, data_dir, scale):
    events = tables.user_events(spark, str(data_dir / scale))
    hourly = history.approx_hourly_unique_users(events).join(
        events.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
            F.count("*").alias("n"), F.count_distinct("user_id").alias("exact")), "hour")
    for r in hourly.collect():
        assert r.total_events == r.n and _within(r.approx_unique_users, r.exact, 0.03)
    reach = history.approx_content_reach(events).join(
        events.groupBy("content_id").agg(F.count_distinct("user_id").alias("exact")), "content_id")
    assert all(_within(r.approx_unique_users, r.exact, 0.03) for r in reach.collect())
    daily = history.approx_daily_unique_users_by_region(events).join(
        events.groupBy("event_date", "region").agg(
            F.count_distinct("user_id").alias("u"), F.count_distinct("content_id").alias("c")),
        ["event_date", "region"])
    for r in daily.collect():
        assert _within(r.approx_unique_users, r.u, 0.03) and _within(r.approx_unique_content, r.c, 0.03)


def test_estimates_do_not_depend_on_partitioning(spark, data_dir):
    events = tables.user_events(spark, str(data_dir / "sf0.01"))
    a = {tuple(r) for r in history.approx_hourly_unique_users(events).collect()}
    b = {tuple(r) for r in history.approx_hourly_unique_users(events.repartition(13)).collect()}
    assert a == b


def test_sketch_estimates_beyond_exact_range(spark):
    many = spark.range(200_000).select(F.concat(F.lit("usr_"), F.col("id").cast("string")).alias("user_id"))
    from pulseboard.functions.sketches import approx_distinct

    est = many.agg(approx_distinct("user_id")).first()[0]
    assert abs(est - 200_000) <= 0.02 * 200_000
    empty_is_a_value = spark.createDataFrame([("",), ("",), ("a",)], "user_id string")
    assert empty_is_a_value.agg(approx_distinct("user_id")).first()[0] == 2


# Made-up events in one hour, inserted as four single-row batches.
def _four_views(spark):
    base = dt.datetime(2024, 1, 2, 19, 0, 0)
    rows = [(f"e{i}", "u1", c, "view", "web", "UAE", "s", base + dt.timedelta(seconds=s), 10, base.date())
            for i, (c, s) in enumerate([("c1", 0), ("c1", 59), ("c2", 60), ("c2", 70)])]
    return spark.createDataFrame(rows, USER_EVENTS)


def test_trending_score_matches_plain_python(spark, data_dir):
    from collections import Counter, defaultdict

    events = tables.user_events(spark, str(data_dir / "odd"))
    counts = Counter()
    for r in events.select("content_id", F.date_trunc("hour", "timestamp").alias("h")).collect():
        counts[(r.content_id, r.h)] += 1
    scores = defaultdict(list)
    for (c, h), n in counts.items():
        past = sum(m for (c2, h2), m in counts.items() if c2 == c and 0 < (h - h2).total_seconds() <= 24 * 3600)
        scores[h].append((-(n + 1) / (past / 24 + 1), c, n))
    want = {(h, i + 1, c, n) for h, lst in scores.items() for i, (_, c, n) in enumerate(sorted(lst)[:10])}
    got = {(r.hour, r.rank_in_hour, r.content_id, r.events) for r in history.content_trending_score(events).collect()}
    assert got == want

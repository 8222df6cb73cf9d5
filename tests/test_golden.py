"""Hand-checked rows that hit bucket bounds, nulls, ties and rounding."""

import datetime as dt

import pytest

from helpers import assert_same_rows, spark_rows
from pulseboard.operators import dashboard
from pulseboard.schemas import USER_EVENTS

AS_OF = "2024-01-02 19:59:30"
D = dt.datetime


def T(s):
    return D.fromisoformat(s)


# Made-up events: (event_id, user, content, action, platform, region, time, duration).
EVENTS = [
    ("e1", "u1", "c1", "view", "mobile", "UAE", "2024-01-02 19:00:00", 10),
    ("e2", "u1", "c1", "view", "mobile", "UAE", "2024-01-02 19:00:59", 10),
    ("e3", "u1", "c2", "view", "web", "UAE", "2024-01-02 19:01:00", 11),
    ("e4", "u1", "c2", "view", "web", "UAE", "2024-01-02 19:01:10", 11),
    ("e5", "u1", "c1", "like", "mobile", "UAE", "2024-01-02 19:01:20", None),
    ("e6", "u2", "c3", "like", "tablet", "KSA", "2024-01-02 18:59:30", None),
    ("e7", "u2", "c3", "comment", "tablet", "KSA", "2024-01-02 18:59:29", None),
    ("e8", "u3", "c1", "view", "web", "Egypt", "2024-01-02 20:00:00", None),
    ("e9", "u3", "c1", "share", "web", "Egypt", "2024-01-01 19:59:30", None),
    ("e10", "u3", "c1", "view", "web", "Egypt", "2024-01-01 19:59:29", 300),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(e, u, c, a, p, r, "s", T(t), d, T(t).date()) for e, u, c, a, p, r, t, d in EVENTS]
    return spark.createDataFrame(rows, USER_EVENTS)


EXPECTED = {
    "action_mix": [("view", 5, 55.56), ("like", 2, 22.22), ("comment", 1, 11.11), ("share", 1, 11.11)],
    "top_content_by_views": [("c1", 3, 1, 0, 0, 33.33), ("c2", 2, 0, 0, 0, 0.0), ("c3", 0, 1, 0, 1, None)],
    "hourly_activity": [(T("2024-01-02 20:00:00"), 1, 1, 1.0), (T("2024-01-02 19:00:00"), 1, 5, 5.0),
                        (T("2024-01-02 18:00:00"), 1, 2, 2.0)],
    "region_engagement": [("UAE", 5, 1, 4, 1, 0, 25.0), ("Egypt", 1, 1, 1, 0, 0, 0.0), ("KSA", 2, 1, 0, 1, 0, None)],
    "minute_throughput": [(T("2024-01-02 20:00:00"), 1, 1), (T("2024-01-02 19:01:00"), 3, 1),
                          (T("2024-01-02 19:00:00"), 2, 1), (T("2024-01-02 18:59:00"), 1, 1)],
    "platform_breakdown": [("mobile", 3, 1, 37.5), ("web", 3, 2, 37.5), ("tablet", 2, 1, 25.0)],
    "user_view_depth": [("u1", 4, 2, 4, 0, 10.0)],
    "top_content_by_like_rate": [("c1", 3, 1, 33.33), ("c2", 2, 0, 0.0), ("c3", 0, 1, None)],
    "hourly_unique_users": [(T("2024-01-02 20:00:00"), 1), (T("2024-01-02 19:00:00"), 1),
                            (T("2024-01-02 18:00:00"), 1)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_rows(events, name):
    got = spark_rows(getattr(dashboard, name)(events, AS_OF))
    assert_same_rows(got, EXPECTED[name], ordered=True)


def test_action_totals_has_no_time_filter(events):
    got = spark_rows(dashboard.action_totals(events))
    assert got == [("view", 6), ("like", 2), ("comment", 1), ("share", 1)]


def test_rounding_ties_go_to_even(spark):
    from pyspark.sql import functions as F

    from pulseboard.functions.expressions import round_half_even

    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (10.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.38, 2.5, 10.5, -0.12]
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()] == [0.0, 0.0, 2.0, 10.0, -0.0]

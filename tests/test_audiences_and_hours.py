"""Audience overlap, viewing-time percentiles and unusual hours against plain readings."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of, spark_rows
from pulseboard.operators import audiences, unusual
from pulseboard.plans import maintenance, reports
from pulseboard.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_overlap_matches_sql(spark, data_dir, scale):
    got = spark_rows(reports.audience_overlap(spark, str(data_dir / scale)))
    assert_same_rows(got, rows_of(duck(data_dir / scale).execute(audiences.AUDIENCE_OVERLAP_SQL).df()))


def test_percentiles_keep_their_rank_error(spark, data_dir, scratch):
    src = str(data_dir / "sf0.1")
    views = tables.user_events(spark, src).where("action = 'view' and duration_seconds is not null")
    for first, last in (("2024-03-08 06:00:00", "2024-03-10 17:00:00"), ("2024-03-09 03:00:00", "2024-03-09 03:00:00")):
        inside = views.where((F.date_trunc("hour", "timestamp") >= first) & (F.date_trunc("hour", "timestamp") <= last))
        want = defaultdict(list)
        for region, seconds in inside.select("region", "duration_seconds").collect():
            want[region].append(seconds)
        got = maintenance.view_duration_percentiles(spark, src, first, last, out_dir=scratch).collect()
        assert {r["region"]: r["timed_views"] for r in got} == {k: len(v) for k, v in want.items()}
        for r in got:
            found, n = want[r["region"]], r["timed_views"]
            for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
                error = max(1, n / 100)
                assert value in found and sum(x < value for x in found) <= q * n + error
                assert sum(x <= value for x in found) >= q * n - error


def middle(pairs):
    """The least value up to which lie half of the weights."""
    half, upto = sum(w for _, w in pairs) / 2, 0
    for value, weight in sorted(pairs):
        upto += weight
        if upto >= half:
            return value


@pytest.mark.parametrize("season", ["day", "week"])
def test_unusual_hours_match_a_plain_reading(spark, data_dir, season):
    events = tables.user_events(spark, str(data_dir / "odd"))
    counts = Counter((r[0], r[1]) for r in events.select("event_date", F.hour("timestamp")).collect())
    days = Counter()
    for (day, _), n in counts.items():
        days[day] += n
    want = []
    for day, total in days.items():
        alike = [d for d in days if season == "day" or d.weekday() == day.weekday()]
        for at in range(24):
            usual = middle([(counts[d, at] / days[d], days[d]) for d in alike])
            spread = middle([(abs(counts[d, at] / days[d] - usual), days[d]) for d in alike])
            expected, n = usual * total, counts[day, at]
            margin = 10 + expected / 5 + 3 * spread * total
            status = "high" if n > expected + margin else "low" if n < expected - margin else "normal"
            want.append((dt.datetime(day.year, day.month, day.day, at), n, expected, status))
    assert_same_rows(spark_rows(unusual.unusual_hours(events, season)), want)


def test_a_planted_spike_is_found_and_daily_peaks_are_not(spark):
    # Made up for the test: every day peaks at 20:00, and one night has a spike.
    rows = [(dt.datetime(2024, 3, d, h), n) for d in range(1, 11) for h in range(24) for n in [400 if h == 20 else 50]]
    rows.append((dt.datetime(2024, 3, 5, 3), 600))
    events = spark.createDataFrame(rows, "timestamp timestamp, n int").select("timestamp", F.to_date("timestamp").alias("event_date"), F.explode(F.sequence(F.lit(1), "n")))
    found = unusual.unusual_hours(events).where("status = 'high'").select(F.date_format("hour", "dd HH")).collect()
    assert [r[0] for r in found] == ["05 03"]

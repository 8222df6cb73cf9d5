"""Late-arrival audit and lag percentiles against plain-Python computations."""

import datetime as dt
import math
from collections import defaultdict

import pytest

import reference_parse
from pulseboard.operators import freshness
from pulseboard.schemas import WIRE_EVENTS
from pulseboard.sources import tables


def _accepted(log_rows):
    out = []
    for r in log_rows:
        reason, row = reference_parse.parse(r.payload)
        if reason is None:
            out.append((r.broker_ts, r.log_partition, r.log_offset, row[7]))
    return out


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def brute_late(log_rows, allowed=5):
    acc = sorted(_accepted(log_rows), key=lambda x: (x[0], x[1], x[2]))
    best = None
    per = defaultdict(lambda: [0, 0, None])
    for broker, _, _, ev in acc:
        h = per[_hour(broker)]
        h[0] += 1
        if best is not None:
            lag = int((best - ev).total_seconds())
            if lag > allowed:
                h[1] += 1
                h[2] = lag if h[2] is None else max(h[2], lag)
        best = ev if best is None else max(best, ev)
    return {k: tuple(v) for k, v in per.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("blocks", [None, 1, 5])
def test_late_arrivals_matches_sequential_scan(spark, data_dir, scale, blocks):
    log = tables.wire_events(spark, str(data_dir / scale))
    got = {r.hour: (r.accepted, r.late, r.max_lateness_seconds)
           for r in freshness.late_arrivals(log, blocks=blocks).collect()}
    assert got == brute_late(log.collect())


def test_late_arrivals_small_sequence(spark):
    # Made-up messages: broker order differs from event order.
    base = dt.datetime(2024, 3, 7, 10, 0, 0)

    def msg(off, broker_s, event):
        payload = ('{"event_id":"e","user_id":"u","content_id":"c","action":"view","platform":"web",'
                   f'"region":"r","session_id":"s","timestamp":"{event}"}}')
        return (0, off, base + dt.timedelta(seconds=broker_s), "u", payload)

    rows = [msg(1, 0, "2024-03-07T10:00:10"), msg(2, 1, "2024-03-07T10:00:05"), msg(3, 2, "2024-03-07T10:00:04"),
            msg(4, 3, "2024-03-07T11:00:00"), msg(5, 4, "2024-03-07T10:59:59")]
    log = spark.createDataFrame(rows, WIRE_EVENTS)
    r = freshness.late_arrivals(log, blocks=2).collect()
    assert [(x.accepted, x.late, x.max_lateness_seconds) for x in r] == [(5, 1, 6)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lag_percentiles_are_actual_lags_near_their_rank(spark, data_dir, scale):
    log = tables.wire_events(spark, str(data_dir / scale))
    lags = defaultdict(list)
    for r in log.collect():
        reason, row = reference_parse.parse(r.payload)
        if reason is None:
            broker = r.broker_ts.replace(tzinfo=None)
            lags[_hour(broker)].append((broker - row[7]).total_seconds())
    got = freshness.arrival_lag_percentiles(log).collect()
    assert {r.hour for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.hour])
        n = len(values)
        assert r.messages == n and r.lag_max == values[-1]
        assert r.lag_p50 <= r.lag_p95 <= r.lag_p99 <= r.lag_max
        for q, v in ((0.5, r.lag_p50), (0.95, r.lag_p95), (0.99, r.lag_p99)):
            assert v in values
            target = math.ceil(q * n)
            tolerance = max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - target) <= tolerance for p in positions), (r.hour, q, v)

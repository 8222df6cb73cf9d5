"""Reusable column expressions: rounding, rates, clock and time filters.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double by scaling: ``rint(x * 10^places) / 10^places``.

    Ties go to the even neighbour of the scaled value, as the dashboards expect
    (10.5 -> 10, 2.5 -> 2). ``F.round`` would round ties away from zero.
    """
    scale = float(10**places)
    x = x.cast("double")
    return F.rint(x * F.lit(scale)) / F.lit(scale) if places else F.rint(x)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` as a rounded double; null when ``whole`` is 0.

    Written with ``when`` rather than ``nullif`` so the expression stays a plain
    projection that Spark can fold into a top-k (``TakeOrderedAndProject``).
    """
    value = part.cast("double") * F.lit(100.0) / whole.cast("double")
    return F.when(whole != F.lit(0), round_half_even(value, places))


def ratio(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole`` as a rounded double; null when ``whole`` is 0."""
    return F.when(whole != F.lit(0), round_half_even(part.cast("double") / whole.cast("double"), places))


def action_is(name: str) -> Column:
    """Exact, case-sensitive action test."""
    return F.col("action") == F.lit(name)


def as_of_col(as_of=None) -> Column:
    """The report clock as a timestamp column; defaults to now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp")


def trailing_hours(hours: int, as_of=None, ts: str = "timestamp", date: str | None = "event_date") -> Column:
    """Rows with ``ts >= as_of - hours``; no upper bound, later rows stay.

    The implied bound on the day column lets a day-partitioned table prune
    partitions, which a timestamp range alone does not.
    """
    lo = as_of_col(as_of) - F.make_dt_interval(hours=F.lit(hours))
    pred = F.col(ts) >= lo
    if date:
        pred = pred & (F.col(date) >= F.to_date(lo))
    return pred


def same_day(as_of=None, date: str = "event_date") -> Column:
    """Rows of the UTC calendar day of ``as_of``."""
    return F.col(date) == F.to_date(as_of_col(as_of))


def hour_of(ts: str = "timestamp") -> Column:
    """Start of the UTC hour."""
    return F.date_trunc("hour", F.col(ts))


def minute_of(ts: str = "timestamp") -> Column:
    """Start of the UTC minute."""
    return F.date_trunc("minute", F.col(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)

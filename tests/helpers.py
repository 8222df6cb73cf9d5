"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of plain, comparable Python values (UTC-naive times)."""
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-9):
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i}: {a} != {e}"
            else:
                assert x == y, f"row {i}: {a} != {e}"


def duck(tables_dir) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with the stored tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("user_events", "wire_events", "hourly_engagement", "content_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con

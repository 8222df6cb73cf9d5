"""Physical plans: pruning, pushdown, bounded top-k and no Python in reports."""

import contextlib
import io

import pytest
from pulseboard.plans import reports
from pulseboard.sources import tables

CLOCK = "2024-03-10 21:00:00"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("report", ["top_content_by_views", "top_content_by_like_rate", "user_view_depth",
                                    "minute_throughput"])
def test_top_k_is_bounded(spark, data_dir, report):
    df = getattr(reports, report)(spark, str(data_dir / "sf0.01"), as_of=CLOCK)
    assert "TakeOrderedAndProject" in plan(df)


@pytest.mark.parametrize("fn", [reports.content_reach_top, reports.top_users_by_events])
def test_all_time_top_k_is_bounded(spark, data_dir, fn):
    assert "TakeOrderedAndProject" in plan(fn(spark, str(data_dir / "sf0.01")))


def test_per_hour_ranking_limits_before_shuffle(spark, data_dir):
    text = plan(reports.top_content_per_hour(spark, str(data_dir / "sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(reports.action_totals(spark, str(data_dir / "sf0.01")))
    assert "ReadSchema: struct<action:string>" in text


def test_reports_run_without_python(spark, data_dir):
    src = str(data_dir / "sf0.01")
    for fn in (reports.action_mix, reports.hourly_activity, reports.user_view_depth):
        assert not any(n in plan(fn(spark, src, as_of=CLOCK)) for n in PYTHON_NODES)
    for fn in (reports.daily_new_users, reports.session_engagement_depth, reports.unexpected_payload_keys,
               reports.log_partition_stats, reports.arrival_lag_percentiles, reports.approx_content_reach):
        assert not any(n in plan(fn(spark, src)) for n in PYTHON_NODES)


@pytest.mark.parametrize("select", ["accepted_events", "accepted_with_log", "quarantined"])
def test_each_message_is_parsed_once(spark, data_dir, select):
    from pulseboard.operators import ingest

    df = getattr(ingest, select)(tables.wire_events(spark, str(data_dir / "sf0.01")))
    text = plan(df, "extended").split("== Physical Plan ==")[1]
    assert text.count("parseJson") == 1
    assert "hashpartitioning" not in text and not any(n in text for n in PYTHON_NODES)


@pytest.mark.parametrize("fn", [reports.late_arrivals, reports.user_sessions])
def test_ordered_scans_broadcast_only_the_per_partition_table(spark, data_dir, fn):
    text = plan(fn(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in text
    if fn is reports.late_arrivals:
        assert "SortMergeJoin" not in text

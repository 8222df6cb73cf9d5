"""Read-only report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import (
    audiences, content, dashboard, freshness, history, log_audit, paths, quality, recommend, rollups, sessions, unusual, users,
)
from pulseboard.session import checkpoint_root, prepare
from pulseboard.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.user_events(prepare(spark), tables_dir)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.wire_events(prepare(spark), tables_dir)


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.hourly_engagement(prepare(spark), tables_dir)


# -- dashboard reports (take the report clock) ----------------------------------
def action_mix(spark, tables_dir, as_of=None):
    return dashboard.action_mix(_events(spark, tables_dir), as_of)


def top_content_by_views(spark, tables_dir, as_of=None):
    return dashboard.top_content_by_views(_events(spark, tables_dir), as_of)


def top_content_by_like_rate(spark, tables_dir, as_of=None):
    return dashboard.top_content_by_like_rate(_events(spark, tables_dir), as_of)


def hourly_activity(spark, tables_dir, as_of=None):
    return dashboard.hourly_activity(_events(spark, tables_dir), as_of)


def hourly_unique_users(spark, tables_dir, as_of=None):
    return dashboard.hourly_unique_users(_events(spark, tables_dir), as_of)


def region_engagement(spark, tables_dir, as_of=None):
    return dashboard.region_engagement(_events(spark, tables_dir), as_of)


def minute_throughput(spark, tables_dir, as_of=None):
    return dashboard.minute_throughput(_events(spark, tables_dir), as_of)


def platform_breakdown(spark, tables_dir, as_of=None):
    return dashboard.platform_breakdown(_events(spark, tables_dir), as_of)


def user_view_depth(spark, tables_dir, as_of=None):
    return dashboard.user_view_depth(_events(spark, tables_dir), as_of)


def action_totals(spark, tables_dir):
    return dashboard.action_totals(_events(spark, tables_dir))


# -- history reports ----------------------------------------------------------
def daily_active_users(spark, tables_dir):
    return history.daily_active_users(_events(spark, tables_dir))


def region_action_matrix(spark, tables_dir):
    return history.region_action_matrix(_events(spark, tables_dir))


def platform_action_mix(spark, tables_dir):
    return history.platform_action_mix(_events(spark, tables_dir))


def platform_region_share(spark, tables_dir):
    return history.platform_region_share(_events(spark, tables_dir))


def daily_action_mix(spark, tables_dir):
    return history.daily_action_mix(_events(spark, tables_dir))


def content_engagement_rates(spark, tables_dir):
    return history.content_engagement_rates(_events(spark, tables_dir))


def content_reach_top(spark, tables_dir):
    return history.content_reach_top(_events(spark, tables_dir))


def view_duration_by_content(spark, tables_dir):
    return history.view_duration_by_content(_events(spark, tables_dir))


def hourly_action_series(spark, tables_dir):
    return history.hourly_action_series(_events(spark, tables_dir))


def like_rate_by_hour(spark, tables_dir):
    return history.like_rate_by_hour(_events(spark, tables_dir))


def top_content_per_hour(spark, tables_dir):
    return history.top_content_per_hour(_events(spark, tables_dir))


def region_daily_trend(spark, tables_dir):
    return history.region_daily_trend(_events(spark, tables_dir))


def session_engagement_depth(spark, tables_dir):
    return history.session_engagement_depth(_events(spark, tables_dir))


def value_domain_check(spark, tables_dir):
    return history.value_domain_check(_events(spark, tables_dir))


def approx_hourly_unique_users(spark, tables_dir):
    return history.approx_hourly_unique_users(_events(spark, tables_dir))


def approx_daily_unique_users_by_region(spark, tables_dir):
    return history.approx_daily_unique_users_by_region(_events(spark, tables_dir))


def approx_content_reach(spark, tables_dir):
    return history.approx_content_reach(_events(spark, tables_dir))


def content_trending_score(spark, tables_dir):
    return history.content_trending_score(_events(spark, tables_dir))


# -- users --------------------------------------------------------------------
def user_activity_summary(spark, tables_dir):
    return users.user_activity_summary(_events(spark, tables_dir))


def top_users_by_events(spark, tables_dir):
    return users.top_users_by_events(_events(spark, tables_dir))


def user_activity_histogram(spark, tables_dir):
    return users.user_activity_histogram(_events(spark, tables_dir))


def daily_new_users(spark, tables_dir):
    return users.daily_new_users(_events(spark, tables_dir))


def retention_cohorts(spark, tables_dir):
    return users.retention_cohorts(_events(spark, tables_dir))


def user_sessions(spark, tables_dir):
    return sessions.user_sessions(_events(spark, tables_dir))


def user_session_summary(spark, tables_dir):
    return sessions.user_session_summary(_events(spark, tables_dir))


# -- quality ------------------------------------------------------------------
def duplicate_events(spark, tables_dir):
    return quality.duplicate_events(_events(spark, tables_dir))


# -- content and audiences --------------------------------------------------------
def view_completion_rates(spark, tables_dir):
    return content.view_completion_rates(_events(spark, tables_dir), tables.content_catalog(spark, tables_dir))


def content_view_conversion(spark, tables_dir):
    return content.content_view_conversion(_events(spark, tables_dir))


def recommend_content(spark, tables_dir, split_date="2024-03-10"):
    return recommend.recommend_content(_events(spark, tables_dir), split_date)


def audience_overlap(spark, tables_dir, chosen=None):
    return audiences.audience_overlap(_events(spark, tables_dir), chosen or audiences.AUDIENCES)


def unusual_hours(spark, tables_dir, season="day"):
    return unusual.unusual_hours(_events(spark, tables_dir), season)


def engagement_cube(spark, tables_dir):
    return history.engagement_cube(_events(spark, tables_dir))


def rolling_active_users(spark, tables_dir):
    return users.rolling_active_users(_events(spark, tables_dir))


# -- rollups read from stored partials ----------------------------------------
def hourly_rollup_merge_additive(spark, tables_dir):
    return rollups.merge_additive(_partials(spark, tables_dir))


def action_totals_from_rollup(spark, tables_dir):
    return rollups.action_totals_from_rollup(_partials(spark, tables_dir))


def hourly_region_events_from_rollup(spark, tables_dir):
    return rollups.hourly_region_events_from_rollup(_partials(spark, tables_dir))


def rollup_reconciliation(spark, tables_dir):
    return rollups.rollup_reconciliation(_events(spark, tables_dir), _partials(spark, tables_dir))


# -- event log audits ---------------------------------------------------------
def frequent_content_paths(spark, tables_dir):
    events = _events(spark, tables_dir)
    checkpoint_root(spark)
    return paths.frequent_content_paths(events)


def reject_reason_summary(spark, tables_dir):
    return log_audit.reject_reason_summary(_log(spark, tables_dir))


def unexpected_payload_keys(spark, tables_dir):
    return log_audit.unexpected_payload_keys(_log(spark, tables_dir))


def log_partition_stats(spark, tables_dir):
    return log_audit.log_partition_stats(_log(spark, tables_dir))


def log_repeated_payloads(spark, tables_dir):
    return log_audit.log_repeated_payloads(_log(spark, tables_dir))


def key_user_mismatch(spark, tables_dir):
    return log_audit.key_user_mismatch(_log(spark, tables_dir))


def arrival_lag_percentiles(spark, tables_dir):
    return freshness.arrival_lag_percentiles(_log(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return freshness.late_arrivals(_log(spark, tables_dir))


def ingest_throughput_by_partition(spark, tables_dir):
    return log_audit.ingest_throughput_by_partition(_log(spark, tables_dir))

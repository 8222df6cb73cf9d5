"""The dashboard reports over the fact table.

Each report is ``report(events, as_of=None) -> DataFrame``. ``as_of`` replaces
the wall clock; it is a lower bound only, so rows stamped after it still count.
Sorts are descending on the measure with the group key as the tie-break, and a
top-k keeps its sort and limit adjacent so Spark plans a single
``TakeOrderedAndProject``.

The ``*_SQL`` constants restate each report in DuckDB SQL over a view named
``user_events``, with ``{as_of}`` standing for a UTC timestamp literal; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.expressions import (
    action_is,
    hour_of,
    minute_of,
    percent,
    ratio,
    round_half_even,
    same_day,
    trailing_hours,
)
from pulseboard.schemas import INTERACTIONS


def action_mix(events: DataFrame, as_of=None) -> DataFrame:
    """Share of each action among the events of the trailing 24 hours."""
    per_action = events.where(trailing_hours(24, as_of)).groupBy("action").agg(F.count("*").alias("total_events"))
    # One row per distinct action: the grand total is a window over a handful of rows.
    total = F.sum("total_events").over(Window.partitionBy())
    return per_action.select(
        "action", "total_events", percent(F.col("total_events"), total).alias("percentage")
    ).orderBy(F.col("total_events").desc(), F.col("action"))


ACTION_MIX_SQL = """
SELECT action, total_events,
       round_even(total_events::DOUBLE * 100.0 / (sum(total_events) OVER ())::DOUBLE * 100.0, 0) / 100.0 AS percentage
FROM (SELECT action, count(*) AS total_events FROM user_events
      WHERE "timestamp" >= {as_of} - INTERVAL 24 HOUR GROUP BY action)
ORDER BY total_events DESC, action
"""


def _content_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("content_id").agg(
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"),
        F.count_if(action_is("share")).alias("shares"),
        F.count_if(action_is("comment")).alias("comments"),
    )


def top_content_by_views(events: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k most viewed content ids of the day, with interactions and like rate."""
    per_content = _content_counts(events.where(same_day(as_of)))
    return (
        per_content.select(
            "content_id", "views", "likes", "shares", "comments",
            percent(F.col("likes"), F.col("views")).alias("like_rate_pct"),
        )
        .orderBy(F.col("views").desc(), F.col("content_id"))
        .limit(k)
    )


TOP_CONTENT_BY_VIEWS_SQL = """
SELECT content_id, views, likes, shares, comments,
       round_even(likes::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS like_rate_pct
FROM (SELECT content_id,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'share') AS shares,
             count(*) FILTER (WHERE action = 'comment') AS comments
      FROM user_events WHERE event_date = CAST({as_of} AS DATE) GROUP BY content_id)
ORDER BY views DESC, content_id LIMIT 10
"""


def top_content_by_like_rate(events: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k content ids of the day with the highest likes-to-views ratio."""
    per_content = _content_counts(events.where(same_day(as_of)))
    return (
        per_content.select(
            "content_id", "views", "likes", percent(F.col("likes"), F.col("views")).alias("like_rate_pct")
        )
        .orderBy(F.col("like_rate_pct").desc_nulls_last(), F.col("content_id"))
        .limit(k)
    )


TOP_CONTENT_BY_LIKE_RATE_SQL = """
SELECT content_id, views, likes,
       round_even(likes::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS like_rate_pct
FROM (SELECT content_id,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes
      FROM user_events WHERE event_date = CAST({as_of} AS DATE) GROUP BY content_id)
ORDER BY like_rate_pct DESC NULLS LAST, content_id LIMIT 10
"""


def hourly_activity(events: DataFrame, as_of=None) -> DataFrame:
    """Distinct users, events and events per user per hour of the trailing 12 hours."""
    per_hour = (
        events.where(trailing_hours(12, as_of))
        .groupBy(hour_of().alias("hour"))
        .agg(F.count_distinct("user_id").alias("unique_users"), F.count("*").alias("total_events"))
    )
    return per_hour.select(
        "hour", "unique_users", "total_events",
        ratio(F.col("total_events"), F.col("unique_users")).alias("events_per_user"),
    ).orderBy(F.col("hour").desc())


HOURLY_ACTIVITY_SQL = """
SELECT hour, unique_users, total_events,
       round_even(total_events::DOUBLE / unique_users::DOUBLE * 100.0, 0) / 100.0 AS events_per_user
FROM (SELECT date_trunc('hour', "timestamp") AS hour, count(DISTINCT user_id) AS unique_users,
             count(*) AS total_events
      FROM user_events WHERE "timestamp" >= {as_of} - INTERVAL 12 HOUR GROUP BY 1)
ORDER BY hour DESC
"""


def hourly_unique_users(events: DataFrame, as_of=None) -> DataFrame:
    """Distinct users per hour of the trailing 12 hours."""
    return (
        events.where(trailing_hours(12, as_of))
        .groupBy(hour_of().alias("hour"))
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .orderBy(F.col("hour").desc())
    )


HOURLY_UNIQUE_USERS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, count(DISTINCT user_id) AS unique_users
FROM user_events WHERE "timestamp" >= {as_of} - INTERVAL 12 HOUR GROUP BY 1 ORDER BY hour DESC
"""


def region_engagement(events: DataFrame, as_of=None) -> DataFrame:
    """Per region events, users, views, likes, shares and engagement rate of the day."""
    per_region = events.where(same_day(as_of)).groupBy("region").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"),
        F.count_if(action_is("share")).alias("shares"),
        F.count_if(F.col("action").isin(*INTERACTIONS)).alias("_interactions"),
    )
    return per_region.select(
        "region", "total_events", "unique_users", "views", "likes", "shares",
        percent(F.col("_interactions"), F.col("views")).alias("engagement_rate_pct"),
    ).orderBy(F.col("engagement_rate_pct").desc_nulls_last(), F.col("region"))


REGION_ENGAGEMENT_SQL = """
SELECT region, total_events, unique_users, views, likes, shares,
       round_even(inter::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS engagement_rate_pct
FROM (SELECT region, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'share') AS shares,
             count(*) FILTER (WHERE action IN ('like', 'share', 'comment')) AS inter
      FROM user_events WHERE event_date = CAST({as_of} AS DATE) GROUP BY region)
ORDER BY engagement_rate_pct DESC NULLS LAST, region
"""


def minute_throughput(events: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """Events and active users per minute of the trailing hour, latest minutes first."""
    return (
        events.where(trailing_hours(1, as_of))
        .groupBy(minute_of().alias("minute"))
        .agg(F.count("*").alias("events_per_minute"), F.count_distinct("user_id").alias("active_users"))
        .orderBy(F.col("minute").desc())
        .limit(minutes)
    )


MINUTE_THROUGHPUT_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS events_per_minute,
       count(DISTINCT user_id) AS active_users
FROM user_events WHERE "timestamp" >= {as_of} - INTERVAL 1 HOUR GROUP BY 1 ORDER BY minute DESC LIMIT 60
"""


def platform_breakdown(events: DataFrame, as_of=None) -> DataFrame:
    """Events, distinct users and share of events per platform of the day."""
    per_platform = events.where(same_day(as_of)).groupBy("platform").agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("unique_users")
    )
    total = F.sum("total_events").over(Window.partitionBy())
    return per_platform.select(
        "platform", "total_events", "unique_users", percent(F.col("total_events"), total).alias("share_pct")
    ).orderBy(F.col("total_events").desc(), F.col("platform"))


PLATFORM_BREAKDOWN_SQL = """
SELECT platform, total_events, unique_users,
       round_even(total_events::DOUBLE * 100.0 / (sum(total_events) OVER ())::DOUBLE * 100.0, 0) / 100.0 AS share_pct
FROM (SELECT platform, count(*) AS total_events, count(DISTINCT user_id) AS unique_users
      FROM user_events WHERE event_date = CAST({as_of} AS DATE) GROUP BY platform)
ORDER BY total_events DESC, platform
"""


def user_view_depth(events: DataFrame, as_of=None, k: int = 20, min_actions: int = 3) -> DataFrame:
    """Users with the most timed views of the day, with content reach and mean duration.

    Only timed views are read, so ``views`` equals ``total_actions`` and
    ``likes`` is 0, as in the dashboard this report feeds.
    """
    timed_views = events.where(same_day(as_of) & action_is("view") & F.col("duration_seconds").isNotNull())
    per_user = timed_views.groupBy("user_id").agg(
        F.count("*").alias("total_actions"),
        F.count_distinct("content_id").alias("unique_content_viewed"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"),
        round_half_even(F.avg("duration_seconds"), 0).alias("avg_view_duration_secs"),
    )
    return (
        per_user.where(F.col("total_actions") > min_actions)
        .orderBy(F.col("total_actions").desc(), F.col("user_id"))
        .limit(k)
    )


USER_VIEW_DEPTH_SQL = """
SELECT user_id, count(*) AS total_actions, count(DISTINCT content_id) AS unique_content_viewed,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(avg(duration_seconds)::DOUBLE, 0) AS avg_view_duration_secs
FROM user_events
WHERE event_date = CAST({as_of} AS DATE) AND action = 'view' AND duration_seconds IS NOT NULL
GROUP BY user_id HAVING count(*) > 3
ORDER BY total_actions DESC, user_id LIMIT 20
"""


def action_totals(events: DataFrame) -> DataFrame:
    """All-time event count per action."""
    return events.groupBy("action").agg(F.count("*").alias("events")).orderBy(F.col("events").desc(), F.col("action"))


ACTION_TOTALS_SQL = """
SELECT action, count(*) AS events FROM user_events GROUP BY action ORDER BY events DESC, action
"""

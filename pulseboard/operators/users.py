"""Per-user reports: profiles, activity distribution, new users and heavy senders.

A few users can send a large share of all events. Every report here aggregates
with map-side partial aggregation first, so a hot user is reduced to one
partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.expressions import action_is, percent


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per user."""
    timed_view = action_is("view") & F.col("duration_seconds").isNotNull()
    return events.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"),
        F.count_if(action_is("share")).alias("shares"),
        F.count_if(action_is("comment")).alias("comments"),
        F.count_distinct("content_id").alias("unique_content"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("event_date").alias("active_days"),
        F.coalesce(F.sum(F.when(timed_view, F.col("duration_seconds"))), F.lit(0)).cast("bigint")
        .alias("total_view_seconds"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'share') AS shares,
       count(*) FILTER (WHERE action = 'comment') AS comments,
       count(DISTINCT content_id) AS unique_content,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT event_date) AS active_days,
       coalesce(sum(duration_seconds) FILTER (WHERE action = 'view' AND duration_seconds IS NOT NULL), 0)::BIGINT
         AS total_view_seconds
FROM user_events GROUP BY user_id
"""


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most events and their share of all events.

    The top k are picked first (a bounded top-k, never a global sort of all
    users); the grand total is a scalar subquery counting the table's rows.
    """
    per_user = events.groupBy("user_id").agg(F.count("*").alias("events"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id")).limit(k)
    total = events.select(F.count("*")).scalar()
    return top.select("user_id", "events", percent(F.col("events"), total).alias("share_pct"))


TOP_USERS_BY_EVENTS_SQL = """
SELECT user_id, events,
       round_even(events::DOUBLE * 100.0 / (SELECT count(*) FROM user_events)::DOUBLE * 100.0, 0) / 100.0 AS share_pct
FROM (SELECT user_id, count(*) AS events FROM user_events GROUP BY user_id)
ORDER BY events DESC, user_id LIMIT 20
"""


def user_activity_histogram(events: DataFrame) -> DataFrame:
    """Users per doubling bucket of their event count.

    The bucket is the bit length of the count minus one, computed exactly on
    integers (a floating log2 can misplace exact powers of two).
    """
    per_user = events.groupBy("user_id").agg(F.count("*").alias("n"))
    bucket = (F.length(F.bin(F.col("n"))) - 1).cast("int")
    return (
        per_user.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("users"), F.sum("n").alias("events"))
        .select(
            "bucket",
            F.expr("shiftleft(1L, bucket)").alias("bucket_low"),
            (F.expr("shiftleft(1L, bucket + 1)") - 1).alias("bucket_high"),
            "users",
            F.col("events").cast("bigint").alias("events"),
        )
    )


USER_ACTIVITY_HISTOGRAM_SQL = """
SELECT bucket::INTEGER AS bucket, (1::BIGINT << bucket) AS bucket_low, ((1::BIGINT << (bucket + 1)) - 1) AS bucket_high,
       count(*) AS users, sum(n)::BIGINT AS events
FROM (SELECT user_id, n, floor(log2(n) + 1e-9)::INTEGER AS bucket
      FROM (SELECT user_id, count(*) AS n FROM user_events GROUP BY user_id))
GROUP BY bucket
"""


def daily_new_users(events: DataFrame) -> DataFrame:
    """Per day, active users split into first-time and returning ones.

    Rows first shrink to distinct (user, day) pairs with partial aggregation;
    the first day per user is then a window over those few pairs per user.
    """
    pairs = events.select("user_id", "event_date").distinct()
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    marked = pairs.select("event_date", (F.col("event_date") == first_day).alias("is_new"))
    return (
        marked.groupBy("event_date")
        .agg(F.count("*").alias("active_users"), F.count_if("is_new").alias("new_users"))
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


DAILY_NEW_USERS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, event_date FROM user_events),
     firsts AS (SELECT user_id, min(event_date) AS first_day FROM pairs GROUP BY user_id)
SELECT p.event_date, count(*) AS active_users,
       count(*) FILTER (WHERE p.event_date = f.first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE p.event_date = f.first_day) AS returning_users
FROM pairs p JOIN firsts f USING (user_id) GROUP BY p.event_date
"""


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Daily cohorts: users by first active day, and how many are active N days later.

    Rows shrink to distinct (user, day) pairs first; each user's first day is a
    window over that user's few pairs, so a busy user is never a large group.
    """
    pairs = events.select("user_id", "event_date").distinct()
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    marked = pairs.select(first_day.alias("cohort_date"), F.datediff("event_date", first_day).alias("day_offset"))
    active = marked.groupBy("cohort_date", "day_offset").agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.select(
        "cohort_date", "day_offset", "active_users", size.alias("cohort_size"),
        percent(F.col("active_users"), size).alias("retention_pct"),
    )


RETENTION_COHORTS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, event_date FROM user_events),
     firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM pairs GROUP BY user_id),
     active AS (SELECT f.cohort_date, datediff('day', f.cohort_date, p.event_date) AS day_offset, count(*) AS active_users
                FROM pairs p JOIN firsts f USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_offset::INTEGER AS day_offset, active_users,
       max(active_users) FILTER (WHERE day_offset = 0) OVER (PARTITION BY cohort_date) AS cohort_size,
       round_even(active_users::DOUBLE * 100.0
                  / (max(active_users) FILTER (WHERE day_offset = 0) OVER (PARTITION BY cohort_date))::DOUBLE * 100.0, 0)
         / 100.0 AS retention_pct
FROM active
"""


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Per day, the users active on it, within 7 days and within 30 days up to it.

    An active day counts its user from that day until the span ends or the user's next
    active day takes over. Adding these starts and ends up by day gives exact counts
    without repeating a user for each day of a span; only day totals are summed in order.
    """
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    days = events.select("user_id", "event_date").distinct().withColumn("next", F.lead("event_date").over(by_user))

    def change(day, daily, weekly, monthly):
        values = {"day": day, "daily": F.lit(daily), "weekly": F.lit(weekly), "monthly": F.lit(monthly)}
        return F.struct(*[v.alias(k) for k, v in values.items()])

    changes = days.select(F.inline(F.array(
        change(F.col("event_date"), 1, 1, 1),
        change(F.least(F.date_add("event_date", 7), "next"), 0, -1, 0),
        change(F.least(F.date_add("event_date", 30), "next"), 0, 0, -1),
    )))
    totals = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    so_far = Window.orderBy("day")
    return (
        totals.withColumns({c: F.sum(c).over(so_far) for c in ("weekly", "monthly")}).where(F.col("daily") > 0)
        .select(
            F.col("day").alias("event_date"), F.col("daily").alias("daily_users"), F.col("weekly").alias("weekly_users"),
            F.col("monthly").alias("monthly_users"), percent(F.col("daily"), F.col("monthly")).alias("stickiness_pct"),
        )
    )


ROLLING_ACTIVE_USERS_SQL = """
WITH days AS (SELECT DISTINCT event_date FROM user_events),
     active AS (SELECT DISTINCT event_date, user_id FROM user_events),
     spans AS (SELECT d.event_date, count(DISTINCT user_id) FILTER (WHERE a.event_date = d.event_date) AS daily_users,
                      count(DISTINCT user_id) FILTER (WHERE a.event_date >= d.event_date - 6) AS weekly_users,
                      count(DISTINCT user_id) AS monthly_users
               FROM days d JOIN active a ON a.event_date BETWEEN d.event_date - 29 AND d.event_date
               GROUP BY d.event_date)
SELECT *, round_even(daily_users::DOUBLE * 100.0 / monthly_users::DOUBLE * 100.0, 0) / 100.0 AS stickiness_pct FROM spans
"""

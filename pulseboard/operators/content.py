"""How content is watched, and how its viewers react to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.expressions import action_is, percent, seconds_between
from pulseboard.schemas import INTERACTIONS


def view_completion_rates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Timed views per content id, and how much of its length they cover.

    Views are counted per content id and duration before they meet the catalog, so
    trending content joins as a few rows.
    """
    views = (
        events.where(action_is("view") & F.col("duration_seconds").isNotNull())
        .groupBy("content_id", "duration_seconds").agg(F.count("*").alias("n"))
    )
    length = F.when(F.col("length_seconds") > 0, F.col("length_seconds"))
    watched = F.least(F.greatest(F.col("duration_seconds"), F.lit(0)), length)
    return (
        views.join(catalog.select("content_id", "category", "length_seconds"), "content_id", "left")
        .withColumns({"watched": F.when(length.isNotNull(), watched * F.col("n")), "length": length})
        .groupBy("content_id", "category", "length_seconds")
        .agg(
            F.sum("n").alias("timed_views"),
            F.sum(F.when(F.col("length").isNotNull(), F.when(F.col("duration_seconds") >= F.col("length"), F.col("n"))
                         .otherwise(0))).alias("complete_views"),
            (F.sum("watched") / (F.first("length") * F.sum("n"))).alias("completion_rate"),
        )
    )


VIEW_COMPLETION_RATES_SQL = """
SELECT e.content_id, category, length_seconds, count(*) AS timed_views,
       CASE WHEN length_seconds > 0 THEN count(*) FILTER (WHERE duration_seconds >= length_seconds) END AS complete_views,
       CASE WHEN length_seconds > 0
            THEN avg(least(greatest(duration_seconds, 0), length_seconds)::DOUBLE / length_seconds) END AS completion_rate
FROM user_events e LEFT JOIN content_catalog c ON e.content_id = c.content_id
WHERE action = 'view' AND duration_seconds IS NOT NULL
GROUP BY e.content_id, category, length_seconds
"""


def content_view_conversion(events: DataFrame) -> DataFrame:
    """Viewers per content id who react to it at or after their first view, and how soon.

    First views and reactions are reduced to distinct rows before they are joined, and an
    inner join lets Spark split a user who reacts without pause.
    """
    first = (
        events.where(action_is("view")).groupBy("content_id", "user_id").agg(F.min("timestamp").alias("first_view"))
    )
    reactions = events.where(F.col("action").isin(*INTERACTIONS)).select("content_id", "user_id", "action", "timestamp")
    reacted = (
        reactions.distinct().join(first, ["content_id", "user_id"]).where(F.col("timestamp") >= F.col("first_view"))
        .groupBy("content_id", "user_id")
        .agg(
            F.min(seconds_between(F.col("timestamp"), F.col("first_view"))).alias("delay"),
            *[F.max(action_is(a).cast("int")).alias(a) for a in INTERACTIONS],
        )
        .groupBy("content_id")
        .agg(F.count("*").alias("converted"), F.sum("delay").alias("delay"), *[F.sum(a).alias(a) for a in INTERACTIONS])
    )
    viewers = first.groupBy("content_id").agg(F.count("*").alias("viewers"))
    counts = viewers.join(reacted, "content_id", "left").fillna(0, ["converted", *INTERACTIONS])
    return counts.select(
        "content_id", "viewers", "converted", F.col("like").alias("liked"), F.col("share").alias("shared"),
        F.col("comment").alias("commented"), percent(F.col("converted"), F.col("viewers")).alias("conversion_pct"),
        F.try_divide("delay", "converted").alias("mean_delay_seconds"),
    )


CONTENT_VIEW_CONVERSION_SQL = """
WITH first AS (SELECT content_id, user_id, min("timestamp") AS first_view FROM user_events WHERE action = 'view'
               GROUP BY ALL),
     reacted AS (SELECT f.content_id, f.user_id, min(epoch("timestamp") - epoch(first_view)) AS delay,
                        bool_or(action = 'like') AS l, bool_or(action = 'share') AS s, bool_or(action = 'comment') AS c
                 FROM first f JOIN user_events e ON e.content_id = f.content_id AND e.user_id = f.user_id
                 WHERE action IN ('like', 'share', 'comment') AND "timestamp" >= first_view GROUP BY ALL)
SELECT f.content_id, count(*) AS viewers, count(delay) AS converted, count(*) FILTER (WHERE l) AS liked,
       count(*) FILTER (WHERE s) AS shared, count(*) FILTER (WHERE c) AS commented,
       round_even(count(delay)::DOUBLE * 100.0 / count(*)::DOUBLE * 100.0, 0) / 100.0 AS conversion_pct,
       avg(delay) AS mean_delay_seconds
FROM first f LEFT JOIN reacted r ON r.content_id = f.content_id AND r.user_id = f.user_id
GROUP BY f.content_id
"""

"""All-time reports over the whole fact table: trends, mixes and content depth.

Every report is one aggregation with partial (map-side) aggregation before the
shuffle, so a hot user, content id or region is pre-combined in each task and
never lands in one task as raw rows. Shares of a group total are computed over
the already aggregated rows, which hold one row per pair of keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.expressions import action_is, hour_of, percent, seconds_between
from pulseboard.functions.sketches import approx_distinct
from pulseboard.schemas import INTERACTIONS, KNOWN_ACTIONS, KNOWN_PLATFORMS


def _share_within(counts: DataFrame, group: str, measure: str = "events") -> F.Column:
    return percent(F.col(measure), F.sum(measure).over(Window.partitionBy(group)))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day events, distinct users, distinct content and views."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("content_id").alias("unique_content"),
        F.count_if(action_is("view")).alias("views"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT content_id) AS unique_content, count(*) FILTER (WHERE action = 'view') AS views
FROM user_events GROUP BY event_date
"""


def region_action_matrix(events: DataFrame) -> DataFrame:
    """Events and distinct users for every region and action pair."""
    return events.groupBy("region", "action").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("unique_users")
    )


REGION_ACTION_MATRIX_SQL = """
SELECT region, action, count(*) AS events, count(DISTINCT user_id) AS unique_users
FROM user_events GROUP BY region, action
"""


def platform_action_mix(events: DataFrame) -> DataFrame:
    """Events per action within each platform and their share of the platform."""
    counts = events.groupBy("platform", "action").agg(F.count("*").alias("events"))
    return counts.select("platform", "action", "events", _share_within(counts, "platform").alias("pct_of_platform"))


PLATFORM_ACTION_MIX_SQL = """
SELECT platform, action, events,
       round_even(events::DOUBLE * 100.0 / (sum(events) OVER (PARTITION BY platform))::DOUBLE * 100.0, 0) / 100.0
         AS pct_of_platform
FROM (SELECT platform, action, count(*) AS events FROM user_events GROUP BY platform, action)
"""


def platform_region_share(events: DataFrame) -> DataFrame:
    """How each region's events split across platforms."""
    counts = events.groupBy("region", "platform").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("unique_users")
    )
    return counts.select(
        "region", "platform", "events", "unique_users", _share_within(counts, "region").alias("pct_of_region")
    )


PLATFORM_REGION_SHARE_SQL = """
SELECT region, platform, events, unique_users,
       round_even(events::DOUBLE * 100.0 / (sum(events) OVER (PARTITION BY region))::DOUBLE * 100.0, 0) / 100.0
         AS pct_of_region
FROM (SELECT region, platform, count(*) AS events, count(DISTINCT user_id) AS unique_users
      FROM user_events GROUP BY region, platform)
"""


def daily_action_mix(events: DataFrame) -> DataFrame:
    """Per day events per action and their share of the day's events."""
    counts = events.groupBy("event_date", "action").agg(F.count("*").alias("events"))
    return counts.select("event_date", "action", "events", _share_within(counts, "event_date").alias("percentage"))


DAILY_ACTION_MIX_SQL = """
SELECT event_date, action, events,
       round_even(events::DOUBLE * 100.0 / (sum(events) OVER (PARTITION BY event_date))::DOUBLE * 100.0, 0) / 100.0
         AS percentage
FROM (SELECT event_date, action, count(*) AS events FROM user_events GROUP BY event_date, action)
"""


def content_engagement_rates(events: DataFrame) -> DataFrame:
    """All-time counts per action, reach and rates per content id."""
    counts = events.groupBy("content_id").agg(
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"),
        F.count_if(action_is("share")).alias("shares"),
        F.count_if(action_is("comment")).alias("comments"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return counts.select(
        "content_id", "views", "likes", "shares", "comments", "unique_users",
        percent(F.col("likes"), F.col("views")).alias("like_rate_pct"),
        percent(F.col("likes") + F.col("shares") + F.col("comments"), F.col("views")).alias("engagement_rate_pct"),
    )


CONTENT_ENGAGEMENT_RATES_SQL = """
SELECT content_id, views, likes, shares, comments, unique_users,
       round_even(likes::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS like_rate_pct,
       round_even((likes + shares + comments)::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0
         AS engagement_rate_pct
FROM (SELECT content_id,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'share') AS shares,
             count(*) FILTER (WHERE action = 'comment') AS comments,
             count(DISTINCT user_id) AS unique_users
      FROM user_events GROUP BY content_id)
"""


def content_reach_top(events: DataFrame, k: int = 100) -> DataFrame:
    """The k content ids reaching the most distinct users."""
    return (
        events.groupBy("content_id")
        .agg(F.count_distinct("user_id").alias("unique_users"), F.count("*").alias("events"))
        .orderBy(F.col("unique_users").desc(), F.col("content_id"))
        .limit(k)
    )


CONTENT_REACH_TOP_SQL = """
SELECT content_id, count(DISTINCT user_id) AS unique_users, count(*) AS events
FROM user_events GROUP BY content_id ORDER BY unique_users DESC, content_id LIMIT 100
"""


def view_duration_by_content(events: DataFrame) -> DataFrame:
    """Timed views per content id with mean, least, greatest and total seconds."""
    timed = events.where(action_is("view") & F.col("duration_seconds").isNotNull())
    return timed.groupBy("content_id").agg(
        F.count("*").alias("timed_views"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.min("duration_seconds").alias("min_duration"),
        F.max("duration_seconds").alias("max_duration"),
        F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
    )


VIEW_DURATION_BY_CONTENT_SQL = """
SELECT content_id, count(*) AS timed_views, avg(duration_seconds)::DOUBLE AS avg_duration,
       min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM user_events WHERE action = 'view' AND duration_seconds IS NOT NULL GROUP BY content_id
"""


def hourly_action_series(events: DataFrame) -> DataFrame:
    """Events and distinct users per hour and action across the history."""
    return events.groupBy(hour_of().alias("hour"), "action").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("unique_users")
    )


HOURLY_ACTION_SERIES_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, action, count(*) AS events,
       count(DISTINCT user_id) AS unique_users
FROM user_events GROUP BY 1, 2
"""


def like_rate_by_hour(events: DataFrame) -> DataFrame:
    """Views, likes and like rate per hour across the history."""
    counts = events.groupBy(hour_of().alias("hour")).agg(
        F.count_if(action_is("view")).alias("views"), F.count_if(action_is("like")).alias("likes")
    )
    return counts.select("hour", "views", "likes", percent(F.col("likes"), F.col("views")).alias("like_rate_pct"))


LIKE_RATE_BY_HOUR_SQL = """
SELECT hour, views, likes,
       round_even(likes::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS like_rate_pct
FROM (SELECT date_trunc('hour', "timestamp") AS hour,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes
      FROM user_events GROUP BY 1)
"""


def top_content_per_hour(events: DataFrame, k: int = 5) -> DataFrame:
    """The k content ids with most events in each hour.

    The rank filter lets Spark insert a per-partition group limit before the
    window's shuffle, so each hour ships at most k candidates per task.
    """
    counts = events.groupBy(hour_of().alias("hour"), "content_id").agg(F.count("*").alias("events"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("events").desc(), F.col("content_id")))
    return (
        counts.select("hour", rank.alias("rank_in_hour"), "content_id", "events")
        .where(F.col("rank_in_hour") <= k)
        .select("hour", F.col("rank_in_hour").cast("int"), "content_id", "events")
    )


TOP_CONTENT_PER_HOUR_SQL = """
SELECT hour, rank_in_hour::INTEGER AS rank_in_hour, content_id, events FROM (
  SELECT hour, content_id, events,
         row_number() OVER (PARTITION BY hour ORDER BY events DESC, content_id) AS rank_in_hour
  FROM (SELECT date_trunc('hour', "timestamp") AS hour, content_id, count(*) AS events
        FROM user_events GROUP BY 1, 2))
WHERE rank_in_hour <= 5
"""


def region_daily_trend(events: DataFrame) -> DataFrame:
    """Daily events, distinct users, views and engagement rate per region."""
    counts = events.groupBy("event_date", "region").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(F.col("action").isin(*INTERACTIONS)).alias("_interactions"),
    )
    return counts.select(
        "event_date", "region", "events", "unique_users", "views",
        percent(F.col("_interactions"), F.col("views")).alias("engagement_rate_pct"),
    )


REGION_DAILY_TREND_SQL = """
SELECT event_date, region, events, unique_users, views,
       round_even(inter::DOUBLE * 100.0 / nullif(views, 0)::DOUBLE * 100.0, 0) / 100.0 AS engagement_rate_pct
FROM (SELECT event_date, region, count(*) AS events, count(DISTINCT user_id) AS unique_users,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action IN ('like', 'share', 'comment')) AS inter
      FROM user_events GROUP BY event_date, region)
"""


def session_engagement_depth(events: DataFrame) -> DataFrame:
    """Per session tag: events, users, content, views, interactions and time span."""
    per_session = events.groupBy("session_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("content_id").alias("unique_content"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(F.col("action").isin(*INTERACTIONS)).alias("interactions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_session.withColumn("span_seconds", seconds_between(F.col("last_seen"), F.col("first_seen")))


SESSION_ENGAGEMENT_DEPTH_SQL = """
SELECT session_id, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT content_id) AS unique_content,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action IN ('like', 'share', 'comment')) AS interactions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (epoch(max("timestamp")) - epoch(min("timestamp")))::BIGINT AS span_seconds
FROM user_events GROUP BY session_id
"""


def value_domain_check(events: DataFrame) -> DataFrame:
    """Stored actions and platforms outside their known values, with counts and times.

    One scan: each row yields its (column, value) pairs, of which only unknown
    values are kept before the aggregation.
    """
    def pair(column: str, known) -> F.Column:
        unknown = ~F.col(column).isin(*known)
        return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), unknown.alias("unknown"))

    pairs = F.filter(F.array(pair("action", KNOWN_ACTIONS), pair("platform", KNOWN_PLATFORMS)), lambda p: p["unknown"])
    return (
        events.select("timestamp", F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("events"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


VALUE_DOMAIN_CHECK_SQL = """
SELECT 'action' AS column_name, action AS value, count(*) AS events,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM user_events WHERE action NOT IN ('view', 'like', 'share', 'comment') GROUP BY action
UNION ALL
SELECT 'platform', platform, count(*), min("timestamp"), max("timestamp")
FROM user_events WHERE platform NOT IN ('mobile', 'web', 'tablet') GROUP BY platform
"""


def approx_hourly_unique_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users and exact events per hour, from mergeable sketches."""
    return events.groupBy(hour_of().alias("hour")).agg(
        F.count("*").alias("total_events"), approx_distinct("user_id").alias("approx_unique_users")
    )


def approx_daily_unique_users_by_region(events: DataFrame) -> DataFrame:
    """Estimated daily distinct users and content per region, exact events."""
    return events.groupBy("event_date", "region").agg(
        F.count("*").alias("events"),
        approx_distinct("user_id").alias("approx_unique_users"),
        approx_distinct("content_id").alias("approx_unique_content"),
    )


def approx_content_reach(events: DataFrame) -> DataFrame:
    """Estimated distinct users per content id, exact events."""
    return events.groupBy("content_id").agg(
        F.count("*").alias("events"), approx_distinct("user_id").alias("approx_unique_users")
    )


def content_trending_score(events: DataFrame, k: int = 10, baseline_hours: int = 24) -> DataFrame:
    """Per hour, the k content ids whose events grow most against their own recent past.

    score = (events in the hour + 1) / (mean hourly events over the previous
    ``baseline_hours`` hours + 1), with hours without events counted as 0, so
    content that is always popular does not crowd out content that is rising.
    The baseline is a range window over one row per (content, hour).
    """
    per_hour = events.groupBy("content_id", hour_of().alias("hour")).agg(F.count("*").alias("events"))
    seconds = F.unix_seconds("hour")
    past = Window.partitionBy("content_id").orderBy(seconds).rangeBetween(-baseline_hours * 3600, -1)
    baseline = F.coalesce(F.sum("events").over(past), F.lit(0)).cast("double") / F.lit(float(baseline_hours))
    scored = per_hour.select(
        "hour", "content_id", "events", baseline.alias("baseline"),
        ((F.col("events") + F.lit(1.0)) / (baseline + F.lit(1.0))).alias("score"),
    )
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("score").desc(), F.col("content_id")))
    return scored.withColumn("rank_in_hour", rank.cast("int")).where(F.col("rank_in_hour") <= k)


CUBE_KEYS = ("event_date", "action", "platform", "region")
# Rows whose groupings are counted together.
_CUBE_ROWS = 200_000


def _whole_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``id``, in tables of at least ``_CUBE_ROWS`` that split no id."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < _CUBE_ROWS or batch["id"][0] == batch["id"][-1]:
            continue
        # The last id may go on in the next batch.
        end = pc.index(batch["id"], batch["id"][-1]).as_py()
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, end)])
        held, rows = [batch.slice(end)], len(batch) - end
    if rows:
        yield pa.Table.from_batches(held)


def _count_groupings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events, users and content of some ids for every subset of the keys."""
    for table in _whole_ids(batches):
        coded = {c: table[c].combine_chunks().dictionary_encode("encode") for c in (*CUBE_KEYS, "id")}
        rows = pa.table({**{c: codes.indices for c, codes in coded.items()}, "is_user": table["is_user"], "n": table["n"]})
        real = pc.is_valid(coded["id"].dictionary)
        for size in range(len(CUBE_KEYS) + 1):
            for kept in itertools.combinations(CUBE_KEYS, size):
                per_id = rows.group_by([*kept, "is_user", "id"], use_threads=False).aggregate([("n", "sum")])
                user, known = per_id["is_user"], real.take(per_id["id"].combine_chunks())
                measures = {
                    "events": pc.if_else(user, per_id["n_sum"], 0),
                    "unique_users": pc.and_(user, known).cast(pa.int64()),
                    "unique_content": pc.and_(pc.invert(user), known).cast(pa.int64()),
                }
                found = pa.table({**{c: per_id[c] for c in kept}, **measures}).group_by(list(kept), use_threads=False)
                found = found.aggregate([(m, "sum") for m in measures])
                keys = [
                    coded[c].dictionary.take(found[c].combine_chunks()) if c in kept else pa.nulls(len(found), table[c].type)
                    for c in CUBE_KEYS
                ]
                sums = [found[f"{m}_sum"].combine_chunks() for m in measures]
                yield pa.RecordBatch.from_arrays([*keys, *sums], names=[*CUBE_KEYS, *measures])


def engagement_cube(events: DataFrame) -> DataFrame:
    """Events, users and content for every subset of day, action, platform and region.

    A null key stands for all its values. Events are first reduced to one row per full
    key and user, and per full key and content id. All rows of an id then go to one task, which
    finds the id's distinct keys in each of the 16 groupings: only counts per key are shuffled after that.
    """
    ids = F.array(*[F.struct(F.lit(c == "user_id").alias("is_user"), F.col(c).alias("id")) for c in ("user_id", "content_id")])
    cells = events.select(*CUBE_KEYS, F.inline(ids)).groupBy(*CUBE_KEYS, "is_user", "id").agg(F.count("*").alias("n"))
    measures = ("events", "unique_users", "unique_content")
    schema = "event_date date, action string, platform string, region string, " + ", ".join(f"{m} long" for m in measures)
    counts = cells.repartition("id").sortWithinPartitions("id").mapInArrow(_count_groupings, schema)
    return counts.groupBy(*CUBE_KEYS).agg(*[F.sum(m).alias(m) for m in measures])


ENGAGEMENT_CUBE_SQL = """
SELECT event_date, action, platform, region, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT content_id) AS unique_content
FROM user_events GROUP BY CUBE (event_date, action, platform, region)
"""

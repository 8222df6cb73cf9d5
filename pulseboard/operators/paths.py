"""Paths that many users take from one content to the next.

Every view looks 30 minutes back and ahead, so it is the middle of all paths of three that
run through it. Busy users are split into spans of time that overlap by this half hour; no
task needs all views of a user. Longer paths are built only from pairs that are frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_SECONDS = 30 * 60
SPAN_SECONDS = 4 * 60 * 60
# Into how many parts the views of one content are dealt.
PARTS = 64


def _surroundings(views: DataFrame) -> DataFrame:
    """Per user and viewed ``middle``, what was viewed in the half hour ``before`` and ``after``."""
    near = F.transform(F.array(*map(F.lit, (-STEP_SECONDS, 0, STEP_SECONDS))), lambda s: F.floor((F.col("at") + s) / SPAN_SECONDS))
    # One row per second keeps the moving windows short, however many views fall in it.
    seconds = views.select("*", F.explode(F.array_distinct(near)).alias("span"))
    seconds = seconds.groupBy("user_id", "span", "at").agg(F.collect_set("content_id").alias("viewed"))
    by_time = Window.partitionBy("user_id", "span").orderBy("at")
    seen = lambda first, last: F.array_distinct(F.flatten(F.collect_set("viewed").over(by_time.rangeBetween(first, last))))
    around = seconds.select("*", seen(-STEP_SECONDS, -1).alias("before"), seen(1, STEP_SECONDS).alias("after"))
    around = around.where(F.col("span") == F.floor(F.col("at") / SPAN_SECONDS))
    return around.select("user_id", F.explode("viewed").alias("middle"), "before", "after")


def frequent_content_paths(events: DataFrame, min_users: int = 5, min_percent: int = 1) -> DataFrame:
    """Paths of two or three different content ids that enough users follow, with their number.

    A user follows a path by viewing its ids in this order, each in a later second than the
    one before and at most 30 minutes after it; other views may lie between. A path is
    listed if ``min_users`` users and ``min_percent`` of all users with a view follow it.
    """
    views = events.where("action = 'view' and user_id is not null and timestamp is not null")
    viewers = views.agg(F.count_distinct("user_id")).first()[0]
    least = max(min_users, -(-viewers * min_percent // 100))
    views = views.where("content_id is not null").select("user_id", "content_id", F.unix_seconds("timestamp").alias("at")).distinct()

    def followed(paths: DataFrame, *ids: str) -> DataFrame:
        users = paths.distinct().groupBy(*ids).agg(F.count("*").alias("users"))
        return users.where(F.col("users") >= least)

    popular = followed(views.select("user_id", "content_id"), "content_id").select("content_id")
    around = _surroundings(views.join(popular, "content_id"))
    steps = around.select("user_id", F.explode("before").alias("first"), F.col("middle").alias("second")).where("first != second")
    pairs = followed(steps, "first", "second").checkpoint()
    sources = pairs.groupBy(F.col("second").alias("middle")).agg(F.collect_set("first").alias("sources"))
    targets = pairs.groupBy(F.col("first").alias("middle")).agg(F.collect_set("second").alias("targets"))
    ends = sources.join(targets, "middle").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    around = around.withColumn("part", F.pmod(F.xxhash64("user_id", "before", "after"), F.lit(PARTS)).cast("int"))
    through = around.join(ends, ["middle", "part"]).select(
        "user_id", "middle", F.array_intersect("before", "sources").alias("before"), F.array_intersect("after", "targets").alias("after")
    )
    through = through.select("user_id", F.explode("before").alias("first"), "middle", "after")
    through = through.select("user_id", "first", "middle", F.explode("after").alias("third")).where("first != third")
    triples = followed(through, "first", "middle", "third")
    columns = ["first_content", "second_content", "third_content", "users"]
    return pairs.select("first", "second", F.lit(None).cast("string"), "users").union(triples).toDF(*columns)

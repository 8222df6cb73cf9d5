"""Content recommendations learned from everyone's engagement.

Implicit-feedback matrix factorization (Spark ML's ALS) gives every user and content id a
short vector whose product predicts interest. Users are scored in blocks against the vectors
of the ``RANKED`` most reached content ids, a table of bounded size. No user is
joined with another, nor content with content. The few users who have touched almost all of
these get the rest from less reached content, in order of reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_root

RANKED = 20_000
# Numbers in a vector, and how strongly vectors are held near zero.
VECTOR = 8
REGULARIZATION = 1.0
_BLOCK_USERS = 256


def numbered(rows: DataFrame, number: str, *order: Column | str) -> DataFrame:
    """Rows with their place in a total order, from 0 on. Needs a checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the id are the partition, the lower 33 the place in it.
    part = F.shiftright("_at", 33)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long")
    place = (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias(number)
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(*rows.columns, place)


def _score(users: DataFrame, vectors: np.ndarray, names: list[str], k: int) -> DataFrame:
    """The ``k`` untouched content ids of highest predicted interest for each user."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_USERS):
                block = batch.slice(at, _BLOCK_USERS)
                interest = np.array(block["features"].to_pylist(), np.float64) @ vectors.T
                touched = block["touched"].to_pylist()
                interest[np.repeat(np.arange(len(block)), [len(t) for t in touched]), [c for t in touched for c in t]] = -np.inf
                # Equally interesting ids come in order of reach.
                top = np.argsort(-interest, axis=1, kind="stable")[:, :k]
                scores = np.take_along_axis(interest, top, 1)
                row, rank = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [block["user_id"].take(pa.array(row)), pa.array((rank + 1).astype(np.int32)),
                     pa.array([names[c] for c in top[row, rank]], pa.string()), pa.array(scores[row, rank])],
                    names=["user_id", "rank", "content_id", "score"],
                )

    return users.select("user_id", "features", "touched").mapInArrow(score, "user_id string, rank int, content_id string, score double")


def _less_reached(found: DataFrame, users: DataFrame, touched: DataFrame, contents: DataFrame, ranked: int, k: int) -> DataFrame:
    """For users with fewer than ``k`` ids so far, the most reached untouched ids beyond the ranked ones."""
    got = found.groupBy("user_id").agg(F.count("*").alias("got"), F.min("score").alias("least"))
    beyond = touched.where(F.col("content") >= ranked)
    short = (
        users.select("user_id").join(got, "user_id", "left").where(F.coalesce("got", F.lit(0)) < k)
        .join(beyond.groupBy("user_id").agg(F.count("*").alias("more")), "user_id", "left").fillna(0, ["got", "least", "more"])
    )
    # Of this many ids at least as many as are missing are untouched.
    reach = F.sequence(F.lit(ranked), F.lit(ranked + k - 1) + F.col("more"))
    open_ids = short.select("user_id", "got", "least", F.explode(reach).alias("content")).join(beyond, ["user_id", "content"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("content"))
    rank = (F.col("got") + F.col("place")).cast("int")
    return (
        open_ids.join(contents, "content").withColumn("place", place).where(rank <= k)
        .select("user_id", rank.alias("rank"), "content_id", (F.col("least") - F.col("place")).alias("score"))
    )


def recommend_content(events: DataFrame, split_date: str, k: int = 10, ranked: int = RANKED) -> DataFrame:
    """For every user ``k`` content ids they have not touched before ``split_date``, by predicted interest.

    Only events before that day count. Users and content are compared as stored. A user
    who has touched all but a few ids gets those few.
    """
    spark = events.sparkSession
    before = events.where(F.col("event_date") < F.lit(split_date).cast("date"))
    pairs = before.groupBy("user_id", "content_id").agg(F.count("*").cast("float").alias("events"))
    reached = pairs.groupBy("content_id").agg(F.count("*").alias("users"))
    contents = numbered(reached, "content", F.desc("users"), "content_id").select("content_id", "content")
    people = numbered(pairs.select("user_id").distinct(), "user", "user_id")
    touched = pairs.join(contents, "content_id").join(people, "user_id").select("user_id", "user", "content", "events").checkpoint()
    if touched.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, content_id string, score double")
    als = ALS(
        rank=VECTOR, maxIter=8, regParam=REGULARIZATION, implicitPrefs=True, seed=1, userCol="user", itemCol="content", ratingCol="events"
    )
    model = als.fit(touched.select(F.col("user").cast("int"), F.col("content").cast("int"), "events"))
    top = contents.where(F.col("content") < ranked).join(model.itemFactors, F.col("content") == F.col("id")).orderBy("content").collect()
    seen = touched.groupBy("user", "user_id").agg(F.collect_list(F.when(F.col("content") < ranked, F.col("content"))).alias("touched"))
    users = seen.join(model.userFactors, F.col("user") == F.col("id"))
    found = _score(users, np.array([r["features"] for r in top]), [r["content_id"] for r in top], k)
    if len(top) < ranked:
        return found
    found = found.checkpoint()
    return found.union(_less_reached(found, people, touched, contents, ranked, k))

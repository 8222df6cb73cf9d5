"""Mix sources to target weights by repeating each document a Poisson number of times.

A source that should fill the share ``w`` of the mixture and holds ``c`` of the
corpus's ``C`` characters is repeated at the mean rate ``w * C / c``. Every document
draws its own count: a uniform number hashed from seed and document id is put through
the inverse of the Poisson distribution with that rate. The draw depends on nothing
else, so runs, retries and partitions agree, and no source has to be counted out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table, stored

TEMPERATURE = 0.5
SMALL_TABLE_ROWS = 10_000


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the keys."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson_count(rate: Column, u: Column) -> Column:
    """The least k whose cumulative Poisson probability exceeds ``u``.

    Probabilities are summed from the logarithm of each term, so large rates do not
    underflow. The terms run to ten standard deviations and 20 beyond the rate; the rest
    weighs less than the resolution of ``u``.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.lit(0.0).alias("total"), F.lit(0).alias("k"))

    def step(s: Column, k: Column) -> Column:
        total = s["total"] + F.exp(s["log_p"])
        return F.struct(
            (s["log_p"] + F.ln(rate) - F.ln(k + 1)).alias("log_p"), total.alias("total"),
            (s["k"] + (total <= u).cast("int")).alias("k"),
        )

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, step, lambda s: s["k"])).otherwise(0)


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Mean repetitions per ``source``, so that the mixture is about as large as the corpus.

    Without ``weights`` a source's target share grows with its size to the power
    ``TEMPERATURE``. With them, unnamed sources get none. A null source counts as one source.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(TEMPERATURE))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None)
        target = F.coalesce(named[F.col("source")] if weights else named, F.lit(0.0)).cast("double")
    sizes = stored(sizes.withColumn("target", target), "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("target"))).alias("all_target"))
    rate = F.try_divide(F.col("target") * F.col("all_size"), F.col("all_target") * F.col("size"))
    return sizes.join(F.broadcast(total)).select("source", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents to reach the target weights, in globally shuffled order.

    The columns are those of ``docs``; a document drawn k times gives k equal rows.
    Sources that hold only empty or null texts keep every row once. Rows of one id draw
    equal counts, and so do rows without an id that have one text. An empty table gives an empty table.
    """
    rates = stored(source_rates(docs, weights), "source-rates")
    if rates.count() <= SMALL_TABLE_ROWS:
        rates = F.broadcast(rates)
    rates = rates.select(F.col("source").alias("of_source"), "rate")
    rows = docs.select(F.col("source").alias("by_source"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("by_id"), F.struct("*").alias("doc"))
    rows = rows.join(rates, F.col("by_source").eqNullSafe(F.col("of_source")))
    count = poisson_count(F.col("rate"), uniform(seed, "by_id"))
    copies = rows.withColumn("n", count).where("n > 0").select("doc", "by_id", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    # Hash partitioning on a random key and a sort by it put the rows in random order over all files.
    place = uniform(seed + 1, "by_id", "copy")
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with their sources mixed by temperature."""
    return mix_sources(corpus_table(spark, tables_dir, "documents"))

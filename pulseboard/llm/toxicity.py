"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

Each n-gram is weighted by the logarithm of how much likelier it is in a toxic document
than in another one. A logistic regression on these weights then learns how far to trust
each of them. Only the n-grams that separate the classes best are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.language_id import held_out
from pulseboard.llm.source_mixing import uniform
from pulseboard.llm.tables import corpus_table, stored
from pulseboard.llm.text_arrays import Texts, byte_grams, mix, slices

# Short n-grams join the forms of a word; long ones tell it from chance likenesses.
GRAM_BYTES = (6, 8)
FEATURES = 4096
LEAST_SURPRISE = 25.0
THRESHOLD = 0.7
_SIEVE_BITS = 18
# Rows of n-gram counts handed to Spark at once.
_ROWS_SENT = 100_000


@dataclass
class ToxicityModel:
    """Sorted n-grams with their weights, the bias, and a bitmap that rules out most others."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float
    sieve: np.ndarray


def _grams(texts: Texts, wanted: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ``wanted`` n-grams in lower case, and the document of each."""
    lowered = texts.lowered()
    found = [byte_grams(lowered, n, wanted) for n in GRAM_BYTES]
    return np.concatenate([g for g, _ in found]), np.concatenate([d for _, d in found])


def _gram_sets(texts: Texts) -> list[np.ndarray]:
    """The distinct n-grams of each document in lower case."""
    lowered, by_length = texts.lowered(), []
    for n in GRAM_BYTES:
        grams, doc = byte_grams(lowered, n)
        by_length.append(np.split(grams, np.searchsorted(doc, np.arange(1, len(texts)))))
    return [np.unique(np.concatenate(parts)) for parts in zip(*by_length)]


def gram_counts(texts: Texts, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, how many documents hold each, and how many toxic ones.

    Documents are sorted one by one, so the memory needed beside the n-grams themselves stays small.
    """
    sets = _gram_sets(texts)
    found, n = np.unique(np.concatenate(sets), return_counts=True)
    bad = np.zeros(len(found), np.int64)
    toxic_sets = [grams for grams, label in zip(sets, toxic) if label]
    if toxic_sets:
        grams, times = np.unique(np.concatenate(toxic_sets), return_counts=True)
        bad[np.searchsorted(found, grams)] = times
    return found, n, bad


def _sieve_slot(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)


def _present(texts: Texts, grams: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``grams`` each document holds: document and n-gram numbers, each pair once."""
    found, doc = _grams(texts, lambda grams: sieve[_sieve_slot(grams)])
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    real = grams[at] == found
    pairs = np.unique(doc[real] * len(grams) + at[real])
    return pairs // len(grams), pairs % len(grams)


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty, by gradient steps with momentum and scaling."""
    w, m, v = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    w[n] = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    x = values[columns]
    for step in range(1, 401):
        z = np.bincount(rows, w[columns] * x, len(toxic)) + w[n]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / len(toxic)
        gradient = np.append(np.bincount(columns, error[rows] * x, n) + 1e-5 * w[:n], error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:n] * values, float(w[n])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000) -> ToxicityModel:
    """Learn from the labelled documents, about ``max_docs`` of them drawn by id.

    Rows without a label of 0 or 1 are left out. If one class is missing, every text gets
    the same score.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for texts in slices(batch.column("text")):
                found, n, bad = gram_counts(texts, toxic[texts.first :])
                for at in range(0, len(found), _ROWS_SENT):
                    part = slice(at, at + _ROWS_SENT)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[part].view(np.int64)), pa.array(n[part]), pa.array(bad[part])], names=["gram", "n", "bad"]
                    )

    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = max_docs / max(1, known.count())
    sample = docs.join(known.where(uniform(4, "doc_id") < share), "doc_id").select("text", "toxic")
    sample = stored(sample.repartition(16), "toxicity-sample")
    size, n_bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_good = size - n_bad
    counts = sample.mapInArrow(count, "gram long, n long, bad long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    ratio = F.ln((F.col("bad") + 1) / (n_bad + 2)) - F.ln((F.col("n") - F.col("bad") + 1) / (n_good + 2))
    # Chi-square of the toxic count against the one expected: chance n-grams of rare words stay out.
    expected = F.col("n") * (n_bad / max(size, 1))
    surprise = F.try_divide(F.pow(F.col("bad") - expected, F.lit(2)), expected * (1 - n_bad / max(size, 1)))
    top = (
        counts.withColumn("ratio", ratio).withColumn("surprise", surprise).where(F.col("surprise") >= LEAST_SURPRISE)
        .orderBy(F.desc("surprise"), "gram").limit(FEATURES).toPandas()
    )
    # Stored as signed numbers, searched as unsigned ones.
    grams, order = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_index=True)
    ratios = top["ratio"].to_numpy(float)[order]
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[_sieve_slot(grams)] = True
    if not n_bad or not n_good or not len(grams):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log((n_bad + 1) / (n_good + 1))), np.zeros_like(sieve))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                doc, at = _present(texts, grams, sieve)
                packed = np.split(at.astype(np.uint16), np.searchsorted(doc, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(texts.first, len(texts)), pa.array([x.tobytes() for x in packed], pa.binary())],
                    names=["toxic", "grams"],
                )

    rows = sample.mapInArrow(features, "toxic long, grams binary").toPandas()
    sets = [np.frombuffer(x, np.uint16) for x in rows["grams"]]
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    weights, bias = _fit(of, np.concatenate(sets).astype(np.int64), ratios, rows["toxic"].to_numpy(float), len(grams))
    return ToxicityModel(grams, weights, bias, sieve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every whole text; null and empty texts get the base rate."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                doc, at = _present(texts, model.grams, model.sieve)
                z = np.bincount(doc, model.weights[at], len(texts)) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(z, -50, 50))))],
                    names=["doc_id", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Quality rules: an ordered list of threshold rules learned from labelled documents.

``text_statistics`` measures every document. ``learn_rules`` covers the labelled
low-quality documents one rule at a time: it grows a conjunction of thresholds by
information gain on two thirds of the labelled rows, prunes it on the rest, and keeps
it while it stays precise there. ``rule_column`` turns the list into one Spark
``CASE WHEN``: a document gets the number of the first rule that matches, else null.

Before each rule the thresholds are drawn anew from the documents that no rule covers
yet, so a rare fault gets its own once the common ones are dealt with.

Only counts reach the driver: labelled documents per combination of binned statistics,
at most ``(2 * len(QUANTILES) + 1) ** len(FEATURES) * 4`` rows however many are labelled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table, stored
from pulseboard.llm.text_arrays import (
    covered, in_one_doc, mix, repeated, slices, windows, words_of,
)

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Of each class; those beside the extremes do not hang on single rows.
QUANTILES = (0.0, 0.02, 0.2, 0.5, 0.8, 0.98, 1.0)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SHOUT = np.zeros(256, bool)
_SHOUT[list(b"!?")] = True
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts")

# Ratios the rules may test; each is null for a document without words.
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "shouts_per_word": "try_divide(n_shouts, n_words)",
}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            n, data = len(texts), texts.data
            sums = texts.byte_sums()
            words = words_of(texts, sums)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            # Lines end at a line feed or at the end of their document.
            feed = np.flatnonzero(data == 0x0A)
            line_start = np.union1d(texts.offsets[:-1], feed + 1)
            line_start = line_start[line_start < len(data)]
            line_end = np.minimum(
                np.append(feed, len(data))[np.searchsorted(feed, line_start)],
                texts.offsets[np.searchsorted(texts.offsets, line_start, "right")] if len(line_start) else 0,
            )
            has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
            line_start, line_end = line_start[has_word], line_end[has_word]
            line_doc = np.searchsorted(texts.offsets, line_start, "right") - 1
            again = repeated(mix(texts.span_hash(sums, line_start, line_end) + line_doc.astype(np.uint64)))[1]
            inside = in_one_doc(words.doc, REPEAT_WINDOW)
            at = np.flatnonzero(inside)
            keys = mix(windows(words.hash, REPEAT_WINDOW)[at] + words.doc[at].astype(np.uint64))
            copied = covered(at[repeated(keys)[0]], REPEAT_WINDOW, len(words))
            columns = [
                words.counts(n),
                np.bincount(words.doc, chars[words.end] - chars[words.start], n),
                texts.sums(_SYMBOL[data]),
                np.bincount(line_doc[again], minlength=n),
                np.bincount(words.doc[copied], minlength=n),
                texts.sums((data >= ord("A")) & (data <= ord("Z"))),
                texts.sums(_SHOUT[data]),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(texts.first, n), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["doc", *_STATISTICS],
            )


def _counted(docs: DataFrame, carried: Column) -> DataFrame:
    """Statistics of every document beside a column ``doc`` that is carried along."""
    rows = docs.select(carried.alias("doc"), F.col("text").cast("string").alias("text"))
    schema = ", ".join([f"doc {rows.schema['doc'].dataType.simpleString()}", *(f"{c} long" for c in _STATISTICS)])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return rows.mapInArrow(_count, schema).withColumn("base_failed", failed)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document over its whole text; a null text counts as empty.

    ``n_repeat_words`` counts words in 8-word windows that occur twice or more in the
    text, ``n_dup_lines`` lines with a word that equal an earlier line. ``base_failed``
    marks texts under 20 words or with over 30 % repeated words.
    """
    return _counted(docs, F.col("doc_id").cast("long")).withColumnRenamed("doc", "doc_id")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` when ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))


Rule = tuple[Condition, ...]


def _grow(cells: dict, good: np.ndarray, bad: np.ndarray, edges: dict, max_conditions: int) -> list[Condition]:
    """Add the condition with the highest information gain until no good row is covered."""
    inside, rule = np.ones(len(good), bool), []
    while len(rule) < max_conditions and good[inside].sum() > 0:
        p, n = bad[inside].sum(), good[inside].sum()
        best = (0.0, None, None)
        for name, values in edges.items():
            for i, edge in enumerate(values):
                for above in (True, False):
                    hit = inside & ((cells[name] > i) if above else (cells[name] <= i) & (cells[name] >= 0))
                    p1, n1 = bad[hit].sum(), good[hit].sum()
                    if p1 and (gain := p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p / (p + n)))) > best[0]:
                        best = (gain, Condition(name, above, edge), hit)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def _matches(rule: list[Condition] | Rule, cells: dict, edges: dict) -> np.ndarray:
    out = np.ones(len(next(iter(cells.values()))), bool)
    for c in rule:
        i = edges[c.feature].index(c.threshold)
        out &= (cells[c.feature] > i) if c.above else (cells[c.feature] <= i) & (cells[c.feature] >= 0)
    return out


def _edges(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds of each feature, midway between neighbouring quantiles of both classes.

    A rule so keeps its distance from good documents.
    """
    cuts = rows.groupBy("quality").agg(*(F.percentile_approx(k, list(QUANTILES), 1000).alias(k) for k in FEATURES)).collect()
    points = {k: sorted({float(x) for r in cuts for x in r[k] or ()}) for k in FEATURES}
    edges = {k: [(a + b) / 2 for a, b in itertools.pairwise(v)] for k, v in points.items()}
    return {k: v for k, v in edges.items() if v}


def _next_rule(rows: DataFrame, max_conditions: int, min_precision: float) -> Rule | None:
    """The best rule for ``rows``, or null if none is precise on the rows held back."""
    edges = _edges(rows)
    if not edges:
        return None
    binned = [
        F.when(F.col(k).isNull(), -1).otherwise(sum((F.col(k) > e).cast("int") for e in v)).alias(k)
        for k, v in edges.items()
    ]
    counts = rows.select("quality", "held_back", *binned).groupBy("quality", "held_back", *edges).count().toPandas()
    cells = {k: counts[k].to_numpy() for k in edges}
    # A bin number above i means a value above edge i.
    bad, held = (counts["quality"] == 0).to_numpy(), counts["held_back"].to_numpy(bool)
    weight = counts["count"].to_numpy(float)
    rule = _grow(cells, weight * (~bad & ~held), weight * (bad & ~held), edges, max_conditions)
    scored = []
    for n in range(1, len(rule) + 1):
        hit = held & _matches(rule[:n], cells, edges)
        p, q = weight[hit & bad].sum(), weight[hit & ~bad].sum()
        scored.append(((p - q) / (p + q + 1), p / (p + q) if p else 0.0, n))
    if not scored:
        return None
    _, precision, n = max(scored, key=lambda s: (s[0], -s[2]))
    return tuple(rule[:n]) if precision >= min_precision else None


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9,
) -> list[Rule]:
    """Learn rules that mark low-quality documents (``quality`` 0) that pass the base checks.

    A rule is kept if at least ``min_precision`` of the held-back rows it covers are low
    quality. Rows with null labels are ignored; without low-quality rows the list is empty.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(statistics.where(~F.col("base_failed")).join(known, "doc_id").select(
        "quality", (F.crc32(F.col("doc_id").cast("string")) % 3 == 0).alias("held_back"), *_STATISTICS,
        *(F.expr(v).alias(k) for k, v in FEATURES.items()),
    ), "labelled-statistics")
    rules = []
    while len(rules) < max_rules and (rule := _next_rule(rows.where(rule_column(rules).isNull()), max_conditions, min_precision)):
        rules.append(rule)
    return rules


def rule_column(rules: list[Rule]) -> Column:
    """The number of the first rule that matches a document, counted from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        test = F.lit(True)
        for condition in rules[i - 1]:
            test &= condition.column()
        out = F.when(test, i).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``kept`` is false if the base checks or a rule reject it.

    Every row of ``docs`` gives one row, repeated ids included; extra columns are ignored.
    """
    found = stored(text_statistics(docs), "text-statistics")
    rules = learn_rules(found, labels)
    return found.withColumn("rule", rule_column(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base checks and all learned rules, each judged by its own text."""
    rules = learn_rules(stored(text_statistics(docs), "text-statistics"), labels)
    return _counted(docs, F.struct("*")).where(~F.col("base_failed") & rule_column(rules).isNull()).select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with rules learned from the labelled ones."""
    judged = judge_quality(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )

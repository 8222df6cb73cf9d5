"""Language identification with Bloom filters that hold one bit per language.

Every slot of the filter is a mask of as many 64-bit words as the languages need. An n-gram that is frequent in a language sets
that language's bit in its slots; combining the slots of an n-gram with AND returns all
languages that contain it at once. A text's score in a language is the share of its
n-grams whose mask has the language's bit, less the share expected from false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.source_mixing import uniform
from pulseboard.llm.tables import corpus_table, stored
from pulseboard.llm.text_arrays import Texts, byte_grams, mix, slices

GRAM_BYTES = 4
SLOT_BITS = 20
# An n-gram belongs to a language if it makes up this share of its text, and at least the
# given part of its share in the language where it is most frequent.
LEAST_SHARE = 2e-5
LEAST_OF_HIGHEST = 0.2
WORD_BITS = 64
UNDETERMINED = "und"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass
class LanguageFilter:
    """The languages by bit, the slots of each mask word, and the odds that a foreign n-gram passes for each."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams * np.uint64(0x9E3779B97F4A7C15))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (h & mask).astype(np.int64), (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def learn_languages(docs: DataFrame, docs_per_language: int = 10_000) -> LanguageFilter:
    """Learn every known ``lang`` from about ``docs_per_language`` of its texts, drawn by id, or all if it has fewer.

    At most ``1 / LEAST_SHARE`` n-grams per language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for texts in slices(batch.column("text")):
                grams, doc = byte_grams(texts.lowered(), GRAM_BYTES)
                lang = codes[texts.first + doc].astype(np.uint64)
                found, n = np.unique(lang << np.uint64(32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[(found >> np.uint64(32)).astype(np.int64)], pa.string()),
                     pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    known = docs.where("lang is not null and text is not null")
    # One row per language, which the filter holds on the driver anyway.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("texts")))
    drawn = uniform(3, "doc_id") * F.col("texts") < docs_per_language
    sample = known.select("doc_id", "lang", "text").join(sizes, "lang").where(drawn).select("lang", "text").repartition(16)
    counts = stored(sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang")
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    highest = shares.groupBy("gram").agg(F.max("share").alias("highest"))
    kept = shares.where(F.col("share") >= LEAST_SHARE).join(highest, "gram").where(F.col("share") >= LEAST_OF_HIGHEST * F.col("highest"))
    found = kept.select("lang", "gram").toPandas()
    languages = [r.lang for r in totals.collect()]
    slots, odds = np.zeros((len(languages) // WORD_BITS + 1, 1 << SLOT_BITS), np.uint64), []
    grams = dict(list(found.groupby("lang")["gram"]))
    for number, lang in enumerate(languages):
        word, bit = divmod(number, WORD_BITS)
        for at in _slots(grams[lang].to_numpy().astype(np.uint64)) if lang in grams else ():
            slots[word, at] |= np.uint64(1 << bit)
        odds.append(((slots[word] >> np.uint64(bit)) & np.uint64(1)).mean() ** 2)
    return LanguageFilter(languages, slots, np.array(odds))


def _shares(texts: Texts, model: LanguageFilter) -> np.ndarray:
    """Per document and language, the share of n-grams found, corrected for false positives."""
    grams, doc = byte_grams(texts.lowered(), GRAM_BYTES)
    a, b = _slots(grams)
    total = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    hits = []
    for number in range(len(model.languages)):
        word, bit = divmod(number, WORD_BITS)
        if not bit:
            masks = model.slots[word][a] & model.slots[word][b]
        hits.append(np.bincount(doc[(masks >> np.uint64(bit)) & np.uint64(1) == 1], minlength=len(texts)))
    shares = np.stack(hits, 1) / total[:, None]
    return np.clip((shares - model.false_positives) / (1 - model.false_positives), 0, 1)


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the best language's part of all languages' scores.

    Only the text counts. Null texts and texts without a letter are ``und``, as is every
    text if nothing was learned. A text with none of the learned n-grams gets the language
    with most training text, at score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        is_letter = np.zeros(256, bool)
        is_letter[[*range(65, 91), *range(97, 123)]] = True
        for batch in batches:
            for texts in slices(batch.column("text")):
                lettered = texts.sums(is_letter[texts.data]) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, batch.column("text")[texts.first + int(i)].as_py() or ""))
                if model.languages:
                    shares = _shares(texts, model)
                    best, total = shares.argmax(1), shares.sum(1)
                    score = np.where(lettered & (total > 0), shares.max(1) / np.maximum(total, 1e-12), 0.0)
                else:
                    best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                best = np.where(lettered, best, len(model.languages))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

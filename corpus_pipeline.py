"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last returns the packed pieces. ``run`` writes every stage's result to the
shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.line_dedup import remove_repeated_lines
from pulseboard.llm.ngram_join import without_near_copies
from pulseboard.llm.packing import pack_documents
from pulseboard.llm.quality_rules import good_documents
from pulseboard.llm.source_mixing import mix_sources
from pulseboard.llm.tables import corpus_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base checks and the rules learned from the labelled ones."""
    return good_documents(docs, corpus_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document holds."""
    return remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 %."""
    return without_near_copies(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that no source dominates, in random order."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

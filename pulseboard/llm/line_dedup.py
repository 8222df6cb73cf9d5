"""Line dedup: remove chunks of lines that the corpus already holds.

Lines are grouped into chunks whose borders depend only on nearby lines: a border precedes
a line if a rolling hash over the hashes of that line and the one before falls in one of
``BORDER_ODDS`` classes. A line inserted or lost in a copy moves only the borders beside
it, so the chunks around it still match. Chunks of two or more lines that repeat are removed.

What a repeated passage holds before its first border and after its last is no whole chunk.
So wherever no repeated chunk was found, every two neighbouring lines and every line of over
``LONG_LINE`` words are compared in the same way.

Of each repeated span the copy with the smallest document id and position counts as the
first; the lines of all others go. Every line removed stays somewhere earlier in the corpus.
Copies are found from hashes of lines and confirmed by comparing their bytes; blank lines
don't count. Everything is built from Spark SQL functions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table, stored

BORDER_ODDS = 4
LONG_LINE = 50
DOCUMENT = ["id", "version"]


def lines_of(text: Column) -> Column:
    """A text's lines, each with the blank lines that follow it; joined by line feeds they give the text again."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _bare(line: Column) -> Column:
    return F.substring_index(line, "\n", 1)


def line_hashes(docs: DataFrame) -> DataFrame:
    """``id``, ``version``, the ``hashes`` of all lines (null for a blank first one) and where ``long`` lines are."""
    rows = docs.where("id is not null and text is not null").select(*DOCUMENT, lines_of(F.col("text")).alias("lines"))
    # Anchored, so that a shorter line is read once.
    long = lambda a: (F.length(a) > 2 * LONG_LINE) & a.rlike(rf"\A\s*+(?:\S++\s++){{{LONG_LINE}}}\S")
    hashes = F.transform("lines", lambda a, i: F.when((i > 0) | a.rlike(r"\S"), F.xxhash64(_bare(a))))
    places = F.filter(F.transform("lines", lambda a, i: F.when(long(a), i)), lambda i: i.isNotNull())
    return rows.select(*DOCUMENT, hashes.alias("hashes"), places.alias("long"))


def _span(start: Column, end: Column) -> Column:
    """The lines from ``start`` to before ``end``, with a hash over their hashes."""
    return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(F.slice("hashes", start + 1, end - start)).alias("hash"))


def chunk_borders(hashes: Column) -> Column:
    """Where chunks start: at the first line, and wherever the rolling hash over two line hashes says so."""
    rolled = lambda i: F.pmod(F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i)), F.lit(BORDER_ODDS))
    places = F.sequence(F.lit(0), F.size(hashes) - 1)
    return F.filter(places, lambda i: (i == 0) | F.get(hashes, i - 1).isNull() | (rolled(i) == 0))


def chunks(lines: DataFrame) -> DataFrame:
    """All chunks of two or more lines as ``start``, ``end`` and ``hash``."""
    rows = lines.select(*DOCUMENT, "hashes", chunk_borders(F.col("hashes")).alias("starts"))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("hashes")))
    found = F.filter(F.zip_with("starts", ends, lambda a, b: F.when(b > a + 1, _span(a, b))), lambda c: c.isNotNull())
    return rows.select(*DOCUMENT, F.inline(found))


def neighbours(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every two neighbouring lines and every long line outside the later copies of ``repeated`` chunks."""
    inner = F.flatten(F.collect_list(F.sequence("start", F.col("end") - 2)))
    alone = F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))
    done = repeated.where("later").groupBy(*DOCUMENT).agg(inner.alias("inner"), alone.alias("alone"))
    none = F.array().cast("array<int>")
    n = F.size("hashes")
    pairs = F.array_except(F.when(n > 1, F.sequence(F.lit(0), n - 2)).otherwise(none), F.coalesce("inner", none))
    pairs = F.transform(F.filter(pairs, lambda i: F.get("hashes", i).isNotNull()), lambda i: _span(i, i + 2))
    long = F.transform(F.array_except("long", F.coalesce("alone", none)), lambda i: _span(i, i + 1))
    return lines.join(done, DOCUMENT, "left").select(*DOCUMENT, F.inline(F.concat(pairs, long)))


def repeated_spans(spans: DataFrame, name: str) -> DataFrame:
    """The spans whose hash occurs at several places; all but the first are ``later``."""
    spans = stored(spans, name)
    place = F.struct(*DOCUMENT, "start")
    again = spans.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return spans.join(again.drop("last"), "hash").select(*spans.columns, (place != F.col("first")).alias("later"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with lines to remove, the array ``removed`` of their numbers.

    ``docs`` has ``id``, ``version`` and ``text``. Copies are searched among hashes alone;
    only the text of spans that repeat is then moved and compared.
    """
    lines = stored(line_hashes(docs), "line-hashes")
    whole = stored(repeated_spans(chunks(lines), "line-chunks"), "repeated-chunks")
    spans = whole.union(repeated_spans(neighbours(lines, whole), "line-neighbours"))
    wanted = spans.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "end", "hash", "later")).alias("spans"))
    texts = docs.join(wanted, DOCUMENT).select(*DOCUMENT, "spans", F.transform(lines_of(F.col("text")), _bare).alias("lines"))
    block = lambda s: F.array_join(F.slice("lines", s["start"] + 1, s["end"] - s["start"]), "\n")
    texts = texts.select(*DOCUMENT, F.inline(F.transform("spans", lambda s: F.struct(s.alias("span"), block(s).alias("block")))))
    texts = stored(texts.select(*DOCUMENT, "span.*", "block"), "repeated-line-texts")
    first = texts.where("not later").groupBy("hash").agg(F.first("block").alias("first"))
    copies = texts.where("later").join(first, "hash").where("block = first")
    numbers = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1))))
    return copies.groupBy(*DOCUMENT).agg(numbers.alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks of lines cut from ``text``; ``n_chars``, if present, follows.

    Every row stays, with all its columns; a text may become empty. Null and empty texts
    and rows without ``doc_id`` pass unchanged. Rows that share an id and a text count as
    one document.
    """
    document = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")]
    removed = repeated_lines(docs.select(*document, "text"))
    rows = docs.select(*document, F.struct("*").alias("doc")).join(removed, DOCUMENT, "left")
    rows = rows.select("doc", "removed", F.when(F.col("removed").isNotNull(), lines_of(F.col("doc.text"))).alias("lines"))
    kept = F.when(F.col("removed").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"))
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    rows = rows.select("doc", F.coalesce(left, "doc.text").alias("new"))
    changed = {"text": F.col("new"), "n_chars": F.length("new")}
    return rows.select(*(changed.get(c, F.col("doc").getField(c)).cast(t).alias(c) for c, t in docs.dtypes))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with repeated chunks of lines removed."""
    return remove_repeated_lines(corpus_table(spark, tables_dir, "documents"))

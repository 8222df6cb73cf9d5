"""Passage dedup: remove word sequences that occur more than once in the corpus.

1. Confirm. Documents are dealt into shards. Each shard sends the hashes of its word
   windows to the tasks that own their part of the hash range, and learns which of them
   occur again, in the shard or elsewhere.
2. Compile. Each shard joins its recurring windows into passages, each passage once, and
   builds an Aho-Corasick automaton over the passages' tiles. A tile is half a window, so
   every whole window of a passage holds at least one.
3. Locate. All documents of the shard stream through the automaton. A tile found in a
   document is extended word by word along its passage; matches of at least a window are
   removed.

No shard needs another's text, and both the passages of a shard and a part of the hash
range have bounded size, however often one passage is repeated.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.links import packed_by_part, unpacked
from pulseboard.llm.tables import corpus_table
from pulseboard.llm.text_arrays import in_one_doc, slices, windows, words_of

PASSAGE_WORDS = 35
SHARD_BYTES = 4_000_000
HASHES_PER_PART = 3_000_000


def _shard_words(text: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every word of a shard."""
    found = [(t.first, words_of(t)) for t in slices(text)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([first + w.doc for first, w in found]), np.concatenate([w.hash for _, w in found])


def _match_end(words: np.ndarray, at: int, other: int, step: int, limit: int) -> int:
    """How many words agree from ``at`` and ``other`` on in direction ``step``, up to ``limit``."""
    done, width = 0, 32
    while done < limit:
        width = min(width * 2, limit - done)
        i, j = at + step * done, other + step * done
        if step > 0:
            same = words[i : i + width] == words[j : j + width]
        else:
            same = words[i - width + 1 : i + 1][::-1] == words[j - width + 1 : j + 1][::-1]
        if not same.all():
            return done + int(same.argmin())
        done += width
    return done


def locate(words: np.ndarray, passages: list[tuple[int, int]], length: int) -> np.ndarray:
    """Which words lie in a match of at least ``length`` words with one of the passages.

    ``words`` are word numbers of a shard, with a 0 before, between and after documents.
    Passages are ranges of it.
    """
    import ahocorasick

    tile = (length + 1) // 2
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    # Long passages come first: what they cover spares the comparison with shorter ones.
    for start, end in sorted(passages, key=lambda p: p[0] - p[1]):
        for at in range(start, end - tile + 1, tile):
            key = tuple(words[at : at + tile].tolist())
            automaton.get(key, None) is None and automaton.add_word(key, [])
            automaton.get(key).append((start, end, at))
    edge = np.zeros(len(words) + 1, np.int64)
    if not passages:
        return np.zeros(len(words), bool)
    automaton.make_automaton()
    matched: dict[tuple[int, int], int] = {}
    done, done_end = 0, 0
    for last, tiles in automaton.iter(tuple(words.tolist())):
        found = last - tile + 1
        for start, end, at in tiles:
            shift = found - at
            if (done <= start + shift and end + shift <= done_end) or matched.get((start, shift), -1) > last:
                continue
            # Separators stop the match at the document's ends: no passage holds one.
            right = tile + _match_end(words, at + tile, last + 1, 1, min(end - at - tile, len(words) - last - 1))
            left = _match_end(words, at - 1, found - 1, -1, min(at - start, found))
            matched[start, shift] = found + right
            if left + right >= length:
                edge[found - left] += 1
                edge[found + right] -= 1
                done = min(done, found - left) if found - left <= done_end else found - left
                done_end = max(done_end, found + right)
    return np.cumsum(edge[:-1]) > 0


def remove_recurring_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the words of recurring passages.

    A word goes if it lies in ``length`` consecutive words of its document that also occur
    elsewhere, in another document or at another place of the same one. All copies go.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by blanks. A null
    text has no words; each row of ``docs`` gives one row, and equal rows are copies.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / SHARD_BYTES))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), round(size / 6 / HASHES_PER_PART))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(shards)))

    def offer(table: pa.Table) -> pa.Table:
        doc, word = _shard_words(table["text"])
        keys, counts = np.unique(windows(word, length)[in_one_doc(doc, length)], return_counts=True)
        sent = pa.Table.from_batches(packed_by_part(parts, keys, (counts > 1).astype(np.uint8)))
        return sent.append_column("shard", pa.array([table["shard"][0].as_py()] * len(sent), pa.int64()))

    def confirm(table: pa.Table) -> pa.Table:
        keys, twice = unpacked(table["keys"], np.uint64), unpacked(table["value0"], np.uint8)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        again = twice.astype(bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        ends = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
        bits = [np.packbits(x).tobytes() for x in np.split(again, ends[:-1])]
        return pa.table({"shard": table["shard"], "part": table["part"], "again": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        doc, word = _shard_words(table["text"])
        inside = np.flatnonzero(in_one_doc(doc, length))
        keys, first = np.unique(windows(word, length)[inside], return_index=True)
        replies = replies.sort_by("part")
        sizes = np.bincount(((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
        flags = [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[part])
            for part, bits in zip(replies["part"].to_pylist(), replies["again"].to_pylist(), strict=True)
        ]
        again = np.concatenate(flags).astype(bool) if flags else np.zeros(0, bool)
        start = np.sort(inside[first[again]])
        # Windows that begin at neighbouring words form one passage.
        breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(doc[start]) != 0)) + 1
        runs = [r for r in np.split(start, breaks) if len(r)]
        place = np.arange(len(word)) + doc + 1
        line = np.zeros(len(word) + len(table) + 1, np.int64)
        line[place] = np.unique(word, return_inverse=True)[1] + 1
        passages = [(int(place[r[0]]), int(place[r[-1]]) + length) for r in runs]
        gone = locate(line, passages, length)[place]
        n_words = np.bincount(doc, minlength=len(table))
        n_removed = np.bincount(doc[gone], minlength=len(table))
        kept, at = [], 0
        for text, n, removed in zip(table["text"], n_words.tolist(), n_removed.tolist(), strict=True):
            found = (text.as_py() or "").encode().split()
            kept.append(b" ".join(compress(found, ~gone[at : at + n]) if removed else found))
            at += n
        return pa.table({
            "doc_id": table["doc_id"], "n_words": n_words, "n_removed": n_removed,
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    offers = rows.groupBy("shard").applyInArrow(offer, "part long, keys binary, value0 binary, shard long")
    # Both passes over the text belong to one query, so that Spark deals the documents out only once.
    replies = offers.groupBy("part").applyInArrow(confirm, "shard long, part long, again binary")
    return rows.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all documents and the checksum of what passage dedup keeps of them."""
    found = remove_recurring_passages(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))

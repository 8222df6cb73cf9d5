"""Pack documents into training sequences of equal length by Karmarkar-Karp differencing.

A document's tokens fill whole sequences as long as they can; only its remainder, in
at most two pieces, shares sequences with others. Remainders are dealt into windows by multiway differencing: every
remainder starts as a partial partition with one filled window, and the two partitions
with the largest imbalance merge again and again, fullest windows onto emptiest. That gives
windows of nearly equal length. If one exceeds the capacity, the group is dealt again
into more windows.

Each task packs the documents it reads, some hundred windows at a time, so no tokens are
shuffled and memory stays bounded.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# The vocabulary's one special token; a text that holds it gets this id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Remainders are dealt when they fill this many windows or are this many.
GROUP_WINDOWS = 256
GROUP_PIECES = 16_384
# How the vocabulary's tokenizer splits a text before it merges bytes.
TOKEN_PATTERN = r"""'(?:[sdmt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
_PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def text_encoder(ranks_file: str) -> Callable[[str], bytes]:
    """Encode texts with a byte-level BPE vocabulary, given as a file of ranked tokens.

    The ids come as little-endian unsigned 32-bit integers. A special token written out in a
    text gets its single id.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return lambda text: np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()


def balanced_windows(lengths: list[int], n_windows: int) -> np.ndarray:
    """The window of each length after multiway differencing into ``n_windows``."""
    heap, merged = [], []
    for i, length in enumerate(lengths):
        sums = np.zeros(n_windows, np.int64)
        sums[0] = length
        heap.append((-length, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        sums = x + y[::-1]
        order = np.argsort(-sums, kind="stable")
        merged.append((a, b, order))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(lengths) + len(merged) - 1, sums))
    # Walk the merges back: window w of a merge is window order[w] of its first part
    # and the mirrored one of its second.
    windows = {heap[0][1]: np.arange(n_windows)} if heap else {}
    for k in range(len(merged) - 1, -1, -1):
        a, b, order = merged[k]
        above = windows.pop(len(lengths) + k)
        within = np.empty(n_windows, np.int64)
        within[order] = above
        windows[a], windows[b] = within, within[::-1]
    return np.array([windows[i][0] for i in range(len(lengths))], np.int64)


def fitted_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """Windows for lengths of at most ``capacity``; their number rises until all fit."""
    n = max(1, math.ceil(sum(lengths) / capacity))
    while True:
        window = balanced_windows(lengths, n)
        over = np.bincount(window, lengths, n).max(initial=0) - capacity
        if over <= 0:
            return window
        n += max(1, int(over * n / capacity / 16))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, each placed in a sequence of at most ``capacity`` tokens.

    A document's tokens are those of its text, then ``END_OF_DOCUMENT``; a null text counts
    as empty. Per piece: ``start`` is its place in the document, ``ids`` its tokens as
    little-endian unsigned 32-bit integers, ``offset`` its place in the sequence. The pieces of
    a sequence follow each other without a gap; readers pad its end. Every row of ``docs`` is
    packed, repeated ids included. The file must be readable on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        out, waiting, waiting_tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(_PIECE_SCHEMA)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(columns, _PIECE_SCHEMA, strict=True)], schema=_PIECE_SCHEMA
            )
            out.clear()
            return batch

        def place() -> None:
            """Deal the waiting remainders into windows and write them in window order."""
            nonlocal sequence, waiting_tokens
            window = fitted_windows([len(r[2]) // 4 for r in waiting], capacity)
            last, offset = -1, 0
            for i in np.argsort(window, kind="stable"):
                doc_id, start, ids, total = waiting[i]
                if window[i] != last:
                    last, offset, sequence = window[i], 0, sequence + 1
                out.append((doc_id, start, ids, total, sequence, offset))
                offset += len(ids) // 4
            waiting.clear()
            waiting_tokens = 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_id, ids = doc_id.as_py(), encode(text.as_py() or "") + end
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    sequence += 1
                    out.append((doc_id, start, ids[4 * start : 4 * (start + capacity)], total, sequence, 0))
                # Halves of a sequence balance far better than almost full ones.
                for start in range(full, total, capacity // 2):
                    waiting.append((doc_id, start, ids[4 * start : 4 * min(start + capacity // 2, total)], total))
                waiting_tokens += total - full
                if waiting_tokens >= GROUP_WINDOWS * capacity or len(waiting) >= GROUP_PIECES:
                    place()
                if len(out) >= 2000:
                    yield flush()
        if waiting:
            place()
        yield flush()

    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where each piece of every document went, with its length and the checksum of its tokens."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(corpus_table(spark, tables_dir, "documents"), file)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )

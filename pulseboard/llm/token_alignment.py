"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text.

1. Align. Both tokenizers encode a text; their tokens' end offsets are two sorted lists. The
   shorter list drives a galloping search through the longer: strides double until one would
   pass the number, then halve. Ends found in both cut the tokens into groups, and
   the distance of their ranks is the number of tokens in each. Tokens of one group are linked.
2. Count. Documents are put in shards of bounded size. Each shard lists its distinct id
   pairs once, with the number of its documents that link them, and Spark adds these up.
3. Score. Each shard gets the counts of its pairs back and scores its documents.

Texts are encoded once and never leave their task; later steps move pair numbers only.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.packing import TOKEN_PATTERN
from pulseboard.llm.tables import corpus_table, stored

# Text bytes aligned at once; a longer document is aligned alone.
SLICE_BYTES = 1 << 20
# Distinct pairs of documents, added up, that fill a shard.
SHARD_USES = 2_000_000
# Groups with more links than this are counted by distinct ids.
GROUP_LINKS = 4096

_ROW = "shard long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, uses binary, times binary"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Tokenizer:
    """Encodes texts; ``token_bytes`` is what each id stands for, a leading space included."""

    encode: Callable[[str], list[int]]
    token_bytes: list[bytes]


def byte_level_tokenizer(file: str) -> Tokenizer:
    """A byte-level BPE vocabulary in JSON. It reads a space before the text; no text is a control token."""
    import tiktoken

    with open(file, encoding="utf-8") as lines:
        vocabulary = json.load(lines)["model"]["vocab"]
    # Visible Latin-1 characters stand for their own byte, the next code points from 256 on for the others.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(c in byte_of for c in token):
            token_bytes[number] = bytes(byte_of[c] for c in token)
    # Ids rank the merges, but for control tokens, which come last.
    ranks = {token: number for number, token in enumerate(token_bytes) if token and number < len(token_bytes) - 1}
    encoding = tiktoken.Encoding("ranks", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), token_bytes)


def piece_tokenizer(file: str) -> Tokenizer:
    """A SentencePiece vocabulary, which adds the leading space itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    token_bytes = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(pieces)
    ]
    return Tokenizer(model.encode, token_bytes)


def gallop(shorter: np.ndarray, longer: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks, in both of two increasing lists, of the numbers they share.

    All numbers of the shorter list search at once, each from its ``start`` in the longer one.
    """
    if not len(shorter):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(longer) - 1
    low, high = start.copy(), start.copy()
    for near, far, sign, end in ((low, high, -1, 0), (high, low, 1, last)):
        moving, stride = np.arange(len(shorter)), 1
        while len(moving):
            at = near[moving]
            moving = moving[(sign * (shorter[moving] - longer[at]) > 0) & (at != end)]
            far[moving] = near[moving]
            near[moving] = np.clip(near[moving] + sign * stride, 0, last)
            stride *= 2
    moving = np.flatnonzero(low < high)
    while len(moving):
        middle = (low[moving] + high[moving]) // 2
        less = longer[middle] < shorter[moving]
        low[moving[less]] = middle[less] + 1
        high[moving[~less]] = middle[~less]
        moving = moving[low[moving] < high[moving]]
    shared = np.flatnonzero(longer[low] == shorter)
    return shared, low[shared]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the offsets at which tokens of both lists end. Documents have ``n_a`` and ``n_b`` of them."""
    if len(ends_a) > len(ends_b):
        return common_ends(ends_b, ends_a, n_b, n_a)[::-1]
    # A token a third into its document starts its search there.
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    rank = np.arange(len(ends_a)) - np.repeat(before_a, n_a)
    share = np.repeat(n_b / np.maximum(n_a, 1), n_a)
    return gallop(ends_a, ends_b, np.repeat(before_b, n_a) + (rank * share).astype(np.int64))


@dataclass
class Aligned:
    """Groups and links of some documents. Links are counted per document and id pair."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    doc: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns documents encoded by two tokenizers; a pair of ids is numbered a * width + b."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        self.a, self.b, self.width = a, b, len(b.token_bytes)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x.token_bytes]) for x in (a, b))
        # How an id is written first in its group and later in it.
        self.names = [f"{mark}{i}" for mark, x in ((";", a), (",", a), ("|", b), (",", b)) for i in range(len(x.token_bytes))]

    def _ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """Tokens of both, or none if either changes the text."""
        if not text:
            return [], []
        a, b, want = self.a.encode(text), self.b.encode(text), b" " + text.encode()
        same = b"".join(map(self.a.token_bytes.__getitem__, a)) == want == b"".join(map(self.b.token_bytes.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> Aligned:
        found = [self._ids(t) for t in texts]
        n_a, n_b = (np.array([len(ids[k]) for ids in found], np.int64) for k in (0, 1))
        ids_a, ids_b = (np.array([i for ids in found for i in ids[k]], np.int64) for k in (0, 1))
        at_a, at_b = common_ends(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]), n_a, n_b)
        doc_of_token = np.repeat(np.arange(len(texts)), n_a)
        doc = doc_of_token[at_a]
        first_a, first_b = (np.append(0, at[:-1] + 1) if len(at) else at for at in (at_a, at_b))
        size_a, size_b = at_a + 1 - first_a, at_b + 1 - first_b
        pairs = self._links(doc, ids_a, ids_b, first_a, first_b, size_a, size_b)
        digests = self._digests(ids_a, ids_b, first_a, first_b, size_a, size_b, n_a + n_b)
        return Aligned(n_a, n_b, np.bincount(doc, minlength=len(texts)), digests, *pairs)

    def _links(self, doc, ids_a, ids_b, first_a, first_b, size_a, size_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct document and id pair of all links, with how often each occurs."""
        small = np.flatnonzero(size_a * size_b <= GROUP_LINKS)
        n = (size_a * size_b)[small]
        group = np.repeat(small, n)
        within = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        a = ids_a[first_a[group] + within // size_b[group]]
        b = ids_b[first_b[group] + within % size_b[group]]
        space = len(self.sizes_a) * self.width
        keys, times = np.unique(doc[group] * space + a * self.width + b, return_counts=True)
        large = np.flatnonzero(size_a * size_b > GROUP_LINKS)
        if len(large):
            all_keys, all_times = [keys], [times]
            for g in large:
                a, n_a = np.unique(ids_a[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
                b, n_b = np.unique(ids_b[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
                all_keys.append((doc[g] * space + a[:, None] * self.width + b).ravel())
                all_times.append(np.outer(n_a, n_b).ravel())
            keys, inverse = np.unique(np.concatenate(all_keys), return_inverse=True)
            times = np.zeros(len(keys), np.int64)
            np.add.at(times, inverse, np.concatenate(all_times))
        return keys // space, keys % space, times

    def _digests(self, ids_a, ids_b, first_a, first_b, size_a, size_b, tokens) -> list[str]:
        """Hash of each document's groups: ``a1,a2|b1;a3|b2``; empty without tokens."""
        names = np.zeros(len(ids_a) + len(ids_b), np.int64)
        later_a, later_b = np.ones(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)
        later_a[first_a], later_b[first_b] = 0, 0
        # A group's tokens of the first vocabulary come before those of the second.
        names[np.arange(len(ids_a)) + np.repeat(first_b, size_a)] = ids_a + later_a * len(self.sizes_a)
        names[np.arange(len(ids_b)) + np.repeat(first_a + size_a, size_b)] = ids_b + 2 * len(self.sizes_a) + later_b * self.width
        ends = np.cumsum(tokens)
        return [
            hashlib.sha256("".join(map(self.names.__getitem__, names[end - n : end].tolist()))[1:].encode()).hexdigest() if n else ""
            for end, n in zip(ends.tolist(), tokens.tolist(), strict=True)
        ]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts of a batch in slices of bounded size."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
        ids.append(doc_id.as_py())
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= SLICE_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Alignment of the tokens of two vocabularies, per document.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups with ``n_links`` links. The count of a pair
    of ids is the number of documents that link it. ``count_sum`` adds the counts of a document's
    links; ``n_best`` of them have the highest count of their first id, ties included.
    ``groups_sha256`` is a hash of the groups. Texts that are null, empty or not
    kept byte for byte by a tokenizer have no tokens: all zero, and an empty hash. Every row
    is a document of its own, also if it repeats an id or has none. Both files must
    be readable on every executor.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_tokenizer(byte_level_file), piece_tokenizer(piece_file))
        shard, waiting, uses = TaskContext.get().partitionId() << 32, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            """A shard's documents, which name pairs by their place in the last row, the shard's list of pairs."""
            pairs, holders = np.unique(np.concatenate([w.pair for _, w in waiting]), return_counts=True)
            for ids, w in waiting:
                cuts = np.searchsorted(w.doc, np.arange(1, len(ids)))
                places = np.searchsorted(pairs, w.pair).astype(np.int32)
                links = np.bincount(w.doc, w.times, len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(ids)), pa.array(ids, pa.int64()), *map(pa.array, (w.n_a, w.n_b, w.n_groups, links, w.digests)),
                    *(pa.array([x.tobytes() for x in np.split(column, cuts)], pa.binary()) for column in (places, w.times.astype(np.int32))),
                ], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), *(pa.nulls(1, pa.int64()) for _ in range(5)), pa.nulls(1, pa.string()),
                 pa.array([pairs.tobytes()]), pa.array([holders.astype(np.int32).tobytes()])], names=names,
            )

        for batch in batches:
            for ids, texts in _slices(batch):
                waiting.append((ids, aligner.align(texts)))
                uses += len(waiting[-1][1].pair)
                if uses >= SHARD_USES:
                    yield from close()
                    shard, waiting, uses = shard + 1, [], 0
        if waiting:
            yield from close()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, pairs, holders in zip(*(batch.column(c).to_pylist() for c in ("shard", "uses", "times")), strict=True):
                pairs = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), shard)), pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs),
                     pa.array(np.frombuffer(holders, np.int32))], names=["shard", "place", "pair", "holders"],
                )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(answers)), np.int64)
        place = answers["place"].to_numpy()
        count[place], best[place] = answers["count"].to_numpy(), answers["is_best"].to_numpy()
        sums = []
        for uses, times in zip(rows["uses"].to_pylist(), rows["times"].to_pylist(), strict=True):
            uses, times = np.frombuffer(uses, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            sums.append((int(best[uses] @ times), int(count[uses] @ times)))
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        for k, name in enumerate(("n_best", "count_sum")):
            kept = kept.append_column(name, pa.array([s[k] for s in sums], pa.int64()))
        return kept.append_column("groups_sha256", rows["groups_sha256"])

    names = [column.split()[0] for column in _ROW.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(align, _ROW), "aligned-tokens")
    is_list = F.col("groups_sha256").isNull()
    asked = aligned.where(is_list).select("shard", "uses", "times").mapInArrow(unpack, "shard long, place int, pair long, holders int")
    counts = asked.groupBy("pair").agg(F.sum("holders").alias("count"))
    first = F.floor(F.col("pair") / F.lit(_width(piece_file))).alias("first")
    counts = stored(counts.select(first, "pair", "count"), "token-pairs")
    best = counts.groupBy("first").agg(F.max("count").alias("best"))
    counts = counts.join(best, "first").select("pair", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    answers = asked.select("shard", "place", "pair").join(counts, "pair").select("shard", "place", "count", "is_best")
    return aligned.where(~is_list).groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(score, _RESULT)


def _width(piece_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=piece_file))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all stored documents under the two vocabularies of a folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = corpus_table(spark, tables_dir, "documents")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

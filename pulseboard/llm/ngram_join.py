"""N-gram Jaccard join: link documents whose sets of word shingles overlap enough.

1. Candidates. Linked sets share one of their rarest shingles: at ``percent`` 80 two sets
   differ in so little that the rarest fifth of each can't be disjoint. How many documents hold
   each shingle is counted exactly, so passages that many documents share, and words that often
   follow each other, bring nobody together while a document has shingles of its own.
2. Tiles. Documents connected by such shingles, first collapsed to one per equal set, are
   compared in tiles, ordered by set size. Hashed bitmaps of the sets bound each overlap from
   above by counting bits; only pairs that pass have their sorted sets intersected. A pair
   already connected is skipped: the result needs groups, not pairs.

A group too large for one tile is dealt over many. Each tile also holds the group's
smallest document, and only documents left unconnected to it are compared with the
others of their size band and the bands next to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.links import components, packed_by_part, runs, unpacked
from pulseboard.llm.tables import corpus_table, stored
from pulseboard.llm.text_arrays import Texts, in_one_doc, mix, slices, windows, words_of

TILE_DOCS = 1500
BITMAP_BITS = 1024
SHARD_SHINGLES = 600_000
SHINGLES_PER_PART = 3_000_000
_KEY = "_row_key"


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """Per document its distinct ``words``-word shingles as sorted hashes, A to Z in lower case.

    A document with fewer words has one shingle, the whole sequence; without words it has none.
    """
    found = words_of(texts.lowered())
    shingles = windows(found.hash, words)
    ends = np.cumsum(found.counts(len(texts)))
    for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
        if end - start >= words:
            s = np.sort(shingles[start : end - words + 1])
            yield s[np.append(True, s[1:] != s[:-1])]
        else:
            yield windows(found.hash[start:end], end - start) if end > start else np.zeros(0, np.uint64)


def size_band(percent: int) -> F.Column:
    """Number of a set's size band, of equal width in the logarithm: linked sets lie in one or in neighbouring ones."""
    return F.floor(F.log(F.col("n_shingles") + F.lit(0.5)) / F.lit(math.log(100 / percent) + 1e-9)).cast("int")


def rarest(shingles: np.ndarray, holders: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, of which any linked set has one among its own rarest.

    ``holders`` says how many documents hold each. A shingle of one document connects nobody and is left out.
    """
    n = len(shingles) - -(-len(shingles) * percent // 100) + 1
    first = np.lexsort((shingles, holders))[:n]
    return shingles[first[holders[first] > 1]]


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size and set hash of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                sizes, hashes = [], []
                for s in shingle_sets(texts, words):
                    sizes.append(len(s))
                    hashes.append(int(mix(s).sum()) >> 1 if len(s) else 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first, len(texts)), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64())],
                    names=["id", "n_shingles", "set_hash"],
                )

    return docs.mapInArrow(sign, "id long, n_shingles long, set_hash long")


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least id of each distinct key, and links from every other id of the key to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    hub = ids[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([ids, hub], 1)[ids != hub], axis=0)
    return keys[first], ids[first], links


def candidate_links(docs: DataFrame, words: int, percent: int, shingles: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents that share one of their rarest shingles, as stars.

    Documents are dealt into shards. Each sends its shingles to the tasks that own their part of the
    hash range and learns how many documents hold them. ``shingles`` is the size of all sets together.
    """
    shards = shingles // SHARD_SHINGLES + 1
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // SHINGLES_PER_PART)
    rows = docs.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))

    def shard_sets(table: pa.Table) -> list[np.ndarray]:
        return [s for texts in slices(table["text"]) for s in shingle_sets(texts, words)]

    def offer(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate(shard_sets(table)), return_counts=True)
        sent = pa.Table.from_batches(packed_by_part(parts, keys, np.minimum(counts, 255).astype(np.uint8)))
        return sent.append_column("shard", pa.array([table["shard"][0].as_py()] * len(sent), pa.int64()))

    def count(table: pa.Table) -> pa.Table:
        keys, place = np.unique(unpacked(table["keys"], np.uint64), return_inverse=True)
        holders = np.bincount(place, unpacked(table["value0"], np.uint8), len(keys))
        answers = np.minimum(holders, 255).astype(np.uint8)[place]
        ends = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
        return pa.table({
            "shard": table["shard"], "part": table["part"],
            "holders": pa.array([x.tobytes() for x in np.split(answers, ends[:-1])], pa.binary()),
        })

    def choose(table: pa.Table, replies: pa.Table) -> pa.Table:
        sets = shard_sets(table)
        # A shard's shingles in order lie in the same order over the parts.
        keys, holders = np.unique(np.concatenate(sets)), unpacked(replies.sort_by("part")["holders"], np.uint8)
        chosen = [rarest(s, holders[np.searchsorted(keys, s)], percent) if len(s) else s for s in sets]
        ids = np.repeat(table["id"].to_numpy(), [len(s) for s in chosen])
        keys, ids, links = _stars(np.concatenate(chosen), ids)
        found = pa.Table.from_batches(packed_by_part(parts, keys, ids))
        # Links found here pass through any task.
        own = pa.table({"part": [int(table["shard"][0].as_py()) % parts], "keys": [links.astype(np.int64).tobytes()], "value0": pa.nulls(1, pa.binary())})
        return pa.concat_tables([found, own.cast(found.schema)])

    def link(table: pa.Table) -> pa.Table:
        keyed = table.filter(table["value0"].is_valid())
        _, _, links = _stars(unpacked(keyed["keys"], np.uint64), unpacked(keyed["value0"], np.int64))
        links = np.concatenate([links, unpacked(table.filter(table["value0"].is_null())["keys"], np.int64).reshape(-1, 2)])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    offers = rows.groupBy("shard").applyInArrow(offer, "part long, keys binary, value0 binary, shard long")
    # Both passes over the text belong to one query, so that Spark deals the documents out only once.
    replies = offers.groupBy("part").applyInArrow(count, "shard long, part long, holders binary")
    dealt = rows.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(choose, "part long, keys binary, value0 binary")
    return dealt.groupBy("part").applyInArrow(link, "a long, b long")


def _compare(ids: np.ndarray, sets: list[np.ndarray], new: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect a tile's documents; pairs without a ``new`` document are known already."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, new, sets = ids[order], sizes[order], new[order], [sets[i] for i in order]
    bits = np.zeros((len(ids), BITMAP_BITS // 8), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        flags = np.zeros(BITMAP_BITS, np.uint8)
        flags[(s & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = 1
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        near = np.arange(i + 1, end)
        near = near[(group[near] != group[i]) & (new[near] | new[i])]
        # Each bit that differs stands for at least one shingle that only one set has.
        differ = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
        both = (sizes[near] + sizes[i] - differ) // 2
        for j in near[(100 + percent) * both >= percent * (sizes[near] + sizes[i])]:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if (100 + percent) * shared >= percent * (sizes[i] + sizes[j]):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Compare the documents of each tile: ``cluster``, ``tile``, ``id``, ``new`` and packed ``shingles``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for tile in runs(batches, "cluster", "tile"):
            sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
            links += _compare(tile["id"].to_numpy(), sets, tile["new"].to_numpy(), percent)
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])
                links = []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    rows = tiles.select("cluster", "tile", "id", "new", "shingles").repartition("cluster", "tile")
    return rows.sortWithinPartitions("cluster", "tile").mapInArrow(compare, "a long, b long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with the packed shingle set of each text in its place."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for texts in slices(batch.column("text")) for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(packed, pa.binary())], names=[*carried, "shingles"],
            )

    carried = ("cluster", "size", "n_shingles", "id")
    return docs.select(*carried, "text").mapInArrow(pack, ", ".join(f"{c} long" for c in carried) + ", shingles binary")


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when 100 times their shared shingles reach ``percent`` times those
    of both together. One row per row of ``docs``; ``component_id`` is the smallest id of
    the group, its own for a document without links. Texts that are null or hold no word
    link with nothing. Rows that repeat an id join one group if their texts differ too;
    rows without an id have no group.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signatures = stored(_signatures(rows, words), "shingle-signatures")
    known, rows = signatures.where("id is not null and n_shingles > 0"), rows.where("id is not null")
    shingles = known.agg(F.sum("n_shingles")).first()[0] or 0
    clusters = components(candidate_links(rows, words, percent, shingles)).select("id", F.col("component_id").alias("cluster"))
    # One document of each equal set stands for the others.
    members = known.join(clusters, "id")
    equal = members.groupBy("cluster", "n_shingles", "set_hash").agg(F.min("id").alias("first"))
    members = stored(members.join(equal, ["cluster", "n_shingles", "set_hash"]), "shingle-members")
    copies = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    sizes = equal.groupBy("cluster").agg(F.count("*").alias("size")).where("size > 1")
    chosen = members.where("id = first").groupBy("id", "cluster").agg(F.max("n_shingles").alias("n_shingles"))
    # Stored, so that Spark knows its size: while it is small, no text is moved to pick these documents.
    chosen = stored(chosen.join(sizes, "cluster"), "shingle-chosen")

    # First round: every document once, and a large group's smallest one in all its tiles.
    n_tiles = F.ceil(F.col("size") / TILE_DOCS).cast("int")
    tile = F.pmod(F.xxhash64("id"), n_tiles).cast("int")
    is_hub = F.col("id") == F.col("cluster")
    everywhere = F.when(is_hub, F.sequence(F.lit(0), n_tiles - 1)).otherwise(F.array(tile))
    sets = _sets(rows.join(chosen, "id"), words)
    first = stored(_tile_links(sets.select("*", F.lit(True).alias("new"), F.explode(everywhere).alias("tile")), percent).union(copies), "shingle-links")
    large = chosen.where(F.col("size") > TILE_DOCS)
    if not large.isEmpty():
        # Second round: documents of large groups that are not connected to its smallest one
        # meet all others of their group that lie in their size band or next to it, again in tiles.
        joined = components(first)
        hubs = joined.select(F.col("id").alias("cluster"), F.col("component_id").alias("hub_component"))
        loose = (
            large.join(joined, "id", "left").join(hubs, "cluster", "left")
            .where(~F.coalesce(F.col("component_id") == F.col("hub_component"), F.lit(False)) & ~is_hub)
        )
        loose = stored(loose.select("id", "cluster", size_band(percent).alias("band")).distinct(), "shingle-loose")
        blocks = loose.groupBy("cluster", "band").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("n_blocks"))
        near = F.explode(F.sequence(size_band(percent) - 1, size_band(percent) + 1)).alias("band")
        others = stored(large.select("*", near).join(blocks, ["cluster", "band"]), "shingle-others")
        counts = others.groupBy("cluster", "band").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("n_tiles"))
        others = others.join(counts, ["cluster", "band"])
        n_blocks, n_tiles = F.col("n_blocks"), F.col("n_tiles")
        block = F.pmod(F.xxhash64("id", F.lit(1)), n_blocks).cast("int")
        tile = F.pmod(F.xxhash64("id"), n_tiles).cast("int")
        as_other = others.select("id", "cluster", "band", F.lit(False).alias("new"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("b"), tile.alias("t"), "n_tiles")
        as_loose = others.join(loose, ["id", "cluster", "band"]).select(
            "id", "cluster", "band", F.lit(True).alias("new"), block.alias("b"), F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("t"), "n_tiles"
        )
        places = as_other.union(as_loose).select("id", "new", F.xxhash64("cluster", "band").alias("group"), (F.col("b") * n_tiles + F.col("t")).alias("tile"))
        sets = _sets(rows.join(large, "id"), words).select("id", "shingles")
        again = sets.join(stored(places, "shingle-places"), "id").withColumnRenamed("group", "cluster")
        first = first.union(_tile_links(again, percent))
    groups = components(first)
    return signatures.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked documents; documents without links stay.

    Rows are told apart by id and text, so rows without an id take part, and of rows
    equal in both one stays.
    """
    keyed = docs.withColumn(_KEY, F.xxhash64(F.col("doc_id"), F.col("text")))
    groups = stored(jaccard_groups(keyed.select(F.col(_KEY).alias("doc_id"), "text"), words, percent), "near-copies")
    # Both lists are stored, so that Spark knows their size: while they are small, no text is moved to drop rows.
    dropped = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias(_KEY)).distinct(), "near-copies-dropped")
    repeated = stored(groups.groupBy(F.col("doc_id").alias(_KEY)).count().where("count > 1").select(_KEY), "repeated-rows")
    kept = keyed.join(dropped, _KEY, "left_anti")
    once = kept.join(repeated, _KEY, "left_semi").dropDuplicates([_KEY])
    return kept.join(repeated, _KEY, "left_anti").union(once.select(kept.columns)).select(docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles that agree to 90 %."""
    return jaccard_groups(corpus_table(spark, tables_dir, "documents"), words=3, percent=90)

"""Embedding near-dedup: binary codes by iterative quantisation, then exact reranking.

1. A rotation of the principal axes is learned so that the signs of the rotated vectors
   are balanced bits that lose little of the vectors.
2. Vectors are put in several Hamming tables, each keyed by other bits of the code. Vectors
   that are alike agree in all bits of at least one table with high probability.
3. Within a table's bucket the original vectors are compared in double precision.

Equal vectors are compared once and counted with their number. A bucket too large for one
task is dealt in blocks, and each pair of blocks is compared in its own task; only counts and
connecting links leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.links import components, runs
from pulseboard.llm.tables import corpus_table, stored

LEAST_COSINE = 0.98
CODE_BITS = 64
BUCKET_VECTORS = 200
BLOCK_VECTORS = 1000
MISS_ODDS = 0.003


@dataclass
class BinaryCode:
    """Turns vectors into codes; shorter or longer vectors are padded or cut for the code only."""

    mean: np.ndarray
    axes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bits for each unit vector."""
        width = min(vectors.shape[1], len(self.mean))
        return (vectors[:, :width] - self.mean[:width]) @ self.axes[:width] > 0


def learn_code(sample: np.ndarray, rounds: int = 40) -> BinaryCode:
    """Alternate between the nearest corner of the cube and the rotation that fits it best."""
    mean = sample.mean(0)
    _, axes = np.linalg.eigh(np.cov(sample - mean, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :CODE_BITS]
    projected = (sample - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return BinaryCode(mean, axes @ rotation)


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    # Scaling first keeps squares of very large and very small components finite.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hamming_tables(vectors: int, bits: int) -> list[np.ndarray]:
    """The code bits that key each table, for buckets of about ``BUCKET_VECTORS``.

    A bit of two vectors at the least cosine differs with odds of their angle over pi; the
    number of tables brings the odds that all of them miss under ``MISS_ODDS``.
    """
    width = min(bits, max(1, round(math.log2(max(2, vectors / BUCKET_VECTORS)))))
    agree = (1 - math.acos(LEAST_COSINE) / math.pi) ** width
    count = math.ceil(math.log(MISS_ODDS) / math.log(1 - agree))
    rng = np.random.default_rng(11)
    picks = np.concatenate([rng.permutation(bits) for _ in range(width * count // bits + 2)])
    return [np.unique(picks[i * width : (i + 1) * width]) for i in range(count)]


def _link_block(tile: pa.Table, tables: list[np.ndarray], code: BinaryCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links per vector of one tile, leaving out pairs of earlier tables, and ids to connect."""
    unit, ids, copies = _unit(tile["vector"]), tile["id"].to_numpy(), tile["copies"].to_numpy()
    block, table = tile["block"].to_numpy(), tile["table"][0].as_py()
    alike = unit @ unit.T >= LEAST_COSINE
    np.fill_diagonal(alike, False)
    if block.min() != block.max():
        alike &= block[:, None] != block
    elif not tile["within"][0].as_py():
        alike[:] = False
    label = np.arange(len(ids))
    if alike.any():
        bits = code.bits(unit)
        while True:
            least = np.minimum(label, np.where(alike, label, len(ids)).min(1))
            if (least == label).all():
                break
            label = least
        for earlier in tables[:table]:
            key = np.unique(bits[:, earlier], axis=0, return_inverse=True)[1].ravel()
            alike &= key[:, None] != key
    return ids, alike @ copies, ids[label]


def link_vectors(vectors: DataFrame, max_sample: int = 20_000) -> DataFrame:
    """Near copies among the vectors of each label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link at a cosine of ``LEAST_COSINE`` or more if their labels are equal and not
    null. ``n_links`` counts direct links, ``component_id`` is the smallest id connected by them, and one
    vector of each component is ``kept``. Vectors that are null, empty, zero or hold null, infinite
    or undefined numbers link with nothing, nor do vectors of different length. The code is
    learned from about ``max_sample`` vectors; all are indexed. Ids should be unique.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = good & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(good, F.lit(False)))
    firsts = valid.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts, "distinct-vectors")
    count = firsts.count()
    alone = rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    width = firsts.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()["width"]
    chance = F.pmod(F.xxhash64("first"), F.lit(1 << 30)) / float(1 << 30)
    sample = firsts.where((F.size("vector") == width) & (chance < max_sample / count)).select("vector").toArrow()
    code = learn_code(_unit(sample["vector"])) if len(sample) > 1 else BinaryCode(np.zeros(width), np.eye(width)[:, :CODE_BITS])
    tables = hamming_tables(count, code.axes.shape[1])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            widths = np.diff(column.offsets.to_numpy())
            for size in np.unique(widths):
                at = np.flatnonzero(widths == size)
                bits = code.bits(_unit(column.take(pa.array(at))))
                keys = np.stack([bits[:, t] @ (1 << np.arange(len(t))) for t in tables], 1)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), pa.array(list(keys))], names=["id", "keys"])

    keys = firsts.select(F.col("first").alias("id"), "vector").mapInArrow(index, "id long, keys array<long>")
    placed = firsts.withColumnRenamed("first", "id").join(keys, "id").select("*", F.posexplode("keys").alias("table", "key")).drop("keys")
    placed = placed.withColumn("bucket", F.xxhash64("label", F.size("vector"), "table", "key"))
    large = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")).where("blocks > 1")
    placed = placed.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Block b meets every other block once, in the tile named by both numbers, and itself in (b, b).
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = placed.select("*", other).withColumn("tile", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    tiles = tiles.withColumn("within", F.col("block") == F.col("other"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "bucket", "tile"):
            if len(tile) > 1:
                ids, links, least = _link_block(tile, tables, code)
                found = (links > 0) | (ids != least)
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, least)], names=["id", "links", "least"])

    tiles = tiles.select("bucket", "tile", "table", "block", "within", "id", "copies", "vector").repartition("bucket", "tile")
    found = stored(tiles.sortWithinPartitions("bucket", "tile").mapInArrow(link, "id long, links long, least long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    # Copies of a vector have its links, and one more for each other copy.
    members = stored(valid.join(firsts, ["label", "vector"]).select("id", "first", "copies"), "vector-copies")
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")).union(members.select("id", "first")))
    linked = members.join(counts.withColumnRenamed("id", "first"), "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    out = rows.select("id").join(linked, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all stored embeddings."""
    return link_vectors(corpus_table(spark, tables_dir, "embeddings"))

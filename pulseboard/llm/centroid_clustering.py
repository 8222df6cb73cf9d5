"""Centroid clustering (k-means) in exact integers, with a search that skips most centroids.

Equal-average equal-variance search: the centroids are sorted by the mean of their
components. For each vector the scan starts at the centroid whose mean is nearest and moves
outward. With k components, means m and deviations v (the length of a vector after its mean
is taken off every component), two vectors are at least

    k * (m1 - m2)^2 + (v1 - v2)^2

apart, squared. The first term alone ends the scan, both together skip one centroid; only
the rest are compared, in integers, so results don't depend on partitions or machines.

A round reads the vectors once. Tasks send sums per centroid, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table, stored

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Greatest scaled component. Squared distances of 64 components up to this fit a long.
LARGEST = 1 << 27


def integer_vectors(column: pa.Array, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that can be clustered, and their components times ``SCALE``, rounded down.

    Left out are nulls, lists of another length, and lists that hold a null, a number that is
    not finite, or one beyond ``LARGEST``.
    """
    column = column.cast(pa.list_(pa.float64()))
    at = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == components)
    values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
    with np.errstate(over="ignore"):
        scaled = np.floor(values * SCALE)
    good = (np.abs(scaled) <= LARGEST).all(1)
    return at[good], scaled[good].astype(np.int64)


class NearestCentroid:
    """Finds the nearest of some integer centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.means, self.deviations = self._shape(centroids)
        self.order = np.argsort(self.means, kind="stable")
        self.squares = (centroids.astype(np.float64) ** 2).sum(1)

    @staticmethod
    def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = vectors.mean(1)
        return means, np.linalg.norm(vectors - means[:, None], axis=1)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each vector's centroid, and how many distances were computed."""
        n, k = vectors.shape
        means, deviations = self._shape(vectors)
        # Bounds are computed in floating point: this much may be rounding.
        slack = 1e-9 * ((vectors.astype(np.float64) ** 2).sum(1) + self.squares.max(initial=0)) + 1e-9
        sorted_means = self.means[self.order]
        above = np.searchsorted(sorted_means, means)
        below = above - 1
        cluster = np.full(n, len(self.centroids), np.int64)
        distance = np.full(n, np.iinfo(np.int64).max, np.int64)
        scanning, compared = np.arange(n), 0
        while len(scanning):
            # Each vector takes the next centroid on the side where the mean is nearer.
            low, high, mean = below[scanning], above[scanning], means[scanning]
            down = np.where(low >= 0, mean - sorted_means[low], np.inf)
            up = np.where(high < len(sorted_means), sorted_means[np.minimum(high, len(sorted_means) - 1)] - mean, np.inf)
            apart = k * np.minimum(down, up) ** 2
            going = apart <= distance[scanning] + slack[scanning]
            going &= np.isfinite(apart)
            take_low = (down <= up)[going]
            scanning, apart = scanning[going], apart[going]
            candidate = self.order[np.where(take_low, low[going], high[going])]
            below[scanning] -= take_low
            above[scanning] += ~take_low
            apart += (deviations[scanning] - self.deviations[candidate]) ** 2
            near = apart <= distance[scanning] + slack[scanning]
            rows, candidate = scanning[near], candidate[near]
            exact = ((vectors[rows] - self.centroids[candidate]) ** 2).sum(1)
            compared += len(rows)
            better = (exact < distance[rows]) | ((exact == distance[rows]) & (candidate < cluster[rows]))
            cluster[rows[better]], distance[rows[better]] = candidate[better], exact[better]
        return cluster, distance, compared


def _first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = integer_vectors(batch.column("embedding"))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), pa.array(list(vectors), pa.list_(pa.int64()))], names=["id", "vector"])

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    found = rows.where("id is not null").mapInArrow(usable, "id long, vector array<long>")
    top = found.select(key.alias("key"), "vector").orderBy("key", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in top], np.int64).reshape(-1, COMPONENTS)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            _, vectors = integer_vectors(batch.column("embedding"))
            cluster, _, _ = nearest.search(vectors)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sums = np.add.reduceat(vectors[order], starts) if len(found) else np.zeros((0, COMPONENTS), np.int64)
            counts = np.diff(np.append(starts, len(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(counts, pa.int64()), *(pa.array(s) for s in sums.T)], names=["cluster", "n", *names]
            )

    names = [f"s{i}" for i in range(COMPONENTS)]
    partial = rows.mapInArrow(add_up, "cluster long, n long, " + ", ".join(f"{s} long" for s in names))
    totals = partial.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col(s).cast("decimal(28,0)")) for s in names))
    centroids = centroids.copy()
    for cluster, n, *sums in totals.collect():
        centroids[cluster] = [int(s) // n for s in sums]
    return centroids


def _long(number: int) -> int | None:
    return number if number < 1 << 63 else None


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """The cluster of every vector, with its squared distance and the sums of these.

    Vectors must have ``COMPONENTS`` components, none null or not finite, all under
    ``LARGEST / SCALE``; other rows are left out. Components count as integers, ``SCALE``
    times their value rounded down. The first centroids are the vectors whose ids have the
    smallest hashes; with fewer vectors than ``clusters`` there are fewer. Rows that repeat an
    id or lack one are clustered like all others, but one without an id starts no cluster.
    Returns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and the
    hash of the centroid's components. A sum of distances too large for a long is null.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    centroids = _first_centroids(rows, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            at, found = integer_vectors(batch.column("embedding"))
            cluster, distance, _ = nearest.search(found) if len(centroids) else (np.zeros(0, np.int64),) * 3
            at = at if len(centroids) else at[:0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    assigned = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = _long(sum(inertia.values()))
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = vectors.sparkSession.createDataFrame(
        [(c, _long(inertia[c]), total, hashes[c]) for c in sorted(inertia)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return cluster_vectors(corpus_table(spark, tables_dir, "embeddings"))

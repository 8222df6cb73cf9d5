"""Centroid clustering against plain k-means in Python integers."""

import hashlib
import math

import numpy as np

from pulseboard.llm.centroid_clustering import NearestCentroid, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster string"


def plain_clusters(rows, clusters, rounds, seed):
    """Every distance of every vector, in Python integers."""
    kept = [
        (vec_id, [math.floor(256 * x) for x in v])
        for vec_id, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    seeds = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in seeds[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for _, _, d in found)
    per_cluster = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, per_cluster[k], total, digests[k]) for i, k, d in found), key=str)


def table(spark, rows):
    return spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], SCHEMA)


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 0.3, (9, 64))
    vectors = (middles[rng.integers(0, 9, 300)] + rng.normal(0, 0.1, (300, 64))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    same = rows[0][1]
    rows += [(400, same), (401, same), (401, same), (None, rows[5][1]), (402, None), (403, []), (404, [0.5] * 63)]
    rows += [(405, [float("nan")] + [0.0] * 63), (406, [float("inf")] + [0.0] * 63), (407, [None] + [0.0] * 63), (408, [0.0] * 64)]
    got = sorted(map(tuple, cluster_vectors(table(spark, rows), clusters=12, rounds=4).collect()), key=str)
    assert got == plain_clusters(rows, 12, 4, 2)


def test_ties_go_to_the_first_centroid(spark):
    rows = [(i, [float(i % 3)] * 64) for i in range(9)]
    got = sorted(map(tuple, cluster_vectors(table(spark, rows), clusters=20, rounds=2).collect()), key=str)
    assert got == plain_clusters(rows, 20, 2, 2)


def test_empty_and_unusable_tables(spark):
    assert cluster_vectors(table(spark, [])).count() == 0
    assert cluster_vectors(table(spark, [(1, None), (2, [1.0])])).count() == 0


def test_search_is_exact_and_skips_most_centroids():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (2000, 1)) + rng.integers(-40, 40, (2000, 64))
    centroids = vectors[:40].copy()
    cluster, distance, compared = NearestCentroid(centroids).search(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.4 * every.size

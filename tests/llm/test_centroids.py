"""Clusters against plain k-means, with ties, copies and invalid vectors."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from userlens.llm import centroids

DIMS = 6


def plain_clusters(rows, k, rounds):
    """{id: (cluster, distance)} and the centroids, by comparing all distances."""
    vectors = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    places = [vectors[i] for i in first]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(places))
    for _ in range(rounds):
        owned = {}
        for v in vectors.values():
            owned.setdefault(nearest(v)[1], []).append(v)
        places = [np.array([sum(map(int, part)) // len(part) for part in zip(*owned[n])]) if n in owned else c
                  for n, c in enumerate(places)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, places


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (700, DIMS)) / 4 + rng.integers(0, 2, (700, 1))
    vectors[50:250] = vectors[3]
    good = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [None, [], [None] * DIMS, [float("nan")] * DIMS, [float("inf")] + [1.0] * (DIMS - 1), [1e30] * DIMS, [1.0] * 5]
    df = spark.createDataFrame([(*r, "x") for r in good + [(1000 + i, v) for i, v in enumerate(bad)]],
                               "vec_id long, embedding array<double>, cluster string")
    got = centroids.centroid_clusters(df, k=17, dims=DIMS).collect()
    want, places = plain_clusters(good, 17, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(good)
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster].tolist())).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.cluster, r.distance) for r in centroids.centroid_clusters(df, k=5, dims=2).collect()] == [(0, 0), (0, 0)]
    assert centroids.centroid_clusters(df.limit(0), dims=2).count() == 0
    assert centroids.centroid_clusters(df.select("vec_id", F.lit(None).cast("array<float>").alias("embedding")), dims=2).count() == 0


def test_search_prunes_and_stays_exact():
    rng = np.random.default_rng(5)
    places = np.repeat(rng.integers(-2000, 2000, (20, 8)), 3, axis=0)
    vectors = places[rng.integers(0, 60, 500)] + rng.integers(-30, 31, (500, 8))
    number, distance = centroids.nearest_centroids(vectors, places, centroids.vantage_tree(places))
    everything = centroids.squared_distances(vectors, places)
    assert (number == everything.argmin(axis=1)).all() and (distance == everything.min(axis=1)).all()

"""Clusters of vectors around centroids, each vector with its nearest one, in exact integers.

In each round a vantage-point tree over the centroids is built and broadcast.
A node of the tree splits its centroids by their distance from one of them,
the vantage point, so the distance of a vector from that point bounds its
distance from all centroids on either side.  Each vector visits the node with
the lowest bound first and ends when no bound is within its best distance.
A bound equal to the best is still visited, since a tie may hide there.

The number of centroids is a parameter, and only they and the sums of their
clusters pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from userlens.session import shared_dir
from userlens.sources.tables import table_path

#: Centroids that a leaf of the tree holds at most, and vectors that search the tree together.
LEAF = 4
SEARCHED_TOGETHER = 4096
#: Components from this size on, after scaling, could exceed the range of exact distances.
TOO_LARGE = 2.0 ** 27


class Node(NamedTuple):
    """Part of a tree: a leaf with its centroids' numbers, or a vantage point and two sides.

    A side is (its node's number, the least and the largest distance of its
    centroids from the vantage point).
    """

    members: np.ndarray
    vantage: int = -1
    sides: tuple[tuple[int, float, float], ...] = ()


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every vector to every centroid, as exact integers."""
    return ((vectors * vectors).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
            - 2 * (vectors @ centroids.T))


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """The tree's nodes, its root first; each node's sides come after it."""
    nodes: list[Node] = []

    def grow(members: np.ndarray) -> int:
        place = len(nodes)
        nodes.append(Node(members))
        if len(members) > LEAF:
            apart = np.sqrt(squared_distances(centroids[members[:1]], centroids[members])[0])
            order = np.argsort(apart, kind="stable")
            halves = np.array_split(order, 2)
            nodes[place] = Node(members, members[0], tuple(
                (grow(members[half]), apart[half].min(), apart[half].max()) for half in halves))
        return place

    grow(np.arange(len(centroids)))
    return nodes


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, squared distances) of each vector's nearest centroid, ties to the smaller number."""
    n = len(vectors)
    best, distance = np.full(n, len(centroids)), np.full(n, np.iinfo(np.int64).max)
    bounds = np.full((n, len(nodes)), np.inf)
    bounds[:, 0] = 0
    active = np.arange(n)
    while len(active):
        chosen = bounds[active].argmin(axis=1)
        # The slack covers the rounding of square roots; it can only add visits.
        within = bounds[active, chosen] * (1 - 1e-9) <= np.sqrt(distance[active].astype(float))
        active, chosen = active[within], chosen[within]
        for place in np.unique(chosen):
            rows, node = active[chosen == place], nodes[place]
            if node.sides:
                apart = np.sqrt(squared_distances(vectors[rows], centroids[node.vantage:node.vantage + 1])[:, 0])
                for side, low, high in node.sides:
                    bounds[rows, side] = np.maximum(bounds[rows, place], np.maximum(apart - high, low - apart))
            else:
                found = squared_distances(vectors[rows], centroids[node.members])
                least = found.min(axis=1)
                number = np.where(found == least[:, None], node.members, len(centroids)).min(axis=1)
                nearer = (least < distance[rows]) | ((least == distance[rows]) & (number < best[rows]))
                best[rows[nearer]], distance[rows[nearer]] = number[nearer], least[nearer]
            bounds[rows, place] = np.inf
        active = active[np.isfinite(bounds[active]).any(axis=1)]
    return best, distance


def usable(vector: str, dims: int, scale: int) -> Column:
    """True for vectors of ``dims`` finite components that stay in the range of exact distances."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double")) * scale < TOO_LARGE, F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.size(vector) == dims, F.lit(False)) & F.forall(vector, fits)


def whole_vectors(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """A batch's vectors as rows of whole numbers: each component times ``scale``, rounded down."""
    parts = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts.reshape(-1, dims) * scale).astype(np.int64)


def searched(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, nodes: list[Node],
             scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, vectors, numbers, distances) of slices of the batches; their last column is the vector."""
    for batch in batches:
        for start in range(0, batch.num_rows, SEARCHED_TOGETHER):
            rows = batch.slice(start, SEARCHED_TOGETHER)
            vectors = whole_vectors(rows.column(rows.num_columns - 1), centroids.shape[1], scale)
            yield rows, vectors, *nearest_centroids(vectors, centroids, nodes)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; those without vectors stay.

    A task sends one row of sums per cluster, however many vectors it has.
    """
    k, dims = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, rows, number, _ in searched(batches, *tree.value, scale):
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], first, axis=0)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * dims, pa.int32()), pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), lists], ["cluster", "n", "sums"])

    fields = [StructField("cluster", IntegerType()), StructField("n", LongType()), StructField("sums", ArrayType(LongType()))]
    totals = (vectors.select("vector").mapInArrow(add_up, StructType(fields)).groupBy("cluster")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(dims)]).collect())
    tree.unpersist()
    moved = centroids.copy()
    for row in totals:
        moved[row.cluster] = [total // row.n for total in row[2:]]
    return moved


def centroid_clusters(rows: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
                      key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Vectors count in whole numbers: each component times ``scale``, rounded
    down.  The first centroids are the ``k`` vectors whose key has the
    smallest hash (all, if there are fewer).  Distances are squared; an
    inertia is their sum over the cluster, or over all vectors.  The last
    column is a digest of the centroid's components.

    Vectors that are NULL, of another length, or hold a component that is
    NULL, not finite or too large for exact distances are left out.  Repeated
    rows count each time, and other columns are ignored.  ``rows`` is read
    once per round, so it should be a stored table.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    vectors = rows.where(usable(vector, dims, scale)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([r.vector for r in first], np.float64).reshape(-1, dims) * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(vectors, centroids, scale)
    tree = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in searched(batches, *tree.value, scale):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    fields = [vectors.schema["key"], StructField("cluster", IntegerType()), StructField("distance", LongType())]
    assigned = vectors.mapInArrow(assign, StructType(fields)).checkpoint()
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    table = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding around 40 centroids, after five rounds."""
    return centroid_clusters(spark.read.parquet(table_path(folder, "embeddings")))

"""Exact top-k by inner product, read from sorted lists without random access.

Vectors of integers are dealt to shards of bounded size.  A shard keeps one
list per component, sorted by its value.  For a query, each component adds
its weight times the value to a vector's score.  The lists are read in step,
from the end that suits the weight's sign.  Every vector then has a lower
bound (what was read, and the least that the unread lists can add) and an
upper bound (the unread lists add what was read last).  Reading stops when no
vector unseen so far can reach the k-th best lower bound; the vectors whose
upper bound still reaches it get their final scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.vectors import block_count, distinct_nodes, in_shards, merged, query_blocks, valid
from userlens.sources.tables import table_path

SHARD_ROWS = 8_192
#: Shares of the lists that are read before the bounds are looked at again.
READ_TO = (0.5, 0.6, 0.7, 0.85, 1.0)
FOUND = "query_id long, vec_id long, score long"


def scaled(vector: str, factor: int) -> Column:
    """Each component times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(factor))))


class Lists:
    """A shard's vectors and, per component, their places and values by rising value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.ranks = np.empty(order.shape, np.int32)
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=np.int32)[:, None], axis=0)
        self.places = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of all vectors that score at least as high as the k-th best, k being at most all."""
        n = len(self.vectors)
        rising = query > 0
        worst = query * np.where(rising, self.values[:, 0], self.values[:, -1])
        above = np.zeros(n)
        start = 0
        for share in READ_TO:
            end = max(start + 1, int(np.ceil(n * share)))
            parts = [slice(n - end, n - start) if up else slice(start, end) for up in rising]
            above += np.bincount(np.concatenate([x[p] for x, p in zip(self.places, parts, strict=True)]),
                                 np.concatenate([x[p] * w - low for x, p, w, low in zip(self.values, parts, query, worst, strict=True)]), n)
            start = end
            front = query * np.where(rising, self.values[:, n - end], self.values[:, end - 1]) - worst
            floor = np.partition(above, n - k)[n - k]
            if end >= n or front.sum() < floor:
                break
        unread = np.where(rising, self.ranks < n - end, self.ranks >= end)
        open_ = np.flatnonzero(above + unread @ front >= floor - 0.5)
        scores = self.vectors[open_] @ query
        kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        return open_[kept], scores[kept]


def search_lists(nodes: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """A block's k best in one shard."""
    parts = []
    if len(nodes) and len(queries):
        lists = Lists(np.stack(nodes["vector"].to_numpy()).astype(np.float64))
        ids = nodes["ids"].to_numpy()
        for query, vector in zip(queries["id"], queries["vector"], strict=True):
            found, scores = lists.best(np.asarray(vector, np.float64), min(k + 1, len(ids)))
            listed = np.concatenate(ids[found])
            scores = np.repeat(scores, [len(x) for x in ids[found]]).astype(np.int64)
            others = listed != query
            listed, scores = listed[others], scores[others]
            best = np.lexsort((listed, -scores))[:k]
            parts.append(pd.DataFrame({"query_id": query, "vec_id": listed[best], "score": scores[best]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def highest_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): exactly the k highest inner products of each query.

    Both tables have (id, vector) with integer components.  A query does not
    find the row with its own id.  Vectors that are NULL or empty or hold a
    NULL take no part; a query of zeros scores 0 with all.  Ties go to the
    smaller id.  Scores are exact while they stay below 2 ** 53.
    """
    nodes = in_shards(distinct_nodes(vectors.where(valid("vector", zero_allowed=True)), k), SHARD_ROWS)
    queries = queries.where(valid("vector", zero_allowed=True))
    blocks = block_count(queries)
    copies = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = query_blocks(queries, nodes, blocks)
    found = copies.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        lambda part, block: search_lists(part, block, k), FOUND)
    return merged(found, k)


def embedding_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest scores of every hundredth embedding, components in steps of 1/1024."""
    rows = spark.read.parquet(table_path(folder, "embeddings")).where(valid("embedding", zero_allowed=True))
    vectors = rows.select(F.col("vec_id").alias("id"), scaled("embedding", 1024).alias("vector"))
    return highest_scores(vectors, vectors.where(F.col("id") % 100 == 0), k=10)

"""Approximate nearest neighbours by inner product, from small-world graphs.

Vectors are dealt to shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph, stored as one row with flat neighbour arrays:
every vector is in the lowest layer and each further layer holds a random
sixteenth of the one below.  A search walks greedily down the layers and
explores the lowest one with a list of the best vectors so far.  All queries
of a block walk at the same time, on whole arrays, and the shards' results
are merged.

A vector's distance in the graph counts an extra component that makes all
vectors equally long.  Then the nearest vector is the one with the largest
inner product, whatever their lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.vectors import block_count, distinct_nodes, in_shards, merged, query_blocks, valid
from userlens.session import shared_dir
from userlens.sources.tables import table_path

SHARD_ROWS = 16_384
LINKS = 16
CANDIDATES = 48
LAYER_SHARE = 16
GRAPH = "shard long, size int, dimension int, vectors binary, ids array<array<long>>, layers array<binary>"
FOUND = "query_id long, vec_id long, score double"


def layer_links(points: np.ndarray) -> np.ndarray:
    """(n, 2 * LINKS) neighbours of each point, -1 where there are fewer.

    Of the nearest points, one is linked only if it is nearer to the point
    than to any linked before, which spreads the links over all directions.
    Each link also leads back, if its end has room.
    """
    n = len(points)
    near = min(CANDIDATES, n - 1)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if near == 0:
        return out
    sources, targets, nearness = [], [], []
    for start in range(0, n, 512):
        block = np.arange(start, min(n, start + 512))
        scores = points[block] @ points.T
        scores[np.arange(len(block)), block] = -np.inf
        nearest = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(scores, nearest, axis=1)
        order = np.argsort(-own, axis=1, kind="stable")
        nearest, own = np.take_along_axis(nearest, order, axis=1), np.take_along_axis(own, order, axis=1)
        between = points[nearest] @ points[nearest].transpose(0, 2, 1)
        linked = np.zeros(nearest.shape, bool)
        for i in range(near):
            closer = (between[:, i] > own[:, i, None]) & linked
            linked[:, i] = ~closer.any(axis=1) & (linked.sum(axis=1) < LINKS)
        rows, places = np.nonzero(linked)
        sources.append(block[rows])
        targets.append(nearest[rows, places])
        nearness.append(own[rows, places])
    a, b, score = map(np.concatenate, (sources, targets, nearness))
    _, first = np.unique(np.concatenate([a, b]).astype(np.int64) * n + np.concatenate([b, a]), return_index=True)
    back = np.repeat([0, 1], len(a))[first]
    a, b, score = np.concatenate([a, b])[first], np.concatenate([b, a])[first], np.tile(score, 2)[first]
    order = np.lexsort((-score, back, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    room = place < 2 * LINKS
    out[a[room], place[room]] = b[room]
    return out


def build_graph(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    """One row of GRAPH for a shard's (vector, ids); earlier vectors are in more layers."""
    nodes = nodes.sort_values("ids", key=lambda ids: pd.util.hash_array(ids.str[0].to_numpy(np.int64)))
    vectors = np.stack(nodes["vector"].to_numpy()).astype(np.float64)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)
    layers, size = [], len(points)
    while size:
        layers.append(layer_links(points[:size]).tobytes())
        size = size // LAYER_SHARE if size > LAYER_SHARE else 0
    return pd.DataFrame({"shard": [key[0]], "size": [len(points)], "dimension": [vectors.shape[1]],
                         "vectors": [vectors.tobytes()], "ids": [nodes["ids"].tolist()], "layers": [layers]})


def walk(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int) -> np.ndarray:
    """(queries, breadth) best points found for each query, -1 where there are fewer."""
    rows = np.arange(len(queries))
    at = np.zeros(len(queries), np.int64)
    best = queries @ points[0]
    for links in layers[:0:-1]:
        moving = rows
        while len(moving):
            near = links[at[moving]]
            scores = np.einsum("ijk,ik->ij", points[near], queries[moving])
            scores[near < 0] = -np.inf
            choice = scores.argmax(axis=1)
            found = scores[np.arange(len(moving)), choice]
            better = found > best[moving]
            moving, found, choice = moving[better], found[better], near[better, choice[better]]
            at[moving], best[moving] = choice, found
    held = np.full((len(queries), breadth), -1, np.int64)
    scores = np.full((len(queries), breadth), -np.inf, np.float32)
    explored = np.ones((len(queries), breadth), bool)
    held[:, 0], scores[:, 0], explored[:, 0] = at, best, False
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[rows, at] = True
    seen[:, -1] = True
    moving, step = rows, 4
    while len(moving):
        open_ = np.where(explored[moving], -np.inf, scores[moving])
        chosen = np.argpartition(-open_, step - 1, axis=1)[:, :step]
        real = np.take_along_axis(open_, chosen, axis=1) > -np.inf
        explored[moving[:, None], chosen] = True
        near = layers[0][held[moving[:, None], chosen]]
        near[~real] = -1
        near = np.sort(near.reshape(len(moving), -1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[moving[:, None], near]] = -1
        seen[moving[:, None], near] = True
        new = np.einsum("ijk,ik->ij", points[near], queries[moving])
        new[near < 0] = -np.inf
        all_scores = np.concatenate([scores[moving], new], axis=1)
        kept = np.argpartition(-all_scores, breadth - 1, axis=1)[:, :breadth]
        scores[moving] = np.take_along_axis(all_scores, kept, axis=1)
        held[moving] = np.take_along_axis(np.concatenate([held[moving], near], axis=1), kept, axis=1)
        explored[moving] = np.take_along_axis(
            np.concatenate([explored[moving], near < 0], axis=1), kept, axis=1)
        moving = moving[~explored[moving].all(axis=1)]
    return np.where(np.isfinite(scores), held, -1)


def search_graph(graph: pd.DataFrame, queries: pd.DataFrame, k: int, breadth: int) -> pd.DataFrame:
    """A block's k nearest in one shard, with exact scores."""
    if graph.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    row = graph.iloc[0]
    vectors = np.frombuffer(row["vectors"]).reshape(row["size"], row["dimension"])
    layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["layers"]]
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    nodes = walk(vectors.astype(np.float32), layers, asked.astype(np.float32), breadth)
    which, place = np.nonzero(nodes >= 0)
    nodes = nodes[which, place]
    scores = np.einsum("ij,ij->i", vectors[nodes], asked[which])
    found = pd.DataFrame({"query_id": queries["id"].to_numpy()[which], "vec_id": row["ids"][nodes], "score": scores})
    found = found.sort_values(["query_id", "score"], ascending=[True, False]).groupby("query_id").head(k + 1).explode("vec_id")
    found = found[found["vec_id"] != found["query_id"]].astype({"vec_id": np.int64})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, breadth: int = 224) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product found for each query.

    Both tables have (id, vector).  A query does not find the row with its
    own id.  Vectors that are NULL, empty or zero, or hold a NULL or a
    non-finite component, take no part.  Ties go to the smaller id.  A wider
    ``breadth`` finds more of the true neighbours and takes longer.
    """
    shared_dir(vectors.sparkSession)
    nodes = in_shards(distinct_nodes(vectors.where(valid("vector", zero_allowed=False)), k), SHARD_ROWS)
    graphs = nodes.groupBy("shard").applyInPandas(build_graph, GRAPH).checkpoint()
    queries = queries.where(valid("vector", zero_allowed=False))
    blocks = block_count(queries)
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = query_blocks(queries, graphs, blocks)
    found = copies.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        lambda graph, block: search_graph(graph, block, k, breadth), FOUND)
    return merged(found, k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), k=20)

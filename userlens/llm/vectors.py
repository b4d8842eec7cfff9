"""Helpers for searches over a table of vectors: copies, blocks and merged results.

Exact copies of a vector tie in every search, and only the smallest ids among
them can be in a result of k.  They become one node with its first k + 1 ids
(one may be the query's own), which keeps results exact however many copies
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are searched together.
QUERY_BLOCK = 2048


def valid(vector: str, zero_allowed: bool) -> F.Column:
    """True for a vector that has components, all of them finite numbers, and not only zeros unless allowed."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: F.coalesce(bad(x), F.lit(True)))
    return usable if zero_allowed else usable & F.exists(vector, lambda x: x != 0)


def distinct_nodes(rows: DataFrame, k: int) -> DataFrame:
    """(vector, ids): each distinct vector of (id, vector) with its k + 1 smallest ids."""
    order = Window.partitionBy("vector").orderBy("id")
    return (rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def in_shards(nodes: DataFrame, rows_per_shard: int) -> DataFrame:
    """Add ``shard`` to nodes: random parts of about ``rows_per_shard`` vectors, each of one dimension."""
    shards = max(1, -(-nodes.count() // rows_per_shard))
    return nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)) * 100_000 + F.size("vector"))


def block_count(queries: DataFrame) -> int:
    return max(1, -(-queries.count() // QUERY_BLOCK))


def query_blocks(queries: DataFrame, shards: DataFrame, blocks: int) -> DataFrame:
    """(shard, block, id, vector): every query for every shard of its dimension, in blocks.

    The aliases keep the columns apart from those of the shards' own table,
    which the queries often come from.
    """
    blocked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    sized = shards.select(F.col("shard").alias("shard")).distinct().withColumn("_size", F.col("shard") % 100_000)
    return blocked.join(sized, F.size("vector") == F.col("_size")).select(
        *[F.col(c).alias(c) for c in ("shard", "block", "id", "vector")])


def merged(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of all shards' results, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

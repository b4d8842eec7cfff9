"""Pack documents into as few training sequences as possible.

Every document becomes pieces of at most one sequence's length.  Pieces of
equal length are alike, so the packing is planned on the number of pieces per
length, a table of at most ``capacity`` rows however many documents there
are.  The plan uses minimum bin slack: take the longest piece left, find the
fullest feasible combination of other lengths by a subset-sum dynamic
programme over a bitset, and remove it, as often as the pieces left allow.
Spark then numbers the pieces of each length and looks up where the plan puts
each number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from userlens.llm.running import random_key, running_totals
from userlens.llm.tokens import default_tokenizer, encoder, read_tokenizer
from userlens.llm.words import byte_slices
from userlens.session import shared_dir
from userlens.sources.tables import table_path

PIECE = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                    StructField("length", LongType()), StructField("ids_crc32", LongType())])
PLAN = "length long, first long, last long, times long, sequence long, place long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): each document's token ids and ``end_id``, cut every ``capacity``.

    Only documents longer than ``capacity`` are cut.  A NULL or empty text
    is the end id alone.
    """
    kind, content = read_tokenizer(tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(kind, content)
        for batch in batches:
            for rows in byte_slices(batch, text):
                ids, bounds = tokens.ids(rows.column(text))
                ids = ids.astype("<u4")
                out = []
                for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = np.append(ids[a:b], np.array([end_id], "<u4"))
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        out.append((row, piece, start, len(part), zlib.crc32(part)))
                row, *columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key).take(pa.array(row)),
                     *[pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=True)]],
                    [key, *PIECE.names])

    return docs.select(key, text).mapInArrow(cut, StructType([docs.schema[key], *PIECE.fields]))


def fullest(counts: dict[int, int], lengths: list[int], space: int) -> list[tuple[int, int]]:
    """The (length, times) that fill ``space`` best, long lengths first.

    ``reach`` is the bitset of the sums that the lengths so far can make;
    shifting it by a length adds one more piece of that length.
    """
    reach, steps, full = 1, [], (1 << (space + 1)) - 1
    for length in lengths:
        if length > space:
            continue
        added, left = 1, min(counts[length], space // length)
        while left > 0:
            times = min(added, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & full
            added, left = added * 2, left - times
        if reach >> space & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return sorted(chosen.items(), reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of PLAN: the pieces numbered ``first`` to ``last`` (exclusive) of a length lie ``times`` to a
    sequence, from sequence number ``sequence`` on and from ``place`` within each."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    lengths = sorted(left, reverse=True)
    plan, sequence = [], 0
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = dict(fullest(left, lengths, capacity - longest))
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        bins = min(left[length] // times for length, times in chosen.items())
        place = 0
        for length, times in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + bins * times, times, sequence, place))
            used[length] += bins * times
            left[length] -= bins * times
            place += times * length
        sequence += bins
        lengths = [length for length in lengths if left[length]]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Sequences have no gaps between pieces and none at their start.  Equal
    rows each get a place of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN).withColumnRenamed("length", "_length")
    order = ["piece", "ids_crc32"]
    keyed = pieces.withColumn("_key", random_key(F.col(key), *map(F.col, order)))
    numbered = running_totals(keyed, "length", "_key", [key, *order], F.lit(1), "_number")
    number = F.col("_number") - F.col("first")
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("first"))
                          & (F.col("_number") < F.col("last")))
            .select(*pieces.columns, (F.col("sequence") + F.floor(number / F.col("times"))).alias("sequence_id"),
                    (F.col("place") + number % F.col("times") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset) of every document's pieces.

    The pieces are read several times, so they are checkpointed to the
    shared folder: texts are encoded once.  An empty table gives no rows;
    repeated documents are packed as often as they occur.
    """
    shared_dir(docs.sparkSession)
    return pack_pieces(document_pieces(docs, tokenizer, capacity, key=key).checkpoint(), capacity, key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return pack_documents(docs, default_tokenizer(), capacity=2048)

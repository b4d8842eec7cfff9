"""Groups of near-duplicate documents, by order MinHash and banded alignment.

Two texts are near-duplicates if their runs of five words (k-mers) agree in
order: the longest common subsequence of their k-mers, over all distinct
positions, reaches the threshold.  Case and punctuation do not count.

1. Each text gets several sketches.  A sketch takes the k-mers with the
   smallest hashes, each labelled with its occurrence in the text, and keeps
   them in text order.  Texts that agree in one sketch are candidates.
2. Equal texts are one node from the start.  Among the texts that share a
   sketch, all are first compared with one leader, which joins most groups.
3. A short outline of each text rules out pairs far below the threshold, such
   as texts that share a passage only.  The comparison of the others aligns
   their k-mers within the band of offsets that the threshold allows.
4. Links join texts to groups.  Where texts with a common sketch are still in
   different groups, every text is compared with all those of other groups,
   in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from userlens.llm.running import SMALL_TABLE
from userlens.llm.words import byte_slices, gather_ranges, split_words
from userlens.session import is_small, shared_dir
from userlens.sources.tables import table_path

WORDS = 5
#: Sketches per text and k-mers per sketch.  At similarity 0.8 a pair shares none of 14 sketches of three
#: k-mers with a chance of 1 in 20,000.
SKETCHES = 14
MINIMA = 3
#: Bytes of a text's outline.  A pair passes if its outlines agree in a share of their places that is OUTLINE_SLACK
#: below the threshold; a pair at similarity 0.8 fails that with a chance of about 1 in a million.
OUTLINE = 512
OUTLINE_SLACK = 0.1
#: Texts that a block of a bucket has on average where outlines are compared.
OUTLINE_BLOCK = 2000
#: Words that it has where words are compared.  Each text counts as WORDS_OF_A_TEXT more, which bounds their number.
BLOCK_WORDS = 500_000
WORDS_OF_A_TEXT = 250
#: Distinct k-mers that are counted at a time.
COLUMNS = 4096
LAST = np.uint64(2 ** 64 - 1)


def mixed(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit codes."""
    codes = (codes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(32))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``, case and marks aside."""
    codes, offsets, words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{N}]+", "")
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint32)
    filled = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[codes]
    return hashes[codes][filled], np.concatenate([[0], np.cumsum(filled)])[offsets]


def labelled_kmers(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(k-mers, bounds) of each text, in text order; repeats of a k-mer within a text differ by their label.

    A text of one to four words is a single k-mer, one without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(1, lengths - WORDS + 1), 0)
    at = gather_ranges(bounds[:-1], counts)
    ends = np.repeat(bounds[1:], counts)
    padded = np.concatenate([hashes, np.zeros(WORDS, hashes.dtype)]).astype(np.uint64)
    kmers = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        kmers = kmers * np.uint64(0x100000001B3) + np.where(at + i < ends, padded[at + i] + np.uint64(1), np.uint64(0))
    owned = mixed(kmers) ^ mixed(np.repeat(np.arange(len(counts), dtype=np.uint64), counts), 1)
    order = np.argsort(owned, kind="stable")
    new = np.diff(owned[order], prepend=owned[order][:1] + np.uint64(1)) != 0
    places = np.arange(len(at))
    occurrence = np.zeros(len(at), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mixed(kmers + mixed(occurrence, 2)), np.concatenate([[0], np.cumsum(counts)])


def order_sketches(kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SKETCHES numbers for each text, of which each has one k-mer at least."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    sketches = np.zeros((len(counts), SKETCHES), np.uint64)
    for number in range(SKETCHES):
        left = mixed(kmers, number + 3)
        chosen = np.full((len(counts), MINIMA), len(kmers))
        for i in range(MINIMA):
            least = np.minimum.reduceat(left, bounds[:-1])
            hits = np.flatnonzero((left == np.repeat(least, counts)) & (left != LAST))
            chosen[owner[hits], i] = hits
            left[hits] = LAST
        chosen.sort(axis=1)
        values = np.append(kmers, np.uint64(0))[chosen]
        total = np.full(len(counts), number, np.uint64)
        for i in range(MINIMA):
            total = mixed(total * np.uint64(3) + values[:, i])
        sketches[:, number] = total
    return sketches


def outlines(kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """OUTLINE bytes for each text: its k-mers fall into as many bins, and each bin shows a byte of its smallest hash.

    Two texts agree in a bin about as often as they share a k-mer.  Empty bins are 0.
    """
    counts = np.diff(bounds)
    hashes = mixed(kmers, 1)
    bins = np.repeat(np.arange(len(counts)), counts) * OUTLINE + (hashes % np.uint64(OUTLINE)).astype(np.int64)
    least = np.full(len(counts) * OUTLINE, LAST)
    np.minimum.at(least, bins, hashes)
    shown = (least >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return np.where(least == LAST, 0, shown).astype(np.uint8).reshape(-1, OUTLINE)


def sketch_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, digest, sketches) of every text with a word; the digest stands for its words in order."""
    fields = [StructField("digest", BinaryType()), StructField("sketches", ArrayType(LongType()))]

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                hashes, bounds = hashed_words(rows.column(text))
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled) == 0:
                    continue
                bounds = np.append(bounds[filled], bounds[-1])
                digests = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:], strict=False)]
                sketches = order_sketches(*labelled_kmers(hashes, bounds))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * SKETCHES, pa.int32()),
                                                 pa.array(sketches.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column(key).take(pa.array(filled)), pa.array(digests, pa.binary()), lists],
                                                 [key, *[f.name for f in fields]])

    return docs.select(key, text).mapInArrow(sketch, StructType([docs.schema[key], *fields]))


def word_sequences(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, words, outline): the word hashes of every text, four bytes each, and its outline."""
    def sequence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                hashes, bounds = hashed_words(rows.column(text))
                words = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                shapes = [shape.tobytes() for shape in outlines(*labelled_kmers(hashes, bounds))]
                yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(words, pa.binary()), pa.array(shapes, pa.binary())],
                                                 [key, "words", "outline"])

    fields = [StructField("words", BinaryType()), StructField("outline", BinaryType())]
    return docs.select(key, text).mapInArrow(sequence, StructType([docs.schema[key], *fields]))


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Common k-mers in order over all distinct ones, of two texts' labelled k-mers; 0 if below the threshold.

    A pair at the threshold leaves at most ``band`` k-mers unaligned, so no
    aligned pair lies further off the diagonal.  Labelled k-mers occur once
    in a text: the longest common subsequence is then the longest rising run
    of their places, which a binary search per k-mer finds.
    """
    band = (len(a) + len(b)) * (1 - threshold) / (1 + threshold)
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    common = len(places)
    if common < threshold * (len(a) + len(b) - common):
        return 0.0
    if (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            i = bisect_left(tails, place)
            tails[i:i + 1] = [place]
        common = len(tails)
    similarity = common / (len(a) + len(b) - common)
    return similarity if similarity >= threshold else 0.0


def outlines_agree(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether outlines, row by row, do not rule out that the texts are similar."""
    filled = (a | b) > 0
    return ((a == b) & filled).sum(axis=1) >= (threshold - OUTLINE_SLACK) * filled.sum(axis=1)


def similar_outlines(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose outlines do not rule out that the texts are similar."""
    names = pairs.columns

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, OUTLINE)
                    for c in ("leader_outline", "member_outline"))
            yield batch.select(names).filter(pa.array(outlines_agree(a, b, threshold)))

    member = sequences.select(F.col("node").alias("member"), F.col("outline").alias("member_outline"))
    leader = sequences.select(F.col("node").alias("leader"), F.col("outline").alias("leader_outline"))
    return pairs.join(member, "member").join(leader, "leader").mapInArrow(compare, pairs.schema)


def verified_links(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar.

    Few pairs are left after the outlines, as a rule.  They are then broadcast,
    so that only the words of their own texts are shuffled.
    """
    near = similar_outlines(pairs, sequences, threshold).checkpoint()
    hint = F.broadcast if is_small(near, SMALL_TABLE) else lambda table: table
    members = (sequences.select(F.col("node").alias("member"), F.col("words").alias("member_words"))
               .join(hint(near), "member"))
    leaders = (sequences.select(F.col("node").alias("leader"), F.col("words").alias("leader_words"))
               .join(hint(near.select("leader")), "leader", "left_semi"))
    names = pairs.columns

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kmers = None, np.zeros(0, np.uint64)
        of = lambda words: labelled_kmers(np.frombuffer(words, np.uint32), np.array([0, len(words) // 4]))[0]
        for batch in batches:
            good = []
            for a, b in zip(batch.column("leader_words"), batch.column("member_words"), strict=True):
                if a != last:
                    last, kmers = a, of(a.as_py())
                good.append(aligned_similarity(kmers, of(b.as_py()), threshold) > 0)
            yield batch.select(names).filter(pa.array(good, pa.bool_()))

    return members.join(leaders, "leader").mapInArrow(verify, pairs.schema)


def leader_pairs(members: DataFrame) -> DataFrame:
    """(leader, member, leader_label, member_label): each bucket's leader with every other member.

    The leader is the member with the most company over all its buckets: the
    original of a group of edited copies is closer to them than they are to
    each other.  Every text is its own label so far.
    """
    leaders = members.groupBy("bucket").agg(F.min(F.struct((-F.col("company")).alias("order"), "node")).alias("lead"))
    return (members.join(leaders, "bucket").where(F.col("node") != F.col("lead.node"))
            .select(F.col("lead.node").alias("leader"), F.col("node").alias("member")).distinct()
            .select("leader", "member", F.col("leader").alias("leader_label"), F.col("member").alias("member_label")))


def open_blocks(texts: DataFrame, size: int) -> DataFrame:
    """(bucket, first, second, block, node, label, group): what is left to compare, from (bucket, node, label, weight).

    Only texts outside a bucket's largest group need a look at all others, so
    they have blocks of their own, each of a weight of about ``size``.  Such
    a block and any block, itself included, are the rows of one (bucket,
    first, second).  Small buckets are one block.  ``group`` is a number for
    the label.  Buckets of a single group are done.
    """
    sizes = texts.groupBy("bucket", "label").agg(F.sum("weight").alias("n"))
    spanning = sizes.groupBy("bucket").agg(
        F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("label", F.struct("n", "label")).alias("top"),
    ).where(F.col("most") < F.col("all"))
    one = F.col("all") <= size
    outer = F.when(one, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / size))
    inner = F.when(one, 0).otherwise(F.ceil(F.col("most") / size))
    cut = texts.join(spanning.select("bucket", "top", outer.alias("outer"), inner.alias("inner")), "bucket")
    inside = (F.col("label") == F.col("top")) & (F.col("inner") > 0)
    spread = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    others = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    return (cut.withColumn("block", F.when(inside, F.col("outer") + spread(F.col("inner"))).otherwise(spread(F.col("outer"))))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
            .select("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                    "block", "node", "label", F.xxhash64("label").alias("group")))


def block_sides(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first and of the second block's rows; the same ones if a block meets itself."""
    block = rows.column("block").to_numpy()
    return np.flatnonzero(block == rows.column("first")[0].as_py()), np.flatnonzero(block == rows.column("second")[0].as_py())


def common_kmers(kmers: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many labelled k-mers each of the first texts shares with each of the second."""
    _, codes, uses = np.unique(kmers, return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[codes]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]
    common = np.zeros((len(first), len(second)))
    for start in range(0, int(column[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(bounds) - 1, COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[first] @ has[second].T
    return common


def remaining_links(members: DataFrame, labels: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """(leader_label, member_label): links between groups, after comparing all texts of different groups that share a bucket.

    Outlines come first; only texts that they leave a partner are compared by
    words.  Within a block, pairs that its links have joined already are not
    aligned again.  Buckets of two need no more than their leader.
    """
    keys, names = ["bucket", "first", "second"], ["bucket", "node", "label"]
    texts = members.where("n > 2").join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))

    def with_partner(rows: pa.Table) -> pa.Table:
        shapes = np.frombuffer(b"".join(rows.column("outline").to_pylist()), np.uint8).reshape(-1, OUTLINE)
        group = rows.column("group").to_numpy()
        first, second = block_sides(rows)
        near = np.zeros(len(group), bool)
        for i in first:
            others = second[group[second] != group[i]]
            partners = others[outlines_agree(shapes[i], shapes[others], threshold)]
            near[partners] = True
            near[i] |= len(partners) > 0
        return rows.select(names).filter(pa.array(near))

    def link(rows: pa.Table) -> pa.Table:
        words = rows.column("words").to_pylist()
        bounds = np.cumsum([0, *(len(w) // 4 for w in words)])
        kmers, bounds = labelled_kmers(np.frombuffer(b"".join(words), np.uint32), bounds)
        group, sizes = rows.column("group").to_numpy().copy(), np.diff(bounds)
        first, second = block_sides(rows)
        common = common_kmers(kmers, bounds, first, second)
        near = common >= threshold * (sizes[first][:, None] + sizes[second] - common)
        links = []
        for i, j in zip(*(side[at] for side, at in zip((first, second), np.nonzero(near), strict=True)), strict=True):
            if group[i] != group[j] and aligned_similarity(
                    kmers[bounds[i]:bounds[i + 1]], kmers[bounds[j]:bounds[j + 1]], threshold) > 0:
                links.append((i, j))
                group[group == group[j]] = group[i]
        ends = np.array(links, np.int64).reshape(-1, 2)
        label = rows.column("label")
        return pa.table({"leader_label": label.take(pa.array(ends[:, 0])), "member_label": label.take(pa.array(ends[:, 1]))})

    near = (open_blocks(texts.withColumn("weight", F.lit(1)), OUTLINE_BLOCK)
            .join(sequences.select("node", "outline"), "node").groupBy(*keys)
            .applyInArrow(with_partner, texts.schema).distinct().checkpoint())
    long = sequences.select("node", (F.length("words") / 4 + WORDS_OF_A_TEXT).alias("weight"))
    blocks = open_blocks(near.join(long, "node"), BLOCK_WORDS).checkpoint()
    hint = F.broadcast if is_small(blocks, SMALL_TABLE) else lambda table: table
    label = texts.schema["label"].dataType
    return (sequences.select("node", "words").join(hint(blocks), "node").groupBy(*keys)
            .applyInArrow(link, StructType([StructField("leader_label", label), StructField("member_label", label)])))


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node is linked with, directly or through others, from such pairs.

    Smallest nodes have no row.  In each round every node passes the smallest
    node it knows to all its neighbours, and keeps links to such nodes only.
    The links settle as stars around the smallest nodes, long chains in a
    logarithmic number of rounds.
    """
    before = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy(F.col("node").alias("by")).agg(F.least("by", F.min("label")).alias("least"))
        passed = both.join(least, F.col("node") == F.col("by")).select(F.col("label").alias("node"), F.col("least").alias("label"))
        pairs = (passed.unionAll(least.select(F.col("by").alias("node"), F.col("least").alias("label")))
                 .where(F.col("node") != F.col("label")).distinct().checkpoint())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before = now


def merged_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after new links; only the groups that they join are worked on."""
    joined = linked_groups(links.select(F.col("leader_label").alias("node"), F.col("member_label").alias("label")).distinct())
    moved = joined.select(F.col("node").alias("label"), F.col("label").alias("moved"))
    return (labels.join(moved, "label", "left").select("node", F.coalesce("moved", "label").alias("label"))
            .unionAll(joined).checkpoint())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, group_id) of every document; the group's id is its smallest key.

    A document without words (NULL and empty texts too) is a group of its
    own.  Texts of fewer than five words group with equal ones only.
    Repeated rows stay, in one group.  Results of each step are checkpointed
    to the shared folder.
    """
    shared_dir(docs.sparkSession)
    sketched = sketch_texts(docs, key, text).checkpoint()
    distinct = sketched.groupBy("digest").agg(F.min(key).alias("node"), F.first("sketches").alias("sketches"))
    buckets = distinct.select("node", F.explode("sketches").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    sized = buckets.join(shared, "bucket").checkpoint()
    company = sized.groupBy("node").agg(F.sum("n").alias("company"))
    members = sized.join(company, "node").checkpoint()
    candidates = members.select(F.col("node").alias(key)).distinct()
    sequences = (word_sequences(docs.join(candidates, key, "left_semi"), key, text)
                 .groupBy(F.col(key).alias("node")).agg(F.max(F.struct("words", "outline")).alias("text"))
                 .select("node", "text.*").checkpoint())
    labels = members.select("node", F.col("node").alias("label")).limit(0)
    found = verified_links(leader_pairs(members), sequences, threshold).checkpoint()
    if not found.isEmpty():
        labels = merged_labels(labels, found)
    found = remaining_links(members, labels, sequences, threshold).checkpoint()
    if not found.isEmpty():
        labels = merged_labels(labels, found)
    by_digest = distinct.join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("node"))
    grouped = sketched.select(key, "digest").distinct().join(by_digest, "digest").groupBy(key).agg(F.min("node").alias("group_id"))
    return docs.select(key).join(grouped, key, "left").select(key, F.coalesce("group_id", key).alias("group_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one that stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return near_duplicate_groups(docs).withColumn("is_kept", F.col("doc_id") == F.col("group_id"))

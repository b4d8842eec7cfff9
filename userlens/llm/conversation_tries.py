"""The prefix tree of conversations: which turns many of them share from the start.

A node stands for a distinct sequence of first turns.  Conversations are cut
into blocks of a few turns, and they are first grouped by the digests of
successive blocks: equal ones fall together before any single turn is looked
at.  Only where blocks with the same past differ are they taken apart into
turns, to find the turn at which they part.  All other blocks are chains of
turns with the same members.

A digest of a prefix combines the digests of its turns and their places, so
it needs no look at the whole prefix.  Texts never leave the first step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from userlens.llm.mixing import word_count
from userlens.session import shared_dir

#: Turns per block.
BLOCK = 4
#: Ids of conversations that end at one node are joined in runs of this range first.
ID_RANGE = 10_000
ROOT = "0:0"


def turn_digest(role: Column, text: Column) -> Column:
    """A digest of a turn; the length keeps role and text apart."""
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)


def packed(high: Column, low: Column) -> Column:
    """A prefix digest of two numbers as one key."""
    return F.concat(F.hex(high), F.lit(":"), F.hex(low))


def conversation_blocks(turns: DataFrame, key: str) -> DataFrame:
    """(conv, block, before, turns, is_last): each conversation in blocks of ``BLOCK`` turns.

    ``before`` is the key of the prefix before the block.  Each entry of
    ``turns`` holds a turn's depth, its words, and the key of the prefix that
    ends with it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), "turn", turn_digest(role, text).alias("digest"), word_count(text).alias("words"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "digest")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [F.expr(f"bit_xor(xxhash64({parts}))").over(so_far) for parts in ("depth, digest", "digest, depth, 'low'")]
    keyed = placed.select("conv", "depth", "words", packed(*halves).alias("prefix"))
    own = Window.partitionBy("conv").orderBy("depth")
    return (keyed.withColumn("past", F.lag("prefix", 1, ROOT).over(own)).withColumn("is_last", F.lead("depth").over(own).isNull())
            .groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block"))
            .agg(F.min_by("past", "depth").alias("before"), F.sort_array(F.collect_list(F.struct("depth", "words", "prefix"))).alias("turns"),
                 F.max("is_last").alias("is_last")))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """(prefix, parent, depth, words, n_convs, conv_id) of every node but the root.

    Equal blocks with the same past are one row from the first grouping on.
    """
    after = F.element_at("turns", -1)["prefix"]
    shared = (blocks.groupBy("before", after.alias("after")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv").alias("least"), F.first("turns").alias("turns")).checkpoint())
    # All first blocks have the root as their past: they part there, and need no count.
    parting = (shared.where(F.col("before") != ROOT).groupBy("before").agg(F.count(F.lit(1)).alias("ways"))
               .where(F.col("ways") > 1).select("before"))
    later = shared.where(F.col("before") != ROOT)
    together = later.join(parting, "before", "left_anti")
    apart = later.join(parting, "before", "left_semi").unionByName(shared.where(F.col("before") == ROOT))

    def single_turns(groups: DataFrame) -> DataFrame:
        entry = F.col("turns")[F.col("at")]
        return groups.select("*", F.explode(F.sequence(F.lit(0), F.size("turns") - 1)).alias("at")).select(
            entry["prefix"].alias("prefix"),
            F.when(F.col("at") > 0, F.get("turns", F.col("at") - 1)["prefix"]).otherwise(F.col("before")).alias("parent"),
            entry["depth"].alias("depth"), entry["words"].alias("words"), F.col("n").alias("n_convs"), F.col("least").alias("conv_id"))

    refined = single_turns(apart).groupBy("prefix", "parent", "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return single_turns(together).unionByName(refined)


def subtree_sums(nodes: DataFrame, names: list[str]) -> DataFrame:
    """(prefix, *names): the sums of columns over each node's subtree, from (prefix, parent, *names).

    Each round doubles the distance that sums have come up from, so a tree of
    any depth takes a logarithmic number of rounds.
    """
    reach = nodes.select("prefix", F.col("parent").alias("up"), *names)
    while not reach.where(F.col("up").isNotNull()).isEmpty():
        below = reach.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("prefix")).agg(*[F.sum(c).alias(f"_{c}") for c in names])
        # Nodes right below the root would pile up on its key and have nothing above it.
        further = reach.select(F.col("prefix").alias("up"), F.col("up").alias("_up")).where(F.col("_up").isNotNull())
        above = reach.where(F.col("up") != ROOT).join(further, "up").select("prefix", F.col("_up").alias("up"))
        reach = (reach.drop("up").join(below, "prefix", "left").join(above, "prefix", "left")
                 .select("prefix", "up", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in names]).checkpoint())
    return reach.drop("up")


def end_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): SHA-256 of the ids in (prefix, conv), ascending and joined by commas.

    A digest reads its ids in order, so those of one node pass through one
    task; they come in runs that other tasks have joined, and none is held
    longer than it takes to read it.
    """
    runs = (ends.groupBy("prefix", F.floor(F.col("conv") / ID_RANGE).alias("run"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if prefix == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = prefix, hashlib.sha256()
                state.update(ids.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["prefix", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["prefix", "ends_sha256"])

    fields = [StructField("prefix", StringType()), StructField("ends_sha256", StringType())]
    return (runs.repartition("prefix").sortWithinPartitions("prefix", "run").select("prefix", "ids")
            .mapInArrow(digest, StructType(fields)))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for each node of the prefix tree of conversations, its root at depth 0 included.

    ``turns`` has (key, turn, role, text), where the key is a whole number.
    Turns count in the order of ``turn``, NULL first, equal ones by digest; a
    NULL role or text is an empty one.  Rows without a key are left out.
    ``members`` may list the keys of all conversations, those without turns
    included.  Repeated turns count each time; other columns are ignored.
    Without any conversation there is no row.

    * ``conv_id``: the smallest conversation that starts with the node's turns
    * ``parent_conv_id``: that of the node one turn above, NULL for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so,
      next turns, and childless nodes in the subtree
    * ``saved_tokens``: words that need no second reading if each node of the
      subtree is read once instead of once per conversation
    * ``ends_sha256``: digest of the conversations that end here
    """
    shared_dir(turns.sparkSession)
    blocks = conversation_blocks(turns, key).checkpoint()
    listed = turns.select(F.col(key).alias("conv")) if members is None else members.select(F.col(key).alias("conv"))
    with_turns = blocks.where("block = 0").select("conv")
    silent = listed.where(F.col("conv").isNotNull()).join(with_turns, "conv", "left_anti").distinct().checkpoint()
    everyone = with_turns.unionByName(silent).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id"))
    least = everyone.first()["conv_id"]
    root = everyone.where("n_convs > 0").select(
        F.lit(ROOT).alias("prefix"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = trie_nodes(blocks).unionByName(root).checkpoint()

    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    grown = nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    sums = subtree_sums(grown.select("prefix", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                     ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = end_digests(blocks.where("is_last").select(F.element_at("turns", -1)["prefix"].alias("prefix"), "conv")
                       .unionByName(silent.select(F.lit(ROOT).alias("prefix"), "conv")))
    whole = grown.join(sums, "prefix").join(ends, "prefix", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    above = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    deeper = whole.where(F.col("depth") > 1).join(above, "parent").select(*columns)
    top = whole.where(F.col("depth") <= 1).withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(least)).cast(nodes.schema["conv_id"].dataType))
    return deeper.unionByName(top.select(*columns))

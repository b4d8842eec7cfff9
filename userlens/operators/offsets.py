"""Topic positions as runs of consecutive offsets: what was read, and what was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.schemas import POSITION

PARTITION = ["topic", "partition"]
#: Blocks of known offsets up to which they are broadcast (about 60 bytes each).
BLOCK_BROADCAST_ROWS = 1_000_000


def run_edges(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, deliveries, follows): each offset that occurs or follows one that does.

    Every row announces the offset after its own.  An offset that nobody
    announced starts a run, and one that was announced but never came (no
    deliveries) ends it.  This is a plain count per offset, so a partition of
    any size is spread over all tasks.
    """
    steps = F.explode(F.array(F.struct(F.lit(1).alias("here"), F.col("offset").alias("at")),
                              F.struct(F.lit(0).alias("here"), (F.col("offset") + 1).alias("at"))))
    return (records.select(*PARTITION, steps.alias("step")).groupBy(*PARTITION, F.col("step.at").alias("offset"))
            .agg(F.sum("step.here").alias("deliveries"), F.min("step.here").alias("least"))
            .select(*POSITION, "deliveries", (F.col("least") == 0).alias("follows")))


def offset_runs(records: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, last_offset) of each unbroken run of offsets.

    Only the ends of runs are sorted, of which there are few beside records.
    """
    edges = run_edges(records).where(~F.col("follows") | (F.col("deliveries") == 0))
    order = Window.partitionBy(*PARTITION).orderBy("offset")
    return (edges.withColumn("last_offset", F.lead("offset").over(order) - 1).where(~F.col("follows"))
            .select(*PARTITION, F.col("offset").alias("first_offset"), "last_offset"))


def merged_runs(runs: DataFrame) -> DataFrame:
    """The same offsets in as few runs as possible: those that touch or overlap become one."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*PARTITION, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
            .drop("run"))


def run_blocks(runs: DataFrame) -> DataFrame:
    """(topic, partition, level, block, bits): the same offsets as bits, 64 to a block.

    A bit of level 0 is one offset, and a bit of each further level a whole
    block of the level below.  So a run takes two blocks a level at most, and
    short runs side by side share one: however offsets are scattered, there
    is one block for 64 of them, and an offset is found without a search.
    """
    step, above = "CAST(6 * level AS INT)", "CAST(6 * level + 6 AS INT)"
    whole = (runs.select(*PARTITION, F.col("first_offset").alias("first"), (F.col("last_offset") + 1).alias("end"))
             .withColumn("level", F.explode(F.expr("sequence(0, (length(bin(end - first)) - 1) DIV 6)")))
             .selectExpr(*PARTITION, "level", f"-shiftright(-first, {step}) AS first", f"shiftright(end, {step}) AS end",
                         f"-shiftright(-first, {above}) * 64 AS first_above", f"shiftright(end, {above}) * 64 AS end_above")
             .withColumn("cut", F.least("end", "first_above")))
    parts = whole.select(*PARTITION, "level", F.explode(F.array(
        F.struct(F.col("first").alias("at"), (F.col("cut") - F.col("first")).alias("n")),
        F.struct(F.greatest("cut", "end_above").alias("at"), (F.col("end") - F.greatest("cut", "end_above")).alias("n")))).alias("part"))
    return (parts.where("part.n > 0").groupBy(*PARTITION, "level", F.shiftright("part.at", 6).alias("block"))
            .agg(F.expr("bit_or(shiftleft(~shiftleft(-1L, CAST(part.n AS INT)), CAST(part.at & 63 AS INT)))").alias("bits")))


def outside_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Records whose position lies in none of the runs."""
    blocks = run_blocks(runs).withColumnsRenamed({c: f"run_{c}" for c in PARTITION})
    for level, n in sorted(map(tuple, blocks.groupBy("level").count().collect())):
        known = blocks.where(F.col("level") == level).drop("level")
        bit = F.shiftright("offset", 6 * level).bitwiseAND(F.lit(63)).cast("int")
        records = records.join(F.broadcast(known) if n <= BLOCK_BROADCAST_ROWS else known,
                               (F.col("topic") == F.col("run_topic")) & (F.col("partition") == F.col("run_partition"))
                               & (F.shiftright("offset", 6 * level + 6) == F.col("block")) & (F.getbit("bits", bit) == 1), "left_anti")
    return records


def partition_losses(messages: DataFrame) -> DataFrame:
    """Per topic partition: its offsets' range, its records, what is missing between them, and replayed rows.

    Losses before the first or after the last offset cannot be seen.
    """
    here = F.col("deliveries") > 0
    ends = run_edges(messages).groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"), F.max(F.when(here, F.col("offset"))).alias("last_offset"),
        F.count(F.when(here, 1)).alias("record_count"), F.count(F.when(~here, 1)).alias("runs"), F.sum("deliveries").alias("rows"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("record_count")
    return ends.select(*PARTITION, "first_offset", "last_offset", "record_count", missing.alias("missing_count"),
                       (F.col("runs") - 1).alias("gap_count"), (F.col("rows") - F.col("record_count")).alias("replayed_rows"))

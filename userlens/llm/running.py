"""Running totals within groups of any size.

A window over a whole group sorts it in one task, which a group with a third
of all rows does not allow.  Rows are therefore cut into slices by a random
key: first the slices' own totals are summed up, then each slice's window
starts from the total of the slices before it.  No slice is meant to exceed
half of an average shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.session import shared_dir, sized_broadcast

#: Rows up to which a table of groups or slices is broadcast (about 50 bytes each); beyond it is shuffled.
SMALL_TABLE = 500_000


def random_key(*columns: Column, seed: int = 42) -> Column:
    """A uniform number from 0 up to 1 that depends on the columns' values only."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def small_table(table: DataFrame) -> DataFrame:
    """A table of groups or slices, computed once and broadcast to joins if its size allows.

    Without the hint, Spark would shuffle the rows it is joined with before
    it learns how small the table is.
    """
    shared_dir(table.sparkSession)
    return sized_broadcast(table.checkpoint(), SMALL_TABLE)


def running_totals(rows: DataFrame, group: str, key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows come in the order of ``key`` (a random key) and then of ``order``,
    which should leave only equal rows tied.  ``group`` may be NULL, which is
    a group of its own.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    everything = F.sum("_rows").over(Window.partitionBy())
    slices = sizes.select("_group", F.greatest(F.lit(1), F.ceil(F.col("_rows") * 2 * partitions / everything)).alias("_slices"))
    slices = small_table(slices)
    cut = (rows.join(slices, rows[group].eqNullSafe(slices["_group"])).drop("_group")
           .withColumn("_slice", F.floor(F.col(key) * F.col("_slices"))).drop("_slices"))
    before = Window.partitionBy("_group").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_s"))
              .agg(F.sum(value).alias("_sum"))
              .select("_group", "_s", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    starts = small_table(starts)
    within = (Window.partitionBy(group, "_slice").orderBy(key, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = cut.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (summed.join(starts, summed[group].eqNullSafe(starts["_group"]) & (F.col("_slice") == F.col("_s")))
            .withColumn(name, F.col(name) + F.col("_start")).drop("_group", "_slice", "_s", "_start"))

"""Tables on shared storage that streams and repeated merges write in batches.

Spark's file sinks are at-least-once when a micro-batch is retried.  So each
batch is a partition of its own, written in overwrite mode: a retry replaces
its own partial write instead of adding to it.  ``SeenOffsets`` keeps records
that are delivered again in later batches out, so a table holds each record
once and readers need no merge.  Merging many small files is left to the
cluster's table format.

Batch ids restart with a new streaming checkpoint, so a table belongs with
exactly one checkpoint; ``streaming`` jobs keep both in one run folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.operators.offsets import merged_runs, offset_runs, outside_runs
from userlens.schemas import OFFSET_RUN_SCHEMA
from userlens.session import exists, list_dirs

BATCH_COL = "batch_id"


class BatchTable:
    """A Parquet table partitioned by ``batch_id``.

    With ``table_name`` (``namespace.table``), it is also registered in the
    session catalog, created if absent, with each written batch added as a
    partition, so SQL users can query it by name.
    """

    def __init__(self, path: str, schema: T.StructType, table_name: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.table_name = table_name

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={int(batch_id)}"

    def ensure_registered(self, spark: SparkSession) -> None:
        """Create the namespace and the partitioned table over ``path`` if absent."""
        if not self.table_name:
            return
        if "." in self.table_name:
            # An explicit location keeps the namespace beside the tables
            # instead of under the session's warehouse folder.
            namespace = self.table_name.rsplit(".", 1)[0]
            parent = self.path.rsplit("/", 1)[0]
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{parent}/{namespace}.db'")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name} ({cols}, `{BATCH_COL}` bigint) "
                  f"USING parquet PARTITIONED BY ({BATCH_COL}) LOCATION '{self.path}'")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; writing the same batch id again replaces it."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.batch_path(batch_id))
        if self.table_name:
            spark = df.sparkSession
            self.ensure_registered(spark)
            spark.sql(f"ALTER TABLE {self.table_name} ADD IF NOT EXISTS PARTITION ({BATCH_COL}={int(batch_id)})")

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(name.split("=", 1)[1]) for name in list_dirs(spark, self.path) if name.startswith(BATCH_COL + "="))

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """Every stored row with its ``batch_id``."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType())])
        if not self.batch_ids(spark):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_batches(spark).drop(BATCH_COL)

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the newest batch (optionally the newest before ``before``), none without any."""
        ids = [i for i in self.batch_ids(spark) if before is None or i < before]
        return spark.read.schema(self.schema).parquet(self.batch_path(ids[-1])) if ids else spark.createDataFrame([], self.schema)

    def drop_rows(self, spark: SparkSession, wanted: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Rewrite the batches with rows that ``wanted`` leaves out; returns their ids.

        The old files of such a batch go when its new ones are complete.
        Other batches are not touched.
        """
        rows = self.read_batches(spark)
        sizes = rows.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("n"))
        left = wanted(rows).groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("left"))
        changed = {r[BATCH_COL]: r.left for r in sizes.join(left, BATCH_COL, "left").where("left IS NULL OR left < n").collect()}
        if any(changed.values()):
            (wanted(rows.where(F.col(BATCH_COL).isin(list(changed)))).select(*self.schema.fieldNames(), BATCH_COL)
             .write.partitionBy(BATCH_COL).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path))
        for batch_id, n in changed.items():
            if not n:
                self.write_batch(spark.createDataFrame([], self.schema), batch_id)
        return sorted(changed)

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame], staged: str) -> None:
        """Replace all rows by what ``change`` makes of them, exactly once.

        The new rows are first written in full to ``staged``, a new folder for
        each rewrite.  If the run breaks off, repeat it with the same folder:
        it starts from the finished new rows, never from a half-changed table.
        """
        if not exists(spark, f"{staged}/_SUCCESS"):
            change(self.read_batches(spark)).write.partitionBy(BATCH_COL).mode("overwrite").parquet(staged)
        (BatchTable(staged, self.schema).read_batches(spark).write.partitionBy(BATCH_COL)
         .option("partitionOverwriteMode", "static").mode("overwrite").parquet(self.path))


def newest_per_key(rows: DataFrame, key: Iterable[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key, without that column.

    A partial aggregate keeps one candidate per key and task.
    """
    key = list(key)
    others = [c for c in rows.columns if c not in (*key, BATCH_COL)]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), BATCH_COL).alias("_row"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != BATCH_COL])


class SeenOffsets:
    """Which topic positions a stream or a row of merges has stored so far.

    Each batch stores the runs of offsets up to and including its own, about
    one per topic partition and loss.  A retried batch compares with the
    batches before it, so it finds the same new records again.
    """

    def __init__(self, path: str):
        self.table = BatchTable(path, OFFSET_RUN_SCHEMA)

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records at positions that no earlier batch has stored."""
        return outside_runs(records, self.table.newest(records.sparkSession, before=batch_id))

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Note a batch's positions; called after its records were stored."""
        earlier = self.table.newest(records.sparkSession, before=batch_id)
        self.table.write_batch(merged_runs(earlier.unionByName(offset_runs(records))), batch_id)


class RunningTotals:
    """Totals per key over all batches so far, stored as of each batch.

    ``totals`` names each total and how two of them become one.  A batch adds
    its own to those of the batch before, so a retry adds nothing twice.
    For keys of a limited vocabulary: all are written again with each batch.
    """

    def __init__(self, path: str, schema: T.StructType, totals: dict[str, Callable[[str], Column]]):
        self.table = BatchTable(path, schema)
        self.totals = totals

    def combined(self, rows: DataFrame) -> DataFrame:
        keys = [c for c in self.table.schema.fieldNames() if c not in self.totals]
        return rows.groupBy(*keys).agg(*[merge(c).alias(c) for c, merge in self.totals.items()])

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Store the totals with this batch's counts, and return them."""
        spark = counts.sparkSession
        earlier = self.table.newest(spark, before=batch_id)
        self.table.write_batch(self.combined(earlier.unionByName(counts.select(*earlier.columns))), batch_id)
        return self.table.newest(spark, before=batch_id + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.newest(spark)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a batch table as Parquet; by default the path must not exist yet."""
    df.write.mode(mode).parquet(path)

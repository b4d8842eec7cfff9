"""Bounded, repeatable samples of labelled rows for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``: the CRC-32 of its key as text."""
    return F.crc32(key.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with a ``label``, for at most ``per_label`` rows of each label in (key, label).

    The rows are those with the smallest hash of their key, so the sample is
    the same on every run.  Only its keys are shuffled and broadcast.  A label
    of any number of rows is first cut down in many tasks.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_hash = [F.xxhash64(key), F.col(key)]

    def first(rows: DataFrame, *groups: str | Column) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(*by_hash)
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")

    known = labels.where(F.col("label").isNotNull() & F.col(key).isNotNull()).select(key, "label")
    chosen = first(first(known, "label", F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))), "label")
    return docs.drop("label").join(F.broadcast(chosen), key)

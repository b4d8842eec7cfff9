"""Each person's profile over time, as versions that were current one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.schemas import ANALYTICS_COLUMNS

PROFILE = [c for c in ANALYTICS_COLUMNS if c != "id"]
#: Seconds of broker time whose records of a person are looked at together first.
SPAN = 6 * 3600


def unbroken(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of (groups, at, profile, record_count) with equal neighbours joined, in the order of ``at`` within each group."""
    order = Window.partitionBy(*groups).orderBy("at")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(order))
    return (rows.withColumn("_starts", changed.cast("int")).withColumn("_run", F.sum("_starts").over(order))
            .groupBy(*groups, "_run")
            .agg(F.min("at").alias("at"), F.min_by("profile", "at").alias("profile"), F.sum("record_count").alias("record_count"))
            .drop("_run"))


def profile_versions(records: DataFrame) -> DataFrame:
    """One row per version of a person's profile, from distinct records with a login uuid.

    Records are ordered by broker time, then position.  Neighbours with equal
    profile columns (NULL equals NULL) are one version, and a return to
    earlier values is a new one.  Spans of a few hours are reduced first, so
    a person with very many records is spread over tasks, and only changes
    meet in one place.
    """
    at = F.struct("timestamp", "partition", "offset", "topic")
    span = F.floor(F.unix_timestamp("timestamp") / SPAN)
    rows = records.select("login_uuid", span.alias("span"), at.alias("at"), F.struct(*PROFILE).alias("profile"),
                          F.lit(1).cast("bigint").alias("record_count"))
    versions = unbroken(unbroken(rows, ["login_uuid", "span"]).drop("span"), ["login_uuid"])
    order = Window.partitionBy("login_uuid").orderBy("at")
    return versions.select("login_uuid", F.row_number().over(order).cast("int").alias("version"), "profile.*",
                           F.col("at.timestamp").alias("valid_from"), F.lead("at.timestamp").over(order).alias("valid_to"), "record_count")

"""Periods in which the user API failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of arrival time whose responses are ordered together.
SPAN = 60


def api_outages(responses: DataFrame) -> DataFrame:
    """One row per unbroken run of failed responses, in the order of (fetched_at, response_id).

    The failures of an outage share the last success before them.  It is
    looked up within each minute first; only one row per minute takes part in
    the ordering over all time, so no task sees all responses.
    """
    at = F.struct("fetched_at", "response_id")
    rows = responses.select(at.alias("at"), F.floor(F.unix_timestamp("fetched_at") / SPAN).alias("span"),
                            F.col("status_code").eqNullSafe(200).alias("ok"))
    success = F.when(F.col("ok"), F.col("at"))
    minutes = rows.groupBy("span").agg(F.min(success).alias("first_ok"), F.max(success).alias("last_ok"))
    over_time = Window.orderBy("span")
    around = minutes.select(
        "span",
        F.last("last_ok", ignorenulls=True).over(over_time.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_ok"),
        F.first("first_ok", ignorenulls=True).over(over_time.rowsBetween(1, Window.unboundedFollowing)).alias("later_ok"))
    within = Window.partitionBy("span").orderBy("at")
    near = rows.select("*", F.last(success, ignorenulls=True).over(within).alias("before"),
                       F.min(success).over(within.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    failed = near.where(~F.col("ok")).join(around, "span").select(
        "at", F.coalesce("before", "earlier_ok").alias("before"), F.coalesce("after", "later_ok").alias("after"))
    return (failed.groupBy("before").agg(F.min("at").alias("first"), F.min("after").alias("after"),
                                         F.count(F.lit(1)).alias("failed_count"))
            .select(F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
                    F.col("after.fetched_at").alias("recovered_at"), "failed_count"))

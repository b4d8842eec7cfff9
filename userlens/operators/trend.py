"""How many people of each nationality are known, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nationality_trend(records: DataFrame) -> DataFrame:
    """(day, nationality, user_count, new_users) from distinct records with a login uuid.

    A person counts from the UTC day of their first record on, with the
    nationality of their last record up to each day's end.  Records are
    reduced to one per person and day first; what follows adds up arrivals
    and departures per day, whose number does not grow with the people.
    """
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("timestamp") / 86400).cast("int"))
    rows = records.select("login_uuid", day.alias("day"), "nationality", F.struct("timestamp", "partition", "offset", "topic").alias("at"))
    daily = rows.groupBy("login_uuid", "day").agg(F.max_by("nationality", "at").alias("nationality"))
    order = Window.partitionBy("login_uuid").orderBy("day")
    before = F.lag(F.struct("nationality")).over(order)
    steps = daily.select("day", "nationality", before.alias("before")).select("day", F.explode(F.array(
        F.struct("nationality", F.lit(1).alias("change"), F.col("before").isNull().cast("int").alias("new")),
        F.struct(F.col("before.nationality").alias("nationality"), F.lit(-1).alias("change"), F.lit(0).alias("new")))).alias("step"))
    changes = (steps.where(F.col("step.nationality").isNotNull()).groupBy("day", "step.nationality")
               .agg(F.sum("step.change").alias("change"), F.sum("step.new").alias("new_users")))
    over_days = Window.partitionBy("nationality").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(over_days), 1), F.col("last_day"))
    known = (changes.join(F.broadcast(daily.agg(F.max("day").alias("last_day"))))
             .select("nationality", F.col("day").alias("since"), F.sum("change").over(over_days).alias("user_count"),
                     "new_users", until.alias("until")))
    return (known.where(F.col("user_count") > 0)
            .select("nationality", "since", "user_count", "new_users", F.explode(F.sequence("since", "until")).alias("day"))
            .join(daily.select("day").distinct(), "day", "left_semi")
            .select("day", "nationality", "user_count", F.when(F.col("day") == F.col("since"), F.col("new_users")).otherwise(0).alias("new_users")))

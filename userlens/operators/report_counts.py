"""The dashboard's reports as counts per key, which add up over batches of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.functions.ages import age_bin_start, read_age

COUNT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("k1", T.StringType()),
                             T.StructField("k2", T.StringType()), T.StructField("user_count", T.LongType()),
                             T.StructField("age_sum", T.LongType()), T.StructField("age_n", T.LongType())])
CHART_SCHEMA = T.StructType([T.StructField("chart", T.StringType()), T.StructField("label", T.StringType()),
                             T.StructField("series", T.StringType()), T.StructField("user_count", T.LongType()),
                             T.StructField("value", T.DoubleType())])
#: How counts of two batches become one.
COUNT_TOTALS = {"user_count": F.sum, "age_sum": F.sum, "age_n": F.sum}


def report_counts(rows: DataFrame, width: int = 5) -> DataFrame:
    """Rows, readable ages and their sum under every report key, from analytics rows.

    A row counts under each report whose keys it has; ages that do not read
    as integers are left out of the sums.
    """
    null = F.lit(None).cast("string")

    def key(name, k1, k2=null):
        held = F.lit(True) if k1 is null else k1.isNotNull() & (F.lit(True) if k2 is null else k2.isNotNull())
        return F.when(held, F.struct(F.lit(name).alias("report"), k1.alias("k1"), k2.alias("k2")))

    keys = F.array_compact(F.array(
        key("nationality_gender", F.col("nationality"), F.col("gender")),
        key("email_domain", F.col("email_domain")), key("country", F.col("country")), key("nationality", F.col("nationality")),
        key("age_bin", age_bin_start(F.col("years"), width).cast("string")), key("all", null)))
    return (rows.withColumn("years", read_age(F.col("age"))).select(F.explode(keys).alias("key"), "years")
            .groupBy("key.report", "key.k1", "key.k2")
            .agg(F.count(F.lit(1)).alias("user_count"), F.sum("years").cast("bigint").alias("age_sum"), F.count("years").alias("age_n")))


def nationality_ages(counts: DataFrame) -> DataFrame:
    """(nationality, user_count, avg_age) from stored counts."""
    return counts.where("report = 'nationality'").select(
        F.col("k1").alias("nationality"), "user_count", (F.col("age_sum") / F.nullif("age_n", F.lit(0))).alias("avg_age"))


def charts(counts: DataFrame, countries: DataFrame, width: int = 5, k: int = 10) -> DataFrame:
    """The dashboard's charts (long format) from stored counts."""
    def part(name):
        return counts.where(F.col("report") == name)

    def chart(df, name, label, series=None, value=None):
        return df.select(F.lit(name).alias("chart"), F.col(label).cast("string").alias("label"),
                         (F.col(series).cast("string") if series else F.lit(None).cast("string")).alias("series"),
                         F.col("user_count").cast("bigint").alias("user_count"),
                         (F.col(value) if value else F.lit(None)).cast("double").alias("value"))

    top = part("email_domain").orderBy(F.desc("user_count"), F.asc("k1")).limit(k)
    bins = part("age_bin").withColumn("k2", (F.col("k1").cast("bigint") + width).cast("string"))
    country = part("country").select(F.col("k1").alias("country"), "user_count")
    country_map = countries.select("name", "iso_a3").join(country, F.col("name") == F.col("country"), "left")
    avg = part("all").agg(F.lit(None).cast("string").alias("k1"),
                          F.coalesce(F.sum("age_n"), F.lit(0)).cast("bigint").alias("user_count"),
                          (F.sum("age_sum") / F.nullif(F.sum("age_n"), F.lit(0))).alias("avg_age"))
    return (chart(part("nationality_gender"), "nationality_gender", "k1", "k2")
            .unionByName(chart(top, "top_email_domains", "k1"))
            .unionByName(chart(bins, "age_histogram", "k1", "k2"))
            .unionByName(chart(country_map, "country_map", "name", "iso_a3"))
            .unionByName(chart(part("nationality"), "nationality_counts", "k1"))
            .unionByName(chart(avg, "average_age", "k1", value="avg_age")))

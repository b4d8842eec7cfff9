"""Dashboard refresh: every chart's data from one snapshot of the stored collection.

One scan of the collection feeds a single grouping-sets aggregation that
yields the counts of every report at once (one shuffle of partial counts);
the small aggregate is checkpointed so all reports of a refresh agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.functions.ages import age_bin_start, read_age
from userlens.session import run_dir, shared_dir
from userlens.sinks.tables import write_table
from userlens.sources.tables import read_country_codes, read_documents

KEYS = ["nationality", "gender", "email_domain", "country", "bin_start"]
# Grouping sets, in order; ``grouping_id`` tells them apart, since a NULL
# key value and "not grouped" look alike.
SETS = {
    "nationality_gender": ["nationality", "gender"],
    "email_domain": ["email_domain"],
    "country": ["country"],
    "nationality": ["nationality"],
    "age_bin": ["bin_start"],
    "all": [],
}


def _gid(keys: list[str]) -> int:
    # grouping_id sets bit (n - 1 - i) for every key i that is NOT grouped.
    n = len(KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(KEYS) if k not in keys)


def report_counts(docs: DataFrame, width: int = 5) -> DataFrame:
    """All report counts in one aggregation: (set, keys..., user_count, age_sum, age_n)."""
    age = read_age(F.col("age"))
    snap = docs.select("nationality", "gender", "email_domain", "country",
                       age_bin_start(age, width).alias("bin_start"), age.alias("age_int"))
    agg = (snap.groupingSets([SETS[s] for s in SETS], *KEYS)
           .agg(F.count(F.lit(1)).alias("user_count"), F.sum("age_int").alias("age_sum"),
                F.count("age_int").alias("age_n"), F.grouping_id().alias("gid")))
    set_name = F.lit(None).cast("string")
    for name, keys in reversed(list(SETS.items())):
        set_name = F.when(F.col("gid") == _gid(keys), F.lit(name)).otherwise(set_name)
    return agg.withColumn("grouping", set_name).drop("gid")


def reports_from_counts(counts: DataFrame, countries: DataFrame, width: int = 5) -> dict[str, DataFrame]:
    """The dashboard's reports, derived from ``report_counts`` output."""
    def part(name):
        return counts.where(F.col("grouping") == name)

    ng = (part("nationality_gender").where(F.col("nationality").isNotNull() & F.col("gender").isNotNull())
          .select("nationality", "gender", "user_count").orderBy("nationality", "gender"))
    domains = (part("email_domain").where(F.col("email_domain").isNotNull())
               .select("email_domain", "user_count"))
    country = (part("country").where(F.col("country").isNotNull()).select("country", "user_count"))
    nat = (part("nationality").where(F.col("nationality").isNotNull()).select("nationality", "user_count"))
    bins = (part("age_bin").where(F.col("bin_start").isNotNull())
            .select("bin_start", (F.col("bin_start") + width).alias("bin_end"), "user_count")
            .orderBy("bin_start"))
    # A global aggregate over the (at most one) grand-total row, so an empty
    # collection still gives one row: NULL average, zero ages.
    avg = part("all").agg((F.sum("age_sum") / F.sum("age_n")).alias("avg_age"),
                          F.coalesce(F.sum("age_n"), F.lit(0)).cast("bigint").alias("user_count"))
    dim = countries.select("name", "iso_a3")
    country_map = (dim.join(country, dim["name"] == country["country"], "left")
                   .select("name", "iso_a3", "user_count"))
    return {
        "nationality_gender_counts": ng,
        "email_domain_counts": domains.orderBy(F.desc("user_count"), "email_domain"),
        "top_email_domains": domains.orderBy(F.desc("user_count"), "email_domain").limit(10),
        "country_counts": country.orderBy(F.desc("user_count"), "country"),
        "nationality_counts": nat.orderBy(F.desc("user_count"), "nationality"),
        "age_histogram": bins,
        "average_age": avg,
        "country_coverage": country_map,
    }


def refresh_reports(spark: SparkSession, docs: DataFrame, countries: DataFrame,
                    out: str | None = None, width: int = 5) -> dict[str, DataFrame]:
    """Compute every report from one snapshot; with ``out``, store each as ``out/<report>``."""
    shared_dir(spark)
    counts = report_counts(docs, width).checkpoint(eager=True)
    reports = reports_from_counts(counts, countries, width)
    if out:
        for name, df in reports.items():
            write_table(df, f"{out}/{name}")
    return reports


def dashboard_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The dashboard's chart data in one long table: (chart, label, series, user_count, value)."""
    def rows(df, chart, label, series=None, count="user_count", value=None):
        return df.select(F.lit(chart).alias("chart"), F.col(label).cast("string").alias("label"),
                         (F.col(series).cast("string") if series else F.lit(None).cast("string")).alias("series"),
                         F.col(count).cast("bigint").alias("user_count"),
                         (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"))
    avg = reports["average_age"].select(F.lit(None).cast("string").alias("label"), "user_count", "avg_age")
    return (rows(reports["nationality_gender_counts"], "nationality_gender", "nationality", "gender")
            .unionByName(rows(reports["top_email_domains"], "top_email_domains", "email_domain"))
            .unionByName(rows(reports["age_histogram"], "age_histogram", "bin_start", "bin_end"))
            .unionByName(rows(reports["country_coverage"], "country_map", "name", "iso_a3"))
            .unionByName(rows(avg, "average_age", "label", value="avg_age")))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh: the four charts and the map, stored, and returned as one long table."""
    out = run_dir(spark, "dashboard_refresh")
    reports = refresh_reports(spark, read_documents(spark, folder), read_country_codes(spark, folder), out)
    return dashboard_rows({k: spark.read.parquet(f"{out}/{k}") for k in reports})



# Reference SQL (DuckDB dialect) for one refresh, in the long format of ``dashboard_rows``.
_READ_AGES = """(SELECT *, CASE WHEN regexp_matches(age, '^\\s*[+-]?[0-9]+\\s*$')
        THEN TRY_CAST(regexp_replace(age, '\\s', '', 'g') AS INTEGER) END AS age_int
   FROM profile_documents)"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'nationality_gender' AS chart, nationality AS label, gender AS series,
       count(*) AS user_count, CAST(NULL AS DOUBLE) AS value
FROM profile_documents WHERE nationality IS NOT NULL AND gender IS NOT NULL GROUP BY nationality, gender
UNION ALL
SELECT * FROM (SELECT 'top_email_domains', email_domain, CAST(NULL AS VARCHAR), count(*), CAST(NULL AS DOUBLE)
  FROM profile_documents WHERE email_domain IS NOT NULL GROUP BY email_domain
  ORDER BY count(*) DESC, email_domain LIMIT 10)
UNION ALL
SELECT 'age_histogram', CAST(CAST(floor(age_int / 5.0) * 5 AS BIGINT) AS VARCHAR),
       CAST(CAST(floor(age_int / 5.0) * 5 + 5 AS BIGINT) AS VARCHAR), count(*), CAST(NULL AS DOUBLE)
FROM {_READ_AGES} WHERE age_int IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'country_map', w.name, w.iso_a3, c.n, CAST(NULL AS DOUBLE)
FROM world_countries w LEFT JOIN (SELECT country, count(*) AS n FROM profile_documents
  WHERE country IS NOT NULL GROUP BY country) c ON w.name = c.country
UNION ALL
SELECT 'average_age', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), count(age_int), avg(age_int)
FROM {_READ_AGES}"""

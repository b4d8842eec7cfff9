"""Demographic reports over stored analytics rows.

All reports count rows, not people: repeated documents count again.  Group
keys compare exactly (case, spaces and Unicode as stored).  A NULL key is
left out of a report on that key, while "" counts as a value.  Every report
is a partial (map-side) aggregation followed by one shuffle of the partial
counts, so a hot key costs one row per map task, not its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions.ages import age_bin_start, read_age
from userlens.session import is_small, sized_broadcast

# Country dimensions are about 250 rows in practice; the bound guards the broadcast.
DIMENSION_BROADCAST_ROWS = 100_000


def nationality_gender_counts(rows: DataFrame) -> DataFrame:
    """(nationality, gender, user_count) for every pair that occurs, ordered by both keys."""
    return (rows.where(F.col("nationality").isNotNull() & F.col("gender").isNotNull())
            .groupBy("nationality", "gender").agg(F.count(F.lit(1)).alias("user_count"))
            .orderBy("nationality", "gender"))


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """(column, user_count) over non-NULL values, most frequent first, ties by value."""
    return (rows.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("user_count"))
            .orderBy(F.desc("user_count"), F.asc(column)))


def email_domain_counts(rows: DataFrame) -> DataFrame:
    return value_counts(rows, "email_domain")


def top_email_domains(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most common domains; a domain tied with the k-th but sorting after it is cut."""
    return email_domain_counts(rows).limit(k)


def country_counts(rows: DataFrame) -> DataFrame:
    return value_counts(rows, "country")


def nationality_counts(rows: DataFrame) -> DataFrame:
    """Rows per nationality; rows with a NULL gender are counted too."""
    return value_counts(rows, "nationality")


def country_coverage(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Every dimension country with its code and user count (NULL, not 0, without users).

    User rows are first reduced to countries that the dimension names (a
    semi-join against the broadcast names), so the counts that meet the
    dimension are no more numerous than its rows.
    """
    dim = countries.select("name", "iso_a3")
    names = dim.select("name").distinct()
    bounded = is_small(names, DIMENSION_BROADCAST_ROWS)
    if bounded:
        names = F.broadcast(names)
    counts = (rows.select("country").where(F.col("country").isNotNull())
              .join(names, F.col("country") == F.col("name"), "left_semi")
              .groupBy("country").agg(F.count(F.lit(1)).alias("user_count")))
    if bounded:
        # At most one count per dimension name survives the semi-join.
        counts = F.broadcast(counts)
    return (dim.join(counts, dim["name"] == counts["country"], "left")
            .select(dim["name"], dim["iso_a3"], counts["user_count"]))


def unmatched_countries(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Country counts whose country equals no dimension name, most frequent first."""
    names = sized_broadcast(countries.select("name").distinct(), DIMENSION_BROADCAST_ROWS)
    counts = (rows.select("country").where(F.col("country").isNotNull())
              .join(names, F.col("country") == F.col("name"), "left_anti")
              .groupBy("country").agg(F.count(F.lit(1)).alias("user_count")))
    return counts.orderBy(F.desc("user_count"), F.asc("country"))


def age_histogram(rows: DataFrame, width: int = 5) -> DataFrame:
    """(bin_start, bin_end, user_count) for each non-empty bin [start, start + width)."""
    start = age_bin_start(read_age(F.col("age")), width)
    return (rows.select(start.alias("bin_start")).where(F.col("bin_start").isNotNull())
            .groupBy("bin_start").agg(F.count(F.lit(1)).alias("user_count"))
            .select("bin_start", (F.col("bin_start") + width).alias("bin_end"), "user_count")
            .orderBy("bin_start"))


def age_histogram_by_gender(rows: DataFrame, width: int = 5) -> DataFrame:
    """Age bins split by gender; rows with a NULL gender are left out."""
    start = age_bin_start(read_age(F.col("age")), width)
    return (rows.where(F.col("gender").isNotNull())
            .select("gender", start.alias("bin_start")).where(F.col("bin_start").isNotNull())
            .groupBy("gender", "bin_start").agg(F.count(F.lit(1)).alias("user_count"))
            .select("gender", "bin_start", (F.col("bin_start") + width).alias("bin_end"), "user_count")
            .orderBy("gender", "bin_start"))


def average_age(rows: DataFrame) -> DataFrame:
    """One row: mean of the ages that read as integers, and how many there are."""
    age = read_age(F.col("age"))
    return rows.select(age.alias("a")).agg(F.avg("a").alias("avg_age"),
                                          F.count("a").alias("user_count"))


def average_age_by(rows: DataFrame, key: str) -> DataFrame:
    """Per non-NULL ``key``: mean readable age and how many ages read (0 and NULL when none)."""
    age = read_age(F.col("age"))
    return (rows.where(F.col(key).isNotNull()).select(key, age.alias("a"))
            .groupBy(key).agg(F.avg("a").alias("avg_age"), F.count("a").alias("user_count"))
            .orderBy(key))


def gender_share_by_nationality(rows: DataFrame) -> DataFrame:
    """Per nationality and gender, the row count and its share of the nationality's rows."""
    counts = (rows.where(F.col("nationality").isNotNull() & F.col("gender").isNotNull())
              .groupBy("nationality", "gender").agg(F.count(F.lit(1)).alias("user_count")))
    total = F.sum("user_count").over(Window.partitionBy("nationality"))
    return (counts.withColumn("share", F.col("user_count") / total)
            .orderBy("nationality", "gender"))


def top_domains_by_nationality(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k most common domains per nationality, ranked 1..k without gaps.

    The rank filter lets Spark keep only the top k per nationality in each
    task before the shuffle (a window group limit), so a nationality with
    very many domains never lands whole in one task.
    """
    counts = (rows.where(F.col("nationality").isNotNull() & F.col("email_domain").isNotNull())
              .groupBy("nationality", "email_domain").agg(F.count(F.lit(1)).alias("user_count")))
    w = Window.partitionBy("nationality").orderBy(F.desc("user_count"), F.asc("email_domain"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("nationality", F.col("rank").cast("int").alias("rank"), "email_domain", "user_count")
            .orderBy("nationality", "rank"))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Content groups of two or more documents (NULL equals NULL), ids ignored."""
    content = ["gender", "full_name", "adresse", "email_domain", "username", "age", "nationality",
               "country"]
    return (docs.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("doc_count"), F.min("doc_id").alias("first_doc_id"))
            .where(F.col("doc_count") >= 2))


def approx_age_quantiles(rows: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate age quantiles (rank error at most n / accuracy); no rows when no age reads."""
    age = read_age(F.col("age"))
    qs = list(quantiles)
    agg = rows.select(age.alias("a")).where(F.col("a").isNotNull()).agg(
        F.percentile_approx("a", qs, accuracy).alias("ages"), F.count(F.lit(1)).alias("n"))
    return (agg.where(F.col("n") > 0)
            .select(F.posexplode("ages").alias("i", "age"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("age").cast("bigint").alias("age")))


def approx_top_domains(rows: DataFrame, min_share: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """Heavy-hitter domains (at least ``min_share`` of rows) with approximate counts.

    One pass builds a mergeable frequent-items sketch per task and merges
    them; no per-domain shuffle happens.  Estimates carry an error of a few
    hundredths of a percent of the rows at the default size, so candidates are
    cut halfway between ``0.9 * min_share`` and ``min_share``.
    """
    k = int(1.0 / (0.95 * min_share)) + 1
    domains = rows.select("email_domain").where(F.col("email_domain").isNotNull())
    sketch = domains.agg(
        F.expr(f"approx_top_k(email_domain, {k}, {max_items})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (sketch.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("email_domain"), F.col("t.count").cast("bigint").alias("user_count"), "n")
            .where(F.col("user_count") >= F.col("n") * (0.95 * min_share))
            .select("email_domain", "user_count")
            .orderBy(F.desc("user_count"), F.asc("email_domain")))

"""Report jobs over the stored analytics collection (``profile_documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlens.operators import reports as R
from userlens.operators.countries import documents_with_country, reconciled_countries
from userlens.schemas import DOCUMENT_SCHEMA
from userlens.session import run_dir
from userlens.sinks.tables import write_table
from userlens.sources.tables import read_country_codes, read_documents


def load_profile_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored collection with its fixed schema, unfiltered."""
    return read_documents(spark, folder)


def load_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Country names and three-letter codes for the map."""
    return read_country_codes(spark, folder)


def nationality_gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles per (nationality, gender) pair, for the grouped bar chart."""
    return R.nationality_gender_counts(read_documents(spark, folder))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles per email domain, most frequent first."""
    return R.email_domain_counts(read_documents(spark, folder))


def top_email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common email domains, for the domain bar chart."""
    return R.top_email_domains(read_documents(spark, folder))


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles per country name, most frequent first."""
    return R.country_counts(read_documents(spark, folder))


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension country with its code and user count (NULL without users), for the map."""
    return R.country_coverage(read_documents(spark, folder), read_country_codes(spark, folder))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """User countries that match no dimension name, so the map's losses are visible."""
    return R.unmatched_countries(read_documents(spark, folder), read_country_codes(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readable ages in bins of width 5, for the age histogram."""
    return R.age_histogram(read_documents(spark, folder))


def age_histogram_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Age bins of width 5 split by gender."""
    return R.age_histogram_by_gender(read_documents(spark, folder))


def nationality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles per nationality, whatever the gender."""
    return R.nationality_counts(read_documents(spark, folder))


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the mean readable age and how many ages read."""
    return R.average_age(read_documents(spark, folder))


def average_age_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean readable age and counted ages per nationality."""
    return R.average_age_by(read_documents(spark, folder), "nationality")


def average_age_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean readable age and counted ages per gender."""
    return R.average_age_by(read_documents(spark, folder), "gender")


def gender_share_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Each gender's share of the stored profiles of a nationality."""
    return R.gender_share_by_nationality(read_documents(spark, folder))


def top_domains_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """The three most common email domains within each nationality."""
    return R.top_domains_by_nationality(read_documents(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeating the same content under different ids (at-least-once appends)."""
    return R.duplicate_documents(read_documents(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the readable ages."""
    return R.approx_age_quantiles(read_documents(spark, folder))


def approx_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Email domains holding at least 1% of stored profiles, with approximate counts."""
    return R.approx_top_domains(read_documents(spark, folder))


def reconcile_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Users per country with the dimension country that each name means, other spellings included."""
    return reconciled_countries(read_documents(spark, folder), read_country_codes(spark, folder))


def backfill_document_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the collection with the country of older documents filled in from their address."""
    path = f"{run_dir(spark, 'backfill_document_country')}/profile_documents"
    write_table(documents_with_country(read_documents(spark, folder), read_country_codes(spark, folder)), path)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)


# Reference SQL (DuckDB dialect) over the same tables, one statement per report.
# An age reads when its trimmed text is an optional sign and decimal digits.
_AGES = """(SELECT *, CASE WHEN regexp_matches(age, '^\\s*[+-]?[0-9]+\\s*$')
        THEN TRY_CAST(regexp_replace(age, '\\s', '', 'g') AS INTEGER) END AS age_int
   FROM profile_documents)"""

LOAD_PROFILE_SNAPSHOT_SQL = """
SELECT doc_id, id, gender, full_name, adresse, email_domain, username, age, nationality, country
FROM profile_documents"""

LOAD_COUNTRY_DIMENSION_SQL = "SELECT name, iso_a3 FROM world_countries"

NATIONALITY_GENDER_COUNTS_SQL = """
SELECT nationality, gender, count(*) AS user_count FROM profile_documents
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY nationality, gender ORDER BY nationality, gender"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT email_domain, count(*) AS user_count FROM profile_documents
WHERE email_domain IS NOT NULL GROUP BY email_domain ORDER BY user_count DESC, email_domain"""

TOP_EMAIL_DOMAINS_SQL = EMAIL_DOMAIN_COUNTS_SQL + " LIMIT 10"

COUNTRY_COUNTS_SQL = """
SELECT country, count(*) AS user_count FROM profile_documents
WHERE country IS NOT NULL GROUP BY country ORDER BY user_count DESC, country"""

NATIONALITY_COUNTS_SQL = """
SELECT nationality, count(*) AS user_count FROM profile_documents
WHERE nationality IS NOT NULL GROUP BY nationality ORDER BY user_count DESC, nationality"""

COUNTRY_COVERAGE_SQL = """
SELECT w.name, w.iso_a3, c.user_count
FROM world_countries w
LEFT JOIN (SELECT country, count(*) AS user_count FROM profile_documents
           WHERE country IS NOT NULL GROUP BY country) c ON w.name = c.country"""

UNMATCHED_COUNTRIES_SQL = """
SELECT country, count(*) AS user_count FROM profile_documents
WHERE country IS NOT NULL AND country NOT IN (SELECT name FROM world_countries)
GROUP BY country ORDER BY user_count DESC, country"""

AGE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(age_int / 5.0) * 5 AS BIGINT) AS bin_start,
       CAST(floor(age_int / 5.0) * 5 + 5 AS BIGINT) AS bin_end,
       count(*) AS user_count
FROM {_AGES} WHERE age_int IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""

AGE_HISTOGRAM_BY_GENDER_SQL = f"""
SELECT gender, CAST(floor(age_int / 5.0) * 5 AS BIGINT) AS bin_start,
       CAST(floor(age_int / 5.0) * 5 + 5 AS BIGINT) AS bin_end,
       count(*) AS user_count
FROM {_AGES} WHERE age_int IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2"""

AVERAGE_AGE_SQL = f"SELECT avg(age_int) AS avg_age, count(age_int) AS user_count FROM {_AGES}"

AVERAGE_AGE_BY_NATIONALITY_SQL = f"""
SELECT nationality, avg(age_int) AS avg_age, count(age_int) AS user_count
FROM {_AGES} WHERE nationality IS NOT NULL GROUP BY nationality"""

AVERAGE_AGE_BY_GENDER_SQL = f"""
SELECT gender, avg(age_int) AS avg_age, count(age_int) AS user_count
FROM {_AGES} WHERE gender IS NOT NULL GROUP BY gender"""

GENDER_SHARE_BY_NATIONALITY_SQL = """
SELECT nationality, gender, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY nationality) AS share
FROM profile_documents WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY nationality, gender"""

TOP_DOMAINS_BY_NATIONALITY_SQL = """
SELECT nationality, CAST(rank AS INTEGER) AS rank, email_domain, user_count FROM (
  SELECT nationality, email_domain, count(*) AS user_count,
         row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, email_domain) AS rank
  FROM profile_documents WHERE nationality IS NOT NULL AND email_domain IS NOT NULL
  GROUP BY nationality, email_domain) t
WHERE rank <= 3"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT gender, full_name, adresse, email_domain, username, age, nationality, country,
       count(*) AS doc_count, min(doc_id) AS first_doc_id
FROM profile_documents
GROUP BY gender, full_name, adresse, email_domain, username, age, nationality, country
HAVING count(*) >= 2"""

BACKFILL_DOCUMENT_COUNTRY_SQL = """
WITH known AS (SELECT country AS name FROM profile_documents WHERE country <> '' UNION SELECT name FROM world_countries WHERE name <> '')
SELECT doc_id, id, gender, full_name, adresse, email_domain, username, age, nationality, CASE WHEN country IS NOT NULL THEN country ELSE
  (SELECT max_by(name, length(name)) FROM known WHERE adresse = name OR starts_with(adresse, name || ' ')) END AS country
FROM profile_documents"""

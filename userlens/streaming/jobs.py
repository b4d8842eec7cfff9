"""Streaming jobs over a folder of tables: each drains the topic and returns what it stored.

Every job reads ``profile_messages`` of ``folder`` as a stream, runs until
the topic is drained (``availableNow``), and keeps its tables and its
checkpoint together in a fresh run folder under the session's shared
checkpoint folder.  Pass ``trigger`` (for example ``"10 seconds"``) to run
continuously instead; the same sinks and checkpoints then resume after a
stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.operators.report_counts import nationality_ages
from userlens.plans import messages as _batch
from userlens.session import run_dir
from userlens.sources.tables import read_country_codes, read_erasure_requests, table_path
from userlens.streaming import live
from userlens.streaming.ingest import ProfileIngest, run_to_end
from userlens.streaming.source import read_message_stream


def topic_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The folder's topic table as a stream."""
    return read_message_stream(spark, table_path(folder, "profile_messages"), **kw)


def run_ingest(spark: SparkSession, folder: str, name: str, **targets) -> ProfileIngest:
    """Drain the topic through a ``ProfileIngest``; its tables are also created in the
    session catalog, in a namespace named after the run folder."""
    base = run_dir(spark, name)
    targets.setdefault("namespace", "userlens_" + base.rsplit("-", 1)[-1])
    job = ProfileIngest(base, **targets)
    run_to_end(job.start(topic_stream(spark, folder), f"{base}/checkpoint"))
    return job


def ingest_secure_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream into the keyed secure table (upserts on id); return the table."""
    return run_ingest(spark, folder, "ingest_secure_profiles", analytics=False).read_secure(spark)


def ingest_analytics_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream into the analytics collection (one folder per batch); return it."""
    return run_ingest(spark, folder, "ingest_analytics_profiles", secure=False).read_analytics(spark)


def ingest_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """One stream into both tables; return the analytics collection."""
    return run_ingest(spark, folder, "ingest_fanout").read_analytics(spark)


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print each micro-batch's secure rows (hashed contact fields); return what was shown."""
    job = run_ingest(spark, folder, "console_preview", secure=False, analytics=False, console_rows=20)
    return job.read_preview(spark)


def ingest_with_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest that drops erased people before writing; erasure requests are re-read every batch."""
    job = run_ingest(spark, folder, "ingest_with_erasure",
                     erasure_requests=lambda s: read_erasure_requests(s, folder))
    return job.read_analytics(spark)


def stream_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records to the analytics table, rejected ones to quarantine; return the quarantine."""
    job = run_ingest(spark, folder, "stream_validation_quarantine", secure=False, validate=True)
    return job.read_quarantine(spark)


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out ingest that stores one metrics row per micro-batch; return their sums."""
    job = run_ingest(spark, folder, "stream_metrics", metrics=True)
    return job.read_metrics(spark).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "accepted", "rejected")])


def validated_consumer_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole consumer: valid records to both profile tables, rejected ones to quarantine, counts kept current.

    Returns the stored users and average age per nationality.
    """
    job = run_ingest(spark, folder, "validated_consumer_run", validate=True, metrics=True, reports=True)
    return nationality_ages(job.report_counts.read(spark))


def erase_ingested_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then take the people named in erasure requests out of everything stored; return the secure table."""
    job = run_ingest(spark, folder, "erase_ingested_subjects", reports=True)
    job.erase(spark, read_erasure_requests(spark, folder))
    return job.read_secure(spark)


def _live(spark: SparkSession, name: str):
    base = run_dir(spark, name)
    return base, f"{base}/checkpoint"


def stream_user_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person seen on the stream: first broker time and distinct records."""
    base, ckpt = _live(spark, "stream_user_registry")
    query, table = live.start_user_registry(topic_stream(spark, folder), base, ckpt)
    run_to_end(query)
    return live.user_registry(spark, table)


def ingest_volume_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered per UTC hour of broker time, late rows included."""
    base, ckpt = _live(spark, "ingest_volume_windows")
    query, table = live.start_volume_windows(topic_stream(spark, folder), base, ckpt)
    run_to_end(query)
    return table.read(spark)


def stream_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The live top-ten email domains over all records streamed, stored after each batch."""
    base, ckpt = _live(spark, "stream_top_domains")
    query, table = live.start_top_domains(topic_stream(spark, folder), base, ckpt)
    run_to_end(query)
    return table.newest(spark)


def live_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Live dashboard reports; returns the newest stored snapshot of every chart."""
    base, ckpt = _live(spark, "live_reports")
    query, table = live.start_live_reports(topic_stream(spark, folder),
                                           read_country_codes(spark, folder), base, ckpt)
    run_to_end(query)
    return table.newest(spark)


def live_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The live map: every dimension country with its users so far, NULL without any."""
    return live_reports(spark, folder).where("chart = 'country_map'").select(
        F.col("label").alias("name"), F.col("series").alias("iso_a3"), "user_count")


# Reference SQL (DuckDB dialect): what each drained stream must have stored.

INGEST_SECURE_PROFILES_SQL = _batch.SECURE_PROFILES_SQL
INGEST_ANALYTICS_PROFILES_SQL = _batch.ANALYTICS_PROFILES_SQL
INGEST_FANOUT_SQL = _batch.ANALYTICS_PROFILES_SQL
CONSOLE_PREVIEW_SQL = _batch.SECURE_PROFILES_SQL
STREAM_VALIDATION_QUARANTINE_SQL = _batch.QUARANTINE_REJECTS_SQL
STREAM_METRICS_SQL = _batch.INGEST_METRICS_SQL
STREAM_USER_REGISTRY_SQL = _batch.STREAM_USER_REGISTRY_SQL

INGEST_WITH_ERASURE_SQL = f"""
SELECT * FROM ({_batch.ANALYTICS_PROFILES_SQL}) a
WHERE a.username IS NULL OR lower(trim(a.username)) NOT IN
  (SELECT lower(trim(username)) FROM erasure_requests WHERE username IS NOT NULL)"""

ERASE_INGESTED_SUBJECTS_SQL = INGEST_WITH_ERASURE_SQL.replace(_batch.ANALYTICS_PROFILES_SQL, _batch.SECURE_PROFILES_SQL)

VALIDATED_CONSUMER_RUN_SQL = f"""
SELECT nat AS nationality, count(*) AS user_count, avg(CAST(dob_age AS INTEGER)) AS avg_age
FROM (SELECT DISTINCT topic, "partition", "offset", nat, dob_age FROM {_batch.VALIDATED_RECORDS} WHERE len(reasons) = 0)
WHERE nat IS NOT NULL GROUP BY nat"""

LIVE_COUNTRY_COVERAGE_SQL = f"""
SELECT w.name, w.iso_a3, c.n AS user_count FROM world_countries w
LEFT JOIN (SELECT country, count(*) AS n FROM ({_batch.ANALYTICS_PROFILES_SQL}) GROUP BY country) c ON w.name = c.country"""

INGEST_VOLUME_WINDOWS_SQL = """
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS row_count
FROM profile_messages GROUP BY 1, 2"""

STREAM_TOP_DOMAINS_SQL = f"""
SELECT email_domain, count(*) AS user_count FROM ({_batch.ANALYTICS_PROFILES_SQL})
WHERE email_domain IS NOT NULL GROUP BY email_domain ORDER BY user_count DESC, email_domain LIMIT 10"""

_LIVE_ROWS = f"""(SELECT a.*, CASE WHEN regexp_matches(a.age, '^\\s*[+-]?[0-9]+\\s*$')
        THEN TRY_CAST(regexp_replace(a.age, '\\s', '', 'g') AS INTEGER) END AS age_int
   FROM ({_batch.ANALYTICS_PROFILES_SQL}) a)"""

LIVE_REPORTS_SQL = f"""
SELECT 'nationality_gender' AS chart, nationality AS label, gender AS series,
       count(*) AS user_count, CAST(NULL AS DOUBLE) AS value
FROM {_LIVE_ROWS} WHERE nationality IS NOT NULL AND gender IS NOT NULL GROUP BY nationality, gender
UNION ALL
SELECT * FROM (SELECT 'top_email_domains', email_domain, CAST(NULL AS VARCHAR), count(*), CAST(NULL AS DOUBLE)
  FROM {_LIVE_ROWS} WHERE email_domain IS NOT NULL GROUP BY email_domain
  ORDER BY count(*) DESC, email_domain LIMIT 10)
UNION ALL
SELECT 'age_histogram', CAST(CAST(floor(age_int / 5.0) * 5 AS BIGINT) AS VARCHAR),
       CAST(CAST(floor(age_int / 5.0) * 5 + 5 AS BIGINT) AS VARCHAR), count(*), CAST(NULL AS DOUBLE)
FROM {_LIVE_ROWS} WHERE age_int IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'country_map', w.name, w.iso_a3, c.n, CAST(NULL AS DOUBLE)
FROM world_countries w LEFT JOIN (SELECT country, count(*) AS n FROM {_LIVE_ROWS}
  WHERE country IS NOT NULL GROUP BY country) c ON w.name = c.country
UNION ALL
SELECT 'nationality_counts', nationality, CAST(NULL AS VARCHAR), count(*), CAST(NULL AS DOUBLE)
FROM {_LIVE_ROWS} WHERE nationality IS NOT NULL GROUP BY nationality
UNION ALL
SELECT 'average_age', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), count(age_int), avg(age_int)
FROM {_LIVE_ROWS}"""

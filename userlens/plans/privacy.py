"""Privacy jobs: erasure of people and columns, audits, encryption of the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.operators import privacy as P
from userlens.operators.messages import secure_profiles
from userlens.plans.dashboard import refresh_reports
from userlens.plans.messages import SECURE_PROFILES_SQL
from userlens.operators.parse import distinct_records, leaf, with_parsed
from userlens.operators.release import anonymous_release as release
from userlens.schemas import DOCUMENT_COLUMNS, POSITION
from userlens.session import run_dir
from userlens.sinks.tables import BatchTable, write_table
from userlens.sources.tables import (read_country_codes, read_documents, read_erasure_requests,
                                     read_messages, read_responses)


def rewrite_collection(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the new state of the collection and read it back from storage."""
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def erase_subjects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the collection without the documents of people named in erasure requests.

    The rewritten collection holds no erased row; the job never edits its
    input, so replacing the live collection with the output (and expiring
    the old files) completes the erasure.
    """
    out = out or run_dir(spark, "erase_subjects")
    kept = P.erase_subjects(read_documents(spark, folder), read_erasure_requests(spark, folder))
    return rewrite_collection(spark, kept.select(*DOCUMENT_COLUMNS), f"{out}/profile_documents")


def erase_columns(spark: SparkSession, folder: str, columns=P.DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Rewrite the collection without the chosen personal columns."""
    out = run_dir(spark, "erase_columns")
    return rewrite_collection(spark, P.erase_columns(read_documents(spark, folder), columns),
                              f"{out}/profile_documents")


def erasure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per erasure request, how many stored documents it matches (0 when none)."""
    return P.erasure_audit(read_documents(spark, folder), read_erasure_requests(spark, folder))


def erase_and_rebuild_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Erase, then rebuild every stored report from the erased collection.

    Returns the rebuilt users-by-nationality-and-gender report as stored.
    """
    out = run_dir(spark, "erase_and_rebuild_reports")
    kept = erase_subjects(spark, folder, out)
    refresh_reports(spark, kept, read_country_codes(spark, folder), f"{out}/reports")
    return spark.read.parquet(f"{out}/reports/nationality_gender_counts")


def encrypt_collection(spark: SparkSession, folder: str, key: bytes | str,
                       columns=P.DEFAULT_PERSONAL_COLUMNS, out: str | None = None) -> DataFrame:
    """Store the collection with the chosen columns encrypted; return the stored table."""
    out = out or run_dir(spark, "encrypt_columns")
    return rewrite_collection(spark, P.encrypt_columns(read_documents(spark, folder), key, columns),
                              f"{out}/profile_documents")


def rotate_collection_key(spark: SparkSession, encrypted: DataFrame, old_key: bytes | str,
                          new_key: bytes | str, path: str,
                          columns=P.DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Rewrite an encrypted collection under a new key; return the stored table."""
    return rewrite_collection(spark, P.rotate_key(encrypted, old_key, new_key, columns), path)


# Reference SQL (DuckDB dialect).  Usernames match with surrounding spaces and case ignored.
_KEPT = """(SELECT * FROM profile_documents d
   WHERE d.username IS NULL OR lower(trim(d.username)) NOT IN
     (SELECT lower(trim(username)) FROM erasure_requests WHERE username IS NOT NULL))"""

ERASE_SUBJECTS_SQL = f"""
SELECT doc_id, id, gender, full_name, adresse, email_domain, username, age, nationality, country
FROM {_KEPT}"""

ERASE_COLUMNS_SQL = """
SELECT doc_id, id, gender, email_domain, age, nationality, country FROM profile_documents"""

ERASURE_AUDIT_SQL = """
SELECT r.request_id, r.username, r.requested_at, CAST(coalesce(c.n, 0) AS BIGINT) AS matched_documents
FROM erasure_requests r
LEFT JOIN (SELECT lower(trim(username)) AS k, count(*) AS n FROM profile_documents
           WHERE username IS NOT NULL GROUP BY 1) c ON lower(trim(r.username)) = c.k"""

ERASE_AND_REBUILD_REPORTS_SQL = f"""
SELECT nationality, gender, count(*) AS user_count FROM {_KEPT}
WHERE nationality IS NOT NULL AND gender IS NOT NULL GROUP BY nationality, gender"""


def erased_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic positions of records whose people asked for erasure, with the request that names them."""
    rows = with_parsed(read_messages(spark, folder), isolate=True, leaves=["login.username"]).select(
        *POSITION, leaf("login.username").alias("username"))
    rows = rows.where(F.col("username").isNotNull())
    return P.erased_records(distinct_records(rows), read_erasure_requests(spark, folder)) \
            .select(*POSITION, "request_id")


ERASED_TOPIC_RECORDS_SQL = """
SELECT p.topic, p."partition", p."offset", min(r.request_id) AS request_id
FROM (SELECT DISTINCT topic, "partition", "offset",
        json_extract_string(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END,
                            '$.login.username') AS username
      FROM (SELECT *, TRY(decode(value)) AS t FROM profile_messages)) p
JOIN erasure_requests r ON lower(trim(p.username)) = lower(trim(r.username))
GROUP BY p.topic, p."partition", p."offset"
"""


def subject_access_lookup_by_username(spark: SparkSession, folder: str) -> DataFrame:
    """The secure rows of everybody named in a request, by username."""
    return P.subject_access_by_username(secure_profiles(read_messages(spark, folder)), read_erasure_requests(spark, folder))


SUBJECT_ACCESS_LOOKUP_BY_USERNAME_SQL = f"""
SELECT r.request_id, r.username AS requested_username, s.* FROM erasure_requests r
JOIN ({SECURE_PROFILES_SQL}) s ON lower(trim(r.username)) = lower(trim(s.username))"""


def subject_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Everything held under the username of each request, written for review and hand-over."""
    held = P.subject_data(read_responses(spark, folder), read_messages(spark, folder), read_documents(spark, folder),
                          read_erasure_requests(spark, folder))
    return rewrite_collection(spark, held, f"{run_dir(spark, 'subject_data_export')}/export")


def erase_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed responses without the profiles of erased people, so publishing them again brings nobody back."""
    kept = P.erase_from_responses(read_responses(spark, folder), read_erasure_requests(spark, folder))
    return rewrite_collection(spark, kept, f"{run_dir(spark, 'erase_landed_responses')}/api_responses")


def strengthen_stored_pseudonyms(spark: SparkSession, table: BatchTable, key: bytes, staged: str) -> DataFrame:
    """Replace the contact hashes of a stored secure table by keyed ones; return the table.

    ``staged`` is a new folder for the run.  To repeat a run that broke off,
    pass the same folder again: each hash is then replaced once, never twice.
    """
    table.rewrite(spark, lambda rows: P.strengthen_pseudonyms(rows, key), staged)
    return table.read(spark)


def anonymous_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Publish the collection without identifiers, everybody hidden among at least ``k`` people."""
    return rewrite_collection(spark, release(read_documents(spark, folder), k), f"{run_dir(spark, 'anonymous_release')}/released")


ANONYMOUS_RELEASE_SQL = """
WITH docs AS (
  SELECT doc_id, gender, nationality, email_domain, username,
    CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN try_cast(trim(age) AS INTEGER) END AS a
  FROM profile_documents),
bins AS (SELECT *, CAST(floor(a / 5.0) * 5 AS BIGINT) AS a5, CAST(floor(a / 20.0) * 20 AS BIGINT) AS a20 FROM docs),
p1 AS (SELECT gender, nationality, email_domain, a5 FROM bins GROUP BY ALL HAVING count(DISTINCT username) >= 5),
l1 AS (SELECT o.doc_id FROM bins o JOIN p1 p ON o.gender IS NOT DISTINCT FROM p.gender AND o.nationality IS NOT DISTINCT FROM p.nationality
       AND o.email_domain IS NOT DISTINCT FROM p.email_domain AND o.a5 IS NOT DISTINCT FROM p.a5),
r1 AS (SELECT * FROM bins WHERE doc_id NOT IN (SELECT doc_id FROM l1)),
p2 AS (SELECT gender, nationality, a5 FROM r1 GROUP BY ALL HAVING count(DISTINCT username) >= 5),
l2 AS (SELECT o.doc_id FROM r1 o JOIN p2 p ON o.gender IS NOT DISTINCT FROM p.gender AND o.nationality IS NOT DISTINCT FROM p.nationality
       AND o.a5 IS NOT DISTINCT FROM p.a5),
r2 AS (SELECT * FROM r1 WHERE doc_id NOT IN (SELECT doc_id FROM l2)),
p3 AS (SELECT gender, nationality, a20 FROM r2 GROUP BY ALL HAVING count(DISTINCT username) >= 5),
l3 AS (SELECT o.doc_id FROM r2 o JOIN p3 p ON o.gender IS NOT DISTINCT FROM p.gender AND o.nationality IS NOT DISTINCT FROM p.nationality
       AND o.a20 IS NOT DISTINCT FROM p.a20),
r3 AS (SELECT * FROM r2 WHERE doc_id NOT IN (SELECT doc_id FROM l3)),
p4 AS (SELECT gender, a20 FROM r3 GROUP BY ALL HAVING count(DISTINCT username) >= 5),
l4 AS (SELECT o.doc_id FROM r3 o JOIN p4 p ON o.gender IS NOT DISTINCT FROM p.gender AND o.a20 IS NOT DISTINCT FROM p.a20)
SELECT 1 AS level, gender, a5 AS age_from, a5 + 5 AS age_to, nationality, email_domain FROM bins WHERE doc_id IN (SELECT doc_id FROM l1)
UNION ALL SELECT 2, gender, a5, a5 + 5, nationality, NULL FROM bins WHERE doc_id IN (SELECT doc_id FROM l2)
UNION ALL SELECT 3, gender, a20, a20 + 20, nationality, NULL FROM bins WHERE doc_id IN (SELECT doc_id FROM l3)
UNION ALL SELECT 4, gender, a20, a20 + 20, NULL, NULL FROM bins WHERE doc_id IN (SELECT doc_id FROM l4)"""

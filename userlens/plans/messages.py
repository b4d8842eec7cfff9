"""Jobs over the profile topic (``profile_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.operators import messages as M
from userlens.operators import quality as Q
from userlens.operators.imputation import impute_missing_nationality as impute_nationality
from userlens.operators.drift import schema_drift
from userlens.operators.history import profile_versions
from userlens.operators.linking import link_duplicate_profiles as link_records
from userlens.operators.offsets import partition_losses
from userlens.operators.parse import distinct_records, leaf, with_parsed
from userlens.operators.projections import profile_fields
from userlens.operators.trend import nationality_trend as trend
from userlens.functions.ids import record_id
from userlens.schemas import (ANALYTICS_COLUMNS, POSITION, PROFILE_LEAVES, QUARANTINE_SCHEMA,
                              SECURE_COLUMNS)
from userlens.session import run_dir
from userlens.sinks.tables import BatchTable, SeenOffsets, newest_per_key, write_table
from userlens.sinks.topic import publish
from userlens.sources.tables import read_messages

METRICS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("rows_read", "accepted", "rejected")])
PEOPLE_SCHEMA = T.StructType(
    [T.StructField("login_uuid", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ANALYTICS_COLUMNS if c != "id"]
    + [T.StructField("last_seen", T.TimestampType()), T.StructField("last_partition", T.IntegerType()),
       T.StructField("last_offset", T.LongType()), T.StructField("record_count", T.LongType())])
PEOPLE_COLUMNS = ["login_uuid"] + [c for c in ANALYTICS_COLUMNS if c != "id"] + ["last_seen", "record_count"]


def parse_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The topic flattened: position and fifteen text leaves, one row per record."""
    return M.parse_profiles(read_messages(spark, folder))


def dedupe_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic with replayed deliveries removed, one row per position."""
    return M.dedupe_replayed_messages(read_messages(spark, folder))


def secure_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyed secure table: contact fields as SHA-256 pseudonyms, replay-stable ids."""
    return M.secure_profiles(read_messages(spark, folder))


def analytics_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the minimised analytics collection, with country and id."""
    return M.analytics_profiles(read_messages(spark, folder))


def nationality_gender_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Users by nationality and gender straight from the topic, each record once."""
    return M.nationality_gender_from_messages(read_messages(spark, folder))


def serialize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed profiles written back as JSON message values keyed by login uuid."""
    return M.serialize_profiles(read_messages(spark, folder))


def message_key_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Records and partitions per message key, exposing a constant key."""
    return M.message_key_distribution(read_messages(spark, folder))


def distinct_users_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people (login uuids) per nationality in the topic."""
    return M.distinct_users_by_nationality(read_messages(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people in the topic (HLL sketch)."""
    return M.approx_distinct_users(read_messages(spark, folder))


def approx_distinct_users_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per nationality (one HLL sketch each)."""
    return M.approx_distinct_users_by_nationality(read_messages(spark, folder))


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each record tagged valid or rejected, with the reasons."""
    return Q.validate_profiles(read_messages(spark, folder))


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile leaf: records in all, with it NULL, and with it empty."""
    return Q.field_completeness(read_messages(spark, folder))


def route_records(messages: DataFrame, quarantine_path: str, analytics_path: str,
                  secure_path: str | None = None) -> None:
    """Validate once; rejects go to the quarantine table, valid records to the profile tables.

    Records are parsed, tagged and projected before the single de-duplication
    shuffle; the result is persisted so all writes share one pass.
    """
    fields = profile_fields()
    names = [c for c in dict.fromkeys(SECURE_COLUMNS + ANALYTICS_COLUMNS) if c != "id"]
    tagged = Q.with_validation(messages).select(
        *POSITION, "timestamp", "valid", "reasons", *[fields[c].alias(c) for c in names])
    records = distinct_records(tagged).persist()
    try:
        write_table(Q.quarantine_rows(records), quarantine_path)
        valid = records.where(F.col("valid")).withColumn(
            "id", record_id(F.col("topic"), F.col("partition"), F.col("offset")))
        write_table(valid.select(*ANALYTICS_COLUMNS), analytics_path)
        if secure_path:
            write_table(valid.select(*SECURE_COLUMNS), secure_path)
    finally:
        records.unpersist()


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected records to a quarantine table and valid ones on; return the quarantine."""
    out = run_dir(spark, "quarantine_rejects")
    route_records(read_messages(spark, folder), f"{out}/quarantine", f"{out}/analytics_profiles",
                  f"{out}/secure_profiles")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, accepted and rejected, stored as a one-row metrics table."""
    out = run_dir(spark, "ingest_metrics")
    tagged = Q.with_validation(read_messages(spark, folder))
    write_table(Q.validation_counts(tagged), f"{out}/metrics")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics")


def merge_latest_profiles(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Merge the records of ``messages`` into the per-person table under ``path``; records merged before change nothing.

    Each merge stores one row per person it has new records of, and then the
    runs of offsets merged so far.  A merge that failed before that can simply
    be run again.  Readers get one row per person over all merges.
    """
    people, merged = BatchTable(f"{path}/people", PEOPLE_SCHEMA), SeenOffsets(f"{path}/merged_offsets")
    merge = max(merged.table.batch_ids(spark), default=-1) + 1
    new = merged.unseen(messages, merge)
    people.write_batch(M.latest_per_person(M.people_records(new)), merge)
    merged.add(messages, merge)
    return M.merge_people(people.read(spark))


def latest_profile_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per login uuid, merged into a stored per-person table."""
    return merge_latest_profiles(spark, read_messages(spark, folder), run_dir(spark, "latest_profile_per_user")).select(*PEOPLE_COLUMNS)


def topic_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records that each topic partition has lost or delivered again, by its offsets."""
    return partition_losses(read_messages(spark, folder))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per reason and hour of broker time."""
    return Q.reason_counts(read_messages(spark, folder))


def profile_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each person's profile with the time in which it was current, as a stored table."""
    path = f"{run_dir(spark, 'profile_change_history')}/profile_versions"
    write_table(profile_versions(M.people_records(read_messages(spark, folder))), path)
    return spark.read.parquet(path)


def nationality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """People of each nationality known at the end of each day, and how many of them were new."""
    return trend(M.people_records(read_messages(spark, folder)))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that the topic's profiles carry, declared or not."""
    return schema_drift(read_messages(spark, folder))


def rekey_messages(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Re-key every record by its own login uuid and write it to a message folder."""
    out = f"{run_dir(spark, 'rekey_messages')}/messages"
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rekeyed = M.rekey_messages(read_messages(spark, folder))
    spread = [F.col("source_partition"), F.col("source_offset")]
    publish(rekeyed.select("key", "value", F.lit("user_profiles").alias("topic"),
                           M.target_partition(F.col("key"), spread, n).alias("partition"),
                           "source_partition", "source_offset"),
            fmt="parquet", path=out, partitions=n)
    return (spark.read.parquet(out)
            .select("source_partition", "source_offset", "key", "value"))


def link_duplicate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group topic records of one person: shared uuid, email or phone, transitively."""
    parsed = with_parsed(read_messages(spark, folder), leaves=["login.uuid", "email", "phone"]).select(
        *POSITION, leaf("login.uuid").alias("login_uuid"),
        leaf("email").alias("email"), leaf("phone").alias("phone"))
    return link_records(distinct_records(parsed))


def impute_missing_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted nationality codes for records that lack one, trained on those that carry one."""
    return impute_nationality(read_messages(spark, folder))


def upsert_secure_profiles(messages: DataFrame, table: BatchTable, batch_id: int) -> DataFrame:
    """Merge the secure rows of ``messages`` into a secure table keyed on id.

    New ids are inserted and present ones overwritten; ``batch_id`` must grow
    with every merge (rewriting the same id replaces that merge).
    """
    table.write_batch(M.secure_profiles(messages), batch_id)
    return newest_per_key(table.read_batches(messages.sparkSession), ["id"])


# Reference SQL (DuckDB dialect) over the topic table.  A value is read when it
# is valid UTF-8 holding one JSON object; every leaf is read as text.
_OBJECTS = """(SELECT DISTINCT topic, "partition", "offset", "timestamp", key,
          CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o
   FROM (SELECT *, TRY(decode(value)) AS t FROM profile_messages))"""

def _leaf(path: str) -> str:
    """A text leaf: NULL when the JSON holds an object or array there."""
    return (f"CASE WHEN json_type(o, '$.{path}') IN ('OBJECT', 'ARRAY') THEN NULL "
            f"ELSE json_extract_string(o, '$.{path}') END")


PARSE_PROFILES_SQL = f"""
SELECT topic, "partition", "offset",
  {_leaf('gender')} AS gender,
  {_leaf('name.title')} AS name_title,
  {_leaf('name.first')} AS name_first,
  {_leaf('name.last')} AS name_last,
  {_leaf('location.country')} AS location_country,
  {_leaf('location.city')} AS location_city,
  {_leaf('location.postcode')} AS location_postcode,
  {_leaf('email')} AS email,
  {_leaf('login.uuid')} AS login_uuid,
  {_leaf('login.username')} AS login_username,
  {_leaf('dob.date')} AS dob_date,
  {_leaf('dob.age')} AS dob_age,
  {_leaf('phone')} AS phone,
  {_leaf('cell')} AS cell,
  {_leaf('nat')} AS nat,
  "timestamp", o
FROM {_OBJECTS}"""

_ROWS = f"""(SELECT *,
   md5(concat_ws(':', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR))) AS h
   FROM ({PARSE_PROFILES_SQL}))"""

_ID = "substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)"
_DOMAIN = "CASE WHEN email IS NULL THEN NULL ELSE string_split(email, '@')[-1] END"

SECURE_PROFILES_SQL = f"""
SELECT {_ID} AS id, gender, concat_ws(' ', name_first, name_last) AS full_name,
  concat_ws(' ', location_country, location_city, location_postcode) AS adresse,
  sha256(email) AS email, {_DOMAIN} AS email_domain, login_username AS username,
  dob_date AS date_of_birth, dob_age AS age, sha256(phone) AS phone, sha256(cell) AS cell,
  nat AS nationality
FROM {_ROWS}"""

ANALYTICS_PROFILES_SQL = f"""
SELECT gender, concat_ws(' ', name_first, name_last) AS full_name,
  concat_ws(' ', location_country, location_city, location_postcode) AS adresse,
  {_DOMAIN} AS email_domain, login_username AS username, dob_age AS age,
  nat AS nationality, location_country AS country, {_ID} AS id
FROM {_ROWS}"""

PARSE_PROFILES_COLUMNS_SQL = f"""
SELECT topic, "partition", "offset", gender, name_title, name_first, name_last, location_country,
  location_city, location_postcode, email, login_uuid, login_username, dob_date, dob_age, phone,
  cell, nat FROM ({PARSE_PROFILES_SQL})"""

NATIONALITY_GENDER_FROM_MESSAGES_SQL = f"""
SELECT nat AS nationality, gender, count(*) AS user_count FROM ({PARSE_PROFILES_SQL})
WHERE nat IS NOT NULL AND gender IS NOT NULL GROUP BY nat, gender"""

DISTINCT_USERS_BY_NATIONALITY_SQL = f"""
SELECT nat AS nationality, count(DISTINCT login_uuid) AS distinct_users FROM ({PARSE_PROFILES_SQL})
WHERE nat IS NOT NULL AND login_uuid IS NOT NULL GROUP BY nat"""

DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM profile_messages"""

MESSAGE_KEY_DISTRIBUTION_SQL = """
SELECT key, count(*) AS record_count, count(DISTINCT "partition") AS partition_count
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM profile_messages) GROUP BY key"""

LATEST_PROFILE_PER_USER_SQL = f"""
SELECT login_uuid, gender, full_name, adresse, email_domain, username, age, nationality, country,
       "timestamp" AS last_seen, record_count FROM (
  SELECT login_uuid, gender, concat_ws(' ', name_first, name_last) AS full_name,
    concat_ws(' ', location_country, location_city, location_postcode) AS adresse,
    {_DOMAIN} AS email_domain, login_username AS username, dob_age AS age, nat AS nationality,
    location_country AS country, "timestamp",
    row_number() OVER (PARTITION BY login_uuid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
    count(*) OVER (PARTITION BY login_uuid) AS record_count
  FROM ({PARSE_PROFILES_SQL}) WHERE login_uuid IS NOT NULL) t
WHERE rn = 1"""

STREAM_USER_REGISTRY_SQL = f"""
SELECT login_uuid, min("timestamp") AS first_seen, count(*) AS record_count
FROM ({PARSE_PROFILES_SQL}) WHERE login_uuid IS NOT NULL GROUP BY login_uuid"""

# Validation: a declared object field of another JSON type makes the record malformed.
_BAD_SHAPE = " OR ".join(
    [f"coalesce(json_type(o, '$.{f}') NOT IN ('OBJECT', 'NULL'), false)" for f in ("name", "location", "login", "dob")]
    + [f"coalesce(json_type(o, '$.{p}') IN ('OBJECT', 'ARRAY'), false)" for p, _ in PROFILE_LEAVES])
VALIDATED_RECORDS = f"""(SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN ['empty_payload']
    WHEN o IS NULL OR {_BAD_SHAPE} THEN ['malformed_json']
    ELSE list_filter([
      CASE WHEN login_username IS NULL THEN 'missing_username' END,
      CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'bad_email' END,
      CASE WHEN dob_age IS NULL OR NOT regexp_full_match(dob_age, '[0-9]+')
                OR NOT coalesce(TRY_CAST(dob_age AS BIGINT) BETWEEN 0 AND 130, false) THEN 'bad_age' END],
      lambda x: x IS NOT NULL) END AS reasons
  FROM (SELECT m.value, p.* FROM profile_messages m
        JOIN ({PARSE_PROFILES_SQL}) p USING (topic, "partition", "offset")))"""

VALIDATE_PROFILES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", len(reasons) = 0 AS valid, reasons FROM {VALIDATED_RECORDS}"""

QUARANTINE_REJECTS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", "timestamp", reasons FROM {VALIDATED_RECORDS} WHERE len(reasons) > 0"""

INGEST_METRICS_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE len(reasons) = 0) AS accepted,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected
FROM {VALIDATED_RECORDS}"""

FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, count(*) AS total, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} = '') AS empty_count FROM ({PARSE_PROFILES_SQL})"""
    for c in ("gender", "name_title", "name_first", "name_last", "location_country", "location_city",
              "location_postcode", "email", "login_uuid", "login_username", "dob_date", "dob_age",
              "phone", "cell", "nat"))

TOPIC_LOSS_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS record_count,
       max("offset") - min("offset") + 1 - count(*) AS missing_count,
       CAST(count(*) FILTER (WHERE "offset" > before + 1) AS BIGINT) AS gap_count, CAST(sum(n) - count(*) AS BIGINT) AS replayed_rows
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before
      FROM (SELECT topic, "partition", "offset", count(*) AS n FROM profile_messages GROUP BY ALL))
GROUP BY "partition", topic"""

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       reason, count(*) AS record_count
FROM (SELECT "timestamp", unnest(reasons) AS reason FROM ({QUARANTINE_REJECTS_SQL})) GROUP BY ALL"""

_PROFILE = "gender, full_name, adresse, email_domain, username, age, nationality, country"
PROFILE_CHANGE_HISTORY_SQL = f"""
WITH records AS (
  SELECT login_uuid, "timestamp", "partition", "offset", topic, struct_pack(gender := gender,
    full_name := concat_ws(' ', name_first, name_last),
    adresse := concat_ws(' ', location_country, location_city, location_postcode), email_domain := {_DOMAIN},
    username := login_username, age := dob_age, nationality := nat, country := location_country) AS profile
  FROM ({PARSE_PROFILES_SQL}) WHERE login_uuid IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w AS starts FROM records
  WINDOW w AS (PARTITION BY login_uuid ORDER BY "timestamp", "partition", "offset", topic)),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY login_uuid
    ORDER BY "timestamp", "partition", "offset", topic) AS INTEGER) AS version FROM marked),
versions AS (
  SELECT login_uuid, version, any_value(profile) AS profile, min("timestamp") AS valid_from, count(*) AS record_count
  FROM numbered GROUP BY login_uuid, version)
SELECT login_uuid, version, {', '.join(f'profile.{c}' for c in _PROFILE.split(', '))}, valid_from,
       lead(valid_from) OVER (PARTITION BY login_uuid ORDER BY version) AS valid_to, record_count
FROM versions"""

NATIONALITY_TREND_SQL = f"""
WITH records AS (SELECT *, CAST("timestamp" AS DATE) AS d FROM ({PARSE_PROFILES_SQL}) WHERE login_uuid IS NOT NULL),
days AS (SELECT DISTINCT d AS day FROM records),
held AS (SELECT day, login_uuid, min(d) AS since,
           arg_max(struct_pack(n := nat), struct_pack(a := "timestamp", b := "partition", c := "offset", e := topic)).n AS nationality
         FROM days JOIN records ON d <= day GROUP BY day, login_uuid)
SELECT day, nationality, count(*) AS user_count, count(*) FILTER (since = day) AS new_users
FROM held WHERE nationality IS NOT NULL GROUP BY day, nationality"""

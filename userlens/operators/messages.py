"""Topic-level operators: de-duplication, keys, serialisation and people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.functions.ids import record_id
from userlens.functions.profile_json import value_text
from userlens.operators.parse import distinct_records, leaf, leaf_columns, with_parsed
from userlens.operators.projections import profile_fields
from userlens.schemas import (ANALYTICS_COLUMNS, MESSAGE_SCHEMA, POSITION, PROFILE_SCHEMA,
                              SECURE_COLUMNS)


def position_id():
    """The record id column, derived from the position columns."""
    return record_id(F.col("topic"), F.col("partition"), F.col("offset"))


def dedupe_replayed_messages(messages: DataFrame) -> DataFrame:
    """Every column of each distinct record; copies at one position collapse to one row."""
    return distinct_records(messages).select(*[f.name for f in MESSAGE_SCHEMA.fields])


HASHED = ("email", "phone", "cell")


def _records_with(messages: DataFrame, names: list[str]) -> DataFrame:
    """Distinct records with the named table columns (all but ``id``) derived.

    Columns are derived before the shuffle, which then carries only them;
    pseudonyms travel as 32-byte digests and become hex text afterwards, and
    the id is derived from the position afterwards, once per record.  Shuffle
    files thus hold pseudonyms, never the plain contact fields.
    """
    fields = profile_fields()
    derived = [(F.unhex(fields[c]) if c in HASHED else fields[c]).alias(c) for c in names if c != "id"]
    rows = distinct_records(with_parsed(messages).select(*POSITION, *derived))
    return (rows.select(*POSITION, *[F.lower(F.hex(c)).alias(c) if c in HASHED else F.col(c)
                                     for c in names if c != "id"])
            .withColumn("id", position_id()).select(*names))


def secure_profiles(messages: DataFrame) -> DataFrame:
    """The keyed secure table rows, one per distinct record, contact fields hashed."""
    return _records_with(messages, SECURE_COLUMNS)


def analytics_profiles(messages: DataFrame) -> DataFrame:
    """The minimised analytics rows, one per distinct record."""
    return _records_with(messages, ANALYTICS_COLUMNS)


def serialize_profiles(messages: DataFrame) -> DataFrame:
    """JSON message value and key for each record whose value is a JSON object.

    The value holds the fifteen leaves in their nested shape, NULL leaves
    written as JSON null; the key is ``login.uuid`` as UTF-8 bytes.
    """
    parsed = with_parsed(messages)
    is_object = F.json_object_keys(value_text(F.col("value"))).isNotNull()
    def field(f):
        if isinstance(f.dataType, T.StructType):
            return F.struct(*[leaf(f"{f.name}.{c.name}").alias(c.name) for c in f.dataType.fields])
        return leaf(f.name)
    body = F.struct(*[field(f).alias(f.name) for f in PROFILE_SCHEMA.fields])
    rows = parsed.where(is_object).select(
        *POSITION,
        leaf("login.uuid").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"))
    return distinct_records(rows)


def message_key_distribution(messages: DataFrame) -> DataFrame:
    """Records and partitions per message key (bytes); NULL keys form one row."""
    keys = distinct_records(messages.select(*POSITION, "key"))
    return (keys.groupBy("key")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.countDistinct("partition").alias("partition_count"))
            .orderBy(F.desc("record_count"), F.asc_nulls_last("key")))


def rekey_messages(messages: DataFrame) -> DataFrame:
    """Records re-keyed by their own ``login.uuid``; the value is copied byte for byte."""
    rows = with_parsed(messages).select(
        *POSITION, leaf("login.uuid").cast("binary").alias("key"), "value")
    return distinct_records(rows).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "key", "value")


def target_partition(key, spread, partitions: int):
    """Partition for a re-keyed record: equal keys land together; NULL keys spread out."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))) \
            .otherwise(F.pmod(F.xxhash64(*spread), F.lit(partitions))).cast("int")


def people_records(messages: DataFrame) -> DataFrame:
    """Distinct records with a login uuid: position, time and analytics fields."""
    fields = profile_fields()
    keep = [c for c in ANALYTICS_COLUMNS if c != "id"]
    rows = with_parsed(messages, isolate=True).select(
        *POSITION, leaf("login.uuid").alias("login_uuid"), "timestamp",
        *[fields[c].alias(c) for c in keep]).where(F.col("login_uuid").isNotNull())
    return distinct_records(rows)


def latest_profile_per_user(messages: DataFrame) -> DataFrame:
    """One current profile per login uuid, from the topic's distinct records."""
    return latest_per_person(people_records(messages))


def latest_per_person(records: DataFrame) -> DataFrame:
    """One current profile per login uuid, from its latest record, with its record count.

    Latest means greatest broker timestamp, then partition, then offset.  A
    partial aggregate keeps one candidate per person per task, so a person
    with very many records never needs them all in one place.
    """
    keep = [c for c in ANALYTICS_COLUMNS if c != "id"]
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct(*keep, "timestamp", "partition", "offset"), order)
    return (records.groupBy("login_uuid")
            .agg(latest.alias("cur"), F.count(F.lit(1)).alias("record_count"))
            .select("login_uuid", *[F.col(f"cur.{c}").alias(c) for c in keep],
                    F.col("cur.timestamp").alias("last_seen"), "record_count",
                    F.col("cur.partition").alias("last_partition"),
                    F.col("cur.offset").alias("last_offset")))


def merge_people(rows: DataFrame) -> DataFrame:
    """One row per person from those of several batches, none of which shares a record with another.

    The newest profile wins (by last_seen, partition, offset) and record counts add up.
    """
    cols = [c for c in rows.columns if c not in ("login_uuid", "record_count")]
    order = F.struct("last_seen", "last_partition", "last_offset")
    return (rows.groupBy("login_uuid")
            .agg(F.max_by(F.struct(*cols), order).alias("cur"), F.sum("record_count").alias("record_count"))
            .select("login_uuid", *[F.col(f"cur.{c}").alias(c) for c in cols], "record_count"))


def distinct_users_by_nationality(messages: DataFrame) -> DataFrame:
    """Distinct login uuids per nationality (records with either NULL left out).

    Counting distinct people needs no record de-duplication: copies add no
    new uuid.
    """
    rows = with_parsed(messages, isolate=True, leaves=["nat", "login.uuid"]).select(
        leaf("nat").alias("nationality"), leaf("login.uuid").alias("login_uuid"))
    return (rows.where(F.col("nationality").isNotNull() & F.col("login_uuid").isNotNull())
            .groupBy("nationality").agg(F.countDistinct("login_uuid").alias("distinct_users"))
            .orderBy("nationality"))


def _hll_estimate(col: str, lg_k: int):
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def approx_distinct_users(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct login uuids from an HLL sketch (2**lg_k buckets).

    The default gives a relative standard error of about 0.8%.  Sketches are
    built per task and merged, so no uuid is shuffled; small counts are
    kept exactly by the sketch's list mode.
    """
    rows = with_parsed(messages, leaves=["login.uuid"]).select(leaf("login.uuid").alias("u"))
    return rows.agg(_hll_estimate("u", lg_k).alias("distinct_users"))


def approx_distinct_users_by_nationality(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct login uuids per nationality, one sketch per nationality."""
    rows = with_parsed(messages, isolate=True, leaves=["nat", "login.uuid"]).select(
        leaf("nat").alias("nationality"), leaf("login.uuid").alias("login_uuid"))
    return (rows.where(F.col("nationality").isNotNull() & F.col("login_uuid").isNotNull())
            .groupBy("nationality").agg(_hll_estimate("login_uuid", lg_k).alias("distinct_users"))
            .orderBy("nationality"))


def nationality_gender_from_messages(messages: DataFrame) -> DataFrame:
    """Analytics rows of the distinct records, counted by nationality and gender."""
    rows = with_parsed(messages, isolate=True, leaves=["nat", "gender"]).select(
        *POSITION, leaf("nat").alias("nationality"), leaf("gender").alias("gender"))
    rows = rows.where(F.col("nationality").isNotNull() & F.col("gender").isNotNull())
    return (distinct_records(rows).groupBy("nationality", "gender")
            .agg(F.count(F.lit(1)).alias("user_count")).orderBy("nationality", "gender"))


def parse_profiles(messages: DataFrame) -> DataFrame:
    """Position and the fifteen leaves, one row per distinct record."""
    return distinct_records(with_parsed(messages).select(*POSITION, *leaf_columns()))

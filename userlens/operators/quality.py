"""Validation, quarantine, metrics and field completeness of topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions.ages import is_plain_age
from userlens.functions.profile_json import malformed
from userlens.operators.parse import PARSED, distinct_records, leaf, leaf_shape_error, with_parsed
from userlens.schemas import LEAF_COLUMNS, POSITION, PROFILE_LEAVES

# Rejection reasons, in the order a record can report them.
REASONS = ["empty_payload", "malformed_json", "missing_username", "bad_email", "bad_age"]


def good_email(email: Column) -> Column:
    """Exactly one "@" with at least one character on each side."""
    return F.coalesce(email.rlike(r"^[^@]+@[^@]+$"), F.lit(False))


def rejection_reasons(value: Column | None = None, parsed: Column | None = None) -> Column:
    """Why a record is rejected, as an array in a fixed order; empty when valid.

    ``empty_payload`` for a NULL or zero-byte value; else ``malformed_json``
    for invalid UTF-8, anything but one JSON object, or a declared field of
    the wrong shape; else any of ``missing_username``, ``bad_email`` and
    ``bad_age`` (age text must be decimal digits with a value 0 to 130).
    """
    value = F.col("value") if value is None else value
    parsed = F.col(PARSED) if parsed is None else parsed
    empty = value.isNull() | (F.length(value) == 0)
    checks = F.array_compact(F.array(
        F.when(leaf("login.username").isNull(), F.lit("missing_username")),
        F.when(~good_email(leaf("email")), F.lit("bad_email")),
        F.when(~is_plain_age(leaf("dob.age")), F.lit("bad_age")),
    ))
    return (F.when(empty, F.array(F.lit("empty_payload")))
            .when(malformed(value, parsed, leaf_shape_error()), F.array(F.lit("malformed_json")))
            .otherwise(checks))


def with_validation(messages: DataFrame) -> DataFrame:
    """Add ``_profile``, ``reasons`` and ``valid`` to every input row."""
    parsed = with_parsed(messages)
    return (parsed.withColumn("reasons", rejection_reasons())
            .withColumn("valid", F.size("reasons") == 0))


def validate_profiles(messages: DataFrame) -> DataFrame:
    """(position, valid, reasons), one row per distinct record."""
    tagged = with_validation(messages).select(*POSITION, "valid", "reasons")
    return distinct_records(tagged)


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Rejected records: position, broker timestamp and reasons; never the payload."""
    return tagged.where(~F.col("valid")).select(*POSITION, "timestamp", "reasons")


def reason_counts(messages: DataFrame) -> DataFrame:
    """(window_start, window_end, reason, record_count): distinct rejected records per UTC hour and reason.

    A record with several reasons counts under each.  Valid records have none
    to explode; a filter would be pushed down and read each record again.
    """
    tagged = distinct_records(with_validation(messages).select(*POSITION, "timestamp", "reasons"))
    hour = F.window("timestamp", "1 hour")
    return (tagged.select(hour.alias("w"), F.explode("reasons").alias("reason")).groupBy("w", "reason")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reason", "record_count"))


def validation_counts(tagged: DataFrame) -> DataFrame:
    """One row: rows read, accepted and rejected (every row counts, replays included)."""
    return tagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("valid"), 1)).alias("accepted"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
    )


def field_completeness(messages: DataFrame) -> DataFrame:
    """Per parsed leaf: records in all, records with it NULL, records with it exactly "".

    Each record is reduced to two bit masks before records are de-duplicated,
    so the shuffle carries two integers per record instead of its text.
    """
    parsed = with_parsed(messages)
    null_bits = sum(F.when(leaf(p).isNull(), 1 << i).otherwise(0)
                    for i, (p, _) in enumerate(PROFILE_LEAVES))
    empty_bits = sum(F.when(leaf(p) == "", 1 << i).otherwise(0)
                     for i, (p, _) in enumerate(PROFILE_LEAVES))
    masks = distinct_records(parsed.select(*POSITION, null_bits.alias("nulls"), empty_bits.alias("empties")))
    sums = masks.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(F.shiftright("nulls", i).bitwiseAND(1)).alias(f"n{i}") for i in range(len(LEAF_COLUMNS))],
        *[F.sum(F.shiftright("empties", i).bitwiseAND(1)).alias(f"e{i}") for i in range(len(LEAF_COLUMNS))],
    )
    rows = F.array(*[F.struct(F.lit(name).alias("field"),
                              F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("null_count"),
                              F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("empty_count"))
                     for i, name in enumerate(LEAF_COLUMNS)])
    return (sums.select("total", F.explode(rows).alias("r"))
            .select("r.field", "total", "r.null_count", "r.empty_count"))

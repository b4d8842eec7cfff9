"""Pseudonymisation, encryption and erasure of personal data in stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions.crypto import aes_key, decrypt_text, encrypt_text, hmac_keys, keyed_pseudonym, reencrypt
from userlens.functions.ids import pseudonym
from userlens.functions.profile_json import value_text
from userlens.functions.result_text import result_at, without_results
from userlens.functions.text import subject_key
from userlens.operators.parse import leaf, with_parsed
from userlens.operators.responses import envelope, result_owners
from userlens.schemas import DOCUMENT_COLUMNS, POSITION
from userlens.session import is_small

HASHED = ("email", "phone", "cell")
DEFAULT_PERSONAL_COLUMNS = ("full_name", "adresse", "username")
# Erasure requests arrive by the thousand, not by the billion; above this the
# subject list (about 100 MB at the bound) is joined by shuffle instead.
SUBJECT_BROADCAST_ROWS = 1_000_000


def encrypt_columns(df: DataFrame, key: bytes | str,
                    columns: Iterable[str] = DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Replace each chosen column by its AES-GCM ciphertext (BINARY); column order kept."""
    chosen, key = set(columns), aes_key(df.sparkSession, key)
    return df.select(*[encrypt_text(F.col(c), key).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def decrypt_columns(df: DataFrame, key: bytes | str,
                    columns: Iterable[str] = DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Turn the chosen encrypted columns back into their text; fails on a wrong key."""
    chosen, key = set(columns), aes_key(df.sparkSession, key)
    return df.select(*[decrypt_text(F.col(c), key).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def rotate_key(df: DataFrame, old_key: bytes | str, new_key: bytes | str,
               columns: Iterable[str] = DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """Re-encrypt the chosen columns from ``old_key`` to ``new_key`` without a plain-text stage."""
    chosen, old, new = set(columns), aes_key(df.sparkSession, old_key), aes_key(df.sparkSession, new_key)
    return df.select(*[reencrypt(F.col(c), old, new).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def strengthen_pseudonyms(secure_rows: DataFrame, key: bytes) -> DataFrame:
    """Secure rows with their contact hashes replaced by keyed ones, which nobody can guess without the key.

    The plain contact data is not needed.  Equal contacts keep equal
    pseudonyms, NULL stays NULL and the hash of "" is replaced like any other.
    """
    pads = hmac_keys(secure_rows.sparkSession, key)
    return secure_rows.withColumns({c: keyed_pseudonym(F.col(c), pads) for c in HASHED})


def erase_columns(df: DataFrame, columns: Iterable[str] = DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    """The table without the chosen columns; rows unchanged."""
    return df.drop(*list(columns))


def subject_keys(requests: DataFrame) -> DataFrame:
    """Distinct matching keys of erasure requests (white space and case ignored; NULL dropped)."""
    return (requests.select(subject_key(F.col("username")).alias("subject"))
            .where(F.col("subject").isNotNull()).distinct())


def _bounded(df: DataFrame, max_rows: int = SUBJECT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    small = is_small(df, max_rows)
    return (F.broadcast(df) if small else df), small


def erase_subjects(rows: DataFrame, requests: DataFrame, username_col: str = "username") -> DataFrame:
    """Rows whose username matches no erasure request; rows with a NULL username stay.

    Repeated requests act once.  The subject list is broadcast when it is
    proven small, else shuffled; AQE splits a hot username on the row side.
    """
    subjects, _ = _bounded(subject_keys(requests))
    return rows.join(subjects, subject_key(F.col(username_col)) == F.col("subject"), "left_anti")


def without_blocked(rows: DataFrame, blocked: DataFrame, username_col: str = "username") -> DataFrame:
    """Rows whose username is none of the blocked ones, which ``subject_hash`` holds as SHA-256 of their matching keys."""
    known, _ = _bounded(blocked.select("subject_hash").distinct())
    return rows.join(known, F.sha2(subject_key(F.col(username_col)), 256) == F.col("subject_hash"), "left_anti")


def erasure_audit(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: request_id, username, requested_at and the documents it matches.

    Documents are first reduced to the requested subjects (semi-join), then
    counted; the counts are then at most one per subject.
    """
    subjects, small = _bounded(subject_keys(requests))
    counts = (rows.select(subject_key(F.col("username")).alias("subject"))
              .join(subjects, "subject", "left_semi")
              .groupBy("subject").agg(F.count(F.lit(1)).alias("matched_documents")))
    if small:
        counts = F.broadcast(counts)
    req = requests.withColumn("_subject", subject_key(F.col("username")))
    return (req.join(counts, req["_subject"] == counts["subject"], "left")
            .select("request_id", "username", "requested_at",
                    F.coalesce(F.col("matched_documents"), F.lit(0)).cast("bigint").alias("matched_documents")))


def subject_access(secure_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Secure rows whose hashed email equals the SHA-256 of a plain address in ``requested_email``.

    Repeated addresses act once, NULL ones match nothing.  The addresses are
    broadcast when they are proven few, else shuffled.
    """
    addresses = requests.select("requested_email").where(F.col("requested_email").isNotNull()).distinct()
    wanted, _ = _bounded(addresses.withColumn("_hash", pseudonym(F.col("requested_email"))))
    return (secure_rows.join(wanted, secure_rows["email"] == wanted["_hash"], "inner")
            .select("requested_email", *secure_rows.columns))


def subject_access_by_username(secure_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with the secure rows of its username, white space around it and case ignored.

    Repeated requests each get all rows; NULL usernames match nothing.
    """
    wanted = requests.select("request_id", F.col("username").alias("requested_username"),
                             subject_key(F.col("username")).alias("subject")).where(F.col("subject").isNotNull())
    wanted, _ = _bounded(wanted)
    return (secure_rows.join(wanted, subject_key(F.col("username")) == F.col("subject"))
            .select("request_id", "requested_username", *secure_rows.columns))


def erased_records(records: DataFrame, requests: DataFrame, username_col: str = "username") -> DataFrame:
    """Records whose username matches an erasure request, with the earliest matching request id.

    The inverse of ``erase_subjects``: what a purge of the topic's landing
    folder must remove.  Requests are reduced to one row per subject first.
    """
    keyed = (requests.select(subject_key(F.col("username")).alias("subject"), "request_id")
             .where(F.col("subject").isNotNull())
             .groupBy("subject").agg(F.min("request_id").alias("request_id")))
    subjects, _ = _bounded(keyed)
    return records.join(subjects, subject_key(F.col(username_col)) == F.col("subject"), "inner") \
                  .drop("subject")


def erase_from_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed responses in which every result of a person named in a request is the empty object.

    Positions stay, so no later profile becomes the first, which is the one
    that gets published.  All other text stays as it was.
    ``removed_profiles`` counts the emptied results; it is NULL for a body
    that is no JSON object with a ``results`` array, which stays as it is and
    may still name somebody.
    """
    named = erased_records(result_owners(responses).select("response_id", "position", "username"), requests)
    places = named.groupBy("response_id").agg(F.collect_list("position").alias("positions"))
    env = envelope()
    readable = F.coalesce(env["_corrupt_record"].isNull() & env["results"].isNotNull(), F.lit(False))
    chosen = F.col("positions").isNotNull()
    emptied = without_results(F.when(chosen, F.col("body")), F.col("positions"))
    return (responses.join(places, "response_id", "left")
            .select("response_id", "status_code", F.coalesce(emptied, "body").alias("body"), "fetched_at",
                    F.when(chosen, F.size("positions")).when(readable, 0).cast("bigint").alias("removed_profiles")))


def subject_data(responses: DataFrame, messages: DataFrame, documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Everything held under the username of each request: (request_id, source, item, login_uuid, held).

    ``held`` is the item's JSON with every field kept: one result of a landed
    response, one topic record, or one stored document.  ``login_uuid`` tells
    people apart who share a username.  A replayed record counts once.
    """
    wanted, _ = _bounded(requests.select("request_id", subject_key(F.col("username")).alias("subject"))
                         .where(F.col("subject").isNotNull()))

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(wanted, subject_key(F.col("username")) == F.col("subject"))

    def items(rows: DataFrame, source: str, parts: list[str], held) -> DataFrame:
        return rows.select("request_id", F.lit(source).alias("source"), F.concat_ws("/", *parts).alias("item"), "login_uuid", held.alias("held"))

    records = with_parsed(messages, isolate=True, leaves=["login.username", "login.uuid"]).select(
        *POSITION, "value", leaf("login.username").alias("username"), leaf("login.uuid").alias("login_uuid"))
    document = F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})
    return (items(named(result_owners(responses)), "response", ["response_id", "position"], result_at(F.col("body"), F.col("position")))
            .unionAll(items(named(records).dropDuplicates(["request_id", *POSITION]), "message", POSITION, value_text(F.col("value"))))
            .unionAll(items(named(documents).withColumn("login_uuid", F.lit(None).cast("string")), "document", ["doc_id"], document)))

"""Column encryption with AES-GCM and keyed pseudonyms (Spark built-ins)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VALID_KEY_BYTES = (16, 24, 32)
SHA256_BLOCK = 64


def secret(spark: SparkSession, value: bytes) -> Column:
    """Secret bytes as a column whose value stands in no query plan.

    They reach the tasks as the result of a one-row subquery, so neither
    ``explain`` nor an event log shows them.
    """
    return spark.createDataFrame([(bytearray(value),)], "secret binary").scalar()


def aes_key(spark: SparkSession, key: bytes | str) -> Column:
    """An AES key (text counts as its UTF-8 bytes) as a secret column."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in VALID_KEY_BYTES:
        raise ValueError("AES keys are 16, 24 or 32 bytes long")
    return secret(spark, raw)


def encrypt_text(col: Column, key: Column) -> Column:
    """AES-GCM of the UTF-8 text: 12-byte random IV, ciphertext, 16-byte tag; NULL stays NULL."""
    return F.aes_encrypt(col, key, F.lit("GCM"))


def decrypt_text(col: Column, key: Column) -> Column:
    """Text from ``encrypt_text`` output; fails on a wrong key or altered bytes."""
    return F.aes_decrypt(col, key, F.lit("GCM")).cast("string")


def try_decrypt_text(col: Column, key: Column) -> Column:
    """Like ``decrypt_text`` but NULL when the key does not fit the bytes."""
    return F.try_aes_decrypt(col, key, F.lit("GCM")).cast("string")


def reencrypt(col: Column, old_key: Column, new_key: Column) -> Column:
    """Decrypt under the old key and encrypt under the new one in one expression.

    The plain text exists only inside the task evaluating the row and is never
    written out.
    """
    return F.aes_encrypt(F.aes_decrypt(col, old_key, F.lit("GCM")), new_key, F.lit("GCM"))


def hmac_keys(spark: SparkSession, key: bytes) -> tuple[Column, Column]:
    """The inner and outer pad of an HMAC-SHA256 key of at most 64 bytes, as secret columns."""
    if not 16 <= len(key) <= SHA256_BLOCK:
        raise ValueError("keys for pseudonyms are 16 to 64 bytes long")
    block = bytes(key).ljust(SHA256_BLOCK, b"\0")
    return secret(spark, bytes(b ^ 0x36 for b in block)), secret(spark, bytes(b ^ 0x5C for b in block))


def keyed_pseudonym(plain_hash: Column, pads: tuple[Column, Column]) -> Column:
    """HMAC-SHA256 of a pseudonym's text as 64 lower-case hex characters; NULL stays NULL."""
    inner, outer = pads
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(plain_hash, "UTF-8")), 256))), 256)

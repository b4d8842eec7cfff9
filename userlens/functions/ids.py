"""Replay-stable identifiers and pseudonyms."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(col: Column) -> Column:
    """SHA-256 of the exact UTF-8 text as 64 lower-case hex characters; NULL stays NULL."""
    return F.sha2(col, 256)


def uuid_from_text(text: Column) -> Column:
    """Format the MD5 of ``text`` as a lower-case 8-4-4-4-12 identifier."""
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Identifier of a topic record, fixed by its position alone.

    The same position always gives the same id, so a replayed micro-batch
    rewrites rows rather than adding new ones.
    """
    return uuid_from_text(F.concat_ws(":", topic, partition.cast("string"), offset.cast("string")))


def random_id() -> Column:
    """A random UUID per row (differs on every evaluation, so not replay-safe)."""
    return F.expr("uuid()")


def response_record_id(response_id: Column) -> Column:
    """Identifier of a profile taken from a landed API response."""
    return uuid_from_text(F.concat(F.lit("response:"), response_id.cast("string")))

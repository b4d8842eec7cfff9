"""From topic records to flat profile columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions.profile_json import checked_leaf, container_leaf, parse_profile, value_text
from userlens.schemas import POSITION, PROFILE_LEAVES

PARSED = "_profile"


def with_parsed(messages: DataFrame, value_col: str = "value", isolate: bool = False,
                leaves: list[str] | None = None) -> DataFrame:
    """Add the parsed profile struct as ``_profile``; every input column is kept.

    The struct is parsed once per row.  Pass ``isolate=True`` when the
    caller filters on parsed fields before any shuffle: the optimizer pushes
    such filters below this projection and would copy the parse into each
    predicate.  Isolation produces the struct with a one-element ``explode``,
    which filters cannot see through; it also stops Spark from pruning the
    parse schema, so it is not the default.  A NULL struct keeps its row.
    ``leaves`` (dotted paths) limits the parse to the leaves the caller reads.
    """
    return attach_profile(messages, value_text(F.col(value_col)), isolate, leaves)


def attach_profile(df: DataFrame, text: Column, isolate: bool = False,
                   leaves: list[str] | None = None) -> DataFrame:
    """Parse ``text`` into the ``_profile`` struct (see ``with_parsed``)."""
    parsed = parse_profile(text, leaves)
    if isolate:
        return df.select("*", F.explode(F.array(parsed)).alias(PARSED))
    return df.withColumn(PARSED, parsed)


def source_text(source: str = "value") -> Column:
    """The JSON text a parsed struct came from: message bytes, or a text column."""
    return value_text(F.col("value")) if source == "value" else F.col(source)


def leaf(path: str, parsed: str = PARSED, source: str = "value") -> Column:
    """A parsed text leaf by dotted path; NULL when it arrived as an object or array.

    The check only touches values starting with "{" or "[", so reading a
    leaf costs no more than the struct field access for ordinary rows.
    """
    return checked_leaf(F.col(f"{parsed}.{path}"), source_text(source), path)


def leaf_shape_error(parsed: str = PARSED, source: str = "value") -> Column:
    """True when any text leaf of the record arrived as an object or array."""
    text = source_text(source)
    flags = [container_leaf(F.col(f"{parsed}.{p}"), text, p) for p, _ in PROFILE_LEAVES]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def leaf_columns(parsed: str = PARSED) -> list:
    """The fifteen leaves of a parsed struct, named with underscores."""
    return [leaf(path, parsed).alias(flat) for path, flat in PROFILE_LEAVES]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows at the same position are copies of one delivery, so any one may be
    kept.  Callers project before calling this, so the shuffle carries only
    the columns that are still needed; map-side partial aggregation drops
    local copies before the shuffle.
    """
    return df.dropDuplicates(POSITION)


def parse_profiles(messages: DataFrame) -> DataFrame:
    """Position columns and the fifteen profile leaves, one row per record."""
    parsed = with_parsed(messages)
    return distinct_records(parsed.select(*POSITION, *leaf_columns()))

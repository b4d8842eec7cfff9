"""Parsing profile JSON against the fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.schemas import PROFILE_SCHEMA

CORRUPT_FIELD = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(PROFILE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])
# Naming the corrupt-record field explicitly makes Spark flag every shape
# error (such as ``name`` sent as text), not just syntax errors.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def value_text(value: Column) -> Column:
    """Message bytes as text, NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def pruned_schema(leaves: list[str] | None = None) -> T.StructType:
    """The parse schema, keeping only the given dotted leaves (all when None).

    Values of the kept leaves are the same as with the full schema; only
    shape errors in dropped fields go unflagged, so validation needs the
    full schema.
    """
    if leaves is None:
        return _PARSE_SCHEMA
    wanted = set(leaves)
    fields = []
    for f in PROFILE_SCHEMA.fields:
        if isinstance(f.dataType, T.StructType):
            subs = [s for s in f.dataType.fields if f"{f.name}.{s.name}" in wanted]
            if subs:
                fields.append(T.StructField(f.name, T.StructType(subs), True))
        elif f.name in wanted:
            fields.append(f)
    return T.StructType(fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def is_one_object(text: Column) -> Column:
    """True for text that is exactly one JSON object, with nothing after it.

    ``json_object_keys`` stops at the end of the first object, so the text
    is also counted as an array's element: alone it must be one element, and
    with another behind it two.  Single quotes around names or values, which
    Spark reads as well, are left to the strict Variant parser.
    """
    single = F.when(F.contains(text, F.lit("'")), F.try_parse_json(text).isNotNull()).otherwise(F.lit(True))
    return F.coalesce(
        F.json_object_keys(text).isNotNull() & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))) == 2) & single, F.lit(False))


def parse_profile(text: Column, leaves: list[str] | None = None) -> Column:
    """Parse JSON text into the profile struct plus ``_corrupt_record``.

    Keys are case-sensitive and unknown keys are ignored; a number in a text
    leaf keeps its JSON text; a field of the wrong shape is NULL and sets
    ``_corrupt_record`` while the other fields keep their values.  Text that
    is not exactly one JSON object (NULL, blank, truncated, an array, a
    scalar, more text behind it) gives a NULL struct, so every leaf is NULL:
    ``from_json`` alone would keep the fields read before a truncation, so
    ``is_one_object`` vets the text first.  ``leaves`` limits the
    struct to the dotted leaves a caller reads, which saves converting the
    rest (see ``pruned_schema``).
    """
    return F.when(is_one_object(text),
                  F.from_json(text, pruned_schema(leaves), _PARSE_OPTIONS))


def malformed(value: Column, parsed: Column, leaf_shape_error: Column) -> Column:
    """True for a non-empty value that is not one well-shaped JSON object.

    Covers invalid UTF-8, syntax errors, arrays and scalars, blank text, and
    declared fields of the wrong shape (a struct given as text, or a text
    leaf given as an object or array).  ``parsed`` is the struct that
    ``operators.parse.with_parsed`` adds; ``leaf_shape_error`` tells whether
    a text leaf arrived as an object or array.
    """
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull() | leaf_shape_error


def _container_at(text: Column, path: str) -> Column:
    """True when the JSON text holds an object or an array at ``path``."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{path}", "variant"))
    return F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))


def container_leaf(raw_leaf: Column, text: Column, path: str) -> Column:
    """True when a text leaf arrived as a JSON object or array.

    ``from_json`` turns such a leaf into its JSON text, which starts with
    "{" or "["; only those rare values are checked against a Variant parse
    of the row, so ordinary rows pay a first-character test.
    """
    suspicious = raw_leaf.startswith("{") | raw_leaf.startswith("[")
    # A CASE branch, not an AND: common-subexpression elimination may hoist
    # the right side of an AND and run the Variant parse on every row.
    return F.when(F.coalesce(suspicious, F.lit(False)), _container_at(text, path)).otherwise(F.lit(False))


def number_text(raw_leaf: Column, text: Column, path: str) -> Column:
    """A fraction's or exponent's own text, such as ``1.10`` or ``1e3``, which ``from_json`` writes anew.

    It is what follows the leaf's name, which for a nested leaf is looked for
    behind the name of its object.  A leaf that arrived as text stays as it is.
    """
    parent, _, name = path.rpartition(".")
    inside = F.regexp_extract(text, rf'(?s)"{parent}"\s*:\s*\{{(.*)', 1) if parent else text
    value = F.regexp_extract(inside, rf'"{name}"\s*:\s*([^\s,}}]*)', 1)
    return F.when(value.try_cast("double") == raw_leaf.try_cast("double"), value).otherwise(raw_leaf)


def checked_leaf(raw_leaf: Column, text: Column, path: str) -> Column:
    """The leaf's text, or NULL when it arrived as an object or array."""
    return (F.when(container_leaf(raw_leaf, text, path), F.lit(None).cast("string"))
            .when(raw_leaf.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), number_text(raw_leaf, text, path))
            .otherwise(raw_leaf))

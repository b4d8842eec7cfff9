"""Projections of parsed profiles into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions.ids import pseudonym, record_id
from userlens.functions.text import address, email_domain, full_name, join_parts
from userlens.operators.parse import PARSED, leaf
from userlens.schemas import ANALYTICS_COLUMNS, SECURE_COLUMNS


def _p(path: str, parsed: str, source: str = "value") -> Column:
    return leaf(path, parsed, source)


def profile_fields(parsed: str = PARSED, id_col: Column | None = None,
                   source: str = "value") -> dict[str, Column]:
    """Every derived column of the stored tables, keyed by name.

    ``email_domain`` is taken from the raw email before it is hashed.
    """
    if id_col is None:
        id_col = record_id(F.col("topic"), F.col("partition"), F.col("offset"))
    return {
        "id": id_col,
        "gender": _p("gender", parsed, source),
        "full_name": full_name(_p("name.first", parsed, source), _p("name.last", parsed, source)),
        "adresse": address(_p("location.country", parsed, source), _p("location.city", parsed, source),
                           _p("location.postcode", parsed, source)),
        "email": pseudonym(_p("email", parsed, source)),
        "email_domain": email_domain(_p("email", parsed, source)),
        "username": _p("login.username", parsed, source),
        "date_of_birth": _p("dob.date", parsed, source),
        "age": _p("dob.age", parsed, source),
        "phone": pseudonym(_p("phone", parsed, source)),
        "cell": pseudonym(_p("cell", parsed, source)),
        "nationality": _p("nat", parsed, source),
        "country": _p("location.country", parsed, source),
    }


def secure_columns(parsed: str = PARSED, id_col: Column | None = None,
                   source: str = "value") -> list[Column]:
    """The twelve columns of the keyed secure table; email, phone and cell hashed."""
    fields = profile_fields(parsed, id_col, source)
    return [fields[c].alias(c) for c in SECURE_COLUMNS]


def analytics_columns(parsed: str = PARSED, id_col: Column | None = None,
                      source: str = "value") -> list[Column]:
    """The minimised analytics columns: no contact fields, no birth date, nothing hashed."""
    fields = profile_fields(parsed, id_col, source)
    return [fields[c].alias(c) for c in ANALYTICS_COLUMNS]


def secure_projection(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(*secure_columns())


def analytics_projection(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(*analytics_columns())


def listing_columns(parsed: str = PARSED, source: str = "value") -> list[Column]:
    """The eleven readable listing columns, contact fields unhashed.

    name is "title first last" and location "city, country" with NULL parts
    skipped; a missing phone, cell or nationality becomes "".
    """
    return [
        _p("gender", parsed, source).alias("gender"),
        join_parts(" ", _p("name.title", parsed, source), _p("name.first", parsed, source),
                   _p("name.last", parsed, source)).alias("name"),
        join_parts(", ", _p("location.city", parsed, source), _p("location.country", parsed, source)).alias("location"),
        _p("email", parsed, source).alias("email"),
        _p("login.username", parsed, source).alias("username"),
        _p("dob.date", parsed, source).alias("date_of_birth"),
        F.coalesce(_p("phone", parsed, source), F.lit("")).alias("phone"),
        F.coalesce(_p("cell", parsed, source), F.lit("")).alias("cell"),
        F.coalesce(_p("nat", parsed, source), F.lit("")).alias("nationality"),
        _p("login.uuid", parsed, source).alias("uuid"),
        _p("location.postcode", parsed, source).alias("postcode"),
    ]

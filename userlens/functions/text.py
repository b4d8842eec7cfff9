"""Text column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: white space in the Unicode sense at either end of the text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def join_parts(sep: str, *cols: Column) -> Column:
    """Join the non-NULL parts with ``sep``; all NULL gives ""."""
    return F.concat_ws(sep, *cols)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, NULL parts skipped."""
    return F.concat_ws(" ", first, last)


def address(country: Column, city: Column, postcode: Column) -> Column:
    """Country, city and postcode joined by spaces, NULL parts skipped."""
    return F.concat_ws(" ", country, city, postcode)


def email_domain(email: Column) -> Column:
    """Text after the last "@"; the whole input when it has none; NULL stays NULL."""
    return F.substring_index(email, "@", -1)


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def subject_key(username: Column) -> Column:
    """Matching key for erasure: surrounding white space and letter case ignored."""
    return F.lower(strip_space(username))

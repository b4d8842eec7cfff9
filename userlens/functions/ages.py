"""Reading the stored age text as an integer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII decimal digits, with surrounding white space allowed.
_INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def read_age(age: Column) -> Column:
    """The age as INT when its trimmed text is a 32-bit integer, else NULL.

    "", "unknown" and "41.5" give NULL; negative and very large integers are
    kept as long as they fit in 32 bits.
    """
    digits = F.regexp_replace(age, r"(?U)\s", "")
    return F.when(age.rlike(_INTEGER_TEXT), digits.try_cast("int"))


def age_bin_start(age_int: Column, width: int) -> Column:
    """floor(age / width) * width, exact for negative ages as well."""
    a = age_int.cast("bigint")
    return a - F.pmod(a, F.lit(width).cast("bigint"))


def is_plain_age(age: Column) -> Column:
    """True when the age text is decimal digits only with a value from 0 to 130."""
    plain = age.rlike(r"^[0-9]+\z") & age.try_cast("int").between(0, 130)
    return F.coalesce(plain, F.lit(False))

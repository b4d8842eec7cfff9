"""A publishable form of the stored collection in which nobody stands alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions.ages import age_bin_start, read_age

#: Years per age bin and the columns withheld at each level of release, finest first.
LEVELS = [(5, ()), (5, ("email_domain",)), (20, ("email_domain",)), (20, ("email_domain", "nationality"))]
VALUES = ["gender", "age_from", "nationality", "email_domain"]


def coarsened(level: int) -> list:
    """The released values at a level (from 1), derived from a document's values at the finest one."""
    width, withheld = LEVELS[level - 1]
    kept = {"age_from": age_bin_start(F.col("age_from"), width)}
    return [(F.lit(None).cast("string") if c in withheld else kept.get(c, F.col(c))).alias(c) for c in VALUES]


def anonymous_release(documents: DataFrame, k: int = 5) -> DataFrame:
    """Documents without identifiers, each as fine as at least ``k`` people allow.

    At each level in turn, documents not yet released are grouped by their
    values there (NULL equals NULL), and groups with ``k`` distinct usernames
    go out.  Repeated documents and NULL usernames hide nobody.  A group is
    released whole, so the levels are decided for combinations of values,
    and the documents themselves are read once more at the end.
    """
    docs = documents.select("gender", age_bin_start(read_age(F.col("age")), LEVELS[0][0]).alias("age_from"),
                            "nationality", "email_domain", "username")
    # Structs compare NULL fields as equal, plain join keys do not.
    finest = F.struct(*VALUES)
    rest = docs.distinct().withColumn("finest", finest)
    released = None
    for level in range(1, len(LEVELS) + 1):
        grouped = rest.select("finest", "username", *VALUES, F.struct(*coarsened(level)).alias("group"))
        people = grouped.groupBy("group").agg(F.count_distinct("username").alias("people"))
        known = grouped.join(people, "group")
        out = known.where(F.col("people") >= k).select("finest", F.lit(level).alias("level")).distinct()
        released = out if released is None else released.unionAll(out)
        rest = known.where(F.col("people") < k).select("finest", "username", *VALUES)
    rows = docs.select(finest.alias("finest"), *VALUES).join(released, "finest")
    value = {c: F.coalesce(*[F.when(F.col("level") == n, coarsened(n)[i]) for n in range(1, len(LEVELS) + 1)])
             for i, c in enumerate(VALUES)}
    width = F.when(F.col("level") <= 2, LEVELS[0][0]).otherwise(LEVELS[-1][0])
    return rows.select("level", value["gender"].alias("gender"), value["age_from"].alias("age_from"),
                       (value["age_from"] + width).alias("age_to"), value["nationality"].alias("nationality"),
                       value["email_domain"].alias("email_domain"))

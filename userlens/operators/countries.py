"""Country names: filling in missing ones from addresses, and matching other spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.operators.reports import DIMENSION_BROADCAST_ROWS
from userlens.session import sized_broadcast

#: Letters with marks and their plain ones, for comparison only.
MARKED, PLAIN = "áàâäãåāçčéèêëēíìîïīñóòôöõøōśšúùûüūýÿžż", "aaaaaaacceeeeeiiiiinooooooossuuuuuyyzz"
#: Short forms, and the words they stand for.
SHORT_FORMS = {"st": "saint", "ste": "saint", "mt": "mount", "n": "north", "s": "south", "e": "east", "w": "west",
               "is": "islands", "isl": "islands", "isles": "islands", "island": "islands", "rep": "republic", "dem": "democratic"}
#: Words of official names that everyday names leave out.
FORMAL = ("the", "of", "and", "republic", "kingdom", "state", "states", "federation", "federal", "democratic", "peoples",
          "commonwealth", "union", "principality", "sultanate")
#: Words that tell neighbours apart: names that differ in one of these are different countries.
TELLING = ("north", "northern", "south", "southern", "east", "eastern", "west", "western", "central", "upper", "lower", "new",
           "islands", "saint")


def documents_with_country(docs: DataFrame, countries: DataFrame) -> DataFrame:
    """Documents whose NULL country is filled with the longest known name that their address begins with.

    Known are the countries of other documents and of the dimension.  An
    address begins with a name if it equals it or goes on with a space.
    Distinct addresses are cut at their spaces, as often as the longest known
    name has words, and the parts are looked up by equality.  Documents that
    have a country keep it, and all other columns and repeated rows stay.
    """
    names = (docs.select(F.col("country").alias("name")).unionByName(countries.select("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    most = names.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 0
    missing = docs.where(F.col("country").isNull()).select("adresse").where(F.col("adresse").isNotNull() & (F.col("adresse") != "")).distinct()
    words = F.split("adresse", " ", most + 1)
    begins = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(max(most, 1)))),
                         lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    found = (missing.select("adresse", F.explode(begins).alias("name"))
             .join(sized_broadcast(names, DIMENSION_BROADCAST_ROWS), "name")
             .groupBy(F.col("adresse").alias("_adresse")).agg(F.max_by("name", F.length("name")).alias("_name")))
    filled = docs.join(found, F.col("country").isNull() & (F.col("adresse") == F.col("_adresse")), "left")
    return filled.withColumn("country", F.coalesce("country", "_name")).select(*docs.columns)


def name_words(name: Column) -> Column:
    """A name's words for comparison: plain letters in lower case, short forms written out, formal words left out."""
    plain = F.regexp_replace(F.translate(F.lower(name), MARKED, PLAIN), r"['’.]", "")
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    full = F.create_map(*[F.lit(x) for pair in SHORT_FORMS.items() for x in pair])
    whole = F.transform(words, lambda w: F.coalesce(full[w], w))
    everyday = F.filter(whole, lambda w: ~w.isin(*FORMAL))
    return F.when(F.size(everyday) > 0, everyday).otherwise(whole)


def reconciled_countries(rows: DataFrame, countries: DataFrame, least: float = 0.8) -> DataFrame:
    """(country, user_count, name, iso_a3, similarity) of every user country, with the dimension country it means.

    An equal name wins.  Others are compared by their words (``name_words``):
    candidates share three letters in a row, agree in words like north or new,
    and differ in a share of letters of ``1 - least`` at most.  The most similar
    one is taken, unless two are equally so.  Without any, ``name`` is NULL.
    """
    known = sized_broadcast(countries.select("name", "iso_a3"), DIMENSION_BROADCAST_ROWS)
    counts = rows.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("user_count"))
    exact = counts.join(known, F.col("country") == F.col("name"))
    others = counts.join(known, F.col("country") == F.col("name"), "left_anti")

    def prepared(names: DataFrame, name: str, prefix: str) -> DataFrame:
        words = name_words(F.col(name))
        text = F.array_join(F.filter(words, lambda w: ~w.isin(*TELLING)), " ")
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        parts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))), lambda i: F.substring(padded, i, F.lit(3))))
        telling = F.array_sort(F.filter(words, lambda w: w.isin(*TELLING)))
        return names.select("*", text.alias(f"{prefix}_text"), telling.alias("telling"), F.explode(parts).alias("part"))

    pairs = (prepared(others.select("country"), "country", "user").join(prepared(known, "name", "known"), ["part", "telling"])
             .select("country", "name", "iso_a3", "user_text", "known_text").distinct())
    similarity = 1 - F.levenshtein("user_text", "known_text") / F.greatest(F.length("user_text"), F.length("known_text"), F.lit(1))
    scored = pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)
    best = Window.partitionBy("country").orderBy(F.desc("similarity"))
    chosen = (scored.withColumn("place", F.rank().over(best)).where("place = 1").groupBy(F.col("country").alias("_country"))
              .agg(F.count(F.lit(1)).alias("ties"), F.first("name").alias("name"), F.first("iso_a3").alias("iso_a3"),
                   F.first("similarity").alias("similarity")).where("ties = 1"))
    columns = ["country", "user_count", "name", "iso_a3", "similarity"]
    return (exact.withColumn("similarity", F.lit(1.0)).select(*columns)
            .unionByName(others.join(chosen, F.col("country") == F.col("_country"), "left").select(*columns))
            .orderBy(F.desc("user_count"), "country"))

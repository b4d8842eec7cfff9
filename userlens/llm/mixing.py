"""Mix sources to target weights.

Each source has a budget of words.  Its documents get random keys, which put
them in a fixed random order; running totals over that order show where the
budget is used up, and the source is cut exactly there.  A source whose
budget exceeds its own size is taken whole as often as fits (epochs), and
then up to the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userlens.llm.running import random_key, running_totals, small_table
from userlens.sources.tables import table_path

#: Words are runs of anything but space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 where it is NULL or has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """(source, source_size, target) of each source, from its (source, source_size).

    Sources by code point, NULL last, take the weights in turn and share the
    total size by them.  No target exceeds ``most_epochs`` times its source's
    size: the excess is shared out by weight among the others, until no
    target is above.  That is a common level times the weight, or the bound
    where that is lower.  In order of bound per weight, the level is what is
    left after the sources already at their bound, per weight left.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(listed) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    bounded = (sizes.withColumn("_weight", weight)
               .withColumn("_bound", F.col("source_size") * F.lit(float(most_epochs))))
    by_bound = Window.orderBy(F.col("_bound") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_bound").over(earlier), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))))
    levels = bounded.withColumn("_level", level)
    settled = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_bound"), F.col("_level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("_bound", F.coalesce(settled, F.lit(0.0)) * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3,
                key: str = "doc_id", source: str = "source", seed: int = 42) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` is how much of the document the mix takes, repeats counted: its
    size for each whole epoch of its source, once more if it comes before the
    source's cut, and a part of it where the cut falls into it.  A source's
    taken sizes add up to its target, rounded down.  The same rows and seed
    give the same mix.  Input columns with the new columns' names are replaced.
    """
    sized = docs.withColumn("size", size).drop("source_size", "target", "taken")
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = small_table(source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "_source"))
    keyed = sized.withColumn("_key", random_key(F.col(key), seed=seed))
    before = running_totals(keyed, source, "_key", [key, "size"], F.col("size"), "_before")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (before.join(targets, before[source].eqNullSafe(targets["_source"]))
            .withColumn("taken", taken.cast("long")).drop("_source", "_key", "_before"))


def mixed_texts(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: documents in the columns of ``docs``, repeated as often as the mix takes them.

    The document at a source's cut is there with its first words, joined by
    single spaces; all others keep their text as it is.
    """
    mixed = mix_sources(docs, word_count(F.col(text)), **options)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(F.lit(0))
    rest = F.col("taken") - whole * F.col("size")
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
                      F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    words = F.split(F.regexp_replace(text, rf"\A{SPACE}", ""), SPACE)
    cut = F.array_join(F.slice(words, 1, F.col("_words").cast("int")), " ")
    taken = (mixed.withColumn("_words", F.explode(copies))
             .withColumn(text, F.when(F.col("_words") > 0, cut).otherwise(F.col(text))))
    return taken.select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")

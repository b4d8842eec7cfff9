"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns
documents in the same columns; the last one returns the packed pieces.  What
a stage returns is written to the shared folder and read again for the next,
so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.credentials import labelled_strings, mask_secrets, train_pair_ratios
from userlens.llm.mixing import mixed_texts
from userlens.llm.near_duplicates import near_duplicate_groups
from userlens.llm.packing import pack_documents
from userlens.llm.quality import fit_quality, quality_score, training_labels
from userlens.llm.tokens import default_tokenizer
from userlens.session import run_dir
from userlens.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    machine = fit_quality(docs, training_labels(spark, sf_dir))
    return docs.where(quality_score(machine) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Rows are told apart by a hash of all their columns: documents without an
    id and different texts under one id count like any others.  Equal rows
    are copies.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicate_groups(rows, key="_row").groupBy("_row", "group_id").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "count")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group_id").agg(first).select("first.*")
    stay = rows.join(kept, "_row", "left_semi")
    return (stay if kept.where("count > 1").isEmpty() else stay.dropDuplicates(["_row"])).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, the secrets in their texts masked."""
    masked = mask_secrets(docs, train_pair_ratios(labelled_strings(spark)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, the one at each source's cut shortened."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_credentials),
    ("mix of sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

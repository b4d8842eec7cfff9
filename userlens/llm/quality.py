"""Quality scores from a factorisation machine.

A document's features are its hashed words, statistics of its structure (how
long, how varied, how much punctuation ...) and numeric metadata, the last
two as bins.  The score is linear in them plus an interaction of every pair,
whose weight is the product of two short vectors.  All pairs together cost
only linear time, since their sum is half of (the sum of vectors) squared
minus the sum of squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from userlens.llm.samples import fold, labelled_sample
from userlens.llm.tokens import other_fields
from userlens.llm.words import byte_slices, split_words, sums_between, word_bytes
from userlens.sources.tables import table_path

WORD_BUCKETS = 1 << 16
BINS = 24
#: Weight of a bin next to the words of a text, whose squares sum up to one.
BIN_VALUE = 0.5


class Machine(NamedTuple):
    """Weights of a factorisation machine."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray


class Features(NamedTuple):
    """Row i has the features ``index[bounds[i]:bounds[i + 1]]``, one at least."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray


def structure_bins(texts: pa.Array, words: pa.Array, counts: np.ndarray, codes: np.ndarray,
                   bounds: np.ndarray) -> list[np.ndarray]:
    """Bins of each text's structure: its size, and shares from 0 to 1."""
    data, ends = word_bytes(words)
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = (data > 32) & (data < 127) & ~upper & ~digit & ~((data >= 97) & (data <= 122))
    chars = (data & 0xC0) != 0x80
    per_word = sums_between(np.stack([chars, upper, digit, mark], axis=1).astype(np.int64), ends)
    chars, upper, digit, mark = sums_between(counts[:, None] * per_word[codes], bounds).T
    total = sums_between(counts, bounds)
    distinct = np.diff(bounds)
    most = np.zeros(len(total), np.int64)
    filled = distinct > 0
    most[filled] = np.maximum.reduceat(counts, bounds[:-1][filled]) if filled.any() else 0
    lines = pc.count_substring(pc.fill_null(texts, ""), "\n").to_numpy()
    share = lambda a, b: np.minimum(BINS - 1, np.sqrt(a / np.maximum(b, 1)) * BINS).astype(np.int64)
    return [log_bin(total), np.minimum(BINS - 1, chars // np.maximum(total, 1)), share(upper, chars),
            share(digit, chars), share(mark, chars), share(distinct, total), share(most, total), share(lines, total)]


def log_bin(numbers: np.ndarray) -> np.ndarray:
    return np.minimum(BINS - 2, np.log2(np.maximum(numbers, 0) + 1)).astype(np.int64)


def text_features(rows: pa.RecordBatch, text: str, metadata: list[str]) -> Features:
    """Features of each row; a missing number has a bin of its own."""
    texts = rows.column(text)
    codes, offsets, words = split_words(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    pairs, counts = np.unique(owner * max(1, len(words)) + codes, return_counts=True)
    owner, codes = np.divmod(pairs, max(1, len(words)))
    bounds = np.searchsorted(owner, np.arange(n + 1))
    total = np.maximum(1, sums_between(counts, bounds))
    bins = structure_bins(texts, words, counts, codes, bounds)
    for name in metadata:
        numbers = pc.cast(rows.column(name), pa.float64()).to_numpy(zero_copy_only=False)
        bins.append(np.where(np.isfinite(numbers), log_bin(np.nan_to_num(numbers, posinf=0, neginf=0)), BINS - 1))
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % WORD_BUCKETS
    binned = np.stack([WORD_BUCKETS + i * BINS + b for i, b in enumerate(bins)], axis=1)
    owners = np.concatenate([owner, np.repeat(np.arange(n), len(bins))])
    order = np.argsort(owners, kind="stable")
    index = np.concatenate([hashed.astype(np.int64)[codes], binned.ravel()])[order]
    value = np.concatenate([np.sqrt(counts / total[owner]), np.full(binned.size, BIN_VALUE)])[order]
    return Features(bounds + np.arange(n + 1) * len(bins), index, value)


def raw_scores(machine: Machine, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and each row's sum of vectors."""
    starts = features.bounds[:-1]
    vectors = machine.factors[features.index] * features.value[:, None]
    summed = np.add.reduceat(vectors, starts, axis=0)
    squares = np.add.reduceat(np.einsum("ij,ij->i", vectors, vectors), starts)
    linear = np.add.reduceat(machine.linear[features.index] * features.value, starts)
    return machine.bias + linear + 0.5 * (np.einsum("ij,ij->i", summed, summed) - squares), summed


def probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train_machine(features: Features, labels: np.ndarray, width: int = 8, steps: int = 800, batch: int = 24,
                  rate: float = 0.1, decay: float = 1e-5, seed: int = 42) -> Machine:
    """Logistic loss, about ``steps`` steps of gradient descent, each on ``batch`` rows.

    Each weight has a rate of its own, which falls with its past gradients.
    """
    rng = np.random.default_rng(seed)
    size = int(features.index.max()) + 1 if len(features.index) else 1
    linear, factors = np.zeros(size), rng.normal(0, 0.05, (size, width))
    machine = Machine(float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), linear, factors)
    past_linear, past_factors = np.full(size, 1e-2), np.full((size, width), 1e-2)
    lengths = np.diff(features.bounds)
    for _ in range(max(1, steps * batch // max(1, len(labels)))):
        order = rng.permutation(len(labels))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            n = lengths[rows]
            ends = np.cumsum(n)
            at = np.repeat(features.bounds[rows] - (ends - n), n) + np.arange(ends[-1])
            part = Features(np.concatenate([[0], ends]), features.index[at], features.value[at])
            raw, summed = raw_scores(machine, part)
            error = np.repeat((probability(raw) - labels[rows]) / len(rows), n)
            x = part.value[:, None]
            slopes = error[:, None] * x * (np.repeat(summed, n, axis=0) - factors[part.index] * x)
            grouped = np.argsort(part.index, kind="stable")
            used, first = np.unique(part.index[grouped], return_index=True)
            step = np.add.reduceat(slopes[grouped], first, axis=0) + decay * factors[used]
            past_factors[used] += step ** 2
            factors[used] -= rate * step / np.sqrt(past_factors[used])
            step = np.add.reduceat((error * part.value)[grouped], first) + decay * linear[used]
            past_linear[used] += step ** 2
            linear[used] -= rate * step / np.sqrt(past_linear[used])
    return machine


def full_size(machine: Machine, metadata: list[str]) -> Machine:
    """The machine with zero weights for features that no training row had."""
    missing = WORD_BUCKETS + (8 + len(metadata)) * BINS - len(machine.linear)
    return Machine(machine.bias, np.pad(machine.linear, (0, missing)).astype(np.float32),
                   np.pad(machine.factors, ((0, missing), (0, 0))).astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000, key: str = "doc_id", text: str = "text",
                metadata: tuple[str, ...] = ("n_chars",)) -> Machine:
    """Learn from (key, label) rows, label 0 or 1, at most ``per_label`` of each.

    Executors compute the features; only those of the sample reach the
    driver.  Without labelled rows every text scores one half.
    """
    names = list(metadata)
    fields = [StructField("label", IntegerType()), StructField("index", ArrayType(IntegerType())),
              StructField("value", ArrayType(FloatType()))]
    sample = labelled_sample(docs.select(key, text, *names), labels, per_label, key)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                found = text_features(rows, text, names)
                bounds = pa.array(found.bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), rows.column("label").cast(pa.int32()),
                     pa.ListArray.from_arrays(bounds, pa.array(found.index, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(found.value, pa.float32()))],
                    [key, *[f.name for f in fields]])

    table = sample.mapInArrow(extract, StructType([docs.schema[key], *fields])).toArrow().sort_by(key)
    if table.num_rows == 0:
        return full_size(Machine(0.0, np.zeros(1), np.zeros((1, 8))), names)
    index, value = (table[c].combine_chunks() for c in ("index", "value"))
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(index).to_numpy())])
    features = Features(bounds, index.flatten().to_numpy(), value.flatten().to_numpy().astype(np.float64))
    return full_size(train_machine(features, table["label"].to_numpy().astype(np.float64)), names)


def score_quality(docs: DataFrame, machine: Machine, text: str = "text",
                  metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Every row's other columns with ``score``, from 0 (low quality) to 1.

    A NULL text scores as an empty one, by its structure and metadata.
    Repeated rows score alike.  An input column named score is replaced.
    """
    names = list(metadata)
    others = other_fields(docs, text, ["score"])
    kept = [f.name for f in others]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                raw, _ = raw_scores(machine, text_features(rows, text, names))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(probability(raw), pa.float64())],
                                                 [*kept, "score"])

    return docs.select(*[f"`{c}`" for c in kept], text).mapInArrow(
        score, StructType([*others, StructField("score", DoubleType())]))


def quality_score(machine: Machine, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """The score of ``score_quality`` as a column, for callers that keep the text.

    Only the text and the metadata travel to Python and only scores come
    back; all other columns stay where they are.
    """
    names = list(metadata)

    @F.arrow_udf("double")
    def score(docs: pa.Array) -> pa.Array:
        slices = byte_slices(pa.RecordBatch.from_struct_array(docs), text)
        scores = [probability(raw_scores(machine, text_features(rows, text, names))[0]) for rows in slices]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(F.struct(text, *names))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, label) of the labelled documents outside the held-out third."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return labels.where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that a third of the labels never reached."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "n_chars")
    machine = fit_quality(docs, training_labels(spark, folder))
    return score_quality(docs, machine).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))

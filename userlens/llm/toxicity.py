"""Toxicity scores from a classifier that identity terms must not sway.

A text's features are its words and their beginnings, each with the logarithm
of its count.  The score is linear in them.  Labelled texts often name groups
of people where they insult somebody, and a plain classifier learns to hold
the name itself against a text.  So every labelled text that names a group
gets a counterfactual: the same text with the name of another group of the
same kind.  Training penalises the squared difference of the two scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from userlens.llm.samples import fold, labelled_sample
from userlens.llm.tokens import other_fields
from userlens.llm.words import byte_slices, split_words, sums_between
from userlens.sources.tables import table_path

BUCKETS = 1 << 18
#: Lengths of the beginnings of words that are features of their own; they stand for a word's other forms.
BEGINNINGS = (4, 5, 6)

#: Kinds of groups.  A counterfactual replaces each term by the next one of its kind, the last by the first.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "europeans", "americans", "asians", "arabs"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("blind", "deaf", "disabled", "sighted"), ("old", "young"),
    ("frauen", "männer"), ("christen", "muslime", "juden", "atheisten"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs", "athées"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos", "ateos"), ("inmigrantes", "refugiados", "extranjeros"),
)


class Features(NamedTuple):
    """Row i has the features ``index[bounds[i]:bounds[i + 1]]``, perhaps none."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    """A weight per feature, most of them zero, and the score of a text without features before the logistic function."""

    bias: float
    weights: np.ndarray


def plain_words(words: pa.Array) -> pa.Array:
    """Words in lower case, without anything but letters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


def word_features(words: pa.Array) -> np.ndarray:
    """Numbers of each plain word's features: the word itself and its beginnings; -1 where it has none."""
    lengths = pc.utf8_length(words).to_numpy()
    hashed = lambda part, seed: (pd.util.hash_array(part.to_numpy(zero_copy_only=False), categorize=False)
                                 * np.uint64(2 * seed + 1) >> np.uint64(20)) % np.uint64(BUCKETS)
    columns = [np.where(lengths > 0, hashed(words, 0).astype(np.int64), -1)]
    for n in BEGINNINGS:
        columns.append(np.where(lengths > n, hashed(pc.utf8_slice_codeunits(words, 0, n), n).astype(np.int64), -1))
    return np.stack(columns, axis=1)


def counted(features: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of texts whose words are ``codes`` between ``offsets``, from the features of each distinct word."""
    n = len(offsets) - 1
    used = features[codes]
    keys = (np.repeat(np.arange(n), np.diff(offsets))[:, None] * BUCKETS + used)[used >= 0]
    pairs, counts = np.unique(keys, return_counts=True)
    owner, index = np.divmod(pairs, BUCKETS)
    return Features(np.searchsorted(owner, np.arange(n + 1)), index, np.log1p(counts))


def swapped_words(words: pa.Array, terms: tuple[tuple[str, ...], ...]) -> tuple[pa.Array, np.ndarray]:
    """(words, changed): plain words with each identity term replaced by the next of its kind."""
    following = {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}
    found = pc.index_in(words, value_set=pa.array(list(following), pa.string()))
    others = pa.array(list(following.values()), pa.string()).take(found)
    return pc.coalesce(others, words), pc.is_valid(found).to_numpy(zero_copy_only=False)


def as_lists(features: Features) -> list[pa.Array]:
    bounds = pa.array(features.bounds, pa.int32())
    return [pa.ListArray.from_arrays(bounds, pa.array(features.index, pa.int32())),
            pa.ListArray.from_arrays(bounds, pa.array(features.value, pa.float32()))]


def from_lists(index: pa.ChunkedArray, value: pa.ChunkedArray) -> Features:
    index, value = index.combine_chunks(), value.combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(index).to_numpy())])
    return Features(bounds, index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(np.float64))


def probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train_model(texts: Features, labels: np.ndarray, changes: Features, fairness: float = 1.0, steps: int = 200,
                rate: float = 0.3, sparsity: float = 3e-4, least_texts: int = 4) -> Model:
    """Logistic loss plus ``fairness`` times the mean squared score change of the counterfactuals.

    ``changes`` holds, for each counterfactual, its features minus those of
    its text.  Features of fewer than ``least_texts`` texts are left out.
    Each weight has a rate of its own, which falls with its past slopes, and
    is pulled to zero by ``sparsity``.
    """
    common = np.bincount(texts.index, minlength=BUCKETS) >= least_texts
    common[changes.index] = True
    place = np.cumsum(common) - 1
    rows = lambda f: np.repeat(np.arange(len(f.bounds) - 1), np.diff(f.bounds))
    parts = []
    for f in (texts, changes):
        keep = common[f.index]
        parts.append((rows(f)[keep], place[f.index[keep]], f.value[keep]))
    (owner, index, value), (changed, at, change) = parts
    n, pairs, size = len(labels), max(1, len(changes.bounds) - 1), int(common.sum())
    weights, past, past_bias = np.zeros(size), np.full(size, 1e-8), 1e-8
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    for _ in range(steps):
        error = (probability(np.bincount(owner, weights[index] * value, n) + bias) - labels) / n
        slope = np.bincount(index, error[owner] * value, size)
        gap = np.bincount(changed, weights[at] * change, pairs) * 2 * fairness / pairs
        slope += np.bincount(at, gap[changed] * change, size)
        past += slope ** 2
        past_bias += error.sum() ** 2
        step = rate / np.sqrt(past)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * sparsity)
        bias -= rate / np.sqrt(past_bias) * error.sum()
    full = np.zeros(BUCKETS)
    full[common] = weights
    return Model(bias, full)


def fit_toxicity(docs: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = 1.0, per_label: int = 3000, key: str = "doc_id", text: str = "text") -> Model:
    """Learn from (key, label) rows, label 0 or 1, at most ``per_label`` of each.

    Executors compute the features of whole texts; only those of the sample
    reach the driver.  Without labelled rows every text scores one half.
    """
    names = ["index", "value", "other_index", "other_value"]
    fields = [StructField("label", IntegerType()),
              *[StructField(c, ArrayType(IntegerType() if c.endswith("index") else FloatType())) for c in names]]
    sample = labelled_sample(docs.select(key, text), labels, per_label, key)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                codes, offsets, words = split_words(rows.column(text))
                words = plain_words(words)
                others, changed = swapped_words(words, terms)
                # Texts that name no group have no counterfactual.
                named = sums_between(changed[codes], offsets) > 0
                kept = np.concatenate([[0], np.cumsum(np.where(named, np.diff(offsets), 0))])
                own = np.repeat(named, np.diff(offsets))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), rows.column("label").cast(pa.int32()),
                     *as_lists(counted(word_features(words), codes, offsets)),
                     *as_lists(counted(word_features(others), codes[own], kept))],
                    [key, "label", *names])

    table = sample.mapInArrow(extract, StructType([docs.schema[key], *fields])).toArrow().sort_by(key)
    if table.num_rows == 0:
        return Model(0.0, np.zeros(BUCKETS))
    texts, others = (from_lists(table[a], table[b]) for a, b in (names[:2], names[2:]))
    return train_model(texts, table["label"].to_numpy().astype(np.float64), differences(texts, others), fairness)


def differences(texts: Features, others: Features) -> Features:
    """For each counterfactual, its features and those of its text with the sign turned."""
    lengths = np.diff(others.bounds)
    named = np.flatnonzero(lengths)
    parts = [(f.index[f.bounds[i]:f.bounds[i + 1]], sign * f.value[f.bounds[i]:f.bounds[i + 1]])
             for i in named for f, sign in ((others, 1), (texts, -1))]
    sizes = lengths[named] + np.diff(texts.bounds)[named]
    joined = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
    return Features(np.concatenate([[0], np.cumsum(sizes)]), joined([i for i, _ in parts], np.int64),
                    joined([v for _, v in parts], np.float64))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row's other columns with ``score``, from 0 to 1 (toxic).

    All of a text counts, however long it is; slices of the batches bound the
    memory.  A text without words, NULL or empty, scores as the model's bias
    says.  Repeated rows score alike.  An input column named score is replaced.
    """
    others = other_fields(docs, text, ["score"])
    kept = [f.name for f in others]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            for rows in byte_slices(batch, text):
                codes, offsets, words = split_words(rows.column(text))
                features = word_features(plain_words(words))
                features[weights[features] == 0] = -1
                telling = (features >= 0).any(axis=1)[codes]
                found = counted(features, codes[telling], np.concatenate([[0], np.cumsum(telling)])[offsets])
                raw = sums_between(weights[found.index] * found.value, found.bounds) + shared.value.bias
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(probability(raw), pa.float64())],
                                                 [*kept, "score"])

    return docs.select(*[f"`{c}`" for c in kept], text).mapInArrow(
        score, StructType([*others, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a quarter of the labels never reached."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = (spark.read.parquet(table_path(folder, "labels")).where(fold(F.col("doc_id"), 4) != 2)
              .select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))

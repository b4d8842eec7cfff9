"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords: the hashed runs of 3
to 5 bytes of each word, its ends marked.  A linear softmax turns the average
into a probability per language.  Both are trained by stochastic gradient
descent on a bounded sample.  Since everything before the softmax is linear,
scoring looks up each subword's share of the languages' scores, once per
distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from userlens.llm.samples import fold, labelled_sample
from userlens.llm.tokens import other_fields
from userlens.llm.words import byte_slices, split_words, sums_between, word_bytes
from userlens.sources.tables import table_path

BUCKETS = 1 << 15
SIZES = (3, 4, 5)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``shares[b]`` is what subword bucket b adds to each language's score, before averaging."""

    languages: list[str]
    shares: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, bounds): the hashed subwords of word i are ``buckets[bounds[i]:bounds[i + 1]]``."""
    marked = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    data, bounds = word_bytes(marked)
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(data))
    owner = np.repeat(np.arange(len(words)), lengths)
    codes = np.zeros(len(data) + max(SIZES), np.uint32)
    codes[:len(data)] = data
    found, owners = [], []
    for size in SIZES:
        hashed = np.full(len(data), size, np.uint32)
        for i in range(size):
            hashed = hashed * np.uint32(16777619) ^ codes[i:i + len(data)]
        hashed = (hashed * np.uint32(2654435761)) >> np.uint32(17)
        fits = left >= size
        found.append(hashed[fits].astype(np.int64) % BUCKETS)
        owners.append(owner[fits])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def language_scores(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """A row of probabilities for each text."""
    codes, offsets, words = split_words(texts)
    buckets, bounds = subwords(words)
    per_word = sums_between(model.shares[buckets].astype(np.float64), bounds)
    total = np.maximum(1, sums_between(np.diff(bounds)[codes], offsets))
    raw = sums_between(per_word[codes], offsets) / total[:, None] + model.bias
    return softmax(raw * model.sharpness)


def softmax(raw: np.ndarray) -> np.ndarray:
    powers = np.exp(raw - raw.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_embeddings(bounds: np.ndarray, index: np.ndarray, count: np.ndarray, labels: np.ndarray, classes: int,
                     width: int, steps: int, batch: int, rate: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(shares, bias) after gradient descent on the cross entropy; the rate falls linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1 / width, (BUCKETS, width))
    weights, bias = np.zeros((width, classes)), np.zeros(classes)
    total = np.add.reduceat(count, bounds[:-1])
    for step in range(steps):
        rows = rng.integers(0, len(labels), batch)
        parts = [slice(bounds[r], bounds[r + 1]) for r in rows]
        shares = [count[p, None] / total[r] for p, r in zip(parts, rows, strict=True)]
        mean = np.stack([(embeddings[index[p]] * s).sum(axis=0) for p, s in zip(parts, shares, strict=True)])
        error = softmax(mean @ weights + bias)
        error[np.arange(batch), labels[rows]] -= 1
        pace = rate * (1 - step / steps)
        back = error @ weights.T
        weights -= pace * mean.T @ error / batch
        bias -= pace * 0.1 * error.mean(axis=0)
        for p, s, slope in zip(parts, shares, back, strict=True):
            embeddings[index[p]] -= pace * s * slope
    return embeddings @ weights, bias


def calibrated(raw: np.ndarray, labels: np.ndarray, precision: float) -> tuple[float, float]:
    """(sharpness, threshold) from scores of texts that the training left out.

    The sharpness makes the probabilities as likely as can be.  From the
    threshold on, at least ``precision`` of the predictions are right.
    """
    rows = np.arange(len(labels))
    sharpness = max(2.0 ** np.arange(-3, 1.5, 0.5), key=lambda s: np.log(softmax(raw * s)[rows, labels] + 1e-9).sum())
    scores = softmax(raw * sharpness)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == labels
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(rows) + 1))
    return float(sharpness), float(best[order][good[-1]]) if len(good) else 1.0


def fit_language(docs: DataFrame, labels: DataFrame, per_language: int = 500, key: str = "doc_id", text: str = "text",
                 width: int = 16, steps: int = 1500, batch: int = 16, rate: float = 20.0, precision: float = 0.99,
                 seed: int = 42) -> LanguageModel:
    """Learn from (key, label) rows, at most ``per_language`` of each label.

    Executors count the subwords; only those of the sample reach the driver.
    A fifth of the sample is left out of the training and sets the
    calibration.  Without labelled texts the model knows no language.
    """
    fields = [StructField("label", StringType()), StructField("index", ArrayType(IntegerType())),
              StructField("count", ArrayType(IntegerType()))]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, _, words = split_words(batch.column(text).slice(row, 1))
                buckets, bounds = subwords(words)
                times = np.bincount(codes, minlength=len(words))
                counts = np.bincount(buckets, np.repeat(times, np.diff(bounds)), BUCKETS)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(row, 1), batch.column("label").slice(row, 1),
                     pa.array([used], pa.list_(pa.int32())), pa.array([counts[used].astype(np.int32)], pa.list_(pa.int32()))],
                    [key, *[f.name for f in fields]])

    sample = labelled_sample(docs.select(key, text), labels, per_language, key)
    table = sample.mapInArrow(extract, StructType([docs.schema[key], *fields])).toArrow().sort_by(key)
    table = table.filter(pc.greater(pc.list_value_length(table["index"]), 0))
    languages = sorted(pc.unique(table["label"]).to_pylist())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    answers = np.array([languages.index(x) for x in table["label"].to_pylist()])
    index, count = (table[c].combine_chunks() for c in ("index", "count"))
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(index).to_numpy())])
    index, count = index.flatten().to_numpy(), count.flatten().to_numpy().astype(np.float64)
    held = np.arange(len(answers)) % 5 == 4 if len(answers) >= 25 else np.zeros(len(answers), bool)
    seen = np.flatnonzero(~held)
    at = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in seen])
    inner = np.concatenate([[0], np.cumsum(np.diff(bounds)[seen])])
    shares, bias = train_embeddings(inner, index[at], count[at], answers[seen], len(languages), width, steps, batch,
                                    rate, seed)
    check = np.flatnonzero(held) if held.any() else seen
    raw = np.stack([(shares[index[a:b]] * count[a:b, None]).sum(axis=0) / count[a:b].sum()
                    for a, b in zip(bounds[check], bounds[check + 1], strict=True)]) + bias
    sharpness, threshold = calibrated(raw, answers[check], precision)
    return LanguageModel(languages, shares.astype(np.float32), bias, sharpness, threshold)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row's other columns with ``lang_pred``, ``score`` (its probability) and ``accepted``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.  ``accepted`` tells whether
    the score reaches the calibrated threshold; whoever wants no doubtful
    languages keeps only those rows.
    """
    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    others = other_fields(docs, text, [f.name for f in new])
    kept = [f.name for f in others]
    names = pa.array([*model.languages, UNKNOWN])

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, text):
                texts = pc.fill_null(rows.column(text), "")
                scores = language_scores(texts, model)
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.languages)
                best = np.where(known, scores.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in kept],
                     names.take(pa.array(np.where(known, scores.argmax(axis=1), len(names) - 1))), pa.array(best),
                     pa.array(known & (best >= model.threshold))], [*kept, *[f.name for f in new]])

    return docs.select(*[f"`{c}`" for c in kept], text).mapInArrow(identify, StructType([*others, *new]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that a fifth of the documents never reached."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = docs.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("lang").alias("label"))
    texts = docs.select("doc_id", "text")
    return identify_language(texts, fit_language(texts, labels)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")

"""Token counts of whole texts, by a tokenizer's own library.

Texts go to Python in Arrow batches and only lengths come back.  A batch is
cut into slices of equal bytes, so one slice of long texts takes no more
memory than one of short texts.  Where a tokenizer drops white space, every
space is a safe place to cut a text: each distinct word is then encoded once
and remembered.  Other tokenizers get whole texts, of which the long ones are
cut at single spaces between letters, where their tokens never span.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from userlens.llm.words import byte_slices, gather_ranges, split_words, sums_between
from userlens.sources.tables import table_path

#: Texts of more characters are cut before tokenizers that keep white space see them.
LONG_TEXT = 100_000
WORDS_AT_ONCE = 2_000
#: Bytes that a Python worker's table of known words may take before it starts anew.
KNOWN_BYTES = 16 << 20
SEPARATOR = "\x01"
BETWEEN_LETTERS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """A tokenizer file's kind (its ending) and content, which travel to the executors with the task."""
    with open(path, "rb") as file:
        return os.path.splitext(path)[1], file.read()


class Encoder:
    """One tokenizer, loaded from its file's content."""

    def __init__(self, kind: str, content: bytes):
        self.specials: list[str] = []
        if kind == ".model":
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.keeps_space = False
        elif kind == ".json":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer
            model = Tokenizer.from_buffer(content)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.keeps_space = True
            self.specials = [t.content for t in model.get_added_tokens_decoder().values()]
        else:
            raise ValueError(f"no tokenizer library is known for files ending in {kind!r}")
        whole, *parts = self.encode([" Ab  cd.\n\r\tef ", "Ab", "cd.", "ef"])
        self.drops_space = list(whole) == [i for p in parts for i in p]
        upper, lower, mark = self.encode(["AQZ KLM", "aqz klm", SEPARATOR])
        self.drops_case = self.drops_space and list(upper) == list(lower)
        self.mark = mark[0] if len(mark) == 1 else None
        whole, *parts = self.encode(["ab.,c!", "ab", ".,c", "!"])
        self.cuts_punctuation = self.drops_space and list(whole) == [i for p in parts for i in p]
        self.forget()

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, counts): the ids of all words, one after the other, and how many each has.

        Words are joined to longer texts with a separator whose id shows
        where a word ends, since each call has a cost of its own.
        """
        listed = words.to_pylist()
        if self.mark is None or pc.any(pc.match_substring(words, SEPARATOR)).as_py():
            encoded = self.encode(listed)
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return np.fromiter((i for ids in encoded for i in ids), np.uint32, counts.sum()), counts
        joined = [f" {SEPARATOR} ".join([*listed[i:i + WORDS_AT_ONCE], ""]) for i in range(0, len(listed), WORDS_AT_ONCE)]
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(x, np.uint32) for x in self.encode(joined)]])
        ends = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def known_words(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in the table of known words, after the new ones have joined it."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(found))
        if len(new) == 0:
            return found.to_numpy()
        known = self.words.nbytes + self.ids_.nbytes + self.counts_.nbytes + self.starts.nbytes
        if known > KNOWN_BYTES and len(self.words):
            self.forget()
            return self.known_words(words)
        ids, counts = self.encode_words(new)
        self.starts = np.concatenate([self.starts, len(self.ids_) + np.cumsum(counts) - counts])
        self.counts_ = np.concatenate([self.counts_, counts])
        self.ids_ = np.concatenate([self.ids_, ids])
        first = len(self.words)
        self.words = pa.concat_arrays([self.words, new])
        where = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        where[pc.is_null(found).to_numpy(zero_copy_only=False)] = first + np.arange(len(new))
        return where

    def forget(self) -> None:
        """Start an empty table of known words."""
        self.words = pa.array([], pa.string())
        self.ids_, self.counts_, self.starts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, counts) of distinct words, in lower case and cut before punctuation where that changes no id."""
        if self.drops_case and not any(pc.any(pc.match_substring(words, s, ignore_case=True)).as_py() for s in self.specials):
            words = pc.ascii_lower(words)
        if self.cuts_punctuation:
            words = pc.replace_substring_regex(words, r"([a-z])([.,;:!?])", r"\1 \2")
        codes, offsets, parts = split_words(words)
        known = self.known_words(parts)[codes]
        counts = self.counts_[known]
        return self.ids_[gather_ranges(self.starts[known], counts)], sums_between(counts, offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        if self.drops_space:
            codes, offsets, words = split_words(texts)
            return sums_between(self.word_ids(words)[1][codes], offsets)
        parts = [list(cut_text(t or "", self.keeps_space)) for t in texts.to_pylist()]
        lengths = np.fromiter(map(len, self.encode([p for ps in parts for p in ps])), np.int64)
        return sums_between(lengths, np.cumsum([0, *map(len, parts)]))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ``ids[bounds[i]:bounds[i + 1]]``."""
        if self.drops_space:
            codes, offsets, words = split_words(texts)
            ids, counts = self.word_ids(words)
            starts = np.cumsum(counts) - counts
            used = counts[codes]
            return ids[gather_ranges(starts[codes], used)], np.concatenate([[0], np.cumsum(used)])[offsets]
        parts = [list(cut_text(t or "", self.keeps_space)) for t in texts.to_pylist()]
        encoded = self.encode([p for ps in parts for p in ps])
        ends = np.cumsum([0, *map(len, encoded)])
        return np.fromiter((i for ids in encoded for i in ids), np.uint32, ends[-1]), ends[np.cumsum([0, *map(len, parts)])]


@functools.lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> Encoder:
    """The loaded tokenizer, which a Python worker keeps from task to task."""
    return Encoder(kind, content)


def cut_text(text: str, keeps_space: bool, size: int = LONG_TEXT) -> Iterator[str]:
    """Parts of a long text, cut at single spaces between letters.

    The space goes to the right part where tokens hold a leading space, and
    is left out where the tokenizer sets one before each text itself.
    """
    start = 0
    while len(text) - start > size and (cut := BETWEEN_LETTERS.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start() if keeps_space else cut.end()
    yield text[start:]


def other_fields(docs: DataFrame, text: str, new: Iterable[str]) -> list[StructField]:
    """The fields of ``docs`` besides its text and those that an operator replaces by its own."""
    return [f for f in docs.schema.fields if f.name not in {text, *new}]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """Every row's other columns with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Special strings in a text are read as the library does by default, none
    are added, and nothing is truncated.  A NULL or empty text has no bytes
    and no tokens.  Repeated rows each get their count.  Input columns with
    the names of the new ones are replaced.
    """
    new = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
           StructField("over_limit", BooleanType())]
    others = other_fields(docs, text, [f.name for f in new])
    names = [f.name for f in others]
    kind, content = read_tokenizer(tokenizer)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(kind, content)
        for batch in batches:
            for rows in byte_slices(batch, text):
                texts = pc.fill_null(rows.column(text), "")
                n = tokens.counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in names], pc.binary_length(texts).cast(pa.int64()), pa.array(n, pa.int64()),
                     pa.array(n > limit)], [*names, *[f.name for f in new]])

    return docs.select(*[f"`{c}`" for c in names], text).mapInArrow(count, StructType([*others, *new]))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return count_tokens(docs, default_tokenizer(), limit=2048)

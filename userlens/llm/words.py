"""Arrow and numpy helpers for work on the words of many texts at once.

Text operators see the same words again and again.  They therefore split a
batch of texts into words, do the costly work once per distinct word, and
gather the results per text.  All of it runs on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, which bounds a task's memory.
SLICE_BYTES = 1 << 20


def byte_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of a batch's rows that hold about ``max_bytes`` of text each (one row at least)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, offsets, words): text i is ``words[codes[offsets[i]:offsets[i + 1]]]``.

    Words are separated by runs of ASCII white space.  A NULL text reads as
    an empty one.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(), offsets - offsets[0], coded.dictionary


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' UTF-8 bytes in one array, and where each word starts in it (one more than words)."""
    words = pa.concat_arrays([words]).cast(pa.large_string())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(words) + 1, words.offset * 8)
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[bounds[0]:bounds[-1]], bounds - bounds[0]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``, zero where that is empty."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.result_type(values, np.int64)),
                            np.cumsum(values, axis=0, dtype=np.result_type(values, np.int64))])
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of the ranges ``starts[i] .. starts[i] + counts[i] - 1``, one after the other."""
    ends = np.cumsum(counts)
    first = np.repeat(starts - (ends - counts), counts)
    return first + np.arange(ends[-1] if len(ends) else 0)

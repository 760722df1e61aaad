"""Text buffers shared by the operators: white-space pieces and byte-level word hashes.

All but :func:`row_name` works on one Arrow batch inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def row_name(id_col: str, text_col: str) -> Column:
    """Names a row by its id and a hash of its text.

    Results found for a row join back to it also where its id is null or other texts repeat it.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def pieces(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The runs of each text without ASCII white space: the number of each run's string,
    the distinct strings, and the n + 1 offsets of the texts among the runs.  Null is empty."""
    lists = pa.compute.ascii_split_whitespace(pa.compute.fill_null(texts, ""))
    counts = np.asarray(pa.compute.list_value_length(lists), np.int64)
    runs = lists.flatten()
    full = np.asarray(pa.compute.binary_length(runs), np.int64) > 0
    edges = np.r_[0, np.cumsum(counts)]
    edges = np.r_[0, np.cumsum(full)][edges]
    coded = runs.filter(pa.array(full)).dictionary_encode()
    return np.asarray(coded.indices, np.int64), coded.dictionary.to_pylist(), edges


def cut_by_size(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose ``sizes`` add up to about ``most`` (one row at least)."""
    groups = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` each.

    Bounds a task's memory by bytes of text, whatever the length of single texts.
    """
    for batch in batches:
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0), dtype=np.int64)
        yield from cut_by_size(batch, sizes, max_bytes)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n + 1 offsets of the texts; null is empty."""
    filled = pa.compute.fill_null(column.cast(pa.binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int32)[filled.offset: filled.offset + len(filled) + 1].astype(np.int64)
    if not len(filled) or filled.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    data = np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class SpanHashes:
    """64-bit hashes of any byte span of one buffer, equal for equal bytes.

    Prefix sums of a polynomial modulo 2**64 over randomised byte values; a span's
    hash is a difference of two sums, shifted back to the buffer's start.
    """

    def __init__(self, data: np.ndarray, seed: int = 0):
        values = mixed(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * seed))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_MULTIPLIER, len(data)), out=self._sums[1:])
        self._back = _powers(pow(_MULTIPLIER, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def fixed(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[width:] - self._sums[:n]) * self._back[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of word bytes; no run crosses texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    stop = np.zeros(len(data) + 1, bool)
    stop[1:] = inside[:-1] & ~inside[1:]
    stop[edges] |= inside[edges - 1]
    ends = np.flatnonzero(stop)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1

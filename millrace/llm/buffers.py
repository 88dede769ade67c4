"""Words, lines and hashes of many texts at once, on the raw UTF-8 bytes of Arrow string columns.

Tasks receive Arrow batches; these helpers look at a batch as one byte array
with document offsets, so that a few NumPy passes do what a Python loop over
words would.  Work arrays take several times the text's size, so Spark is asked
for batches of a few megabytes (``small_batches``), and these are cut into
smaller slices; a document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def small_batches(df: DataFrame) -> DataFrame:
    """The same frame, whose session from now on sends at most 4 MB a batch to Python, unless it has a limit of its own.

    By default a batch holds 10,000 rows or 64 MB, and both the executor and
    its Python process keep more than one copy of it.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_LIMIT, conf.get(_BATCH_LIMIT, "4m"))
    return df


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``limit`` bytes."""
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    # Arrow otherwise keeps freed memory for the life of the worker, while later tasks of other kinds need it.
    pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling, so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(33))
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


class SpanHashes:
    """64-bit hashes of any spans of one byte array, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverses
        if len(_powers) <= len(data):
            n = max(len(data) + 1, 1 << 16)
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _RADIX)]), dtype=np.uint64)
            _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _RADIX_INVERSE)]), dtype=np.uint64)
        terms = _BYTE_CODES[data]
        terms *= _powers[:len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _inverses[starts])


def counted(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


@dataclass
class Texts:
    """One slice of texts: bytes, document offsets and word spans.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.  ``first[d]:first[d + 1]`` are the words of
    document d.
    """

    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, table: np.ndarray | None = None) -> Texts:
        """``table`` replaces each byte first, say capitals by small letters and marks by spaces."""
        data, offsets = utf8(column)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        if table is not None:
            data = table[data]
        in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins, closes = in_word.copy(), in_word.copy()
        begins[1:] &= ~in_word[:-1]
        closes[:-1] &= ~in_word[1:]
        filled = np.flatnonzero(np.diff(offsets))
        heads, tails = offsets[filled], offsets[filled + 1] - 1
        begins[heads], closes[tails] = in_word[heads], in_word[tails]
        starts = np.flatnonzero(begins)
        return cls(data, offsets, in_word, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.n_words)


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside documents, and the word at which each starts."""
    n = np.diff(first)
    total = len(hashes) - width + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(total, np.uint64)
    for k in range(width):
        value = (value ^ hashes[k:k + total]) * np.uint64(0x9FB21C651E98DF25) + np.uint64(k + 1)
        value ^= value >> np.uint64(29)
    left = np.repeat(first[1:], n) - np.arange(len(hashes))
    at = np.flatnonzero(left[:total] >= width)
    return mixed(value[at]), at

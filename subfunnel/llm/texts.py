"""Texts of an Arrow batch as one run of UTF-8 bytes, and the words in it.

The operators of this package work on whole batches with NumPy: a batch of
texts is one byte array plus the offset of every row, words are index ranges
into it, and a word's hash is read off a running sum. No Python object is made
per word.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Rows are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_RADIX = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Byte ranges of the words of several texts, in order, and the first word of every row (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and the offset of every row; a missing text is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def runs(column: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column cut into consecutive slices of about ``most`` bytes, with the first row of each."""
    _, at = text_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield lo, column.slice(lo, hi - lo)
        lo = hi


def find_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` (a flag per byte value) that stay within a row."""
    inside = word_bytes[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[at] = False
    after[:-1] = inside
    after[at] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, at))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the radix and of its inverse modulo 2**64."""
    out = []
    for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, equal wherever the bytes are equal."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def sliding_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes; entry i covers words i to i + size - 1."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_RADIX) + words[k : k + n]
    return mix(out)


def map_texts(docs: DataFrame, columns: list[str], work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` on runs of rows holding only ``columns``, the text last; a table of any other columns is accepted."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lo, part in runs(batch.column(len(columns) - 1)):
                yield work(batch.slice(lo, len(part)))

    return docs.select(*columns).mapInArrow(batches, schema)

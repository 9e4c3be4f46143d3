"""Text columns as flat numpy arrays: words, lines and content hashes without a Python string per row.

All functions work on one block of texts laid end to end as UTF-8 bytes.
Blocks hold a few megabytes, so the arrays of a task stay small however many
rows its partition has; only a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000
#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"
NULL_ID = (1 << 63) - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
IS_SEPARATOR = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(_BASE_INVERSE)


class RangeHasher:
    """Hashes of any range of a value sequence, equal for equal content wherever it stands."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def grams(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values, by its start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for blocks of rows; text i is ``bytes[offsets[i]:offsets[i + 1]]``, empty for null."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            own = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
            first = last


def runs_outside(is_border: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs without a border byte that stay within one text: starts, ends, and runs before each text."""
    inside = np.zeros(len(is_border) + 1, bool)
    np.logical_not(is_border, out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets[:-1]] = inside[offsets[:-1]]
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & (~inside[1:] | starts[1:])
    starts_at, ends_at = np.flatnonzero(starts[:-1]), np.flatnonzero(ends)
    return starts_at, ends_at, np.searchsorted(starts_at, offsets)


class Words:
    """The words of a block: byte ranges, content hashes, and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.offsets = runs_outside(IS_SEPARATOR[data], offsets)
        self.hashes = RangeHasher(BYTE_VALUES[data]).ranges(self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting numbers is several times faster than numpy's hash table for them."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def take_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an array of binary values."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    values = data[np.repeat(starts - places[:-1], ends - starts) + np.arange(places[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(values)])


class KnownHashes:
    """A set of hashes as a sorted array, behind a table of their leading bits that turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known hashes, and their numbers in the sorted array."""
        place = np.flatnonzero(self.leading[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[place]), len(self.hashes) - 1)
        known = self.hashes[number] == hashes[place]
        return place[known], number[known]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    edges = np.bincount(starts, minlength=size + 1).astype(np.int64) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def document_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns that tell rows apart: ``id`` (a null sorts last) and ``tag``, which differs for other texts under one id."""
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)).alias("id"),
        F.shiftright(F.xxhash64(F.col(text)), 32).cast("int").alias("tag"),
    ]

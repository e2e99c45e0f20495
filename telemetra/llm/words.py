"""Vectorised words and word n-grams of whole texts, for use inside Arrow tasks.

Words are runs of bytes outside ASCII white space (``\\x20``, ``\\x09``-``\\x0D``).
A word is stood for by a 64-bit hash of its bytes, so that millions of words per
second can be counted, joined and compared without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHashes:
    """64-bit hashes of any spans of some bytes, equal wherever the same bytes stand."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self._sums[end] - self._sums[start]) * self._inverse[start])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return SpanHashes(data).of(start, end)


@dataclass(frozen=True)
class Words:
    """The words of a slice of rows: bytes, extents, owning row and hash of each."""

    first_row: int
    rows: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of every run of n words within one row."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return self.row[:0], self.hash[:0]
        mixed = np.zeros(count, np.uint64)
        for k in range(n):
            mixed = mixed * np.uint64(_BASE) + self.hash[k : k + count]
        whole = self.row[:count] == self.row[n - 1 :]
        return self.row[:count][whole], scramble(mixed[whole])


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of an Arrow string array, slice by slice; a null text has none.

    ``lower`` folds A-Z to a-z and leaves every other byte as it is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    whole = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    for first, last in _slices(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        data = whole[begin:end]
        if lower:
            data = _LOWER[data]
        edge = offsets[first : last + 1] - begin
        solid = np.zeros(len(data) + 2, np.int8)
        solid[1:-1] = ~_SPACE[data]
        change = np.diff(solid)
        begins, ends = change == 1, change == -1
        # Two texts can touch without white space between them; a word ends where its text does.
        inner = edge[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        touching = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
        begins[touching] = ends[touching] = True
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
        hashed = hash_spans(data, start, stop)
        row = np.searchsorted(edge, start, side="right") - 1
        yield Words(first, last - first, data, start, stop, row, hashed)
    # Workers live on between tasks; what Arrow has freed goes back to the system.
    pa.default_memory_pool().release_unused()

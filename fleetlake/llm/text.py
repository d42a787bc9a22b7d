"""Vectorised word handling over Arrow text columns.

Words are maximal runs of bytes other than the six ASCII white-space bytes.
Texts are handled whole, in slices of about a megabyte, so that a task's
memory follows its longest text and not its number of rows.  A word is known by a
64-bit fingerprint taken from running sums over the slice, which costs a few
array operations instead of one object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACES = (9, 10, 11, 12, 13, 32)
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64


@dataclass
class Slice:
    """Some neighbouring texts of a column: their bytes and where each begins."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice: byte bounds, and per text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """A text column cut between texts into slices of about ``size`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = offsets[first : last + 1]
        yield Slice(first, part - part[0], data[part[0] : part[-1]])
        first = last


@cache
def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(SPACES)] = True
    return table


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    """A random code for each byte; upper-case ASCII letters share their lower-case code if asked."""
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse up to ``n``, kept for the next slice."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        made = []
        for factor in (BASE, inverse):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def words(part: Slice) -> Words:
    """Find the words of a slice; none reaches over the end of its text."""
    inside = ~_is_space()[part.data]
    n = len(inside)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, part.offsets))


def fingerprints(part: Slice, found: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    power, inverse = _power_tables(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[part.data] * power[: len(part.data)], out=sums[1:])
    return mix((sums[found.end] - sums[found.start]) * inverse[found.start])


def windows(marks: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` neighbouring word fingerprints, in order."""
    n = len(marks) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + marks[k : k + n]
    return mix(total)

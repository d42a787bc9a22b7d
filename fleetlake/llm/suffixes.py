"""Sorting suffixes of byte texts by comparing hashes instead of bytes.

One pass over a text gives the polynomial hash of every prefix, from which the hash of
any substring follows in constant time.  The common extension of two suffixes is then
found by binary search on its length, so a comparison costs the logarithm of the
length and not the length itself.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from fleetlake.llm.text import mix


@lru_cache(maxsize=2)
def _tables(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte codes, and the powers of a random odd base and of its inverse."""
    draw = np.random.default_rng(seed)
    codes = draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = int(draw.integers(1, 2**60)) * 8 + 5
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return codes, *powers


class PrefixHashes:
    """The bytes of a text and the hashes of all its prefixes."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        self.data = data
        size = 1 << max(16, len(data).bit_length())
        codes, power, self.inverse = _tables(size, seed)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * power[: len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, in order."""
        n = len(self.data) - length + 1
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hashes of some substrings; equal substrings have equal hashes."""
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes, up to ``limit``, the suffixes at ``a`` and ``b`` share."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (limit.bit_length() - 1)
        while step:
            longer = shared + step
            fits = longer <= limit
            step_or_none = np.where(fits, step, 0)
            equal = self.of(a + shared, step_or_none) == self.of(b + shared, step_or_none)
            shared = np.where(fits & equal, longer, shared)
            step >>= 1
        return shared


def _not_after(text: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int, ties: np.ndarray) -> np.ndarray:
    """Whether the suffix at ``a`` comes before the one at ``b``; equal ones do where ``ties`` says so."""
    shared = text.common(a, b, limit)
    last = np.minimum(shared, limit - 1)
    return np.where(shared == limit, ties, text.data[a + last] < text.data[b + last])


def _merge_sort(text: PrefixHashes, start: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """Merge sort of all groups at once: runs double in length until the largest group is one run."""
    order = np.argsort(group, kind="stable")
    firsts = np.flatnonzero(np.diff(group[order], prepend=-1))
    sizes = np.diff(firsts, append=len(order))
    begin, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        at = np.flatnonzero(size > width)
        place = at - begin[at]
        run = place // width
        other = np.minimum((run ^ 1) * width, size[at])
        low, high = begin[at] + other, begin[at] + np.minimum(other + width, size[at])
        first = low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            # Equal suffixes keep their order: those of the left run come first.
            before = _not_after(
                text, start[order[middle]], start[order[at[open_]]], limit, run[open_] % 2 == 1
            )
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[begin[at] + (run & ~1) * width + place % width + low - first] = order[at]
        order = merged
        width *= 2
    return order


def sort_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``start`` within their groups by their first ``limit`` bytes.

    Every suffix must have ``limit`` bytes, and groups are numbered from 0.  Returns the order, and for each place in
    it whether the suffix there equals the one before it in all ``limit`` bytes and is of the same group.
    The order is checked byte by byte, and made anew with other hashes should two of them have collided.
    """
    seed = 0
    while True:
        order = _merge_sort(PrefixHashes(data, seed), start, group, limit)
        text = np.lib.stride_tricks.sliding_window_view(data, limit)[start[order]] if len(order) else np.empty((0, limit))
        same_group = group[order][1:] == group[order][:-1]
        differs = text[1:] != text[:-1]
        where = differs.argmax(1)
        rows = np.arange(len(where))
        equal = ~differs[rows, where]
        rising = text[:-1][rows, where] < text[1:][rows, where]
        if np.all(~same_group | equal | rising):
            return order, np.concatenate([[False][: len(order)], same_group & equal])
        seed += 1

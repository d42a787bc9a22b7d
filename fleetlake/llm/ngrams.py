"""Character n-gram models with modified Kneser-Ney smoothing.

Bytes are folded to 64 symbols, so that an n-gram is a small number and a model
has at most ``64 ** ORDER`` entries however large the corpus is.  Entries are kept as
arrays sorted by that number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 6
ORDER = 4
START = 0


def _fold_bytes() -> np.ndarray:
    """Symbol of each byte: letters keep their identity and case, others go by kind."""
    kinds = np.full(256, 59, np.uint32)  # symbols and control characters
    kinds[97:123] = np.arange(1, 27)
    kinds[65:91] = np.arange(27, 53)
    kinds[48:58] = 53
    kinds[32] = 54
    kinds[[9, 10, 11, 12, 13]] = 55
    kinds[[ord(c) for c in ",.;:"]] = 56
    kinds[[ord(c) for c in "!?"]] = 57
    kinds[[ord(c) for c in "'\"-()"]] = 58
    kinds[0x80:0xC0] = 60 + np.arange(64) % 3
    kinds[0xC0:] = 63
    return kinds


SYMBOLS = _fold_bytes()


def grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte, as a number; each text starts afresh."""
    symbols = SYMBOLS[data]
    out = symbols.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, order):
        if back < len(symbols):
            out[back:] |= symbols[:-back] << np.uint32(BITS * back)
    # Clear what reached over from the text before: the k-th byte has k symbols behind it.
    for k in range(order - 1):
        places = starts + k
        places = places[places < len(out)]
        out[places] &= np.uint32((1 << BITS * (k + 1)) - 1)
    return out


@dataclass
class Level:
    """N-grams of one length with their log-probabilities, and contexts with their back-off weights."""

    grams: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in a sorted array, and whether it does."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off a count of 1, 2, and 3 or more, from how many n-grams have counts 1 to 4."""
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.1, (0.9, 1.9, 2.9))


def fit(codes: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[Level]:
    """The model of n-gram counts (sorted, distinct codes), shortest n-grams first."""
    tables = [(codes.astype(np.uint32), counts.astype(np.float64))]
    for length in range(order - 1, 0, -1):  # shorter n-grams count the symbols seen before them
        shorter = tables[0][0] & np.uint32((1 << BITS * length) - 1)
        found, seen = np.unique(shorter, return_counts=True)
        tables.insert(0, (found, seen.astype(np.float64)))
    levels: list[Level] = []
    for length, (found, seen) in enumerate(tables, 1):
        contexts, place = np.unique(found >> np.uint32(BITS), return_inverse=True)
        contexts = found[np.unique(place, return_index=True)[1]] >> np.uint32(BITS) if len(found) else contexts
        off = _discounts(seen)[np.minimum(seen, 3).astype(int) - 1]
        total = np.bincount(place, seen)
        backoff = np.bincount(place, off) / total
        if levels:
            below = np.exp(score(levels, found & np.uint32((1 << BITS * (length - 1)) - 1)))
        else:
            below = np.full(len(found), 2.0**-BITS)
        p = (seen - off) / total[place] + backoff[place] * below
        levels.append(Level(found, np.log(p).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
    return levels


def score(levels: list[Level], wanted: np.ndarray) -> np.ndarray:
    """The log-probability of the last symbol of each n-gram given those before it."""
    top = levels[-1]
    at, known = _find(top.grams, wanted)
    out = top.logp[at]
    missing = np.flatnonzero(~known)
    if len(missing):
        rest = wanted[missing]
        if len(levels) > 1:
            lower = score(levels[:-1], rest & np.uint32((1 << BITS * (len(levels) - 1)) - 1))
        else:
            lower = np.full(len(rest), -BITS * np.log(2), np.float32)
        at, known = _find(top.contexts, rest >> np.uint32(BITS))
        out[missing] = lower + np.where(known, top.backoff[at], 0)
    return out

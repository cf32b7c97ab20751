"""64-bit hashes of ranges of an array, and of the words and lines of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()  # A-Z as a-z
_FOLDED[65:91] = _BYTES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power(i: int, n: int) -> np.ndarray:
    """Powers 0 to n of the base (0) or of its inverse (1)."""
    if len(_powers[i]) <= n:
        factors = np.full(max(n + 1, 1 << 21), _INVERSE if i else _BASE, np.uint64)
        factors[0] = 1
        _powers[i] = np.multiply.accumulate(factors)
    return _powers[i]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash values[start:end] of each range; equal ranges have equal hashes wherever they lie."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power(0, len(values))[:len(values)], out=total[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * power(1, len(values))[starts] + lengths)


@dataclass
class Words:
    """The words of many texts: runs of bytes other than space and \\t to \\r."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # of each text, in words
    inside: np.ndarray  # per byte, whether it is in a word


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    stops[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), inside)


def word_hashes(data: np.ndarray, words: Words, fold: bool = False) -> np.ndarray:
    """A hash per word; ``fold`` takes A-Z as a-z."""
    return range_hashes((_FOLDED if fold else _BYTES)[data], words.starts, words.ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within a text, and the word each begins at."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(np.arange(len(hashes)) + size <= bounds[1:][owner]) if len(hashes) else np.zeros(0, np.int64)
    return range_hashes(hashes, at, at + size), at

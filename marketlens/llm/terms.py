"""The words of many texts as one run of bytes, for counting and searching phrases.

A word is a run of digits, letters a-z (A-Z count as such) and any other characters beyond
ASCII. White space and ASCII punctuation only separate words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from marketlens.llm.buffers import spread
from marketlens.llm.hashing import find_words

_SPACE = 32
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:48] = _FOLDED[58:65] = _FOLDED[91:97] = _FOLDED[123:128] = _SPACE
_FOLDED[65:91] = _FOLDED[97:123]

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):  # the reflected polynomial of CRC-32
    _CRC = np.where(_CRC & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (_CRC >> np.uint32(1))
LONG = 64  # bytes from which a checksum is taken by itself


@dataclass
class Terms:
    data: np.ndarray  # all words, each with one space after it
    starts: np.ndarray  # of each word in ``data``
    ends: np.ndarray
    bounds: np.ndarray  # of each text, in words
    places: np.ndarray  # where each word ends in the bytes of the texts


def read_terms(data: np.ndarray, offsets: np.ndarray) -> Terms:
    folded = _FOLDED[data]
    words = find_words(folded, offsets)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    joined = folded[np.minimum(spread(words.starts, lengths + 1), max(len(data) - 1, 0))]
    joined[ends] = _SPACE
    return Terms(joined, ends - lengths, ends, words.bounds, words.ends)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start:end] of each range."""
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")[::-1]  # ranges that go on are always in front
    at, left = starts[order], lengths[order]
    found = np.full(len(order), 0xFFFFFFFF, np.uint32)
    first = int(np.count_nonzero(left > LONG))
    for i in range(LONG if len(left) > first else 0):
        last = len(left) - int(np.searchsorted(left[::-1], i, "right"))
        if last <= first:
            break
        own = found[first:last]
        found[first:last] = _CRC[(own ^ data[at[first:last] + i]) & np.uint32(255)] ^ (own >> np.uint32(8))
    found = ~found
    for i in range(first):
        found[i] = zlib.crc32(data[at[i]:at[i] + left[i]])
    out = np.empty_like(found)
    out[order] = found
    return out

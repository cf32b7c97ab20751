"""Counts over whole texts, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.hashing import (Words, byte_values, find_words, mix, range_hashes,
                                    window_hashes, word_hashes)

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words


@dataclass
class Texts:
    """What the counts and the line rules need of a run of texts."""

    data: np.ndarray
    offsets: np.ndarray
    words: Words
    hashes: np.ndarray  # of words
    line_starts: np.ndarray  # in bytes
    line_ends: np.ndarray
    line_owner: np.ndarray
    line_words: np.ndarray

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """The number of bytes of each text for which a condition holds."""
        return np.diff(np.concatenate([[0], np.cumsum(per_byte)])[self.offsets])


def read(data: np.ndarray, offsets: np.ndarray) -> Texts:
    words = find_words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1),
                            np.searchsorted(offsets, breaks, "right") - 1]).astype(np.int64)
    order = np.lexsort([starts, owner])
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = offsets[1:]
    counts = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    return Texts(data, offsets, words, word_hashes(data, words), starts, ends, owner, counts)


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item, whether its text has it twice or more, and whether it had it before."""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def base_counts(t: Texts) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, repeated lines, and words in repeated windows."""
    texts = len(t.offsets) - 1
    n_words = np.diff(t.words.bounds)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    full = t.line_words > 0
    lines = range_hashes(byte_values(t.data), t.line_starts[full], t.line_ends[full])
    line_owner = t.line_owner[full]
    windows, at = window_hashes(t.hashes, t.words.bounds, WINDOW)
    owner = np.repeat(np.arange(texts), n_words)
    again, _ = repeats(owner[at], windows)
    edges = np.zeros(len(t.hashes) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW, -1)
    covered = np.cumsum(edges)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": t.sums(t.words.inside & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.sums(symbol[t.data]),
        "n_dup_lines": np.bincount(line_owner[repeats(line_owner, lines)[1]], minlength=texts),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts),
    }

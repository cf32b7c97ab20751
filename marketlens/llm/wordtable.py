"""Token ids of texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from marketlens.llm.buffers import spread

# The characters with Unicode's White_Space property. Python's own \s also takes \x1c-\x1f.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Words with the one space before them, and the other white space in between.
SPACED_WORDS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WORDS = re.compile(f"[^{SPACES}]+")


class WordTable:
    """Looks words up in a table of their ids and has missing ones encoded.

    ``encode`` takes distinct words and returns all their ids in a row, and how many
    each word has. The table starts afresh when it holds ``limit`` words, so its memory
    is bounded; this changes no result.
    """

    def __init__(self, pattern: re.Pattern,
                 encode: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 600_000) -> None:
        self.pattern, self.encode, self.limit = pattern, encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        first, last = len(self.known), len(self.known) + len(words)
        while last > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:last] = lengths
        self.used += len(ids)
        self.known.update(zip(words, range(first, last)))

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts in a row, and how many each text has."""
        words: list[str] = []
        ends = []
        for text in texts:
            words += self.pattern.findall(text)
            ends.append(len(words))
        missing = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self._clear()
            missing = list(set(words))
        if missing:
            self._learn(missing)
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[rows]
        total = np.concatenate([[0], np.cumsum(lengths)])[np.array([0, *ends])]
        return self.ids[spread(self.starts[rows], lengths)], np.diff(total)

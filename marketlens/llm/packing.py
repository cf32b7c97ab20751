"""Pack tokenised documents into training sequences of a fixed length.

Every partition is packed online in bounded space: it keeps at most ``open_windows``
sequences open, places what is left of a document where it fits best, and when it fits
nowhere closes the fullest window. A gap of at least ``fragment`` tokens in that window is
filled by cutting the document first, so no closed window has a larger gap. At the end of a partition its open
windows are joined, which leaves one partial window; the partial windows of all
partitions are packed the same way in a last, small step.

Every token lies in exactly one piece. A NULL or empty text is its end token alone.
Repeated rows are packed like any others.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, spread, stored, texts_of
from marketlens.llm.wordtable import WORDS, WordTable

LENGTH = 2048
PIECE = ("doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary, "
         "part long")
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                   ("part", pa.int64())])
PARTS_TOGETHER = 1024  # partial windows that one task joins

# A tokenizer that drops white space and case cuts texts like this once they are in lower case. That
# is only sure for these characters; words with others are left whole, for it to normalise and cut.
_OTHER = re.compile("[^\t-\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]"
                     "|[^\\sa-z0-9\u00df-\u00f6\u00f8-\u00ff]+")


class _Cutter:
    """Cuts texts into pieces that can be encoded one by one."""

    @staticmethod
    def findall(text: str) -> list[str]:
        if not _OTHER.search(text):
            return _PIECES.findall(text.lower())
        return [piece for word in WORDS.findall(text)
                for piece in ([word] if _OTHER.search(word) else _PIECES.findall(word.lower()))]


@functools.lru_cache(maxsize=1)
def _table(path: str) -> WordTable:
    """Ids by a tokenizer that drops white space, kept for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    last = np.zeros(tokenizer.get_vocab_size(), bool)  # whether a token ends a piece
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(some: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = np.array([bool(_OTHER.search(one)) for one in some], bool)
        cut = [one for one, other in zip(some, whole) if not other]
        parts = [tokenizer.encode_batch_fast([" ".join(cut[first:first + 1000])], add_special_tokens=False)[0].ids
                 for first in range(0, len(cut), 1000)]
        words = tokenizer.encode_batch_fast([one for one, other in zip(some, whole) if other], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(own, np.int32) for own in parts)])
        lengths = np.zeros(len(some), np.int64)
        lengths[~whole] = np.diff(np.flatnonzero(last[ids]), prepend=-1)
        lengths[whole] = [len(word.ids) for word in words]
        starts, order = np.zeros(len(some), np.int64), np.argsort(whole, kind="stable")
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        ids = np.concatenate([ids, np.array([i for word in words for i in word.ids], np.int32)])
        return ids[spread(starts, lengths)], lengths

    return WordTable(_Cutter(), encode)


class Packer:
    """The open windows of one partition. ``closed`` gathers the pieces of full ones."""

    def __init__(self, first_id: int, length: int, open_windows: int, fragment: int) -> None:
        self.next_id, self.length = first_id, length
        self.most, self.fragment = open_windows, fragment
        self.open: list[tuple[int, list[tuple]]] = []  # tokens so far, pieces
        self.closed: list[tuple] = []

    def _close(self, window: list[tuple], part: int | None = None) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            self.closed.append((doc_id, start, doc_tokens, self.next_id, offset, ids.tobytes(), part))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        while len(ids) >= self.length:
            self._close([(doc_id, start, doc_tokens, ids[:self.length])])
            ids, start = ids[self.length:], start + self.length
        while len(ids):
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.length]
            if fits:
                used, i = max(fits)
            elif len(self.open) < self.most:
                self.open.append((0, []))
                used, i = 0, len(self.open) - 1
            else:
                used, i = max((used, i) for i, (used, _) in enumerate(self.open))
                gap = self.length - used
                window = self.open.pop(i)[1]
                if gap >= self.fragment:
                    window.append((doc_id, start, doc_tokens, ids[:gap]))
                    ids, start = ids[gap:], start + gap
                self._close(window)
                continue
            self.open[i][1].append((doc_id, start, doc_tokens, ids))
            if used + len(ids) == self.length:
                self._close(self.open.pop(i)[1])
            else:
                self.open[i] = (used + len(ids), self.open[i][1])
            return

    def finish(self, part: int | None) -> None:
        """Join the open windows by cutting; the last, partial one is marked with ``part``."""
        rest = [piece for _, window in self.open for piece in window]
        self.open, window, used = [], [], 0
        for doc_id, start, doc_tokens, ids in rest:
            while len(ids):
                some = ids[:self.length - used]
                window.append((doc_id, start, doc_tokens, some))
                ids, start, used = ids[len(some):], start + len(some), used + len(some)
                if used == self.length:
                    self._close(window)
                    window, used = [], 0
        if window:
            self._close(window, part)

    def take(self) -> pa.RecordBatch:
        rows, self.closed = self.closed, []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*rows), ARROW)]
            if rows else [pa.array([], kind.type) for kind in ARROW], schema=ARROW)


def pack(documents: DataFrame, tokenizer_path: str, end_token: int = 1, length: int = LENGTH,
         open_windows: int = 32, fragment: int = 16) -> DataFrame:
    """One row per piece: doc_id, start, doc_tokens, sequence_id, offset, ids.

    ``start`` counts the document's tokens before the piece, ``offset`` those of the
    sequence. ``ids`` are little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer_path)
        part = TaskContext.get().partitionId()
        packer = Packer(part << 32, length, open_windows, fragment)
        for batch, _, _ in pieces(batches, "text"):
            flat, lengths = table([x or "" for x in batch.column("text").to_pylist()])
            ends = np.cumsum(lengths)
            for doc_id, end, n in zip(batch.column("doc_id").to_pylist(), ends, lengths):
                ids = np.append(flat[end - n:end], end_token).astype("<u4")
                packer.add(doc_id, 0, len(ids), ids)
            yield packer.take()
        packer.finish(part)
        yield packer.take()

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("part", "ascending"), ("offset", "ascending")])
        first = rows.column("part")[0].as_py() // PARTS_TOGETHER
        packer = Packer((1 << 62) + (first << 32), length, open_windows, fragment)
        packer.open = [(0, [(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4"))
                            for r in rows.to_pylist()])]
        packer.finish(None)
        return pa.Table.from_batches([packer.take()])

    packed = stored(texts_of(documents).mapInArrow(run, PIECE), "packed")
    partial = packed.where("part is not null")
    joined = partial.groupBy(F.floor(F.col("part") / PARTS_TOGETHER)).applyInArrow(join, PIECE)
    return packed.where("part is null").unionByName(joined).drop("part")


def packed_pieces(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids."""
    packed = pack(documents, tokenizer_path)
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

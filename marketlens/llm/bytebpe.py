"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern of the vocabulary. Distinct pieces are merged
together in numpy matrices, one row a piece and pieces of like length in one matrix:
each round, every row merges its leftmost pair of lowest rank, until no pair is in the
vocabulary. Ranks of pairs come from a hash table over pairs of ids.

A NULL or empty text has no ids. Rows, repeated or not, and other columns pass through.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.buffers import pieces, spread, texts_of
from marketlens.llm.wordtable import SPACED_WORDS, WordTable

# The split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
LONGEST_ROW = 256  # bytes; longer pieces are merged one by one
NONE = np.int32(2**31 - 1)


class Vocabulary:
    """The tokens of a rank file, and the ranks of all pairs that make a token."""

    def __init__(self, lines: Sequence[bytes]) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank)
                 for t, rank in self.ranks.items() for i in range(1, len(t))
                 if t[:i] in self.ranks and t[i:] in self.ranks]
        self._hash_pairs(np.array([k for k, _ in pairs], np.int64),
                         np.array([r for _, r in pairs], np.int32))

    def _hash_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a key that finds its slot taken goes to the next one."""
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) & (1 << self.bits) - 1
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's token, NONE where there is none (or an id is below 0)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slot(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (1 << self.bits) - 1
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return np.where((left < 0) | (right < 0), NONE, ranks)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of ids, padded with -1 at its end, to the last pair."""
        done = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = lowest == NONE
            if over.any():
                done[rows[over], :ids.shape[1]] = ids[over]
                rows, ids, ranks, at, lowest = (x[~over] for x in (rows, ids, ranks, at, lowest))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = lowest
            after = np.arange(ids.shape[1] - 1)[None, :] > at[:, None]  # moves up by one
            ids = np.where(after, ids[:, 1:], ids[:, :-1])
            after = np.arange(ranks.shape[1] - 1)[None, :] >= at[:, None]
            ranks = np.where(after, ranks[:, 1:], ranks[:, :-1])
            for side in (-1, 0):
                near = (at + side >= 0) & (at + side < ranks.shape[1])
                i, j = each[near], at[near] + side
                ranks[i, j] = self.pair_ranks(ids[i, j], ids[i, j + 1])
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece. All pairs of the lowest rank merge in one round.

        That equals merging them from the left one at a time unless a merge makes a
        pair of a lower rank; then only the leftmost pair merges in that round.
        """
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # of touching pairs, every other one
            for chosen in (at, at[:1]):
                merged = ids.copy()
                merged[chosen] = lowest
                merged = np.delete(merged, chosen + 1)
                new = self.pair_ranks(merged[:-1], merged[1:])
                if not len(new) or new.min() >= lowest:
                    break
            ids, ranks = merged, new
        return ids

    def encode_pieces(self, found: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each piece; a piece that is a token as it stands is that token."""
        out: list[np.ndarray | None] = [None] * len(found)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(found):
            if piece in self.ranks:
                out[i] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > LONGEST_ROW:
                out[i] = self.merge_long(self.single[np.frombuffer(piece, np.uint8)])
            else:
                by_length.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, members in by_length.items():
            for first in range(0, len(members), 1 << 14):
                some = members[first:first + (1 << 14)]
                data = np.frombuffer(b"".join(found[i] for i in some), np.uint8)
                lengths = np.array([len(found[i]) for i in some])
                filled = np.arange(width)[None, :] < lengths[:, None]
                ids = np.full((len(some), width), -1, np.int32)
                ids[filled] = self.single[data]
                merged = self.merge_rows(ids)
                counts = (merged >= 0).sum(1)
                for i, row, n in zip(some, merged, counts):
                    out[i] = row[:n]
        return out

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [[m.encode() for m in SPLIT.findall(word)] for word in words]
        distinct = list({piece for word in cut for piece in word})
        ids = dict(zip(distinct, self.encode_pieces(distinct)))
        flat = [ids[piece] for word in cut for piece in word]
        lengths = np.array([sum(len(ids[piece]) for piece in word) for word in cut], np.int64)
        return np.concatenate(flat) if flat else np.zeros(0, np.int32), lengths


SPLIT = regex.compile(PATTERN)


@functools.lru_cache(maxsize=1)
def _table(path: str) -> tuple[Vocabulary, WordTable]:
    """The vocabulary and its words so far, kept for all tasks of a Python worker."""
    with open(path, "rb") as lines:
        vocabulary = Vocabulary(lines.read().splitlines())
    return vocabulary, WordTable(SPACED_WORDS, vocabulary.encode_words)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(df: DataFrame, text: str, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add the token ids of the whole text as an array column. Special tokens are text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(ranks_path)[1]
        for batch, _, _ in pieces(batches, text):
            flat, lengths = table([x or "" for x in batch.column(text).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield _with_column(batch, ids, pa.ListArray.from_arrays(offsets, flat))

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, ids: str, ranks_path: str, text: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for. NULL ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _table(ranks_path)[0]
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                column = batch.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False)
                counts = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
                lengths = vocabulary.lengths[flat]
                data = vocabulary.bytes[spread(vocabulary.starts[flat], lengths)]
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                values = pa.Array.from_buffers(pa.binary(), len(batch), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield _with_column(batch, text, values)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(text, T.BinaryType())]))


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document, how many tokens it has and digests of its ids and of the decoded bytes."""
    coded = encode(texts_of(documents), "text", ranks_path).drop("text")
    both = decode(coded, "ids", ranks_path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

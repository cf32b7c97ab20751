"""Draw documents that resemble a target collection, by importance resampling.

Words are counted in hashed buckets, over all documents and over the target. A bucket's
gain is the log ratio of the two shares, a document's weight the sum of its gains. Gumbel
noise that depends on the id alone is added, so the best scores are a weighted draw without
replacement that any rerun repeats.

The cutoff between drawn and other documents is found without sorting them all: every
partition names the median of the keys it has left, the medians weighted by these numbers
give a pivot, and at least a quarter of all keys falls away each time. Only the drawn
documents are then sorted.

NULL and empty texts have no words, and weight 0. Rows of a repeated id are separate
documents; those that equal the cutoff in score and id are all drawn. An empty target or
table is fine.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbering import global_row_number
from marketlens.llm.buffers import pieces, stored, texts_of
from marketlens.llm.terms import checksums, read_terms

BUCKETS = 10_000
LEAST_WORDS = 20  # of documents that can be drawn
FEW = 10_000  # keys that are sorted at once
_SIDES = "over long, over_score long, over_id long, same long, under long, under_score long, under_id long"


def _features(data: np.ndarray, offsets: np.ndarray, longest: int,
              buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of each run, and the bounds of each text in them."""
    terms = read_terms(data, offsets)
    for size in range(1, longest + 1):
        counts = np.maximum(np.diff(terms.bounds) - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(bounds[-1]) + np.repeat(terms.bounds[:-1] - bounds[:-1], counts)
        hashes = checksums(terms.data, terms.starts[first], terms.ends[first + size - 1])
        yield (hashes % np.uint32(buckets)).astype(np.int64), bounds


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in pieces(batches, "text"):
            for found, _ in _features(data, offsets, longest, buckets):
                total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # one row a bucket
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one word run of each bucket adds to a weight, in thousandths."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int, seed: int) -> int:
    share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def scored(documents: DataFrame, gain: np.ndarray, seed: int, longest: int = 1) -> DataFrame:
    """Per document: n_features, weight, score and n_words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            n, weight, words = np.zeros((3, batch.num_rows), np.int64)
            for found, bounds in _features(data, offsets, longest, len(gain)):
                n += np.diff(bounds)
                weight += np.diff(np.concatenate([[0], np.cumsum(gain[found])])[bounds])
                words = np.maximum(words, np.diff(bounds))
            noise = np.array([_noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n, weight, weight + noise, words))],
                names=["doc_id", "n_features", "weight", "score", "n_words"])

    return texts_of(documents).mapInArrow(
        run, "doc_id long, n_features long, weight long, score long, n_words long")


def _better(key: tuple[int, int]) -> Column:
    """Whether a row comes before ``key`` (score, id): higher scores first, then smaller ids."""
    score, doc_id = key
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _sides(pivot: tuple[int, int] | None):
    """Count a partition's keys before, at and after ``pivot``, with the median of both sides."""
    def middle(score: np.ndarray, doc_id: np.ndarray) -> tuple:
        if not len(score):
            return 0, None, None
        i = np.lexsort((-doc_id, score))[len(score) // 2]
        return len(score), int(score[i]), int(doc_id[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(b.column("score").to_numpy(), b.column("doc_id").to_numpy()) for b in batches]
        if not own:
            return
        score, doc_id = (np.concatenate(x) for x in zip(*own))
        over, same = np.ones(len(score), bool), np.zeros(len(score), bool)
        if pivot is not None:
            same = (score == pivot[0]) & (doc_id == pivot[1])
            over = (score > pivot[0]) | ((score == pivot[0]) & (doc_id < pivot[1]))
        under = ~over & ~same
        row = (*middle(score[over], doc_id[over]), int(same.sum()), *middle(score[under], doc_id[under]))
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row],
                                         names=[part.split()[0] for part in _SIDES.split(", ")])

    return run


def cutoff(keys: DataFrame, rank: int, few: int = FEW) -> tuple[int, int]:
    """The (score, doc_id) of the ``rank``-th best row. ``keys`` should be stored rows.

    A round reads what is left; it is written anew whenever it has shrunk to an eighth, so
    all rounds together read little more than the table.
    """
    left, pivot, written = keys, None, None
    while True:
        rows = left.select("score", "doc_id").mapInArrow(_sides(pivot), _SIDES).collect()  # one a partition
        over, same = sum(r.over for r in rows), sum(r.same for r in rows)
        if pivot is not None and over < rank <= over + same:
            return pivot
        if rank <= over:
            sides = [(r.over_score, -r.over_id, r.over) for r in rows if r.over]
            left = left if pivot is None else left.where(_better(pivot))
        else:
            rank -= over + same
            sides = [(r.under_score, -r.under_id, r.under) for r in rows if r.under]
            left = left.where(~_better(pivot) & ~((F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])))
        size = sum(n for *_, n in sides)
        if size <= few:
            best = sorted((-r.score, r.doc_id) for r in left.select("score", "doc_id").collect())[rank - 1]
            return -best[0], best[1]
        written = written or size
        if size * 8 <= written:
            left, written = stored(left.select("score", "doc_id"), "keys"), size
        passed = 0
        for score, negative, n in sorted(sides):  # the weighted median
            passed += n
            if 2 * passed >= size:
                pivot = score, -negative
                break


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
             longest: int = 1, least_words: int = LEAST_WORDS, few: int = FEW) -> DataFrame:
    """Per document: n_features, weight, score, and its rank if it is among the drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn (rounded down).
    """
    gain = gains(bucket_counts(texts_of(documents), longest), bucket_counts(target, longest))
    rows = stored(scored(documents, gain, seed, longest), "scored")
    able = F.col("n_words") >= least_words
    rank = percent * rows.where(able).count() // 100
    if not rank:
        return rows.drop("n_words").withColumn("rank", F.lit(None).cast("long"))
    last = cutoff(rows.where(able), rank, few)
    drawn = able & (_better(last) | ((F.col("score") == last[0]) & (F.col("doc_id") == last[1])))
    ranked = global_row_number(rows.where(drawn).drop("n_words"), [F.desc("score"), F.col("doc_id")], "rank")
    others = rows.where(~drawn).drop("n_words").withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.col("rank").cast("long")).unionByName(others)

"""A quality classifier: gradient-boosted trees over statistics of the whole text.

The trees learn from a bounded sample of labelled documents; every document is scored.
Only the text goes into a score. NULL and empty texts have all statistics 0 and get the
score of such a text. Without labelled rows of both classes there is nothing to learn,
which is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import boosting, docstats
from marketlens.llm.buffers import pieces, texts_of

SAMPLE = 20_000  # labelled documents to learn from, at most
_MARKS = [b"#", b"*", b"$", b"%", b"&", b"|", b"!", b".", b",", b"\n", b"0123456789", b"<>{}[]()=_/\\@",
          b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    t = docstats.read(data, offsets)
    counts = docstats.base_counts(t)
    texts, words = len(offsets) - 1, counts["n_words"]
    per_word = 1 / np.maximum(words, 1)
    size = 1 / np.maximum(np.diff(offsets), 1)
    owner = np.repeat(np.arange(texts), words)
    lengths = t.words.ends - t.words.starts
    first_seen = ~docstats.repeats(owner, t.hashes)[1]
    lines = np.maximum(np.bincount(t.line_owner[t.line_words > 0], minlength=texts), 1)
    columns = [np.log1p(words), np.log1p(lines), counts["word_chars"] * per_word, words / lines,
               counts["n_symbols"] * per_word, counts["n_dup_lines"] / lines,
               counts["n_repeat_words"] * per_word, t.sums(data >= 0x80) * size,
               np.bincount(owner[first_seen], minlength=texts) * per_word,
               *(np.bincount(owner[lengths <= n], minlength=texts) * per_word for n in (1, 3)),
               np.bincount(owner[lengths > 12], minlength=texts) * per_word,
               np.bincount(owner, lengths.astype(float)**2, texts) * per_word]
    for mark in _MARKS:
        table = np.zeros(256, bool)
        table[list(mark)] = True
        columns.append(t.sums(table[data]) * per_word)
    return np.stack(columns, 1).astype(float)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches, "text"):
        found = features(data, offsets)
        ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
            names=["label", "features"])


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosting.Trees:
    """Fit the trees to ``labels`` (doc_id, label 0 or 1), at most ``sample`` of them."""
    chosen = (labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample's size is bounded, so it may go to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_features, "label int, features array<double>").toPandas())
    if rows["label"].nunique() < 2:
        raise ValueError("labelled documents of both classes are needed")
    x = np.stack(rows["features"].to_list())
    order = np.lexsort([rows["label"], *x.T])  # the same trees whatever the order of the rows
    return boosting.fit(x[order], rows["label"].to_numpy(float)[order])


def score(documents: DataFrame, trees: boosting.Trees) -> DataFrame:
    """Per document: doc_id and the probability that it is of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(trees.score(features(data, offsets)))],
                names=["doc_id", "score"])

    return texts_of(documents).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its score, after learning from the labels that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return score(documents, learn(documents, known)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

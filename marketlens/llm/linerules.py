"""Quality rules: counts per text, and lines that too many documents of a host share.

Lines are compared by their words, A-Z as a-z. Per host (``source``), a line's number of
distinct documents decides whether it is boilerplate. Documents with the same lines are
copies and count as one, also for the limit; those that differ in any word count separately.
Boilerplate lines are removed, and a document that has too little left is rejected, as is
one that fails the base rules.

NULL and empty texts have no words and are rejected. A NULL source is a host of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import docstats
from marketlens.llm.buffers import pieces, stored
from marketlens.llm.hashing import range_hashes, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
LINE_DOCUMENTS = 10  # documents of a host that may share a line
LINE_SHARE = 0.01  # and the share of its distinct documents that may
LEAST_LEFT = 0.3  # share of the words that must stay


def _lines(t: docstats.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word count and text of each line with a word, and where the texts begin in them."""
    full = t.line_words > 0
    first = np.searchsorted(t.words.starts, t.line_starts[full])
    counts, owner = t.line_words[full], t.line_owner[full]
    hashes = range_hashes(word_hashes(t.data, t.words, fold=True), first, first + counts)
    return hashes.astype(np.int64), counts, owner, np.searchsorted(owner, np.arange(len(t.offsets)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches, "text"):
        t = docstats.read(data, offsets)
        counts = docstats.base_counts(t)
        hashes, words, _, bounds = _lines(t)
        document = range_hashes(hashes.astype(np.uint64), bounds[:-1], bounds[1:]).astype(np.int64)
        ends = pa.array(bounds.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"),
             *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
             pa.ListArray.from_arrays(ends, pa.array(hashes)),
             pa.ListArray.from_arrays(ends, pa.array(words.astype(np.int32))),
             pa.array(document)],
            names=["doc_id", "host", *COUNTS, "lines", "line_words", "document"])


def judge(documents: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed``, ``removed`` (hashes of the lines to take
    out), ``n_words_left`` and ``kept``."""
    schema = ("doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
              + ", lines array<long>, line_words array<int>, document long")
    scanned = stored(documents.where("doc_id is not null").select("doc_id", "source", "text").mapInArrow(_scan, schema)
                     .withColumn("host", F.coalesce("host", F.lit(""))), "lines")
    lines = scanned.select("doc_id", "host", "document",
                           F.inline(F.arrays_zip("lines", "line_words")).alias("line", "words"))
    limits = scanned.select("host", "document").distinct().groupBy("host").agg(
        F.greatest(F.lit(LINE_DOCUMENTS), F.count("*") * LINE_SHARE).alias("most"))
    common = (lines.select("host", "line", "document").distinct()
              .groupBy("host", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > LINE_DOCUMENTS)
              .join(limits, "host").where("documents > most").select("host", "line"))
    removed = (lines.join(common, ["host", "line"]).groupBy("doc_id")
               .agg(F.collect_set("line").alias("removed"), F.sum("words").alias("gone")))
    judged = scanned.drop("lines", "line_words", "document").join(removed, "doc_id", "left")
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    depleted = left < LEAST_LEFT * F.col("n_words")
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                         left.alias("n_words_left"),
                         F.coalesce("removed", F.array().cast("array<long>")).alias("removed"))


def clean(documents: DataFrame) -> DataFrame:
    """The documents that are kept, without their boilerplate lines; columns as they came."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            removed = batch.column("__removed").to_pylist()
            texts = batch.column("text").to_pylist()
            if any(removed):
                t = docstats.read(data, offsets)
                hashes, _, owner, _ = _lines(t)
                full = np.flatnonzero(t.line_words > 0)
                number = np.arange(len(t.line_owner)) - np.searchsorted(t.line_owner, t.line_owner)
                gone: dict[int, set[int]] = {}
                for i in np.flatnonzero(np.isin(hashes, [x for some in removed for x in some])):
                    if int(hashes[i]) in removed[owner[i]]:
                        gone.setdefault(int(owner[i]), set()).add(int(number[full[i]]))
                for i, own in gone.items():
                    texts[i] = "\n".join(x for j, x in enumerate(texts[i].split("\n")) if j not in own)
            kept = batch.select([c for c in batch.schema.names if c not in ("__removed", "text")])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())],
                                             names=[*kept.schema.names, "text"])

    verdicts = judge(documents).where("kept").select("doc_id", F.col("removed").alias("__removed"))
    joined = documents.join(verdicts, "doc_id")
    rest = [c for c in joined.columns if c not in ("__removed", "text")]
    types = joined.select(*rest, "text").schema
    cleaned = joined.mapInArrow(run, types)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)

"""Documents that share most of their word n-grams: a Jaccard join with Bayesian pruning.

1. Every text gets a MinHash signature of its word n-grams (A-Z as a-z). Texts with the
   same words count once from here on.
2. Texts that agree in a band of the signature are candidates. Within such a bucket their
   signatures are compared a few values at a time; a pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below a tolerance. Pairs are
   not written out: a bucket yields one link per text, to the group it belongs to.
3. The groups of linked texts are verified exactly: every pair's Jaccard similarity is
   counted from the n-grams themselves, in blocks of bounded size.

NULL texts and texts without words are similar to nothing. A text with fewer words than an
n-gram counts as one n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, stored, texts_of
from marketlens.llm.graph import components
from marketlens.llm.hashing import find_words, mix, range_hashes, window_hashes, word_hashes

SIZE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 4  # a pair at the threshold shares no band with a chance of 2 in a million
STEP = 20  # signature values compared at a time
TOLERANCE = 1e-4
BLOCK = 512  # texts of one group that meet in a task, from each of two sides
SLOTS = 1 << 24  # bits that mark documents by their hash; in words of 64, at most 262,144 small rows
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, where each text's begin, and the hashes and bounds of the words."""
    words = find_words(data, offsets)
    hashes, bounds = word_hashes(data, words, fold=True), words.bounds
    windows, at = window_hashes(hashes, bounds, size)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    found = np.concatenate([windows, range_hashes(hashes, bounds[:-1][short], bounds[1:][short])])
    at = np.concatenate([at, bounds[:-1][short]])
    found = found[np.argsort(at, kind="stable")]
    return found, np.searchsorted(np.sort(at), bounds), hashes, bounds


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            found, starts, hashes, bounds = shingles(data, offsets, size)
            full = np.flatnonzero(np.diff(starts) > 0)
            signature = np.zeros((len(full), BANDS * ROWS), np.uint32)
            for i, factor in enumerate(_FACTORS if len(full) else []):
                values = ((found * factor) >> np.uint64(32)).astype(np.uint32)
                signature[:, i] = np.minimum.reduceat(values, starts[:-1][full])
            bands = range_hashes(
                signature.astype(np.uint64).ravel(), np.arange(0, signature.size, ROWS),
                np.arange(ROWS, signature.size + ROWS, ROWS)).reshape(-1, BANDS)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            from_, to = bounds[:-1][full], bounds[1:][full]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(full)),
                 pa.array(range_hashes(hashes, from_, to).astype(np.int64)),
                 pa.array(range_hashes(mix(hashes), from_, to).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS),
                                          pa.array(bands.ravel())),
                 pa.array([row.tobytes() for row in signature.astype(np.uint16)], pa.binary())],
                names=["doc_id", "words", "words2", "bands", "signature"])
    return run


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After n values, how many must agree for a pair to stay.

    With a uniform prior, m of n agreeing values leave a Beta(m + 1, n - m + 1) posterior,
    whose mass above the threshold is that of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out.append((n, m))
    return out


def _blocks(members: DataFrame, key: str, size: int) -> DataFrame:
    """Deal the rows of every key into pairs of blocks ``x`` <= ``y`` of about ``size`` rows.

    ``members`` has the number of its key's rows in ``n``. All rows of a key of up to
    ``size`` rows are in block 0.
    """
    parts = F.ceil(F.col("n") / size)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (dealt.withColumn("other", other)
            .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other"))
            .withColumn("task", F.xxhash64(key, "x", "y")).drop("other", "n"))


def _segments(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of each task that shares a bin, with their doc_ids, in a fixed order."""
    rows = rows.sort_by([("task", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    tasks = rows.column("task").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
    for first, last in zip(cuts, cuts[1:]):
        some = rows.slice(first, last - first)
        yield some, some.column("doc_id").to_numpy()


def _groups(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item of each item's group. ``linked`` tells which of some items one links to."""
    group, unseen = np.arange(n), np.arange(n)
    while len(unseen):
        first, queue, unseen = unseen[0], [unseen[0]], unseen[1:]
        while queue and len(unseen):
            hit = linked(queue.pop(), unseen)
            group[unseen[hit]] = first
            queue += unseen[hit].tolist()
            unseen = unseen[~hit]
    return group


def _prune(steps: list[tuple[int, int]]) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        a, b = [], []
        for some, ids in _segments(rows):
            values = np.frombuffer(b"".join(some.column("signature").to_pylist()), np.uint16)
            values = values.reshape(len(ids), -1)

            def stays(i: int, others: np.ndarray) -> np.ndarray:
                alive, matches, done = np.arange(len(others)), np.zeros(len(others), np.int64), 0
                for n, least in steps:
                    matches = matches + (values[others[alive], done:n] == values[i, done:n]).sum(1)
                    alive, matches, done = alive[matches >= least], matches[matches >= least], n
                out = np.zeros(len(others), bool)
                out[alive] = True
                return out

            group = _groups(len(ids), stays)
            linked = group != np.arange(len(ids))
            a.append(ids[linked])
            b.append(ids[group[linked]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _verify(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        out = []
        for some, ids in _segments(rows):
            parts, copies = some.column("part").to_numpy(), some.column("copies").to_numpy()
            across = some.column("x")[0] != some.column("y")[0]
            sets = some.column("shingles").to_pylist()
            sizes = np.array([len(x) // 8 for x in sets])
            places = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)[1]
            starts = np.cumsum(sizes) - sizes
            own = np.zeros(places.max() + 1, bool)
            similar = np.zeros((len(ids), len(ids)), bool)
            for i in range(len(ids)):
                mine = places[starts[i]:starts[i] + sizes[i]]
                own[mine] = True
                shared = np.add.reduceat(own[places], starts, dtype=np.int64)
                own[mine] = False
                similar[i] = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
                similar[i, i] = False
                if across:
                    similar[i] &= parts != parts[i]
            group = _groups(len(ids), lambda i, others: similar[i, others])
            out.append(pa.table({"doc_id": ids, "group": ids[group], "links": similar @ copies}))
        return pa.concat_tables(out)
    return run


def _in_bins(blocks: DataFrame, rows: int, run: Callable, schema: str) -> DataFrame:
    """Apply ``run`` to groups of about ``rows`` rows, each with whole tasks."""
    blocks = stored(blocks, "blocks")
    bins = 1 + blocks.count() // rows
    return blocks.groupBy(F.pmod("task", F.lit(bins))).applyInArrow(run, schema)


def _marked(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows that may have a doc_id of ``ids`` (``left_semi``), or surely have none (``left_anti``).

    ``ids`` mark bits by their hash. The bits have a fixed size, so they are broadcast whatever
    the number of documents, and the texts of most other rows need no shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    marks = (ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")))
    slot = F.pmod(F.xxhash64(rows["doc_id"]), F.lit(SLOTS))
    same = (F.floor(slot / 64) == marks["word"]) & (F.getbit(marks["bits"], (slot % 64).cast("int")) == 1)
    return rows.join(F.broadcast(marks), same, how)


def join_similar(documents: DataFrame, threshold: float = THRESHOLD, size: int = SIZE) -> DataFrame:
    """Per document: ``class_id``, the smallest doc_id of its group of linked documents, and
    ``n_links``, how many other documents are at least as similar as the threshold."""
    texts = texts_of(documents)
    scanned = stored(texts.mapInArrow(_signatures(size), "doc_id long, words long, words2 long, "
                                      "bands array<long>, signature binary"), "signatures")
    copies = scanned.groupBy("words", "words2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = stored(scanned.select("doc_id", "words", "words2").join(copies, ["words", "words2"])
                    .select("doc_id", "first", "copies"), "copies")
    distinct = scanned.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")

    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    # Buckets with the same texts need only one visit.
    buckets = buckets.where("n > 1").groupBy("who", "n").agg(F.min("band").alias("band")).select("band", "n")
    members = bands.join(buckets, "band").join(distinct.select("doc_id", "signature"), "doc_id")
    links = _in_bins(_blocks(members, "band", 4 * BLOCK), 20_000, _prune(least_matches(threshold, TOLERANCE)),
                     "a long, b long")
    groups = components(links)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            found, starts, _, _ = shingles(data, offsets, size)
            kept = [np.unique(found[i:j]).tobytes() for i, j in zip(starts, starts[1:])]
            rest = batch.select(["doc_id", "component", "n", "copies"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(kept, pa.binary())],
                                             names=[*rest.schema.names, "shingles"])

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    groups = groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
    members = (_marked(texts, groups, "left_semi").join(groups, "doc_id")
               .join(copies.select("doc_id", "copies"), "doc_id")
               .mapInArrow(sets, "doc_id long, component long, n long, copies long, shingles binary"))
    checked = stored(_in_bins(_blocks(members, "component", BLOCK), 1_000, _verify(threshold),
                              "doc_id long, group long, links long"), "verified")
    classes = components(checked.select(F.col("doc_id").alias("a"), F.col("group").alias("b")))
    links = checked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = links.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumnRenamed("doc_id", "first")
    found = copies.join(known, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def drop_similar(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with one of each group of similar ones; columns as they came."""
    gone = stored(join_similar(documents, threshold).where("doc_id <> class_id").select("doc_id"), "similar")
    documents = documents.where("doc_id is not null")
    return _marked(documents, gone, "left_anti").union(
        _marked(documents, gone, "left_semi").join(gone, "doc_id", "left_anti").select(*documents.columns))

"""Exact copies, found by an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z. A scan writes every
document's digest to shared files, and each distinct text of a batch once. The digest's
leading bits choose a bucket of the index. The directory starts with one bucket; as long
as a bucket is overfull and holds different keys, the directory doubles and the bucket
splits. Owner tasks take the buckets, which are ranges of keys, chain the texts of equal
keys and compare their bytes.

A large group of copies leaves the scan as one text per batch, not per row. Where even these
would overfill a bucket, they are dealt into shares that are merged first, in as many passes
as it takes, so no task gets more as the number of batches grows.

A NULL text is an empty one. Of equal texts, the row with the largest id stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, stored, texts_of
from marketlens.llm.hashing import mix

BUCKET_BYTES = 16 << 20
DEEPEST = 20  # doublings of the directory, which bounds it to 2^20 buckets
ROW = 50  # bytes that a text takes besides its own
SHARE = 16  # texts, at least, that are merged into one at a time
_ENTRY = pa.schema([("doc_id", pa.int64()), ("leader", pa.int64()), ("key", pa.int64()),
                    ("sha256", pa.binary()), ("copies", pa.int64()), ("size", pa.int64()), ("body", pa.binary())])
_TEXT = "leader long, key long, copies long, size long, body binary"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in pieces(batches, "text", 32 << 20):
        ids = batch.column("doc_id").to_pylist()
        bodies = [(text or "").encode().lower() for text in batch.column("text").to_pylist()]
        leader: dict[bytes, int] = {}
        copies: dict[bytes, int] = {}
        for doc_id, body in zip(ids, bodies):
            leader[body] = max(doc_id, leader.get(body, doc_id))
            copies[body] = copies.get(body, 0) + 1
        digest = {body: hashlib.sha256(body).digest() for body in leader}
        rows = [(i, leader[b], int.from_bytes(digest[b][:8], "big") - (1 << 63), digest[b],
                 *((copies[b], len(b) + ROW, b) if i == leader[b] else (None, None, None)))
                for i, b in zip(ids, bodies)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENTRY)],
                                         schema=_ENTRY)


def _directory(texts: DataFrame, bucket_bytes: int) -> np.ndarray:
    """The lowest key of every bucket, in order."""
    start = -(1 << 63)
    buckets, depth = [start], 0  # of the buckets that may still split
    final: list[int] = []
    while buckets and depth < DEEPEST:
        depth = min(DEEPEST, depth + 5)
        width = 1 << (64 - depth)
        cell = F.shiftright("key", 64 - depth)
        sizes = {row[0] * width: row for row in texts.groupBy(cell.alias("cell")).agg(
            F.sum("size").alias("bytes"), F.min("key"), F.max("key")).collect()}
        over = []
        for low in buckets:
            cells = [low + i * width for i in range(32)]
            todo = [(low, 32)]
            while todo:  # halve what is overfull
                first, n = todo.pop()
                i = (first - low) // width
                own = [sizes[c] for c in cells[i:i + n] if c in sizes]
                full = sum(r[1] for r in own) > bucket_bytes and (len(own) > 1 or own[0][2] != own[0][3])
                if full and n > 1:
                    todo += [(first, n // 2), (first + n // 2 * width, n // 2)]
                else:
                    (over if full else final).append(first)
        buckets = over
    return np.array(sorted(final + buckets), np.int64)


def _crowded(texts: DataFrame, bucket_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys whose texts alone overfill a bucket, in order, and how many shares each needs.

    There are at most 2^20, as each has more than that part of all bytes.
    """
    total = texts.agg(F.sum("size")).first()[0] or 0
    most = max(bucket_bytes, total >> DEEPEST)
    found = (texts.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
             .where((F.col("bytes") > most) & (F.col("n") > SHARE)).orderBy("key").collect())
    shares = [-(-row.n // max(SHARE, row.n * most // row.bytes)) for row in found]
    return np.array([row.key for row in found], np.int64), np.array(shares, np.int64)


def _placed(texts: DataFrame, name: str, place: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The texts with a further column of whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place(batch), pa.int64())],
                                             names=[*batch.schema.names, name])
    return texts.mapInArrow(run, f"{_TEXT}, {name} long")


def _shares(keys: np.ndarray, shares: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Tells which share a text of a crowded key goes to; -1 for all other texts."""
    def place(batch: pa.RecordBatch) -> np.ndarray:
        key, leader = batch.column("key").to_numpy(), batch.column("leader").to_numpy()
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        dealt = mix(leader.astype(np.uint64)) % shares[at].astype(np.uint64)
        return np.where(keys[at] == key, dealt.astype(np.int64), -1)
    return place


def _merge(rows: pa.Table) -> pa.Table:
    """Chain the texts of a key, compare their bytes, and total each chain link.

    Every text gets the largest id of its link; only the text of that id keeps its body.
    """
    rows = rows.combine_chunks()
    keys = rows.column("key").to_numpy()
    leaders = rows.column("leader").to_numpy()
    copies = rows.column("copies").to_numpy()
    bodies = rows.column("body")
    chains: dict[int, list[list]] = {}
    links = []
    for i, key in enumerate(keys):
        body = bodies[i].as_buffer()
        chain = chains.setdefault(key, [])
        link = next((x for x in chain if x[0].equals(body)), None)
        if link is None:
            link = [body, leaders[i], 0]
            chain.append(link)
        link[1], link[2] = max(link[1], leaders[i]), link[2] + copies[i]
        links.append(link)
    keep = pa.array([x[1] for x in links], pa.int64())
    return pa.table({"leader": leaders, "key": keys, "copies": pa.array([x[2] for x in links], pa.int64()),
                     "size": rows.column("size"), "body": pc.if_else(pc.equal(keep, leaders), bodies, None),
                     "keep_id": keep})


def _owner(rows: pa.Table) -> pa.Table:
    return _merge(rows).select(["leader", "keep_id", "copies"])


def find_copies(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per document: keep_id, group_size, kept and the digest of its lower-cased text."""
    entries = stored(texts_of(documents).mapInArrow(
        _scan, "doc_id long, leader long, key long, sha256 binary, copies long, size long, body binary"), "entries")
    texts = entries.where("copies is not null").select("leader", "key", "copies", "size", "body")
    merged = []
    while True:
        keys, shares = _crowded(texts, bucket_bytes)
        if not len(keys):
            break
        dealt = _placed(texts, "share", _shares(keys, shares))
        merged.append(stored(dealt.where("share >= 0").groupBy("key", "share")
                             .applyInArrow(_merge, f"{_TEXT}, keep_id long"), "merged"))
        texts = dealt.where("share < 0").drop("share").unionByName(
            merged[-1].where("leader = keep_id").drop("keep_id"))

    lows = _directory(texts, bucket_bytes)
    owned = (_placed(texts, "bucket", lambda batch: np.searchsorted(lows, batch.column("key").to_numpy(), "right"))
             .groupBy("bucket").applyInArrow(_owner, "leader long, keep_id long, copies long"))
    for some in reversed(merged):  # texts that went into another one share its fate
        gone = some.where("leader <> keep_id").select(F.col("leader").alias("from"), F.col("keep_id").alias("leader"))
        owned = owned.unionByName(gone.join(owned, "leader").select(F.col("from").alias("leader"), "keep_id", "copies"))
    return (entries.select("doc_id", "leader", "sha256").join(owned, "leader")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha256")).alias("text_sha256")))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each group of copies; columns as they came."""
    kept = find_copies(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")

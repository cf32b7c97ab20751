"""A Merkle manifest of a dataset: one root digest, and for every row a witness that proves it.

Each row's digest is a leaf. Per source, leaves follow one another by id; every ``WIDTH``
consecutive nodes become their common digest until one is left, the subroot. The subroots,
by source, make up the tree of the whole dataset in the same way.

Leaves are appended in aligned blocks, one after the other. A node in an open run carries the
partial witnesses of all leaves below it; when the run is complete, its siblings extend them.
The tops of all blocks are then appended in the same way, as often as it takes, which extends
the witnesses further. No task ever sees more than one block, however large a source is.

A NULL source is a source of its own and comes first. Rows of a repeated id are ordered by
their digests. An empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.buffers import stored

WIDTH = 16
LEVELS = 3  # that a block of leaves spans
BLOCK = WIDTH ** LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<before: string, after: string>>"
_HEX = 64  # characters of a digest
_ROWS = 512  # that leave a task at once


def leaf_digest(columns: Sequence[str | Column] = COLUMNS) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its value; NULL is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _append(digests: Sequence[str], height: int | None) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append nodes to an empty tree: its top, and the siblings of each node level by level.

    With ``height`` the top is that many levels up, else where one node is left.
    """
    witness: list[list[tuple[str, str]]] = [[] for _ in digests]
    runs: list[list[tuple[str, list[int]]]] = [[]]  # the open run of each level, with the nodes below

    def add(level: int, digest: str, below: list[int]) -> None:
        runs[level].append((digest, below))
        if len(runs[level]) == WIDTH:
            complete(level)

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        if level + 1 == len(runs):
            runs.append([])
        joined = "".join(digest for digest, _ in run)
        for i, (_, below) in enumerate(run):
            siblings = joined[:_HEX * i], joined[_HEX * (i + 1):]
            for node in below:
                witness[node].append(siblings)
        add(level + 1, hashlib.sha256(joined.encode()).hexdigest(), [n for _, below in run for n in below])

    for i, digest in enumerate(digests):
        add(0, digest, [i])
    level = 0
    while level < height if height else any(runs[level + 1:]) or len(runs[level]) > 1:
        if runs[level]:
            complete(level)
        level += 1
    return runs[level][0][0], witness


def _height(size: int) -> int | None:
    """How far up a block goes in a tree of ``size`` nodes; a tree of one block just ends."""
    return LEVELS if size > BLOCK else None


def _placed(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each ``tree`` by ``order`` and digest: adds ``position`` and ``size``."""
    keys = ["tree", "order", "digest"]
    dealt = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    spans = dealt.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")  # one row per partition that the tree reaches into
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("tree", "part", F.sum("n").over(whole).alias("size"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (dealt.withColumn("part", part).join(spans, ["tree", "part"])
            .select("tree", "size", (F.col("at") + F.col("shift")).alias("position"), "digest", "row"))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_append(nodes.values.field("digest").to_pylist(), _height(size.as_py()))[0]
                for nodes, size in zip(batch.column("nodes"), batch.column("size"))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("tree", "size", "block")), pa.array(tops)],
                                         names=["tree", "size", "block", "digest"])


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append all trees block by block: the blocks of each tier, and the root of every tree."""
    biggest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = []
    while True:
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
        tiers.append(stored(blocks, "blocks"))
        tops = tiers[-1].mapInArrow(_tops, "tree string, size long, block long, digest string")
        if biggest <= BLOCK:
            return tiers, tops.select("tree", "digest")
        nodes = tops.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
                            "digest", F.struct("tree", "block").alias("row"))
        biggest = -(-biggest // BLOCK)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node: its witness in the block, then that of the block's top."""
    for batch in batches:
        for i in range(batch.num_rows):
            nodes = batch.column("nodes")[i].values
            own = _append(nodes.field("digest").to_pylist(), _height(batch.column("size")[i].as_py()))[1]
            above = [(w["before"], w["after"]) for w in batch.column("witness")[i].as_py()]
            for first in range(0, len(own), _ROWS):
                some = [w + above for w in own[first:first + _ROWS]]
                ends = [0]
                for w in some:
                    ends.append(ends[-1] + len(w))
                siblings = pa.StructArray.from_arrays(
                    [pa.array([x[side] for w in some for x in w], pa.string()) for side in (0, 1)],
                    names=["before", "after"])
                rows = nodes.slice(first, _ROWS)
                yield pa.RecordBatch.from_arrays(
                    [rows.field("row"), rows.field("digest"),
                     batch.column("roots").take(pa.array([i] * len(some))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), siblings)],
                    names=["row", "digest", "roots", "witness"])


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the witnesses ``above`` (one per tree, as its block 0) down to the trees' leaves."""
    for depth in reversed(range(len(tiers))):
        blocks = tiers[depth]
        kind = {f.name: f.dataType.simpleString() for f in above.schema}
        row = next(f for f in blocks.schema["nodes"].dataType.elementType if f.name == "row").dataType
        above = blocks.join(above, ["tree", "block"]).mapInArrow(
            _extend, f"row {row.simpleString()}, digest string, roots {kind['roots']}, witness {WITNESS}")
        if depth:
            above = above.select("row.tree", "row.block", "roots", "witness")
    return above


def prove(documents: DataFrame, columns: Sequence[str] = COLUMNS,
          carried: dict[str, Column] | None = None) -> DataFrame:
    """Per row: doc_id, ``leaf``, ``subroot``, ``root`` and ``witness``.

    A step of the witness has the digests of the siblings ``before`` and ``after`` the node,
    from the leaf up. ``carried`` names further columns, worked out from the row.
    """
    extra = {name: value.alias(name) for name, value in (carried or {}).items()}
    leaves = documents.where("doc_id is not null").select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").alias("order"),
        leaf_digest(columns).alias("digest"), F.struct("doc_id", *extra.values()).alias("row"))
    tiers, subroots = _grow(_placed(leaves))
    sources, root = _grow(_placed(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))))
    top = root.select("tree", F.lit(0).cast("long").alias("block"), F.struct(F.col("digest").alias("root")).alias("roots"),
                      F.array().cast(WITNESS).alias("witness"))
    by_source = _descend(sources, top).select(
        "row.tree", F.lit(0).cast("long").alias("block"),
        F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots"), "witness")
    return _descend(tiers, by_source).select(
        "row.doc_id", F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "witness",
        *[F.col(f"row.{name}") for name in extra])


def folded(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf leads to by a witness."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, w: F.sha2(F.concat(w["before"], node, w["after"]), 256))


def witness_digest(witness: Column | str = "witness") -> Column:
    """The digest of all siblings of a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda w: F.concat(w["before"], w["after"])), ""), 256)


def tamper_check(documents: DataFrame) -> DataFrame:
    """Prove every document, after a fifth of them (by id) had its text's A-Z lower-cased.

    ``folded_root`` is what the document leads to as received, ``verified`` whether that is
    the root. Only texts with such letters should fail.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    received = [F.translate("text", upper, lower) if c == "text" else c for c in COLUMNS]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    proofs = prove(documents, carried={"received": F.when(chosen, leaf_digest(received))})
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", witness_digest().alias("proof_sha256"),
        folded(F.coalesce("received", "leaf")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))

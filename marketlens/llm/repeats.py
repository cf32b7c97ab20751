"""Remove every passage that has stood earlier in the corpus, byte by byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one. Such strings are the equal groups
of a sort of all suffixes by their first ``WINDOW`` bytes, done by radix passes with the
most significant digit first; a suffix that is alone after a pass drops out.

* The first digit of a suffix is the 24-byte string with the least hash among those in its
  window. Neighbouring suffixes mostly share it, so one record stands for a run of them.
* Spark deals the records out by that digit; runs whose digit is unique end here.
* The bytes of the remaining runs are fetched and their windows sorted by two more digits
  of half a window each.

Equal runs within one task are settled there, so a passage that very many documents share
reaches the sort once per task. NULL and empty texts have no bytes and lose none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, spread, stored, texts_of
from marketlens.llm.hashing import power, byte_values, mix, range_hashes

WINDOW = 100
GRAM = 24
_RUN = np.dtype([("digit", "<u8"), ("doc_id", "<i8"), ("first", "<i8"), ("count", "u1")])
_POSITION = np.uint64((1 << 31) - 1)
FLUSH = 300_000  # runs that a task gathers before it deals them out
CELL_BYTES = 48 << 20  # text whose runs meet in one sorting task
_DEALT = "cell long, runs binary, bytes binary, doc_id long, start long, stop long"
_SPANS = "doc_id long, start long, stop long"


def suffix_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, number of suffixes and first digit of each run of suffixes that share it."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(data) * power(0, len(data))[:len(data)], out=total[1:])
    grams = mix((total[GRAM:] - total[:-GRAM]) * power(1, len(data))[:len(data) - GRAM + 1])
    least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width, need = 1, WINDOW - GRAM + 1
    while width < need:  # the least of each window's grams; of equal ones the first
        step = min(width, need - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & _POSITION).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + WINDOW <= ends)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (at[starts][1:] != at[starts][:-1])
    new = np.flatnonzero(new)
    return starts[new], np.diff(np.append(new, len(starts))), grams[at[starts[new]]]


def join_spans(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that touch. They come in order, and none ends before the one before it."""
    if not len(doc_id):
        return doc_id, start, stop
    new = np.ones(len(doc_id), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    return doc_id[first], start[first], stop[np.append(first[1:], len(doc_id)) - 1]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item, whether its key is there twice or more, and whether it was there before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = before[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _batch(rows: dict[str, object], n: int) -> pa.RecordBatch:
    kinds = {"cell": pa.int64(), "runs": pa.binary(), "bytes": pa.binary(),
             "doc_id": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[k], kind) if k in rows else pa.nulls(n, kind) for k, kind in kinds.items()],
        names=list(kinds))


def _deal(runs: np.ndarray, cells: int, content: np.ndarray | None = None) -> pa.RecordBatch:
    """Pack runs, and their bytes, into one row per cell of the first digit."""
    cell = (runs["digit"] >> np.uint64(20)) % np.uint64(cells)
    order = np.argsort(cell, kind="stable")
    found, first = np.unique(cell[order], return_index=True)
    groups = np.split(order, first[1:])
    rows: dict[str, object] = {"cell": found.astype(np.int64), "runs": [runs[g].tobytes() for g in groups]}
    if content is not None:
        sizes = runs["count"].astype(np.int64) + WINDOW - 1
        starts = np.cumsum(sizes) - sizes
        rows["bytes"] = [content[spread(starts[g], sizes[g])].tobytes() for g in groups]
    return _batch(rows, len(found))


def _first_digit(cells: int):
    def flush(runs: np.ndarray, content: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort([runs["first"], runs["doc_id"]])
        runs = runs[order]
        before = _repeated(content[order])[1]
        gone = runs[before]
        doc_id, start, stop = join_spans(gone["doc_id"], gone["first"], gone["first"] + gone["count"] + WINDOW - 1)
        if len(doc_id):
            yield _batch({"cell": doc_id % cells, "doc_id": doc_id, "start": start, "stop": stop}, len(doc_id))
        if len(runs):
            yield _deal(runs[~before], cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, contents = [], []
        for batch, data, offsets in pieces(batches, "text"):
            first, count, digit = suffix_runs(data, offsets)
            owner = np.searchsorted(offsets, first, "right") - 1
            runs = np.zeros(len(first), _RUN)
            runs["digit"], runs["count"] = digit, count
            runs["doc_id"] = batch.column("doc_id").to_numpy()[owner]
            runs["first"] = first - offsets[owner]
            held.append(runs)
            contents.append(range_hashes(byte_values(data), first, first + count + WINDOW - 1))
            if sum(map(len, held)) > FLUSH:
                yield from flush(np.concatenate(held), np.concatenate(contents))
                held, contents = [], []
        if held:
            yield from flush(np.concatenate(held), np.concatenate(contents))
    return run


def _shared_digits(rows: pa.Table) -> pa.Table:
    """Keep the runs whose first digit others have too, packed by document."""
    settled = rows.filter(pc.is_valid(rows["doc_id"])).select(["doc_id", "start", "stop"])
    settled = settled.append_column("runs", pa.nulls(len(settled), pa.binary()))
    runs = np.frombuffer(b"".join(x for x in rows["runs"].to_pylist() if x), _RUN)
    runs = runs[_repeated(runs["digit"])[0]]
    runs = runs[np.argsort(runs["doc_id"], kind="stable")]
    found, first = np.unique(runs["doc_id"], return_index=True)
    packed = pa.table({"doc_id": found, "start": pa.nulls(len(found), pa.int64()),
                       "stop": pa.nulls(len(found), pa.int64()),
                       "runs": pa.array([x.tobytes() for x in np.split(runs, first[1:])] if len(found) else [],
                                        pa.binary())})
    return pa.concat_tables([settled, packed])


def _contents(cells: int):
    """Fetch the bytes of every run from its text and deal them out by first digit again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, contents, size = [], [], 0
        for batch, data, offsets in pieces(batches, "text"):
            own = [np.frombuffer(b"".join(x), _RUN) for x in batch.column("runs").to_pylist()]
            runs = np.concatenate(own)
            first = runs["first"] + np.repeat(offsets[:-1], [len(x) for x in own])
            held.append(runs)
            contents.append(data[spread(first, runs["count"].astype(np.int64) + WINDOW - 1)])
            size += len(contents[-1])
            if size > 12 << 20:
                yield _deal(np.concatenate(held), cells, np.concatenate(contents))
                held, contents, size = [], [], 0
        if held:
            yield _deal(np.concatenate(held), cells, np.concatenate(contents))
    return run


def _sort_windows(rows: pa.Table) -> pa.Table:
    """Sort the suffixes of a cell by the digits left; all but the first of a group repeat it."""
    runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), _RUN)
    content = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    sizes = runs["count"].astype(np.int64) + WINDOW - 1
    starts = np.cumsum(sizes) - sizes
    order = np.lexsort([runs["first"], runs["doc_id"], runs["digit"]])
    runs, starts, sizes = runs[order], starts[order], sizes[order]
    out = []
    # All runs of a digit stay together; a few digits at a time bound the memory.
    firsts = np.flatnonzero(np.append(True, runs["digit"][1:] != runs["digit"][:-1]))
    ends = np.cumsum(runs["count"].astype(np.int64))
    cuts = firsts[np.flatnonzero(np.diff(np.append(-1, ends[firsts] // 300_000)))]
    for low, high in zip(cuts, np.append(cuts[1:], len(runs))):
        some = runs[low:high]
        counts = some["count"].astype(np.int64)
        owner = np.repeat(np.arange(len(some)), counts)
        values = byte_values(content[spread(starts[low:high], sizes[low:high])])
        begins = np.cumsum(sizes[low:high]) - sizes[low:high]
        at = spread(begins, counts)
        shift = at - begins[owner]
        group, alive = mix(some["digit"])[owner], np.arange(len(at))
        for begin, end in ((0, WINDOW // 2), (WINDOW // 2, WINDOW)):
            digit = range_hashes(values, at[alive] + begin, at[alive] + end)
            group = mix(group + digit)
            again, before = _repeated(group)  # equal windows come by document and place
            alive, group, before = alive[again], group[again], before[again]
        gone = alive[before]
        doc_id, start = some["doc_id"][owner[gone]], some["first"][owner[gone]] + shift[gone]
        order = np.lexsort([start, doc_id])
        out.append(join_spans(doc_id[order], start[order], start[order] + WINDOW))
    return pa.table({name: np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.int64)
                     for i, name in enumerate(("doc_id", "start", "stop"))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches, "text"):
        kept, removed, counts = [], [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[i]:offsets[i + 1]]
            edges = np.zeros(len(text) + 1, np.int32)
            for span in spans or []:
                edges[span["start"]] += 1
                edges[span["stop"]] -= 1
            gone = np.cumsum(edges) > 0
            kept.append(text[~gone[:-1]].tobytes())
            removed.append(int(gone.sum()))
            counts.append(int((gone[:-1] & ~gone[1:]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(removed, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed stretches) and the ``kept`` bytes."""
    texts = texts_of(documents)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cells = 1 + (texts.agg(F.sum(size)).first()[0] or 0) // CELL_BYTES
    shared = (texts.mapInArrow(_first_digit(cells), _DEALT).groupBy("cell")
              .applyInArrow(_shared_digits, _SPANS + ", runs binary"))
    shared = stored(shared, "runs")
    wanted = shared.where("runs is not null").groupBy("doc_id").agg(F.collect_list("runs").alias("runs"))
    later = (texts.join(wanted, "doc_id").mapInArrow(_contents(8 * cells), _DEALT)
             .groupBy("cell").applyInArrow(_sort_windows, _SPANS))
    spans = (shared.where("runs is null").select("doc_id", "start", "stop").unionByName(later)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document, how much repeats earlier text, and a digest of what is left."""
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))

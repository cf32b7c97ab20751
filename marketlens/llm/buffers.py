"""Helpers for tasks that read text through Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, PurePath(label).name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(documents: DataFrame) -> DataFrame:
    """The doc_id and text of every row with an id."""
    return documents.where("doc_id is not null").select("doc_id", "text")


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text.

    Yields the rows, the bytes of their texts and the row offsets into them. NULL
    texts are empty. A row larger than ``limit`` comes alone, always whole.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(text):
            continue
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(text))
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0]
            first = last


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)

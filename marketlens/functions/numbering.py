"""Consecutive numbering of a whole DataFrame without a single-task window.

``row_number()`` over a window with no partition key moves every row into
one task. Here the rows are range-partitioned and sorted by the order
instead (a distributed sort), the sorted result is checkpointed so its
partitions are fixed, each partition's row count is taken, and every row
gets ``offset of its partition + its index in the partition + 1``. The
offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "position",
                      start: int = 1) -> DataFrame:
    """``df`` with ``name`` numbering its rows ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return numbered.withColumn(name, F.col("_off") + F.col("_idx") + F.lit(start)) \
        .drop("_pid", "_mid", "_idx", "_off")

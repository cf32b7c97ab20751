"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import stored


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``.

    Every pass hangs each node's larger neighbours, then its smaller ones, on the smallest
    of them, until only stars are left. The smallest nodes themselves are included.
    """
    edges, before = stored(_downward(edges), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                                      F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = stored(_downward(small.select("b", "least").toDF("a", "b").unionByName(
            small.select("a", "least").toDF("a", "b"))), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))

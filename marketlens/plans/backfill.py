"""Backfill of the report tables from landed responses.

Each day's snapshot is the latest accepted tick per asset that day; the
daily-analysis operators then run on every day's snapshot at once, grouped
by ``snapshot_day`` and stamped with the last microsecond of the day. The
latest-tick step is an aggregate with map-side reduction, and every later
step groups by day, so days are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import analysis, ingest
from marketlens.plans import jobs
from marketlens.sources.store import Store

BY_DAY = ["snapshot_day"]


def daily_snapshots(responses: DataFrame) -> DataFrame:
    """Latest accepted tick per asset and date of ``observed_at``."""
    return ingest.daily_asset_snapshots(ingest.accepted_ticks(responses, dedupe=False))


def ranking_snapshots(snaps: DataFrame) -> DataFrame:
    out = analysis.ranking(snaps, analysis.end_of_day(), by=BY_DAY)
    return out.select("snapshot_date", "rank_position", "id", "symbol", "name", "price_usd",
                      "market_cap_usd", "volume_24hr", "change_percent_24hr")


def daily_performance(snaps: DataFrame) -> DataFrame:
    out = analysis.performance(snaps, F.col("snapshot_day"), by=BY_DAY)
    return out.drop("snapshot_day")


def market_sentiment(snaps: DataFrame) -> DataFrame:
    return analysis.sentiment(snaps, analysis.end_of_day(), by=BY_DAY).drop("snapshot_day")


def volatility_classes(snaps: DataFrame) -> DataFrame:
    out = analysis.volatility_classes(snaps, analysis.end_of_day())
    return out.select("analysis_date", "id", "symbol", "name", "price_usd",
                      "change_percent_24hr", "volatility_category", "abs_change",
                      "market_cap_usd", "volume_24hr")


def top_movers(snaps: DataFrame, k: int = 5) -> DataFrame:
    out = analysis.top_movers(snaps, analysis.end_of_day(), k=k, by=BY_DAY)
    return out.select("analysis_date", "movement_type", "rank_position", "id", "symbol", "name",
                      "price_usd", "change_percent_24hr", "market_cap_usd", "volume_24hr")


def write_rankings(store: Store, rows: DataFrame) -> int:
    """Store backfilled rankings in place of earlier backfills of the same days.

    The rows of regular runs stay, and other days are not touched.
    """
    rows = rows.persist()
    days = [r[0].date() for r in rows.select("snapshot_date").distinct().collect()]
    written = jobs.merge_rankings(store, rows.withColumn("created_at", F.col("snapshot_date")), days,
                                  ~F.coalesce("backfilled", F.lit(False)), backfilled=True) if days else 0
    rows.unpersist()
    return written

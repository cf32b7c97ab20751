"""Market listings and totals over the current-state table.

"Today" means ``created_at >= midnight(as_of)`` with no upper bound. Every
ordering ends with the asset ``id`` so that ties are resolved the same way on
every run. Top-k lists plan as ``TakeOrderedAndProject`` (no full sort); the
position column is numbered over the k surviving rows only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.numbering import global_row_number
from marketlens.functions.expressions import (direction, exact_mean, half_up, midnight,
                                              ts_lit)

D20_4 = T.DecimalType(20, 4)
D10_2 = T.DecimalType(10, 2)


def updated_today(assets: DataFrame, as_of: datetime, col: str = "created_at") -> DataFrame:
    """Rows updated since midnight of ``as_of`` (inclusive, no upper bound)."""
    return assets.where(F.col(col) >= ts_lit(midnight(as_of)))


def on_date(df: DataFrame, day, col: str = "created_at") -> DataFrame:
    """Rows whose time column falls on ``day`` (a date)."""
    start = datetime(day.year, day.month, day.day)
    end = start + timedelta(days=1)
    return df.where((F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end)))


def top_k(df: DataFrame, order: list[Column], k: int | None,
          position: str = "position") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``position`` column.

    With a ``k`` the top-k step keeps k rows per task before the final merge
    and the numbering runs over those k rows. Without one, every row is
    numbered by a distributed sort (``global_row_number``).
    """
    if k is None:
        return global_row_number(df, order, position).withColumn(
            position, F.col(position).cast("int"))
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(position, F.row_number().over(w).cast("int"))


def rank_order() -> list[Column]:
    """Feed rank ascending, NULL ranks last, then id."""
    return [F.col("rank").asc_nulls_last(), F.col("id").asc()]


def top_assets(assets: DataFrame, limit: int | None = 10) -> DataFrame:
    """Assets with a market cap by feed rank, with rounded display values."""
    ranked = top_k(assets.where(F.col("market_cap_usd").isNotNull()), rank_order(), limit)
    return ranked.select(
        "position", "id", "rank", "symbol", "name",
        half_up("price_usd", 4, D20_4).alias("price_usd"),
        half_up("market_cap_usd", 2, schemas.D20_2).alias("market_cap_usd"),
        half_up("volume_usd_24hr", 2, schemas.D20_2).alias("volume_usd_24hr"),
        half_up("change_percent_24hr", 2, D10_2).alias("change_percent_24hr"))


TOP_ASSETS_TITLE = "Top cryptocurrencies by market rank"


def top_assets_detail(assets: DataFrame, as_of: datetime, limit: int = 10) -> DataFrame:
    """``top_assets`` plus the last update time, a title and the generation time."""
    ranked = top_k(assets.where(F.col("market_cap_usd").isNotNull()), rank_order(), limit)
    return ranked.select(
        "position", "id", "rank", "symbol", "name",
        half_up("price_usd", 4, D20_4).alias("price_usd"),
        half_up("market_cap_usd", 2, schemas.D20_2).alias("market_cap_usd"),
        half_up("volume_usd_24hr", 2, schemas.D20_2).alias("volume_usd_24hr"),
        half_up("change_percent_24hr", 2, D10_2).alias("change_percent_24hr"),
        "created_at", F.lit(TOP_ASSETS_TITLE).alias("title"),
        ts_lit(as_of).alias("generated_at"))


def top_market_cap_today(assets: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """Today's largest assets by market cap, NULL caps after all others."""
    ranked = top_k(updated_today(assets, as_of),
                   [F.col("market_cap_usd").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("position", "id", "rank", "symbol", "name", "price_usd",
                         "market_cap_usd", "change_percent_24hr")


def top_gainers_today(assets: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """Today's assets with change above 0, largest first."""
    ranked = top_k(updated_today(assets, as_of).where(F.col("change_percent_24hr") > 0),
                   [F.col("change_percent_24hr").desc(), F.col("id").asc()], k)
    return ranked.select("position", "id", "symbol", "name", "price_usd",
                         "change_percent_24hr", "volume_usd_24hr")


def top_losers_today(assets: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """Today's assets with change below 0, smallest first."""
    ranked = top_k(updated_today(assets, as_of).where(F.col("change_percent_24hr") < 0),
                   [F.col("change_percent_24hr").asc(), F.col("id").asc()], k)
    return ranked.select("position", "id", "symbol", "name", "price_usd",
                         "change_percent_24hr", "volume_usd_24hr")


def top_by_volume(assets: DataFrame, k: int = 10) -> DataFrame:
    """Largest 24-hour volume, whatever the date."""
    ranked = top_k(assets.where(F.col("volume_usd_24hr").isNotNull()),
                   [F.col("volume_usd_24hr").desc(), F.col("id").asc()], k)
    return ranked.select("position", "id", "symbol", "name",
                         half_up("volume_usd_24hr", 2, schemas.D20_2).alias("volume_usd_24hr"),
                         half_up("price_usd", 4, D20_4).alias("price_usd"))


def _extreme_change(assets: DataFrame, k: int, descending: bool) -> DataFrame:
    change = F.col("change_percent_24hr")
    ranked = top_k(assets.where(change.isNotNull()),
                   [change.desc() if descending else change.asc(), F.col("id").asc()], k)
    return ranked.select("position", "id", "symbol", "name",
                         half_up("change_percent_24hr", 2, D10_2).alias("change_percent_24hr"),
                         half_up("price_usd", 4, D20_4).alias("price_usd"))


def best_24h(assets: DataFrame, k: int = 10) -> DataFrame:
    """Highest 24-hour change, with no sign or date filter."""
    return _extreme_change(assets, k, descending=True)


def worst_24h(assets: DataFrame, k: int = 10) -> DataFrame:
    """Lowest 24-hour change, with no sign or date filter."""
    return _extreme_change(assets, k, descending=False)


def market_summary(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Today's count, total cap, total volume and mean change (8 decimals)."""
    return updated_today(assets, as_of).agg(
        F.count(F.lit(1)).alias("total_assets"),
        F.sum("market_cap_usd").cast(schemas.D30_2).alias("total_market_cap"),
        F.sum("volume_usd_24hr").cast(schemas.D30_2).alias("total_volume"),
        exact_mean("change_percent_24hr", 8, T.DecimalType(14, 8)).alias("avg_change"))


def volume_stats(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Today's volume statistics over assets that report a volume."""
    v = F.col("volume_usd_24hr")
    return updated_today(assets, as_of).where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("assets_with_volume"),
        exact_mean(v, 6, T.DecimalType(26, 6)).alias("avg_volume"),
        F.max(v).alias("max_volume"),
        F.min(v).alias("min_volume"),
        F.sum(v).cast(schemas.D30_2).alias("total_volume"))


def asset_stats(assets: DataFrame) -> DataFrame:
    """Count, mean price (4 dp) and total cap (2 dp) over priced assets."""
    return assets.where(F.col("price_usd").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_assets"),
        exact_mean("price_usd", 4, D20_4).alias("avg_price"),
        half_up(F.sum("market_cap_usd"), 2, schemas.D30_2).alias("total_market_cap"))


def market_stats(assets: DataFrame) -> DataFrame:
    """``asset_stats`` plus total volume (2 dp) and mean change (2 dp)."""
    return assets.where(F.col("price_usd").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_assets"),
        exact_mean("price_usd", 4, D20_4).alias("avg_price"),
        half_up(F.sum("market_cap_usd"), 2, schemas.D30_2).alias("total_market_cap"),
        half_up(F.sum("volume_usd_24hr"), 2, schemas.D30_2).alias("total_volume"),
        exact_mean("change_percent_24hr", 2, D10_2).alias("avg_change"))


def change_direction(assets: DataFrame) -> DataFrame:
    """Direction of each asset's change, raw and on the 2-decimal value."""
    change2 = half_up("change_percent_24hr", 2, D10_2)
    return assets.select(
        "id", "symbol", "change_percent_24hr",
        direction("change_percent_24hr").alias("direction"),
        change2.alias("change2"), direction(change2).alias("direction2"))


def store_health(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Asset count, latest update time and history count (0 and NULL when empty)."""
    a = assets.agg(F.count(F.lit(1)).alias("asset_count"),
                   F.max("created_at").alias("last_update"))
    h = history.agg(F.count(F.lit(1)).alias("history_count"))
    return a.crossJoin(h)


def maintenance_stats(assets: DataFrame, history: DataFrame, as_of: datetime,
                      hours: int = 24) -> DataFrame:
    """Asset count, history count and history rows in the strict last ``hours``."""
    cut = ts_lit(as_of - timedelta(hours=hours))
    a = assets.agg(F.count(F.lit(1)).alias("total_assets"))
    h = history.agg(F.count(F.lit(1)).alias("history_records"),
                    F.count_if(F.col("timestamp") > cut).cast("long").alias("records_last_24h"))
    return a.crossJoin(h)


def orphan_history(history: DataFrame, assets: DataFrame) -> DataFrame:
    """History rows whose non-NULL asset id has no current-state row.

    The orphan ids are found on history's id column alone (distinct ids,
    anti-joined with the current state; Catalyst may run the anti join
    before the distinct, on that one column), then only those ids are
    semi-joined back to the full rows. Full history rows are not shuffled
    when the orphan ids are few, because adaptive execution broadcasts them;
    a hot asset id in the id-column join is split by the skew-join handling
    of adaptive execution.
    """
    ids = history.where(F.col("cryptocurrency_id").isNotNull()) \
        .select(F.col("cryptocurrency_id").alias("_oid")).distinct()
    orphans = ids.join(assets.select(F.col("id").alias("_aid")),
                       F.col("_oid") == F.col("_aid"), "left_anti")
    return history.join(orphans, F.col("cryptocurrency_id") == F.col("_oid"), "left_semi")

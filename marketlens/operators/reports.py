"""Report operators over the top assets by feed rank.

The population of these reports is the first ``limit`` assets with a market
cap, ordered by feed rank (NULL ranks last) then id. It is bounded by
``limit``, so after the top-k step (``TakeOrderedAndProject``) every report
works on at most a few dozen rows. Changes are first rounded half away from
zero to 2 decimals (``change2``) and every label reads the rounded value.
Ties keep population order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import (direction, exact_mean, half_even, half_up,
                                              sentiment_label, ts_lit, volatility_category)
from marketlens.operators.market import rank_order, top_k

D10_2 = T.DecimalType(10, 2)
D4_1 = T.DecimalType(4, 1)


def population(assets: DataFrame, limit: int) -> DataFrame:
    """First ``limit`` assets with a cap by rank, with ``pop_pos`` and ``change2``."""
    top = top_k(assets.where(F.col("market_cap_usd").isNotNull()), rank_order(), limit,
                position="pop_pos")
    return top.withColumn("change2", half_up("change_percent_24hr", 2, D10_2))


def _numbered(df: DataFrame, part: Column, order: list[Column], keep: Column,
              name: str) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order, F.col("pop_pos"))
    return df.withColumn(name, F.when(keep, F.row_number().over(w)).cast("int"))


def performance_buckets(assets: DataFrame, limit: int = 20) -> DataFrame:
    """Gainers (change2 > 5), losers (< -5) and stable (NULL too), numbered per side."""
    pop = population(assets, limit)
    c2 = F.col("change2")
    bucket = F.when(c2 > 5, "gainer").when(c2 < -5, "loser").otherwise("stable")
    pop = pop.withColumn("bucket", bucket)
    order_key = F.when(F.col("bucket") == "gainer", -c2).otherwise(c2)
    out = _numbered(pop, F.col("bucket"), [order_key], F.col("bucket") != "stable",
                    "bucket_position")
    return out.select("id", "rank", "symbol", "name", "change2", "bucket", "bucket_position")


def volatility_buckets(assets: DataFrame, limit: int = 20) -> DataFrame:
    """High (|change2| > 10), medium (> 3) and low, with direction; high and
    medium numbered by |change2| descending."""
    pop = population(assets, limit)
    c2 = F.col("change2")
    pop = pop.withColumn("category", volatility_category(F.abs(c2))) \
        .withColumn("direction", direction(c2))
    out = _numbered(pop, F.col("category"), [F.abs(c2).desc()], F.col("category") != "low",
                    "category_position")
    return out.select("id", "rank", "symbol", "name", "change2", "category", "direction",
                      "category_position")


def volatility_summary(assets: DataFrame, limit: int = 20) -> DataFrame:
    """Mean and max |change2| (half to even, 2 decimals) and count; no row when empty."""
    pop = population(assets, limit).where(F.col("change2").isNotNull())
    a = F.abs(F.col("change2"))
    agg = pop.agg(
        half_even(F.try_divide(F.sum(a), F.count(a).cast(T.DecimalType(20, 0))), 2, D10_2)
        .alias("avg_volatility"),
        half_even(F.max(a), 2, D10_2).alias("max_volatility"),
        F.count(a).alias("assets_analyzed"))
    return agg.where(F.col("assets_analyzed") > 0)


def movers_sentiment(assets: DataFrame, limit: int = 50) -> DataFrame:
    """Up (change2 > 0) and down (<= 0) counts, percentages and label; no row when empty."""
    pop = population(assets, limit).where(F.col("change2").isNotNull())
    agg = pop.agg(F.count_if(F.col("change2") > 0).alias("assets_up"),
                  F.count_if(F.col("change2") <= 0).alias("assets_down"))
    total = (F.col("assets_up") + F.col("assets_down")).cast(T.DecimalType(20, 0))
    up_ratio = F.try_divide(F.col("assets_up").cast(T.DecimalType(20, 0)) * 100, total)
    down_ratio = F.try_divide(F.col("assets_down").cast(T.DecimalType(20, 0)) * 100, total)
    return agg.where(F.col("assets_up") + F.col("assets_down") > 0).select(
        F.col("assets_up").cast("long").alias("assets_up"),
        F.col("assets_down").cast("long").alias("assets_down"),
        half_even(up_ratio, 1, D4_1).alias("up_pct"),
        half_even(down_ratio, 1, D4_1).alias("down_pct"),
        sentiment_label(up_ratio).alias("sentiment"))


def ranked_movers(assets: DataFrame, limit: int = 50, k: int = 5) -> DataFrame:
    """Five best (change2 > 0) and five worst (change2 <= 0, zero included)."""
    pop = population(assets, limit).where(F.col("change2").isNotNull())
    c2 = F.col("change2")
    pop = pop.withColumn("movement_type", F.when(c2 > 0, "gainer").otherwise("loser"))
    order_key = F.when(F.col("movement_type") == "gainer", -c2).otherwise(c2)
    w = Window.partitionBy("movement_type").orderBy(order_key, F.col("pop_pos"))
    out = pop.withColumn("position", F.row_number().over(w).cast("int")) \
        .where(F.col("position") <= k)
    return out.select("movement_type", "position", "id", "rank", "symbol", "name", "change2",
                      "market_cap_usd", "volume_usd_24hr")


def recent_assets(assets: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Assets updated since ``as_of - days`` (inclusive), by symbol then newest first.

    ``position`` numbers the whole result in one ordered window.
    """
    recent = assets.where(F.col("created_at") >= ts_lit(as_of - timedelta(days=days)))
    order = [F.col("symbol").asc(), F.col("created_at").desc(), F.col("id").asc()]
    ranked = top_k(recent, order, None)
    return ranked.select("position", "id", "symbol", "name", "price_usd",
                         "change_percent_24hr", "market_cap_usd", "created_at")


def symbol_trends(assets: DataFrame, as_of: datetime, days: int = 7, limit: int = 10) -> DataFrame:
    """Per symbol over the recent rows: newest name, mean change (NULL as 0), trend.

    The trend reads the unrounded mean, decided exactly on sum and count:
    'strong_up' above 5, 'up' above 0, 'strong_down' below -5, else 'flat'.
    Keeps the first ``limit`` symbols in ascending order.
    """
    recent = assets.where(F.col("created_at") >= ts_lit(as_of - timedelta(days=days)))
    change = F.coalesce(F.col("change_percent_24hr"), F.lit(0).cast("decimal(10,4)"))
    grouped = recent.groupBy("symbol").agg(
        F.max_by("name", F.struct("created_at", "id")).alias("name"),
        exact_mean(change, 2, D10_2).alias("avg_change"),
        F.sum(change).alias("_sum"), F.count(change).alias("_n"))
    s, n = F.col("_sum"), F.col("_n")
    trend = (F.when(s > n * 5, "strong_up").when(s > 0, "up")
             .when(s < n * -5, "strong_down").otherwise("flat"))
    return grouped.withColumn("trend", trend).orderBy("symbol").limit(limit) \
        .select("symbol", "name", "avg_change", "trend")


# -- display lines --------------------------------------------------------------

DIRECTION_MARKERS = {"UP": "▲", "DOWN": "▼", "STABLE": "●"}


def money(col: Column | str, decimals: int = 2) -> Column:
    """``$1,234.56``; 'N/A' for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("$"), F.format_number(c, decimals)), F.lit("N/A"))


def signed_percent(col: Column | str, decimals: int = 2) -> Column:
    """``+3.22%`` / ``-1.05%``; 'N/A' for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_string(f"%+.{decimals}f%%", c.cast("double")), F.lit("N/A"))


def marker(change: Column | str) -> Column:
    d = direction(change)
    out = None
    for key, mark in DIRECTION_MARKERS.items():
        out = F.when(d == key, mark) if out is None else out.when(d == key, mark)
    return out


def report_lines(section: DataFrame, position: str = "position", price: str = "price_usd",
                 change: str = "change_percent_24hr", cap: str | None = "market_cap_usd",
                 volume: str | None = None) -> DataFrame:
    """One display line per row: position, symbol and name, price, direction and change.

    ``1. BTC (Aurelia) $56,057.8600 ▲ +3.22% cap $1,101,536,877,621.79``
    """
    parts = [F.concat(F.col(position).cast("string"), F.lit(".")),
             F.concat(F.col("symbol"), F.lit(" ("), F.col("name"), F.lit(")")),
             money(price, 4), marker(change), signed_percent(change)]
    if cap is not None:
        parts.append(F.concat(F.lit("cap "), money(cap)))
    if volume is not None:
        parts.append(F.concat(F.lit("volume "), money(volume)))
    return section.select(F.col(position).cast("int").alias("position"),
                          F.concat_ws(" ", *parts).alias("line"))

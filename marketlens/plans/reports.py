"""Composite market reports.

A report is a set of sections; every section is rendered as display lines
and all sections are stacked into one DataFrame with the columns
``report, section, position, line, generated_at``. Each section is its own
small plan (a top-k, or a one-row aggregate), so a report costs a handful of
scans of the current-state table and no large shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import ts_lit
from marketlens.operators import market, reports


def _lines(section: DataFrame, text: Column, position: Column | None = None) -> DataFrame:
    pos = position if position is not None else F.lit(1)
    return section.select(pos.cast("int").alias("position"), text.alias("line"))


REPORT_TITLES = {
    "daily_report": "Daily market report",
    "asset_report": "Top assets report",
    "market_overview": "Market overview",
    "performance_report": "Performance report",
    "market_analysis_report": "Market analysis report",
    "volatility_report": "Volatility report",
    "movers_report": "Top movers report",
}


def _stack(report: str, as_of: datetime, sections: list[tuple[str, DataFrame]]) -> DataFrame:
    spark = sections[0][1].sparkSession
    header = spark.range(1).select(
        F.lit(1).alias("position"),
        F.concat(F.lit(REPORT_TITLES[report] + " generated at "),
                 F.date_format(ts_lit(as_of), "yyyy-MM-dd HH:mm:ss")).alias("line"))
    sections = [("header", header)] + sections
    parts = [lines.select(F.lit(report).alias("report"), F.lit(name).alias("section"),
                          "position", "line", ts_lit(as_of).alias("generated_at"))
             for name, lines in sections]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _kv(*pairs: tuple[str, Column]) -> Column:
    """``label: value`` pairs joined with ``; `` (NULL values shown as N/A)."""
    return F.concat_ws("; ", *[F.concat(F.lit(f"{k}: "), F.coalesce(v.cast("string"), F.lit("N/A")))
                               for k, v in pairs])


def stats_lines(assets: DataFrame) -> DataFrame:
    s = market.asset_stats(assets)
    return _lines(s, _kv(("assets", F.col("total_assets")),
                         ("mean price", reports.money("avg_price", 4)),
                         ("total market cap", reports.money("total_market_cap"))))


def asset_lines(assets: DataFrame, limit: int) -> DataFrame:
    top = market.top_assets(assets, limit)
    return reports.report_lines(top, volume="volume_usd_24hr")


def daily_report(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Today's summary, top caps, top gainers, top losers and volume statistics."""
    summary = market.market_summary(assets, as_of)
    volume = market.volume_stats(assets, as_of)
    sections = [
        ("summary", _lines(summary, _kv(("assets", F.col("total_assets")),
                                        ("total market cap", reports.money("total_market_cap")),
                                        ("total volume", reports.money("total_volume")),
                                        ("mean change", reports.signed_percent("avg_change"))))),
        ("top_market_cap", reports.report_lines(market.top_market_cap_today(assets, as_of))),
        ("top_gainers", reports.report_lines(market.top_gainers_today(assets, as_of), cap=None)),
        ("top_losers", reports.report_lines(market.top_losers_today(assets, as_of), cap=None)),
        ("volume", _lines(volume, _kv(("assets with volume", F.col("assets_with_volume")),
                                      ("mean", reports.money("avg_volume")),
                                      ("max", reports.money("max_volume")),
                                      ("min", reports.money("min_volume")),
                                      ("total", reports.money("total_volume"))))),
    ]
    return _stack("daily_report", as_of, sections)


def asset_report(assets: DataFrame, as_of: datetime, limit: int = 15) -> DataFrame:
    """Top assets by rank with change direction, plus store statistics."""
    return _stack("asset_report", as_of, [("top_assets", asset_lines(assets, limit)),
                                          ("statistics", stats_lines(assets))])


def market_overview(assets: DataFrame, as_of: datetime, limit: int = 5) -> DataFrame:
    """Store statistics and the top assets by rank with change direction."""
    return _stack("market_overview", as_of, [("statistics", stats_lines(assets)),
                                             ("top_assets", asset_lines(assets, limit))])


def _bucket_lines(buckets: DataFrame, bucket: str, position: str, label: str) -> DataFrame:
    rows = buckets.where(F.col(label) == bucket)
    text = F.concat_ws(" ", F.concat(F.col(position).cast("string"), F.lit(".")),
                       F.concat(F.col("symbol"), F.lit(" ("), F.col("name"), F.lit(")")),
                       reports.marker("change2"), reports.signed_percent("change2"))
    return _lines(rows, text, F.col(position))


def performance_report(assets: DataFrame, as_of: datetime, limit: int = 20) -> DataFrame:
    """Gainers above 5% and losers below -5% among the top assets; empty sections
    produce no lines, and the stable count, if any, is one line."""
    b = reports.performance_buckets(assets, limit)
    stable = b.agg(F.count_if(F.col("bucket") == "stable").alias("n")).where("n > 0")
    sections = [("gainers", _bucket_lines(b, "gainer", "bucket_position", "bucket")),
                ("losers", _bucket_lines(b, "loser", "bucket_position", "bucket")),
                ("stable", _lines(stable, _kv(("stable assets", F.col("n")))))]
    return _stack("performance_report", as_of, sections)


def market_analysis_report(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Seven-day symbol trends plus store statistics."""
    trends = reports.symbol_trends(assets, as_of)
    text = F.concat_ws(" ", F.col("symbol"), F.concat(F.lit("("), F.col("name"), F.lit(")")),
                       reports.signed_percent("avg_change"), F.col("trend"))
    pos = F.row_number().over(Window.orderBy("symbol"))
    return _stack("market_analysis_report", as_of, [("trends", _lines(trends, text, pos)),
                                                    ("statistics", stats_lines(assets))])


def volatility_report(assets: DataFrame, as_of: datetime, limit: int = 20) -> DataFrame:
    """High and medium volatility listings among the top assets, the number of those with
    low volatility, if any, and a summary."""
    b = reports.volatility_buckets(assets, limit)
    summary = reports.volatility_summary(assets, limit)
    low = b.agg(F.count_if(F.col("category") == "low").alias("n")).where("n > 0")
    sections = [("high", _bucket_lines(b, "high", "category_position", "category")),
                ("medium", _bucket_lines(b, "medium", "category_position", "category")),
                ("low", _lines(low, _kv(("low-volatility assets", F.col("n"))))),
                ("summary", _lines(summary, _kv(("mean volatility", F.col("avg_volatility")),
                                                ("max volatility", F.col("max_volatility")),
                                                ("assets", F.col("assets_analyzed")))))]
    return _stack("volatility_report", as_of, sections)


def movers_report(assets: DataFrame, as_of: datetime, limit: int = 50) -> DataFrame:
    """Five best and worst among the top assets, plus movers sentiment."""
    movers = reports.ranked_movers(assets, limit)
    s = reports.movers_sentiment(assets, limit)

    def side(kind: str) -> DataFrame:
        rows = movers.where(F.col("movement_type") == kind)
        text = F.concat_ws(" ", F.concat(F.col("position").cast("string"), F.lit(".")),
                           F.concat(F.col("symbol"), F.lit(" ("), F.col("name"), F.lit(")")),
                           reports.signed_percent("change2"),
                           F.concat(F.lit("cap "), reports.money("market_cap_usd")),
                           F.concat(F.lit("volume "), reports.money("volume_usd_24hr")))
        return _lines(rows, text, F.col("position"))

    sections = [("gainers", side("gainer")), ("losers", side("loser")),
                ("sentiment", _lines(s, _kv(("up", F.col("assets_up")),
                                            ("down", F.col("assets_down")),
                                            ("up %", F.col("up_pct")),
                                            ("down %", F.col("down_pct")),
                                            ("sentiment", F.col("sentiment")))))]
    return _stack("movers_report", as_of, sections)

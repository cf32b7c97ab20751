"""Column types of the stored tables and of the landed feed.

Types follow the stored tables: ``timestamp_ntz`` for instants (UTC wall
time), decimals with the tables' precision and scale, and strings for text.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
D20_8 = T.DecimalType(20, 8)
D20_2 = T.DecimalType(20, 2)
D30_2 = T.DecimalType(30, 2)
D10_4 = T.DecimalType(10, 4)
D5_2 = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One landed feed response: landing order, fetch time, request path, HTTP
# status and the raw body.
LANDED_RESPONSES = _struct(
    ("seq", T.LongType()), ("observed_at", TS), ("endpoint", T.StringType()),
    ("status", T.IntegerType()), ("body", T.StringType()))

# The twelve fields of a feed asset object, in feed spelling, and the column
# each one is stored in with its type.
FEED_FIELDS = [
    ("id", "id", T.StringType()),
    ("rank", "rank", T.IntegerType()),
    ("symbol", "symbol", T.StringType()),
    ("name", "name", T.StringType()),
    ("supply", "supply", D20_8),
    ("maxSupply", "max_supply", D20_8),
    ("marketCapUsd", "market_cap_usd", D20_2),
    ("volumeUsd24Hr", "volume_usd_24hr", D20_2),
    ("priceUsd", "price_usd", D20_8),
    ("changePercent24Hr", "change_percent_24hr", D10_4),
    ("vwap24Hr", "vwap_24hr", D20_8),
    ("explorer", "explorer", T.StringType()),
]
FEED_NAMES = [f for f, _, _ in FEED_FIELDS]
ASSET_COLUMNS = [c for _, c, _ in FEED_FIELDS]
NUMERIC_FIELDS = [(f, c, t) for f, c, t in FEED_FIELDS if isinstance(t, T.DecimalType)]
TEXT_FIELDS = [(f, c) for f, c, t in FEED_FIELDS if isinstance(t, T.StringType)]

# Raw asset object: every field read as text.
FEED_ASSET_TEXT = _struct(*[(f, T.StringType()) for f in FEED_NAMES])

CRYPTOCURRENCIES = _struct(*[(c, t) for _, c, t in FEED_FIELDS], ("created_at", TS))

PRICE_HISTORY = _struct(
    ("id", T.LongType()), ("cryptocurrency_id", T.StringType()), ("price_usd", D20_8),
    ("market_cap_usd", D20_2), ("volume_usd_24hr", D20_2), ("timestamp", TS))

RANKING_HISTORY = _struct(
    ("id", T.LongType()), ("snapshot_date", TS), ("symbol", T.StringType()),
    ("name", T.StringType()), ("rank_position", T.IntegerType()), ("price_usd", D20_8),
    ("market_cap_usd", D30_2), ("volume_24hr", D30_2), ("change_percent_24hr", D10_4),
    ("created_at", TS))

VOLATILITY_ANALYSIS = _struct(
    ("id", T.LongType()), ("analysis_date", TS), ("symbol", T.StringType()),
    ("name", T.StringType()), ("price_usd", D20_8), ("change_percent_24hr", D10_4),
    ("volatility_category", T.StringType()), ("abs_change", D10_4),
    ("market_cap_usd", D30_2), ("volume_24hr", D30_2), ("created_at", TS))

TOP_MOVERS = _struct(
    ("id", T.LongType()), ("analysis_date", TS), ("symbol", T.StringType()),
    ("name", T.StringType()), ("price_usd", D20_8), ("change_percent_24hr", D10_4),
    ("movement_type", T.StringType()), ("rank_position", T.IntegerType()),
    ("market_cap_usd", D30_2), ("volume_24hr", D30_2), ("created_at", TS))

MARKET_TRENDS = _struct(
    ("id", T.LongType()), ("analysis_date", TS), ("symbol", T.StringType()),
    ("name", T.StringType()), ("avg_change_7d", D10_4), ("trend_direction", T.StringType()),
    ("price_trend", T.StringType()), ("data_points", T.IntegerType()), ("created_at", TS))

MARKET_SENTIMENT = _struct(
    ("id", T.LongType()), ("analysis_date", TS), ("total_analyzed", T.IntegerType()),
    ("assets_up", T.IntegerType()), ("assets_down", T.IntegerType()),
    ("assets_stable", T.IntegerType()), ("positive_ratio", D5_2),
    ("sentiment_score", T.StringType()), ("avg_volatility", D10_4),
    ("max_volatility", D10_4), ("created_at", TS))

DAILY_PERFORMANCE = _struct(
    ("id", T.LongType()), ("report_date", T.DateType()), ("total_gainers", T.IntegerType()),
    ("total_losers", T.IntegerType()), ("total_stable", T.IntegerType()),
    ("biggest_gainer_symbol", T.StringType()), ("biggest_gainer_change", D10_4),
    ("biggest_loser_symbol", T.StringType()), ("biggest_loser_change", D10_4),
    ("market_cap_change", D10_4), ("avg_volume", D30_2), ("created_at", TS))

CRYPTO_REPORTS = _struct(
    ("id", T.LongType()), ("report_type", T.StringType()), ("report_date", TS),
    ("total_cryptos", T.IntegerType()), ("avg_price", D20_8), ("total_market_cap", D30_2),
    ("report_content", T.StringType()), ("created_at", TS))

# Rejected ticks as written by the ingest jobs.
REJECTED_TICKS = _struct(
    ("seq", T.LongType()), ("observed_at", TS), ("pos", T.IntegerType()),
    *[(c, t) for _, c, t in FEED_FIELDS], ("reject_reason", T.StringType()))

# Price-history rows that a repair took out, with the reason.
FAULTY_HISTORY = T.StructType([*PRICE_HISTORY.fields, T.StructField("fault", T.StringType())])

# Hours in which an asset's price moved a lot, as the alert stream writes them.
PRICE_ALERTS = _struct(
    ("id", T.StringType()), ("hour", TS), ("first_price", D20_8), ("last_price", D20_8),
    ("move_pct", T.DoubleType()))

# The members of the market index on each date.
INDEX_MEMBERS = _struct(
    ("index_date", T.DateType()), ("cryptocurrency_id", T.StringType()), ("weight", T.DoubleType()),
    ("change_pct", T.DoubleType()))

# What each accepted tick said of its asset, and the versions that follow from it.
_FACTS = [("symbol", T.StringType()), ("name", T.StringType()), ("max_supply", D20_8), ("explorer", T.StringType())]
ASSET_SIGHTINGS = _struct(("id", T.StringType()), ("observed_at", TS), ("seq", T.LongType()),
                          ("pos", T.IntegerType()), *_FACTS)
ASSET_VERSIONS = _struct(("id", T.StringType()), ("valid_from", TS), ("valid_to", TS), *_FACTS)

TABLES: dict[str, T.StructType] = {
    "cryptocurrencies": CRYPTOCURRENCIES,
    "price_history": PRICE_HISTORY,
    "crypto_reports": CRYPTO_REPORTS,
    "volatility_analysis": VOLATILITY_ANALYSIS,
    "top_movers": TOP_MOVERS,
    "market_trends": MARKET_TRENDS,
    "market_sentiment": MARKET_SENTIMENT,
    "daily_performance": DAILY_PERFORMANCE,
    "ranking_history": RANKING_HISTORY,
    "landed_responses": LANDED_RESPONSES,
    "rejected_ticks": REJECTED_TICKS,
    "faulty_history": FAULTY_HISTORY,
    "price_alerts": PRICE_ALERTS,
    "index_members": INDEX_MEMBERS,
    "asset_sightings": ASSET_SIGHTINGS,
    "asset_versions": ASSET_VERSIONS,
}

# What each stored table holds, used as table comments.
TABLE_COMMENTS = {
    "cryptocurrencies": "Current state of each asset: its latest accepted feed tick",
    "price_history": "Every accepted poll of an asset's price, cap and volume",
    "crypto_reports": "Headers of generated market reports",
    "volatility_analysis": "Per-run classification of assets by absolute 24-hour change",
    "top_movers": "Per-run five strongest gainers and losers",
    "market_trends": "Per-run seven-day trend of each symbol",
    "market_sentiment": "Per-run market sentiment: up, down and stable counts and label",
    "daily_performance": "One performance summary per calendar day",
    "ranking_history": "Per-run ranking of assets by market cap",
    "rejected_ticks": "Feed ticks that failed validation, with the reason",
    "faulty_history": "Price-history rows that a repair took out, with the reason",
    "asset_sightings": "Symbol, name, maximum supply and link of every accepted tick",
    "asset_versions": "Every version of an asset's symbol, name, maximum supply and link, with its time",
    "index_members": "Members of the market index per date, with their weights and price changes",
    "price_alerts": "Hours in which an asset's price moved by more than the alert threshold",
}

"""Trend operators: price history windows, weekly trends from ranking
snapshots, stored-report views, daily market series and correlations.

Price history is the largest table and one asset may hold a large share of
it, so every history operator filters the time window first (pushed to the
Parquet scan) and aggregates per asset before any join: the partial
aggregate reduces a hot asset to one row per map task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.expressions import (correlation_strength, days_before_midnight,
                                              exact_mean, half_up, mean_above, midnight,
                                              safe_corr, ts_lit)
from marketlens.operators.market import top_k

D20_4 = T.DecimalType(20, 4)
D14_8 = T.DecimalType(14, 8)
D24_8 = T.DecimalType(24, 8)


def trailing_window(df: DataFrame, col: str, as_of: datetime, span: timedelta,
                    inclusive: bool = False) -> DataFrame:
    """Rows within ``span`` of the instant ``as_of``: strict ``>`` unless ``inclusive``."""
    cut = ts_lit(as_of - span)
    return df.where(F.col(col) >= cut if inclusive else F.col(col) > cut)


def trailing_days(df: DataFrame, col: str, as_of: datetime, days: int) -> DataFrame:
    """Rows since midnight of ``as_of`` minus ``days`` days (inclusive)."""
    return df.where(F.col(col) >= ts_lit(days_before_midnight(as_of, days)))


def symbol_price_history(history: DataFrame, assets: DataFrame, as_of: datetime,
                         symbol: str = "BTC", hours: int = 24, limit: int = 20) -> DataFrame:
    """Newest observations of one symbol in the strict trailing window.

    A left semi join on the asset ids carrying the symbol; adaptive execution
    turns it into a broadcast join once it measures that id list small.
    """
    recent = trailing_window(history, "timestamp", as_of, timedelta(hours=hours))
    ids = assets.where(F.col("symbol") == F.lit(symbol)).select(F.col("id").alias("_aid"))
    rows = recent.join(ids, F.col("cryptocurrency_id") == F.col("_aid"), "left_semi")
    top = rows.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(limit)
    return top.select(F.col("id").alias("history_id"), "timestamp",
                      half_up("price_usd", 4, D20_4).alias("price_usd"),
                      half_up("market_cap_usd", 2, schemas.D20_2).alias("market_cap_usd"))


def price_volatility(history: DataFrame, assets: DataFrame, as_of: datetime, hours: int = 24,
                     more_than: int = 5, limit: int = 10) -> DataFrame:
    """Assets whose price varied most in the trailing window (sample deviation).

    History is aggregated per asset id first, then joined to the asset names.
    """
    recent = trailing_window(history, "timestamp", as_of, timedelta(hours=hours))
    per_asset = recent.groupBy("cryptocurrency_id").agg(
        F.count(F.lit(1)).alias("price_records"),
        F.stddev_samp("price_usd").alias("_sd"),
        exact_mean("price_usd", 4, D20_4).alias("avg_price")) \
        .where(F.col("price_records") > more_than)
    names = assets.select("id", "symbol", "name")
    joined = per_asset.join(names, per_asset["cryptocurrency_id"] == names["id"], "inner")
    top = joined.orderBy(F.col("_sd").desc_nulls_last(), F.col("id").asc()).limit(limit)
    return top.select(
        "id", "symbol", "name", "price_records",
        F.round(F.col("_sd").cast(T.DecimalType(38, 10)), 4).cast(T.DecimalType(24, 4))
        .alias("price_volatility"),
        "avg_price")


def _first_last(rows: DataFrame, keys: list[str]) -> DataFrame:
    """First and last price per key by (snapshot_date, id); NULL prices kept."""
    order = F.struct("snapshot_date", "id")
    return rows.groupBy(*keys).agg(
        F.min_by("price_usd", order).alias("first_price"),
        F.max_by("price_usd", order).alias("last_price"))


def _pct_change(first: str = "first_price", last: str = "last_price"):
    f, l_ = F.col(first), F.col(last)
    return F.when(f != 0, F.try_divide((l_ - f) * 100, f)).cast("double")


def period_price_change(rankings: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """100 * (last - first) / first price per symbol over the past ``days`` days."""
    rows = trailing_days(rankings, "snapshot_date", as_of, days)
    per = _first_last(rows, ["symbol"])
    return per.select("symbol", "first_price", "last_price",
                      _pct_change().alias("price_change_pct"))


def weekly_trends(rankings: DataFrame, as_of: datetime, days: int = 7,
                  min_points: int = 3) -> DataFrame:
    """Per (symbol, name) with at least ``min_points`` rows: mean price and three labels.

    One aggregation per (symbol, name) also keeps each group's first and last
    row; a second aggregation per symbol (partial on the map side, so a symbol
    shared by many names is no single task's load) finds the symbol's own first
    and last price, joined back on the symbol.
    """
    rows = trailing_days(rankings, "snapshot_date", as_of, days)
    order = F.struct("snapshot_date", "id")
    g = rows.groupBy("symbol", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_mean("price_usd", 8, schemas.D20_8).alias("avg_price"),
        F.stddev_samp("price_usd").alias("_sd"),
        F.avg(F.col("price_usd").cast("double")).alias("_mean"),
        mean_above("volume_24hr", 1_000_000).alias("_vol_high"),
        mean_above("volume_24hr", 100_000).alias("_vol_med"),
        F.min(F.struct(order.alias("k"), F.col("price_usd").alias("p"))).alias("_first"),
        F.max(F.struct(order.alias("k"), F.col("price_usd").alias("p"))).alias("_last"))
    ends = g.groupBy("symbol").agg(F.min("_first").getField("p").alias("first_price"),
                                   F.max("_last").getField("p").alias("last_price"))
    g = g.join(ends, "symbol")
    pct = _pct_change()
    ratio = F.try_divide(F.col("_sd"), F.col("_mean"))
    return g.where(F.col("_n") >= min_points).select(
        "symbol", "name", "avg_price",
        F.when(pct > 5, "bullish").when(pct < -5, "bearish").otherwise("sideways")
        .alias("price_trend"),
        F.when(ratio > 0.1, "high_volatility").when(ratio > 0.05, "medium_volatility")
        .otherwise("low_volatility").alias("volatility_trend"),
        F.when(F.col("_vol_high"), "high_volume").when(F.col("_vol_med"), "medium_volume")
        .otherwise("low_volume").alias("volume_trend"),
        F.col("_n").cast("int").alias("days_analyzed"))


def top_performers_7d(rankings: DataFrame, as_of: datetime, days: int = 7, min_points: int = 3,
                      limit: int = 20) -> DataFrame:
    """Best mean change per (symbol, name) over the past week; NULL means first."""
    rows = trailing_days(rankings, "snapshot_date", as_of, days)
    g = rows.groupBy("symbol", "name").agg(
        exact_mean("change_percent_24hr", 8, D14_8).alias("avg_change_7d"),
        F.count(F.lit(1)).alias("data_points")).where(F.col("data_points") >= min_points)
    order = [F.col("avg_change_7d").desc_nulls_first(), F.col("symbol").asc(),
             F.col("name").asc_nulls_first()]
    return top_k(g, order, limit).select("position", "symbol", "name", "avg_change_7d",
                                         "data_points")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Newest stored header per report type: latest date (NULL last), then larger id."""
    key = F.struct(F.col("report_date").isNotNull(), F.col("report_date"), F.col("id"))
    payload = F.struct("report_date", "total_cryptos", "avg_price", "total_market_cap")
    return reports.groupBy("report_type").agg(F.max_by(payload, key).alias("_r")) \
        .select("report_type", "_r.*")


def current_volatility(volatility: DataFrame, as_of: datetime) -> DataFrame:
    """Today's stored volatility rows per category: count, mean and max abs_change."""
    today = volatility.where(F.col("analysis_date") >= ts_lit(midnight(as_of)))
    return today.groupBy("volatility_category").agg(
        F.count(F.lit(1)).alias("count"),
        exact_mean("abs_change", 8, D14_8).alias("avg_change"),
        F.max("abs_change").cast(schemas.D10_4).alias("max_change"))


def current_market_sentiment(sentiment: DataFrame, as_of: datetime) -> DataFrame:
    """Newest stored sentiment since yesterday's midnight, or no row."""
    rows = trailing_days(sentiment, "analysis_date", as_of, 1)
    top = rows.orderBy(F.col("analysis_date").desc(), F.col("id").desc()).limit(1)
    return top.select("analysis_date", "sentiment_score", "positive_ratio", "total_analyzed",
                      "avg_volatility")


def _series(rows: DataFrame, day: str, volume: str, more_than: int,
            volume_sum_type: T.DecimalType | None) -> DataFrame:
    return rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("_n"),
        exact_mean("price_usd", 8, D24_8).alias("avg_price"),
        F.sum("market_cap_usd").cast(T.DecimalType(38, 2)).alias("total_market_cap"),
        exact_mean(volume, 8, D24_8, sum_type=volume_sum_type).alias("avg_volume"),
        exact_mean("change_percent_24hr", 8, D14_8).alias("avg_change"),
        F.avg(F.col("price_usd").cast("double")).alias("_price_d"),
        F.avg(F.col(volume).cast("double")).alias("_volume_d"),
        F.sum(F.col("market_cap_usd").cast("double")).alias("_cap_d"),
        F.avg(F.col("change_percent_24hr").cast("double")).alias("_change_d"),
    ).where(F.col("_n") > more_than)


def daily_market_series(assets: DataFrame, as_of: datetime, days: int = 30,
                        more_than: int = 10, keep_raw: bool = False) -> DataFrame:
    """Per date of ``created_at`` over the past ``days`` days with more than
    ``more_than`` rows: mean price, total cap, mean volume and mean change."""
    rows = trailing_days(assets, "created_at", as_of, days) \
        .withColumn("trade_date", F.to_date("created_at"))
    out = _series(rows, "trade_date", "volume_usd_24hr", more_than, None)
    cols = ["trade_date", "avg_price", "total_market_cap", "avg_volume", "avg_change"]
    return out if keep_raw else out.select(*cols)


def daily_ranking_snapshots(rankings: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Latest ranking row per (symbol, date) since ``today - days`` (ties: larger id)."""
    rows = trailing_days(rankings, "snapshot_date", as_of, days) \
        .withColumn("trade_date", F.to_date("snapshot_date"))
    payload = F.struct("price_usd", "market_cap_usd", "volume_24hr", "change_percent_24hr")
    return rows.groupBy("symbol", "trade_date") \
        .agg(F.max_by(payload, F.struct("snapshot_date", "id")).alias("_r")) \
        .select("symbol", "trade_date", "_r.*")


def daily_market_series_history(rankings: DataFrame, as_of: datetime, days: int = 30,
                                more_than: int = 10, keep_raw: bool = False) -> DataFrame:
    """``daily_market_series`` over daily snapshots taken from ranking history."""
    snaps = daily_ranking_snapshots(rankings, as_of, days)
    out = _series(snaps, "trade_date", "volume_24hr", more_than, T.DecimalType(30, 2))
    cols = ["trade_date", "avg_price", "total_market_cap", "avg_volume", "avg_change"]
    return out if keep_raw else out.select(*cols)


CORRELATION_DESCRIPTIONS = {
    "price_volume": "Correlation between daily mean price and daily mean volume",
    "marketcap_change": "Correlation between daily total market cap and daily mean change",
}


def correlations(series: DataFrame) -> DataFrame:
    """The two correlations of a daily series (from ``keep_raw=True``), always two rows."""
    agg = series.agg(safe_corr("_price_d", "_volume_d").alias("price_volume"),
                     safe_corr("_cap_d", "_change_d").alias("marketcap_change"))
    stacked = agg.select(F.explode(F.array(
        F.struct(F.lit("price_volume").alias("correlation_type"),
                 F.col("price_volume").alias("v")),
        F.struct(F.lit("marketcap_change").alias("correlation_type"),
                 F.col("marketcap_change").alias("v")))).alias("r")).select("r.*")
    desc = F.when(F.col("correlation_type") == "price_volume",
                  CORRELATION_DESCRIPTIONS["price_volume"]) \
        .otherwise(CORRELATION_DESCRIPTIONS["marketcap_change"])
    return stacked.select(
        "correlation_type", desc.alias("description"),
        F.round(F.col("v").cast(T.DecimalType(38, 18)), 4).cast(T.DecimalType(5, 4))
        .alias("correlation_value"),
        correlation_strength(F.col("v")).alias("significance"))


def market_correlations(assets: DataFrame, as_of: datetime, days: int = 30,
                        more_than: int = 10) -> DataFrame:
    return correlations(daily_market_series(assets, as_of, days, more_than, keep_raw=True))


def market_correlations_history(rankings: DataFrame, as_of: datetime, days: int = 30,
                                more_than: int = 10) -> DataFrame:
    return correlations(daily_market_series_history(rankings, as_of, days, more_than,
                                                    keep_raw=True))


def daily_candles(history: DataFrame) -> DataFrame:
    """First, highest, lowest and last price per asset and UTC date.

    Of rows at one instant the smallest id opens and the largest closes. One
    aggregate, so a hot asset is reduced per map task before the shuffle.
    """
    when = F.struct("timestamp", "id")
    return (history.where(F.col("cryptocurrency_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("cryptocurrency_id", F.to_date("timestamp").alias("trade_date"))
            .agg(F.min_by("price_usd", when).alias("open_price"), F.max("price_usd").alias("high_price"),
                 F.min("price_usd").alias("low_price"), F.max_by("price_usd", when).alias("close_price")))


def volatility_transitions(stored: DataFrame) -> DataFrame:
    """How often assets go from one volatility class to another by the next day.

    An asset's class of a day is that of its latest row; staying in a class counts.
    """
    rows = stored.where(F.col("analysis_date").isNotNull() & F.col("volatility_category").isNotNull())
    days = rows.groupBy("symbol", "name", F.to_date("analysis_date").alias("day")).agg(
        F.max_by("volatility_category", F.struct("analysis_date", "id")).alias("from_category"))
    order = Window.partitionBy("symbol", "name").orderBy("day")
    pairs = (days.withColumn("to_category", F.lead("from_category").over(order))
             .withColumn("next_day", F.lead("day").over(order))
             .where(F.col("next_day") == F.date_add("day", 1))
             .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return pairs.withColumn("share_pct", (100 * F.col("transitions")).cast("double") / total)


def weekly_ranking_changes(rankings: DataFrame, days: int = 7) -> DataFrame:
    """Which assets climbed, fell, entered or left between the newest ranking run and the latest
    one at least ``days`` calendar days before it.

    The two runs' times are looked up first, so that only their rows are read in full.
    """
    runs = rankings.select("snapshot_date")
    new = runs.agg(F.max("snapshot_date")).first()[0]
    if new is None:
        old = None
    else:
        end = ts_lit(days_before_midnight(new, days - 1))
        old = runs.where(F.col("snapshot_date") < end).agg(F.max("snapshot_date")).first()[0]
    times = [ts_lit(time) for time in (new, old) if time is not None]
    is_new = F.col("snapshot_date") == (times[0] if times else F.lit(None))
    places = F.col("old_position") - F.col("new_position")
    return (rankings.where(F.col("snapshot_date").isin(*times) if times else F.lit(False))
            .groupBy("symbol", "name").agg(
                F.min(F.when(~is_new, F.col("rank_position"))).alias("old_position"),
                F.min(F.when(is_new, F.col("rank_position"))).alias("new_position"),
                F.bool_or(is_new).alias("listed"), F.bool_or(~is_new).alias("was_listed"))
            .select("symbol", "name", "old_position", "new_position", places.alias("places"),
                    F.when(~F.col("was_listed"), "entered").when(~F.col("listed"), "left")
                    .when(places > 0, "up").when(places < 0, "down").when(places == 0, "stable")
                    .alias("movement")))


def mover_outcomes(movers: DataFrame, rankings: DataFrame, after: tuple[int, ...] = (1, 7)) -> DataFrame:
    """How prices of past gainers and losers had changed ``after`` so many days.

    A mover's later price is the last one above 0 in the rankings of that day, under the same
    symbol and name. Movers without one count in ``movers`` but not in ``followed``.
    """
    listed = movers.where(F.col("analysis_date").isNotNull() & F.col("movement_type").isNotNull() & (F.col("price_usd") > 0)) \
        .select("movement_type", "symbol", "name", "price_usd", F.to_date("analysis_date").alias("_on"),
                F.explode(F.array(*map(F.lit, after))).alias("days_after"))
    prices = rankings.where(F.col("price_usd") > 0).groupBy("symbol", "name", F.to_date("snapshot_date").alias("day")).agg(
        F.max_by("price_usd", F.struct("snapshot_date", "id")).alias("later")).alias("p")
    both = listed.alias("m").join(prices, (F.col("m.symbol") == F.col("p.symbol")) & F.col("m.name").eqNullSafe(F.col("p.name"))
                                  & (F.date_add("m._on", F.col("m.days_after")) == F.col("p.day")), "left")
    change = 100 * (F.col("later").cast("double") / F.col("price_usd").cast("double") - 1)
    return both.groupBy("movement_type", "days_after").agg(
        F.count(F.lit(1)).alias("movers"), F.count("later").alias("followed"),
        F.round(F.avg(change), 8).alias("mean_change_pct"),
        F.round(F.try_divide(100.0 * F.count_if(F.col("later") > F.col("price_usd")), F.count("later")), 8).alias("rose_pct"))


VOLATILITY_CLASSES = ("high", "medium", "low")
PRIOR_STEPS = 20  # that the overall shares of the classes count for in a forecast


def _class_days(stored: DataFrame) -> DataFrame:
    """Each asset's volatility class per day, with that of the day before if there is one."""
    rows = stored.where(F.col("analysis_date").isNotNull() & F.col("volatility_category").isin(*VOLATILITY_CLASSES))
    days = rows.groupBy("symbol", "name", F.to_date("analysis_date").alias("day")).agg(
        F.max_by("volatility_category", F.struct("analysis_date", "id")).alias("now"))
    order = Window.partitionBy("symbol", "name").orderBy("day")
    return days.withColumn("before", F.when(F.lag("day").over(order) == F.date_sub("day", 1), F.lag("now").over(order)))


def _step_counts() -> list[Column]:
    """Counts of the classes, and of the steps from each class to each."""
    return [*(F.count_if(F.col("now") == c).alias(c) for c in VOLATILITY_CLASSES),
            *(F.count_if((F.col("before") == a) & (F.col("now") == b)).alias(f"{a}_{b}")
              for a in VOLATILITY_CLASSES for b in VOLATILITY_CLASSES)]


def _share(to: str) -> Column:
    return (F.col(to) + 1) / (sum(F.col(c) for c in VOLATILITY_CLASSES) + len(VOLATILITY_CLASSES))


def _chance(of: str, to: str) -> Column:
    """How likely an asset of class ``of`` is to be of class ``to`` a day later, by the counts."""
    steps = sum(F.col(f"{of}_{c}") for c in VOLATILITY_CLASSES)
    return (F.col(f"{of}_{to}") + PRIOR_STEPS * _share(to)) / (steps + PRIOR_STEPS)


def volatility_forecast(stored: DataFrame) -> DataFrame:
    """How likely each asset of the latest day is to be of each volatility class the day after.

    That follows from its class now and from all stored steps from one day to the next.
    """
    days = _class_days(stored)
    counts = days.agg(F.max("day").alias("latest"), *_step_counts())  # one row
    now = days.select("symbol", "name", "day", F.col("now").alias("_class"))

    def chance(to: str) -> Column:
        out = F.lit(None).cast("double")
        for of in VOLATILITY_CLASSES:
            out = F.when(F.col("_class") == of, _chance(of, to)).otherwise(out)
        return out.alias(f"p_{to}")

    return now.crossJoin(counts).where(F.col("day") == F.col("latest")).select(
        "symbol", "name", F.date_add("day", 1).alias("forecast_date"), *map(chance, VOLATILITY_CLASSES))


def forecast_error(stored: DataFrame, dates: int = 30) -> DataFrame:
    """One row: the mean log loss of forecasts for each of the last ``dates`` days from earlier days
    only, and that of forecasting the classes' shares (``share_error``)."""
    days = _class_days(stored).groupBy("day").agg(*_step_counts())
    # One row per day is left, so one task can run through them.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    names = [c for c in days.columns if c != "day"]
    steps = [(a, b) for a in VOLATILITY_CLASSES for b in VOLATILITY_CLASSES]
    known = days.select("day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in names],
                        *[F.col(f"{a}_{b}").alias(f"came_{a}_{b}") for a, b in steps]).orderBy(F.desc("day")).limit(dates)
    total = sum(F.sum(f"came_{a}_{b}") for a, b in steps)
    loss = lambda chance: F.try_divide(-sum(F.sum(F.col(f"came_{a}_{b}") * F.log(chance(a, b))) for a, b in steps), total)
    return known.agg(loss(_chance).alias("error"), loss(lambda a, b: _share(b)).alias("share_error"))

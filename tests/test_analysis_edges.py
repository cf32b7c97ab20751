"""Thresholds, NULLs, ties and time boundaries on small hand-built tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlens import schemas
from marketlens.functions.expressions import ts_lit
from marketlens.operators import analysis, market, reports, trends
from marketlens.plans import jobs

AS_OF = datetime(2024, 1, 30, 12, 0, 0)
TEN = datetime(2024, 1, 30, 10, 0, 0)


def D(x):
    return None if x is None else Decimal(str(x))


def _asset_row(i, rank, sym, price, cap, vol, change, created):
    # Made-up asset for the tests.
    return (i, rank, sym, f"Name {i}", None, None, D(cap), D(vol), D(price), D(change), None,
            None, created)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        _asset_row("a", 1, "BTC", 100, 1000, 500, "10.0000", TEN),
        _asset_row("b", 2, "BBB", 50, 900, None, "10.0001", TEN),
        _asset_row("c", 3, "CCC", 20, 800, 300, "5.0040", TEN),
        _asset_row("d", 4, "DDD", 10, None, 200, "-3.0000", TEN),
        _asset_row("e", None, "EEE", 5, 700, 100, "0.0000", datetime(2024, 1, 30)),
        _asset_row("f", 6, "FFF", 2, 600, 400, None, TEN),
        _asset_row("g", 7, "GGG", 1, 500, 50, "-5.0001", TEN),
        _asset_row("h", 3, "HHH", 4, 850, 600, "20.0000", datetime(2024, 1, 29, 23, 59, 59)),
    ]
    return spark.createDataFrame(rows, schemas.CRYPTOCURRENCIES)


def _today(edge):
    return market.updated_today(edge, AS_OF)


def test_market_summary(edge):
    r = market.market_summary(edge, AS_OF).collect()[0]
    assert (r.total_assets, r.total_market_cap, r.total_volume) == (7, D("4500.00"), D("1550.00"))
    assert r.avg_change == D("2.83400000")


def test_volatility_classes(edge):
    rows = analysis.volatility_classes(_today(edge), ts_lit(AS_OF)).collect()
    cat = {r.id: r.volatility_category for r in rows}
    assert cat == {"b": "high", "a": "medium", "c": "medium", "g": "medium",
                   "d": "low", "e": "low", "f": "low"}
    assert {r.id: r.abs_change for r in rows}["f"] == D("0.0000")
    rec = analysis.volatility_classes(_today(edge), ts_lit(AS_OF), null_as_zero=False).collect()
    assert {r.id: r.abs_change for r in rec}["f"] is None


def test_sentiment(edge):
    r = analysis.sentiment(_today(edge), ts_lit(AS_OF)).collect()[0]
    assert (r.total_analyzed, r.assets_up, r.assets_down, r.assets_stable) == (7, 3, 2, 2)
    assert r.positive_ratio == D("42.86") and r.sentiment_score == "neutral"
    assert r.avg_volatility == D("5.5007") and r.max_volatility == D("10.0001")


@pytest.mark.parametrize("ups,ratio,label", [(4, "80.00", "optimistic"), (3, "60.00", "neutral"),
                                             (2, "40.00", "pessimistic")])
def test_sentiment_thresholds(spark, ups, ratio, label):
    rows = [_asset_row(f"x{i}", i, f"X{i}", 1, 1, 1, "1" if i < ups else "-1", TEN)
            for i in range(5)]
    r = analysis.sentiment(spark.createDataFrame(rows, schemas.CRYPTOCURRENCIES),
                           ts_lit(AS_OF)).collect()[0]
    assert r.positive_ratio == D(ratio) and r.sentiment_score == label


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], schemas.CRYPTOCURRENCIES)
    r = analysis.sentiment(empty, ts_lit(AS_OF)).collect()[0]
    assert (r.total_analyzed, r.assets_up, r.positive_ratio, r.sentiment_score) == \
        (0, 0, D("0.00"), "pessimistic")
    assert reports.movers_sentiment(empty).count() == 0
    assert reports.volatility_summary(empty).count() == 0
    corr = {r.correlation_type: r for r in trends.market_correlations(empty, AS_OF).collect()}
    assert set(corr) == {"price_volume", "marketcap_change"}
    assert all(r.correlation_value is None and r.significance == "weak" for r in corr.values())
    p = analysis.performance(empty, ts_lit(AS_OF)).collect()[0]
    assert (p.total_gainers, p.total_losers, p.total_stable, p.biggest_gainer_symbol) == \
        (0, 0, 0, None)


def test_day_performance(edge):
    r = jobs.performance_row(edge, AS_OF).collect()[0]
    assert (r.total_gainers, r.total_losers, r.total_stable) == (3, 1, 2)
    assert (r.biggest_gainer_symbol, r.biggest_gainer_change) == ("BBB", D("10.0001"))
    assert (r.biggest_loser_symbol, r.biggest_loser_change) == ("GGG", D("-5.0001"))
    assert r.market_cap_change == D("2.8340") and r.avg_volume == D("230.00")
    assert r.report_date == date(2024, 1, 30)


def test_ranking_and_movers(edge):
    rank = analysis.ranking(_today(edge), ts_lit(AS_OF)).orderBy("rank_position").collect()
    assert [r.id for r in rank] == ["a", "b", "c", "e", "f", "g", "d"]
    movers = analysis.top_movers(_today(edge), ts_lit(AS_OF)).collect()
    side = {t: [r.id for r in sorted((m for m in movers if m.movement_type == t),
                                     key=lambda m: m.rank_position)] for t in ("gainer", "loser")}
    assert side == {"gainer": ["b", "a", "c"], "loser": ["g", "d"]}


def test_top_assets_order(edge):
    assert [r.id for r in market.top_assets(edge, 10).orderBy("position").collect()] == \
        ["a", "b", "c", "h", "f", "g", "e"]


def test_report_buckets(edge):
    pb = reports.performance_buckets(edge).collect()
    gainers = [r.id for r in sorted((r for r in pb if r.bucket == "gainer"),
                                    key=lambda r: r.bucket_position)]
    assert gainers == ["h", "a", "b"]
    assert not [r for r in pb if r.bucket == "loser"]
    assert sum(r.bucket == "stable" for r in pb) == 4
    vb = reports.volatility_buckets(edge).collect()
    assert [r.id for r in vb if r.category == "high"] == ["h"]
    medium = [r.id for r in sorted((r for r in vb if r.category == "medium"),
                                   key=lambda r: r.category_position)]
    assert medium == ["a", "b", "c", "g"]
    assert sum(r.category == "low" for r in vb) == 2
    rm = reports.ranked_movers(edge).collect()
    side = {t: [r.id for r in sorted((m for m in rm if m.movement_type == t),
                                     key=lambda m: m.position)] for t in ("gainer", "loser")}
    assert side == {"gainer": ["h", "a", "b", "c"], "loser": ["g", "e"]}
    s = reports.movers_sentiment(edge).collect()[0]
    assert (s.assets_up, s.assets_down, s.up_pct, s.sentiment) == (4, 2, D("66.7"), "optimistic")


def _series_rows(values_x, values_y):
    # Made-up daily rows: one asset per day carrying the two series.
    rows = []
    for i, (x, y) in enumerate(zip(values_x, values_y)):
        rows.append(_asset_row(f"s{i}", 1, "S", x, 1, y, "1", datetime(2024, 1, 20 + i, 12)))
    return rows


@pytest.mark.parametrize("xs,ys,value,label", [
    ([1, 1, 1, 1], [2, 3, 4, 5], None, "weak"),
    ([1, 2, 3, 4], [2, 4, 6, 8], D("1.0000"), "strong"),
    ([1, 2, 3, 4], [2, 1, 4, 3], D("0.6000"), "moderate")])
def test_correlations(spark, xs, ys, value, label):
    df = spark.createDataFrame(_series_rows(xs, ys), schemas.CRYPTOCURRENCIES)
    series = trends.daily_market_series(df, AS_OF, days=30, more_than=0, keep_raw=True)
    r = {r.correlation_type: r for r in trends.correlations(series).collect()}["price_volume"]
    assert r.correlation_value == value and r.significance == label


def test_daily_series_needs_more_than_ten(spark):
    rows = [_asset_row(f"x{i}", i, f"X{i}", 1, 1, 1, "1", TEN) for i in range(10)]
    df = spark.createDataFrame(rows, schemas.CRYPTOCURRENCIES)
    assert trends.daily_market_series(df, AS_OF).count() == 0
    df11 = df.unionByName(spark.createDataFrame([_asset_row("x10", 10, "X", 1, 1, 1, "1", TEN)],
                                                schemas.CRYPTOCURRENCIES))
    assert trends.daily_market_series(df11, AS_OF).count() == 1


def _history(spark, rows):
    # Made-up price history rows: (id, asset, price, timestamp).
    return spark.createDataFrame([(i, a, D(p), None, None, t) for i, a, p, t in rows],
                                 schemas.PRICE_HISTORY)


def test_price_volatility_needs_more_than_five(spark, edge):
    base = [(i, "a", 100 + i, AS_OF - timedelta(hours=1, minutes=i)) for i in range(5)]
    assert trends.price_volatility(_history(spark, base), edge, AS_OF).count() == 0
    six = base + [(9, "a", 150, AS_OF - timedelta(hours=2))]
    assert trends.price_volatility(_history(spark, six), edge, AS_OF).count() == 1


def test_time_boundaries(spark, edge, new_store):
    h = _history(spark, [(1, "a", 1, AS_OF - timedelta(hours=24)),
                         (2, "a", 2, AS_OF - timedelta(hours=23)),
                         (3, "a", 3, AS_OF - timedelta(days=30)),
                         (4, "a", 4, AS_OF - timedelta(days=30, seconds=1)),
                         (5, "a", 5, None)])
    assert [r.history_id for r in trends.symbol_price_history(h, edge, AS_OF).collect()] == [2]
    store = new_store()
    store.append("price_history", h)
    store.keep_since("price_history", AS_OF - timedelta(days=30))
    kept = {r.id for r in store.read("price_history").collect()}
    assert kept == {1, 2, 3, 5}


def _rankings(spark, rows):
    # Made-up ranking snapshots: (id, date, symbol, price, change).
    return spark.createDataFrame(
        [(i, t, s, s, 1, D(p), None, None, D(c), t) for i, t, s, p, c in rows],
        schemas.RANKING_HISTORY)


def test_weekly_trends_zero_first_price_and_null_means(spark):
    day = datetime(2024, 1, 28, 6)
    r = _rankings(spark, [(1, day, "Z", 0, None), (2, day + timedelta(hours=6), "Z", 5, None),
                          (3, day + timedelta(hours=12), "Z", 6, None),
                          (4, day, "Y", 10, "1"), (5, day + timedelta(hours=6), "Y", 12, "2"),
                          (6, day + timedelta(hours=12), "Y", 13, "3")])
    w = {x.symbol: x for x in trends.weekly_trends(r, AS_OF).collect()}
    assert w["Z"].price_trend == "sideways" and w["Y"].price_trend == "bullish"
    top = trends.top_performers_7d(r, AS_OF).orderBy("position").collect()
    assert top[0].symbol == "Z" and top[0].avg_change_7d is None


def test_upsert_daily_performance_twice(spark, edge):
    existing = spark.createDataFrame([], schemas.DAILY_PERFORMANCE)
    first_at = datetime(2024, 1, 30, 6)
    once = jobs.upsert_daily_performance(existing, jobs.performance_row(edge, AS_OF), first_at)
    changed = edge.where("id <> 'g'")
    twice = jobs.upsert_daily_performance(once, jobs.performance_row(changed, AS_OF), AS_OF) \
        .collect()
    assert len(twice) == 1
    assert twice[0].created_at == first_at and twice[0].id == 1
    assert twice[0].total_losers == 0

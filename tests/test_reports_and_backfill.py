"""Backfills, composite reports, SQL registration and integrity checks on sf0.01."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports, trends
from marketlens.plans import catalog


@pytest.fixture(scope="module")
def snapshots(spark, sf001):
    return catalog.daily_asset_snapshots(spark, sf001).collect()


def test_backfill_rankings_number_each_day(spark, sf001, snapshots):
    rows = catalog.backfill_ranking_snapshots(spark, sf001).collect()
    per_day = defaultdict(list)
    for r in rows:
        per_day[r.snapshot_date.date()].append(r)
    counts = Counter(s.snapshot_day for s in snapshots)
    assert {d: len(v) for d, v in per_day.items()} == dict(counts)
    for day_rows in per_day.values():
        assert sorted(r.rank_position for r in day_rows) == list(range(1, len(day_rows) + 1))
        caps = [r.market_cap_usd for r in sorted(day_rows, key=lambda r: r.rank_position)]
        known = [c for c in caps if c is not None]
        assert known == sorted(known, reverse=True)
        assert caps[:len(known)] == known
        assert all(r.snapshot_date.hour == 23 and r.snapshot_date.microsecond == 999999
                   for r in day_rows)


def test_backfill_movers_sentiment_volatility(spark, sf001, snapshots):
    movers = catalog.backfill_top_movers(spark, sf001).collect()
    side = Counter((r.analysis_date.date(), r.movement_type) for r in movers)
    assert max(side.values()) <= 5
    assert all((r.change_percent_24hr > 0) == (r.movement_type == "gainer") for r in movers)
    sentiment = {r.analysis_date.date(): r for r in
                 catalog.backfill_market_sentiment(spark, sf001).collect()}
    counts = Counter(s.snapshot_day for s in snapshots)
    for day, r in sentiment.items():
        assert r.total_analyzed == counts[day]
        assert r.assets_up + r.assets_down + r.assets_stable == r.total_analyzed
    vol = catalog.backfill_volatility_classes(spark, sf001).count()
    assert vol == len(snapshots)
    perf = catalog.backfill_daily_performance(spark, sf001).collect()
    assert {r.report_date for r in perf} == set(counts)


def test_composite_reports_have_their_sections(spark, sf001):
    expected = {
        "daily_report": {"summary", "top_market_cap", "top_gainers", "top_losers", "volume"},
        "asset_report": {"top_assets", "statistics"},
        "market_overview": {"top_assets", "statistics"},
        "market_analysis_report": {"trends", "statistics"},
        "movers_report": {"gainers", "losers", "sentiment"},
    }
    for name, sections in expected.items():
        rows = getattr(catalog, name)(spark, sf001).collect()
        assert {r.section for r in rows} == sections | {"header"}, name
        assert [r.line for r in rows if r.section == "header"][0].endswith(
            "generated at 2026-12-31 23:59:59")
        assert all(r.line for r in rows)
    top = [r for r in catalog.asset_report(spark, sf001).collect() if r.section == "top_assets"]
    assert len(top) == 15 and top[0].line.startswith("1. ")
    assert "$" in top[0].line and "%" in top[0].line


def test_report_lines_format(spark, sf001):
    lines = [r.line for r in catalog.report_lines(spark, sf001).orderBy("position").collect()]
    assert lines[0].startswith("1. BTC (Aurelia) $")
    assert any(mark in lines[0] for mark in "▲▼●")
    with_cap = catalog.read_table(spark, sf001, "cryptocurrencies").where("market_cap_usd IS NOT NULL")
    assert len(lines) == with_cap.count()


def test_report_lines_show_small_prices(spark):
    rows = spark.createDataFrame([(1, "x", "X", 0.0004, None, 5.0)],
                                 "position int, symbol string, name string, price_usd double, "
                                 "change_percent_24hr double, volume double")
    line = reports.report_lines(rows, cap=None, volume="volume").first().line
    assert "$0.0004" in line and line.endswith("volume $5.00")


def test_register_views_and_create_tables(spark, sf001):
    names = {r.name: r.kind for r in catalog.register_views(spark, sf001).collect()}
    for view in ("latest_reports", "current_volatility", "current_market_sentiment",
                 "top_performers_7d"):
        assert names[view] == "view"
    for fn in ("weekly_trends", "market_correlations", "data_integrity"):
        assert names[fn] == "table_function"
    assert spark.sql("SELECT count(*) FROM latest_reports").collect()[0][0] == \
        catalog.latest_reports(spark, sf001).count()
    tables = {r.table_name: r.row_count for r in catalog.create_tables(spark, sf001).collect()}
    assert len(tables) == 9
    assets = catalog.read_table(spark, sf001, "cryptocurrencies").count()
    assert tables["cryptocurrencies"] == assets
    analysed = {r.table_name: r.row_count for r in catalog.analyze_tables(spark, sf001).collect()}
    assert analysed == {"cryptocurrencies": assets,
                        "price_history": catalog.read_table(spark, sf001, "price_history").count()}


def test_table_functions_take_parameters(spark, sf001):
    catalog.register_views(spark, sf001)
    rankings, assets = (catalog.read_table(spark, sf001, t) for t in ("ranking_history", "cryptocurrencies"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    earlier = datetime(2026, 10, 1)
    for call, expected in {
        "weekly_trends()": trends.weekly_trends(rankings, catalog.AS_OF),
        "weekly_trends(7)": trends.weekly_trends(rankings, catalog.AS_OF, days=7),
        "weekly_trends(days => 20, min_points => 1)": trends.weekly_trends(rankings, catalog.AS_OF, 20, 1),
        "weekly_trends(as_of => timestamp_ntz'2026-10-01')": trends.weekly_trends(rankings, earlier),
        "market_correlations()": trends.market_correlations(assets, catalog.AS_OF),
        "market_correlations(10, 2)": trends.market_correlations(assets, catalog.AS_OF, 10, 2),
        "market_correlations(1)": trends.market_correlations(assets, catalog.AS_OF, 1),
        "data_integrity()": catalog.data_integrity(spark, sf001),
    }.items():
        found = rows(spark.sql(f"SELECT * FROM {call}"))
        assert found and found == rows(expected), call
    assert len(rows(spark.sql("SELECT * FROM weekly_trends(20)"))) > len(rows(spark.sql("SELECT * FROM weekly_trends(1)")))
    assert {r[1] for r in rows(spark.sql("SELECT * FROM data_integrity(timestamp_ntz'2030-01-01')"))} == {"OK", "WARNING"}


def test_performance_and_volatility_reports(spark):
    from marketlens import schemas
    from marketlens.plans import reports as report_plans

    def lines(report, changes):
        rows = [{"id": f"a{i}", "rank": i, "symbol": f"S{i}", "name": f"N{i}", "price_usd": Decimal(1),
                 "market_cap_usd": Decimal(100 - i), "change_percent_24hr": Decimal(c)} for i, c in enumerate(changes, 1)]
        schema = schemas.CRYPTOCURRENCIES
        assets = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
        found = defaultdict(list)
        for r in report(assets, catalog.AS_OF).collect():
            found[r.section].append(r.line)
        return found

    found = lines(report_plans.performance_report, ["9", "6", "-7", "1"])
    assert [len(found[s]) for s in ("gainers", "losers", "stable")] == [2, 1, 1]
    assert "S1 (N1)" in found["gainers"][0] and "S3 (N3)" in found["losers"][0] and "1" in found["stable"][0]
    assert set(lines(report_plans.performance_report, ["9"])) == {"header", "gainers"}
    found = lines(report_plans.volatility_report, ["-12", "6", "1", "0"])
    assert "S1 (N1)" in found["high"][0] and "S2 (N2)" in found["medium"][0] and "2" in found["low"][0]


def test_data_integrity(spark, sf001):
    checks = {r.check_name: r for r in catalog.data_integrity(spark, sf001).collect()}
    assert set(checks) == {"cryptocurrencies_today", "volatility_analysis_today",
                           "market_sentiment_today", "daily_performance_today", "null_prices"}
    assert checks["cryptocurrencies_today"].status == "OK"
    today_nulls = catalog.read_table(spark, sf001, "cryptocurrencies").where(
        (F.col("created_at") >= F.lit("2026-12-31").cast("timestamp_ntz"))
        & F.col("price_usd").isNull()).count()
    assert checks["null_prices"].status == ("OK" if today_nulls == 0 else "ERROR")
    assert str(today_nulls) in checks["null_prices"].details


def test_store_counts(spark, sf001):
    h = catalog.store_health(spark, sf001).collect()[0]
    m = catalog.maintenance_stats(spark, sf001).collect()[0]
    assert h.asset_count == m.total_assets
    assert h.history_count == m.history_records
    after = catalog.history_maintenance(spark, sf001).collect()[0]
    assert after.history_records == catalog.prune_price_history(spark, sf001).count()
    assert after.records_last_24h == m.records_last_24h

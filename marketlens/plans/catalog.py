"""Named jobs over a folder of stored tables.

Each function takes ``(spark, root)`` where ``root`` holds the stored tables
as ``<table>.parquet`` (``landed_responses``, ``cryptocurrencies``,
``price_history``, ``ranking_history``, the report tables), runs one job with
the standard parameters, and returns its result as a DataFrame. Jobs that
write first load the tables they need into a store of their own, in a fresh folder
under the session's checkpoint folder, so the input folder is never modified.

``AS_OF`` is the reporting instant the stored tables run up to: the last
microsecond of 2026. Every "now", "today" and trailing window is measured
from it, so results do not depend on the wall clock.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import ts_lit
from marketlens.operators import analysis, history, ingest, maintenance, market, reports, trends
from marketlens.plans import backfill, jobs, views
from marketlens.plans import reports as report_plans
from marketlens.session import scratch_dir
from marketlens.streaming import collector
from marketlens.sources import landed
from marketlens.sources.store import Store, load

log = logging.getLogger(__name__)

AS_OF = datetime(2026, 12, 31, 23, 59, 59, 999999)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def open_store(spark: SparkSession, root: str, label: str, *names: str) -> Store:
    """A store in a fresh scratch folder, with the named tables of ``root`` loaded."""
    folder = scratch_dir(spark, label)
    return load(Store(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder), root, names)


def _assets(spark, root):
    return read_table(spark, root, "cryptocurrencies")


def _responses(spark, root):
    return read_table(spark, root, "landed_responses")


# -- landed responses and ingest ---------------------------------------------

def scan_asset_list(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_asset_list(_responses(spark, root), limit=10)


def scan_asset_by_id(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_asset_by_id(_responses(spark, root), "aurelia")


def normalize_assets(spark: SparkSession, root: str) -> DataFrame:
    raw = landed.dedupe_ticks(landed.raw_elements(_responses(spark, root)))
    return ingest.normalize_assets(raw).drop("_bad_rank", "_bad_number")


def validate_assets(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_ticks(_responses(spark, root))


def upsert_assets(spark: SparkSession, root: str) -> DataFrame:
    ticks = ingest.accepted_ticks(_responses(spark, root), dedupe=False)
    return ingest.upsert_assets(_assets(spark, root), ticks)


def append_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Append all accepted ticks to a price history; returns the rows it then holds of them."""
    store = open_store(spark, root, "append-history")
    jobs.append_history(store, ingest.accepted_ticks(_responses(spark, root)))
    return store.read("price_history", extras=True).where(F.col("seq").isNotNull()).select(
        "seq", "pos", "cryptocurrency_id", "price_usd", "market_cap_usd", "volume_usd_24hr", "timestamp")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_summary(ingest.landed_ticks(_responses(spark, root)))


def rejected_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that fail validation, with the reason, as ingest writes them."""
    return ingest.split_validated(ingest.landed_ticks(_responses(spark, root)))[1]


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date: landed responses, failures, data-less bodies, ticks, rejections."""
    return ingest.feed_quality(_responses(spark, root))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.collection_gaps(_responses(spark, root), every=5)


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_counts(ingest.landed_ticks(_responses(spark, root)))


def daily_asset_snapshots(spark: SparkSession, root: str) -> DataFrame:
    ticks = ingest.accepted_ticks(_responses(spark, root), dedupe=False)
    return ingest.daily_asset_snapshots(ticks)


# -- market listings and totals ----------------------------------------------

def top_assets(spark: SparkSession, root: str) -> DataFrame:
    return market.top_assets(_assets(spark, root), limit=10)


def top_assets_detail(spark: SparkSession, root: str) -> DataFrame:
    return market.top_assets_detail(_assets(spark, root), AS_OF, limit=10)


def top_market_cap_today(spark: SparkSession, root: str) -> DataFrame:
    return market.top_market_cap_today(_assets(spark, root), AS_OF, k=5)


def top_gainers_today(spark: SparkSession, root: str) -> DataFrame:
    return market.top_gainers_today(_assets(spark, root), AS_OF, k=5)


def top_losers_today(spark: SparkSession, root: str) -> DataFrame:
    return market.top_losers_today(_assets(spark, root), AS_OF, k=5)


def top_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return market.top_by_volume(_assets(spark, root), k=10)


def best_24h(spark: SparkSession, root: str) -> DataFrame:
    return market.best_24h(_assets(spark, root), k=10)


def worst_24h(spark: SparkSession, root: str) -> DataFrame:
    return market.worst_24h(_assets(spark, root), k=10)


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.market_summary(_assets(spark, root), AS_OF)


def volume_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.volume_stats(_assets(spark, root), AS_OF)


def asset_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.asset_stats(_assets(spark, root))


def market_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.market_stats(_assets(spark, root))


def change_direction(spark: SparkSession, root: str) -> DataFrame:
    return market.change_direction(_assets(spark, root))


def store_health(spark: SparkSession, root: str) -> DataFrame:
    return market.store_health(_assets(spark, root), read_table(spark, root, "price_history"))


def maintenance_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.maintenance_stats(_assets(spark, root),
                                    read_table(spark, root, "price_history"), AS_OF)


def orphan_history(spark: SparkSession, root: str) -> DataFrame:
    return market.orphan_history(read_table(spark, root, "price_history"), _assets(spark, root))


# -- daily analysis over today's assets ------------------------------------------

def _today(spark, root):
    return market.updated_today(_assets(spark, root), AS_OF)


def volatility_classes(spark: SparkSession, root: str) -> DataFrame:
    out = analysis.volatility_classes(_today(spark, root), ts_lit(AS_OF))
    return out.select("id", "symbol", "name", "price_usd", "change_percent_24hr",
                      "volatility_category", "abs_change", "market_cap_usd", "volume_24hr",
                      "analysis_date")


def volatility_record(spark: SparkSession, root: str) -> DataFrame:
    out = analysis.volatility_classes(_today(spark, root), ts_lit(AS_OF), null_as_zero=False)
    return out.select("id", "symbol", "name", "price_usd", "change_percent_24hr",
                      "volatility_category", "abs_change", "market_cap_usd", "volume_24hr",
                      "analysis_date")


def mover_record(spark: SparkSession, root: str) -> DataFrame:
    return analysis.mover_record(_today(spark, root), ts_lit(AS_OF))


def top_movers_today(spark: SparkSession, root: str) -> DataFrame:
    return analysis.top_movers(_today(spark, root), ts_lit(AS_OF), k=5)


def sentiment_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sentiment(_today(spark, root), ts_lit(AS_OF))


def day_performance(spark: SparkSession, root: str) -> DataFrame:
    return jobs.performance_row(_assets(spark, root), AS_OF)


def ranking_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = analysis.ranking(_today(spark, root), ts_lit(AS_OF))
    return out.select("rank_position", "id", "symbol", "name", "price_usd", "market_cap_usd",
                      "volume_24hr", "change_percent_24hr", "snapshot_date")


def daily_report_record(spark: SparkSession, root: str) -> DataFrame:
    return analysis.daily_report_record(_today(spark, root), AS_OF)


# -- jobs that write the store --------------------------------------------------------

def append_report(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "append-report", "crypto_reports")
    return jobs.append_report(store, AS_OF, _assets(spark, root))


def replace_day(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "replace-day", "volatility_analysis")
    new = jobs.volatility_rows(_assets(spark, root), AS_OF)
    jobs.replace_day(store, "volatility_analysis", new, AS_OF, F.col("_n"))
    return store.read("volatility_analysis")


def upsert_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "daily-performance", "daily_performance")
    jobs.write_performance(store, jobs.performance_row(_assets(spark, root), AS_OF), AS_OF)
    return store.read("daily_performance").select(
        "id", "created_at", *[c for c in schemas.DAILY_PERFORMANCE.fieldNames()
                              if c not in ("id", "created_at")])


def run_daily_analysis(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "daily-analysis", "cryptocurrencies", "volatility_analysis", "top_movers",
                       "market_sentiment", "daily_performance", "ranking_history", "crypto_reports")
    return jobs.run_daily_analysis(store, AS_OF, replace=True)


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "ingest", "cryptocurrencies")
    return jobs.ingest_batch(store, _responses(spark, root))["state"]


def asset_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the assets' names and links, from the older half of the feed, then the newer one."""
    store, responses = open_store(spark, root, "versions"), _responses(spark, root)
    middle = responses.agg(F.percentile_approx("seq", 0.5)).first()[0]
    if middle is not None:
        jobs.record_versions(store, responses.where(F.col("seq") <= middle))
        jobs.record_versions(store, responses.where(F.col("seq") > middle))
    return store.read("asset_versions")


def prune_price_history(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "prune-history", "price_history")
    store.keep_since("price_history", AS_OF - timedelta(days=30))
    return store.read("price_history")


def repair_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Take unusable rows out of the price history; returns what it then holds."""
    store = open_store(spark, root, "repair-history", "price_history", "cryptocurrencies")
    jobs.repair_price_history(store)
    return store.read("price_history")


def prune_report_tables(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "prune-reports", *maintenance.REPORT_RETENTION)
    return spark.createDataFrame(jobs.prune_report_tables(store, AS_OF, days=90),
                                 "table_name string, rows_kept bigint, rows_deleted bigint")


def prune_reports(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "prune-headers", "crypto_reports")
    jobs.prune_reports(store, AS_OF, days=30)
    return store.read("crypto_reports")


def analyze_tables(spark: SparkSession, root: str) -> DataFrame:
    names = ["cryptocurrencies", "price_history"]
    return jobs.refresh_statistics(open_store(spark, root, "statistics", *names), names)


def run_maintenance(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "maintenance", *maintenance.REPORT_RETENTION, "crypto_reports")
    return jobs.run_maintenance(store, AS_OF)


def history_maintenance(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "history-maintenance", "price_history", "cryptocurrencies")
    return jobs.history_maintenance(store, AS_OF)


def data_integrity(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.data_integrity(
        _assets(spark, root), read_table(spark, root, "volatility_analysis"),
        read_table(spark, root, "market_sentiment"), read_table(spark, root, "daily_performance"),
        AS_OF)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare the stored tables and load the assets' state; returns what SQL then sees."""
    return views.table_list(open_store(spark, root, "tables", "cryptocurrencies"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: read_table(spark, root, n) for n in views.STORED_TABLES if n != "market_trends"}
    return views.register_views(spark, tables, AS_OF)


# -- reports over the top assets by rank -----------------------------------------------

def performance_buckets(spark: SparkSession, root: str) -> DataFrame:
    return reports.performance_buckets(_assets(spark, root), limit=20)


def volatility_buckets(spark: SparkSession, root: str) -> DataFrame:
    return reports.volatility_buckets(_assets(spark, root), limit=20)


def recent_assets(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_assets(_assets(spark, root), AS_OF, days=7)


def symbol_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.symbol_trends(_assets(spark, root), AS_OF, days=7, limit=10)


def volatility_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.volatility_summary(_assets(spark, root), limit=20)


def movers_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.movers_sentiment(_assets(spark, root), limit=50)


def ranked_movers(spark: SparkSession, root: str) -> DataFrame:
    return reports.ranked_movers(_assets(spark, root), limit=50, k=5)


def asset_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_candles(read_table(spark, root, "price_history"))


def asset_risk(spark: SparkSession, root: str) -> DataFrame:
    return history.asset_risk(_history(spark, root))


def hourly_market_value(spark: SparkSession, root: str) -> DataFrame:
    return history.hourly_market_value(_history(spark, root), _assets(spark, root), symbol="BTC")


def btc_dependence(spark: SparkSession, root: str) -> DataFrame:
    return history.dependence(_history(spark, root), _assets(spark, root), symbol="BTC")


def price_spikes(spark: SparkSession, root: str) -> DataFrame:
    return history.price_spikes(_history(spark, root), factor=2)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Publish the members of the market index, then follow the index from them."""
    store = open_store(spark, root, "market-index")
    store.append("index_members", history.index_members(_history(spark, root), _assets(spark, root), size=10))
    return history.market_index(store.read("index_members"))


def mover_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return trends.mover_outcomes(read_table(spark, root, "top_movers"), _rankings(spark, root))


def volatility_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tomorrow's volatility classes; logs how well such forecasts have done lately."""
    stored = read_table(spark, root, "volatility_analysis")
    error = trends.forecast_error(stored, dates=30).first()
    log.info("log loss of the last 30 dates: %s, of the classes' shares: %s", error["error"], error["share_error"])
    return trends.volatility_forecast(stored)


def weekly_ranking_changes(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_ranking_changes(_rankings(spark, root), days=7)


def volatility_transitions(spark: SparkSession, root: str) -> DataFrame:
    return trends.volatility_transitions(read_table(spark, root, "volatility_analysis"))


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_lines(market.top_assets(_assets(spark, root), limit=None),
                                volume="volume_usd_24hr")


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.daily_report(_assets(spark, root), AS_OF)


def asset_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.asset_report(_assets(spark, root), AS_OF, limit=15)


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.market_overview(_assets(spark, root), AS_OF, limit=5)


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.performance_report(_assets(spark, root), AS_OF, limit=20)


def market_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.market_analysis_report(_assets(spark, root), AS_OF)


def volatility_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.volatility_report(_assets(spark, root), AS_OF, limit=20)


def movers_report(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.movers_report(_assets(spark, root), AS_OF, limit=50)


# -- trends ----------------------------------------------------------------------------

def _history(spark, root):
    return read_table(spark, root, "price_history")


def _rankings(spark, root):
    return read_table(spark, root, "ranking_history")


def symbol_price_history(spark: SparkSession, root: str) -> DataFrame:
    return trends.symbol_price_history(_history(spark, root), _assets(spark, root), AS_OF,
                                       symbol="BTC", hours=24, limit=20)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_volatility(_history(spark, root), _assets(spark, root), AS_OF,
                                   hours=24, more_than=5, limit=10)


def period_price_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.period_price_change(_rankings(spark, root), AS_OF, days=7)


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_trends(_rankings(spark, root), AS_OF, days=7, min_points=3)


def top_performers_7d(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_performers_7d(_rankings(spark, root), AS_OF)


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    return trends.latest_reports(read_table(spark, root, "crypto_reports"))


def current_volatility(spark: SparkSession, root: str) -> DataFrame:
    return trends.current_volatility(read_table(spark, root, "volatility_analysis"), AS_OF)


def current_market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return trends.current_market_sentiment(read_table(spark, root, "market_sentiment"), AS_OF)


def daily_market_series(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_market_series(_assets(spark, root), AS_OF, days=30, more_than=10)


def daily_market_series_history(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_market_series_history(_rankings(spark, root), AS_OF, days=30,
                                              more_than=10)


def market_correlations(spark: SparkSession, root: str) -> DataFrame:
    return trends.market_correlations(_assets(spark, root), AS_OF)


def market_correlations_history(spark: SparkSession, root: str) -> DataFrame:
    return trends.market_correlations_history(_rankings(spark, root), AS_OF)


# -- backfill from landed responses ------------------------------------------------------

def _snapshots(spark, root):
    return backfill.daily_snapshots(_responses(spark, root))


def backfill_ranking_snapshots(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "backfill-rankings", "ranking_history")
    rows = backfill.ranking_snapshots(_snapshots(spark, root))
    backfill.write_rankings(store, rows)
    return rows


def backfill_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "backfill-performance", "daily_performance")
    rows = backfill.daily_performance(_snapshots(spark, root)).persist()  # one row per day, used twice
    jobs.write_performance(store, rows, AS_OF)
    return rows


def backfill_market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return backfill.market_sentiment(_snapshots(spark, root))


def backfill_volatility_classes(spark: SparkSession, root: str) -> DataFrame:
    return backfill.volatility_classes(_snapshots(spark, root))


def backfill_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return backfill.top_movers(_snapshots(spark, root))


# -- streaming -----------------------------------------------------------------------------

def landed_glob(root: str) -> str:
    """The landed-responses file of a table folder as a glob, as file streams expect."""
    return f"{root.rstrip('/')}/landed_responses[.]parquet"


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the collector to completion over the landed responses, then return the state."""
    store = open_store(spark, root, "stream-ingest", "cryptocurrencies")
    collector.stream_ingest(spark, landed_glob(root), store, scratch_dir(spark, "progress"),
                            base_path=root.rstrip("/")).awaitTermination()
    return store.read("cryptocurrencies")


def stream_latest_assets(spark: SparkSession, root: str) -> DataFrame:
    """Run the keyed-state stream to completion over the landed responses."""
    store = open_store(spark, root, "stream-latest")
    collector.stream_latest_assets(spark, landed_glob(root), store, scratch_dir(spark, "progress"),
                                   base_path=root.rstrip("/")).awaitTermination()
    return store.read("cryptocurrencies")


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the alert stream to completion over the landed responses, then return the alerts."""
    store = open_store(spark, root, "price-alerts")
    collector.stream_price_alerts(spark, landed_glob(root), store, scratch_dir(spark, "progress"),
                                  base_path=root.rstrip("/")).awaitTermination()
    return store.read("price_alerts")


# -- reference SQL -----------------------------------------------------------------------

def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that SQL can state."""
    from marketlens.operators import (analysis_sql, history_sql, maintenance_sql, market_sql, reports_sql,
                                      trends_sql)
    out = {}
    for module in (market_sql, analysis_sql, reports_sql, trends_sql, history_sql, maintenance_sql):
        for const, text in vars(module).items():
            if const.endswith("_SQL") and const.isupper():
                out[const[:-4].lower()] = text
    return out

"""Reference SQL (DuckDB) for the retention and maintenance jobs, standard parameters."""

from datetime import datetime, timedelta

from marketlens.functions.sqltext import AS_OF

_AS_OF = datetime(2026, 12, 31, 23, 59, 59, 999999)
_TODAY = datetime(2026, 12, 31)


def _ts(value: datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


# Report-table retention: base days times each table's factor, from midnight.
_REPORT_CUTS = [("volatility_analysis", "analysis_date", 90), ("top_movers", "analysis_date", 90),
                ("market_sentiment", "analysis_date", 180),
                ("ranking_history", "snapshot_date", 270)]

PRUNE_PRICE_HISTORY_SQL = f"""
SELECT * FROM price_history
WHERE "timestamp" IS NULL OR "timestamp" >= {_ts(_AS_OF - timedelta(days=30))}
"""

PRUNE_REPORTS_SQL = f"""
SELECT * FROM crypto_reports
WHERE created_at IS NULL OR created_at >= {_ts(_TODAY - timedelta(days=30))}
"""

PRUNE_REPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name,
       count(*) FILTER (WHERE {col} IS NULL OR {col} >= {_ts(_TODAY - timedelta(days=days))})::BIGINT
         AS rows_kept,
       count(*) FILTER (WHERE {col} < {_ts(_TODAY - timedelta(days=days))})::BIGINT AS rows_deleted
FROM {name}""" for name, col, days in _REPORT_CUTS)

HISTORY_MAINTENANCE_SQL = f"""
SELECT (SELECT count(*) FROM cryptocurrencies)::BIGINT AS total_assets,
       count(*)::BIGINT AS history_records,
       count(*) FILTER (WHERE "timestamp" > {AS_OF} - INTERVAL 24 HOUR)::BIGINT
         AS records_last_24h
FROM price_history
WHERE "timestamp" IS NULL OR "timestamp" >= {_ts(_AS_OF - timedelta(days=30))}
"""

RUN_MAINTENANCE_SQL = PRUNE_REPORT_TABLES_SQL + f"""
UNION ALL
SELECT 'crypto_reports' AS table_name,
       count(*) FILTER (WHERE created_at IS NULL
                        OR created_at >= {_ts(_TODAY - timedelta(days=30))})::BIGINT AS rows_kept,
       count(*) FILTER (WHERE created_at < {_ts(_TODAY - timedelta(days=30))})::BIGINT
         AS rows_deleted
FROM crypto_reports
"""

_DAY = "DATE '2026-12-31'"

DATA_INTEGRITY_SQL = f"""
WITH a AS (SELECT count(*) FILTER (WHERE created_at >= {_ts(_TODAY)}) AS n,
                  count(*) FILTER (WHERE created_at >= {_ts(_TODAY)} AND price_usd IS NULL) AS missing
           FROM cryptocurrencies),
v AS (SELECT count(*) FILTER (WHERE analysis_date::DATE = {_DAY}) AS n FROM volatility_analysis),
s AS (SELECT count(*) FILTER (WHERE analysis_date::DATE = {_DAY}) AS n FROM market_sentiment),
d AS (SELECT count(*) FILTER (WHERE report_date = {_DAY}) AS n FROM daily_performance)
SELECT 'cryptocurrencies_today' AS check_name, CASE WHEN n > 0 THEN 'OK' ELSE 'WARNING' END AS status,
       'rows for today: ' || n AS details FROM a
UNION ALL SELECT 'volatility_analysis_today', CASE WHEN n > 0 THEN 'OK' ELSE 'WARNING' END,
       'rows for today: ' || n FROM v
UNION ALL SELECT 'market_sentiment_today', CASE WHEN n > 0 THEN 'OK' ELSE 'WARNING' END,
       'rows for today: ' || n FROM s
UNION ALL SELECT 'daily_performance_today', CASE WHEN n > 0 THEN 'OK' ELSE 'WARNING' END,
       'rows for today: ' || n FROM d
UNION ALL SELECT 'null_prices', CASE WHEN missing = 0 THEN 'OK' ELSE 'ERROR' END,
       'assets updated today without a price: ' || missing FROM a
"""

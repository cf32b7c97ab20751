"""Reference SQL (DuckDB) for the daily-analysis jobs over today's assets."""

from marketlens.functions.sqltext import AS_OF, TODAY, exact_mean

_TODAY_ROWS = f"SELECT * FROM cryptocurrencies WHERE created_at >= {TODAY}"

VOLATILITY_CLASSES_SQL = f"""
SELECT id, symbol, name, price_usd, change_percent_24hr,
       CASE WHEN abs(coalesce(change_percent_24hr, 0)) > 10 THEN 'high'
            WHEN abs(coalesce(change_percent_24hr, 0)) > 3 THEN 'medium' ELSE 'low' END
         AS volatility_category,
       abs(coalesce(change_percent_24hr, 0))::DECIMAL(10,4) AS abs_change,
       market_cap_usd::DECIMAL(30,2) AS market_cap_usd,
       volume_usd_24hr::DECIMAL(30,2) AS volume_24hr, {AS_OF} AS analysis_date
FROM ({_TODAY_ROWS})
"""

VOLATILITY_RECORD_SQL = f"""
SELECT id, symbol, name, price_usd, change_percent_24hr,
       CASE WHEN abs(change_percent_24hr) > 10 THEN 'high'
            WHEN abs(change_percent_24hr) > 3 THEN 'medium' ELSE 'low' END
         AS volatility_category,
       abs(change_percent_24hr)::DECIMAL(10,4) AS abs_change,
       market_cap_usd::DECIMAL(30,2) AS market_cap_usd,
       volume_usd_24hr::DECIMAL(30,2) AS volume_24hr, {AS_OF} AS analysis_date
FROM ({_TODAY_ROWS})
"""

MOVER_RECORD_SQL = f"""
SELECT id, symbol, name, price_usd, change_percent_24hr,
       CASE WHEN change_percent_24hr > 0 THEN 'gainer' ELSE 'loser' END AS movement_type,
       rank AS rank_position,
       market_cap_usd::DECIMAL(30,2) AS market_cap_usd,
       volume_usd_24hr::DECIMAL(30,2) AS volume_24hr, {AS_OF} AS analysis_date
FROM ({_TODAY_ROWS})
"""

TOP_MOVERS_TODAY_SQL = f"""
SELECT movement_type, rank_position, id, symbol, name, price_usd, change_percent_24hr,
       market_cap_usd, volume_24hr, analysis_date FROM (
  SELECT CASE WHEN change_percent_24hr > 0 THEN 'gainer' ELSE 'loser' END AS movement_type,
         row_number() OVER (PARTITION BY change_percent_24hr > 0
                            ORDER BY abs(change_percent_24hr) DESC, id)::INTEGER AS rank_position,
         id, symbol, name, price_usd, change_percent_24hr,
         market_cap_usd::DECIMAL(30,2) AS market_cap_usd,
         volume_usd_24hr::DECIMAL(30,2) AS volume_24hr, {AS_OF} AS analysis_date
  FROM ({_TODAY_ROWS}) WHERE change_percent_24hr <> 0)
WHERE rank_position <= 5
"""

SENTIMENT_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE change_percent_24hr > 0) AS up,
         count(*) FILTER (WHERE change_percent_24hr < 0) AS down,
         {exact_mean('abs(change_percent_24hr)', 4, 4, 'DECIMAL(10,4)')} AS avg_volatility,
         max(abs(change_percent_24hr))::DECIMAL(10,4) AS max_volatility
  FROM ({_TODAY_ROWS})),
r AS (SELECT *, CASE WHEN total = 0 THEN 0::DECIMAL(5,2)
                ELSE (((up * 20000 + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(5,2)
                END AS ratio FROM c)
SELECT {AS_OF} AS analysis_date, total::INTEGER AS total_analyzed, up::INTEGER AS assets_up,
       down::INTEGER AS assets_down, (total - up - down)::INTEGER AS assets_stable,
       ratio AS positive_ratio,
       CASE WHEN ratio > 60 THEN 'optimistic' WHEN ratio > 40 THEN 'neutral'
            ELSE 'pessimistic' END AS sentiment_score,
       avg_volatility, max_volatility
FROM r
"""

DAY_PERFORMANCE_SQL = f"""
WITH d AS (SELECT * FROM cryptocurrencies
           WHERE created_at >= TIMESTAMP '2026-12-31' AND created_at < TIMESTAMP '2027-01-01'),
g AS (SELECT symbol, change_percent_24hr FROM d WHERE change_percent_24hr IS NOT NULL
      ORDER BY change_percent_24hr DESC, id LIMIT 1),
l AS (SELECT symbol, change_percent_24hr FROM d WHERE change_percent_24hr IS NOT NULL
      ORDER BY change_percent_24hr ASC, id LIMIT 1),
a AS (SELECT count(*) FILTER (WHERE change_percent_24hr > 5) AS gainers,
             count(*) FILTER (WHERE change_percent_24hr < -5) AS losers,
             count(*) FILTER (WHERE change_percent_24hr BETWEEN -5 AND 5) AS stable,
             {exact_mean('change_percent_24hr', 4, 4, 'DECIMAL(10,4)')} AS mean_change,
             {exact_mean('CASE WHEN change_percent_24hr IS NOT NULL THEN volume_usd_24hr END',
                         2, 2, 'DECIMAL(30,2)')} AS mean_volume
      FROM d)
SELECT DATE '2026-12-31' AS report_date, gainers::INTEGER AS total_gainers,
       losers::INTEGER AS total_losers, stable::INTEGER AS total_stable,
       (SELECT symbol FROM g) AS biggest_gainer_symbol,
       (SELECT change_percent_24hr FROM g)::DECIMAL(10,4) AS biggest_gainer_change,
       (SELECT symbol FROM l) AS biggest_loser_symbol,
       (SELECT change_percent_24hr FROM l)::DECIMAL(10,4) AS biggest_loser_change,
       mean_change AS market_cap_change, mean_volume AS avg_volume
FROM a
"""

RANKING_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, id)::INTEGER AS rank_position,
       id, symbol, name, price_usd, market_cap_usd::DECIMAL(30,2) AS market_cap_usd,
       volume_usd_24hr::DECIMAL(30,2) AS volume_24hr, change_percent_24hr,
       {AS_OF} AS snapshot_date
FROM ({_TODAY_ROWS})
"""

_MEASURES = ["total_gainers", "total_losers", "total_stable", "biggest_gainer_symbol",
             "biggest_gainer_change", "biggest_loser_symbol", "biggest_loser_change",
             "market_cap_change", "avg_volume"]

UPSERT_DAILY_PERFORMANCE_SQL = f"""
WITH n AS ({DAY_PERFORMANCE_SQL}),
base AS (SELECT coalesce(max(id), 0) AS top FROM daily_performance)
SELECT CASE WHEN e.id IS NOT NULL THEN e.id ELSE (SELECT top FROM base) + 1 END::BIGINT AS id,
       CASE WHEN e.id IS NOT NULL THEN e.created_at ELSE {AS_OF} END AS created_at,
       coalesce(n.report_date, e.report_date) AS report_date,
       {", ".join(f"CASE WHEN n.report_date IS NOT NULL THEN n.{m} ELSE e.{m} END AS {m}"
                  for m in _MEASURES)}
FROM daily_performance e FULL OUTER JOIN n ON e.report_date = n.report_date
"""

DAILY_REPORT_RECORD_SQL = f"""
SELECT 'daily_analysis' AS report_type, {AS_OF} AS report_date,
       count(*)::INTEGER AS total_cryptos,
       {exact_mean('price_usd', 8, 8, 'DECIMAL(20,8)')} AS avg_price,
       sum(market_cap_usd)::DECIMAL(30,2) AS total_market_cap,
       'Daily analysis completed at 2026-12-31 23:59:59.999999' AS report_content
FROM ({_TODAY_ROWS})
"""

APPEND_REPORT_SQL = f"""
WITH h AS ({DAILY_REPORT_RECORD_SQL}),
prior AS (SELECT max(id) AS id FROM crypto_reports
          WHERE report_type = 'daily_analysis' AND report_date = {AS_OF}),
base AS (SELECT coalesce(max(id), 0) AS top FROM crypto_reports)
SELECT coalesce((SELECT id FROM prior), (SELECT top FROM base) + 1)::BIGINT AS id,
       h.report_type, h.report_date, h.total_cryptos, h.avg_price, h.total_market_cap,
       h.report_content, {AS_OF} AS created_at
FROM h
"""

REPLACE_DAY_SQL = f"""
WITH fresh AS (SELECT ((epoch_us({AS_OF}) // 1000000 * 2) << 30) + row_number() OVER (ORDER BY symbol, name, id) AS id,
                 symbol, name, price_usd, change_percent_24hr,
                 abs(coalesce(change_percent_24hr, 0)) AS a, market_cap_usd, volume_usd_24hr
          FROM ({_TODAY_ROWS}))
SELECT * FROM volatility_analysis
WHERE analysis_date IS NULL OR analysis_date::DATE <> DATE '2026-12-31'
UNION ALL
SELECT id::BIGINT, {AS_OF}, symbol, name, price_usd, change_percent_24hr,
       CASE WHEN a > 10 THEN 'high' WHEN a > 3 THEN 'medium' ELSE 'low' END,
       a::DECIMAL(10,4), market_cap_usd::DECIMAL(30,2), volume_usd_24hr::DECIMAL(30,2), {AS_OF}
FROM fresh
"""

RUN_DAILY_ANALYSIS_SQL = f"""
WITH t AS ({_TODAY_ROWS})
SELECT 'volatility_analysis' AS table_name, count(*)::BIGINT AS rows_written FROM t
UNION ALL
SELECT 'top_movers', (least(5, count(*) FILTER (WHERE change_percent_24hr > 0))
                      + least(5, count(*) FILTER (WHERE change_percent_24hr < 0)))::BIGINT FROM t
UNION ALL SELECT 'market_sentiment', 1::BIGINT
UNION ALL SELECT 'daily_performance', 1::BIGINT
UNION ALL SELECT 'ranking_history', count(*)::BIGINT FROM t
UNION ALL SELECT 'crypto_reports', 1::BIGINT
"""

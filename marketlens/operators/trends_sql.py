"""Reference SQL (DuckDB) for the trend jobs and stored-report views."""

from marketlens.functions.sqltext import AS_OF, TODAY, exact_mean

_WEEK = "TIMESTAMP '2026-12-24 00:00:00'"
_MONTH = "TIMESTAMP '2026-12-01 00:00:00'"
_YESTERDAY = "TIMESTAMP '2026-12-30 00:00:00'"

SYMBOL_PRICE_HISTORY_SQL = f"""
SELECT h.id AS history_id, h."timestamp",
       round(h.price_usd, 4)::DECIMAL(20,4) AS price_usd,
       round(h.market_cap_usd, 2)::DECIMAL(20,2) AS market_cap_usd
FROM price_history h
WHERE h."timestamp" > {AS_OF} - INTERVAL 24 HOUR
  AND h.cryptocurrency_id IN (SELECT id FROM cryptocurrencies WHERE symbol = 'BTC')
ORDER BY h."timestamp" DESC, h.id DESC LIMIT 20
"""

PRICE_VOLATILITY_SQL = f"""
SELECT c.id, c.symbol, c.name, a.price_records,
       round(a.sd::DECIMAL(38,10), 4)::DECIMAL(24,4) AS price_volatility, a.avg_price
FROM (SELECT cryptocurrency_id, count(*)::BIGINT AS price_records,
             stddev_samp(price_usd::DOUBLE) AS sd,
             {exact_mean('price_usd', 8, 4, 'DECIMAL(20,4)')} AS avg_price
      FROM price_history WHERE "timestamp" > {AS_OF} - INTERVAL 24 HOUR
      GROUP BY cryptocurrency_id HAVING count(*) > 5) a
JOIN cryptocurrencies c ON c.id = a.cryptocurrency_id
ORDER BY a.sd DESC NULLS LAST, c.id LIMIT 10
"""

PERIOD_PRICE_CHANGE_SQL = f"""
SELECT symbol, first_price, last_price,
       CASE WHEN first_price <> 0
            THEN ((last_price - first_price) * 100 / first_price)::DOUBLE END AS price_change_pct
FROM (SELECT symbol, arg_min_null(price_usd, (snapshot_date, id)) AS first_price,
             arg_max_null(price_usd, (snapshot_date, id)) AS last_price
      FROM ranking_history WHERE snapshot_date >= {_WEEK} GROUP BY symbol)
"""

TOP_PERFORMERS_7D_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_change_7d DESC NULLS FIRST, symbol, name NULLS FIRST)
           ::INTEGER AS position, symbol, name, avg_change_7d, data_points
  FROM (SELECT symbol, name,
               {exact_mean('change_percent_24hr', 4, 8, 'DECIMAL(14,8)')} AS avg_change_7d,
               count(*)::BIGINT AS data_points
        FROM ranking_history WHERE snapshot_date >= {_WEEK}
        GROUP BY symbol, name HAVING count(*) >= 3))
WHERE position <= 20
"""

LATEST_REPORTS_SQL = """
SELECT report_type, report_date, total_cryptos, avg_price, total_market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY report_type
                               ORDER BY report_date DESC NULLS LAST, id DESC) AS rn
  FROM crypto_reports) WHERE rn = 1
"""

CURRENT_VOLATILITY_SQL = f"""
SELECT volatility_category, count(*)::BIGINT AS count,
       {exact_mean('abs_change', 4, 8, 'DECIMAL(14,8)')} AS avg_change,
       max(abs_change)::DECIMAL(10,4) AS max_change
FROM volatility_analysis WHERE analysis_date >= {TODAY} GROUP BY volatility_category
"""

CURRENT_MARKET_SENTIMENT_SQL = f"""
SELECT analysis_date, sentiment_score, positive_ratio, total_analyzed, avg_volatility
FROM market_sentiment WHERE analysis_date >= {_YESTERDAY}
ORDER BY analysis_date DESC, id DESC LIMIT 1
"""


def _series(rows: str, volume: str, volume_scale: int) -> str:
    return f"""
SELECT trade_date,
       {exact_mean('price_usd', 8, 8, 'DECIMAL(24,8)')} AS avg_price,
       sum(market_cap_usd)::DECIMAL(38,2) AS total_market_cap,
       {exact_mean(volume, volume_scale, 8, 'DECIMAL(24,8)')} AS avg_volume,
       {exact_mean('change_percent_24hr', 4, 8, 'DECIMAL(14,8)')} AS avg_change
FROM ({rows}) GROUP BY trade_date HAVING count(*) > 10
"""


DAILY_MARKET_SERIES_SQL = _series(
    f"SELECT *, created_at::DATE AS trade_date FROM cryptocurrencies WHERE created_at >= {_MONTH}",
    "volume_usd_24hr", 2)

_DAILY_SNAPSHOTS = f"""
SELECT trade_date, arg_max_null(price_usd, (snapshot_date, id)) AS price_usd,
       arg_max_null(market_cap_usd, (snapshot_date, id)) AS market_cap_usd,
       arg_max_null(volume_24hr, (snapshot_date, id)) AS volume_24hr,
       arg_max_null(change_percent_24hr, (snapshot_date, id)) AS change_percent_24hr
FROM (SELECT *, snapshot_date::DATE AS trade_date FROM ranking_history
      WHERE snapshot_date >= {_MONTH})
GROUP BY symbol, trade_date
"""

DAILY_MARKET_SERIES_HISTORY_SQL = _series(_DAILY_SNAPSHOTS, "volume_24hr", 2)

WEEKLY_TRENDS_SQL = f"""
WITH r AS (SELECT * FROM ranking_history WHERE snapshot_date >= {_WEEK}),
p AS (SELECT symbol, CASE WHEN f <> 0 THEN (l - f) * 100 / f END AS pct
      FROM (SELECT symbol, arg_min_null(price_usd, (snapshot_date, id)) AS f,
                   arg_max_null(price_usd, (snapshot_date, id)) AS l
            FROM r GROUP BY symbol)),
g AS (SELECT symbol, name, count(*) AS n,
             {exact_mean('price_usd', 8, 8, 'DECIMAL(20,8)')} AS avg_price,
             stddev_samp(price_usd::DOUBLE) / avg(price_usd::DOUBLE) AS ratio,
             sum(volume_24hr) > 1000000 * count(volume_24hr) AS vol_high,
             sum(volume_24hr) > 100000 * count(volume_24hr) AS vol_med
      FROM r GROUP BY symbol, name HAVING count(*) >= 3)
SELECT g.symbol, g.name, g.avg_price,
       CASE WHEN p.pct > 5 THEN 'bullish' WHEN p.pct < -5 THEN 'bearish'
            ELSE 'sideways' END AS price_trend,
       CASE WHEN ratio > 0.1 THEN 'high_volatility' WHEN ratio > 0.05 THEN 'medium_volatility'
            ELSE 'low_volatility' END AS volatility_trend,
       CASE WHEN vol_high THEN 'high_volume' WHEN vol_med THEN 'medium_volume'
            ELSE 'low_volume' END AS volume_trend,
       n::INTEGER AS days_analyzed
FROM g JOIN p ON g.symbol = p.symbol
"""


def _correlations(rows: str, volume: str) -> str:
    pair = ("covar_samp({x}, {y}) / nullif(stddev_samp({x}) * stddev_samp({y}), 0)")

    def corr(x, y):
        both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
        return pair.format(x=f"CASE WHEN {both} THEN {x} END",
                           y=f"CASE WHEN {both} THEN {y} END")

    return f"""
WITH s AS (SELECT trade_date, avg(price_usd::DOUBLE) AS p, avg({volume}::DOUBLE) AS v,
                  sum(market_cap_usd::DOUBLE) AS c, avg(change_percent_24hr::DOUBLE) AS ch
           FROM ({rows}) GROUP BY trade_date HAVING count(*) > 10),
k AS (SELECT {corr('p', 'v')} AS price_volume, {corr('c', 'ch')} AS marketcap_change FROM s),
t AS (SELECT 'price_volume' AS correlation_type,
             'Correlation between daily mean price and daily mean volume' AS description,
             price_volume AS x FROM k
      UNION ALL
      SELECT 'marketcap_change', 'Correlation between daily total market cap and daily mean change',
             marketcap_change FROM k)
SELECT correlation_type, description, round(x::DECIMAL(38,18), 4)::DECIMAL(5,4) AS correlation_value,
       CASE WHEN abs(x) > 0.7 THEN 'strong' WHEN abs(x) > 0.3 THEN 'moderate' ELSE 'weak' END
         AS significance
FROM t
"""


MARKET_CORRELATIONS_SQL = _correlations(
    f"SELECT *, created_at::DATE AS trade_date FROM cryptocurrencies WHERE created_at >= {_MONTH}",
    "volume_usd_24hr")

MARKET_CORRELATIONS_HISTORY_SQL = _correlations(_DAILY_SNAPSHOTS, "volume_24hr")

ASSET_DAILY_OHLC_SQL = """
SELECT cryptocurrency_id, "timestamp"::DATE AS trade_date,
       (array_agg(price_usd ORDER BY "timestamp", id))[1] AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       (array_agg(price_usd ORDER BY "timestamp" DESC, id DESC))[1] AS close_price
FROM price_history WHERE cryptocurrency_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""

VOLATILITY_TRANSITIONS_SQL = """
WITH ranked AS (
  SELECT symbol, name, analysis_date::DATE AS day, volatility_category AS category,
         row_number() OVER (PARTITION BY symbol, name, analysis_date::DATE
                            ORDER BY analysis_date DESC, id DESC) AS n
  FROM volatility_analysis WHERE analysis_date IS NOT NULL AND volatility_category IS NOT NULL),
pairs AS (
  SELECT a.category AS from_category, b.category AS to_category, count(*)::BIGINT AS transitions
  FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.name IS NOT DISTINCT FROM b.name
       AND b.day = a.day + 1
  WHERE a.n = 1 AND b.n = 1 GROUP BY ALL)
SELECT *, (100 * transitions)::DOUBLE / sum(transitions) OVER (PARTITION BY from_category) AS share_pct
FROM pairs
"""

WEEKLY_RANKING_CHANGES_SQL = """
WITH newest AS (SELECT max(snapshot_date) AS run FROM ranking_history),
oldest AS (SELECT max(snapshot_date) AS run FROM ranking_history
           WHERE snapshot_date::DATE <= (SELECT run::DATE - 7 FROM newest)),
a AS (SELECT symbol, name, min(rank_position) AS position, true AS listed FROM ranking_history
      WHERE snapshot_date = (SELECT run FROM oldest) GROUP BY ALL),
b AS (SELECT symbol, name, min(rank_position) AS position, true AS listed FROM ranking_history
      WHERE snapshot_date = (SELECT run FROM newest) GROUP BY ALL)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.name, b.name) AS name,
       a.position AS old_position, b.position AS new_position, a.position - b.position AS places,
       CASE WHEN a.listed IS NULL THEN 'entered' WHEN b.listed IS NULL THEN 'left'
            ELSE ['down', 'stable', 'up'][sign(a.position - b.position)::INT + 2] END AS movement
FROM a FULL JOIN b ON a.symbol = b.symbol AND a.name IS NOT DISTINCT FROM b.name
"""

MOVER_OUTCOMES_SQL = """
WITH listed AS (
  SELECT * FROM top_movers, (VALUES (1), (7)) AS later (days_after)
  WHERE analysis_date IS NOT NULL AND movement_type IS NOT NULL AND price_usd > 0),
followed AS (
  SELECT *, (SELECT arg_max(r.price_usd, (r.snapshot_date, r.id)) FROM ranking_history r
             WHERE r.symbol = listed.symbol AND r.name IS NOT DISTINCT FROM listed.name AND r.price_usd > 0
               AND r.snapshot_date::DATE = listed.analysis_date::DATE + days_after) AS later_price
  FROM listed)
SELECT movement_type, days_after, count(*)::BIGINT AS movers, count(later_price)::BIGINT AS followed,
       round(avg(100 * (later_price::DOUBLE / price_usd::DOUBLE - 1)), 8) AS mean_change_pct,
       round(100 * count(*) FILTER (later_price > price_usd) / nullif(count(later_price), 0)::DOUBLE, 8) AS rose_pct
FROM followed GROUP BY movement_type, days_after
"""

"""Reports as SQL table functions with parameters, such as ``SELECT * FROM weekly_trends(14)``.

Each entry has the tables that a function reads and its definition after the name; ``{now}``
stands for the default reporting time. They return what the functions of the same names in
``marketlens.operators`` do.
"""

from __future__ import annotations

WEEKLY_TRENDS = """(days INT DEFAULT 7, min_points INT DEFAULT 3, as_of TIMESTAMP_NTZ DEFAULT {now})
RETURNS TABLE (symbol STRING, name STRING, avg_price DECIMAL(20, 8), price_trend STRING,
               volatility_trend STRING, volume_trend STRING, days_analyzed INT)
RETURN
WITH recent AS (
    SELECT * FROM ranking_history
    WHERE snapshot_date >= CAST(CAST(weekly_trends.as_of AS DATE) AS TIMESTAMP_NTZ) - make_dt_interval(weekly_trends.days)),
ends AS (
    SELECT symbol, min_by(price_usd, struct(snapshot_date, id)) AS opening,
           max_by(price_usd, struct(snapshot_date, id)) AS closing
    FROM recent GROUP BY symbol),
assets AS (
    SELECT symbol, name, count(*) AS points,
           round(try_divide(sum(price_usd), CAST(count(price_usd) AS DECIMAL(20, 0))), 8) AS mean_price,
           try_divide(stddev_samp(price_usd), avg(CAST(price_usd AS DOUBLE))) AS spread,
           sum(volume_24hr) / count(volume_24hr) AS volume
    FROM recent GROUP BY symbol, name),
moves AS (
    SELECT assets.*, CASE WHEN opening <> 0 THEN (closing - opening) * 100 / opening END AS change
    FROM assets JOIN ends USING (symbol))
SELECT symbol, name, CAST(mean_price AS DECIMAL(20, 8)),
       CASE WHEN change > 5 THEN 'bullish' WHEN change < -5 THEN 'bearish' ELSE 'sideways' END,
       CASE WHEN spread > 0.1 THEN 'high_volatility' WHEN spread > 0.05 THEN 'medium_volatility' ELSE 'low_volatility' END,
       CASE WHEN volume > 1000000 THEN 'high_volume' WHEN volume > 100000 THEN 'medium_volume' ELSE 'low_volume' END,
       CAST(points AS INT)
FROM moves WHERE points >= weekly_trends.min_points
"""

MARKET_CORRELATIONS = """(days INT DEFAULT 30, more_than INT DEFAULT 10, as_of TIMESTAMP_NTZ DEFAULT {now})
RETURNS TABLE (correlation_type STRING, description STRING, correlation_value DECIMAL(5, 4), significance STRING)
RETURN
WITH market AS (
    SELECT avg(CAST(price_usd AS DOUBLE)) AS price, avg(CAST(volume_usd_24hr AS DOUBLE)) AS volume,
           sum(CAST(market_cap_usd AS DOUBLE)) AS cap, avg(CAST(change_percent_24hr AS DOUBLE)) AS change
    FROM cryptocurrencies
    WHERE created_at >= CAST(CAST(market_correlations.as_of AS DATE) AS TIMESTAMP_NTZ) - make_dt_interval(market_correlations.days)
    GROUP BY CAST(created_at AS DATE)
    HAVING count(*) > market_correlations.more_than),
pairs AS (
    SELECT inline(array(struct('price_volume' AS kind, price AS x, volume AS y),
                        struct('marketcap_change' AS kind, cap AS x, change AS y)))
    FROM market),
found AS (
    SELECT kind, try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y)) AS value
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY kind)
SELECT names.kind, names.description, CAST(round(CAST(value AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4)),
       CASE WHEN abs(value) > 0.7 THEN 'strong' WHEN abs(value) > 0.3 THEN 'moderate' ELSE 'weak' END
FROM VALUES ('price_volume', 'Correlation between daily mean price and daily mean volume'),
            ('marketcap_change', 'Correlation between daily total market cap and daily mean change') AS names (kind, description)
LEFT JOIN found ON found.kind = names.kind
"""

DATA_INTEGRITY = """(as_of TIMESTAMP_NTZ DEFAULT {now})
RETURNS TABLE (check_name STRING, status STRING, details STRING)
RETURN
WITH today AS (
    SELECT 'cryptocurrencies_today' AS check_name, count(*) AS n FROM cryptocurrencies
    WHERE created_at >= CAST(CAST(data_integrity.as_of AS DATE) AS TIMESTAMP_NTZ)
    UNION ALL
    SELECT 'volatility_analysis_today', count(*) FROM volatility_analysis
    WHERE CAST(analysis_date AS DATE) = CAST(data_integrity.as_of AS DATE)
    UNION ALL
    SELECT 'market_sentiment_today', count(*) FROM market_sentiment
    WHERE CAST(analysis_date AS DATE) = CAST(data_integrity.as_of AS DATE)
    UNION ALL
    SELECT 'daily_performance_today', count(*) FROM daily_performance
    WHERE report_date = CAST(data_integrity.as_of AS DATE))
SELECT check_name, if(n > 0, 'OK', 'WARNING'), concat('rows for today: ', n) FROM today
UNION ALL
SELECT 'null_prices', if(count(*) = 0, 'OK', 'ERROR'), concat('assets updated today without a price: ', count(*))
FROM cryptocurrencies
WHERE created_at >= CAST(CAST(data_integrity.as_of AS DATE) AS TIMESTAMP_NTZ) AND price_usd IS NULL
"""

TABLE_FUNCTIONS: dict[str, tuple[set[str], str]] = {
    "weekly_trends": ({"ranking_history"}, WEEKLY_TRENDS),
    "market_correlations": ({"cryptocurrencies"}, MARKET_CORRELATIONS),
    "data_integrity": ({"cryptocurrencies", "volatility_analysis", "market_sentiment", "daily_performance"},
                       DATA_INTEGRITY),
}

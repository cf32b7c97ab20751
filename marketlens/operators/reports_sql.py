"""Reference SQL (DuckDB) for the reports over the top assets by feed rank."""

from marketlens.functions.sqltext import AS_OF, exact_mean


def _population(limit: int) -> str:
    return f"""
SELECT *, round(change_percent_24hr, 2)::DECIMAL(10,2) AS change2 FROM (
  SELECT *, row_number() OVER (ORDER BY rank ASC NULLS LAST, id) AS pop_pos
  FROM cryptocurrencies WHERE market_cap_usd IS NOT NULL) WHERE pop_pos <= {limit}
"""


PERFORMANCE_BUCKETS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN change2 > 5 THEN 'gainer' WHEN change2 < -5 THEN 'loser'
                          ELSE 'stable' END AS bucket FROM ({_population(20)}))
SELECT id, rank, symbol, name, change2, bucket,
       CASE WHEN bucket <> 'stable' THEN row_number() OVER (
         PARTITION BY bucket
         ORDER BY CASE WHEN bucket = 'gainer' THEN -change2 ELSE change2 END, pop_pos)
       END::INTEGER AS bucket_position
FROM p
"""

VOLATILITY_BUCKETS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN abs(change2) > 10 THEN 'high' WHEN abs(change2) > 3 THEN 'medium'
                          ELSE 'low' END AS category,
                     CASE WHEN change2 > 0 THEN 'UP' WHEN change2 < 0 THEN 'DOWN'
                          ELSE 'STABLE' END AS direction
           FROM ({_population(20)}))
SELECT id, rank, symbol, name, change2, category, direction,
       CASE WHEN category <> 'low' THEN row_number() OVER (
         PARTITION BY category ORDER BY abs(change2) DESC, pop_pos) END::INTEGER
         AS category_position
FROM p
"""

RECENT_ASSETS_SQL = f"""
SELECT row_number() OVER (ORDER BY symbol, created_at DESC, id)::INTEGER AS position,
       id, symbol, name, price_usd, change_percent_24hr, market_cap_usd, created_at
FROM cryptocurrencies WHERE created_at >= {AS_OF} - INTERVAL 7 DAY
"""

SYMBOL_TRENDS_SQL = f"""
SELECT symbol, name, avg_change, trend FROM (
  SELECT symbol, arg_max(name, (created_at, id)) AS name,
         {exact_mean('coalesce(change_percent_24hr, 0)', 4, 2, 'DECIMAL(10,2)')} AS avg_change,
         CASE WHEN sum(coalesce(change_percent_24hr, 0)) > 5 * count(*) THEN 'strong_up'
              WHEN sum(coalesce(change_percent_24hr, 0)) > 0 THEN 'up'
              WHEN sum(coalesce(change_percent_24hr, 0)) < -5 * count(*) THEN 'strong_down'
              ELSE 'flat' END AS trend
  FROM cryptocurrencies WHERE created_at >= {AS_OF} - INTERVAL 7 DAY GROUP BY symbol)
ORDER BY symbol LIMIT 10
"""

VOLATILITY_SUMMARY_SQL = f"""
SELECT CASE WHEN n = 0 THEN NULL ELSE ((
         (s // n) + CASE WHEN 2 * (s % n) > n THEN 1
                         WHEN 2 * (s % n) = n THEN (s // n) % 2 ELSE 0 END
       )::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) END AS avg_volatility,
       max_volatility, n::BIGINT AS assets_analyzed
FROM (SELECT (sum(abs(change2)) * 100)::HUGEINT AS s, count(change2) AS n,
             max(abs(change2))::DECIMAL(10,2) AS max_volatility
      FROM ({_population(20)}) WHERE change2 IS NOT NULL)
WHERE n > 0
"""

MOVERS_SENTIMENT_SQL = f"""
SELECT up::BIGINT AS assets_up, down::BIGINT AS assets_down,
       round_even(100.0 * up / (up + down), 1)::DECIMAL(4,1) AS up_pct,
       round_even(100.0 * down / (up + down), 1)::DECIMAL(4,1) AS down_pct,
       CASE WHEN 100 * up > 60 * (up + down) THEN 'optimistic'
            WHEN 100 * up > 40 * (up + down) THEN 'neutral' ELSE 'pessimistic' END AS sentiment
FROM (SELECT count(*) FILTER (WHERE change2 > 0) AS up, count(*) FILTER (WHERE change2 <= 0) AS down
      FROM ({_population(50)}) WHERE change2 IS NOT NULL)
WHERE up + down > 0
"""

RANKED_MOVERS_SQL = f"""
SELECT * FROM (
  SELECT movement_type,
         row_number() OVER (PARTITION BY movement_type
           ORDER BY CASE WHEN movement_type = 'gainer' THEN -change2 ELSE change2 END, pop_pos)
           ::INTEGER AS position,
         id, rank, symbol, name, change2, market_cap_usd, volume_usd_24hr
  FROM (SELECT *, CASE WHEN change2 > 0 THEN 'gainer' ELSE 'loser' END AS movement_type
        FROM ({_population(50)}) WHERE change2 IS NOT NULL))
WHERE position <= 5
"""

"""Reference SQL (DuckDB) for the jobs over the whole price history."""

REPAIR_PRICE_HISTORY_SQL = """
SELECT h.* FROM price_history h
WHERE h.cryptocurrency_id IN (SELECT id FROM cryptocurrencies) AND h."timestamp" IS NOT NULL
  AND h.id IN (SELECT min(id) FROM price_history
               GROUP BY cryptocurrency_id, price_usd, market_cap_usd, volume_usd_24hr, "timestamp")
"""

# Looks up every asset's last reading anew for every hour.
HOURLY_MARKET_VALUE_SQL = """
WITH readings AS (
  SELECT * FROM price_history
  WHERE cryptocurrency_id IS NOT NULL AND "timestamp" IS NOT NULL AND market_cap_usd IS NOT NULL),
hours AS (SELECT DISTINCT date_trunc('hour', "timestamp") AS hour FROM readings),
latest AS (
  SELECT hour, cryptocurrency_id, arg_max(market_cap_usd, ("timestamp", r.id)) AS cap
  FROM hours JOIN readings r ON r."timestamp" < hour + INTERVAL 1 HOUR GROUP BY ALL)
SELECT hour, count(*)::BIGINT AS assets, sum(cap)::DECIMAL(38,2) AS total_market_cap,
       100 * coalesce(sum(cap) FILTER (cryptocurrency_id IN (
         SELECT id FROM cryptocurrencies WHERE symbol = 'BTC')), 0)::DOUBLE
         / nullif(sum(cap), 0)::DOUBLE AS btc_share
FROM latest GROUP BY hour
"""

ASSET_RISK_SQL = """
WITH closes AS (
  SELECT cryptocurrency_id, "timestamp"::DATE AS day,
         arg_max(price_usd, ("timestamp", id))::DOUBLE AS price
  FROM price_history
  WHERE cryptocurrency_id IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd > 0 GROUP BY ALL),
falls AS (
  SELECT a.cryptocurrency_id, max(1 - b.price / a.price) AS fall
  FROM closes a JOIN closes b ON a.cryptocurrency_id = b.cryptocurrency_id AND a.day <= b.day
  GROUP BY ALL),
returns AS (
  SELECT *, price / lag(price) OVER (PARTITION BY cryptocurrency_id ORDER BY day) - 1 AS gain
  FROM closes)
SELECT cryptocurrency_id, count(*)::BIGINT AS days,
       round(arg_max(price, day) / arg_min(price, day) - 1, 8) AS total_return,
       round(stddev_samp(gain), 8) AS volatility, round(any_value(fall), 8) AS max_drawdown
FROM returns JOIN falls USING (cryptocurrency_id) GROUP BY cryptocurrency_id
"""

BTC_DEPENDENCE_SQL = """
WITH closes AS (
  SELECT cryptocurrency_id, "timestamp"::DATE AS day, arg_max(price_usd, ("timestamp", id))::DOUBLE AS price
  FROM price_history
  WHERE cryptocurrency_id IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd > 0 GROUP BY ALL),
gains AS (
  SELECT b.cryptocurrency_id, b.day, b.price / a.price - 1 AS gain
  FROM closes a JOIN closes b ON a.cryptocurrency_id = b.cryptocurrency_id AND b.day = a.day + 1),
btc AS (
  SELECT day, gain AS btc_gain FROM gains
  WHERE cryptocurrency_id = (SELECT id FROM cryptocurrencies WHERE symbol = 'BTC'
                             ORDER BY market_cap_usd DESC NULLS LAST, id LIMIT 1))
SELECT cryptocurrency_id, count(*)::BIGINT AS days,
       round(covar_pop(gain, btc_gain) / nullif(var_pop(btc_gain), 0), 8) AS beta,
       round(covar_pop(gain, btc_gain) / nullif(stddev_pop(gain) * stddev_pop(btc_gain), 0), 8) AS correlation
FROM gains JOIN btc USING (day) GROUP BY cryptocurrency_id HAVING count(*) >= 3
"""

PRICE_SPIKES_SQL = """
WITH readings AS (
  SELECT min(id) AS id, cryptocurrency_id, "timestamp", price_usd FROM price_history
  WHERE cryptocurrency_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, lag(price_usd) OVER w AS previous_price, lead(price_usd) OVER w AS next_price FROM readings
  WINDOW w AS (PARTITION BY cryptocurrency_id ORDER BY "timestamp", id))
SELECT * FROM placed
WHERE price_usd > 2 * greatest(previous_price, next_price) AND previous_price + next_price IS NOT NULL
   OR 2 * price_usd < least(previous_price, next_price) AND previous_price + next_price IS NOT NULL
"""

# Looks up every asset's last reading anew for every date.
MARKET_INDEX_SQL = """
WITH RECURSIVE readings AS (
  SELECT * FROM price_history
  WHERE cryptocurrency_id IN (SELECT id FROM cryptocurrencies) AND "timestamp" IS NOT NULL
    AND price_usd > 0 AND market_cap_usd > 0),
dates AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT "timestamp"::DATE AS day FROM readings)),
state AS (
  SELECT n, cryptocurrency_id, arg_max(price_usd, ("timestamp", r.id))::DOUBLE AS price,
         arg_max(market_cap_usd, ("timestamp", r.id)) AS cap
  FROM dates JOIN readings r ON r."timestamp" < day + 1 GROUP BY ALL),
largest AS (
  SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY n ORDER BY cap DESC, cryptocurrency_id) <= 10),
moves AS (
  SELECT b.n, count(*) AS members, sum(100 * (b.price / a.price - 1) * a.cap::DOUBLE) / sum(a.cap::DOUBLE) AS change
  FROM largest a JOIN state b ON a.cryptocurrency_id = b.cryptocurrency_id AND b.n = a.n + 1 GROUP BY b.n),
levels AS (
  SELECT 1::BIGINT AS n, 0::BIGINT AS members, 0::DOUBLE AS change, 100::DOUBLE AS level
  UNION ALL
  SELECT m.n, m.members, m.change, level * (1 + m.change / 100) FROM levels l JOIN moves m ON m.n = l.n + 1)
SELECT day AS index_date, members, round(change, 8) AS return_pct, round(level, 8) AS index_level
FROM levels JOIN dates USING (n)
"""

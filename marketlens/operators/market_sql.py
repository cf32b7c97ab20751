"""Reference SQL (DuckDB) for the market listings and totals, standard parameters.

Each constant states what the job of the same name returns; tests compare
the Spark job with it.
"""

from marketlens.functions.sqltext import AS_OF, TODAY, exact_mean, half_up

_RANKED = """
SELECT *, row_number() OVER (ORDER BY rank ASC NULLS LAST, id) AS position
FROM cryptocurrencies WHERE market_cap_usd IS NOT NULL
"""

TOP_ASSETS_SQL = f"""
SELECT position::INTEGER AS position, id, rank, symbol, name,
       {half_up('price_usd', 4, 'DECIMAL(20,4)')} AS price_usd,
       {half_up('market_cap_usd', 2, 'DECIMAL(20,2)')} AS market_cap_usd,
       {half_up('volume_usd_24hr', 2, 'DECIMAL(20,2)')} AS volume_usd_24hr,
       {half_up('change_percent_24hr', 2, 'DECIMAL(10,2)')} AS change_percent_24hr
FROM ({_RANKED}) WHERE position <= 10
"""

TOP_ASSETS_DETAIL_SQL = f"""
SELECT position::INTEGER AS position, id, rank, symbol, name,
       {half_up('price_usd', 4, 'DECIMAL(20,4)')} AS price_usd,
       {half_up('market_cap_usd', 2, 'DECIMAL(20,2)')} AS market_cap_usd,
       {half_up('volume_usd_24hr', 2, 'DECIMAL(20,2)')} AS volume_usd_24hr,
       {half_up('change_percent_24hr', 2, 'DECIMAL(10,2)')} AS change_percent_24hr,
       created_at, 'Top cryptocurrencies by market rank' AS title, {AS_OF} AS generated_at
FROM ({_RANKED}) WHERE position <= 10
"""

TOP_MARKET_CAP_TODAY_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, id)::INTEGER AS position,
         id, rank, symbol, name, price_usd, market_cap_usd, change_percent_24hr
  FROM cryptocurrencies WHERE created_at >= {TODAY}) WHERE position <= 5
"""

TOP_GAINERS_TODAY_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY change_percent_24hr DESC, id)::INTEGER AS position,
         id, symbol, name, price_usd, change_percent_24hr, volume_usd_24hr
  FROM cryptocurrencies WHERE created_at >= {TODAY} AND change_percent_24hr > 0)
WHERE position <= 5
"""

TOP_LOSERS_TODAY_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY change_percent_24hr ASC, id)::INTEGER AS position,
         id, symbol, name, price_usd, change_percent_24hr, volume_usd_24hr
  FROM cryptocurrencies WHERE created_at >= {TODAY} AND change_percent_24hr < 0)
WHERE position <= 5
"""

TOP_BY_VOLUME_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY volume_usd_24hr DESC, id)::INTEGER AS position,
         id, symbol, name,
         {half_up('volume_usd_24hr', 2, 'DECIMAL(20,2)')} AS volume_usd_24hr,
         {half_up('price_usd', 4, 'DECIMAL(20,4)')} AS price_usd
  FROM cryptocurrencies WHERE volume_usd_24hr IS NOT NULL) WHERE position <= 10
"""


def _extreme(direction: str) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY change_percent_24hr {direction}, id)::INTEGER AS position,
         id, symbol, name,
         {half_up('change_percent_24hr', 2, 'DECIMAL(10,2)')} AS change_percent_24hr,
         {half_up('price_usd', 4, 'DECIMAL(20,4)')} AS price_usd
  FROM cryptocurrencies WHERE change_percent_24hr IS NOT NULL) WHERE position <= 10
"""


BEST_24H_SQL = _extreme("DESC")
WORST_24H_SQL = _extreme("ASC")

MARKET_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_assets,
       sum(market_cap_usd)::DECIMAL(30,2) AS total_market_cap,
       sum(volume_usd_24hr)::DECIMAL(30,2) AS total_volume,
       {exact_mean('change_percent_24hr', 4, 8, 'DECIMAL(14,8)')} AS avg_change
FROM cryptocurrencies WHERE created_at >= {TODAY}
"""

VOLUME_STATS_SQL = f"""
SELECT count(*)::BIGINT AS assets_with_volume,
       {exact_mean('volume_usd_24hr', 2, 6, 'DECIMAL(26,6)')} AS avg_volume,
       max(volume_usd_24hr) AS max_volume, min(volume_usd_24hr) AS min_volume,
       sum(volume_usd_24hr)::DECIMAL(30,2) AS total_volume
FROM cryptocurrencies WHERE created_at >= {TODAY} AND volume_usd_24hr IS NOT NULL
"""

ASSET_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total_assets,
       {exact_mean('price_usd', 8, 4, 'DECIMAL(20,4)')} AS avg_price,
       round(sum(market_cap_usd), 2)::DECIMAL(30,2) AS total_market_cap
FROM cryptocurrencies WHERE price_usd IS NOT NULL
"""

MARKET_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total_assets,
       {exact_mean('price_usd', 8, 4, 'DECIMAL(20,4)')} AS avg_price,
       round(sum(market_cap_usd), 2)::DECIMAL(30,2) AS total_market_cap,
       round(sum(volume_usd_24hr), 2)::DECIMAL(30,2) AS total_volume,
       {exact_mean('change_percent_24hr', 4, 2, 'DECIMAL(10,2)')} AS avg_change
FROM cryptocurrencies WHERE price_usd IS NOT NULL
"""

CHANGE_DIRECTION_SQL = """
SELECT id, symbol, change_percent_24hr,
       CASE WHEN change_percent_24hr > 0 THEN 'UP' WHEN change_percent_24hr < 0 THEN 'DOWN'
            ELSE 'STABLE' END AS direction,
       round(change_percent_24hr, 2)::DECIMAL(10,2) AS change2,
       CASE WHEN round(change_percent_24hr, 2) > 0 THEN 'UP'
            WHEN round(change_percent_24hr, 2) < 0 THEN 'DOWN' ELSE 'STABLE' END AS direction2
FROM cryptocurrencies
"""

STORE_HEALTH_SQL = """
SELECT (SELECT count(*) FROM cryptocurrencies)::BIGINT AS asset_count,
       (SELECT max(created_at) FROM cryptocurrencies) AS last_update,
       (SELECT count(*) FROM price_history)::BIGINT AS history_count
"""

MAINTENANCE_STATS_SQL = f"""
SELECT (SELECT count(*) FROM cryptocurrencies)::BIGINT AS total_assets,
       (SELECT count(*) FROM price_history)::BIGINT AS history_records,
       (SELECT count(*) FROM price_history
        WHERE "timestamp" > {AS_OF} - INTERVAL 24 HOUR)::BIGINT AS records_last_24h
"""

ORPHAN_HISTORY_SQL = """
SELECT h.* FROM price_history h
WHERE h.cryptocurrency_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cryptocurrencies c WHERE c.id = h.cryptocurrency_id)
"""

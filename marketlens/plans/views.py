"""SQL access: the stored tables by name, standing views, and reports that take parameters."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import trends
from marketlens.plans.table_functions import TABLE_FUNCTIONS
from marketlens.sources.store import PARTITIONS, Store

STORED_TABLES = ["cryptocurrencies", "price_history", "crypto_reports", "volatility_analysis",
                 "top_movers", "market_trends", "market_sentiment", "daily_performance",
                 "ranking_history"]


def table_list(store: Store) -> DataFrame:
    """The nine tables of a store as SQL sees them.

    One row per table: its name, column count, the column that it is partitioned by, its
    description and its number of rows.
    """
    rows = [store.spark.table(store.table(name)).agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(len(schemas.TABLES[name].fields)).alias("column_count"),
        F.lit(PARTITIONS[name][0]).alias("partitioned_by"), F.lit(schemas.TABLE_COMMENTS[name]).alias("description"),
        "row_count") for name in STORED_TABLES]
    return reduce(DataFrame.unionByName, rows)


def register_views(spark: SparkSession, tables: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Make tables, views and table functions queryable by name in this session.

    Views: ``latest_reports``, ``current_volatility``, ``current_market_sentiment`` and
    ``top_performers_7d``. Table functions, whose parameters all have defaults:
    ``weekly_trends(days, min_points, as_of)``, ``market_correlations(days, more_than, as_of)``
    and ``data_integrity(as_of)``. What needs a table that is missing is left out. Returns the
    registered names with their kind.
    """
    registered = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        registered.append((name, "table"))
    views = {
        "latest_reports": ("crypto_reports", lambda df: trends.latest_reports(df)),
        "current_volatility": ("volatility_analysis", lambda df: trends.current_volatility(df, as_of)),
        "current_market_sentiment": ("market_sentiment", lambda df: trends.current_market_sentiment(df, as_of)),
        "top_performers_7d": ("ranking_history", lambda df: trends.top_performers_7d(df, as_of)),
    }
    for name, (table, build) in views.items():
        if table in tables:
            build(tables[table]).createOrReplaceTempView(name)
            registered.append((name, "view"))
    now = f"TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S.%f}'"
    for name, (needed, definition) in TABLE_FUNCTIONS.items():
        if needed <= tables.keys():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition.replace('{now}', now)}")
            registered.append((name, "table_function"))
    return spark.createDataFrame(registered, "name string, kind string").orderBy("kind", "name")

"""Retention, integrity checks and table statistics.

The jobs apply the retention periods; a row exactly on a cut-off stays, and so
does a row with a NULL time.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_before_midnight, midnight, ts_lit
from marketlens.session import settings, together


# Report table -> (time column, multiple of the base retention in days).
REPORT_RETENTION = {
    "volatility_analysis": ("analysis_date", 1),
    "top_movers": ("analysis_date", 1),
    "market_sentiment": ("analysis_date", 2),
    "ranking_history": ("snapshot_date", 3),
}


def data_integrity(assets: DataFrame, volatility: DataFrame, sentiment: DataFrame,
                   daily: DataFrame, as_of: datetime) -> DataFrame:
    """Five checks: today's rows exist in four tables, and no priced-less asset today.

    Each table is scanned once with a conditional count; the five one-row
    results are stacked.
    """
    start = ts_lit(midnight(as_of))
    end = ts_lit(midnight(as_of) + timedelta(days=1))
    today = F.lit(as_of.date().isoformat()).cast("date")

    def exists(name: str, df: DataFrame, cond) -> DataFrame:
        n = df.agg(F.count_if(cond).alias("n"))
        return n.select(
            F.lit(name).alias("check_name"),
            F.when(F.col("n") > 0, "OK").otherwise("WARNING").alias("status"),
            F.concat(F.lit("rows for today: "), F.col("n").cast("string")).alias("details"))

    a = assets.agg(F.count_if(F.col("created_at") >= start).alias("n"),
                   F.count_if((F.col("created_at") >= start) & F.col("price_usd").isNull())
                   .alias("missing"))
    checks = [
        a.select(F.lit("cryptocurrencies_today").alias("check_name"),
                 F.when(F.col("n") > 0, "OK").otherwise("WARNING").alias("status"),
                 F.concat(F.lit("rows for today: "), F.col("n").cast("string")).alias("details")),
        exists("volatility_analysis_today", volatility,
               (F.col("analysis_date") >= start) & (F.col("analysis_date") < end)),
        exists("market_sentiment_today", sentiment,
               (F.col("analysis_date") >= start) & (F.col("analysis_date") < end)),
        exists("daily_performance_today", daily, F.col("report_date") == today),
        a.select(F.lit("null_prices").alias("check_name"),
                 F.when(F.col("missing") == 0, "OK").otherwise("ERROR").alias("status"),
                 F.concat(F.lit("assets updated today without a price: "),
                          F.col("missing").cast("string")).alias("details")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def analyze_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Refresh table and column statistics, with histograms, where the tables lie.

    ``tables`` maps a label to the name that SQL knows the table by. Sessions use the
    statistics once ``spark.sql.cbo.enabled`` is set. Returns one row per table with its row
    count and size as recorded in the catalog.
    """
    def analyse(label: str, name: str) -> tuple[str, int, int]:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics").first()["data_type"]
        size, count = text.split(" bytes, ")
        return label, int(count.split(" rows")[0]), int(size)

    with settings(spark, {"spark.sql.statistics.histogram.enabled": "true"}):
        rows = together(partial(analyse, *table) for table in tables.items())
    return spark.createDataFrame(rows, "table_name string, row_count bigint, size_in_bytes bigint")

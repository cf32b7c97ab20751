"""Daily-analysis operators: volatility classes, movers, sentiment,
daily performance, ranking snapshot and the report header.

Each operator works on a population of current-state rows (``assets``
schema). ``by`` names grouping columns already on the rows: empty for a
single run over today's assets, ``["snapshot_day"]`` for a backfill where
every day's snapshot is analysed on its own. ``stamp`` is the run time
written into the output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.numbering import global_row_number
from marketlens.functions.expressions import (exact_mean, sentiment_label, ts_lit,
                                              volatility_category)

CHANGE = "change_percent_24hr"


def _c(name: str) -> Column:
    return F.col(name)


def volatility_classes(rows: DataFrame, stamp: Column, *, null_as_zero: bool = True) -> DataFrame:
    """Classify rows by absolute change: 'high' above 10, 'medium' above 3, else 'low'.

    ``null_as_zero`` gives ``abs_change`` 0 for a NULL change (the daily
    analysis); without it ``abs_change`` stays NULL (the per-row record).
    Either way a NULL change is 'low'.
    """
    change = _c(CHANGE)
    abs_change = F.abs(F.coalesce(change, F.lit(0)) if null_as_zero else change)
    return rows.select(
        *[c for c in rows.columns if c == "snapshot_day"],
        "id", "symbol", "name", "price_usd", CHANGE,
        volatility_category(abs_change).alias("volatility_category"),
        abs_change.cast(schemas.D10_4).alias("abs_change"),
        _c("market_cap_usd").cast(schemas.D30_2).alias("market_cap_usd"),
        _c("volume_usd_24hr").cast(schemas.D30_2).alias("volume_24hr"),
        stamp.alias("analysis_date"))


def mover_record(rows: DataFrame, stamp: Column, position: Column | None = None) -> DataFrame:
    """'gainer' when the change is above 0, otherwise 'loser' (zero and NULL too).

    ``position`` is the caller's position; by default the feed rank.
    """
    return rows.select(
        "id", "symbol", "name", "price_usd", CHANGE,
        F.when(_c(CHANGE) > 0, "gainer").otherwise("loser").alias("movement_type"),
        (position if position is not None else _c("rank")).cast("int").alias("rank_position"),
        _c("market_cap_usd").cast(schemas.D30_2).alias("market_cap_usd"),
        _c("volume_usd_24hr").cast(schemas.D30_2).alias("volume_24hr"),
        stamp.alias("analysis_date"))


def top_movers(rows: DataFrame, stamp: Column, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """Up to ``k`` gainers (change > 0) and ``k`` losers (change < 0) per group.

    Zero and NULL changes are in neither side. Each side is ordered by
    absolute change descending, then id. ``row_number() <= k`` lets Spark
    insert a per-partition group limit before the shuffle, so only k rows per
    side and map task move.
    """
    by = by or []
    change = _c(CHANGE)
    sided = (rows.where(change != 0)
             .withColumn("movement_type", F.when(change > 0, "gainer").otherwise("loser")))
    w = Window.partitionBy(*by, "movement_type").orderBy(F.abs(change).desc(), _c("id").asc())
    ranked = sided.withColumn("rank_position", F.row_number().over(w).cast("int")) \
        .where(_c("rank_position") <= k)
    return ranked.select(
        *by, "movement_type", "rank_position", "id", "symbol", "name", "price_usd", CHANGE,
        _c("market_cap_usd").cast(schemas.D30_2).alias("market_cap_usd"),
        _c("volume_usd_24hr").cast(schemas.D30_2).alias("volume_24hr"),
        stamp.alias("analysis_date"))


def percent_half_up(part: Column, total: Column) -> Column:
    """100 * part / total rounded half away from zero to 2 decimals; 0 when total is 0.

    Computed on whole hundredths, ``(20000 * part + total) div (2 * total)``,
    so no intermediate rounding happens at any count.
    """
    p = part.cast("long")
    t = total.cast("long")
    hundredths = F.when(t == 0, F.lit(0).cast("long")).otherwise(_long_div(p * 20000 + t, t * 2))
    return (hundredths.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(schemas.D5_2)


def _long_div(a: Column, b: Column) -> Column:
    """``a div b`` for long columns (integral division)."""
    exact = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0)) / b.cast(T.DecimalType(38, 0))
    return F.when(b == 0, F.lit(None).cast("long")).otherwise(exact.cast("long"))


def sentiment(rows: DataFrame, stamp: Column, by: list[str] | None = None) -> DataFrame:
    """Counts up (> 0), down (< 0) and stable (0 or NULL), ratio, label, volatility.

    ``positive_ratio`` is 100 * up / total rounded to 2 decimals (0 when
    empty); the label reads the rounded ratio. Mean and max of the absolute
    non-NULL changes, 4 decimals. With no ``by`` an empty input still gives
    one row of zeros.
    """
    by = by or []
    change = _c(CHANGE)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(change > 0).alias("_up"),
        F.count_if(change < 0).alias("_down"),
        exact_mean(F.abs(change), 4, schemas.D10_4).alias("avg_volatility"),
        F.max(F.abs(change)).cast(schemas.D10_4).alias("max_volatility"))
    ratio = percent_half_up(_c("_up"), _c("_total"))
    return agg.select(
        *by, stamp.alias("analysis_date"),
        _c("_total").cast("int").alias("total_analyzed"),
        _c("_up").cast("int").alias("assets_up"),
        _c("_down").cast("int").alias("assets_down"),
        (_c("_total") - _c("_up") - _c("_down")).cast("int").alias("assets_stable"),
        ratio.alias("positive_ratio"),
        sentiment_label(ratio).alias("sentiment_score"),
        "avg_volatility", "max_volatility")


def performance(rows: DataFrame, report_date: Column, by: list[str] | None = None) -> DataFrame:
    """Gainers (> 5), losers (< -5), stable ([-5, 5]); NULL change in none.

    The biggest gainer and loser are the largest and smallest non-NULL change
    whatever their sign, ties to the smaller id. ``market_cap_change`` is the
    mean change (4 decimals); ``avg_volume`` the mean volume over rows with a
    change (2 decimals). With no ``by`` an empty input gives zeros and NULLs.
    """
    by = by or []
    change = _c(CHANGE)
    has = change.isNotNull()
    best = F.min_by(F.struct(_c("symbol").alias("s"), change.alias("c")),
                    F.when(has, F.struct((-change).alias("k"), _c("id").alias("i"))))
    worst = F.min_by(F.struct(_c("symbol").alias("s"), change.alias("c")),
                     F.when(has, F.struct(change.alias("k"), _c("id").alias("i"))))
    agg = rows.groupBy(*by).agg(
        F.count_if(change > 5).alias("_g"),
        F.count_if(change < -5).alias("_l"),
        F.count_if(change.between(-5, 5)).alias("_s"),
        best.alias("_best"), worst.alias("_worst"),
        exact_mean(change, 4, schemas.D10_4).alias("market_cap_change"),
        exact_mean(F.when(has, _c("volume_usd_24hr")), 2, schemas.D30_2).alias("avg_volume"))
    return agg.select(
        *by, report_date.alias("report_date"),
        _c("_g").cast("int").alias("total_gainers"),
        _c("_l").cast("int").alias("total_losers"),
        _c("_s").cast("int").alias("total_stable"),
        _c("_best.s").alias("biggest_gainer_symbol"),
        _c("_best.c").cast(schemas.D10_4).alias("biggest_gainer_change"),
        _c("_worst.s").alias("biggest_loser_symbol"),
        _c("_worst.c").cast(schemas.D10_4).alias("biggest_loser_change"),
        "market_cap_change", "avg_volume")


def ranking(rows: DataFrame, stamp: Column, by: list[str] | None = None) -> DataFrame:
    """Number rows 1..n by market cap descending, NULL caps last, then id.

    The feed's own rank is ignored. Rows are numbered by a distributed sort,
    never in one task per run or per day, however many assets a day holds.
    """
    by = by or []
    order = [_c("market_cap_usd").desc_nulls_last(), _c("id").asc()]
    if by:
        # Number all groups in one distributed sort, then restart at 1 per
        # group: each group's first position is one small row per group.
        overall = global_row_number(rows, [*[_c(b).asc() for b in by], *order], "_overall")
        starts = overall.groupBy(*by).agg(F.min("_overall").alias("_start"))
        numbered = overall.join(starts, by).withColumn(
            "rank_position", _c("_overall") - _c("_start") + 1)
    else:
        numbered = global_row_number(rows, order, "rank_position")
    return numbered.select(
        *by, F.col("rank_position").cast("int").alias("rank_position"),
        "id", "symbol", "name", "price_usd",
        _c("market_cap_usd").cast(schemas.D30_2).alias("market_cap_usd"),
        _c("volume_usd_24hr").cast(schemas.D30_2).alias("volume_24hr"),
        CHANGE, stamp.alias("snapshot_date"))


def report_note(as_of: datetime) -> str:
    return f"Daily analysis completed at {as_of.strftime('%Y-%m-%d %H:%M:%S.%f')}"


def daily_report_record(rows: DataFrame, as_of: datetime) -> DataFrame:
    """The 'daily_analysis' header: count, mean price (8 dp), total cap and a note."""
    return rows.agg(
        F.count(F.lit(1)).cast("int").alias("total_cryptos"),
        exact_mean("price_usd", 8, schemas.D20_8).alias("avg_price"),
        F.sum("market_cap_usd").cast(schemas.D30_2).alias("total_market_cap"),
    ).select(
        F.lit("daily_analysis").alias("report_type"), ts_lit(as_of).alias("report_date"),
        "total_cryptos", "avg_price", "total_market_cap",
        F.lit(report_note(as_of)).alias("report_content"))


def end_of_day(day_col: str = "snapshot_day") -> Column:
    """The last microsecond of a date column's day, as ``timestamp_ntz``."""
    return (_c(day_col).cast(T.TimestampNTZType())
            + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59.999999)))

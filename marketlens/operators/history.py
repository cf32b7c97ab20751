"""Operators over the whole price history: repair, market value by the hour, and risk.

A hot asset holds a large share of all polls. Each operator first reduces polls to one row per
asset and hour or day, with a partial step in every map task, so no later step sees a long key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.expressions import period_start


def faulty_rows(history: DataFrame, assets: DataFrame) -> DataFrame:
    """The rows that no history query can use, with ``fault``, the reason.

    The first that applies counts: ``no_asset``, ``unknown_asset`` (not in ``assets``),
    ``no_time``, ``repeated`` (equal to a row with a smaller id in every other column).

    Repeated polls are looked for by a hash: only its counts go through the shuffle, and
    only rows whose hash occurs twice are compared.
    """
    poll = [c for c in schemas.PRICE_HISTORY.fieldNames() if c != "id"]
    known = assets.select(F.col("id").alias("_known")).distinct()
    joined = history.join(known, F.col("cryptocurrency_id") == F.col("_known"), "left")
    rows = joined.withColumn(
        "fault", F.when(F.col("cryptocurrency_id").isNull(), "no_asset")
        .when(F.col("_known").isNull(), "unknown_asset").when(F.col("timestamp").isNull(), "no_time")).drop("_known")
    sound = rows.where(F.col("fault").isNull()).withColumn("_hash", F.xxhash64(*poll))
    twice = sound.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    copy = F.row_number().over(Window.partitionBy(*poll).orderBy("id"))
    repeated = sound.join(twice, "_hash", "left_semi").drop("_hash").withColumn("_copy", copy).where("_copy > 1")
    return rows.where(F.col("fault").isNotNull()).unionByName(
        repeated.drop("_copy").withColumn("fault", F.lit("repeated")))


def hourly_market_value(history: DataFrame, assets: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Per hour with a reading: assets seen so far, the sum of their last known caps, and the
    percentage of it that assets with ``symbol`` hold.

    An asset adds to an hour only what its cap changed by since its reading before. Running
    totals over the hours then carry every asset forward without a row per asset and hour.
    """
    readings = history.where(F.col("cryptocurrency_id").isNotNull() & F.col("timestamp").isNotNull()
                             & F.col("market_cap_usd").isNotNull())
    caps = readings.groupBy("cryptocurrency_id", period_start("timestamp", "1 hour").alias("hour")).agg(
        F.max_by("market_cap_usd", F.struct("timestamp", "id")).alias("cap"))
    before = F.lag("cap").over(Window.partitionBy("cryptocurrency_id").orderBy("hour"))
    chosen = assets.where(F.col("symbol") == symbol).select(F.col("id").alias("_chosen")).distinct()
    steps = (caps.withColumn("is_new", before.isNull().cast("long"))
             .withColumn("step", F.col("cap") - F.coalesce(before, F.lit(0)))
             .join(chosen, F.col("cryptocurrency_id") == F.col("_chosen"), "left"))
    hours = steps.groupBy("hour").agg(
        F.sum("is_new").alias("assets"), F.sum("step").alias("total"),
        F.sum(F.when(F.col("_chosen").isNotNull(), F.col("step")).otherwise(0)).alias("part"))
    # One row per hour is left, so one task can run through them.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, part = F.sum("total").over(so_far), F.sum("part").over(so_far)
    return hours.select(
        "hour", F.sum("assets").over(so_far).alias("assets"),
        total.cast(T.DecimalType(38, 2)).alias("total_market_cap"),
        F.try_divide(100 * part.cast("double"), total.cast("double")).alias("btc_share"))


def daily_closes(history: DataFrame) -> DataFrame:
    """``close``, each asset's last price above 0 of every day, as a double."""
    priced = history.where(F.col("cryptocurrency_id").isNotNull() & F.col("timestamp").isNotNull()
                           & (F.col("price_usd") > 0))
    return priced.groupBy("cryptocurrency_id", F.to_date("timestamp").alias("day")).agg(
        F.max_by("price_usd", F.struct("timestamp", "id")).cast("double").alias("close"))


def asset_risk(history: DataFrame) -> DataFrame:
    """Per asset: total return, deviation of daily returns and deepest fall from a peak.

    All follow from each day's last price above 0; days without one are skipped.
    """
    days = Window.partitionBy("cryptocurrency_id").orderBy("day")
    moves = daily_closes(history).withColumn("return", F.col("close") / F.lag("close").over(days) - 1) \
        .withColumn("fall", 1 - F.col("close") / F.max("close").over(days))
    return moves.groupBy("cryptocurrency_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.max_by("close", "day") / F.min_by("close", "day") - 1, 8).alias("total_return"),
        F.round(F.stddev_samp("return"), 8).alias("volatility"),
        F.round(F.max("fall"), 8).alias("max_drawdown"))


def dependence(history: DataFrame, assets: DataFrame, symbol: str = "BTC", least_days: int = 3) -> DataFrame:
    """How closely each asset follows the one with ``symbol``: beta and correlation of daily returns.

    A return needs the closes of two days in a row. Of several assets with the symbol, the
    largest counts. Assets that share fewer than ``least_days`` returns with it are left out.
    """
    days = Window.partitionBy("cryptocurrency_id").orderBy("day")
    returns = daily_closes(history).withColumn("return", F.when(
        F.lag("day").over(days) == F.date_sub("day", 1), F.col("close") / F.lag("close").over(days) - 1)).where(
        F.col("return").isNotNull())
    leader = assets.where(F.col("symbol") == symbol).orderBy(F.col("market_cap_usd").desc_nulls_last(), "id").limit(1)
    leading = returns.join(leader.select(F.col("id").alias("cryptocurrency_id")), "cryptocurrency_id", "left_semi")
    both = returns.join(leading.select("day", F.col("return").alias("_leader")), "day")
    covariance = F.covar_pop("return", "_leader")
    return both.groupBy("cryptocurrency_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.try_divide(covariance, F.var_pop("_leader")), 8).alias("beta"),
        F.round(F.try_divide(covariance, F.stddev_pop("return") * F.stddev_pop("_leader")), 8).alias("correlation"),
    ).where(F.col("days") >= least_days)


def price_spikes(history: DataFrame, factor: int = 2) -> DataFrame:
    """Readings that jump to over ``factor`` times both neighbouring prices, or under that part of both.

    The same reading stored again counts once, under its smallest id. Neighbours are looked up
    within an hour first, and beyond it from one row per hour, so that a hot asset's readings
    are spread over many tasks.
    """
    readings = (history.where(F.col("cryptocurrency_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("cryptocurrency_id", "timestamp", "price_usd").agg(F.min("id").alias("id"))
                .withColumn("hour", period_start("timestamp", "1 hour")))
    when, slot = F.struct("timestamp", "id"), ["cryptocurrency_id", "hour"]
    within = Window.partitionBy(*slot).orderBy("timestamp", "id")
    hours = Window.partitionBy("cryptocurrency_id").orderBy("hour")
    edges = (readings.groupBy(*slot).agg(F.min_by("price_usd", when).alias("first"), F.max_by("price_usd", when).alias("last"))
             .select(*slot, F.lag("last").over(hours).alias("earlier"), F.lead("first").over(hours).alias("later")))
    price = F.col("price_usd")
    placed = (readings.withColumn("before", F.lag(price).over(within)).withColumn("after", F.lead(price).over(within))
              .join(edges, slot)
              .withColumn("previous_price", F.coalesce("before", "earlier"))
              .withColumn("next_price", F.coalesce("after", "later")))
    above = (price > factor * F.col("previous_price")) & (price > factor * F.col("next_price"))
    below = (factor * price < F.col("previous_price")) & (factor * price < F.col("next_price"))
    return placed.where(above | below).select(
        "id", "cryptocurrency_id", "timestamp", "price_usd", "previous_price", "next_price")


def index_members(history: DataFrame, assets: DataFrame, size: int = 10) -> DataFrame:
    """The members of a market index on every date with a reading, with their weights.

    They are the ``size`` largest assets of the date before, by their last known cap, which is
    their weight (``weight`` as a share). ``change_pct`` is the change of a member's last known
    price since then. The first date has one row without a member.
    """
    known = assets.select(F.col("id").alias("cryptocurrency_id")).distinct()
    readings = history.where(F.col("timestamp").isNotNull() & (F.col("price_usd") > 0) & (F.col("market_cap_usd") > 0)
                             ).join(known, "cryptocurrency_id", "left_semi")
    daily = readings.groupBy("cryptocurrency_id", F.to_date("timestamp").alias("day")).agg(
        F.max_by(F.struct("price_usd", "market_cap_usd"), F.struct("timestamp", "id")).alias("last")).select(
        "cryptocurrency_id", "day", F.col("last.price_usd").cast("double").alias("price"),
        F.col("last.market_cap_usd").alias("cap"))
    # One row per date, so one task can run through them and every task can have them.
    dates = daily.select("day").distinct().select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("index_date"), F.max("day").over(Window.partitionBy(F.lit(0))).alias("end"),
        F.min("day").over(Window.partitionBy(F.lit(0))).alias("start"))
    # A reading holds until the asset's next one. Only the largest of each task's assets are shuffled.
    upcoming = F.lead("day").over(Window.partitionBy("cryptocurrency_id").orderBy("day"))
    held = daily.withColumn("until", upcoming).crossJoin(F.broadcast(dates.select("end").distinct())).select(
        "cryptocurrency_id", "price", "cap", F.explode(F.sequence(
            "day", F.coalesce(F.date_sub("until", 1), F.col("end")))).alias("day"))
    largest = Window.partitionBy("index_date").orderBy(F.col("cap").desc(), "cryptocurrency_id")
    members = (held.join(F.broadcast(dates.select("day", "index_date")), "day").where(F.col("index_date").isNotNull())
               .withColumn("_n", F.row_number().over(largest)).where(F.col("_n") <= size).drop("_n", "day"))
    now = daily.select("cryptocurrency_id", F.col("day").alias("index_date"), F.col("price").alias("now"))
    weight = F.col("cap").cast("double") / F.sum(F.col("cap").cast("double")).over(Window.partitionBy("index_date"))
    return members.join(now, ["cryptocurrency_id", "index_date"], "left").select(
        "index_date", "cryptocurrency_id", weight.alias("weight"),
        (100 * (F.coalesce("now", "price") / F.col("price") - 1)).alias("change_pct")).unionByName(
        dates.where(F.col("day") == F.col("start")).select(F.col("day").alias("index_date")), allowMissingColumns=True)


def market_index(members: DataFrame) -> DataFrame:
    """The index from its members: 100 on the first date, then moved by their weighted change."""
    dates = members.groupBy("index_date").agg(
        F.count("cryptocurrency_id").alias("members"),
        F.coalesce(F.sum(F.col("weight") * F.col("change_pct")), F.lit(0.0)).alias("change"))
    so_far = Window.orderBy("index_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.select(
        "index_date", "members", F.round("change", 8).alias("return_pct"),
        F.round(100 * F.product(1 + F.col("change") / 100).over(so_far), 8).alias("index_level"))

"""Ingest operators: type, validate and merge feed ticks.

A tick is one asset element of a landed response. It is identified by
(``seq``, ``pos``) and ordered in time by (``observed_at``, ``seq``, ``pos``):
a later fetch wins, and within a response a later position wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.expressions import period_start
from marketlens.sources import landed

# Longest text each column accepts, in characters.
MAX_LENGTHS = {"id": 50, "symbol": 20, "name": 100, "explorer": 255}

# Rejection reasons in the order they are checked; the first that applies wins.
REJECT_REASONS = ["null_id", "null_symbol", "null_name", "null_price", "id_too_long",
                  "symbol_too_long", "name_too_long", "explorer_too_long", "bad_rank",
                  "bad_number"]

TICK_COLUMNS = ["seq", "observed_at", "pos", *schemas.ASSET_COLUMNS]


def _present(raw: Column) -> Column:
    """The raw text with ``""`` turned into NULL."""
    return F.nullif(raw, F.lit(""))


def normalize_assets(raw: DataFrame) -> DataFrame:
    """Type raw ticks: feed names to columns, numbers parsed, ``""`` to NULL.

    ``rank`` is the integer the text spells, else NULL. Numbers ignore outer
    white space, round half away from zero to the column's scale, and are
    NULL when unparsable or overflowing. Strings are kept exactly. Two helper
    flags, ``_bad_rank`` and ``_bad_number``, record text that was present but
    did not parse; ``validate_assets`` reads them.
    """
    cols = [F.col("seq"), F.col("observed_at"), F.col("pos")]
    bad_number = F.lit(False)
    for feed, column, dtype in schemas.FEED_FIELDS:
        text = _present(F.col(feed))
        if column == "rank":
            typed = text.try_cast(T.IntegerType())
            bad_rank = text.isNotNull() & typed.isNull()
        elif isinstance(dtype, T.DecimalType):
            typed = F.trim(text).try_cast(dtype)
            bad_number = bad_number | (text.isNotNull() & typed.isNull())
        else:
            typed = text
        cols.append(typed.alias(column))
    return raw.select(*cols, bad_rank.alias("_bad_rank"), bad_number.alias("_bad_number"))


def reject_reason() -> Column:
    """First rejection reason that applies to a typed tick, NULL when accepted."""
    c = F.col
    checks = [
        ("null_id", c("id").isNull()),
        ("null_symbol", c("symbol").isNull()),
        ("null_name", c("name").isNull()),
        ("null_price", c("price_usd").isNull()),
        ("id_too_long", F.char_length("id") > MAX_LENGTHS["id"]),
        ("symbol_too_long", F.char_length("symbol") > MAX_LENGTHS["symbol"]),
        ("name_too_long", F.char_length("name") > MAX_LENGTHS["name"]),
        ("explorer_too_long", F.coalesce(F.char_length("explorer") > MAX_LENGTHS["explorer"],
                                          F.lit(False))),
        ("bad_rank", c("_bad_rank")),
        ("bad_number", c("_bad_number")),
    ]
    out = None
    for reason, cond in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def validate_assets(typed: DataFrame) -> DataFrame:
    """Typed ticks with ``reject_reason`` (NULL when accepted)."""
    return typed.select(*TICK_COLUMNS, reject_reason().alias("reject_reason"))


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of validated ticks."""
    accepted = validated.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = validated.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def landed_ticks(responses: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Typed and validated ticks of landed responses (array items and single objects).

    ``dedupe=False`` skips the (seq, pos) de-duplication for callers whose
    result does not change when a copy is seen twice, such as "latest tick per
    key"; that saves a shuffle of every tick.
    """
    raw = landed.raw_elements(responses)
    if dedupe:
        raw = landed.dedupe_ticks(raw)
    return validate_assets(normalize_assets(raw))


def accepted_ticks(responses: DataFrame, *, dedupe: bool = True) -> DataFrame:
    return split_validated(landed_ticks(responses, dedupe=dedupe))[0]


def tick_order() -> Column:
    """Sort key of a tick in time: (observed_at, seq, pos)."""
    return F.struct("observed_at", "seq", "pos")


def upsert_assets(assets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge accepted ticks into the current state, one row per id.

    Per id, the latest tick by (observed_at, seq, pos) replaces the stored row
    unless the stored ``created_at`` is later (a NULL stored time counts as
    earlier; an equal time lets the tick win). Every field is replaced, NULLs
    included, and ``created_at`` becomes the tick's ``observed_at``. Stored
    ids without a tick stay as they are; new ids are added.

    Stored rows and ticks are unioned and reduced with one ``max_by`` per id:
    one shuffle, with map-side reduction of repeated ticks.
    """
    payload = schemas.ASSET_COLUMNS[1:] + ["created_at"]
    stored = assets.select(
        *schemas.CRYPTOCURRENCIES.fieldNames(),
        F.struct(F.col("created_at").alias("t"), F.lit(0).alias("src"),
                 F.lit(None).cast("long").alias("seq"),
                 F.lit(None).cast("int").alias("pos")).alias("_order"))
    fresh = ticks.select(
        *schemas.ASSET_COLUMNS, F.col("observed_at").alias("created_at"),
        F.struct(F.col("observed_at").alias("t"), F.lit(1).alias("src"), "seq", "pos")
        .alias("_order"))
    merged = stored.unionByName(fresh)
    out = (merged.groupBy("id")
           .agg(F.max_by(F.struct(*payload), F.col("_order")).alias("_latest"))
           .select("id", "_latest.*"))
    return out.select(*schemas.CRYPTOCURRENCIES.fieldNames())


def append_price_history(ticks: DataFrame) -> DataFrame:
    """History rows for accepted ticks: one per tick, equal prices included."""
    return ticks.select(
        "seq", "pos", F.col("id").alias("cryptocurrency_id"), "price_usd", "market_cap_usd",
        "volume_usd_24hr", F.col("observed_at").alias("timestamp"))


def reject_counts(validated: DataFrame) -> DataFrame:
    """Rejected ticks per reason, with the share of all ticks (percent, 2 decimals)."""
    # One row per reason and one for accepted ticks: the total is theirs.
    per = validated.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("ticks")) \
        .withColumn("_total", F.sum("ticks").over(Window.partitionBy(F.lit(0)))) \
        .where(F.col("reject_reason").isNotNull())
    share = F.round(F.try_divide(F.col("ticks").cast("decimal(20,0)") * 100,
                                 F.col("_total").cast("decimal(20,0)")), 2)
    return per.select("reject_reason", "ticks",
                                       share.cast("decimal(5,2)").alias("share_pct"))


def ingest_summary(validated: DataFrame) -> DataFrame:
    """total_ticks, stored (accepted) and errors (rejected); zeros when empty."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_ticks"),
        F.count_if(F.col("reject_reason").isNull()).cast("long").alias("stored"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("long").alias("errors"))


def daily_asset_snapshots(ticks: DataFrame) -> DataFrame:
    """Latest accepted tick per (date of observed_at, id), in the state schema.

    ``created_at`` is that tick's ``observed_at`` and ``snapshot_day`` its date.
    """
    payload = schemas.ASSET_COLUMNS[1:] + ["observed_at"]
    out = (ticks.withColumn("snapshot_day", F.to_date("observed_at"))
           .groupBy("snapshot_day", "id")
           .agg(F.max_by(F.struct(*payload), tick_order()).alias("_latest"))
           .select("snapshot_day", "id", "_latest.*"))
    return out.select("snapshot_day", *schemas.ASSET_COLUMNS,
                      F.col("observed_at").alias("created_at"))


def feed_quality(responses: DataFrame) -> DataFrame:
    """Per fetch date: how the landed feed responses and their ticks fared.

    Columns: ``day``, ``responses`` (distinct landings), ``failed`` (HTTP
    status other than 200), ``no_data`` (status 200 but the body is missing,
    does not parse, or has no ``data``), ``ticks`` (asset elements) and
    ``rejected`` (ticks that fail validation). A response landed twice counts
    once. Both sides are per-day aggregates with map-side partial steps,
    joined on the day.
    """
    parsed = landed.successful(responses).select("seq", F.col("data_text").isNotNull()
                                                 .alias("_has_data"))
    flags = responses.select("seq", F.to_date("observed_at").alias("day"), "status") \
        .join(parsed, "seq", "left").dropDuplicates(["seq"])
    per_response = flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if((F.col("status") == 200) & ~F.coalesce(F.col("_has_data"), F.lit(False)))
        .alias("no_data"))
    per_tick = landed_ticks(responses).groupBy(F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    out = per_response.join(per_tick, "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("responses", "failed", "no_data", "ticks", "rejected")])


def collection_gaps(responses: DataFrame, every: int = 5) -> DataFrame:
    """Stretches of the clock's ``every``-minute slots in which no poll brought assets.

    A gap lies between two slots with a good response: status 200 and ``data`` that is an
    object or a filled array. ``failed_responses`` counts the others that landed in it.
    """
    good = landed.successful(responses).where(F.col("data_text").rlike(r"^(\{|\[\s*[^\]\s])"))
    marked = responses.select("seq", "observed_at", F.lit(False).alias("good")).unionByName(
        good.select("seq", "observed_at", F.lit(True).alias("good")))
    slots = (marked.groupBy("seq", period_start("observed_at", f"{every} minutes").alias("slot"))
             .agg(F.bool_or("good").alias("good"))
             .groupBy("slot").agg(F.bool_or("good").alias("good"), F.count(F.lit(1)).alias("responses")))
    # One row per slot is left, so one task can run through them.
    since = F.max(F.when(F.col("good"), F.col("slot"))).over(Window.orderBy("slot"))
    length = F.expr(f"INTERVAL '{every}' MINUTE")
    runs = (slots.withColumn("since", since).where(F.col("since").isNotNull()).groupBy("since")
            .agg(F.sum(F.when(F.col("good"), 0).otherwise(F.col("responses"))).alias("failed_responses"))
            .withColumn("gap_end", F.lead("since").over(Window.orderBy("since")))
            .withColumn("gap_start", F.col("since") + length).where(F.col("gap_end") > F.col("gap_start")))
    minutes = (F.col("gap_end") - F.col("gap_start")).cast("interval minute").cast("long")
    return runs.select("gap_start", "gap_end", F.floor(minutes / every).alias("missed_polls"), "failed_responses")

"""Jobs that read and write the stored tables.

Every job is idempotent: rerunning it with the same input and ``as_of``
leaves the tables as one run did. Parquet has no transactions spanning
tables, so a job validates and computes first and writes each table as one
Spark job; after a failure it is simply rerun.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import ts_lit
from marketlens.functions.numbering import global_row_number
from marketlens.operators import analysis, history, ingest, maintenance, versions
from marketlens.operators.market import maintenance_stats, on_date, updated_today
from marketlens.session import together
from marketlens.sources.store import PARTITIONS, Store

log = logging.getLogger(__name__)

# Ids of ingested ticks begin here, far above those of rows numbered one by one. Each day has a
# range of its own, dealt out in lanes so that its ticks can be numbered by many tasks.
FIRST_TICK_ID = 1 << 62
DAY_BITS = 40
LANE_BITS = 12

MOVERS = 5  # on each side that a run keeps


class EmptyBatchError(RuntimeError):
    """Raised when a batch ingest finds no ticks at all."""


def run_id(time: Column, number: Column, backfilled: bool = False) -> Column:
    """The id of a run's ``number``-th row: always the same, and no other run's.

    It follows from the run's time, to the second, so no stored row has to be looked at.
    """
    seconds = F.timestamp_diff("SECOND", ts_lit(datetime(1970, 1, 1)), time)
    return (F.shiftleft(2 * seconds + int(backfilled), 30) + number).cast("long")


# -- ingest -------------------------------------------------------------------

def with_tick_ids(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """New history rows with an ``id`` that none of the ``stored`` rows of their days has.

    A landing number can be as large as a ``bigint`` gets, so an id can't hold it. Instead a day's
    ticks are counted on from the highest id that the day has.
    """
    day_of_id = F.shiftright(F.col("id") - F.lit(FIRST_TICK_ID), DAY_BITS)
    last = stored.where(F.col("id") >= FIRST_TICK_ID).groupBy(day_of_id.alias("_day")).agg(F.max("id").alias("_last"))
    # Days are counted from the year 1 on; 0 is for ticks without a time.
    since = F.datediff(F.to_date("timestamp"), F.to_date(F.lit("0001-01-01")))
    day = F.coalesce(since + 1, F.lit(0)).cast("long")
    lane = F.pmod(F.xxhash64("seq", "pos"), F.lit(1 << LANE_BITS))
    number = F.row_number().over(Window.partitionBy("_day", "_lane").orderBy("seq", "pos"))
    before = F.coalesce("_last", F.lit(FIRST_TICK_ID) + F.shiftleft("_day", DAY_BITS))
    return (ticks.withColumns({"_day": day, "_lane": lane}).withColumn("_number", number).join(last, "_day", "left")
            .withColumn("id", F.shiftleft(F.shiftright(before, LANE_BITS) + F.col("_number"), LANE_BITS)
                        + F.col("_lane"))
            .drop("_day", "_lane", "_number", "_last"))


def append_history(store: Store, accepted: DataFrame, since: datetime | None = None,
                   until: datetime | None = None) -> None:
    """Append accepted ticks to ``price_history``, but for those whose (seq, pos) is known.

    Known are the ticks stored there and those that a repair has taken out. A tick is stored
    in the day partition of its fetch time, so with the first and last fetch time of the ticks
    the check reads only those partitions.
    """
    fresh = ingest.append_price_history(accepted)
    ids = []
    for name in ("price_history", "faulty_history"):
        stored = store.read(name, since=since, until=until, extras=True)
        known = stored.where(F.col("seq").isNotNull())
        fresh = fresh.join(known.select("seq", "pos"), ["seq", "pos"], "left_anti")
        ids.append(stored.select("id"))
    store.append("price_history", with_tick_ids(fresh, ids[0].unionByName(ids[1])))


def upsert_state(store: Store, accepted: DataFrame) -> None:
    """Merge accepted ticks into ``cryptocurrencies``, rewriting only the buckets of their ids."""
    touched = [r[0] for r in accepted.select(store.part_of("cryptocurrencies")).distinct().collect()]
    if touched:  # at most the number of buckets
        state = store.read("cryptocurrencies", parts=touched)
        store.overwrite("cryptocurrencies", ingest.upsert_assets(state, accepted))


def _readable(time: Column) -> Column:
    """A time that Python has too, or NULL: Spark's reach far beyond the years 1 to 9999."""
    return F.when(F.year(time).between(1, 9999), time)


def ingest_batch(store: Store, responses: DataFrame) -> dict[str, DataFrame]:
    """Parse landed responses, validate, upsert state, append history.

    Overwrites the touched buckets of ``cryptocurrencies``, appends accepted ticks to
    ``price_history`` and rejected ones to ``rejected_ticks``, each only once. Raises
    ``EmptyBatchError`` when the responses hold no tick. Returns the new state and the batch
    summary.
    """
    validated = ingest.landed_ticks(responses).persist()
    summary = ingest.ingest_summary(validated).crossJoin(validated.agg(
        _readable(F.min("observed_at")).alias("first"), _readable(F.max("observed_at")).alias("last"))).collect()[0]
    if summary["total_ticks"] == 0:
        validated.unpersist()
        raise EmptyBatchError("the batch holds no ticks")
    accepted, rejected = ingest.split_validated(validated)
    days = {"since": summary["first"], "until": summary["last"]}  # None reads all days on that side

    append_history(store, accepted, **days)
    if summary["errors"]:
        known = store.read("rejected_ticks", **days).select("seq", "pos")
        store.append("rejected_ticks", rejected.join(known, ["seq", "pos"], "left_anti"))
    upsert_state(store, accepted)
    validated.unpersist()
    counts = (summary["total_ticks"], summary["stored"], summary["errors"])
    return {"state": store.read("cryptocurrencies"),
            "summary": responses.sparkSession.createDataFrame(
                [counts], "total_ticks bigint, stored bigint, errors bigint")}


def record_versions(store: Store, responses: DataFrame) -> None:
    """Bring ``asset_versions`` up to date with landed responses, however late they are.

    A late tick can split a version, so what every tick said is kept in ``asset_sightings``.
    Only days from the earliest new tick on are read again, for the assets that have new
    ticks, and only these assets' buckets are rewritten. A repeated batch changes nothing.
    """
    ticks = ingest.accepted_ticks(responses).persist()
    first, last = ticks.agg(F.min("observed_at"), F.max("observed_at")).first()
    if first is not None:
        known = store.read("asset_sightings", since=first, until=last).select("seq", "pos")
        store.append("asset_sightings", ticks.join(known, ["seq", "pos"], "left_anti"))

        since = datetime.combine(first.date(), datetime.min.time())
        ids = ticks.select("id").distinct()
        touched = [r[0] for r in ids.select(store.part_of("asset_versions")).distinct().collect()]
        stored = store.read("asset_versions", parts=touched)
        earlier = stored.where(F.col("valid_from") < ts_lit(since))
        starts = versions.version_starts(store.read("asset_sightings", since=since).join(ids, "id", "left_semi"),
                                         versions.facts_before(earlier))
        unchanged = stored.join(ids, "id", "left_anti").unionByName(earlier.join(ids, "id", "left_semi"))
        store.overwrite("asset_versions", versions.with_ends(unchanged.drop("valid_to").unionByName(starts)))
    ticks.unpersist()


def repair_price_history(store: Store) -> dict[str, int]:
    """Take the rows that no history query can use out of ``price_history``.

    They go to ``faulty_history`` with the reason; only days with such rows are rewritten.
    Returns how many rows stayed (``kept``) and how many went for each reason. A second
    repair changes nothing.
    """
    faulty = history.faulty_rows(store.read("price_history", extras=True),
                                 store.read("cryptocurrencies")).persist()
    found = faulty.groupBy("fault", store.part_of("price_history").alias("day")).count().collect()
    days = {r["day"] for r in found}
    if days:
        # Faulty rows are stored first: after a failure between the two writes none is lost.
        earlier = store.read("faulty_history", parts=days).select("id")
        store.append("faulty_history", faulty.join(earlier, "id", "left_anti"))
        sound = store.read("price_history", parts=days, extras=True).join(
            store.read("faulty_history", parts=days).select("id"), "id", "left_anti")
        store.replace("price_history", sound, days)
    faulty.unpersist()
    counts = {"kept": store.read("price_history").count()}
    for r in found:
        counts[r["fault"]] = counts.get(r["fault"], 0) + r["count"]
    log.info("price history repaired: %s", counts)
    return counts


# -- daily analysis -------------------------------------------------------------

def _stamped(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("created_at", ts_lit(as_of))


def put_rows(store: Store, name: str, new: DataFrame, days: list[date], stay: Column) -> int:
    """Put the rows ``new`` in place of all rows of ``days`` but those that ``stay``.

    Only the partitions of these days are rewritten. Returns the number of new rows.
    """
    parts = {store.part_at(name, day) for day in days}
    kept = store.read(name, parts=parts, extras=True).where(stay)
    count = kept.count()
    return store.replace(name, kept.unionByName(new.select(*[c for c in kept.columns if c in new.columns]),
                                                allowMissingColumns=True), parts) - count


def replace_day(store: Store, name: str, new: DataFrame, as_of: datetime, number: Column,
                replace: bool = True) -> int:
    """Put the rows ``new`` of a run in place of a report table's rows of the day of ``as_of``.

    ``number`` counts the rows from 1. Without ``replace`` the day's other runs stay, and only
    rows of the same ``as_of`` go. Returns the number of rows written.
    """
    time = F.col(PARTITIONS[name][1])
    stay = F.to_date(time) != F.lit(as_of.date()) if replace else time != ts_lit(as_of)
    return put_rows(store, name, new.withColumn("id", run_id(ts_lit(as_of), number)), [as_of.date()], stay)


def volatility_rows(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Today's volatility classes, with ``_n`` numbering them by symbol, name and asset."""
    rows = analysis.volatility_classes(updated_today(assets, as_of), ts_lit(as_of))
    return global_row_number(_stamped(rows, as_of), [F.col("symbol"), F.col("name"), F.col("id")], "_n")


def mover_rows(assets: DataFrame, as_of: datetime, k: int = MOVERS) -> DataFrame:
    return _stamped(analysis.top_movers(updated_today(assets, as_of), ts_lit(as_of), k=k), as_of)


def sentiment_rows(assets: DataFrame, as_of: datetime) -> DataFrame:
    return _stamped(analysis.sentiment(updated_today(assets, as_of), ts_lit(as_of)), as_of)


def performance_row(assets: DataFrame, as_of: datetime) -> DataFrame:
    day = as_of.date()
    return analysis.performance(on_date(assets, day), F.lit(day.isoformat()).cast("date"))


def ranking_rows(assets: DataFrame, as_of: datetime) -> DataFrame:
    return _stamped(analysis.ranking(updated_today(assets, as_of), ts_lit(as_of)), as_of)


def upsert_daily_performance(existing: DataFrame, new: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert on ``report_date``: a stored date keeps its id and created_at and
    takes the new measures; a new date gets the next id and ``created_at = as_of``.
    """
    measures = [c for c in schemas.DAILY_PERFORMANCE.fieldNames()
                if c not in ("id", "report_date", "created_at")]
    old = existing.alias("o")
    fresh = new.alias("n")
    joined = old.join(fresh, F.col("o.report_date") == F.col("n.report_date"), "full_outer")
    has_new = F.col("n.report_date").isNotNull()
    merged = joined.select(
        F.col("o.id").alias("id"),
        F.coalesce(F.col("n.report_date"), F.col("o.report_date")).alias("report_date"),
        *[F.when(has_new, F.col(f"n.{m}")).otherwise(F.col(f"o.{m}")).alias(m) for m in measures],
        F.when(F.col("o.id").isNotNull(), F.col("o.created_at"))
        .otherwise(ts_lit(as_of)).alias("created_at"),
        F.col("o.id").isNull().alias("_is_new"))
    # One new row per new date at most, so one task can number them.
    number = F.row_number().over(Window.partitionBy("_is_new").orderBy("report_date"))
    last = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    return merged.crossJoin(last).withColumn(
        "id", F.when(F.col("_is_new"), F.col("_last") + number).otherwise(F.col("id"))).select(
        *schemas.DAILY_PERFORMANCE.fieldNames())


def write_performance(store: Store, new: DataFrame, as_of: datetime) -> int:
    """Upsert days into ``daily_performance``, rewriting only their months."""
    months = [r[0] for r in new.select(store.part_of("daily_performance")).distinct().collect()]
    merged = upsert_daily_performance(store.read("daily_performance"), new, as_of)
    return store.overwrite("daily_performance", merged.where(
        store.part_of("daily_performance").isin(months))) if months else 0


def report_header(existing: DataFrame, header: DataFrame, as_of: datetime) -> DataFrame:
    """The header row with its id: the id of a stored header with the same type
    and report date (a rerun), else ``max(id) + 1``."""
    same = existing.where(F.col("report_date") == ts_lit(as_of)) \
        .groupBy("report_type").agg(F.max("id").alias("_prior"))
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    row = header.join(same, "report_type", "left").crossJoin(base)
    return row.select(
        F.coalesce(F.col("_prior"), F.col("_base") + 1).cast("long").alias("id"),
        "report_type", "report_date", "total_cryptos", "avg_price", "total_market_cap",
        "report_content", ts_lit(as_of).alias("created_at"))


def append_report(store: Store, as_of: datetime, assets: DataFrame | None = None) -> DataFrame:
    """Append today's 'daily_analysis' header and return it; a rerun reuses its id and row."""
    assets = assets if assets is not None else store.read("cryptocurrencies")
    header = analysis.daily_report_record(updated_today(assets, as_of), as_of)
    row = store.spark.createDataFrame(
        report_header(store.read("crypto_reports"), header, as_of).collect(), schemas.CRYPTO_REPORTS)
    put_rows(store, "crypto_reports", row, [as_of.date()], F.col("id") != row.first()["id"])
    return row


def run_daily_analysis(store: Store, as_of: datetime, replace: bool = True) -> DataFrame:
    """Compute today's six analysis results and write them; return (table, rows).

    With ``replace`` the day's volatility, mover and sentiment rows of other runs go; without
    it they accumulate. Rankings of other runs always stay. A rerun of the same ``as_of``
    changes nothing either way.
    """
    assets = store.read("cryptocurrencies")
    today = updated_today(assets, as_of).persist()

    def add(name: str, rows: DataFrame, number: Column) -> int:
        return replace_day(store, name, rows, as_of, number, replace)

    def rankings() -> int:
        # A rerun replaces its own snapshot only; other runs of the day and backfills stay.
        other = (F.col("snapshot_date") != ts_lit(as_of)) | F.coalesce("backfilled", F.lit(False))
        return merge_rankings(store, ranking_rows(today, as_of), [as_of.date()], other)

    def performance() -> int:
        write_performance(store, performance_row(assets, as_of), as_of)
        return 1

    side = F.when(F.col("movement_type") == "loser", MOVERS).otherwise(0)
    steps = {
        "volatility_analysis": lambda: add("volatility_analysis", volatility_rows(today, as_of), F.col("_n")),
        "top_movers": lambda: add("top_movers", mover_rows(today, as_of), side + F.col("rank_position")),
        "market_sentiment": lambda: add("market_sentiment", sentiment_rows(today, as_of), F.lit(1)),
        "daily_performance": performance,
        "ranking_history": rankings,
        "crypto_reports": lambda: len(append_report(store, as_of, assets).collect()),
    }
    written = list(zip(steps, together(steps.values())))
    today.unpersist()
    return store.spark.createDataFrame(written, "table_name string, rows_written bigint")


def merge_rankings(store: Store, new: DataFrame, days: list[date], others: Column,
                   backfilled: bool = False) -> int:
    """Put ranking snapshots in place of the rows of ``days`` that aren't ``others``."""
    rows = new.withColumn("id", run_id(F.col("snapshot_date"), F.col("rank_position"), backfilled)).withColumn(
        "backfilled", F.lit(True if backfilled else None).cast("boolean"))
    return put_rows(store, "ranking_history", rows, days, others)


# -- maintenance ------------------------------------------------------------------

def prune_report_tables(store: Store, as_of: datetime, days: int = 90) -> list[tuple[str, int, int]]:
    """Report-table retention from midnight: (table, rows kept, rows deleted) per table."""
    def prune(name: str, factor: int) -> tuple[str, int, int]:
        return name, *store.keep_since(name, maintenance.days_before_midnight(as_of, days * factor))

    return together(partial(prune, name, factor) for name, (_, factor) in maintenance.REPORT_RETENTION.items())


def prune_reports(store: Store, as_of: datetime, days: int = 30) -> tuple[int, int]:
    """Retention of report headers; returns and logs how many rows stay and are deleted."""
    kept, deleted = store.keep_since("crypto_reports", maintenance.days_before_midnight(as_of, days))
    log.info("crypto_reports: %s rows kept, %s deleted", kept, deleted)
    return kept, deleted


def refresh_statistics(store: Store, names: list[str]) -> DataFrame:
    """Analyse tables where they lie, for the optimizer; returns their rows and size."""
    return maintenance.analyze_tables(store.spark, {name: store.table(name) for name in names})


def run_maintenance(store: Store, as_of: datetime, days: int = 90, report_days: int = 30,
                    analyze: bool = True) -> DataFrame:
    """Report-table and report-header retention, statistics, and a summary."""
    rows = prune_report_tables(store, as_of, days)
    rows.append(("crypto_reports", *prune_reports(store, as_of, report_days)))
    if analyze:
        refresh_statistics(store, [name for name, _, _ in rows])
    return store.spark.createDataFrame(rows, "table_name string, rows_kept bigint, rows_deleted bigint")


def history_maintenance(store: Store, as_of: datetime, days: int = 30,
                        analyze: bool = True) -> DataFrame:
    """Prune price history to ``days``, refresh statistics, report store counts."""
    store.keep_since("price_history", as_of - timedelta(days=days))
    if analyze:
        refresh_statistics(store, ["price_history"])
    return maintenance_stats(store.read("cryptocurrencies"), store.read("price_history"), as_of)

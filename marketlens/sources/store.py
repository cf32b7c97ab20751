"""The stored tables: partitioned Parquet tables in a database of the session's catalog.

Tables that grow with time have a partition per day or, where a run adds only a few rows, per
month. The current state of the assets is split into buckets by a hash of the id. Every write
touches only the partitions that it has rows for, and every read of a range of time only the
partitions in it.

* New rows are appended to their partitions.
* A rerun or an upsert overwrites the partitions of its rows (Spark's dynamic partition
  overwrite, which replaces them when all rows are written).
* Retention drops the partitions that have expired and overwrites the one that the cut-off
  falls into.

``price_history`` also keeps the landing ``seq`` and ``pos`` of ingested ticks, so that none is
stored twice, and ``ranking_history`` tells backfilled rows from those of regular runs. The
database outlives the session if its catalog does; the files are plain Parquet in any case.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from datetime import time as time_of_day
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.expressions import date_lit, ts_lit
from marketlens.session import settings, together

# How each table is split: the partition column, and the time that it follows from.
PARTITIONS = {
    "price_history": ("day", "timestamp"),
    "faulty_history": ("day", "timestamp"),
    "rejected_ticks": ("day", "observed_at"),
    "volatility_analysis": ("day", "analysis_date"),
    "ranking_history": ("day", "snapshot_date"),
    "price_alerts": ("day", "hour"),
    "top_movers": ("month", "analysis_date"),
    "market_trends": ("month", "analysis_date"),
    "market_sentiment": ("month", "analysis_date"),
    "daily_performance": ("month", "report_date"),
    "crypto_reports": ("month", "created_at"),
    "index_members": ("month", "index_date"),
    "asset_sightings": ("day", "observed_at"),
    "cryptocurrencies": ("bucket", "id"),
    "asset_versions": ("bucket", "id"),
}
BUCKETS = 16  # of tables split by asset; a table keeps the number that it was created with

# Columns kept besides those of the declared schema.
EXTRA_COLUMNS = {
    "price_history": [("seq", T.LongType()), ("pos", T.IntegerType())],
    "faulty_history": [("seq", T.LongType()), ("pos", T.IntegerType())],
    "ranking_history": [("backfilled", T.BooleanType())],
}

_UNKNOWN = "__HIVE_DEFAULT_PARTITION__"  # Spark's name for the partition of NULL


class Store:
    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 buckets: int = BUCKETS) -> None:
        """Open ``database``, and create it (at ``location``, if given) and its tables where they are missing."""
        self.spark, self.database = spark, database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        existing = {row.tableName for row in spark.sql(f"SHOW TABLES IN `{database}`").collect()
                    if not row.isTemporary}
        for name in PARTITIONS:
            if name not in existing:
                self._create(name, buckets)
        stored = spark.sql(f"SHOW TBLPROPERTIES {self.table('cryptocurrencies')} ('buckets')")
        self.buckets = int(stored.first()["value"])

    def _create(self, name: str, buckets: int) -> None:
        part = PARTITIONS[name][0]
        columns = [*schemas.TABLES[name].fields, *(T.StructField(*extra) for extra in EXTRA_COLUMNS.get(name, []))]
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        comment = schemas.TABLE_COMMENTS[name].replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} "
                       f"({declared}, {part} {'INT' if part == 'bucket' else 'DATE'}) USING parquet "
                       # An overwrite must leave other partitions alone, whatever a session's default is.
                       f"OPTIONS ('partitionOverwriteMode' = 'dynamic') "
                       f"PARTITIONED BY ({part}) COMMENT '{comment}' TBLPROPERTIES ('buckets' = '{buckets}')")

    def table(self, name: str) -> str:
        """The name by which SQL knows a table."""
        return f"`{self.database}`.`{name}`"

    # -- partitions ----------------------------------------------------------
    def part_of(self, name: str, column: str | None = None) -> Column:
        """The partition that a row belongs to, worked out from its key column."""
        part, key = PARTITIONS[name]
        value = F.col(column or key)
        if part == "bucket":
            return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")
        return F.to_date(value) if part == "day" else F.trunc(value, "month")

    def part_at(self, name: str, day: date) -> date:
        """The partition of a day in a table that is split by time."""
        return day.replace(day=1) if PARTITIONS[name][0] == "month" else day

    def partitions(self, name: str) -> list[date | int | None]:
        """The partitions that a table has; None is that of rows without a time."""
        found = [row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.table(name)}").collect()]
        kind = int if PARTITIONS[name][0] == "bucket" else date.fromisoformat
        return [None if value in (_UNKNOWN, "null") else kind(value) for value in found]

    def _in_parts(self, name: str, parts: Iterable[date | int | None]) -> Column:
        column, parts = F.col(PARTITIONS[name][0]), set(parts)
        known = [date_lit(p) if isinstance(p, date) else F.lit(p) for p in parts if p is not None]
        chosen = column.isin(*known) if known else F.lit(False)
        return chosen | column.isNull() if None in parts else chosen

    def drop(self, name: str, parts: Iterable[date | int | None]) -> None:
        """Remove whole partitions with their rows."""
        parts = set(parts) & set(self.partitions(name))
        if parts:
            value = {p: "NULL" if p is None else f"DATE'{p}'" if isinstance(p, date) else str(p) for p in parts}
            self.spark.sql(f"ALTER TABLE {self.table(name)} DROP IF EXISTS " + ", ".join(
                f"PARTITION ({PARTITIONS[name][0]} = {value[p]})" for p in parts))

    # -- reads ---------------------------------------------------------------
    def read(self, name: str, *, since: datetime | None = None, until: datetime | None = None,
             parts: Iterable[date | int | None] | None = None, extras: bool = False) -> DataFrame:
        """A table's rows with its declared columns, and on request the extra ones.

        ``parts`` chooses partitions. ``since`` and ``until`` choose those of a range of time;
        callers still filter the time itself.
        """
        # A session remembers a table's files; another one, such as a stream's, may have changed them.
        self.spark.catalog.refreshTable(self.table(name))
        rows = self.spark.table(self.table(name))
        part = PARTITIONS[name][0]
        if parts is not None:
            rows = rows.where(self._in_parts(name, parts))
        for bound, after in ((since, True), (until, False)):
            if bound is not None:
                edge = date_lit(self.part_at(name, bound.date()))
                rows = rows.where(F.col(part) >= edge if after else F.col(part) <= edge)
        return rows.select(*schemas.TABLES[name].fieldNames(),
                           *[column for column, _ in EXTRA_COLUMNS.get(name, []) if extras])

    # -- writes --------------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, overwrite: bool) -> int:
        """Write rows to their partitions and return their number."""
        part = PARTITIONS[name][0]
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields]
        for column, kind in EXTRA_COLUMNS.get(name, []):
            columns.append((F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column))
        seen = Observation()
        # Few files per partition, with large ones split.
        dealt = rows.select(*columns).withColumn(part, self.part_of(name)).hint("rebalance", F.col(part))
        dealt.observe(seen, F.count(F.lit(1)).alias("n")).write.insertInto(self.table(name), overwrite=overwrite)
        return seen.get["n"]

    def append(self, name: str, rows: DataFrame) -> int:
        """Add rows and return their number."""
        return self._write(name, rows, overwrite=False)

    def overwrite(self, name: str, rows: DataFrame) -> int:
        """Replace the partitions that ``rows`` have; all others stay untouched.

        ``rows`` may be worked out from the table itself. Returns their number.
        """
        return self._write(name, rows, overwrite=True)

    def replace(self, name: str, rows: DataFrame, parts: Iterable[date | int | None]) -> int:
        """Put ``rows``, which must belong to ``parts``, in place of all that these hold.

        Unlike ``overwrite`` this also empties partitions that get no row.
        """
        parts = set(parts)
        filled = None
        if len(parts) > 1:
            filled = {r[0] for r in rows.select(self.part_of(name)).distinct().collect()}  # as many as ``parts``
        written = self.overwrite(name, rows)
        self.drop(name, parts - filled if filled is not None else () if written else parts)
        return written

    def keep_since(self, name: str, cut: datetime) -> tuple[int, int]:
        """Retention: rows older than ``cut`` leave the table. Returns how many stay and go.

        Rows on the cut-off and those without a time stay.
        """
        time = PARTITIONS[name][1]
        first = self.part_at(name, cut.date())
        old = [p for p in self.partitions(name) if p is not None and p <= first]
        expired = self.read(name, parts=old).where(F.col(time) < ts_lit(cut)).count() if old else 0
        if expired:
            self.drop(name, [p for p in old if p < first])
            if first in old and cut > datetime.combine(first, time_of_day.min):
                rest = self.read(name, parts=[first], extras=True).where(F.col(time) >= ts_lit(cut))
                self.replace(name, rest, [first])
        return self.read(name).count(), expired


def load(store: Store, folder: str, names: Iterable[str]) -> Store:
    """Fill tables of a new store from the Parquet files ``<folder>/<table>.parquet``."""
    def fill(name: str) -> int:
        return store.append(name, store.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{folder.rstrip('/')}/{name}.parquet"))

    # Even a small table can have many partitions, which one task would write one by one.
    with settings(store.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        together(partial(fill, name) for name in names)
    return store


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """One stored table read from an existing SQL database, cast to its declared schema.

    With ``partition_column`` and bounds, Spark reads the table in
    ``partitions`` parallel ranges instead of one connection; the surrogate
    ``id`` of the stored tables is a natural choice.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.TABLES[name].fields])

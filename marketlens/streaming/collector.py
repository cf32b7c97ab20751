"""Structured Streaming over landed feed responses.

``stream_latest_assets`` keeps the only keyed state of the collector: the
latest accepted tick per asset, as a streaming aggregate (``max_by`` per id)
whose state never expires. It grows with the number of assets, so it is kept in
RocksDB, on disk beside the executors, and a trigger writes only what changed to the
checkpoint. Ticks are ordered by (``observed_at``, ``seq``, ``pos``), so a response
that lands late never replaces a newer tick.

``stream_ingest`` is the continuous collector: each micro-batch runs the
batch ingest (validate, append history, upsert state) against the table
store. ``foreachBatch`` is at-least-once, and every write of the batch
ingest is idempotent, so a restart from the checkpoint never applies or
appends a tick twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens import schemas
from marketlens.functions.expressions import period_start
from marketlens.operators import ingest, market
from marketlens.plans import jobs
from marketlens.session import settings
from marketlens.sources.store import Store

log = logging.getLogger(__name__)

# For state that never expires: kept on disk, with only changes written to the checkpoint.
GROWING_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landed_stream(spark: SparkSession, landing: str,
                       max_files_per_trigger: int | None = None,
                       base_path: str | None = None) -> DataFrame:
    """Landed responses arriving as Parquet files under ``landing`` (fixed schema).

    ``landing`` is a folder or a glob; ``base_path`` names the folder above
    it when ``landing`` is a single file or a glob.
    """
    reader = spark.readStream.schema(schemas.LANDED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(landing)


def latest_assets_aggregate(responses: DataFrame) -> DataFrame:
    """Latest accepted tick per id (works on batch and streaming inputs)."""
    ticks = ingest.accepted_ticks(responses, dedupe=False)
    payload = schemas.ASSET_COLUMNS[1:] + ["observed_at"]
    out = ticks.groupBy("id").agg(
        F.max_by(F.struct(*payload), ingest.tick_order()).alias("_latest"))
    return out.select("id", *[F.col(f"_latest.{c}").alias(c) for c in schemas.ASSET_COLUMNS[1:]],
                      F.col("_latest.observed_at").alias("created_at"))


def _start(writer: DataStreamWriter, available_now: bool, every: str) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    with settings(writer._spark, GROWING_STATE):  # a query keeps the settings that it started with
        return writer.trigger(**trigger).start()


def stream_latest_assets(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                         available_now: bool = True, every: str = "5 minutes",
                         base_path: str | None = None) -> StreamingQuery:
    """Start the keyed-state stream; each trigger upserts changed assets into
    ``cryptocurrencies``, rewriting only their buckets."""
    changes = latest_assets_aggregate(read_landed_stream(spark, landing, base_path=base_path))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.withColumn("seq", F.lit(0).cast("long")).withColumn("pos", F.lit(0)) \
            .withColumnRenamed("created_at", "observed_at").persist()
        jobs.upsert_state(store, fresh)
        fresh.unpersist()

    return _start(changes.writeStream.outputMode("update").foreachBatch(merge)
                  .option("checkpointLocation", checkpoint), available_now, every)


def hourly_moves(responses: DataFrame) -> DataFrame:
    """Per asset and hour, the first and last accepted price above 0 (batch and streaming)."""
    ticks = ingest.accepted_ticks(responses, dedupe=False).where(F.col("price_usd") > 0)
    return ticks.groupBy("id", period_start("observed_at", "1 hour").alias("hour")).agg(
        F.min_by("price_usd", ingest.tick_order()).alias("first_price"),
        F.max_by("price_usd", ingest.tick_order()).alias("last_price"))


def price_alerts(moves: DataFrame, percent: int = 5) -> DataFrame:
    """The hours in which an asset's price moved by more than ``percent``."""
    change = 100 * (F.col("last_price") - F.col("first_price"))
    return moves.where(F.abs(change) > percent * F.col("first_price")).select(
        "id", "hour", "first_price", "last_price",
        (change.cast("double") / F.col("first_price").cast("double")).alias("move_pct"))


def stream_price_alerts(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                        available_now: bool = True, every: str = "5 minutes", percent: int = 5,
                        max_files_per_trigger: int | None = None, base_path: str | None = None) -> StreamingQuery:
    """Start the alert stream, which keeps the table ``price_alerts`` up to date.

    Each trigger judges the hours anew that got ticks, however late, so an alert can also be
    taken back; only the days of these hours are rewritten. A batch repeated after a stop
    changes nothing. State is one small row per asset and hour.
    """
    moves = hourly_moves(read_landed_stream(spark, landing, max_files_per_trigger, base_path))

    def write(batch: DataFrame, epoch_id: int) -> None:
        judged = batch.persist()
        days = [r[0] for r in judged.select(F.to_date("hour")).distinct().collect()]
        if days:
            others = store.read("price_alerts", parts=days).join(judged, ["id", "hour"], "left_anti")
            store.replace("price_alerts", others.unionByName(price_alerts(judged, percent)), days)
        judged.unpersist()

    return _start(moves.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", checkpoint), available_now, every)


def stream_ingest(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                  available_now: bool = True, every: str = "5 minutes",
                  max_files_per_trigger: int | None = None, base_path: str | None = None) -> StreamingQuery:
    """Start the continuous collector; returns the running ``StreamingQuery``.

    Each micro-batch logs a store health check, then runs the batch ingest.
    An empty micro-batch is not an error.
    """
    responses = read_landed_stream(spark, landing, max_files_per_trigger, base_path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        health = market.store_health(store.read("cryptocurrencies"), store.read("price_history")) \
            .withColumn("last_update", F.col("last_update").cast("string")).collect()[0]  # may be no time in Python
        log.info("batch %s: assets=%s last_update=%s history=%s", epoch_id,
                 health["asset_count"], health["last_update"], health["history_count"])
        try:
            jobs.ingest_batch(store, batch)
        except jobs.EmptyBatchError:
            log.info("batch %s: no ticks", epoch_id)

    return _start(responses.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                  available_now, every)

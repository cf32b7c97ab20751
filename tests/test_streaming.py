"""The streaming collector equals the batch ingest, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.operators import ingest
from marketlens.plans import catalog, jobs
from marketlens.streaming import collector


def _rows(df):
    return sorted(tuple(r) for r in df.orderBy("id").collect())


def _land_in_pieces(spark, sf001, landing, pieces=3):
    responses = catalog.read_table(spark, sf001, "landed_responses")
    bounds = responses.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (bounds[1] - bounds[0]) // pieces + 1
    for i in range(pieces):
        lo = bounds[0] + i * step
        part = responses.where((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    return responses


def test_stream_ingest_restart_equals_batch(spark, sf001, new_store, workdir):
    landing = os.path.join(workdir, "landing")
    responses = _land_in_pieces(spark, sf001, landing)
    store, batch = new_store("cryptocurrencies"), new_store("cryptocurrencies")
    expected = _rows(jobs.ingest_batch(batch, responses)["state"])

    def collect(pieces):
        collector.stream_ingest(spark, os.path.join(landing, pieces), store, os.path.join(workdir, "checkpoint"),
                                max_files_per_trigger=1, base_path=landing).awaitTermination()
        return store.read("price_history").count()

    first = collect("part-0")
    # Two pieces are still unread at the restart; a further one finds nothing new.
    assert first < collect("*") == collect("*") == batch.read("price_history").count()
    assert _rows(store.read("cryptocurrencies")) == expected
    assert store.read("rejected_ticks").count() == batch.read("rejected_ticks").count()


def test_stream_ingest_takes_large_landing_numbers(spark, sf001, new_store, workdir):
    landing, store = os.path.join(workdir, "landing"), new_store("cryptocurrencies")
    responses = catalog.read_table(spark, sf001, "landed_responses") \
        .withColumn("seq", F.col("seq") + F.lit(5_000_000_000_000))
    for i in range(2):
        responses.where(F.col("seq") % 2 == i).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    collector.stream_ingest(spark, os.path.join(landing, "*"), store, os.path.join(workdir, "checkpoint"),
                            max_files_per_trigger=1, base_path=landing).awaitTermination()
    ticks = ingest.accepted_ticks(responses)
    history = store.read("price_history")
    assert history.count() == history.select("id").distinct().count() == ticks.count()
    stored = catalog.read_table(spark, sf001, "cryptocurrencies")
    assert _rows(store.read("cryptocurrencies")) == _rows(ingest.upsert_assets(stored, ticks))


def test_stream_ingest_takes_times_that_python_has_not(spark, sf001, new_store, workdir):
    landing, store = os.path.join(workdir, "landing"), new_store()
    # Fetch times made up for the test, as a broken clock could give them.
    responses = catalog.read_table(spark, sf001, "landed_responses").limit(20).withColumn(
        "observed_at", F.col("observed_at") + F.make_ym_interval(F.lit(8000)))
    for i in range(2):
        responses.where(F.col("seq") % 2 == i).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    collector.stream_ingest(spark, os.path.join(landing, "*"), store, os.path.join(workdir, "checkpoint"),
                            max_files_per_trigger=1, base_path=landing).awaitTermination()
    ticks = ingest.accepted_ticks(responses)
    assert store.read("price_history").count() == ticks.count() > 0
    newest = ticks.groupBy("id").agg(F.max("observed_at").cast("string"))
    state = store.read("cryptocurrencies").select("id", F.col("created_at").cast("string"))
    assert _rows(state) == _rows(newest)


def test_stream_latest_assets_restart(spark, sf001, new_store, workdir):
    landing, checkpoint = os.path.join(workdir, "landing"), os.path.join(workdir, "checkpoint")
    responses = _land_in_pieces(spark, sf001, landing, pieces=2)
    expected = _rows(collector.latest_assets_aggregate(responses))
    store = new_store()
    collector.stream_latest_assets(spark, os.path.join(landing, "part-0"), store, checkpoint,
                                   base_path=landing).awaitTermination()
    # The restart has unread input, and needs the state of the first run.
    collector.stream_latest_assets(spark, os.path.join(landing, "*"), store, checkpoint,
                                   base_path=landing).awaitTermination()
    assert _rows(store.read("cryptocurrencies")) == expected
    state = [name for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names]
    assert any(name.endswith(".changelog") for name in state)

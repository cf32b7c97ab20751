"""Jobs that write the stored tables: reruns, ids, retention, and which files they touch."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import ingest, maintenance
from marketlens.plans import backfill, catalog, jobs, views
from marketlens.session import settings

ANALYSED = ("cryptocurrencies", "volatility_analysis", "top_movers", "market_sentiment", "daily_performance",
            "ranking_history", "crypto_reports")


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _files(store, name):
    """The files of each partition of a table."""
    found = {}
    for path in store.spark.table(store.table(name)).inputFiles():
        found.setdefault(path.split("/")[-2].split("=")[1], set()).add(path)
    return found


def _ticks(spark, rows):
    """(id, minutes, price) as accepted ticks."""
    start = datetime(2026, 12, 31)
    made = [{"seq": i, "observed_at": start + timedelta(minutes=m), "pos": 0, "id": a, "symbol": a, "name": a,
             "price_usd": Decimal(p)} for i, (a, m, p) in enumerate(rows)]
    schema = "seq long, observed_at timestamp_ntz, pos int, " + ", ".join(
        f"{c} {t.simpleString()}" for _, c, t in schemas.FEED_FIELDS)
    names = ["seq", "observed_at", "pos", *schemas.ASSET_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], schema)


def test_daily_analysis_rerun_changes_nothing(new_store):
    store = new_store(*ANALYSED)
    first = {r.table_name: r.rows_written
             for r in jobs.run_daily_analysis(store, catalog.AS_OF).collect()}
    snapshot = {t: _rows(store.read(t), ["id"]) for t in ANALYSED[1:]}
    second = {r.table_name: r.rows_written
              for r in jobs.run_daily_analysis(store, catalog.AS_OF).collect()}
    assert first == second
    for t, rows in snapshot.items():
        assert _rows(store.read(t), ["id"]) == rows, t
    assert first["market_sentiment"] == 1 and first["crypto_reports"] == 1
    assert first["top_movers"] <= 10


def test_daily_analyses_accumulate(new_store):
    store = new_store(*ANALYSED)
    names = ("volatility_analysis", "top_movers", "market_sentiment", "ranking_history", "crypto_reports")
    before = {t: store.read(t).count() for t in names}
    runs = (catalog.AS_OF - timedelta(hours=6), catalog.AS_OF, catalog.AS_OF)  # the last one is a rerun
    written = [{r.table_name: r.rows_written for r in jobs.run_daily_analysis(store, t, replace=False).collect()}
               for t in runs]
    assert written[0] == written[1] == written[2]
    for t in names:
        table = store.read(t)
        assert table.count() == before[t] + 2 * written[0][t], t
        assert table.select("id").distinct().count() == table.count(), t
    day = store.read("daily_performance").where("report_date = date'2026-12-31'")
    assert day.count() == 1
    jobs.run_daily_analysis(store, catalog.AS_OF, replace=True)
    today = store.read("volatility_analysis").where(F.to_date("analysis_date") == "2026-12-31")
    assert today.count() == written[0]["volatility_analysis"]


def test_new_ids_are_fresh_and_unique(new_store):
    store = new_store(*ANALYSED)
    before = {r.id for r in store.read("volatility_analysis").select("id").collect()}
    jobs.run_daily_analysis(store, catalog.AS_OF)
    table = store.read("volatility_analysis")
    assert table.count() == table.select("id").distinct().count()
    today = table.where(F.col("analysis_date") == F.lit("2026-12-31 23:59:59.999999").cast("timestamp_ntz"))
    new = {r.id for r in today.collect()}
    assert before and new and not before & new


def test_a_failed_write_changes_nothing(new_store):
    store = new_store("crypto_reports")
    rows = store.read("crypto_reports")
    before = _rows(rows, ["id"])
    broken = rows.withColumn("total_cryptos", F.raise_error(F.lit("stop")).cast("int"))
    for write in (store.overwrite, store.append):
        with pytest.raises(Exception, match="stop"):
            write("crypto_reports", broken)
        assert _rows(store.read("crypto_reports"), ["id"]) == before
    store.append("crypto_reports", rows.limit(1))
    assert store.read("crypto_reports").count() == len(before) + 1


def test_new_history_ids_are_apart_from_the_stored_ones(spark, sf001, new_store):
    store = new_store("price_history")
    stored = store.read("price_history").agg(F.max("id"), F.count("*")).first()
    jobs.ingest_batch(store, spark.read.parquet(f"{sf001}/landed_responses.parquet").limit(20))
    history = store.read("price_history")
    assert history.count() > stored[1] and history.count() == history.select("id").distinct().count()
    assert history.where(F.col("id") <= stored[0]).count() == stored[1]


def test_ticks_of_any_landing_number_get_ids_of_their_own(spark, new_store):
    store = new_store()
    ticks = _ticks(spark, [("coin", m, "7") for m in range(300)])
    # Landing numbers that start from 0, follow the clock in milliseconds, or are as large as can be.
    first = [0, 1 << 44, 5_000_000_000_000, 1_798_675_200_000, (1 << 63) - 300]
    for start in first:
        landed = ticks.withColumn("seq", F.col("seq") + F.lit(start))
        jobs.append_history(store, landed.where(F.col("seq") % 2 == 0))
        jobs.append_history(store, landed)
    history = store.read("price_history", extras=True)
    assert {r.seq for r in history.collect()} == {start + i for start in first for i in range(300)}
    assert history.count() == history.select("id").distinct().count() == 300 * len(first)


def test_append_report_rerun_reuses_id(new_store):
    store = new_store("crypto_reports", "cryptocurrencies")
    before = store.read("crypto_reports").agg(F.max("id"), F.count("*")).first()
    a = jobs.append_report(store, catalog.AS_OF).collect()
    b = jobs.append_report(store, catalog.AS_OF).collect()
    assert len(a) == len(b) == 1 and a[0].id == b[0].id == before[0] + 1
    assert [tuple(r) for r in store.read("crypto_reports").where(F.col("id") == a[0].id).collect()] == [tuple(a[0])]
    assert store.read("crypto_reports").count() == before[1] + 1


def test_retention_counts_add_up(spark, sf001):
    summary = catalog.prune_report_tables(spark, sf001).collect()
    assert len(summary) == 4
    for r in summary:
        stored = catalog.read_table(spark, sf001, r.table_name).count()
        assert r.rows_kept + r.rows_deleted == stored


def test_ingest_batch_rerun_appends_nothing(spark, sf001, new_store):
    store = new_store("cryptocurrencies")
    responses = catalog.read_table(spark, sf001, "landed_responses")
    state1 = _rows(jobs.ingest_batch(store, responses)["state"], ["id"])
    counts = [store.read(t).count() for t in ("price_history", "rejected_ticks")]
    state2 = _rows(jobs.ingest_batch(store, responses)["state"], ["id"])
    assert state1 == state2 and all(counts)
    assert [store.read(t).count() for t in ("price_history", "rejected_ticks")] == counts


def test_ingest_batch_takes_large_landing_numbers(spark, sf001, new_store):
    responses = catalog.read_table(spark, sf001, "landed_responses")
    large = responses.withColumn("seq", F.col("seq") + F.lit(5_000_000_000_000))
    store, usual = new_store("cryptocurrencies"), new_store("cryptocurrencies")
    expected = _rows(jobs.ingest_batch(usual, responses)["state"], ["id"])
    for batch in (large.where(F.col("seq") % 2 == 0), large):  # the second holds the first one's responses, too
        state = jobs.ingest_batch(store, batch)["state"]
    assert _rows(state, ["id"]) == expected
    history = store.read("price_history")
    assert history.count() == history.select("id").distinct().count() == usual.read("price_history").count()
    assert store.read("rejected_ticks").count() == usual.read("rejected_ticks").count()


@pytest.mark.parametrize("years", [-2100, -1500, 8000])
def test_ingest_batch_takes_times_that_python_has_not(spark, sf001, new_store, years):
    # Fetch times made up for the test, as a broken clock could give them.
    responses = catalog.read_table(spark, sf001, "landed_responses").limit(20)
    odd = responses.withColumn("seq", F.col("seq") + 1_000_000).withColumn(
        "observed_at", F.col("observed_at") + F.make_ym_interval(F.lit(years)))
    both, store = responses.unionByName(odd), new_store()
    for _ in range(2):  # a repeated batch appends nothing
        state = jobs.ingest_batch(store, both)["state"]
        ticks = ingest.accepted_ticks(both)
        assert store.read("price_history").count() == ticks.count() > 0
    newest = ticks.groupBy("id").agg(F.max("observed_at").cast("string"))
    assert _rows(state.select("id", F.col("created_at").cast("string")), ["id"]) == _rows(newest, ["id"])


def test_a_tick_of_one_asset_rewrites_one_bucket(spark, new_store):
    store = new_store("cryptocurrencies")
    before, state = _files(store, "cryptocurrencies"), {r.id: r for r in store.read("cryptocurrencies").collect()}
    assert len(before) == 4
    jobs.upsert_state(store, _ticks(spark, [("aurelia", 1441, "7"), ("aurelia", 1440, "6")]))
    after = _files(store, "cryptocurrencies")
    assert [bucket for bucket in before if before[bucket] != after[bucket]] == [
        str(spark.range(1).select(F.pmod(F.xxhash64(F.lit("aurelia")), F.lit(4))).first()[0])]
    found = {r.id: r for r in store.read("cryptocurrencies").collect()}
    assert found["aurelia"].price_usd == 7 and found["aurelia"].created_at == datetime(2027, 1, 1, 0, 1)
    assert {i: r for i, r in found.items() if i != "aurelia"} == {i: r for i, r in state.items() if i != "aurelia"}
    again = type(store)(spark, store.database, buckets=9)  # a table keeps its number of buckets
    assert again.buckets == 4


@pytest.mark.parametrize("mode", ["static", "dynamic"])  # Spark's default is static
def test_a_rerun_writes_only_its_day(spark, new_store, mode):
    store = new_store(*ANALYSED)
    before = {t: _files(store, t) for t in ("volatility_analysis", "ranking_history", "top_movers")}
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        jobs.run_daily_analysis(store, catalog.AS_OF)
    for name, files in before.items():
        own = "2026-12-01" if name == "top_movers" else "2026-12-31"
        after = _files(store, name)
        assert {part for part in after if after[part] != files.get(part)} == {own}, name


def test_retention_removes_expired_rows_from_the_files(spark, new_store):
    cut = catalog.AS_OF - timedelta(days=30)
    times = [None, cut, cut - timedelta(microseconds=1), cut - timedelta(days=9), catalog.AS_OF]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, timestamp timestamp_ntz")
    for name in ("cryptocurrency_id", "price_usd", "market_cap_usd", "volume_usd_24hr"):
        rows = rows.withColumn(name, F.lit(None))
    store = new_store()
    store.append("price_history", rows)
    before = _files(store, "price_history")
    folder = next(iter(before["2026-12-31"])).rsplit("/", 2)[0]
    assert store.keep_since("price_history", cut) == (3, 2)
    after = _files(store, "price_history")
    assert set(before) - set(after) == {"2026-11-22"}
    assert [part for part in after if after[part] != before[part]] == ["2026-12-01"]
    assert {r.id for r in spark.read.parquet(folder).collect()} == {0, 1, 4}
    assert store.keep_since("price_history", cut) == (3, 0) and _files(store, "price_history") == after


def test_retention_empties_a_boundary_partition(spark, new_store):
    store = new_store("market_sentiment")
    everything = store.read("market_sentiment").count()
    assert store.keep_since("market_sentiment", datetime(2027, 1, 1)) == (
        store.read("market_sentiment").where("analysis_date is null").count(), everything)
    assert store.keep_since("market_sentiment", datetime(2027, 1, 1))[1] == 0


def test_backfill_rerun_changes_nothing(spark, sf001, new_store):
    store = new_store("ranking_history")
    responses = catalog.read_table(spark, sf001, "landed_responses")
    rows = backfill.ranking_snapshots(backfill.daily_snapshots(responses))
    written = backfill.write_rankings(store, rows)
    once = _rows(store.read("ranking_history"), ["id"])
    assert backfill.write_rankings(store, rows) == written == rows.count()
    assert _rows(store.read("ranking_history"), ["id"]) == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_backfill_and_daily_run_keep_each_others_rankings(spark, sf001, new_store):
    responses = catalog.read_table(spark, sf001, "landed_responses")
    rows = backfill.ranking_snapshots(backfill.daily_snapshots(responses)).cache()
    backfilled = rows.where(F.to_date("snapshot_date") == "2026-12-31").count()
    ranked = catalog.ranking_snapshot(spark, sf001).count()
    runs = {"backfill": lambda s: backfill.write_rankings(s, rows),
            "daily": lambda s: jobs.run_daily_analysis(s, catalog.AS_OF)}
    for order in (["backfill", "daily", "backfill"], ["daily", "backfill", "daily"]):
        store = new_store("cryptocurrencies")
        for name in order:
            runs[name](store)
        today = store.read("ranking_history", extras=True).where(F.to_date("snapshot_date") == "2026-12-31")
        assert today.where("backfilled").count() == backfilled > 0
        assert today.where("backfilled is null").count() == ranked > 0
        table = store.read("ranking_history")
        assert table.count() == table.select("id").distinct().count()


def test_append_history_adds_each_tick_once(spark, sf001, new_store):
    store = new_store("price_history")
    stored = store.read("price_history").count()
    ticks = ingest.accepted_ticks(catalog.read_table(spark, sf001, "landed_responses"))
    for _ in range(2):
        jobs.append_history(store, ticks)
        assert store.read("price_history").count() == stored + ticks.count()


def test_a_replay_does_not_undo_a_repair(spark, new_store):
    store = new_store()
    ticks = _ticks(spark, [("a", 0, "1"), ("a", 0, "1"), ("a", 5, "1"), ("b", 0, "1")])
    jobs.upsert_state(store, ticks.where("id = 'a'"))
    jobs.append_history(store, ticks)
    assert jobs.repair_price_history(store) == {"kept": 2, "repeated": 1, "unknown_asset": 1}
    jobs.append_history(store, ticks)
    assert store.read("price_history").count() == 2
    assert jobs.repair_price_history(store) == {"kept": 2}


def test_a_repair_rewrites_only_days_with_faults(spark, new_store):
    store = new_store()
    jobs.upsert_state(store, _ticks(spark, [("a", 0, "1")]))
    jobs.append_history(store, _ticks(spark, [("a", 0, "1"), ("a", 1440, "1"), ("b", 1441, "1"), ("b", 2880, "1")]))
    before = _files(store, "price_history")
    jobs.repair_price_history(store)
    after = _files(store, "price_history")
    assert set(before) - set(after) == {"2027-01-02"}  # nothing was left of it
    assert [part for part in after if after[part] != before[part]] == ["2027-01-01"]


def test_report_header_retention_tells_its_deletions(new_store):
    store = new_store("crypto_reports")
    everything = store.read("crypto_reports").count()
    old = store.read("crypto_reports").where("created_at < timestamp_ntz '2026-12-01'").count()
    assert old and jobs.prune_reports(store, catalog.AS_OF) == (everything - old, old)
    assert store.read("crypto_reports").count() == everything - old
    assert jobs.prune_reports(store, catalog.AS_OF)[1] == 0


def test_maintenance_analyses_the_tables_where_they_lie(spark, new_store):
    store = new_store(*maintenance.REPORT_RETENTION, "crypto_reports")
    kept = {r.table_name: r.rows_kept for r in jobs.run_maintenance(store, catalog.AS_OF).collect()}
    assert len(kept) == 5
    files = {name: _files(store, name) for name in kept}
    jobs.refresh_statistics(store, list(kept))
    for name, rows in kept.items():
        assert _files(store, name) == files[name]
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {store.table(name)}").collect()}
        assert about["Statistics"].endswith(f"{rows} rows") and about["Comment"]


def test_histograms_improve_row_estimates(spark, new_store):
    store = new_store()
    # Most prices are 1; few reach up to 1000.
    rows = _ticks(spark, [("a", i, "1" if i % 50 else str(i + 1)) for i in range(1000)])
    jobs.append_history(store, rows)
    many = "price_usd > 10"

    def estimate():
        plan = spark.table(store.table("price_history")).where(many)._jdf.queryExecution().optimizedPlan()
        return int(plan.stats().rowCount().get())

    right = store.read("price_history").where(many).count()
    with settings(spark, {"spark.sql.cbo.enabled": "true"}):
        spark.sql(f"ANALYZE TABLE {store.table('price_history')} COMPUTE STATISTICS FOR ALL COLUMNS")
        plain = estimate()
        jobs.refresh_statistics(store, ["price_history"])
        better = estimate()
    assert abs(better - right) < 20 < abs(plain - right)


def test_sql_filters_on_the_day_prune_partitions(spark, new_store):
    store = new_store("price_history", "cryptocurrencies")
    listed = {r.table_name: r for r in views.table_list(store).collect()}
    assert len(listed) == 9 and listed["price_history"].partitioned_by == "day"
    assert {name: r.row_count for name, r in listed.items() if r.row_count} == {
        name: store.read(name).count() for name in ("price_history", "cryptocurrencies")}
    chosen = spark.sql(f"SELECT * FROM {store.table('price_history')} WHERE day = DATE'2026-12-30'")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(1 paths)" in plan
    assert chosen.count() == store.read("price_history").where(F.to_date("timestamp") == date(2026, 12, 30)).count() > 0


def test_several_days_reach_the_scan_as_ranges_of_time(spark, sf001, capsys):
    from marketlens.functions.expressions import on_days
    days = [date(2026, 12, d) for d in (30, 31, 3)]
    table = catalog.read_table(spark, sf001, "ranking_history")
    chosen = table.where(on_days("snapshot_date", days))
    assert chosen.count() == table.where(F.to_date("snapshot_date").isin(days)).count() > 0
    chosen.explain()
    pushed = capsys.readouterr().out.split("PushedFilters: [")[1]
    assert pushed.startswith("Or(And(GreaterThanOrEqual(snapshot_date,2026-12-03")

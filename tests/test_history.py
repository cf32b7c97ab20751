"""Jobs over the whole price history, ranking runs and the feed, against results worked out by hand."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal

from marketlens import schemas
from marketlens.operators import history, ingest, trends
from marketlens.plans import jobs
from marketlens.streaming import collector

DAY = datetime(2024, 3, 1)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def polls(spark, rows):
    """(id, asset, price, cap, hours) as price history."""
    return spark.createDataFrame(
        [(i, asset, Decimal(price), None if cap is None else Decimal(cap), None,
          None if hours is None else at(hours)) for i, asset, price, cap, hours in rows], schemas.PRICE_HISTORY)


def assets(spark, symbols):
    names = schemas.CRYPTOCURRENCIES.fieldNames()
    rows = [tuple({"id": i, "symbol": s, "name": i}.get(n) for n in names) for i, s in symbols]
    return spark.createDataFrame(rows, schemas.CRYPTOCURRENCIES)


def test_repair_keeps_each_sound_poll_once(spark, new_store):
    store = new_store()
    store.overwrite("cryptocurrencies", assets(spark, [("a", "A"), ("b", "B")]))
    store.overwrite("price_history", polls(spark, [
        (9, "a", 1, None, 0), (2, "a", 1, None, 0), (3, "a", 1, 5, 0), (4, None, 1, 1, 0), (5, "A", 1, 1, 0),
        (6, "b", 1, 1, None), (7, "b", 1, 1, None), (8, "b", 1, 1, 1), (10, None, 1, 1, None)]))
    faults = {"no_asset": 2, "unknown_asset": 1, "no_time": 2, "repeated": 1}
    assert jobs.repair_price_history(store) == {"kept": 3, **faults}
    for _ in range(2):
        assert sorted(r.id for r in store.read("price_history").collect()) == [2, 3, 8]
        assert {r.id: r.fault for r in store.read("faulty_history").collect()} == {
            4: "no_asset", 5: "unknown_asset", 6: "no_time", 7: "no_time", 9: "repeated", 10: "no_asset"}
        assert jobs.repair_price_history(store) == {"kept": 3}


def test_hourly_market_value_carries_caps_forward(spark):
    rows = polls(spark, [(1, "a", 1, 10, 0.1), (2, "a", 1, 20, 0.9), (3, "b", 1, 60, 2.5), (4, "a", 1, 0, 5),
                         (5, "b", 1, 0, 6), (6, "b", 1, 7, 6), (7, "b", 1, None, 8), (8, None, 1, 9, 8),
                         (9, "b", 1, 0, 9)])
    found = history.hourly_market_value(rows, assets(spark, [("a", "BTC"), ("c", "BTC")])).orderBy("hour").collect()
    assert [tuple(r) for r in found] == [
        (at(0), 1, 20, 100), (at(2), 2, 80, 25), (at(5), 2, 60, 0), (at(6), 2, 7, 0), (at(9), 2, 0, None)]


def test_asset_risk(spark):
    rows = polls(spark, [(1, "a", 5, None, 1), (2, "a", 100, None, 1), (3, "a", 150, None, 30), (4, "a", 75, None, 80),
                         (5, "a", 0, None, 81), (6, "b", 3, None, 0), (7, None, 3, None, 0), (8, "b", 3, None, None)])
    found = {r.cryptocurrency_id: tuple(r)[1:] for r in history.asset_risk(rows).collect()}
    assert found == {"a": (3, -0.25, 0.70710678, 0.5), "b": (1, 0, None, 0)}


def test_weekly_ranking_changes(spark):
    old, new = datetime(2024, 3, 1, 23), datetime(2024, 3, 8, 1)
    rows = [(old, "A", 3), (old, "B", 1), (old, "C", 2), (old, "D", None), (old, "E", 4), (new, "A", 1), (new, "A", 9),
            (new, "B", 2), (new, "C", 2), (new, "D", 5), (new, "F", 3), (datetime(2024, 3, 2), "B", 7),
            (datetime(2024, 2, 20), "B", 8), (None, "G", 1)]
    frame = spark.createDataFrame([(t, s, None, p) for t, s, p in rows],
                                  "snapshot_date timestamp_ntz, symbol string, name string, rank_position int")
    found = {r.symbol: tuple(r)[2:] for r in trends.weekly_ranking_changes(frame).collect()}
    assert found == {"A": (3, 1, 2, "up"), "B": (1, 2, -1, "down"), "C": (2, 2, 0, "stable"),
                     "D": (None, 5, None, None), "E": (4, None, None, "left"), "F": (None, 3, None, "entered")}
    latest = trends.weekly_ranking_changes(frame.where("rank_position = 5 or symbol = 'G'")).collect()
    assert [tuple(r) for r in latest] == [("D", None, None, 5, None, "entered")]
    assert trends.weekly_ranking_changes(frame.where("symbol = 'G'")).isEmpty()


def responses(spark, rows):
    """(seq, minutes, status, body) as landed responses."""
    return spark.createDataFrame([(s, at(m / 60), "/v3/assets", status, body) for s, m, status, body in rows],
                                 "seq long, observed_at timestamp_ntz, endpoint string, status int, body string") \
        .select(*schemas.LANDED_RESPONSES.fieldNames())


def test_collection_gaps(spark):
    some = '{"data": [{"id": "a"}], "timestamp": 1}'
    rows = [(1, -30, 500, None), (2, 1, 200, some), (3, 4, 500, None), (4, 6, 200, '{"data": [ ]}'), (4, 6, 200, '{"data": [ ]}'),
            (5, 12, 200, some[:-5]), (6, 15, 200, '{"data": {"id": "a"}}'), (7, 20, 200, some), (8, 44.9, 200, some),
            (9, 60, 200, None), (10, 41, 200, '{"error": 1}')]
    found = ingest.collection_gaps(responses(spark, rows)).orderBy("gap_start").collect()
    assert [tuple(r) for r in found] == [(at(5 / 60), at(15 / 60), 2, 2), (at(25 / 60), at(40 / 60), 3, 0)]


def test_price_alerts_survive_restarts_and_late_ticks(spark, new_store, workdir):
    def body(**prices):
        return json.dumps({"data": [{"id": i, "symbol": i, "name": i, "priceUsd": p} for i, p in prices.items()]})

    pieces = [[(2, 10, 200, body(a="100", b="100", c="1.1")), (3, 50, 200, body(a="106", b="94.9", c="1.155"))],
              [(4, 70, 200, body(a="0", b="10")), (5, 119, 200, body(a="5", b="11"))],
              # landed late: b did not move that much after all, and c did
              [(1, 5, 200, body(b="95", c="1.0")), (5, 119, 200, body(a="5", b="11"))]]
    landing, checkpoint, store = os.path.join(workdir, "landing"), os.path.join(workdir, "checkpoint"), new_store()
    seen = []
    for i, rows in enumerate(pieces):
        responses(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        collector.stream_price_alerts(spark, os.path.join(landing, "*"), store, checkpoint,
                                      base_path=landing).awaitTermination()
        found = store.read("price_alerts").collect()
        seen.append({(r.id, r.hour): round(r.move_pct, 6) for r in found})
    assert seen[0] == {("a", DAY): 6, ("b", DAY): -5.1}
    assert seen[1] == {**seen[0], ("b", at(1)): 10}
    assert seen[2] == {("a", DAY): 6, ("c", DAY): 15.5, ("b", at(1)): 10}


def test_market_index_is_not_moved_by_its_members_coming_and_going(spark):
    rows = polls(spark, [(1, "a", 10, 100, 1), (2, "b", 1, 300, 2), (3, "c", 5, 50, 3),  # first date
                         (4, "a", 20, 500, 49), (5, "c", 5, 900, 50),  # two days later; b has no reading
                         (6, "b", 3, 1, 73), (7, "a", 10, 1, 74), (8, "x", 9, 999, 73), (9, "c", 0, 9, 74)])
    members = history.index_members(rows, assets(spark, [("a", "A"), ("b", "B"), ("c", "C")]), size=2)
    found = {(r.index_date.day, r.cryptocurrency_id): (r.weight, r.change_pct) for r in members.collect()}
    assert found == {(1, None): (None, None), (3, "a"): (0.25, 100), (3, "b"): (0.75, 0),
                     (4, "c"): (900 / 1400, 0), (4, "a"): (500 / 1400, -50)}
    index = [tuple(r)[1:] for r in history.market_index(members).orderBy("index_date").collect()]
    assert index == [(0, 0, 100), (2, 25, 125), (2, round(-50 * 5 / 14, 8), round(125 * (1 - 5 / 28), 8))]


def test_price_spikes_look_beyond_the_hour(spark):
    rows = polls(spark, [(1, "a", 1, None, 0.1), (2, "a", 3, None, 0.9), (3, "a", 1, None, 30), (9, "a", 3, None, 0.9),
                         (4, "a", 0, None, 31), (5, "a", 1, None, 31.1), (6, "a", 9, None, 32), (7, "b", 9, None, 0)])
    found = {tuple(r)[0]: tuple(r)[4:] for r in history.price_spikes(rows).collect()}
    assert found == {2: (1, 1), 4: (1, 1)}


def stored_classes(spark, rows):
    """(day, symbol, class) as stored volatility rows."""
    return spark.createDataFrame([(i, DAY + timedelta(days=d), s, None, c) for i, (d, s, c) in enumerate(rows)],
                                 "id long, analysis_date timestamp_ntz, symbol string, name string, volatility_category string")


def test_volatility_forecast(spark, sf001):
    rows = [(d, f"S{i}", "high" if i < 3 else "low") for d in range(40) for i in range(30)]
    rows += [(39, "new", "medium"), (39, "odd", "unknown"), (20, "gone", "high")]
    found = {r.symbol: r for r in trends.volatility_forecast(stored_classes(spark, rows)).collect()}
    assert set(found) == {"new", *(f"S{i}" for i in range(30))}
    assert found["S9"].p_low > 0.95 and found["S1"].p_high > 0.8 and found["S1"].forecast_date == (DAY + timedelta(days=40)).date()
    assert all(abs(r.p_high + r.p_medium + r.p_low - 1) < 1e-9 for r in found.values())
    error = trends.forecast_error(spark.read.parquet(f"{sf001}/volatility_analysis.parquet")).first()
    assert 0 < error.error <= 1.02 * error.share_error
    assert trends.volatility_forecast(stored_classes(spark, [(0, "a", "odd")])).isEmpty()

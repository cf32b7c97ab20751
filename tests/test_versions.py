"""Versions of the assets' names and links, against plain Python; all responses here are made up or landed."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

import ingest_reference as ref
from marketlens import schemas
from marketlens.plans import catalog, jobs

FACTS = ("symbol", "name", "max_supply", "explorer")


def _versions(ticks):
    """The versions by their definition, from all accepted ticks at once."""
    polls = {}
    for t in sorted(ticks, key=lambda t: (t["observed_at"], t["seq"], t["pos"])):
        polls.setdefault(t["id"], {})[t["observed_at"]] = tuple(t[c] for c in FACTS)
    out = []
    for asset, seen in polls.items():
        runs = [(next(run)[0], facts) for facts, run in groupby(seen.items(), key=lambda x: x[1])]
        ends = [start for start, _ in runs[1:]] + [None]
        out += [(asset, start, end, *facts) for (start, facts), end in zip(runs, ends)]
    return sorted(out, key=lambda row: row[:2])


def _stored(store):
    return sorted((tuple(row) for row in store.read("asset_versions").collect()), key=lambda row: row[:2])


def _response(seq, at, name, asset="coin"):
    body = {"data": {"id": asset, "rank": "1", "symbol": "C", "name": name, "priceUsd": "1"}}
    return seq, at, f"/v3/assets/{asset}", 200, json.dumps(body)


def test_a_late_response_splits_a_version(spark, new_store):
    start, store = datetime(2026, 12, 1, 22), new_store()
    times = [start + timedelta(hours=i) for i in range(8)]  # across midnight
    landed = lambda rows: spark.createDataFrame(rows, schemas.LANDED_RESPONSES)
    jobs.record_versions(store, landed([_response(i, t, "Old") for i, t in enumerate(times) if i != 3]
                                       + [_response(20, start, "Other", "other")]))
    assert [row[:4] for row in _stored(store)] == [("coin", times[0], None, "C"), ("other", start, None, "C")]
    late = landed([_response(9, times[3], "New")])
    for _ in range(2):  # a repeated batch changes nothing
        jobs.record_versions(store, late)
        assert [(row[1], row[2], row[4]) for row in _stored(store) if row[0] == "coin"] == [
            (times[0], times[3], "Old"), (times[3], times[4], "New"), (times[4], None, "Old")]
    # One that lands later still takes the place of the tick at the same time.
    jobs.record_versions(store, landed([_response(10, times[3], "Old")]))
    assert [row[:3] for row in _stored(store)] == [("coin", times[0], None), ("other", start, None)]
    jobs.record_versions(store, landed([]))
    assert store.read("asset_sightings").count() == 10


def test_versions_from_batches_equal_those_of_one_run(spark, sf001, new_store):
    store = new_store()
    responses = catalog.read_table(spark, sf001, "landed_responses")
    for i in (2, 0, 1):
        jobs.record_versions(store, responses.where(F.col("seq") % 3 == i))
    expected = _versions(ref.accepted(ref.load(sf001)))
    assert _stored(store) == expected and len(expected) > len({row[0] for row in expected})
    assert sorted(map(tuple, catalog.asset_versions(spark, sf001).collect()), key=lambda row: row[:2]) == expected

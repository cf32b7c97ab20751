"""Landed-response parsing, validation and the state upsert.

Checked against the plain-Python reference on the sf0.01 tables and on small
hand-built responses that hit every parsing and rejection rule.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import ingest_reference as ref
from marketlens import schemas
from marketlens.operators import ingest
from marketlens.plans import catalog
from marketlens.sources import landed


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(got, expected):
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def _asset(i, **over):
    # Made-up asset object for the tests, fields as the feed sends them.
    a = {"id": f"coin-{i}", "rank": str(i), "symbol": f"C{i}", "name": f"Coin {i}",
         "supply": "1000.5", "maxSupply": None, "marketCapUsd": "5000.125",
         "volumeUsd24Hr": "100.005", "priceUsd": "5.123456785", "changePercent24Hr": "1.23455",
         "vwap24Hr": "5.1", "explorer": f"https://scan.example/{i}"}
    a.update(over)
    return a


def _body(assets):
    return json.dumps({"data": assets, "timestamp": 1})


T0 = datetime(2026, 12, 31, 10, 0, 0)


def _responses(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


@pytest.fixture(scope="module")
def hand_rows():
    """Made-up landed responses covering the dirty cases of the feed."""
    number_body = ('{"data": [{"id": "num", "rank": 3, "symbol": "NUM", "name": "Numbers",'
                   ' "supply": 120400000.0, "priceUsd": 0.027124313356794102,'
                   ' "marketCapUsd": 0, "changePercent24Hr": -5.00005, "extra": {"k": 1}}]}')
    return [
        (1, T0, "/v3/assets?limit=10", 200, _body([
            _asset(1), _asset(2, priceUsd=" 7.5 "), _asset(3, priceUsd=""),
            _asset(4, priceUsd="abc"), _asset(5, supply="1e12"), _asset(6, rank="12.5"),
            _asset(7, symbol="S" * 21), _asset(8, priceUsd="NaN"), _asset(9, priceUsd="1,234.50"),
            _asset(10, id=None), _asset(11, rank=""), _asset(12, name="Café 漢")])),
        (1, T0, "/v3/assets?limit=10", 200, _body([_asset(1)])),  # same seq: a copy
        (2, T0.replace(hour=11), "/v3/assets/coin-1", 200,
         json.dumps({"data": _asset(1, priceUsd="9.9", marketCapUsd=None)})),
        (3, T0.replace(hour=9), "/v3/assets?limit=2", 200,  # lands late, observed earlier
         _body([_asset(1, priceUsd="1.0"), _asset(2, priceUsd="2.0")])),
        (4, T0, "/v3/assets?limit=2", 500, '{"error":"upstream unavailable"}'),
        (5, T0, "/v3/assets?limit=2", 503, None),
        (6, T0, "/v3/assets?limit=2", 200, '{"data":[{"id":"cut","rank":"1","sym'),
        (7, T0, "/v3/assets?limit=2", 200, '{"error":"invalid api key"}'),
        (8, T0, "/v3/assets?limit=2", 200, number_body),
        (9, T0.replace(hour=12), "/v3/assets?limit=3", 200,
         _body([_asset(13, priceUsd="1"), _asset(13, priceUsd="2")])),  # same asset twice
    ]


def test_scan_keeps_literal_text(spark, hand_rows):
    raw = landed.scan_asset_list(_responses(spark, hand_rows), limit=None) \
        .where("id = 'num'").collect()[0]
    assert raw["supply"] == "120400000.0"
    assert raw["priceUsd"] == "0.027124313356794102"
    assert raw["marketCapUsd"] == "0"
    assert raw["maxSupply"] is None


def test_hand_rows_match_reference(spark, hand_rows):
    responses = _responses(spark, hand_rows)
    rows = ref.dedupe([dict(zip(schemas.LANDED_RESPONSES.fieldNames(), r)) for r in hand_rows])
    got = [tuple(r) for r in ingest.landed_ticks(responses).collect()]
    _same(got, ref.validated(rows))


def test_rejection_reasons(spark, hand_rows):
    v = {(r["seq"], r["pos"]): r["reject_reason"]
         for r in ingest.landed_ticks(_responses(spark, hand_rows)).collect()}
    assert v[(1, 0)] is None and v[(1, 1)] is None and v[(1, 10)] is None
    assert v[(1, 2)] == "null_price"
    assert v[(1, 3)] == "null_price"
    assert v[(1, 4)] == "bad_number"
    assert v[(1, 5)] == "bad_rank"
    assert v[(1, 6)] == "symbol_too_long"
    assert v[(1, 9)] == "null_id"
    assert (6, 0) not in v and (4, 0) not in v and (7, 0) not in v


def test_numbers_round_half_away_from_zero(spark, hand_rows):
    rows = ingest.landed_ticks(_responses(spark, hand_rows)).collect()
    t = {r["id"]: r for r in rows if r["seq"] in (1, 8)}
    assert t["coin-1"]["price_usd"] == Decimal("5.12345679")
    assert t["coin-1"]["change_percent_24hr"] == Decimal("1.2346")
    assert t["coin-1"]["volume_usd_24hr"] == Decimal("100.01")
    assert t["coin-2"]["price_usd"] == Decimal("7.50000000")
    assert t["num"]["market_cap_usd"] == Decimal("0.00")
    assert t["num"]["change_percent_24hr"] == Decimal("-5.0001")
    assert t["coin-12"]["name"] == "Café 漢"


def test_accepted_plus_rejected_is_total(spark, hand_rows):
    validated = ingest.landed_ticks(_responses(spark, hand_rows))
    s = ingest.ingest_summary(validated).collect()[0]
    acc, rej = ingest.split_validated(validated)
    assert s["stored"] + s["errors"] == s["total_ticks"] == validated.count()
    assert acc.count() == s["stored"] and rej.count() == s["errors"]


def test_upsert_latest_tick_wins_and_nulls_overwrite(spark, hand_rows):
    responses = _responses(spark, hand_rows)
    empty = spark.createDataFrame([], schemas.CRYPTOCURRENCIES)
    state = {r["id"]: r for r in
             ingest.upsert_assets(empty, ingest.accepted_ticks(responses)).collect()}
    # seq 2 (11:00) beats seq 1 (10:00) and the late seq 3 (09:00); its NULL cap overwrites
    assert state["coin-1"]["price_usd"] == Decimal("9.90000000")
    assert state["coin-1"]["market_cap_usd"] is None
    # seq 3 lands after seq 1 but was observed earlier: it does not replace it
    assert state["coin-2"]["price_usd"] == Decimal("7.50000000")
    # the same asset twice in one response: the later position wins
    assert state["coin-13"]["price_usd"] == Decimal("2.00000000")


def test_stored_newer_row_is_kept(spark, hand_rows):
    stored = spark.createDataFrame(
        [("coin-1", 1, "C1", "Coin 1", None, None, None, None, Decimal("42"), None, None, None,
          datetime(2027, 1, 1))], schemas.CRYPTOCURRENCIES)
    state = {r["id"]: r for r in ingest.upsert_assets(
        stored, ingest.accepted_ticks(_responses(spark, hand_rows))).collect()}
    assert state["coin-1"]["price_usd"] == Decimal("42.00000000")


def test_ingesting_in_pieces_equals_at_once(spark, hand_rows):
    ordered = sorted(hand_rows, key=lambda r: r[1])
    first, second = ordered[:5], ordered[5:]
    empty = spark.createDataFrame([], schemas.CRYPTOCURRENCIES)
    whole = ingest.upsert_assets(empty, ingest.accepted_ticks(_responses(spark, hand_rows)))
    step = ingest.upsert_assets(empty, ingest.accepted_ticks(_responses(spark, first)))
    step = ingest.upsert_assets(step, ingest.accepted_ticks(_responses(spark, second)))
    _same([tuple(r) for r in step.collect()], [tuple(r) for r in whole.collect()])


def test_sf001_matches_reference(spark, sf001):
    rows = ref.load(sf001)
    _same([tuple(r) for r in catalog.validate_assets(spark, sf001).collect()], ref.validated(rows))
    stored = {r["id"]: r for r in pq.read_table(f"{sf001}/cryptocurrencies.parquet").to_pylist()}
    _same([tuple(r) for r in catalog.upsert_assets(spark, sf001).collect()],
          ref.upsert(stored, ref.accepted(rows)))
    snaps = ref.latest_by(ref.accepted(rows), lambda t: (t["observed_at"].date(), t["id"]))
    _same([tuple(r) for r in catalog.daily_asset_snapshots(spark, sf001).collect()],
          [(k[0],) + tuple(t[c] for c in ref.COLUMNS[3:]) + (t["observed_at"],)
           for k, t in snaps.items()])
    raw = [(s, o, p, *[ref.text(a.get(f)) for f in ref.FIELDS])
           for s, o, p, a in ref.elements(rows, objects=False) if p < 10]
    _same([tuple(r) for r in catalog.scan_asset_list(spark, sf001).collect()], raw)


def test_feed_quality(spark, hand_rows):
    r = ingest.feed_quality(_responses(spark, hand_rows)).collect()
    assert len(r) == 1
    rows = ref.dedupe([dict(zip(schemas.LANDED_RESPONSES.fieldNames(), x)) for x in hand_rows])
    validated = ref.validated(rows)
    q = r[0]
    assert (q.responses, q.failed, q.no_data) == (9, 2, 2)
    assert q.ticks == len(validated) == 18
    assert q.rejected == sum(v[-1] is not None for v in validated)


def test_fields_keep_their_text(spark):
    """Bodies made up for the test."""
    from marketlens.sources import landed
    body = '{"data": {"id": "x", "rank": 1.50, "symbol": {"k": 1, "l": ["2", -3e5]}, "name": "a 7 \\"8\\"", "supply": [1]}}'
    rows = spark.createDataFrame([(1, None, "asset", 200, body)],
                                 "seq long, observed_at timestamp_ntz, endpoint string, status int, body string")
    row = landed.scan_asset_by_id(rows, "x").first()
    assert (row["rank"], row.symbol, row.name, row.supply) == ("1.50", '{"k":1,"l":["2",-3e5]}', 'a 7 "8"', "[1]")

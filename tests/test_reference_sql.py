"""Every job with reference SQL returns exactly the rows, columns and types of it."""

from __future__ import annotations

import duckdb
import pytest

from marketlens.plans import catalog

TABLES = ["landed_responses", "cryptocurrencies", "price_history", "ranking_history",
          "volatility_analysis", "top_movers", "market_sentiment", "daily_performance",
          "crypto_reports"]
SPARK_TO_DUCKDB = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR",
                   "timestamp_ntz": "TIMESTAMP", "date": "DATE", "double": "DOUBLE"}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(catalog.reference_sql()))
def test_job_equals_reference_sql(spark, sf001, duck, name):
    df = getattr(catalog, name)(spark, sf001)
    res = duck.execute(catalog.reference_sql()[name])
    assert df.columns == [d[0] for d in res.description]
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString().upper())
                   for f in df.schema.fields]
    assert spark_types == [str(d[1]) for d in res.description]
    got = sorted((_norm(r) for r in df.collect()), key=_key)
    expected = sorted((_norm(r) for r in res.fetchall()), key=_key)
    assert got == expected

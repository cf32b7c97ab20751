"""Plan shape: no Python evaluation, filters reach the scan, top-k without a full sort."""

from __future__ import annotations

import pytest

from marketlens.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_assets", "market_summary", "sentiment_snapshot",
                                  "validate_assets", "upsert_assets", "weekly_trends",
                                  "price_volatility", "performance_buckets"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filter_pushed_to_scan(spark, sf001):
    plan = _plan(catalog.symbol_price_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan


def test_status_filter_pushed_to_scan(spark, sf001):
    plan = _plan(catalog.scan_asset_list(spark, sf001))
    assert "EqualTo(status,200)" in plan


def test_top_k_has_no_full_sort(spark, sf001):
    plan = _plan(catalog.top_by_volume(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scratch_folders_keep_their_depth_in_long_sessions(spark):
    from marketlens import scratch_dir

    paths = [scratch_dir(spark, "x") for _ in range(200)]
    assert len(set(paths)) == 200
    assert {path.count("/") for path in paths} == {paths[0].count("/")}

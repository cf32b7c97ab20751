"""Property checks of the daily-analysis operators on generated asset rows.

Rows are made up for the test: changes are drawn from the exact thresholds
(0, +-3, +-5, +-10), values just beside them, other values and NULL, so every
branch and tie is exercised. Each operator is compared with a plain-Python
computation of its rule.
"""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.functions.expressions import ts_lit
from marketlens.operators import analysis

AS_OF = datetime(2026, 12, 31, 23, 59, 59, 999999)
EDGES = ["0", "3", "-3", "5", "-5", "10", "-10", "3.0001", "-5.0001", "10.0001", "0.0001",
         "-0.0001", "7.5", "-12.25"]

changes = st.one_of(st.none(), st.sampled_from(EDGES).map(Decimal),
                    st.decimals(min_value=-50, max_value=50, places=4))
volumes = st.one_of(st.none(), st.decimals(min_value=0, max_value=10**9, places=2))
rows_strategy = st.lists(st.tuples(changes, volumes), min_size=0, max_size=25)


def _frame(spark, rows):
    # Made-up assets: ids a0.., symbols S0.., one row per generated pair.
    data = [(f"a{i}", i + 1, f"S{i}", f"Name {i}", None, None, Decimal("1.00"), v, Decimal("1"),
             c, None, None, AS_OF) for i, (c, v) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CRYPTOCURRENCIES)


def _round(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows_strategy)
def test_sentiment_matches_rule(spark, rows):
    r = analysis.sentiment(_frame(spark, rows), ts_lit(AS_OF)).collect()[0]
    known = [c for c, _ in rows if c is not None]
    up = sum(c > 0 for c in known)
    down = sum(c < 0 for c in known)
    total = len(rows)
    ratio = _round(Decimal(100 * up) / total, 2) if total else Decimal("0.00")
    assert (r.total_analyzed, r.assets_up, r.assets_down) == (total, up, down)
    assert r.assets_stable == total - up - down
    assert r.positive_ratio == ratio
    label = "optimistic" if ratio > 60 else "neutral" if ratio > 40 else "pessimistic"
    assert r.sentiment_score == label
    if known:
        assert r.avg_volatility == _round(sum(abs(c) for c in known) / len(known), 4)
        assert r.max_volatility == max(abs(c) for c in known)
    else:
        assert r.avg_volatility is None and r.max_volatility is None


@SETTINGS
@given(rows_strategy)
def test_performance_matches_rule(spark, rows):
    r = analysis.performance(_frame(spark, rows), ts_lit(AS_OF)).collect()[0]
    known = [(c, v, i) for i, (c, v) in enumerate(rows) if c is not None]
    assert r.total_gainers == sum(c > 5 for c, _, _ in known)
    assert r.total_losers == sum(c < -5 for c, _, _ in known)
    assert r.total_stable == sum(-5 <= c <= 5 for c, _, _ in known)
    if known:
        best = min(known, key=lambda k: (-k[0], f"a{k[2]}"))
        worst = min(known, key=lambda k: (k[0], f"a{k[2]}"))
        assert (r.biggest_gainer_symbol, r.biggest_gainer_change) == (f"S{best[2]}", best[0])
        assert (r.biggest_loser_symbol, r.biggest_loser_change) == (f"S{worst[2]}", worst[0])
        assert r.market_cap_change == _round(sum(c for c, _, _ in known) / len(known), 4)
        vols = [v for _, v, _ in known if v is not None]
        assert r.avg_volume == (_round(sum(vols) / len(vols), 2) if vols else None)
    else:
        assert r.biggest_gainer_symbol is None and r.market_cap_change is None


@SETTINGS
@given(rows_strategy)
def test_volatility_and_movers_match_rule(spark, rows):
    df = _frame(spark, rows)
    classes = {r.id: r for r in analysis.volatility_classes(df, ts_lit(AS_OF)).collect()}
    for i, (c, _) in enumerate(rows):
        a = abs(c) if c is not None else Decimal(0)
        expected = "high" if a > 10 else "medium" if a > 3 else "low"
        assert classes[f"a{i}"].volatility_category == expected
        assert classes[f"a{i}"].abs_change == a
    movers = analysis.top_movers(df, ts_lit(AS_OF), k=5).collect()
    for side, sign in (("gainer", 1), ("loser", -1)):
        pool = sorted(((abs(c), f"a{i}") for i, (c, _) in enumerate(rows)
                       if c is not None and c * sign > 0), key=lambda k: (-k[0], k[1]))
        got = sorted((m for m in movers if m.movement_type == side), key=lambda m: m.rank_position)
        assert [m.id for m in got] == [k[1] for k in pool[:5]]
        assert [m.rank_position for m in got] == list(range(1, len(got) + 1))

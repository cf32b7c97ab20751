"""Small builders for the reference SQL kept beside the jobs.

The reference SQL is written for DuckDB over the stored tables registered
under their own names, with the standard reporting instant. Means there are
exact: the decimal sum is scaled to an integer and divided with rounding
half away from zero, so they equal the Spark results digit for digit.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-12-31 23:59:59.999999'"
TODAY = "TIMESTAMP '2026-12-31 00:00:00'"


def exact_mean(col: str, in_scale: int, out_scale: int, dtype: str) -> str:
    """Mean of ``col`` (a decimal with ``in_scale`` digits), half away from zero."""
    n = f"count({col})"
    big = f"(sum({col})::DECIMAL(38,{in_scale}) * {10 ** in_scale})::HUGEINT"
    up = 10 ** max(out_scale - in_scale, 0)
    down = 10 ** max(in_scale - out_scale, 0)
    q = (f"sign({big}) * ((abs({big}) * {up} * 2 + {n} * {down}) // ({n} * {down} * 2))")
    unit = "1" if out_scale == 0 else "0." + "0" * (out_scale - 1) + "1"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE "
            f"(({q})::DECIMAL(38,0) * {unit})::{dtype} END")


def half_up(col: str, scale: int, dtype: str) -> str:
    """Round a decimal half away from zero (DuckDB's ``round`` on decimals)."""
    return f"round({col}, {scale})::{dtype}"

"""Column expressions shared by the operators.

Every function returns a ``Column`` built from Spark's built-in expressions,
so plans stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast(T.DateType())


def midnight(as_of: datetime) -> datetime:
    """Midnight that starts the day of ``as_of``."""
    return datetime(as_of.year, as_of.month, as_of.day)


def day_range(as_of: datetime) -> tuple[datetime, datetime]:
    """[midnight, next midnight) of the day of ``as_of``."""
    start = midnight(as_of)
    return start, start + timedelta(days=1)


def on_days(column: str, days: Iterable[date]) -> Column:
    """Whether a time falls on one of ``days``.

    Days in a row form one range of the column itself, which a Parquet scan can use to
    skip data; a date taken from the column can't.
    """
    ranges: list[list[date]] = []
    for day in sorted(set(days)):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    found = F.lit(False)
    for first, end in ranges:
        found = found | ((F.col(column) >= ts_lit(midnight(first))) & (F.col(column) < ts_lit(midnight(end))))
    return found


def days_before_midnight(as_of: datetime, days: int) -> datetime:
    return midnight(as_of) - timedelta(days=days)


def period_start(column: str, length: str) -> Column:
    """Start of the period of the clock, such as ``1 hour``, that a time falls in."""
    return F.window(column, length).getField("start")


def half_up(col: Column | str, scale: int, dtype: T.DecimalType | None = None) -> Column:
    """Round half away from zero (decimal ``round``), optionally cast to ``dtype``."""
    out = F.round(F.col(col) if isinstance(col, str) else col, scale)
    return out.cast(dtype) if dtype is not None else out


def half_even(col: Column | str, scale: int, dtype: T.DecimalType | None = None) -> Column:
    """Round half to even (decimal ``bround``), optionally cast to ``dtype``."""
    out = F.bround(F.col(col) if isinstance(col, str) else col, scale)
    return out.cast(dtype) if dtype is not None else out


def exact_mean(value: Column | str, scale: int, dtype: T.DecimalType,
               sum_type: T.DecimalType | None = None) -> Column:
    """Mean of the non-NULL values, rounded once, half away from zero.

    Spark's ``avg`` of a decimal keeps only four extra digits, so rounding it
    again can be off by one unit. Dividing the exact sum by the count keeps
    enough digits. ``sum_type`` narrows a very wide sum first so that the
    quotient keeps at least ``scale`` digits.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v)
    if sum_type is not None:
        total = total.cast(sum_type)
    count = F.count(v).cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(total, count), scale).cast(dtype)


def mean_above(value: Column | str, threshold: float | int) -> Column:
    """``mean(value) > threshold`` decided exactly on the sum and count."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v) > F.lit(threshold) * F.count(v)


def direction(change: Column | str) -> Column:
    """'UP' above 0, 'DOWN' below 0, otherwise 'STABLE' (zero or NULL)."""
    c = F.col(change) if isinstance(change, str) else change
    return F.when(c > 0, "UP").when(c < 0, "DOWN").otherwise("STABLE")


def volatility_category(abs_change: Column | str) -> Column:
    """'high' above 10, 'medium' above 3, otherwise 'low' (NULL too)."""
    a = F.col(abs_change) if isinstance(abs_change, str) else abs_change
    return F.when(a > 10, "high").when(a > 3, "medium").otherwise("low")


def sentiment_label(ratio: Column) -> Column:
    """'optimistic' above 60 percent, 'neutral' above 40, else 'pessimistic'."""
    return F.when(ratio > 60, "optimistic").when(ratio > 40, "neutral").otherwise("pessimistic")


def correlation_strength(value: Column) -> Column:
    """'strong' above 0.7 in magnitude, 'moderate' above 0.3, else 'weak' (NULL too)."""
    a = F.abs(value)
    return F.when(a > 0.7, "strong").when(a > 0.3, "moderate").otherwise("weak")


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation that is NULL, not an error, for constant series.

    Only pairs where both values are present count. Fewer than two pairs or a
    zero variance gives NULL.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xd = F.when(both, xc.cast("double"))
    yd = F.when(both, yc.cast("double"))
    return F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd))

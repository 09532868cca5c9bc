"""Exact rounding helpers.

Answers are rounded to two decimals with halves away from zero, from the exact value.
Doubles would round 2.675 down, so means are taken over decimals and percentages are
computed in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(24,10)"


def mean2(c: Column) -> Column:
    """Mean of a double column, skipping NULLs, rounded half-up to 2 decimals, as double.

    The values are summed as decimals, so the result does not depend on summation order. If one is
    too large for that (10^14 and more), all are summed as doubles.
    """
    exact = c.try_cast(_DEC)
    return F.when(F.count(exact) == F.count(c), F.round(F.avg(exact), 2).cast("double")).otherwise(
        F.round(F.avg(c), 2))


def pct2(numer: Column, denom: Column) -> Column:
    """100 * numer / denom for non-negative integers, rounded half-up to 2 decimals.

    Computed as floor((20000 n + d) / 2d) hundredths, exactly; NULL when denom is 0.
    """
    n = numer.cast("long")
    d = denom.cast("long")
    hundredths = F.call_function("div", F.lit(20000) * n + d, F.lit(2) * d)
    return F.when(d > 0, hundredths / F.lit(100.0))


def fmt2(c: Column) -> Column:
    """Text with exactly two decimals for a value already rounded to 2 places; values of 10^36 and
    more keep the form of a double."""
    return F.coalesce(c.try_cast("decimal(38,2)").cast("string"), c.cast("string"))

"""Carry a caller's rows through a step whose own columns might share their names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "input_row"


def pack(df: DataFrame, *, without: str | None = None, **columns: Column) -> DataFrame:
    """The input row, less one column if named, as one struct column next to new columns."""
    whole = F.struct(*[df[f"`{c}`"] for c in df.columns if c != without]).alias(ROW)
    return df.select(whole, *[c.alias(name) for name, c in columns.items()])


def unpack(df: DataFrame) -> DataFrame:
    """The input rows alone, with their columns in their order."""
    return df.select(f"{ROW}.*")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def spread_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, and twice as many at most, spread over the table by a hash of ``key``:
    the same ones each time. All rows of a smaller table."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows)

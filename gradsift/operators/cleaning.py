"""Column cleaning: white space, missing-value sentinels, recoding, casts, charsets and
the mapping of loose records onto the typed applicants columns.

All of it is built-in Spark expressions; recoders that only look at a column's value
run on its distinct values, so their cost follows the vocabulary, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.dates import normalize_date_text, parse_month_day_year
from gradsift.functions.text import (WHITESPACE_CLASS, clean_text, collapse_ws, strip_cp1252,
                                     strip_ws)

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def normalize_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes ''; white space runs become one space; ends are stripped."""
    return df.withColumns({c: clean_text(F.col(c)) for c in cols})


def first_present(candidates: Sequence[Column], sentinel: str = P.MISSING_SENTINEL) -> Column:
    """The first candidate that is not NULL, '' or exactly the sentinel, else ''."""
    usable = [F.when(c.isNotNull() & (c != "") & (c != sentinel), c) for c in candidates]
    return F.coalesce(*usable, F.lit(""))


def blank_sentinel(c: Column, sentinel: str = P.MISSING_SENTINEL) -> Column:
    """Clean white space, then blank the sentinel in any case."""
    cleaned = clean_text(c)
    return F.when(F.lower(cleaned) == sentinel.lower(), F.lit("")).otherwise(cleaned)


def resolve_missing(candidates: Sequence[Column], sentinel: str = P.MISSING_SENTINEL) -> Column:
    return blank_sentinel(first_present(candidates, sentinel), sentinel)


def recode(c: Column, rules=P.ORIGIN_RULES) -> Column:
    """Ordered substring rules on the lower-cased value; no rule keeps the value."""
    low = F.lower(c)
    out = None
    for needles, result in rules:
        test = low.contains(needles[0])
        for n in needles[1:]:
            test = test | low.contains(n)
        out = F.when(test, F.lit(result)) if out is None else out.when(test, F.lit(result))
    return out.otherwise(c)


def recode_values(df: DataFrame, col: str, rules, out_col: str) -> DataFrame:
    """One row per distinct raw value with its recoded form."""
    return (df.select(F.col(col).alias("raw_value")).distinct()
              .select("raw_value", recode(F.col("raw_value"), rules).alias(out_col)))


def normalize_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct raw date texts of several columns and their long-form rewrite."""
    values = F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_value")
    return (df.select(values).where(F.col("raw_value").isNotNull()).distinct()
              .select("raw_value", normalize_date_text(F.col("raw_value")).alias("normalized")))


def lenient_double(c: Column) -> Column:
    """A stripped decimal number as double; anything else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def cast_lenient(df: DataFrame, doubles: Sequence[str] = P.DOUBLE_COLUMNS,
                 dates: Sequence[str] = ("date_added",)) -> DataFrame:
    return df.withColumns({**{c: lenient_double(F.col(c)) for c in doubles},
                           **{c: parse_month_day_year(F.col(c)) for c in dates}})


def strip_charset(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete characters Windows-1252 cannot encode; NULL stays NULL."""
    return df.withColumns({c: strip_cp1252(F.col(c)) for c in cols})


def compose_entity_text(program: Column, university: Column) -> Column:
    """``program, university`` when both are non-empty, else whichever is, else ''."""
    p = strip_ws(F.coalesce(program, F.lit("")))
    u = strip_ws(F.coalesce(university, F.lit("")))
    return (F.when((p != "") & (u != ""), F.concat(p, F.lit(", "), u))
             .when(p != "", p).otherwise(u))


__all__ = ["WHITESPACE_CLASS", "collapse_ws", "normalize_whitespace", "resolve_missing",
           "recode", "recode_values", "normalize_dates", "cast_lenient", "strip_charset",
           "compose_entity_text", "lenient_double", "first_present", "blank_sentinel"]

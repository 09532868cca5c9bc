"""Mapping loose records (``map<string,string>``) onto typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.dates import parse_month_day_year
from gradsift.functions.text import strip_cp1252, strip_ws
from gradsift.operators.cleaning import lenient_double


def pick(record: Column, keys: Sequence[str]) -> Column:
    """The first key (case-sensitive) whose value is neither NULL nor ''; values are
    cleaned of non-Windows-1252 characters first and are not trimmed."""
    vals = [F.nullif(strip_cp1252(F.try_element_at(record, F.lit(k))), F.lit("")) for k in keys]
    return F.coalesce(*vals)


def _full_month_date(c: Column) -> Column:
    """``Month d, yyyy`` with the full month name only (the loader's format)."""
    return parse_month_day_year(c, abbreviated=False)


def conform_records(df: DataFrame, record_col: str = "record",
                    aliases=P.APPLICANT_ALIASES, keep: Sequence[str] = (),
                    abbreviated_months: bool = False) -> DataFrame:
    """The typed applicants columns from loose records.

    Order per column: charset cleaning, alias pick, then a lenient cast (doubles for the
    scores, a date for ``date_added``). A bad first alias therefore gives NULL rather
    than falling through to the next alias.
    """
    rec = F.col(record_col)
    cols = []
    for name, keys in aliases:
        v = pick(rec, keys)
        if name in P.DOUBLE_COLUMNS:
            v = lenient_double(v)
        elif name == "date_added":
            v = parse_month_day_year(v) if abbreviated_months else _full_month_date(v)
        cols.append(v.alias(name))
    return df.select(*keep, *cols)


def loose_key(c: Column) -> Column:
    """A key compared loosely: lower case with everything but a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def loose_value(record: Column, aliases: Sequence[str]) -> Column:
    """The first alias with a non-blank stripped value, else ''.

    Keys are compared loosely; when several keys collide, the last one wins.
    """
    entries = F.map_entries(record)
    vals = []
    for a in aliases:
        want = loose_key(F.lit(a))
        hits = F.filter(entries, lambda e: loose_key(e["key"]) == want)
        v = strip_ws(F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], F.lit("")))
        vals.append(F.when(v != "", v))
    return F.coalesce(*vals, F.lit(""))


def resolve_loose_keys(df: DataFrame, record_col: str = "record",
                       program_keys=P.LOOSE_PROGRAM_KEYS,
                       university_keys=P.LOOSE_UNIVERSITY_KEYS,
                       combined_keys=P.LOOSE_COMBINED_KEYS) -> DataFrame:
    """Adds program, university and combined text found under loosely matched keys."""
    rec = F.col(record_col)
    return df.withColumns({
        "program": loose_value(rec, program_keys),
        "university": loose_value(rec, university_keys),
        "combined_text": loose_value(rec, combined_keys),
    })


def entity_text(program: Column, university: Column, combined: Column) -> Column:
    """``program, university`` when both exist; else the combined text; else either."""
    return (F.when((program != "") & (university != ""),
                   F.concat(program, F.lit(", "), university))
             .when(combined != "", combined)
             .when(program != "", program)
             .otherwise(university))

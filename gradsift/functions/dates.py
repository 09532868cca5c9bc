"""Lenient date reading and rewriting, as built-in expressions.

Dates arrive as ``Month d, yyyy`` (full or three-letter month names, any case), as
``NN/NN/NNNN`` (day first or month first), or as free text. Parsing goes through an ISO
string and ``try_to_date``, which rejects impossible days such as 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradsift.functions.text import WHITESPACE_CLASS, collapse_ws

# English month names and their three-letter abbreviations.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december")

_WS = WHITESPACE_CLASS + "+"
_MONTH_DAY_YEAR = r"^([A-Za-z]+)" + _WS + r"(\d{1,2})," + _WS + r"(\d{4})$"
_SLASH = r"^(\d{2})/(\d{2})/(\d{4})$"


def _month_number(name: Column, abbreviated: bool) -> Column:
    keys = [m[:3] if abbreviated else m for m in MONTHS]
    lookup = F.create_map(*[x for i, k in enumerate(keys) for x in (F.lit(k), F.lit(i + 1))])
    return lookup[F.lower(name)]


def _iso_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m.cast("string"), 2, "0"), F.lpad(d.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_month_day_year(c: Column, abbreviated: bool = True) -> Column:
    """``Month d, yyyy`` with the full month name, else (when ``abbreviated``) the
    three-letter abbreviation; else NULL."""
    name = F.regexp_extract(c, _MONTH_DAY_YEAR, 1)
    day = F.regexp_extract(c, _MONTH_DAY_YEAR, 2)
    year = F.regexp_extract(c, _MONTH_DAY_YEAR, 3)
    ok = c.rlike(_MONTH_DAY_YEAR)
    full = _iso_date(year, _month_number(name, False), day)
    short = _iso_date(year, _month_number(name, True), day)
    return F.when(ok, F.coalesce(full, short) if abbreviated else full)


def parse_slash_date(c: Column) -> Column:
    """``NN/NN/NNNN`` read day first when valid, else month first; else NULL."""
    a = F.regexp_extract(c, _SLASH, 1)
    b = F.regexp_extract(c, _SLASH, 2)
    y = F.regexp_extract(c, _SLASH, 3)
    return F.when(c.rlike(_SLASH), F.coalesce(_iso_date(y, b, a), _iso_date(y, a, b)))


def long_form(d: Column) -> Column:
    """A date written as ``June 07, 2026``."""
    return F.date_format(d, "MMMM dd, yyyy")


def normalize_date_text(c: Column) -> Column:
    """Readable slash or month-name dates in long form; any other text unchanged."""
    parsed = F.coalesce(parse_slash_date(c), parse_month_day_year(c))
    return F.coalesce(long_form(parsed), c)


def parse_added_date(c: Column) -> Column:
    """The scraped ``date_added`` text as a date, after white space cleaning."""
    return parse_month_day_year(collapse_ws(c))

"""String cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.split()/re \s treats as white space: ASCII controls
# \t \n \v \f \r, the information separators U+001C-U+001F, space, NEL, no-break space,
# Ogham space mark, the U+2000-U+200A spaces, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Characters that the Windows-1252 code page maps into its 0x80-0x9F byte range: euro sign,
# single low quote, f with hook, double low quote, ellipsis, dagger, double dagger, modifier
# circumflex, per mille, S caron, single left angle quote, OE ligature, Z caron, left and
# right single quotes, left and right double quotes, bullet, en dash, em dash, small tilde,
# trade mark, s caron, single right angle quote, oe ligature, z caron, Y diaeresis.
CP1252_EXTRA = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"

# Two ranges decide on ASCII and Latin-1 characters; only others are looked up among the 27 above.
_NOT_CP1252 = "[\\x{80}-\\x{9F}\\x{100}-\\x{10FFFF}&&[^" + CP1252_EXTRA + "]]"


def collapse_ws(c: Column) -> Column:
    """Runs of white space become one space; both ends are stripped. NULL stays NULL."""
    return F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


def clean_text(c: Column) -> Column:
    """NULL becomes ''; white space runs collapse to one space; ends are stripped."""
    return collapse_ws(F.coalesce(c, F.lit("")))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space only (like Python's str.strip())."""
    return F.regexp_replace(c, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def strip_cp1252(c: Column) -> Column:
    """Delete every character that Windows-1252 cannot encode."""
    return F.regexp_replace(c, _NOT_CP1252, "")


def title_case(c: Column) -> Column:
    """Python-style title case: a letter is upper case after a non-letter, else lower case.

    Spark's ``initcap`` only capitalizes after spaces, so the text is cut into runs of
    letters and non-letters and each letter run is capitalized on its own.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r))
    return F.array_join(fixed, "")


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive substring test; NULL input gives NULL (fails a filter)."""
    return F.lower(c).contains(needle.lower())


def contains_any_ci(c: Column, needles: Iterable[str]) -> Column:
    tests = [contains_ci(c, n) for n in needles]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def starts_with_ci(c: Column, prefix: str) -> Column:
    return F.lower(c).startswith(prefix.lower())

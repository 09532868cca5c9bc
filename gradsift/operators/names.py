"""Rule-based name handling: institution detection, abbreviation expansion, spelling
repairs, title case, and splitting a combined ``program, university`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.text import collapse_ws, strip_ws, title_case

_ABBREV_ANY = "|".join(p for p, _ in P.UNIVERSITY_ABBREVIATIONS)


def looks_like_institution(c: Column) -> Column:
    """True when the stripped text names an institution or is a known abbreviation."""
    s = strip_ws(c)
    words = "(?i).*(" + "|".join(P.INSTITUTION_WORDS) + ").*"
    abbrev = "(?i)^(" + _ABBREV_ANY + ")$"
    return (s != "") & (s.rlike("(?s)" + words) | s.rlike(abbrev))


def expand_abbreviation(c: Column, rules=P.UNIVERSITY_ABBREVIATIONS) -> Column:
    """The first whole-text abbreviation match (any case) becomes its expansion."""
    out = None
    for pattern, expansion in rules:
        test = c.rlike("(?i)^(" + pattern + ")$")
        out = F.when(test, F.lit(expansion)) if out is None else out.when(test, F.lit(expansion))
    return out.otherwise(c)


def apply_fixes(c: Column, fixes: dict) -> Column:
    """Exact, case-sensitive replacements of the whole text."""
    if not fixes:
        return c
    lookup = F.create_map(*[x for k, v in fixes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(lookup[c], c)


def lower_of(c: Column) -> Column:
    """The whole word ``Of`` becomes ``of``."""
    return F.regexp_replace(c, r"\bOf\b", "of")


def rewrite_university(c: Column) -> Column:
    """Strip; empty gives Unknown; expand abbreviations; repair; title case; ``of``."""
    s = strip_ws(c)
    fixed = apply_fixes(expand_abbreviation(s), P.UNIVERSITY_FIXES)
    return F.when(s == "", F.lit("Unknown")).otherwise(lower_of(title_case(fixed)))


def rewrite_program(c: Column) -> Column:
    """Strip; empty stays ''; repair; title case."""
    s = strip_ws(c)
    return F.when(s == "", F.lit("")).otherwise(title_case(apply_fixes(s, P.PROGRAM_FIXES)))


# Abbreviations expanded when splitting without a model (no Toronto rule there).
SPLIT_ABBREVIATIONS = (
    (r"mcg\.?|mcgill", "McGill University"),
    (r"u\.?b\.?c\.?|university of british columbia", "University of British Columbia"),
)
_SPLIT_DELIMITERS = r",|(?i)\s+at\s+|\s+@\s+"


def split_parts(text: Column) -> Column:
    """Non-empty stripped parts of a combined text, split on commas, `` at `` and `` @ ``."""
    base = F.regexp_replace(collapse_ws(F.coalesce(text, F.lit(""))), r"^[ ,]+|[ ,]+$", "")
    return F.filter(F.transform(F.split(base, _SPLIT_DELIMITERS), lambda p: strip_ws(p)),
                    lambda p: p != "")


def split_from_parts(parts: Column, mode: str = "last") -> tuple[Column, Column]:
    """(program, university) from a parts array (best passed as a column reference)."""
    n = F.size(parts)
    single = F.try_element_at(parts, F.lit(1))
    single_is_univ = looks_like_institution(single)
    if mode == "first_two":
        many_prog = F.try_element_at(parts, F.lit(1))
        many_univ = F.try_element_at(parts, F.lit(2))
    else:
        many_prog = F.array_join(F.slice(parts, 1, F.greatest(n - 1, F.lit(1))), ", ")
        many_univ = F.try_element_at(parts, F.lit(-1))
    program = (F.when(n == 0, F.lit(""))
                .when(n == 1, F.when(single_is_univ, F.lit("")).otherwise(single))
                .otherwise(many_prog))
    university = (F.when(n == 0, F.lit(None))
                   .when(n == 1, F.when(single_is_univ, single))
                   .otherwise(many_univ))
    return program, university


def finish_split(program: Column, university: Column) -> tuple[Column, Column]:
    """Expand the McGill and UBC abbreviations, title-case both, ``Unknown`` if none."""
    university = expand_abbreviation(university, SPLIT_ABBREVIATIONS)
    return title_case(program), F.coalesce(lower_of(title_case(university)), F.lit("Unknown"))


def split_entity(text: Column, mode: str = "last") -> tuple[Column, Column]:
    """Split a combined text into (program, university) without a model.

    Mode ``last``: the last part is the university and the rest, joined by ``, ``, the
    program; a single part goes to the side ``looks_like_institution`` picks. Mode
    ``first_two``: parts one and two. Both names are title-cased; no university gives
    ``Unknown``. For a DataFrame prefer ``split_entity_df``, which computes each
    intermediate once per row.
    """
    program, university = split_from_parts(split_parts(text), mode)
    return finish_split(program, university)


def split_entity_df(df, text_col: str, program_col: str, university_col: str,
                    mode: str = "last"):
    """Adds the rule-based split of ``text_col`` as two columns, step by step."""
    staged = df.withColumn("_parts", split_parts(F.col(text_col)))
    program, university = split_from_parts(F.col("_parts"), mode)
    staged = staged.withColumn("_sp", program).withColumn("_su", university)
    program, university = finish_split(F.col("_sp"), F.col("_su"))
    return (staged.withColumn(program_col, program).withColumn(university_col, university)
                  .drop("_parts", "_sp", "_su"))

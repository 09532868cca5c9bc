"""Cleaning, recoding and name-rule jobs over the scraped records and applicants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.dates import parse_added_date
from gradsift.functions.text import clean_text, strip_cp1252
from gradsift.operators import cleaning as C
from gradsift.operators import names as N
from gradsift.operators.incremental import watermark_filter as wmf
from gradsift.sources.dictionary import read_dictionary
from gradsift.sources.tables import read_table, table_path


def _scraped(spark, data_dir):
    return read_table(spark, data_dir, "scraped_records")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "applicants")
    return df.select("p_id", clean_text(F.col("comments")).alias("comments"))


def resolve_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scraped(spark, data_dir)
    return df.select("url", C.resolve_missing([F.col("accepted_date"), F.col("rejected_date")])
                     .alias("decision_date"))


def recode_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.recode_values(_scraped(spark, data_dir), "us_or_international", P.ORIGIN_RULES,
                           "origin")


def recode_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.recode_values(_scraped(spark, data_dir), "degree", P.DEGREE_RULES, "degree")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_dates(_scraped(spark, data_dir),
                             ["date_added", "accepted_date", "rejected_date"])


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scraped(spark, data_dir).select("url", "gpa", "gre", "gre_v", "gre_aw", "date_added")
    return C.cast_lenient(df)


def strip_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "applicants").select("p_id", "program", "comments")
    return C.strip_charset(df, ["program", "comments"])


def compose_entity_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scraped(spark, data_dir)
    return df.select("url", C.compose_entity_text(F.col("program"), F.col("university"))
                     .alias("entity_text"))


def _distinct_universities(spark, data_dir):
    return _scraped(spark, data_dir).select(F.col("university").alias("raw_value")).distinct()


def flag_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_universities(spark, data_dir).select(
        "raw_value", N.looks_like_institution(F.col("raw_value")).alias("is_institution"))


def rewrite_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_universities(spark, data_dir).select(
        "raw_value", N.rewrite_university(F.col("raw_value")).alias("rewritten"))


def split_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = (read_table(spark, data_dir, "model_replies")
             .select(F.col("input_text").alias("raw_text")).distinct())
    return N.split_entity_df(texts, "raw_text", "program", "university")


def watermark_filter(spark: SparkSession, data_dir: str,
                     watermark: dt.date | None = dt.date(2026, 12, 1)) -> DataFrame:
    df = _scraped(spark, data_dir).select(
        "url", parse_added_date(F.col("date_added")).alias("date_added"))
    return wmf(df, "date_added", watermark)


def dictionary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for label, table in (("universities", "canon_universities"), ("programs", "canon_programs")):
        names = read_dictionary(spark, table_path(data_dir, table))
        parts.append(names.select(F.lit(label).alias("dictionary"), "name"))
    return parts[0].unionByName(parts[1])


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact membership of each raw university spelling in the dictionary.

    The dictionary is deduplicated and joined on equality; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    canon = (read_table(spark, data_dir, "canon_universities")
             .select(F.col("name").alias("raw_value")).distinct()
             .withColumn("in_dictionary", F.lit(True)))
    raw = _distinct_universities(spark, data_dir)
    return (raw.join(canon, "raw_value", "left")
               .select("raw_value", F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")))


# ---------------------------------------------------------------------------
# The same answers in SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

# DuckDB (RE2) spelling of the white space class used above.
_WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _clean_sql(expr: str) -> str:
    return f"trim(regexp_replace(coalesce({expr}, ''), '{_WS}+', ' ', 'g'), ' ')"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


NORMALIZE_WHITESPACE_SQL = f"SELECT p_id, {_clean_sql('comments')} AS comments FROM applicants"

RESOLVE_MISSING_SQL = f"""
WITH t AS (SELECT url, CASE
    WHEN accepted_date IS NOT NULL AND accepted_date <> '' AND accepted_date <> 'Not provided'
      THEN accepted_date
    WHEN rejected_date IS NOT NULL AND rejected_date <> '' AND rejected_date <> 'Not provided'
      THEN rejected_date
    ELSE '' END AS v FROM scraped_records)
SELECT url, CASE WHEN lower({_clean_sql('v')}) = 'not provided' THEN ''
                 ELSE {_clean_sql('v')} END AS decision_date FROM t
"""

RECODE_ORIGIN_SQL = """
SELECT raw_value, CASE
    WHEN lower(raw_value) LIKE '%international%' THEN 'International'
    WHEN lower(raw_value) LIKE '%american%' OR lower(raw_value) LIKE '%usa%'
      OR lower(raw_value) LIKE '%u.s.%' OR lower(raw_value) LIKE '%domestic%'
      OR lower(raw_value) LIKE '%us%' THEN 'American'
    ELSE raw_value END AS origin
FROM (SELECT DISTINCT us_or_international AS raw_value FROM scraped_records)
"""

RECODE_DEGREE_SQL = """
SELECT raw_value, CASE
    WHEN lower(raw_value) LIKE '%master%' THEN 'Masters'
    WHEN lower(raw_value) LIKE '%phd%' OR lower(raw_value) LIKE '%doctor%' THEN 'PhD'
    ELSE raw_value END AS degree
FROM (SELECT DISTINCT degree AS raw_value FROM scraped_records)
"""

STRIP_CHARSET_SQL = r"""
SELECT p_id,
  regexp_replace(program, '[^\x00-\x7F\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '', 'g') AS program,
  regexp_replace(comments, '[^\x00-\x7F\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '', 'g') AS comments
FROM applicants
"""

COMPOSE_ENTITY_TEXT_SQL = f"""
WITH t AS (SELECT url, {_strip_sql('program')} AS p, {_strip_sql('university')} AS u
           FROM scraped_records)
SELECT url, CASE WHEN p <> '' AND u <> '' THEN p || ', ' || u
                 WHEN p <> '' THEN p ELSE u END AS entity_text FROM t
"""

FLAG_INSTITUTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT university AS raw_value FROM scraped_records),
s AS (SELECT raw_value, {_strip_sql('raw_value')} AS v FROM t)
SELECT raw_value, v <> '' AND (
    regexp_matches(lower(v), 'university|college|institute|school|polytechnic')
    OR regexp_full_match(lower(v), 'mcg\\.?|mcgill|u\\.?b\\.?c\\.?|uoft')) AS is_institution
FROM s
"""

DICTIONARY_LOOKUP_SQL = """
SELECT raw_value, raw_value IN (SELECT name FROM canon_universities) AS in_dictionary
FROM (SELECT DISTINCT university AS raw_value FROM scraped_records)
"""

DICTIONARY_NAMES_SQL = f"""
SELECT 'universities' AS dictionary, {_strip_sql('name')} AS name FROM canon_universities
WHERE {_strip_sql('name')} <> ''
UNION ALL
SELECT 'programs', {_strip_sql('name')} FROM canon_programs WHERE {_strip_sql('name')} <> ''
"""

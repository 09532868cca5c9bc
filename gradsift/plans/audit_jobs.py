"""Audits and load checks over the scraped records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.text import clean_text
from gradsift.operators.cleaning import cast_lenient, recode
from gradsift.operators.incremental import absent_keys
from gradsift.plans.scrape_jobs import page_links
from gradsift.sources.tables import read_table


def duplicate_url_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls seen more than once, with their row count and number of different records.

    Two aggregates instead of a distinct count: the first collapses identical rows per
    (url, record), which spreads a hot url over many tasks; the second sums per url.
    """
    rows = read_table(spark, data_dir, "scraped_records").select(*P.RAW_RECORD_FIELDS)
    per_record = rows.groupBy(*P.RAW_RECORD_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_record.groupBy("url")
                      .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                      .where(F.col("n_rows") > 1))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming urls not yet stored, with how many incoming rows carry each."""
    incoming = read_table(spark, data_dir, "scraped_records").select("url")
    stored = read_table(spark, data_dir, "applicants").select("url")
    return (absent_keys(incoming, stored, "url").groupBy("url")
                                                 .agg(F.count(F.lit(1)).alias("n_rows")))


#: Compared fields of a load, in the order of the report.
CHECKED_FIELDS = ("program", "comments", "date_added", "status", "term", "us_or_international", "gpa", "gre",
                  "gre_v", "gre_aw", "degree")
#: Fields that hold long texts.
LONG_FIELDS = ("comments",)
#: Found in every text that needs cleaning: all but printable ASCII with single spaces inside.
UNTIDY = "[^ -~]|  |^ | $"


def _given(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The columns ``names`` as clean text, '' where nothing was given."""
    text = lambda c: (F.col(c) + 0.0 if dict(df.dtypes)[c] == "double" else F.col(c)).cast("string")
    clean = lambda c: F.when(~c.rlike(UNTIDY), c).otherwise(clean_text(c))
    # Two steps, so that a text is cleaned once and not again for the comparison with the sentinel.
    return df.withColumns({c: clean(text(c)) for c in names}).withColumns({
        c: F.when(F.lower(c) != P.MISSING_SENTINEL.lower(), F.col(c)).otherwise(F.lit("")) for c in names})


def compare_load(source: DataFrame, stored: DataFrame, fields: Sequence[str] = CHECKED_FIELDS) -> DataFrame:
    """(url, n_records, outcome, differing) for every url of ``source``.

    A field differs when the two sides have no value of it in common. Values are compared as sets: a
    url that many rows have on both sides costs its different values, not its pairs of rows. Long texts
    are compared by their digests, so that the texts themselves are never shuffled.
    """
    texts = [c for c in fields if c in LONG_FIELDS]

    def digested(df: DataFrame) -> DataFrame:
        return _given(df.select("url", *fields), texts).withColumns({c: F.unhex(F.md5(c)) for c in texts})

    def values(df: DataFrame, side: int) -> DataFrame:
        df = _given(df, [c for c in fields if c not in texts]).withColumns({c: F.hex(c) for c in texts})
        entries = [F.struct(F.lit(place).alias("field"), F.col(name).alias("value"), F.lit(0).alias("n"))
                   for place, name in enumerate(fields)]
        # One more field, alike everywhere, tells that the url is there and counts its rows.
        entries.append(F.struct(F.lit(len(fields)).alias("field"), F.lit("").alias("value"),
                                F.lit(2 - side).alias("n")))
        return df.select("url", F.explode(F.array(*entries)).alias("e"), F.lit(side).alias("side")).select(
            "url", "e.*", "side")

    source, stored = digested(source), digested(stored)
    # Not a semi join: Spark would do it before the digests and shuffle the texts for it.
    known = stored.join(source.select("url").distinct(), "url")
    both = (values(source, 1).unionByName(values(known, 2)).groupBy("url", "field", "value")
            .agg(F.bit_or("side").alias("sides"), F.sum("n").alias("n")))
    shared = F.bit_or(F.when(F.col("sides") == 3, F.expr("shiftleft(1, field)")).otherwise(F.lit(0)))
    urls = both.groupBy("url").agg(F.sum("n").alias("n_records"), shared.alias("shared"))
    bit = lambda place: F.col("shared").bitwiseAND(F.lit(1 << place)) != 0
    stored_too = bit(len(fields))
    differing = F.array_compact(F.array(*[F.when(stored_too & ~bit(i), F.lit(f)) for i, f in enumerate(fields)]))
    return urls.select("url", "n_records", differing.alias("differing"), stored_too.alias("stored")).select(
        "url", "n_records", F.when(~F.col("stored"), "missing").when(F.size("differing") > 0, "differs")
        .otherwise("same").alias("outcome"), "differing")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scraped url: whether it is stored, and which stored fields disagree with the source."""
    source = cast_lenient(read_table(spark, data_dir, "scraped_records").select("url", *CHECKED_FIELDS)).withColumns({
        "us_or_international": recode(F.col("us_or_international"), P.ORIGIN_RULES),
        "degree": recode(F.col("degree"), P.DEGREE_RULES)})
    return compare_load(source, read_table(spark, data_dir, "applicants").select("url", *CHECKED_FIELDS))


#: The steps of a pull in their order: what a result at this stage needs next.
NEXT_STEPS = {"listed": "fetch", "fetched": "extract", "extracted": "standardize", "standardized": "load"}


def lost_results(stages: Mapping[str, DataFrame], stored: DataFrame) -> DataFrame:
    """(url, a flag for each stage, next_step) for the urls of any stage that aren't stored.

    ``stages`` has the results' ``url`` under each name of ``NEXT_STEPS``. Every url becomes one set of
    stages inside the tasks that read it, so a url that repeats very often costs no more than others.
    """
    tables = [*(stages[name] for name in NEXT_STEPS), stored]
    seen = [t.select("url", F.lit(1 << place).alias("at")) for place, t in enumerate(tables)]
    urls = (reduce(DataFrame.unionByName, seen).where("url != ''").groupBy("url").agg(F.bit_or("at").alias("at"))
            .where(F.col("at") < 1 << len(NEXT_STEPS)))
    reached = {name: F.col("at").bitwiseAND(F.lit(1 << place)) != 0 for place, name in enumerate(NEXT_STEPS)}
    step = F.coalesce(*[F.when(reached[name], F.lit(step)) for name, step in reversed(NEXT_STEPS.items())])
    return urls.select("url", *[c.alias(name) for name, c in reached.items()], step.alias("next_step"))


def find_lost_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that were listed, fetched, extracted or standardized but never stored, and the step that
    each of them still needs."""
    return lost_results({
        "listed": page_links(spark, data_dir),
        **{name: read_table(spark, data_dir, table) for name, table in (
            ("fetched", "detail_pages"), ("extracted", "scraped_records"), ("standardized", "model_replies"))}},
        read_table(spark, data_dir, "applicants"))


DUPLICATE_URL_AUDIT_SQL = """
SELECT url, count(*) AS n_rows,
       count(DISTINCT (url, program, university, comments, date_added, status, accepted_date,
                       rejected_date, term, us_or_international, gpa, gre, gre_v, gre_aw,
                       degree)) AS n_distinct
FROM scraped_records GROUP BY url HAVING count(*) > 1
"""

INSERT_IF_ABSENT_SQL = """
SELECT url, count(*) AS n_rows FROM scraped_records s
WHERE NOT EXISTS (SELECT 1 FROM applicants a WHERE a.url IS NOT NULL AND a.url = s.url)
GROUP BY url
"""

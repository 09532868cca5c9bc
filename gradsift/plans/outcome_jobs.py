"""What decides about applicants, and when: chances, decision dates and telling words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.functions.dates import parse_month_day_year, parse_slash_date
from gradsift.functions.numeric import pct2
from gradsift.functions.text import contains_ci, starts_with_ci, strip_ws
from gradsift.operators.admission_model import acceptance_chances
from gradsift.plans.standardize_jobs import canonical_universities
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table


def admission_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of acceptance of every undecided applicant, from scores and university."""
    return acceptance_chances(read_table(spark, data_dir, "applicants"))


def decision_dates(records: DataFrame) -> DataFrame:
    """Per university, term and decision: how many were sent, and the first, halfway and last date.

    ``records`` has url, university, term, accepted_date and rejected_date; repeated decisions count
    once. The halfway date is the earliest by which at least half had been sent; it comes from the
    counts per date, so a university with very many decisions is no larger than its calendar.
    """
    term = F.regexp_replace(strip_ws(F.col("term")), r" (\d\d)$", " 20$1")
    kinds = [F.struct(F.lit(kind).alias("decision"),
                      F.coalesce(parse_slash_date(F.col(c)), parse_month_day_year(F.col(c))).alias("date"))
             for kind, c in (("accepted", "accepted_date"), ("rejected", "rejected_date"))]
    sent = (records.select("url", "university", term.alias("term"), F.explode(F.array(*kinds)).alias("d"))
            .select("url", "university", "term", "d.*").where("date IS NOT NULL").distinct())
    key = ["university", "term", "decision"]
    per_date = sent.groupBy(*key, "date").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*key)
    so_far = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    half = F.sum("n").over(so_far) * 2 >= F.sum("n").over(whole)
    return (per_date.withColumn("half", F.when(half, F.col("date"))).groupBy(*key)
            .agg(F.sum("n").alias("n_decisions"), F.min("date").alias("first_date"),
                 F.min("half").alias("half_date"), F.max("date").alias("last_date")))


def decision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each university sends its acceptances and rejections for an intake term."""
    names = canonical_universities(spark, data_dir).select(F.col("raw_value").alias("university"), "canonical")
    records = read_table(spark, data_dir, "scraped_records").select(
        "url", "university", "term", "accepted_date", "rejected_date")
    return decision_dates(records.join(names, "university").drop("university")
                          .withColumnRenamed("canonical", "university"))


def comment_words_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word stands in the comments of accepted and of rejected applicants.

    A word is a run of letters and combining marks of any script, in lower case. A row counts once
    per word. The odds ratio has a half added to every count, so rare words don't reach infinity.
    """
    accepted, rejected = (starts_with_ci(F.col("status"), s) for s in ("accept", "reject"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("comments", F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)), F.lower))
    rows = read_table(spark, data_dir, "applicants").where(accepted | rejected).select(
        accepted.alias("accepted"), words.alias("words")).where(F.size("words") > 0)
    # The empty word stands for the row itself: its counts are the numbers of rows.
    counts = cut_lineage(
        rows.select("accepted", F.explode(F.array_append("words", F.lit(""))).alias("word")).groupBy("word")
        .agg(F.count_if("accepted").alias("accepted_rows"), F.count_if(~F.col("accepted")).alias("rejected_rows")))
    of_all = counts.where("word = ''").head()
    n_accepted, n_rejected = (of_all.accepted_rows, of_all.rejected_rows) if of_all else (0, 0)
    a, r = F.col("accepted_rows"), F.col("rejected_rows")
    odds = ((a + 0.5) * (n_rejected - r + 0.5)) / ((n_accepted - a + 0.5) * (r + 0.5))
    return counts.where("word != ''").withColumn("odds_ratio", odds.cast("double"))


CUBE_FIELDS = ("llm_generated_university", "llm_generated_program", "degree", "us_or_international", "term")


def admission_figures(applicants: DataFrame, fields: Sequence[str] = CUBE_FIELDS) -> DataFrame:
    """Results, acceptances and mean GPA for every combination of values of every subset of ``fields``.

    ``grouped_by`` names the subset; fields outside it are NULL. The rows are summed once by all
    fields, and the subsets are formed from these sums, so the table itself is not multiplied.
    """
    accepted = F.coalesce(contains_ci(F.col("status"), "accept"), F.lit(False))
    accepted_gpa = F.when(accepted, F.col("gpa"))
    sums = {"n_results": F.count(F.lit(1)), "accepted_results": F.count_if(accepted), "gpa_sum": F.sum("gpa"),
            "gpa_n": F.count("gpa"), "accepted_sum": F.sum(accepted_gpa), "accepted_n": F.count(accepted_gpa)}
    finest = applicants.groupBy(*fields).agg(*[c.alias(name) for name, c in sums.items()])
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in fields])
    cube = finest.cube(*fields).agg(names.alias("grouped_by"), *[F.sum(name).alias(name) for name in sums])
    return cube.select(
        "grouped_by", *fields, "n_results", "accepted_results",
        pct2(F.col("accepted_results"), F.col("n_results")).alias("acceptance_pct"),
        F.try_divide("gpa_sum", "gpa_n").alias("average_gpa"),
        F.try_divide("accepted_sum", "accepted_n").alias("accepted_gpa"))


def admissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission figures with all subtotals, so that a dashboard can answer any filter at once."""
    return admission_figures(read_table(spark, data_dir, "applicants"))


ADMISSIONS_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(llm_generated_university) = 0 THEN 'llm_generated_university' END,
                 CASE WHEN grouping(llm_generated_program) = 0 THEN 'llm_generated_program' END,
                 CASE WHEN grouping(degree) = 0 THEN 'degree' END,
                 CASE WHEN grouping(us_or_international) = 0 THEN 'us_or_international' END,
                 CASE WHEN grouping(term) = 0 THEN 'term' END) AS grouped_by,
       llm_generated_university, llm_generated_program, degree, us_or_international, term,
       count(*) AS n_results, count(*) FILTER (status ILIKE '%accept%') AS accepted_results,
       (20000 * count(*) FILTER (status ILIKE '%accept%') + count(*)) // (2 * count(*)) / 100.0 AS acceptance_pct,
       avg(gpa) AS average_gpa, avg(gpa) FILTER (status ILIKE '%accept%') AS accepted_gpa
FROM applicants
GROUP BY CUBE (llm_generated_university, llm_generated_program, degree, us_or_international, term)
HAVING count(*) > 0
"""


COMMENT_WORDS_BY_OUTCOME_SQL = r"""
WITH marked AS (
  SELECT starts_with(lower(status), 'accept') AS accepted,
         list_distinct(list_transform(regexp_extract_all(comments, '[\p{L}\p{M}]+'), lambda w: lower(w))) AS words
  FROM applicants WHERE starts_with(lower(status), 'accept') OR starts_with(lower(status), 'reject')),
n AS (SELECT count(*) FILTER (accepted) AS a, count(*) FILTER (NOT accepted) AS r FROM marked WHERE len(words) > 0),
w AS (SELECT word, count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (NOT accepted) AS rejected_rows
      FROM (SELECT accepted, unnest(words) AS word FROM marked) GROUP BY word)
SELECT word, accepted_rows, rejected_rows,
       ((accepted_rows + 0.5::DOUBLE) * (n.r - rejected_rows + 0.5::DOUBLE))
       / ((n.a - accepted_rows + 0.5::DOUBLE) * (rejected_rows + 0.5::DOUBLE)) AS odds_ratio
FROM w, n
"""

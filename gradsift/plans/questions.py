"""The admissions questions and trend reports as jobs over ``applicants``.

Each ``*_SQL`` constant states the same answer in plain SQL over a view named after the
table; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradsift.operators import analytics as A
from gradsift.sources.tables import read_table


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.term_count(_applicants(spark, data_dir))


def international_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.international_share(_applicants(spark, data_dir))


def score_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.score_averages(_applicants(spark, data_dir))


def origin_term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.origin_term_gpa(_applicants(spark, data_dir))


def acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.acceptance_rate(_applicants(spark, data_dir))


def accepted_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.accepted_gpa(_applicants(spark, data_dir))


def program_applicant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.program_applicant_count(_applicants(spark, data_dir))


def school_acceptance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.school_acceptance_count(_applicants(spark, data_dir))


def standardization_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.standardization_discrepancy(_applicants(spark, data_dir))


def acceptance_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.acceptance_by_origin(_applicants(spark, data_dir))


def top_accepting_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_accepting_universities(_applicants(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.analysis_report(_applicants(spark, data_dir))


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted PhD rows of the term whose origin is neither American nor Other."""
    df = A.filter_cohort(_applicants(spark, data_dir),
                         equals={"term": "Fall 2026"},
                         contains={"degree": "PhD", "status": "accept"},
                         exclude={"us_or_international": ("American", "Other")})
    return df.select("p_id")


def acceptance_by_university_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.acceptance_by_university_term(_applicants(spark, data_dir))


def monthly_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_result_counts(_applicants(spark, data_dir))


def daily_submissions_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_submissions_trailing_week(_applicants(spark, data_dir))


def late_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_loaded_rows(_applicants(spark, data_dir))


def score_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-scale scores per term and origin, so averages can be read with them in
    view."""
    return A.score_scale_audit(_applicants(spark, data_dir))


def approx_gpa_quantiles_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_gpa_quantiles_by_program(_applicants(spark, data_dir))


def approx_distinct_programs_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_programs_by_university(_applicants(spark, data_dir))


# ---------------------------------------------------------------------------
# The same answers in SQL (DuckDB dialect), over a view named ``applicants``.
# Percentages use exact integer rounding: floor((20000 a + b) / 2b) hundredths.
# ---------------------------------------------------------------------------

TERM_COUNT_SQL = """
SELECT count(*) FILTER (WHERE term = 'Fall 2026') AS applicant_count FROM applicants
"""

INTERNATIONAL_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (
         WHERE us_or_international IS NOT NULL
           AND us_or_international NOT IN ('American', 'Other')) + count(*))
         // (2 * count(*)) AS DOUBLE) / 100 END AS percentage_international
FROM applicants
"""

SCORE_AVERAGES_SQL = """
SELECT round(avg(CAST(gpa AS DECIMAL(24,10))), 2) AS average_gpa,
       round(avg(CAST(gre AS DECIMAL(24,10))), 2) AS average_gre,
       round(avg(CAST(gre_v AS DECIMAL(24,10))), 2) AS average_gre_v,
       round(avg(CAST(gre_aw AS DECIMAL(24,10))), 2) AS average_gre_aw
FROM applicants
"""

ORIGIN_TERM_GPA_SQL = """
SELECT round(avg(CAST(gpa AS DECIMAL(24,10))), 2) AS average_gpa
FROM applicants WHERE us_or_international = 'American' AND term = 'Fall 2026'
"""

ACCEPTANCE_RATE_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE status ILIKE '%accept%') AS a
           FROM applicants WHERE term = 'Fall 2026')
SELECT CASE WHEN n > 0 THEN CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 END
       AS acceptance_percentage FROM t
"""

ACCEPTED_GPA_SQL = """
SELECT round(avg(CAST(gpa AS DECIMAL(24,10))), 2) AS average_gpa
FROM applicants WHERE term = 'Fall 2026' AND status ILIKE '%accept%'
"""

PROGRAM_APPLICANT_COUNT_SQL = """
SELECT count(*) AS applicant_count FROM applicants
WHERE degree ILIKE '%Masters%' AND program ILIKE '%Computer Science%'
  AND (program ILIKE '%Johns Hopkins University%' OR program ILIKE '%Johns Hopkins %'
       OR program ILIKE '%JHU%')
"""

SCHOOL_ACCEPTANCE_COUNT_SQL = """
SELECT count(*) AS acceptance_count FROM applicants
WHERE term = 'Fall 2026' AND status ILIKE '%accept%' AND degree ILIKE '%PhD%'
  AND program ILIKE '%Computer Science%'
  AND (program ILIKE '%Georgetown University%' OR program ILIKE '%MIT%'
       OR program ILIKE '%Stanford University%' OR program ILIKE '%Carnegie Mellon University%')
"""

STANDARDIZATION_DISCREPANCY_SQL = """
SELECT std AS total_count_llm, raw AS total_count_downloaded,
       if(std = raw, 'No', 'Yes') AS llm_discrepancy
FROM (
  SELECT count(*) FILTER (WHERE llm_generated_program ILIKE '%computer science%'
           AND regexp_matches(llm_generated_university, $schools, 'i')) AS std,
         count(*) FILTER (WHERE program ILIKE '%computer science%'
           AND regexp_matches(program, $schools, 'i')) AS raw
  FROM applicants
  WHERE term = 'Fall 2026' AND status ILIKE '%accept%' AND degree ILIKE '%phd%')
""".replace("$schools", "'georgetown university|mit|stanford university|carnegie mellon university'")

ACCEPTANCE_BY_ORIGIN_SQL = """
WITH g AS (
  SELECT us_or_international, count(*) AS total_applicants,
         count(*) FILTER (WHERE status ILIKE 'accepted%') AS accepted_applicants
  FROM applicants WHERE term = 'Fall 2026' AND us_or_international IS NOT NULL
  GROUP BY us_or_international)
SELECT us_or_international, total_applicants, accepted_applicants,
       CAST((20000 * accepted_applicants + total_applicants) // (2 * total_applicants) AS DOUBLE)
         / 100 AS acceptance_rate_pct
FROM g ORDER BY acceptance_rate_pct DESC, us_or_international
"""

TOP_ACCEPTING_UNIVERSITIES_SQL = """
SELECT llm_generated_university, count(*) AS acceptance_count FROM applicants
WHERE status ILIKE 'accept%' AND llm_generated_program ILIKE '%Computer Science%'
  AND llm_generated_university IS NOT NULL
GROUP BY llm_generated_university HAVING count(*) > 20
ORDER BY acceptance_count DESC, llm_generated_university
"""

FILTER_COHORT_SQL = """
SELECT p_id FROM applicants
WHERE term = 'Fall 2026' AND degree ILIKE '%PhD%' AND status ILIKE '%accept%'
  AND us_or_international NOT IN ('American', 'Other')
"""

ACCEPTANCE_BY_UNIVERSITY_TERM_SQL = """
SELECT llm_generated_university, term, count(*) AS total_rows,
       count(*) FILTER (WHERE status ILIKE 'accept%') AS accepted_rows,
       CAST((20000 * count(*) FILTER (WHERE status ILIKE 'accept%') + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS acceptance_rate_pct
FROM applicants GROUP BY llm_generated_university, term
"""

MONTHLY_RESULT_COUNTS_SQL = """
SELECT CAST(date_trunc('month', date_added) AS DATE) AS month, status, count(*) AS n_rows
FROM applicants WHERE date_added IS NOT NULL GROUP BY 1, 2
"""

DAILY_SUBMISSIONS_TRAILING_WEEK_SQL = """
WITH d AS (SELECT date_added AS day, count(*) AS n_rows FROM applicants
           WHERE date_added IS NOT NULL GROUP BY 1)
SELECT a.day, a.n_rows, CAST(sum(b.n_rows) AS BIGINT) AS trailing_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.n_rows
"""

SCORE_SCALE_AUDIT_SQL = """
SELECT term, us_or_international, count(*) AS n_rows,
       count(*) FILTER (WHERE gpa <= 0 OR gpa > 4) AS n_gpa_out,
       count(*) FILTER (WHERE gre < 260 OR gre > 340) AS n_gre_out,
       count(*) FILTER (WHERE gre_v < 130 OR gre_v > 170) AS n_gre_v_out,
       count(*) FILTER (WHERE gre_aw < 0 OR gre_aw > 6) AS n_gre_aw_out
FROM applicants
GROUP BY term, us_or_international
"""

LATE_LOADED_ROWS_SQL = """
SELECT p_id, date_added, loaded_at,
       CAST(CAST(loaded_at AS DATE) - date_added AS INTEGER) AS lag_days
FROM applicants
WHERE date_added IS NOT NULL AND loaded_at IS NOT NULL
  AND CAST(loaded_at AS DATE) - date_added > 30
"""

"""Cohort questions over the applicants table.

Each question is a one-pass aggregate: filters become conditional counts, so Spark reads
only the referenced columns once, aggregates partially inside each task and shuffles at
most one row per group. ``analysis_report`` answers all of them from a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.numeric import fmt2, mean2, pct2
from gradsift.functions.text import contains_any_ci, contains_ci, starts_with_ci


def _in_term(term: str) -> Column:
    return F.col("term") == F.lit(term)


def _accepted_contains() -> Column:
    return contains_ci(F.col("status"), "accept")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def term_count(df: DataFrame, term: str = P.DEFAULT_TERM) -> DataFrame:
    return df.agg(_count_if(_in_term(term)).alias("applicant_count"))


def international_share(df: DataFrame, exclude: Sequence[str] = P.NON_INTERNATIONAL) -> DataFrame:
    origin = F.col("us_or_international")
    intl = origin.isNotNull() & ~origin.isin(*exclude)
    return df.agg(pct2(_count_if(intl), F.count(F.lit(1))).alias("percentage_international"))


def score_averages(df: DataFrame, cols: Sequence[str] = P.DOUBLE_COLUMNS) -> DataFrame:
    names = {"gpa": "average_gpa", "gre": "average_gre", "gre_v": "average_gre_v",
             "gre_aw": "average_gre_aw"}
    return df.agg(*[mean2(F.col(c)).alias(names.get(c, f"average_{c}")) for c in cols])


def origin_term_gpa(df: DataFrame, origin: str = P.DEFAULT_ORIGIN,
                    term: str = P.DEFAULT_TERM) -> DataFrame:
    cond = (F.col("us_or_international") == origin) & _in_term(term)
    return df.agg(mean2(F.when(cond, F.col("gpa"))).alias("average_gpa"))


def acceptance_rate(df: DataFrame, term: str = P.DEFAULT_TERM) -> DataFrame:
    in_term = _in_term(term)
    return df.agg(pct2(_count_if(in_term & _accepted_contains()), _count_if(in_term))
                  .alias("acceptance_percentage"))


def accepted_gpa(df: DataFrame, term: str = P.DEFAULT_TERM) -> DataFrame:
    cond = _in_term(term) & _accepted_contains()
    return df.agg(mean2(F.when(cond, F.col("gpa"))).alias("average_gpa"))


def _program_cohort(degree: str, subject: str, schools: Sequence[str],
                    program_col: str = "program", school_col: str | None = None) -> Column:
    school_col = school_col or program_col
    return (contains_ci(F.col("degree"), degree)
            & contains_ci(F.col(program_col), subject)
            & contains_any_ci(F.col(school_col), schools))


def program_applicant_count(df: DataFrame, degree: str = P.MASTERS, subject: str = P.CS_SUBJECT,
                            schools: Sequence[str] = P.JHU_SCHOOLS,
                            school_col: str = "program") -> DataFrame:
    cond = _program_cohort(degree, subject, schools, "program", school_col)
    return df.agg(_count_if(cond).alias("applicant_count"))


def _school_acceptance(term: str, degree: str, subject: str, schools: Sequence[str],
                       program_col: str, school_col: str) -> Column:
    return (_in_term(term) & _accepted_contains()
            & _program_cohort(degree, subject, schools, program_col, school_col))


def school_acceptance_count(df: DataFrame, term: str = P.DEFAULT_TERM, degree: str = P.PHD,
                            subject: str = P.CS_SUBJECT, schools: Sequence[str] = P.PHD_SCHOOLS,
                            school_col: str = "program") -> DataFrame:
    cond = _school_acceptance(term, degree, subject, schools, "program", school_col)
    return df.agg(_count_if(cond).alias("acceptance_count"))


def standardization_discrepancy(df: DataFrame, term: str = P.DEFAULT_TERM, degree: str = P.PHD,
                                subject: str = P.CS_SUBJECT,
                                schools: Sequence[str] = P.PHD_SCHOOLS) -> DataFrame:
    raw = _school_acceptance(term, degree, subject, schools, "program", "program")
    std = _school_acceptance(term, degree, subject, schools, "llm_generated_program",
                             "llm_generated_university")
    out = df.agg(_count_if(std).alias("total_count_llm"),
                 _count_if(raw).alias("total_count_downloaded"))
    return out.withColumn(
        "llm_discrepancy",
        F.when(F.col("total_count_llm") == F.col("total_count_downloaded"), "No").otherwise("Yes"))


def acceptance_by_origin(df: DataFrame, term: str = P.DEFAULT_TERM) -> DataFrame:
    """Per non-NULL origin in the term: totals, accepted rows and the rate (flagship)."""
    out = (df.where(_in_term(term) & F.col("us_or_international").isNotNull())
             .groupBy("us_or_international")
             .agg(F.count(F.lit(1)).alias("total_applicants"),
                  _count_if(starts_with_ci(F.col("status"), "accepted")).alias("accepted_applicants")))
    out = out.withColumn("acceptance_rate_pct",
                         pct2(F.col("accepted_applicants"), F.col("total_applicants")))
    return out.orderBy(F.col("acceptance_rate_pct").desc(), F.col("us_or_international").asc())


def top_accepting_universities(df: DataFrame, subject: str = P.CS_SUBJECT,
                               more_than: int = P.TOP_UNIVERSITY_MIN_EXCLUSIVE) -> DataFrame:
    cond = (starts_with_ci(F.col("status"), "accept")
            & contains_ci(F.col("llm_generated_program"), subject)
            & F.col("llm_generated_university").isNotNull())
    out = (df.where(cond).groupBy("llm_generated_university")
             .agg(F.count(F.lit(1)).alias("acceptance_count"))
             .where(F.col("acceptance_count") > more_than))
    return out.orderBy(F.col("acceptance_count").desc(), F.col("llm_generated_university").asc())


def filter_cohort(df: DataFrame, equals: dict | None = None, contains: dict | None = None,
                  exclude: dict | None = None, prefix: dict | None = None) -> DataFrame:
    """Rows of one cohort: exact equality, case-insensitive substring or prefix (any of
    several), and exclusion lists. SQL NULL logic: a NULL tested column drops the row."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (contains or {}).items():
        vs = [vs] if isinstance(vs, str) else vs
        cond = cond & contains_any_ci(F.col(c), vs)
    for c, vs in (prefix or {}).items():
        vs = [vs] if isinstance(vs, str) else vs
        test = starts_with_ci(F.col(c), vs[0])
        for v in vs[1:]:
            test = test | starts_with_ci(F.col(c), v)
        cond = cond & test
    for c, vs in (exclude or {}).items():
        cond = cond & ~F.col(c).isin(*vs)
    return df.where(cond)


# ---------------------------------------------------------------------------
# Trend and audit aggregates
# ---------------------------------------------------------------------------

def acceptance_by_university_term(df: DataFrame) -> DataFrame:
    out = (df.groupBy("llm_generated_university", "term")
             .agg(F.count(F.lit(1)).alias("total_rows"),
                  _count_if(starts_with_ci(F.col("status"), "accept")).alias("accepted_rows")))
    return out.withColumn("acceptance_rate_pct", pct2(F.col("accepted_rows"), F.col("total_rows")))


def monthly_result_counts(df: DataFrame) -> DataFrame:
    return (df.where(F.col("date_added").isNotNull())
              .groupBy(F.trunc("date_added", "month").alias("month"), F.col("status"))
              .agg(F.count(F.lit(1)).alias("n_rows")))


def daily_submissions_trailing_week(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily counts and their trailing total over ``days`` calendar days.

    The daily counts are spread onto the ``days`` dates they contribute to and summed
    again, a distributed range join, rather than a window over one global partition.
    """
    daily = (df.where(F.col("date_added").isNotNull())
               .groupBy(F.col("date_added").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    spread = (daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
                           .alias("day"), F.col("n_rows"))
                   .groupBy("day").agg(F.sum("n_rows").alias("trailing_7d")))
    return daily.join(spread, "day", "inner").select("day", "n_rows", "trailing_7d")


def late_loaded_rows(df: DataFrame, more_than_days: int = 30) -> DataFrame:
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("date_added"))
    return (df.select("p_id", "date_added", "loaded_at", lag.cast("int").alias("lag_days"))
              .where(F.col("lag_days") > more_than_days))


def score_scale_audit(df: DataFrame, scales=P.SCORE_SCALES) -> DataFrame:
    """Per term and origin: rows, and for each score how many rows report it outside
    its scale (old GRE scores, GPA on a 100 scale or 0). NULL scores are not counted;
    NULL term and origin form their own groups. A bound marked inclusive admits the
    value itself; a GPA of exactly 0 is out of scale."""
    counts = []
    for col, lo, hi, lo_inclusive in scales:
        c = F.col(col)
        below = (c < F.lit(lo)) if lo_inclusive else (c <= F.lit(lo))
        counts.append(F.count_if(below | (c > F.lit(hi))).alias(f"n_{col}_out"))
    return (df.groupBy("term", "us_or_international")
              .agg(F.count(F.lit(1)).alias("n_rows"), *counts))


def approx_gpa_quantiles_by_program(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of GPA per program with Spark's mergeable quantile sketch.

    ``accuracy`` 10000 bounds the rank error by n/10000, well inside 1% of n; the
    sketch is built per task and merged, so a hot program costs no more than a cold one.
    """
    q = F.percentile_approx("gpa", [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col("gpa").isNotNull())
              .groupBy("llm_generated_program")
              .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
              .select("llm_generated_program", "n_rows",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75")))


def approx_distinct_programs_by_university(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts per university; relative error about ``rsd``."""
    return (df.groupBy("llm_generated_university")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.approx_count_distinct("llm_generated_program", rsd).alias("n_programs")))


# ---------------------------------------------------------------------------
# All questions in one report
# ---------------------------------------------------------------------------

QUESTION_LABELS = {
    1: "Applicants in the term",
    2: "Percentage of international applicants",
    3: "Average GPA, GRE, GRE V and GRE AW",
    4: "Average GPA of American applicants in the term",
    5: "Acceptance percentage in the term",
    6: "Average GPA of accepted applicants in the term",
    7: "Masters Computer Science applicants naming Johns Hopkins",
    8: "Accepted Computer Science PhD applicants at four schools in the term",
    9: "Same count on standardized names, and whether it differs",
    10: "Acceptance by applicant origin in the term",
    11: "Universities with more than 20 accepted Computer Science applicants",
}


def analysis_report(df: DataFrame, term: str = P.DEFAULT_TERM) -> DataFrame:
    """All eleven questions as rows (question_no, row_no, metric, label, value).

    One scan feeds a grouping-sets aggregate: the grand total answers questions 1-9,
    the origin grouping answers 10 and the university grouping answers 11. Values are
    text: rounded figures with exactly two decimals, counts and names unchanged.
    """
    in_term = _in_term(term)
    acc_contains = _accepted_contains()
    origin = F.col("us_or_international")
    std_univ = F.col("llm_generated_university")
    q8 = _school_acceptance(term, P.PHD, P.CS_SUBJECT, P.PHD_SCHOOLS, "program", "program")
    q9 = _school_acceptance(term, P.PHD, P.CS_SUBJECT, P.PHD_SCHOOLS, "llm_generated_program",
                            "llm_generated_university")
    q11 = starts_with_ci(F.col("status"), "accept") & contains_ci(F.col("llm_generated_program"),
                                                                  P.CS_SUBJECT)
    aggs = [
        F.count(F.lit(1)).alias("n_all"),
        _count_if(in_term).alias("n_term"),
        _count_if(origin.isNotNull() & ~origin.isin(*P.NON_INTERNATIONAL)).alias("n_intl"),
        mean2(F.col("gpa")).alias("avg_gpa"),
        mean2(F.col("gre")).alias("avg_gre"),
        mean2(F.col("gre_v")).alias("avg_gre_v"),
        mean2(F.col("gre_aw")).alias("avg_gre_aw"),
        mean2(F.when((origin == P.DEFAULT_ORIGIN) & in_term, F.col("gpa"))).alias("avg_us_gpa"),
        _count_if(in_term & acc_contains).alias("n_term_acc"),
        mean2(F.when(in_term & acc_contains, F.col("gpa"))).alias("avg_acc_gpa"),
        _count_if(_program_cohort(P.MASTERS, P.CS_SUBJECT, P.JHU_SCHOOLS)).alias("n_q7"),
        _count_if(q8).alias("n_q8"),
        _count_if(q9).alias("n_q9"),
        _count_if(in_term & starts_with_ci(F.col("status"), "accepted")).alias("n_q10_acc"),
        _count_if(q11).alias("n_q11"),
    ]
    grouped = (df.groupingSets([[], [origin], [std_univ]], origin, std_univ)
                 .agg(F.grouping_id().alias("gid"), *aggs))

    total = grouped.where(F.col("gid") == 3)
    scalar_rows = [
        (1, "applicant_count", F.col("n_term").cast("string")),
        (2, "percentage_international", fmt2(pct2(F.col("n_intl"), F.col("n_all")))),
        (3, "average_gpa", fmt2(F.col("avg_gpa"))),
        (3, "average_gre", fmt2(F.col("avg_gre"))),
        (3, "average_gre_v", fmt2(F.col("avg_gre_v"))),
        (3, "average_gre_aw", fmt2(F.col("avg_gre_aw"))),
        (4, "average_gpa", fmt2(F.col("avg_us_gpa"))),
        (5, "acceptance_percentage", fmt2(pct2(F.col("n_term_acc"), F.col("n_term")))),
        (6, "average_gpa", fmt2(F.col("avg_acc_gpa"))),
        (7, "applicant_count", F.col("n_q7").cast("string")),
        (8, "acceptance_count", F.col("n_q8").cast("string")),
        (9, "total_count_llm", F.col("n_q9").cast("string")),
        (9, "total_count_downloaded", F.col("n_q8").cast("string")),
        (9, "llm_discrepancy", F.when(F.col("n_q9") == F.col("n_q8"), "No").otherwise("Yes")),
    ]
    scalars = total.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question_no"), F.lit(1).alias("row_no"),
                 F.lit(m).alias("metric"), v.alias("value"))
        for q, m, v in scalar_rows])).alias("r")).select("r.*")

    by_origin = (grouped.where((F.col("gid") == 1) & origin.isNotNull() & (F.col("n_term") > 0))
                 .select(origin, F.col("n_term").alias("total"), F.col("n_q10_acc").alias("acc"))
                 .withColumn("rate", pct2(F.col("acc"), F.col("total"))))
    w10 = Window.orderBy(F.col("rate").desc(), origin.asc())
    by_origin = by_origin.withColumn("row_no", F.row_number().over(w10))
    q10 = by_origin.select(F.lit(10).alias("question_no"), "row_no", F.explode(F.array(
        F.struct(F.lit("us_or_international").alias("metric"), origin.alias("value")),
        F.struct(F.lit("total_applicants").alias("metric"), F.col("total").cast("string").alias("value")),
        F.struct(F.lit("accepted_applicants").alias("metric"), F.col("acc").cast("string").alias("value")),
        F.struct(F.lit("acceptance_rate_pct").alias("metric"), fmt2(F.col("rate")).alias("value")),
    )).alias("m")).select("question_no", "row_no", "m.metric", "m.value")

    by_univ = (grouped.where((F.col("gid") == 2) & std_univ.isNotNull()
                             & (F.col("n_q11") > P.TOP_UNIVERSITY_MIN_EXCLUSIVE))
               .select(std_univ, F.col("n_q11").alias("cnt")))
    w11 = Window.orderBy(F.col("cnt").desc(), std_univ.asc())
    by_univ = by_univ.withColumn("row_no", F.row_number().over(w11))
    q11_rows = by_univ.select(F.lit(11).alias("question_no"), "row_no", F.explode(F.array(
        F.struct(F.lit("llm_generated_university").alias("metric"), std_univ.alias("value")),
        F.struct(F.lit("acceptance_count").alias("metric"), F.col("cnt").cast("string").alias("value")),
    )).alias("m")).select("question_no", "row_no", "m.metric", "m.value")

    labels = F.create_map(*[x for q, t in QUESTION_LABELS.items() for x in (F.lit(q), F.lit(t))])
    out = scalars.unionByName(q10).unionByName(q11_rows)
    return (out.select(F.col("question_no").cast("int"), F.col("row_no").cast("int"),
                       labels[F.col("question_no")].alias("question"), "metric", "value")
               .orderBy("question_no", "row_no", "metric"))

import math

import pytest

from table_helpers import duck, norm, rows_of, sf_dir
from gradsift.plans import questions as Q

CASES = [
    ("term_count", Q.TERM_COUNT_SQL, False),
    ("international_share", Q.INTERNATIONAL_SHARE_SQL, False),
    ("score_averages", Q.SCORE_AVERAGES_SQL, False),
    ("origin_term_gpa", Q.ORIGIN_TERM_GPA_SQL, False),
    ("acceptance_rate", Q.ACCEPTANCE_RATE_SQL, False),
    ("accepted_gpa", Q.ACCEPTED_GPA_SQL, False),
    ("program_applicant_count", Q.PROGRAM_APPLICANT_COUNT_SQL, False),
    ("school_acceptance_count", Q.SCHOOL_ACCEPTANCE_COUNT_SQL, False),
    ("standardization_discrepancy", Q.STANDARDIZATION_DISCREPANCY_SQL, False),
    ("acceptance_by_origin", Q.ACCEPTANCE_BY_ORIGIN_SQL, True),
    ("top_accepting_universities", Q.TOP_ACCEPTING_UNIVERSITIES_SQL, True),
    ("filter_cohort", Q.FILTER_COHORT_SQL, False),
    ("acceptance_by_university_term", Q.ACCEPTANCE_BY_UNIVERSITY_TERM_SQL, False),
    ("monthly_result_counts", Q.MONTHLY_RESULT_COUNTS_SQL, False),
    ("daily_submissions_trailing_week", Q.DAILY_SUBMISSIONS_TRAILING_WEEK_SQL, False),
    ("late_loaded_rows", Q.LATE_LOADED_ROWS_SQL, False),
    ("score_scale_audit", Q.SCORE_SCALE_AUDIT_SQL, False),
]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("data", ["0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_question_matches_sql(spark, name, sql, ordered, data):
    d = sf_dir(data) if data != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    got = rows_of(getattr(Q, name)(spark, d))
    want = [tuple(float(v) if hasattr(v, "as_integer_ratio") and not isinstance(v, int) else v
                  for v in r) for r in duck(d).execute(sql).fetchall()]
    if not ordered:
        got, want = norm(got), norm(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)

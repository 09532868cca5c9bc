"""Renewed names, updated results, lost results and the cube of admission figures, on rows made up here
whose results were worked out by hand."""

import datetime as dt
import math
import tempfile

import pytest

from table_helpers import duck, sf_dir
from gradsift.plans import audit_jobs, outcome_jobs
from gradsift.sources.tables import read_table

SMALL = sf_dir("0.01")


def _page(university="Summit College", program="Physics", decision="Accepted", gpa="Not provided", notes=""):
    return (f"<p>Institution</p> {university} <p>Program</p> {program} <p>Degree Type</p> PhD <p>Degree's Country of "
            f"Origin</p> not provided <p>Decision</p> {decision} <p>Notification</p> on 01/02/2026 <p>Undergrad GPA</p> "
            f"{gpa} <p>GRE General</p> n/a <p>GRE Verbal</p> 160 <p>Analytical Writing</p> 4.5 <p>Notes</p> {notes} "
            "<p>Timeline</p>")


def test_lost_results(spark):
    urls = lambda *values: spark.createDataFrame([(v,) for v in values], "url string")
    got = audit_jobs.lost_results({
        "listed": urls("a", "a", "b", "stored", ""), "fetched": urls("b", None, "gap"), "extracted": urls("c"),
        "standardized": urls("gap", "stored")}, urls("stored", None, "only stored"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", True, False, False, False, "fetch"), ("b", True, True, False, False, "extract"),
        ("c", False, False, True, False, "standardize"), ("gap", False, True, False, True, "load")}


def test_admission_figures(spark):
    rows = [("X", None, "Accepted", 3.0), ("X", "PhD", "rejected", 4.0), (None, "PhD", "ACCEPTED", None), ("X", "PhD", None, 100.0)]
    df = spark.createDataFrame(rows, "school string, degree string, status string, gpa double")
    got = outcome_jobs.admission_figures(df, ("school", "degree"))
    mean = pytest.approx(107 / 3)
    assert {r[:3]: r[3:] for r in map(tuple, got.collect())} == {
        ("", None, None): (4, 2, 50.0, mean, 3.0),
        ("school", "X", None): (3, 1, 33.33, mean, 3.0), ("school", None, None): (1, 1, 100.0, None, None),
        ("degree", None, None): (1, 1, 100.0, 3.0, 3.0), ("degree", None, "PhD"): (3, 1, 33.33, 52.0, None),
        ("school,degree", "X", None): (1, 1, 100.0, 3.0, 3.0), ("school,degree", "X", "PhD"): (2, 0, 0.0, 52.0, None),
        ("school,degree", None, "PhD"): (1, 1, 100.0, None, None)}
    assert outcome_jobs.admission_figures(df.limit(0), ("school", "degree")).count() == 0


def test_admissions_cube_equals_sql(spark):
    by_key = lambda rows: {tuple(r[:6]): tuple(r[6:]) for r in rows}
    df = outcome_jobs.admissions_cube(spark, SMALL)
    got = by_key(df.collect())
    want = by_key(duck(SMALL).execute(outcome_jobs.ADMISSIONS_CUBE_SQL).fetchall())
    assert got.keys() == want.keys()
    near = lambda a, b: a == b or math.isclose(a, b, rel_tol=1e-9)
    assert all(near(a, b) for key in got for a, b in zip(got[key], want[key], strict=True))
    assert df.where("grouped_by = 'term'").agg({"n_results": "sum"}).head()[0] == read_table(spark, SMALL, "applicants").count()

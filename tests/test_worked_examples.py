"""Small made-up inputs whose results were worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from table_helpers import duck, rows_of, sf_dir
from gradsift.operators import analytics, records
from gradsift.plans import questions, standardize_jobs

SMALL = sf_dir("0.01")


def _maps(spark, values):
    return spark.createDataFrame([(v,) for v in values], "record map<string,string>")


def test_loose_records_become_typed_rows(spark):
    got = records.conform_records(_maps(spark, [
        {"Program Name": "", "program": "Law 😀", "GPA": "abc", "gpa": "3.5", "gre": " 320 ", "date_added": "May 1, 2026",
         "URL link to applicant entry": "u", "other": "x"},
        {"date": "Jun 1, 2026", "program_name": "Art", "program": "ignored", "GRE AW": None, "gre_aw": "4.5"}])).collect()
    first, second = (r.asDict() for r in got)
    assert (first["program"], first["gpa"], first["gre"], str(first["date_added"]), first["url"]) == (
        "Law ", None, 320.0, "2026-05-01", "u")  # the first usable key decides, even if its value is no number
    assert (second["program"], second["date_added"], second["gre_aw"], second["url"]) == ("Art", None, 4.5, None)


def test_loose_keys(spark):
    got = records.resolve_loose_keys(_maps(spark, [
        {"Program-Name": " Law ", "UNIVERSITY": " ", "School": "X"}, {"raw text": "Law, X", "degree": "PhD"}, {"n": "1"}]))
    entity = records.entity_text(F.col("program"), F.col("university"), F.col("combined_text"))
    assert rows_of(got.select("program", "university", "combined_text", entity)) == [
        ("Law", "X", "", "Law, X"), ("PhD", "", "Law, X", "Law, X"), ("", "", "", "")]


def test_standardized_names_of_scraped_records(spark):
    fields = "url string, program string, university string"
    scraped = spark.createDataFrame([("a", "law", "ubc"), ("b", "Phisics", "Oxfrod College"), ("c", "", ""), ("a", "art", "")], fields)
    replies = spark.createDataFrame([
        (1, "a", "law, ubc", '{"standardized_program": "old"}'),
        (2, "a", "law, ubc", 'so: {"standardized_program": "Civil Law", "standardized_university": ""}')],
        "reply_id long, url string, input_text string, reply string")
    names = lambda *values: spark.createDataFrame([(v,) for v in values], "name string")
    got = standardize_jobs.standardize_scraped(scraped, replies, names("Physics", "Civil Law"),
                                               names("Oxford College", "University of British Columbia"))
    assert {(r.url, r.program, r.llm_generated_program, r.llm_generated_university) for r in got.collect()} == {
        ("a", "law", "Civil Law", "University of British Columbia"), ("b", "Phisics", "Physics", "Oxford College"),
        ("c", "", "", ""), ("a", "art", "Art", "Unknown")}


def test_analysis_report(spark):
    fields = ("program", "status", "term", "us_or_international", "gpa", "degree", "llm_generated_program",
              "llm_generated_university")
    cs = "Computer Science, MIT"
    rows = [(cs, "Accepted", "Fall 2026", "American", 4.0, "PhD", "Computer Science", "MIT"),
            (cs, "Rejected", "Fall 2026", "American", 3.0, "PhD", "Computer Science", "MIT"),
            ("Law", "Accepted on 1 May", "Fall 2026", "International", 1e20, "PhD", "Law", "X"),
            ("Computer Science JHU", None, None, None, None, "Masters", "Computer Science", "JHU")]
    rows += [(cs, "accepted", "Fall 2025", "Other", None, "PhD", "Computer Science", "MIT")] * 20
    df = spark.createDataFrame(rows, ", ".join(f"{f} {'double' if f == 'gpa' else 'string'}" for f in fields)).withColumns(
        {c: F.lit(None).cast("double") for c in ("gre", "gre_v", "gre_aw")})
    got = {(r.question_no, r.row_no, r.metric): r.value for r in analytics.analysis_report(df).collect()}
    want = {(1, 1, "applicant_count"): "3", (2, 1, "percentage_international"): "4.17", (3, 1, "average_gre"): None,
            (4, 1, "average_gpa"): "3.50", (5, 1, "acceptance_percentage"): "66.67", (7, 1, "applicant_count"): "1",
            (8, 1, "acceptance_count"): "1", (9, 1, "llm_discrepancy"): "No", (10, 1, "us_or_international"): "International",
            (10, 1, "acceptance_rate_pct"): "100.00", (10, 2, "acceptance_rate_pct"): "50.00",
            (11, 1, "llm_generated_university"): "MIT", (11, 1, "acceptance_count"): "21"}
    assert {k: got[k] for k in want} == want
    assert float(got[(3, 1, "average_gpa")]) == pytest.approx(1e20 / 3)


def test_approximate_answers_are_close(spark):
    con = duck(SMALL)
    exact = dict(con.execute("""SELECT llm_generated_university, count(DISTINCT llm_generated_program) FROM applicants
                                WHERE llm_generated_university IS NOT NULL GROUP BY 1""").fetchall())
    got = questions.approx_distinct_programs_by_university(spark, SMALL).where("llm_generated_university IS NOT NULL")
    counts = {r.llm_generated_university: r.n_programs for r in got.collect()}
    assert counts.keys() == exact.keys() and all(abs(n - exact[u]) <= max(2, 0.1 * exact[u]) for u, n in counts.items())
    gpas = dict(con.execute("""SELECT llm_generated_program, list(gpa ORDER BY gpa) FROM applicants WHERE gpa IS NOT NULL
                               GROUP BY 1 HAVING count(*) > 40""").fetchall())
    rows = {r.llm_generated_program: r for r in questions.approx_gpa_quantiles_by_program(spark, SMALL).collect()}
    for program, values in gpas.items():
        for share, found in zip((0.25, 0.5, 0.75), rows[program][2:], strict=True):
            at = share * len(values)
            assert values[int(at * 0.95) - 1] <= found <= values[min(len(values) - 1, int(at * 1.05) + 1)]

"""Reconciliation, page changes, decision dates, words, chances, archives and the outcome stream, on
rows made up here whose results were worked out by hand or by a plain second way."""

import collections
import datetime as dt
import json
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_helpers import duck, norm, rows_of, sf_dir
from gradsift.operators.admission_model import acceptance_chances
from gradsift.plans import audit_jobs, outcome_jobs, stream_jobs

SMALL = sf_dir("0.01")


def test_load_reconciliation(spark):
    fields = ("comments", "gpa")
    types = "url string, comments string, gpa double"
    source = spark.createDataFrame([
        ("a", "x  y ", 3.0), ("a", "z", 4.0),          # two versions of one result
        ("b", "Not PROVIDED", None), ("c", "A", 1.0), ("d", "m", 2.0), ("d", "m", 2.0), ("", "m", 2.0)], types)
    stored = spark.createDataFrame([
        ("a", "x y", 4.0), ("b", None, None), ("b", "n", 9.0), ("c", "a", 1.0), ("c", "b", 0.5), (None, "m", 2.0),
        ("other", "m", 2.0)], types)
    got = audit_jobs.compare_load(source, stored, fields)
    assert {(r.url, r.n_records, r.outcome, tuple(r.differing)) for r in got.collect()} == {
        ("a", 2, "same", ()), ("b", 1, "same", ()), ("c", 1, "differs", ("comments",)), ("d", 2, "missing", ()),
        ("", 1, "missing", ())}


def test_load_reconciliation_shuffles_no_comments(spark):
    types = "url string, comments string, program string"
    source = spark.createDataFrame([
        ("a", "caf\u00e9\u00a0 au\tlait ", "x"), ("b", " two  words", " x"), ("c", "one", "x "), ("d", "\u2003", "x\n"), ("e", "~", "X"),
        (None, "m", "x"), (None, "n", "x"), ("f", "1", "x"), ("f", "2", "x"), ("f", "2", "x")], types)
    stored = spark.createDataFrame([
        ("a", "caf\u00e9 au lait", "x"), ("b", "two words", "x"), ("c", "One", "x"), ("d", "not provided", "x"), ("e", "~", "x"),
        (None, "m", "x"), ("f", "3", "x"), ("f", "2", "y"), ("f", "2", "y")], types)
    got = audit_jobs.compare_load(source, stored, ("comments", "program"))
    assert {(r.url, r.n_records, r.outcome, tuple(r.differing)) for r in got.collect()} == {
        ("a", 1, "same", ()), ("b", 1, "same", ()), ("c", 1, "differs", ("comments",)), ("d", 1, "same", ()),
        ("e", 1, "differs", ("program",)), (None, 2, "missing", ()), ("f", 3, "same", ())}
    assert "md5(" in got._jdf.queryExecution().optimizedPlan().toString().split("Join ", 1)[1]
    assert audit_jobs.compare_load(source.limit(0), stored, ("comments", "program")).count() == 0


def test_load_reconciliation_of_the_tables_finds_every_url(spark):
    got = audit_jobs.load_reconciliation(spark, SMALL)
    want = duck(SMALL).execute("""
        SELECT url, count(*), url IN (SELECT url FROM applicants WHERE url IS NOT NULL)
        FROM scraped_records GROUP BY url""").fetchall()
    assert norm(rows_of(got.select("url", "n_records", F.col("outcome") != "missing"))) == norm(want)
    assert got.where("outcome = 'differs'").count() > 0


def _page(program, notes, markup=""):
    return (f"<html>{markup}<p>Institution</p> X College <p>Program</p> {program} <p>Degree Type</p> PhD "
            f"<p>Notes</p> {notes} <p>Timeline</p></html>")


def test_decision_dates(spark):
    rows = [("1", "X", " Fall 27 ", "January 5, 2026", ""), ("1", "X", "Fall 2027", "05/01/2026", ""),  # one decision
            ("2", "X", "Fall 2027", "Jan 7, 2026", "13/02/2026"), ("3", "X", "Fall 2027", "January 9, 2026", "soon"),
            ("4", "X", "Fall 2027", "January 9, 2026", "02/30/2026"), ("5", "X", "F27", "01/31/2026", "")]
    got = outcome_jobs.decision_dates(spark.createDataFrame(
        rows, "url string, university string, term string, accepted_date string, rejected_date string"))
    day = lambda m, d: dt.date(2026, m, d)
    columns = ("university", "term", "decision", "n_decisions", "first_date", "half_date", "last_date")
    assert {tuple(r) for r in got.select(*columns).collect()} == {
        ("X", "Fall 2027", "accepted", 4, day(1, 5), day(1, 7), day(1, 9)),
        ("X", "Fall 2027", "rejected", 1, day(2, 13), day(2, 13), day(2, 13)),
        ("X", "F27", "accepted", 1, day(1, 31), day(1, 31), day(1, 31))}


def test_comment_words(spark):
    root = tempfile.mkdtemp(prefix="gradsift-t-")
    rows = [("Accepted", "Été, été2ÉTÉ don't 😀"), ("accepted late", "don"), ("Rejected", "t"), ("Rejected", None),
            ("Rejected", "12 !"), ("Other", "été"), (None, "été")]
    spark.createDataFrame(rows, "status string, comments string").write.parquet(f"{root}/applicants.parquet")
    got = {r[0]: r[1:] for r in rows_of(outcome_jobs.comment_words_by_outcome(spark, root))}
    odds = lambda a, r: ((a + .5) * (1 - r + .5)) / ((2 - a + .5) * (r + .5))  # two accepted rows and one rejected
    assert got == {"été": (1, 0, odds(1, 0)), "don": (2, 0, odds(2, 0)), "t": (1, 1, odds(1, 1))}
    sql = duck(SMALL).execute(outcome_jobs.COMMENT_WORDS_BY_OUTCOME_SQL).fetchall()
    ours = {r[0]: r[1:] for r in rows_of(outcome_jobs.comment_words_by_outcome(spark, SMALL))}
    assert len(ours) == len(sql) and all(ours[w] == pytest.approx(tuple(v)) for w, *v in sql)


def _solve_whole(x, y, penalty):
    """The same regression with all weights in one matrix, by gradient steps with a checked end."""
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    assert np.abs(x.T @ (1 / (1 + np.exp(-x @ w)) - y) + penalty * w).max() < 1e-9
    return w


def test_admission_chance_equals_a_plain_solver(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        school = rng.choice(["A", "B", None, "", "rare", *"CDE"]) if i < 560 else "only open"
        gpa = rng.choice([None, 0.0, float("nan"), 90.0, *[rng.uniform(2, 4) for _ in range(6)]])
        status = rng.choice(["ACCEPTED", "accept", "Rejected", None, "Other"]) if i < 560 else None
        if gpa and 3.4 < gpa <= 4 and status == "Rejected" and rng.random() < 0.7:
            status = "Accepted"
        rows.append((i, status, school, gpa, 300.0, rng.choice([None, 150.0, 170.0]), rng.choice([3.0, 7.0])))
    df = spark.createDataFrame(rows, "p_id long, status string, llm_generated_university string, gpa double, gre double, "
                                     "gre_v double, gre_aw double").repartition(4)
    got = dict(rows_of(acceptance_chances(df)))

    decided = [r for r in rows if r[1] and r[1].lower().startswith(("accept", "reject"))]
    scales = [(0, 4, False), (260, 340, True), (130, 170, True), (0, 6, True)]
    score = lambda v, low, high, at: v if v is not None and (low < v or at and v == low) and v <= high else None
    stats = []
    for k, scale in enumerate(scales):
        known = [v for r in decided if (v := score(r[3 + k], *scale)) is not None]
        stats.append((np.mean(known), np.std(known)))
    schools = sorted({r[2] for r in decided}, key=str)

    def features(r):
        scaled = [0 if (v := score(r[3 + k], *scales[k])) is None or not stats[k][1] else (v - stats[k][0]) / stats[k][1]
                  for k in range(4)]
        return [1, *scaled, *[float(r[2] == s and type(r[2]) is type(s)) for s in schools]]
    w = _solve_whole(np.array([features(r) for r in decided]),
                     np.array([float(r[1].lower().startswith("accept")) for r in decided]), np.r_[0, np.ones(4 + len(schools))])
    rest = [r for r in rows if r not in decided]
    assert got.keys() == {r[0] for r in rest}
    for r in rest:
        assert abs(got[r[0]] - 1 / (1 + math.exp(-np.dot(features(r), w)))) < 1e-8
    assert acceptance_chances(df.where("status IS NULL OR status != 'Rejected'")).count() == 0
    assert acceptance_chances(df.limit(0)).count() == 0


def test_outcome_stream_counts_once_in_any_order(spark):
    record = lambda url, program, status: {"url": url, "program": program, "status": status}
    files = [  # made-up results
        [record("1", "Law, UBC", "Accepted"), record("1", "Art at ubc", "Accepted"), record("1", "Law, UBC", "Rejected")],
        [record("1", "Law, UBC", "Accepted"), record("", "Law", None), record(None, "Law", "")],
        [{"url_link": "2", "Program Name": "", "program_name": "Law, Oxfrd College", "status": "Accepted"}, record("3", None, "Other")]]
    want = {("University of British Columbia", "Accepted"): 1, ("University of British Columbia", "Rejected"): 1,
            ("Unknown", None): 2, ("Oxford College", "Accepted"): 1, ("Unknown", "Other"): 1}
    for order, size in (((0, 1, 2), 1), ((2, 1, 0), 1), ((0, 1, 2), None)):
        root = tempfile.mkdtemp(prefix="gradsift-stream-")
        spark.createDataFrame([("Oxford College",), ("University of British Columbia",)], "name string").write.parquet(
            f"{root}/canon_universities.parquet")
        work = f"{root}/work"
        for n, i in enumerate(order):
            (spark.createDataFrame([(f"{i}.json", json.dumps(files[i]))], "file_path string, body string").coalesce(1)
             .write.mode("append").parquet(f"{root}/record_files.parquet"))
            if size and n == 1:
                stream_jobs.streaming_outcomes_by_university(spark, root, work, size)
                # The last batch was done but its commit got lost, so it runs again.
                commits = f"{work}/checkpoint/commits"
                last = max(int(c) for c in os.listdir(commits) if c.isdigit())
                os.remove(f"{commits}/{last}")
                os.remove(f"{commits}/.{last}.crc")
        got = stream_jobs.streaming_outcomes_by_university(spark, root, work, size)
        assert collections.Counter({(r.university, r.status): r.n_results for r in got.collect()}) == want

import html as htmllib
import random
import re

import pytest
from table_helpers import duck, norm, rows_of, sf_dir
from gradsift.plans import audit_jobs as A

DATA = ["0.01", "odd"]


def _dir(data):
    return sf_dir(data) if data != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


@pytest.mark.parametrize("data", DATA)
@pytest.mark.parametrize("name,sql", [("duplicate_url_audit", A.DUPLICATE_URL_AUDIT_SQL),
                                      ("insert_if_absent", A.INSERT_IF_ABSENT_SQL)])
def test_audits_match_sql(spark, data, name, sql):
    d = _dir(data)
    assert norm(rows_of(getattr(A, name)(spark, d))) == norm(duck(d).execute(sql).fetchall())


def _cutoff_by_loop(pages, entries, mark, max_pages, idle_pages=3):
    """Plain statement of the stop rules: walk the pages in order and stop at the first
    page past the cap, wholly older than the mark, or ending a run of idle pages."""
    import datetime as dt
    first = {}
    for p, pos, url, _ in sorted(entries):
        first.setdefault(url, (p, pos))
    idle, kept = 0, []
    for ord_, p in enumerate(sorted(pages)):
        mine = [(pos, url, d) for q, pos, url, d in entries if q == p]
        dates = [dt.datetime.strptime(d, "%B %d, %Y").date() for _, _, d in mine if d]
        reasons = []
        if max_pages is not None and ord_ >= max_pages:
            reasons.append("page cap")
        if dates and all(d < mark for d in dates):
            reasons.append("older than watermark")
        new = sum(1 for pos, url, d in mine
                  if d and dt.datetime.strptime(d, "%B %d, %Y").date() >= mark
                  and first[url] == (p, pos))
        idle = idle + 1 if new == 0 else 0
        if idle >= idle_pages:
            reasons.append("idle run")
        if reasons:
            return kept, (p, ord_, reasons)
        kept.append(p)
    return kept, (None, len(kept), [])


def _python_steps(df):
    return set(re.findall(r"\w+EvalPython", df._jdf.queryExecution().executedPlan().toString()))

import pytest
from table_helpers import duck, norm, sf_dir
from gradsift.operators.names import rewrite_program, rewrite_university
from gradsift.plans import standardize_jobs as J

DATA = ["0.01", "odd"]


def _dir(data):
    return sf_dir(data) if data != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


def test_standardize_keeps_every_row(spark):
    d = _dir("0.01")
    n = duck(d).execute("SELECT count(*) FROM scraped_records").fetchall()[0][0]
    out = J.standardize_scraped_records(spark, d)
    assert out.count() == n
    assert out.where("llm_generated_university IS NULL OR llm_generated_program IS NULL").count() == 0

"""Loads, exports and streams: checked against brute-force statements, exact round
trips, and stop-and-restart runs over tables split into arriving files."""

import collections
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_helpers import duck, rows_of, sf_dir
from gradsift import profile as P
from gradsift.operators.incremental import dedup_first_seen
from gradsift.plans import stream_jobs as SS
from gradsift.sources.tables import read_table

SMALL = sf_dir("0.01")


def _multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_jsonl_writer_keeps_text_and_appends(spark):
    from gradsift.sources import sinks
    out = os.path.join(tempfile.mkdtemp(prefix="gradsift-t-"), "out")
    # Made-up values with accents, emoji, a no-break space and an empty string.
    df = spark.createDataFrame([("Café 😀", ""), ("a b", "x")], "a string, b string")
    sinks.write_jsonl(df, out, "overwrite")
    sinks.write_jsonl(df, out, "append")
    lines = [ln for f in sorted(os.listdir(out)) if f.endswith(".json")
             for ln in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
    assert len(lines) == 4 and any("Café 😀" in ln for ln in lines)
    assert all(set(json.loads(ln)) == {"a", "b"} for ln in lines)
    back = sinks.read_jsonl_strings(spark, out, ["a", "b"])
    assert _multiset(rows_of(back)) == _multiset(rows_of(df)) + _multiset(rows_of(df))
    sinks.write_jsonl(df, out, "overwrite")
    assert sinks.read_jsonl_strings(spark, out, ["a", "b"]).count() == 2


def _stored(con):
    return {r[0] for r in con.execute("SELECT url FROM applicants WHERE url IS NOT NULL").fetchall()}


def _arrive(spark, src_dir, root, table, part, parts):
    """Add one slice of ``table`` as a new file under ``<root>/<table>.parquet/``."""
    df = read_table(spark, src_dir, table)
    sliced = df.where(F.abs(F.xxhash64(*df.columns)) % parts == part)
    sliced.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def test_streaming_detail_dedup_restarts(spark):
    root = tempfile.mkdtemp(prefix="gradsift-stream-")
    work = os.path.join(tempfile.mkdtemp(prefix="gradsift-work-"), "w")
    _arrive(spark, SMALL, root, "detail_pages", 0, 3)
    _arrive(spark, SMALL, root, "detail_pages", 1, 3)
    SS.streaming_detail_dedup(spark, root, work)
    _arrive(spark, SMALL, root, "detail_pages", 2, 3)
    got = SS.streaming_detail_dedup(spark, root, work)
    again = SS.streaming_detail_dedup(spark, root, work)
    want = dedup_first_seen(read_table(spark, SMALL, "detail_pages")
                            .select("url", "fetched_at", "html"), "url", ["fetched_at", "html"])
    assert _multiset(rows_of(got)) == _multiset(rows_of(want))
    assert _multiset(rows_of(again)) == _multiset(rows_of(want))


def test_streaming_result_counts_restarts(spark):
    root = tempfile.mkdtemp(prefix="gradsift-stream-")
    work = os.path.join(tempfile.mkdtemp(prefix="gradsift-work-"), "w")
    _arrive(spark, SMALL, root, "applicants", 0, 2)
    SS.streaming_result_counts(spark, root, work)
    _arrive(spark, SMALL, root, "applicants", 1, 2)
    got = SS.streaming_result_counts(spark, root, work)
    want = duck(SMALL).execute(
        "SELECT term, status, count(*) FROM applicants GROUP BY ALL").fetchall()
    assert _multiset(rows_of(got)) == _multiset(want)


def test_resumable_enrichment_resumes(spark):
    from gradsift.operators.pipeline import enrich_resumable, enriched
    out = os.path.join(tempfile.mkdtemp(prefix="gradsift-t-"), "out")
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    calls = []

    def step(b):
        calls.append(1)
        return b.withColumn("twice", F.col("k") * 2)

    assert enrich_resumable(spark, df, ["k"], step, out, 100, 3) == 3
    assert enrich_resumable(spark, df, ["k"], step, out, 100, None) == 7
    assert enrich_resumable(spark, df, ["k"], step, out, 100, None) == 0
    got = enriched(spark, out)
    assert sorted(r[0] for r in got.select("k").collect()) == list(range(1000))
    assert got.where(F.col("k") != F.floor(F.col("twice") / 2)).count() == 0
    assert {(r[0], r[1]) for r in got.groupBy("batch_id").agg(F.min("k")).collect()} == \
        {(b, b * 100) for b in range(10)}
    with pytest.raises(ValueError):
        enrich_resumable(spark, df.limit(0), ["k"], step, out + "2", 100)


def test_enrichment_redoes_a_run_that_broke_off(spark, monkeypatch):
    from gradsift.operators import pipeline
    out = os.path.join(tempfile.mkdtemp(prefix="gradsift-t-"), "out")
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    assert pipeline.enrich_resumable(spark, df, ["k"], lambda b: b, out, 10, 2) == 2

    def broken(*args, **kwargs):
        raise OSError("made-up failure after the rows were written")
    with monkeypatch.context() as m:
        m.setattr(pipeline, "append_entry", broken)
        with pytest.raises(OSError):
            pipeline.enrich_resumable(spark, df, ["k"], lambda b: b, out, 10, 1)
    assert pipeline.enriched(spark, out).count() == 20
    assert pipeline.enrich_resumable(spark, df, ["k"], lambda b: b, out, 10) == 3
    assert sorted(r.k for r in pipeline.enriched(spark, out).collect()) == list(range(50))


def test_ordinals_are_gapless_over_many_partitions(spark):
    from gradsift.operators.incremental import with_ordinals
    df = spark.range(0, 300_000, 1, 8).select(
        F.xxhash64("id").alias("k"), F.repeat(F.col("id").cast("string"), 20).alias("wide"))
    got = with_ordinals(df, ["k"], "n")
    row = got.agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")).head()
    assert tuple(row) == (300_000, 300_000, 0, 299_999)


BATCH = "url string, date_added date, program string, n long"


def _batch(spark, rows):
    names = ("program", "comments", "status", "term", "us_or_international", "degree", "llm_generated_program",
             "llm_generated_university")
    df = spark.createDataFrame(rows, BATCH)
    return df.withColumns({c: F.lit(None).cast("string") for c in names if c not in df.columns}
                          | {c: F.lit(None).cast("double") for c in P.DOUBLE_COLUMNS})

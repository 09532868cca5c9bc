import pytest
from table_helpers import duck, rows_of, sf_dir

DATA = ["0.01", "odd"]


def _dir(data):
    return sf_dir(data) if data != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


def _files(d):
    return duck(d).execute("SELECT file_path, body FROM record_files").fetchall()


def _strings(m):
    return {k: v for k, v in m.items() if v is not None}


def test_document_shapes(spark):
    from gradsift.sources.json_records import read_json_documents
    # Made-up file bodies covering each envelope shape and the rejected kinds.
    bodies = [("a", '[{"x": "1"}, "s", {"y": 2}]'), ("b", '{"rows": [{"x": "1"}, {"x": "2"}]}'),
              ("c", '{"data": [{"x": "1"}, {"x": "2"}], "n": 2}'), ("d", '{"x": "only"}'),
              ("e", "42"), ("f", ""), ("g", '[{"url": '), ("h", '{"a": 1, "a": 2}'),
              ("i", '{"x": 1}\n{"x": 2}')]
    df = spark.createDataFrame(bodies, "file_path string, body string")
    recs, rej = read_json_documents(df)
    counts = {}
    for p, _, _ in rows_of(recs):
        counts[p] = counts.get(p, 0) + 1
    assert counts == {"a": 2, "b": 2, "c": 2, "d": 1}
    assert sorted(p for p, _ in rows_of(rej)) == ["e", "f", "g", "h", "i"]


def test_text_after_a_closed_value_is_rejected(spark):
    from gradsift.sources import json_records as R
    bodies = [('{"a": 1}] garbage\n{"a": 2}\n3',), ("[1, 2]",), ('{"a": 1}',), ("",)]
    files = spark.createDataFrame([(str(i), *b) for i, b in enumerate(bodies)], "file_path string, body string")
    records, rejects = R.read_json_auto(files)
    assert sorted((r.file_path, r.record["a"]) for r in records.collect()) == [("0", "2"), ("2", "1")]
    assert sorted((r.file_path, r.line_no or 0) for r in rejects.collect()) == [
        ("0", 1), ("0", 3), ("1", 0), ("3", 0)]
    records, rejects = R.read_json_documents(files)
    assert [r.file_path for r in records.collect()] == ["2"]
    assert sorted(r.file_path for r in rejects.collect()) == ["0", "1", "3"]


def test_a_huge_score_does_not_stop_the_mean(spark):
    from gradsift.functions.numeric import mean2
    df = spark.createDataFrame([(3.0,), (4.0,), (1e20,), (None,)], "x double")
    assert df.agg(mean2(df.x)).head()[0] == (3 + 4 + 1e20) / 3
    assert df.where("x < 5 OR x IS NULL").agg(mean2(df.x)).head()[0] == 3.5

"""The whole chain on documents made up here."""

import random

import corpus_pipeline


def _prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))


def test_only_clean_documents_reach_the_batches(spark, tmp_path):
    passage = _prose(1000, 30)
    texts = {i: _prose(i, 60) for i in range(60)}
    unwanted = {100: texts[0], 101: _prose(101, 5), 102: f"{_prose(102, 40)} {passage}", 103: None, 104: "",
                105: texts[1].replace(texts[1].split()[7], "other")}
    rows = [(i, t, None if i == 3 else "en", "web", len(t or "")) for i, t in {**texts, **unwanted}.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, docs in (("full", rows), ("empty", [])):
        spark.createDataFrame(docs, columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    batches = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert {r.doc_id: r.piece_text for r in batches.select("input_row.doc_id", "piece_text").collect()} == texts
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0

"""Sharding, packing, archives, backoff scores and the secret scan on rows made up here."""

import glob
import itertools
import math
import os
import random
import re
import tempfile
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import zstandard
from pyspark.sql import functions as F

from gradsift.llm import archives, backoff, packing, secrets, shards
from gradsift.session import cut_lineage


def test_shards_are_even_and_slots_gapless(spark):
    df = spark.range(0, 1003).withColumn("slot", F.lit("clash")).unionByName(
        spark.createDataFrame([(None, "x")] * 2, "id long, slot string"))
    got = shards.assign_shards(df, [F.col("id")], 10)
    sizes = {r[0]: r[1:] for r in got.groupBy("shard").agg(
        F.count(F.lit(1)), F.count_distinct("slot"), F.max("slot") + 1).collect()}
    assert len(sizes) == 10 and sorted(s[0] for s in sizes.values()) == [100] * 5 + [101] * 5
    assert all(len(set(s)) == 1 for s in sizes.values())
    assert shards.assign_shards(df.limit(0), [F.col("id")], 10).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(0, 20_000)
    place = lambda n: shards.assign_shards(df, [F.col("id")], n, slack=0.25).select("id", "shard")
    moved = place(10).join(place(11).withColumnRenamed("shard", "new"), "id").where("shard != new").count()
    assert moved < 0.2 * 20_000  # an even share of the new shard is 9 %


def test_bucket_bounds_are_optimal():
    counts = np.array([0, 5, 0, 3, 9, 1, 0, 2, 4])
    lengths = [n for n in range(1, 9) if counts[n]]

    def padded(bounds):
        return sum(counts[n] * min(b for b in bounds if b >= n) for n in lengths)
    for k in (1, 2, 3, 20):
        best = min(padded((*c, 8)) for c in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
        assert padded(packing.best_bounds(counts, k)) == best
    assert packing.best_bounds(np.zeros(5, int), 3) == []


def test_packing_keeps_every_word(spark):
    texts = {i: " ".join(f"w{i}x{k}" for k in range(i * 7)) for i in range(40)}
    rows = [(i, t, 1) for i, t in texts.items()] + [(90, None, 1), (91, " \n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    got = packing.pack_batches(docs, context=50, buckets=4, batch_tokens=200).collect()
    for i, t in texts.items():
        pieces = sorted((r.piece, r.piece_text) for r in got if r.input_row.doc_id == i)
        assert " ".join(p[1] for p in pieces) == t
    places = {(r.bucket_length, r.batch, r.place) for r in got}
    assert len(places) == len(got) and len({r.bucket_length for r in got}) == 4
    assert all(r.n_tokens <= r.bucket_length and r.place < max(1, 200 // r.bucket_length) for r in got)
    assert packing.pack_batches(docs.limit(0)).count() == 0


def test_archives_round_trip_and_decode_as_zstandard(spark):
    html = [f"<html><body>made-up page {i} " + "common words of all pages " * 20 + str(i * i) for i in range(300)]
    rows = [(i, f"http://x.test/{i}", h) for i, h in enumerate(html)]
    rows += [(500, None, html[3]), (501, "u", html[3]), (502, "u", None), (503, "u\r\nX: 1", "é\r\n\r\n")]
    path = tempfile.mkdtemp(prefix="gradsift-t-") + "/archives"
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path,
                            "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, _, h in rows:
        if i in (3, 500):
            assert (got[i].record_type, got[i].refers_to, got[i].payload) == ("revisit", 501, None)
        else:
            assert got[i].refers_to is None and bytes(got[i].payload).decode() == (h or "")
    raw = max((open(f, "rb").read() for f in glob.glob(path + "/part-*")), key=len)
    size = int.from_bytes(raw[4:8], "little")
    known = zstandard.ZstdCompressionDict(raw[8:8 + size])
    text = zstandard.ZstdDecompressor(dict_data=known).stream_reader(raw[8 + size:], read_across_frames=True).read()
    assert raw[:4] == archives.DICTIONARY_MAGIC and text.startswith(b"WARC/1.1\r\n") and len(text) > len(raw)


def test_backoff_scores_are_probabilities(spark):
    learned = ["a b a b c", "a c d", "b b a", None]
    words = ["a", "b", "c", "d", "unknown"]
    docs = spark.createDataFrame(
        [(i, t, False) for i, t in enumerate(learned)]
        + [(10 + i, f"{v} {w}", True) for i, (v, w) in enumerate(itertools.product(words, words))],
        "doc_id long, text string, held boolean")
    got = {r.id: r for r in backoff.score_texts(docs, "doc_id", "text", F.col("held")).collect()}
    assert got[3].n_tokens == 1 and got[0].train_tokens == 15
    # All texts of two words together are less likely than all texts of any length.
    total = sum(10 ** r.score for i, r in got.items() if i >= 10)
    assert 0 < total < 1 and all(math.isfinite(r.score) for r in got.values())


def katz(learned, texts):
    """log10 probability of each text by single words and by word pairs, straight from the definition."""
    tokens = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    pairs_of = lambda t: list(zip(["<start>", *tokens(t)], tokens(t)))
    single = Counter(w for t in learned for w in tokens(t))
    double = Counter(p for t in learned for p in pairs_of(t))

    def discounted(counts):
        having = Counter(counts.values())
        rest = 6 * having[6] / having[1] if having[1] else 1
        def value(r):
            if r > 5:
                return r
            factor = ((r + 1) * having[r + 1] / having[r] / r - rest) / (1 - rest) if rest < 1 else 0
            return r * (factor if 0 < factor < 1 else r / (r + 1))
        return {x: value(r) for x, r in counts.items()}

    total, by_word, by_pair = sum(single.values()), discounted(single), discounted(double)
    mass = min(sum(by_word.values()) / total, total / (total + 1))
    alone = lambda w: by_word[w] / sum(by_word.values()) * mass if w in single else 1 - mass

    def chance(before, word):
        after = [w for v, w in double if v == before]
        if not after:
            return alone(word)
        count = sum(double[before, w] for w in after)
        kept = sum(by_pair[before, w] for w in after)
        share = min(kept / count, count / (count + 1))
        if word in after:
            return by_pair[before, word] / kept * share
        return (1 - share) * alone(word) / (1 - sum(map(alone, after)))

    return [(sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in tokens(t)),
             sum(math.log10(chance(*p)) for p in pairs_of(t))) for t in texts]


def test_backoff_scores_equal_the_definition(spark):
    r = random.Random(4)
    text = lambda n: " ".join(r.choice("abcdefghijklmnopqrstuvwxyz"[:r.randint(1, 26)]) for _ in range(n))
    learned = [text(r.randint(1, 30)) for _ in range(40)] + ["A b\tC", "a b c", "a b c", "", None, text(5000)]
    learned += [" ".join(f"w{i}" for i in range(n)) for n in (40, 15, 8, 3)]
    unseen = ["a b zebra", "zebra zebra a", text(3000), "", None]
    docs = spark.createDataFrame([(i, t, i >= len(learned)) for i, t in enumerate(learned + unseen)],
                                 "doc_id long, text string, held boolean")
    got = backoff.score_texts(docs, "doc_id", "text", F.col("held")).orderBy("id").collect()
    expected = katz(learned, learned + unseen)
    assert len(got) == len(expected)
    for row, (base, score) in zip(got, expected, strict=True):
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, score, rel_tol=1e-9)


def test_backoff_scores_do_not_depend_on_blocks_and_shares(spark):
    r = random.Random(5)
    texts = [" ".join(r.choice("abcdefgh") + r.choice(["", "", "x", "y", "z"]) for _ in range(r.randint(0, 60)))
             for _ in range(60)] + ["only here", "only there and a", None]
    docs = spark.createDataFrame([(i, t, i % 4 == 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, held boolean")
    expected = katz([t for i, t in enumerate(texts) if i % 4 != 3], texts)
    # With shares this small, the pairs of most contexts are dealt over several of them.
    got = backoff.score_texts(docs, "doc_id", "text", F.col("held"), block=100, share=160).orderBy("id").collect()
    for row, (base, score) in zip(got, expected, strict=True):
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, score, rel_tol=1e-9)


def test_scoring_writes_two_thirds_of_the_texts_size_at_most(spark, monkeypatch):
    r = random.Random(6)
    texts = [" ".join(f"{int(r.paretovariate(0.7)) % 20000:x}" for _ in range(2000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    written = []

    def measured(df):
        table = cut_lineage(df)
        written.extend(os.path.getsize(unquote(urlparse(f).path)) for f in table.inputFiles())
        return table

    monkeypatch.setattr(backoff, "cut_lineage", measured)
    assert backoff.score_texts(docs, "doc_id", "text", F.lit(False)).count() == len(texts)
    assert 0 < sum(written) < sum(map(len, texts)) * 2 / 3


def test_no_texts_give_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, held boolean")
    assert backoff.score_texts(docs, "doc_id", "text", F.col("held")).count() == 0


def test_forest_tells_secrets_from_other_long_strings(spark):
    import hashlib
    made_up = lambda i: hashlib.sha1(str(i).encode()).hexdigest()  # no real credential
    def rows(numbers):
        return [(i, f"see this {'token = ' if i % 2 else 'commit : '}{made_up(i)} here") for i in numbers]
    frame = lambda r: spark.createDataFrame(r, "doc_id long, text string")
    labelled = secrets.candidates(frame(rows(range(80))), "doc_id", "text").withColumn(
        "label", F.col("doc_id") % 2)
    model = secrets.train(labelled, ["here", "this"])
    test = frame(rows(range(100, 140)) + [(1, None), (2, ""), (3, "plain words only")])
    got = secrets.find_secrets(test, model, ["here", "this"]).collect()
    assert len(got) == 40 and all(r.is_secret == bool(r.doc_id % 2) for r in got)


def test_a_word_gives_all_its_candidates(spark):
    one, two = "0123456789abcdef" * 2, "fedcba9876543210" * 2  # made up for this test
    docs = spark.createDataFrame([(1, f'see {{"id":"{one}","key":"{two}","again":"{one}"}} here')],
                                 "doc_id long, text string")
    got = secrets.candidates(docs, "doc_id", "text").collect()
    assert sorted((r.word_no, r.part_no, r.candidate, r.before, r.after) for r in got) == [
        (1, k, c, "see", "here") for k, c in enumerate((one, two, one))]

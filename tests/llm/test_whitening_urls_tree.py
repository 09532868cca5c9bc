"""Whitening, url rules and the tree of conversation openings against brute-force versions, on rows
made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradsift.llm import prefix_tree, url_rules, whitening


def test_eigenvectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(5)
    q = np.linalg.qr(rng.normal(size=(24, 24)).astype(np.longdouble).astype(float))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        q = q @ (1.5 * np.eye(24) - 0.5 * q.T @ q)
    values = np.array([9, 9 - 1e-9, 9 - 2e-9, 5, 5, 3, 3 - 1e-7, *np.linspace(2, 0, 17)])
    got, x = whitening.eigenvectors(q * values @ q.T)
    assert np.abs(got - values).max() < 1e-14 * 9
    assert np.abs(x.T @ x - np.eye(24)).max() < 1e-14
    single = [0, 1, 2, *range(5, 24)]  # the two equal eigenvalues share a plane of eigenvectors
    assert np.abs(np.abs((q.T @ x)[single, single].astype(float)) - 1).max() < 1e-12
    assert np.abs((q.T @ x)[0, 1:]).max() < 1e-8


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitening_equals_a_plain_solution(spark, kind):
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 300) + 100_000
    cast = int if kind == "long" else float
    rows = [(i, [cast(v) for v in r], "clash") for i, r in enumerate(x)]
    bad = [(900, None, "x"), (901, [None] + [cast(1)] * 5, "x")]
    bad += [(902, [float("nan")] + [1.0] * 5, "x"), (903, [float("inf")] + [1.0] * 5, "x")] * (kind == "double")
    df = spark.createDataFrame(rows + bad, f"id long, v array<{kind}>, whitened string").repartition(5)
    model = whitening.fit_whitening(df, "v", 4)
    got = whitening.whiten(df, "v", model)
    assert model.n == 400 and model.sums == x.sum(axis=0).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got.orderBy("id").collect()])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-8
    assert whitening.identity_error(got, "whitened", 4) < 1e-10
    assert abs(model.total - values.sum()) < 1e-6


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, v array<double>")
    model = whitening.fit_whitening(df, "v")
    assert model.n == 3 and [r.whitened for r in whitening.whiten(df, "v", model).collect()] == [[]] * 3
    empty = whitening.fit_whitening(df.limit(0), "v")
    assert empty.n == 0 and whitening.whiten(df.limit(0), "v", empty).count() == 0


RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", None, "block"), ("a.com", "/x/y", "allow"), ("a.com", "/x/y", "block"), (None, "/", "block"),
         ("b.a.com", "/", "allow"), ("", "/", "block")]


def judge(url):
    """Every rule in turn."""
    head, mark, rest = (url or "").partition("://")
    rest = rest if mark else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = []
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if rule_host and (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            fits.append((len(rule_host + rule_path), len(rule_host), verdict == "block", rule_host + rule_path))
    best = max(fits, default=None)
    return host, path, best and best[3], ("block" if best[2] else "allow") if best else "allow"


def test_url_rules_equal_a_test_of_every_rule(spark):
    rng = random.Random(1)
    hosts = ["org", "example.org", "www.EXAMPLE.org", "notexample.org", "a.com", "c.b.a.com", "com", "x.net", "",
             "example.org.", "É.org", "a.com:80"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/12/3", "/en/2", "/x/y", "/x/yz?q=/es/", "?u=://org/", "#/en/1",
             "//", "/x//y", "/" + "deep/" * 3000]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme.org/", "://", "a://b://org/", "line\n://org/\n1"] + urls[:9]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(df, "url", rules)
    rows = {r.input_row.id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert len(rows) == len(urls) == got.count()
    for i, u in enumerate(urls):
        assert rows[i] == judge(u), u
    assert {r.verdict for r in url_rules.judge_urls(df, "url", rules.limit(0), "block").collect()} == {"block"}
    assert url_rules.judge_urls(df.limit(0), "url", rules).count() == 0


def plain_tree(conversations):
    """The tree from whole paths. ``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for c in sorted(conversations):
        turns = conversations[c]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda q: [p for p in members if len(p) == len(q) + 1 and p[:len(q)] == q]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        out.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children(path)),
                 sum(not children(p) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [1, 3, 4])
def test_tree_equals_one_from_whole_paths(spark, block):
    rng = random.Random(block)
    said = ["", "yes", "no 😀", "a" * 50_000]  # made-up turns
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(said)) for _ in range(rng.randrange(8))]
                     for c in range(-5, 40)}
    conversations |= {c: [("user", "same")] * 6 for c in range(5000, 14000, 300)}  # copies
    conversations |= {c: [("user", "same")] * 9 for c in (70, 71)}
    rows = [(c, i, r or None, t or None, "x") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    rows.append((None, 1, "user", "no conversation", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids, block)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_tree(conversations)


def test_tree_of_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, "user", "first"), (1, 5, "user", "b"), (1, 5, "user", "b"),
                                   (2, 0, "user", "first")],
                                  "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth, r.n_convs) for r in prefix_tree.prefix_tree(turns).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
    assert prefix_tree.prefix_tree(turns.limit(0), turns.select("conv_id")).count() == 1

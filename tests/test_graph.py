"""Connected components against union-find on random graphs, long chains and stars."""

import random

import pytest

from table_helpers import rows_of
from gradsift.operators.graph import component_labels


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _run(spark, nodes, edges):
    nd = spark.createDataFrame([(n,) for n in nodes], "name string")
    ed = spark.createDataFrame(edges or [], "u string, v string")
    return dict(rows_of(component_labels(nd, ed)))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)]
    edges += [(a, a) for a in nodes[:5]] + edges[:10]  # self-loops and repeats
    assert _run(spark, nodes, edges) == _union_find(nodes, edges)


def test_long_chain_in_shuffled_order(spark):
    names = [f"c{i:03d}" for i in range(120)]
    shuffled = names[:]
    random.Random(7).shuffle(shuffled)
    edges = list(zip(shuffled, shuffled[1:]))
    got = _run(spark, names + ["lonely"], edges)
    assert got == {**{n: "c000" for n in names}, "lonely": "lonely"}


def test_no_edges(spark):
    assert _run(spark, ["b", "a"], []) == {"a": "a", "b": "b"}

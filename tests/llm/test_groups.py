"""Groups of linked ids against plain reachability."""

import random

import numpy as np
import pytest

from gradsift.llm.groups import linked_groups, roots


def reachable(links):
    """The smallest id that can be reached from each id, by visiting all of them."""
    near = {}
    for u, v in links:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    least = {}
    for start in sorted(near):
        todo = [] if start in least else [start]
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = start
                todo.extend(near[at])
    return least


def scattered(n):
    rng = random.Random(5)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(n // 2)]


LINKS = {
    "chain": random.Random(3).sample([(i, i + 1) for i in range(60)], 60),
    "star around the largest": [(1000, i) for i in range(50)],
    "scattered": scattered(200),
    "repeated, alone and negative": [(7, 7), (3, -2), (3, -2), (-2, 3), (-2, -9)],
}


@pytest.mark.parametrize("name", LINKS)
def test_groups_in_small_shares_equal_reachability(spark, tmp_path, name):
    spark.createDataFrame(LINKS[name], "u long, v long").write.parquet(str(tmp_path / "links"))
    links = spark.read.parquet(str(tmp_path / "links"))
    assert {r.id: r.label for r in linked_groups(links, share=7).collect()} == reachable(LINKS[name])


def test_no_links_give_no_groups(spark):
    assert linked_groups(spark.createDataFrame([], "u long, v long")).count() == 0


def test_roots_of_a_share():
    links = np.array(scattered(300))
    ids, root = roots(links[:, 0], links[:, 1])
    assert dict(zip(ids.tolist(), root.tolist(), strict=True)) == reachable(links.tolist())

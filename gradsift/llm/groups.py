"""Groups of linked documents by union-find, spread over many tasks.

Each task takes a share of the links, of bounded size, and finds its groups by union-find. A
document that several shares know may have a different root in each; all of them then learn the
smallest of these roots and unite what it connects. This repeats until the shares agree. What
a share learns lets it ask about documents further away, so a chain of links halves with every
round. A document meets at most one row per share, however many links it has, so a document
with very many copies is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradsift.session import cut_lineage, only_result_stays

#: Links in one share.
SHARE = 1 << 20
_KNOWN = "share long, id long, root long"


def roots(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different id of the links, in order, and the smallest id that links lead to."""
    ids, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = place[:len(one)], place[len(one):]
    root = np.arange(len(ids))
    while True:
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        apart = low != high
        if not apart.any():
            return ids, ids[root]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, further := root[root]):
            root = further


def _known(share: int, one: np.ndarray, two: np.ndarray) -> pa.Table:
    ids, root = roots(one, two)
    return pa.table({"share": np.full(len(ids), share, np.int64), "id": ids, "root": root})


def _divide(size: int):
    """Cut the links of a task into shares and find the groups of each."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, share = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                held.append(batch.slice(start, size))
                rows += held[-1].num_rows
                if rows >= size:
                    links = pa.Table.from_batches(held)
                    yield from _known(share, links["u"].to_numpy(), links["v"].to_numpy()).to_batches()
                    held, rows, share = [], 0, share + 1
        if held:
            links = pa.Table.from_batches(held)
            yield from _known(share, links["u"].to_numpy(), links["v"].to_numpy()).to_batches()
    return divide


def _unite(share: pa.Table) -> pa.Table:
    """Groups of one share after it learned the smallest root of each of its documents."""
    ids = share["id"].to_numpy()
    return _known(share["share"][0].as_py(), np.concatenate([ids, ids]),
                  np.concatenate([share["root"].to_numpy(), share["label"].to_numpy()]))


@only_result_stays
def linked_groups(links: DataFrame, share: int = SHARE) -> DataFrame:
    """``id`` and ``label``, the smallest id that links lead to, for every id of the links.

    ``links`` has the long columns ``u`` and ``v`` without nulls and is a written table, so that
    a repeated task sees the same rows. A link from an id to itself names an id that may have no
    other. Repeated links change nothing; without links there are no rows.
    """
    known = links.select("u", "v").mapInArrow(_divide(share), _KNOWN)
    while True:
        met = cut_lineage(known.groupBy("id").agg(
            F.min("root").alias("label"), F.max("root").alias("other"),
            F.collect_list(F.struct("share", "root")).alias("known")))
        if met.where("label != other").isEmpty():
            return met.select("id", "label")
        known = (met.select("id", "label", F.inline("known"))
                 .groupBy("share").applyInArrow(_unite, _KNOWN))

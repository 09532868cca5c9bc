"""Consistent-hash sharding with virtual nodes and bounded loads.

Shards stand on a hash ring at many virtual nodes. A row's home is the first virtual node
clockwise of its key. No shard takes more than its quota: rows that find a shard full
continue clockwise to the next one with room.

The ring has a fixed number of cells. One aggregation counts the rows of each cell; from
those counts alone it follows which stretch of a cell's rows goes to which shard. A row then
needs only its rank within its own cell, so no step gathers a shard, and the plan handed to
the executors has a size set by the ring, not by the data.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.sources.tables import read_table

RING_BITS = 14


def ring_nodes(shards: int, virtual_nodes: int, ring_bits: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's nodes depend on its own
    number alone, so one more shard leaves the others where they are."""
    place = lambda shard, node: int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
    return sorted((place(s, v) >> (64 - ring_bits), s)
                  for s in range(shards) for v in range(virtual_nodes))


def quotas(total: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may take: the even share times 1 + slack. Without slack the quotas
    add up to the total, so that all shards fill and sizes differ by one row at most."""
    if slack:
        return [math.ceil(total * (1 + slack) / shards)] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def allot(counts: dict[int, int], nodes: Sequence[tuple[int, int]], room: list[int]
          ) -> list[tuple[int, int, int, int, int, int]]:
    """Stretches (cell, from rank, to rank, shard, first slot, home shard) of each cell's rows.

    Every cell first fills its home shard; what is left over then continues clockwise.
    """
    room, used, out, left = list(room), [0] * len(room), [], []

    def put(cell, low, n, shard, home):
        take = min(n, room[shard])
        if take:
            out.append((cell, low, low + take, shard, used[shard], home))
            room[shard] -= take
            used[shard] += take
        return take

    cells = [c for c, _ in nodes]
    for cell, n in sorted(counts.items()):
        at = bisect_left(cells, cell) % len(nodes)
        taken = put(cell, 0, n, nodes[at][1], nodes[at][1])
        if taken < n:
            left.append((cell, taken, n, nodes[at][1]))
    for cell, low, n, home in left:
        while low < n:
            nodes = [x for x in nodes if room[x[1]]] if not room[nodes[0][1]] else nodes
            at = bisect_left(nodes, (cell, -1))
            shard = next(s for _, s in (*nodes[at:], *nodes[:at]) if room[s])
            low += put(cell, low, n - low, shard, home)
    return out


def assign_shards(df: DataFrame, key: Sequence[Column], shards: int, virtual_nodes: int = 64,
                  slack: float = 0.0, ring_bits: int = RING_BITS) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (gapless from 0 within the shard) and ``home_shard``.

    ``key`` places a row on the ring and should tell rows apart. Null is a key like any other;
    rows with equal keys take neighbouring slots in any order. An empty table stays empty. Columns of the
    input that have the added names are replaced.
    """
    spark = df.sparkSession
    place = F.xxhash64(*key)
    cell = F.shiftrightunsigned(place, 64 - ring_bits).cast("int")
    counts = {r[0]: r[1] for r in df.groupBy(cell).count().collect()}  # at most 2^ring_bits
    stretches = allot(counts, ring_nodes(shards, virtual_nodes, ring_bits),
                      quotas(sum(counts.values()), shards, slack))
    plan = spark.createDataFrame(
        stretches, "_cell int, _low long, _high long, shard int, _slot long, home_shard int")
    ranked = (df.drop("shard", "slot", "home_shard")
                .withColumns({"_cell": cell, "_place": place})
                .withColumn("_rank", F.row_number().over(
                    Window.partitionBy("_cell").orderBy("_place", *key)) - 1))
    # The plan has one row per ring cell and at most one more per filled shard.
    return (ranked.join(F.broadcast(plan), "_cell")
                  .where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
                  .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_low"))
                  .drop("_cell", "_place", "_rank", "_low", "_high", "_slot"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most."""
    text = F.col("text")
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = assign_shards(sized, [F.col("doc_id")], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard")

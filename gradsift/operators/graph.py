"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest
node; each round is two grouped minima and two equi-joins, and the number of rounds
grows with the logarithm of the component size, not with the longest chain. Each
round's edges are written to the shared folder, so neither the lineage nor the
plan grows with the number of rounds and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradsift.session import cut_lineage, only_result_stays


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest node around u. Edges may repeat."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(mins, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every neighbour smaller than u to the smallest of them, for edges whose u is
    the larger node."""
    mins = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(mins, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("u") != F.col("v"))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes: equal when a round changed nothing."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).head())


@only_result_stays
def component_labels(nodes: DataFrame, edges: DataFrame, node_col: str = "name",
                     label_col: str = "cluster") -> DataFrame:
    """(node, label) for every node: label = the smallest node of its component.

    ``nodes`` has column ``node_col``; ``edges`` has columns ``u`` and ``v`` of the same
    type (self-loops and repeats are ignored). A node without edges is its own label.
    """
    current = cut_lineage(_canonical(edges))
    seen = _fingerprint(current)
    while seen[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    # Every component is now a star whose centre is its smallest node.
    label = current.groupBy("u").agg(F.min("v").alias("_m"))
    return (nodes.select(F.col(node_col)).distinct()
                 .join(label, nodes[node_col] == label["u"], "left")
                 .select(F.col(node_col),
                         F.coalesce(F.least(F.col("_m"), F.col(node_col)), F.col(node_col))
                          .alias(label_col)))

"""The tree of shared conversation openings, to train on every common opening only once.

A node stands for a distinct sequence of first turns. Conversations are compared by digests, first
in blocks of several turns. Only where blocks with the same opening differ are their turns compared
one by one, and of equal blocks only one. Texts are read once and never shuffled.

The digest of an opening is the exclusive or of a hash of every turn with its place, so a window can
keep it up over a conversation of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradsift.session import cut_lineage

#: Conversation ids that agree in all but so many bits are listed together before they are hashed.
_LIST_BITS = 12
_ROOT = "named_struct('a', 0L, 'b', 0L)"


def opening_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, chars, opening, before) for every turn: its place from 1, the characters of
    its text, and the digests of the conversation up to it and up to the turn before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length tells where the text begins.
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    placed = (turns.where("conv_id IS NOT NULL")
              .select("conv_id", "turn", said.alias("said"), F.length(text).cast("long").alias("chars"))
              .withColumn("depth", F.row_number().over(by_turn).cast("long"))
              .withColumns({c: F.xxhash64(F.lit(c), "depth", "said") for c in "ab"}))
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({f"{c}_all": F.bit_xor(c).over(so_far) for c in "ab"})
    return summed.select(
        "conv_id", "depth", "chars",
        F.struct(F.col("a_all").alias("a"), F.col("b_all").alias("b")).alias("opening"),
        F.struct(*[F.col(f"{c}_all").bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("before"))


def _nodes(turns: DataFrame, block: int) -> DataFrame:
    """One row per distinct opening of at least one turn: opening, before, depth, chars, conv_id (the
    smallest conversation that begins so) and n_convs."""
    turns = turns.withColumn("block", F.floor((F.col("depth") - 1) / block))
    blocks = turns.groupBy("conv_id", "block").agg(F.min_by("before", "depth").alias("start"),
                                                   F.max_by("opening", "depth").alias("end"))
    # The smallest conversation of equal blocks stands for all of them.
    groups = cut_lineage(blocks.groupBy("block", "start", "end").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    alone = (groups.groupBy("block", "start").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
             .where("n = 1").select("conv_id", "block", F.lit(True).alias("alone")))
    chosen = groups.drop("start", "end").join(alone, ["conv_id", "block"], "left")
    rows = turns.join(chosen, ["conv_id", "block"])
    columns = ["opening", "before", "depth", "chars", "conv_id", "n_convs"]
    # Equal openings within blocks that differ are one node.
    parted = rows.where("alone IS NULL").groupBy("opening", "before", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return rows.where("alone").select(columns).unionByName(parted.select(columns))


def _below(nodes: DataFrame, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves and saved characters of every subtree, in two parts to add up.

    The nodes named after one conversation are the last stretch of its path. The first part is each
    node with the sums over its own stretch from there on. The second adds, for every opening, the
    whole stretches of other conversations that begin below it.
    """
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = nodes.withColumns({"leaves": F.sum((F.col("n_children") == 0).cast("long")).over(onward),
                             "saved": F.sum((F.col("n_convs") - 1) * F.col("chars")).over(onward)})
    stretches = own.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("leaves").alias("leaves"),
                                           F.max("saved").alias("saved"))
    passed = (turns.select("conv_id", "depth", "opening").join(stretches, "conv_id").where("depth < top")
              .select("opening", "leaves", "saved"))
    from_root = stretches.where("top > 0").select(F.expr(_ROOT).alias("opening"), "leaves", "saved")
    return own, passed.unionByName(from_root).groupBy("opening").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined lists of each opening; rows come ordered by opening."""
    at, state = None, None
    out = lambda: pa.RecordBatch.from_pylist([{"opening": at, "ends_sha256": state.hexdigest()}], pa.schema(
        [("opening", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            if row["opening"] != at:
                if at is not None:
                    yield out()
                at, state = row["opening"], hashlib.sha256(row["ids"].encode())
            else:
                state.update(b"," + row["ids"].encode())
    if at is not None:
        yield out()


def _ends(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every opening that is a whole conversation, the digest of the ids of those conversations.

    Ids are listed in ranges first, so a conversation with very many copies leaves few rows to the
    one task that must hash them in order. That task holds one range at a time.
    """
    last = turns.groupBy("conv_id").agg(F.max_by("opening", "depth").alias("opening"))
    whole = conversations.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("opening", F.expr(_ROOT)).alias("opening"))
    lists = whole.groupBy("opening", F.shiftright("conv_id", _LIST_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (lists.repartition("opening").sortWithinPartitions("opening", "range").select("opening", "ids")
            .mapInArrow(_hash_lists, "opening struct<a:long, b:long>, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (the smallest conversation that begins so; with depth, it tells where the node's
    text stands), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes in the subtree), saved_chars (characters that the subtree saves by storing every node once)
    and ends_sha256 (of the ids of the conversations that end there, ascending and comma-joined).

    Turns follow the column ``turn``, nulls first, equal ones in an order that their content sets. A
    null role or text counts as empty; rows with a null conv_id are left out; a repeated row is a
    turn of its own. ``conversations`` (conv_id) may name further conversations, which have no turns.
    Without any conversation there are no rows.
    """
    turns = cut_lineage(opening_digests(turns))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    ids = ids.distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.expr(_ROOT).alias("opening"), F.lit(None).cast("struct<a:long, b:long>").alias("before"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), "conv_id", "n_convs")
    nodes = cut_lineage(_nodes(turns, block).unionByName(root))
    children = nodes.where("depth > 0").groupBy(F.col("before").alias("opening")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("opening").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    # The last join before a write, so Spark may split the children of a very common opening.
    nodes = cut_lineage(nodes.join(children, "opening", "left").na.fill(0, ["n_children"])
                        .join(parents, "before", "left"))
    own, passed = _below(nodes, turns)
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return own.join(passed, "opening", "left").join(_ends(turns, ids), "opening", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", plus("leaves", "more_leaves").alias("n_leaves"),
        plus("saved", "more_saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

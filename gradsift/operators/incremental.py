"""Incremental loading: first-seen dedup, insert-if-absent, watermarks, ordered limits,
load-order ordinals and boundary-day replacement.

None of these uses a window over all rows. Dedup is a ``min(struct(...))`` aggregate, so
partial aggregation inside each task absorbs hot keys; ordinals come from per-partition
counts and their running offsets, a table with one row per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradsift.session import cut_lineage


def watermark_filter(df: DataFrame, date_col: str, watermark: dt.date | None) -> DataFrame:
    """Keep rows dated on or after the watermark; with no watermark keep everything."""
    if watermark is None:
        return df
    return df.where(F.col(date_col) >= F.lit(watermark))


def high_water_mark(batch: DataFrame, date_col: str, previous: dt.date | None) -> DataFrame:
    """One row: the latest date in the batch, else ``previous``."""
    prev = F.lit(previous).cast("date")
    return batch.agg(F.coalesce(F.max(date_col), prev).alias("watermark"))


def dedup_first_seen(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the first by ``order``, ties broken by the remaining
    columns in binary order. Rows with a NULL key all pass unchanged."""
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    # One pass over the input: a NULL-key row forms a group of its own through a row id,
    # so the input (often the output of a parse) is read and computed once.
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    firsts = (df.withColumn("_alone", alone)
                .groupBy(key, "_alone")
                .agg(F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first"))
                .select(key, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]))
    return firsts.select(*cols)


def absent_keys(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key equals no non-NULL stored key (NULL keys never conflict).

    Only the stored keys that the batch also has take part in the final join; adaptive
    execution broadcasts the batch's keys when they are few.
    """
    keys = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    stored = existing.select(key).join(keys, key, "left_semi").distinct()
    return incoming.join(stored, on=key, how="left_anti")


def insert_if_absent(incoming: DataFrame, existing: DataFrame, key: str,
                     order: Sequence[str]) -> DataFrame:
    """Rows to insert: new keys only, the first incoming row per key; stored rows win."""
    return dedup_first_seen(absent_keys(incoming, existing, key), key, order)


def limit_ordered(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order``; none when ``n`` <= 0 (a per-task top-k)."""
    if n <= 0:
        return df.limit(0)
    return df.orderBy(*order).limit(n)


def with_ordinals(df: DataFrame, order: Sequence[str], name: str, start: int | DataFrame = 0
                  ) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) in ``order`` without a global window.

    Rows are range-partitioned and sorted on ``order`` and written once with their place:
    partition and position inside it. The count of each partition and the numbers both come
    from that written table, so they always agree. ``start`` is an int or a one-row,
    one-column DataFrame (a scalar subquery). The offsets table has one row per partition,
    so broadcasting it is bounded.
    """
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_place") - F.shiftleft("_part", 33)
    base = F.lit(start) if isinstance(start, int) else start.select(start.columns[0]).scalar()
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_off") + local + base).cast("long"))
                  .drop("_part", "_place", "_off"))

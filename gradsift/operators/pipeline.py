"""Batch enrichment that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.operators.incremental import with_ordinals
from gradsift.session import cut_lineage, new_work_dir
from gradsift.sources.log import append_entry, entries


def enriched(spark: SparkSession, output: str) -> DataFrame | None:
    """The results of all finished runs, with their ``batch_id``; None before the first."""
    runs = [e["folder"] for e in entries(spark, output)]
    return spark.read.parquet(*runs) if runs else None


def enrich_resumable(spark: SparkSession, df: DataFrame, order: Sequence[str],
                     transform: Callable[[DataFrame], DataFrame], output: str,
                     batch_size: int = 10000, max_batches: int | None = None) -> int:
    """Run ``transform`` over ``df`` in fixed-size batches in ``order``; ``enriched`` gives the results.

    A run resumes after the last finished batch and handles at most ``max_batches`` batches; a
    finished job writes nothing. All batches of a run go out in one parallel job, to a folder of the
    run's own. Only then does the log in ``output`` name that folder, so a run that breaks off, even
    while it commits, counts for nothing and is done again. Returns the number of batches written.
    """
    numbered = cut_lineage(with_ordinals(df, order, "_ord").withColumn(
        "batch_id", F.floor(F.col("_ord") / F.lit(batch_size)).cast("long")))
    if numbered.isEmpty():
        raise ValueError("nothing to enrich: the input is empty")
    last = max((e["last_batch"] for e in entries(spark, output)), default=-1)
    todo = numbered.where(F.col("batch_id") > last)
    if max_batches is not None:
        todo = todo.where(F.col("batch_id") <= last + max_batches)
    end = todo.agg(F.max("batch_id")).head()[0]
    if end is None:
        return 0
    folder = new_work_dir(spark, "enriched")
    transform(todo.drop("_ord")).write.mode("errorifexists").parquet(folder)
    append_entry(spark, output, {"folder": folder, "last_batch": end})
    return end - last

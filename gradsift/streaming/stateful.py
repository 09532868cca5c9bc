"""Stateful streaming aggregates written as a log of per-epoch updates.

The stream keeps one state row per key in the state store (restored from the
checkpoint on restart) and emits, per micro-batch, only the keys that changed. Each
epoch's updates go to ``<output>/epoch=<id>``; a replayed epoch rewrites the same rows,
so the final table - the latest update per key - does not depend on how input was split
into batches or on restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_update_log(agg: DataFrame, output: str, checkpoint: str) -> None:
    """Run an aggregating stream to completion (availableNow) in update mode."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
              .write.mode("append").partitionBy("epoch").parquet(output))

    query = (agg.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(write_epoch)
                .trigger(availableNow=True)
                .start())
    query.awaitTermination()


def latest_per_key(spark: SparkSession, output: str, keys: Sequence[str],
                   value_cols: Sequence[str]) -> DataFrame:
    """The last emitted value per key (the highest epoch). Keys may be NULL."""
    log = spark.read.parquet(output)
    latest = (log.groupBy(*[F.col(k) for k in keys])
                 .agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def first_per_key_stream(stream: DataFrame, key: str, order: Sequence[str],
                         rest: Sequence[str]) -> DataFrame:
    """Streaming ``min(struct(order..., rest...))`` per key."""
    first = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_f")
    return (stream.groupBy(key).agg(first)
                  .select(key, *[F.col(f"_f.{c}").alias(c) for c in [*order, *rest]]))


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the parquet files of one table in ``folder``: files arriving under
    ``<name>.parquet/``, or the single file ``<name>.parquet``. ``max_files_per_trigger``
    bounds each micro-batch."""
    from gradsift.session import path_exists
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def count_column(name: str = "n_rows") -> Column:
    return F.count(F.lit(1)).alias(name)

"""Writers for record exports: JSON lines and bounded JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradsift.operators.incremental import with_ordinals


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """One JSON object per line; NULL fields kept as null, non-ASCII written as is."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_jsonl_strings(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).json(path)


def write_json_documents(df: DataFrame, path: str, shard_size: int, order: Sequence[str],
                         envelope: str = "rows") -> None:
    """Records as JSON documents of at most ``shard_size`` records each.

    Rows are numbered in ``order`` with distributed ordinals; shard = ordinal div
    shard_size. Each shard becomes one document ``{"rows": [...]}`` in ``order``,
    written as one line under ``shard=<id>/``. A group never exceeds ``shard_size``.
    """
    fields = [c for c in df.columns if c not in order]
    numbered = with_ordinals(df, order, "_ord")
    docs = (numbered.groupBy(F.floor(F.col("_ord") / F.lit(shard_size)).cast("long").alias("shard"))
                    .agg(F.sort_array(F.collect_list(F.struct(
                        F.col("_ord"), F.struct(*fields).alias("r")))).alias("_items")))
    body = F.to_json(F.struct(F.transform("_items", lambda x: x["r"]).alias(envelope)))
    docs.select("shard", body.alias("value")).write.mode("errorifexists") \
        .partitionBy("shard").text(path)


def read_json_documents_summary(spark: SparkSession, path: str, envelope: str = "rows"
                                ) -> DataFrame:
    """(shard, n_rows) for each written document."""
    docs = spark.read.text(path)
    n = F.json_array_length(F.get_json_object("value", f"$.{envelope}"))
    return docs.select(F.col("shard").cast("long"), n.cast("long").alias("n_rows"))

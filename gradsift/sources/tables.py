"""Named parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; column pruning and filters push into the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


#: A row's file and its position there: an order that no setting of the reader changes.
ARRIVAL = ["_file", "_row"]


def read_in_arrival_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with the columns of ``ARRIVAL``."""
    return read_table(spark, data_dir, name).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of whole pages or files that a parse-heavy step consumes, spread
    across the cores when it comes as fewer splits than cores (see
    ``spread_across_cores``)."""
    from gradsift.session import spread_across_cores
    return spread_across_cores(read_table(spark, data_dir, name))

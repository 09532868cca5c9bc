"""Bulk exchange of a table with a relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column, so each
task pulls one slice; writes go out in batches of ``batch_size`` rows per statement.
The driver class must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Partitioned read. Bounds default to the column's min and max, asked of the
    database with one small query."""
    props = dict(properties or {})
    if bounds is None:
        q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        lo, hi = (row["LO"] if "LO" in row else row["lo"]), (row["HI"] if "HI" in row else row["hi"])
        bounds = (int(lo or 0), int(hi or 0))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out = df if num_partitions is None else df.repartition(num_partitions)
    out.write.jdbc(url, table, mode=mode, properties=props)


__all__ = ["read_jdbc", "write_jdbc"]

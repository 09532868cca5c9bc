"""Session helpers: shared work folders and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

_WORK_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``).

    On a cluster this setting must name storage that every executor can reach. Only a local
    session may leave it unset; it then gets a private folder, recorded in the session so
    that later calls agree.
    """
    current = spark.conf.get(_WORK_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_WORK_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="gradsift-")
        spark.conf.set(_WORK_KEY, current)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current.rstrip("/") + "/rdd")
    return current.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/gradsift/{name}-{uuid.uuid4().hex[:12]}"


#: Spark setting: delete the shuffle files of a query as soon as it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that the running ``only_result_stays`` function wrote, if there is one.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def cut_lineage(df):
    """Materialize ``df`` as a parquet table in a fresh folder under the shared folder
    and read it back.

    Used where a plan reads a table that it is about to rewrite, where several later
    steps read the same intermediate result, or where a long plan would otherwise be
    recomputed after an executor loss. Unlike an RDD checkpoint, which runs the plan
    once to count and once more to write, the write computes the rows once. Nothing needs its
    shuffle files afterwards, so they go at once and don't fill the disks of a long job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    if _passing.get() is not None:
        _passing.get().append(path)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def only_result_stays(step):
    """For a function that returns a DataFrame and calls ``cut_lineage`` on the way: its result is
    written, and the tables that it wrote for itself are deleted."""
    @wraps(step)
    def run(*args, **kwargs):
        outer, own = _passing.get(), []
        _passing.set(own)
        try:
            result = step(*args, **kwargs)
            _passing.set(outer)
            return cut_lineage(result)
        finally:
            _passing.set(outer)
            for path in own:
                _delete_made(path)
    return run


def _delete_made(path: str) -> None:
    """Delete a folder that ``cut_lineage`` has made in this run."""
    spark = SparkSession.active()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def spread_across_cores(df):
    """Give a parse-heavy step (HTML in pandas UDFs, whole-file JSON) at least one
    input partition per core.

    A small table in one file is read as one partition, and the step would then run in
    one task. Only then is the input spread by a round-robin repartition; a large input
    already has more splits than cores and is left as read, so no shuffle is added at
    scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

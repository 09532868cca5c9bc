"""Streaming jobs over the tables read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.operators import names as N
from gradsift.operators.matching import nearest_name
from gradsift.session import new_work_dir
from gradsift.sources.dictionary import dictionary_from_df
from gradsift.sources.json_records import read_json_auto
from gradsift.sources.tables import read_table
from gradsift.streaming import stateful as S


def streaming_detail_dedup(spark: SparkSession, data_dir: str, work: str | None = None
                           ) -> DataFrame:
    """First fetch per url, kept in streaming state; NULL urls pass through. The state
    and the update log live under ``work``, so a later run with the same ``work`` takes
    only new files and continues from the saved state; each run writes its result table
    to a new folder and returns it."""
    work = work or new_work_dir(spark, "detail-dedup")
    schema = read_table(spark, data_dir, "detail_pages").select("url", "fetched_at", "html").schema
    stream = S.table_stream(spark, data_dir, "detail_pages", schema)
    firsts = S.first_per_key_stream(stream.where(F.col("url").isNotNull()), "url",
                                    ["fetched_at", "html"], [])
    S.run_update_log(firsts, f"{work}/firsts", f"{work}/checkpoint")
    # Every emitted row is a running minimum, so the minimum over the log is the answer.
    log = spark.read.parquet(f"{work}/firsts")
    out = (log.groupBy("url").agg(F.min(F.struct("fetched_at", "html")).alias("_f"))
              .select("url", "_f.fetched_at", "_f.html"))
    nulls = read_table(spark, data_dir, "detail_pages").where(F.col("url").isNull())
    # The result table of this run: a fresh folder, so a reader never sees a half-written
    # replacement of an earlier result.
    result = new_work_dir(spark, "detail-dedup-result")
    out.unionByName(nulls.select("url", "fetched_at", "html")).write.parquet(result)
    return spark.read.parquet(result)


def streaming_result_counts(spark: SparkSession, data_dir: str, work: str | None = None
                            ) -> DataFrame:
    """Running count per (term, status), NULLs as their own groups."""
    work = work or new_work_dir(spark, "result-counts")
    schema = read_table(spark, data_dir, "applicants").select("term", "status").schema
    stream = S.table_stream(spark, data_dir, "applicants", schema)
    counts = stream.groupBy("term", "status").agg(S.count_column())
    S.run_update_log(counts, f"{work}/counts", f"{work}/checkpoint")
    return S.latest_per_key(spark, f"{work}/counts", ["term", "status"], ["n_rows"])


def streaming_outcomes_by_university(spark: SparkSession, data_dir: str, work: str | None = None,
                                     files_per_batch: int | None = None) -> DataFrame:
    """Live count of results per standardized university and decision, from arriving record files.

    Two states follow each other in the stream: the first lets equal results (url, university and
    status) through once, in whichever file they come again; the second counts. Results without url
    go straight to the count. Both states lie in the checkpoint under ``work``, so a later run goes on
    where the last one stopped, and neither batches nor the order of files matter.
    """
    work = work or new_work_dir(spark, "outcomes")
    schema = read_table(spark, data_dir, "record_files").schema
    records, _ = read_json_auto(S.table_stream(spark, data_dir, "record_files", schema, files_per_batch))
    keys = dict(P.APPLICANT_ALIASES)
    first = lambda name: F.coalesce(*[F.nullif(F.try_element_at("record", F.lit(k)), F.lit("")) for k in keys[name]])
    found = N.split_entity_df(records.select(*[first(c).alias(c) for c in ("url", "program", "status")]),
                              "program", "subject", "university")
    names = dictionary_from_df(read_table(spark, data_dir, "canon_universities"))
    written = N.rewrite_university(F.col("university"))
    nearest = nearest_name([r.name for r in names.collect()], P.UNIVERSITY_CUTOFF)
    results = found.withColumn("university", written).select(
        "url", F.coalesce(nearest(F.col("university")), "university").alias("university"), "status")
    with_url = results.where("url IS NOT NULL").dropDuplicates(["url", "university", "status"])
    counts = (with_url.unionByName(results.where("url IS NULL")).groupBy("university", "status")
              .agg(S.count_column("n_results")))
    S.run_update_log(counts, f"{work}/counts", f"{work}/checkpoint")
    return S.latest_per_key(spark, f"{work}/counts", ["university", "status"], ["n_results"])

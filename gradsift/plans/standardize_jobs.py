"""Matching, canonicalization and standardization jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.operators import names as N
from gradsift.operators import records as RC
from gradsift.operators import standardize as S
from gradsift.operators.cleaning import compose_entity_text
from gradsift.functions.text import clean_text, strip_ws
from gradsift.operators.matching import canonicalize, fuzzy_match, name_variants
from gradsift.sources import json_records as R
from gradsift.sources.dictionary import dictionary_from_df
from gradsift.sources.tables import read_for_parsing, read_table


def _dicts(spark, data_dir):
    programs = dictionary_from_df(read_table(spark, data_dir, "canon_programs"))
    universities = dictionary_from_df(read_table(spark, data_dir, "canon_universities"))
    return programs, universities


def _scraped(spark, data_dir):
    return read_table(spark, data_dir, "scraped_records")


def fuzzy_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _scraped(spark, data_dir).select(F.col("university").alias("raw_value"))
    canon = read_table(spark, data_dir, "canon_universities").select("name")
    return fuzzy_match(raw, canon, P.UNIVERSITY_CUTOFF, name_col="raw_value")


def canonical_universities(spark, data_dir):
    _, universities = _dicts(spark, data_dir)
    raw = _scraped(spark, data_dir).select(F.col("university").alias("raw_value"))
    return canonicalize(raw, universities, N.rewrite_university, P.UNIVERSITY_CUTOFF, "Unknown")


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    programs, _ = _dicts(spark, data_dir)
    raw_p = _scraped(spark, data_dir).select(F.col("program").alias("raw_value"))
    progs = canonicalize(raw_p, programs, N.rewrite_program, P.PROGRAM_CUTOFF, "")
    univs = canonical_universities(spark, data_dir)
    cols = ["raw_value", "canonical", "method"]
    return (univs.select(F.lit("university").alias("kind"), *cols)
                 .unionByName(progs.select(F.lit("program").alias("kind"), *cols)))


def university_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of mutually similar raw university spellings (name, cluster)."""
    names = _scraped(spark, data_dir).select(strip_ws(F.col("university")).alias("name"))
    return name_variants(names, P.UNIVERSITY_CUTOFF)


def unmatched_university_names(spark: SparkSession, data_dir: str) -> DataFrame:
    unmatched = (canonical_universities(spark, data_dir).where(F.col("method") == "none")
                 .select("raw_value", "rewritten"))
    counts = (_scraped(spark, data_dir).groupBy(F.col("university").alias("raw_value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return unmatched.join(counts, "raw_value").select("raw_value", "rewritten", "n_rows")


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = read_table(spark, data_dir, "model_replies").select("reply_id", "reply")
    return S.extract_reply_fields(replies).select("reply_id", S.PROGRAM_FIELD, S.UNIVERSITY_FIELD)


def reply_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = extract_embedded_json(spark, data_dir)
    return (fields.groupBy(S.reply_outcome(F.col(S.PROGRAM_FIELD), F.col(S.UNIVERSITY_FIELD))
                           .alias("outcome"))
                  .agg(F.count(F.lit(1)).alias("n_replies")))


def standardize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model reply's record: reply fields, per-field fallback, canonical names."""
    programs, universities = _dicts(spark, data_dir)
    replies = S.extract_reply_fields(read_table(spark, data_dir, "model_replies"))
    texts = replies.select("reply_id", "url", "input_text", F.col("input_text").alias("text"),
                           F.col(S.PROGRAM_FIELD).alias("reply_program"),
                           F.col(S.UNIVERSITY_FIELD).alias("reply_university"))
    out = S.standardize_texts(texts, programs, universities)
    return out.select("reply_id", "url", "input_text", "llm_generated_program",
                      "llm_generated_university")


def standardize_scraped(scraped: DataFrame, replies: DataFrame, programs: DataFrame,
                        universities: DataFrame) -> DataFrame:
    """Scraped records plus the two standardized names; every row is kept.

    The record's text is its ``program, university`` composition. The reply used is the
    latest one stored for the record's url, if it answers this record's text or its program
    alone and not an older version of the record; other records take the rule path.
    """
    base = scraped.withColumn("text", compose_entity_text(F.col("program"), F.col("university")))
    latest = S.latest_reply_per_key(replies.select("reply_id", "url", "input_text", "reply"), "url")
    parsed = S.extract_reply_fields(latest).select(
        "url", "input_text", F.col(S.PROGRAM_FIELD).alias("reply_program"),
        F.col(S.UNIVERSITY_FIELD).alias("reply_university"))
    joined = base.join(parsed, "url", "left")
    asked = clean_text(F.col("input_text"))
    current = (asked == clean_text(F.col("text"))) | (asked == clean_text(F.col("program")))
    joined = joined.withColumns({c: F.when(current, F.col(c)) for c in
                                 ("reply_program", "reply_university")}).drop("input_text")
    out = S.standardize_texts(joined, programs, universities)
    return out.drop("text", "reply_program", "reply_university")


def standardize_scraped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    programs, universities = _dicts(spark, data_dir)
    return standardize_scraped(_scraped(spark, data_dir),
                               read_table(spark, data_dir, "model_replies"),
                               programs, universities)


def standardization_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and standardized name pairs for a person to review: per kind (program or
    university), raw value (white space stripped) and standardized value, the number
    of scraped records mapped that way and whether the standardized value is a
    canonical dictionary name. One aggregate over the standardized records, grouped on
    both kinds at once; the dictionaries are fixed-size tables."""
    programs, universities = _dicts(spark, data_dir)
    std = standardize_scraped_records(spark, data_dir)
    pairs = std.select(F.explode(F.array(
        F.struct(F.lit("program").alias("kind"), strip_ws(F.col("program")).alias("raw_value"),
                 F.col("llm_generated_program").alias("standardized")),
        F.struct(F.lit("university").alias("kind"),
                 strip_ws(F.col("university")).alias("raw_value"),
                 F.col("llm_generated_university").alias("standardized")))).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("kind", "raw_value", "standardized").agg(
        F.count(F.lit(1)).alias("n_rows"))
    canon = (programs.select(F.lit("program").alias("kind"), F.col("name").alias("standardized"))
             .unionByName(universities.select(F.lit("university").alias("kind"),
                                               F.col("name").alias("standardized")))
             .distinct().withColumn("in_dictionary", F.lit(True)))
    return (counts.join(F.broadcast(canon), ["kind", "standardized"], "left")
                  .select("kind", "raw_value", "standardized", "n_rows",
                          F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")))


class EchoModel:
    """Stands in for a language model where none is at hand: it names the text it was asked about as
    the program, and no university."""

    def __call__(self, messages: list) -> str:
        asked = json.loads(messages[-1]["content"])
        return json.dumps({S.PROGRAM_FIELD: asked["program"], S.UNIVERSITY_FIELD: ""})


def infer_batch(spark: SparkSession, data_dir: str, model_factory=EchoModel) -> DataFrame:
    """Model replies for each distinct record text of the scraped records."""
    texts = (_scraped(spark, data_dir)
             .select(compose_entity_text(F.col("program"), F.col("university")).alias("text"))
             .distinct())
    return S.infer_batch(texts, "text", model_factory).select("text", "reply")


def _auto_records(spark, data_dir):
    records, _ = R.read_json_auto(read_for_parsing(spark, data_dir, "record_files"))
    return records


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.conform_records(_auto_records(spark, data_dir), keep=("file_path", "rec_pos"))


def resolve_loose_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    out = RC.resolve_loose_keys(_auto_records(spark, data_dir))
    return out.select("file_path", "rec_pos", "program", "university", "combined_text",
                      RC.entity_text(F.col("program"), F.col("university"),
                                     F.col("combined_text")).alias("entity_text"))

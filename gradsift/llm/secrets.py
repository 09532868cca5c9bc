"""Find credentials in texts, with a random forest to drop false findings.

A candidate is a long run of characters that keys are made of. The forest looks at its length,
its transitions between kinds of characters, how much of it consists of dictionary words,
whether it is part of a path or address, and the words around it. It is trained on findings
that people have labelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradsift.llm.rows import bind
from gradsift.session import cut_lineage

CANDIDATE = "[A-Za-z0-9_+/=-]{20,}"
SPACES = "[ \\t-\\r]+"
TREES, DEPTH, NEIGHBOUR_BITS = 40, 6, 8

NUMBERS = ("length", "digit_changes", "case_changes", "consonant_runs", "dictionary_share", "in_path")


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per candidate: ``key``, ``word_no``, ``part_no`` (its number among the candidates of
    the word), ``candidate``, the ``word`` it stands in and the word's neighbours ``before``,
    ``before_2`` and ``after`` in lower case."""
    found = lambda words: F.filter(F.transform(words, lambda w, i: F.struct(
        i.alias("word_no"), F.regexp_extract_all(w, F.lit(f"({CANDIDATE})")).alias("all"), w.alias("word"),
        *[F.lower(F.coalesce(F.get(words, i + step), F.lit(""))).alias(name)
          for name, step in (("before", -1), ("before_2", -2), ("after", 1))])),
        lambda x: F.size(x["all"]) > 0)
    holding = docs.where(F.rlike(text, F.lit(CANDIDATE)))  # a cheap scan; few texts hold any
    words = holding.select(key, F.explode(bind(F.split(text, SPACES), found)).alias("x")).select(key, "x.*")
    return words.select(key, "word_no", F.posexplode("all").alias("part_no", "candidate"),
                        "word", "before", "before_2", "after")


def describe(found: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add the numeric features. ``dictionary`` is a bounded list of plain words."""
    text, size = F.col("candidate"), F.length("candidate")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    words = "|".join(sorted((w for w in dictionary if w.isalpha()), key=len, reverse=True))
    rest = F.length(F.regexp_replace(F.lower(text), words, "")) if words else size
    return found.withColumns({
        "length": size.cast("double"),
        "digit_changes": count("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        "case_changes": count("(?<=[a-z])[A-Z]"),
        "consonant_runs": count("(?i)(?<=[b-df-hj-np-tv-z]{2})[b-df-hj-np-tv-z]"),
        "dictionary_share": 1 - rest / size,
        "in_path": F.rlike("word", F.lit("://|[.@\\\\]|/.*/")).cast("double")})


def train(labelled: DataFrame, dictionary: Sequence[str]) -> PipelineModel | None:
    """Fit the forest on candidates with a ``label`` of 1 (a secret) or 0. The seed is fixed. Without
    findings of both kinds there is nothing to tell apart, and no model."""
    stages = [
        FeatureHasher(inputCols=["before", "before_2", "after"], outputCol="neighbours",
                      numFeatures=1 << NEIGHBOUR_BITS),
        VectorAssembler(inputCols=[*NUMBERS, "neighbours"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.3")]
    # Written once: every stage and every level of the trees reads it.
    rows = cut_lineage(describe(labelled, dictionary).withColumn("label", F.col("label").cast("double")))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=stages).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel | None, dictionary: Sequence[str],
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of every text with ``p_secret`` and ``is_secret``. Null, empty and
    ordinary texts and an empty table give no rows; repeated texts give theirs each. Without a model,
    no candidate is a secret."""
    scored = describe(candidates(docs, key, text), dictionary)
    scored = model.transform(scored) if model else scored
    chance = vector_to_array("probability")[1] if model else F.lit(0.0)
    return scored.select(key, "word_no", "part_no", "candidate", "before_2", "before", chance.alias("p_secret"),
                         (chance >= 0.5).alias("is_secret"))


def common_words(docs: DataFrame, text: str, size: int = 500) -> list[str]:
    """The most frequent words of four letters or more in all texts, as a dictionary."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), "[^a-z]+"))).alias("w"))
    ranked = words.where(F.length("w") >= 4).groupBy("w").count().orderBy(F.desc("count"), "w")
    return [r[0] for r in ranked.limit(size).collect()]

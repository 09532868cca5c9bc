"""From raw documents to token-budget batches for training, in five stages.

Each stage reads what the one before it wrote, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradsift.llm.decontamination import remove_contaminated
from gradsift.llm.lines import remove_repeated_lines
from gradsift.llm.neardup import remove_near_duplicates
from gradsift.llm.packing import pack_batches
from gradsift.llm.quality import filter_quality
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return filter_quality(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line already had."""
    return remove_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return remove_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their places in training batches."""
    return pack_batches(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", training_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs

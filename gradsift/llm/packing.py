"""Pack documents into token-budget batches with as little padding as possible.

A document longer than the context is cut into pieces of the context's length, all of them
kept. Every piece is padded to the upper bound of its length bucket. The bounds come from the
histogram of all piece lengths: dynamic programming finds those that minimise the padding of
the whole corpus. Each bucket is then cut into batches that fill the token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.llm.rows import ROW, pack
from gradsift.llm.words import blocks, words_of
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table

CONTEXT = 2048
BUCKETS = 16
BATCH_TOKENS = 32768
CELLS = 256


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``counts[n]`` is the number of pieces of ``n`` tokens. Padding of a bucket that reaches
    from above length a to b is b times its pieces less their tokens. The last bound is the
    largest length that occurs.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    pieces = np.r_[0, np.cumsum(counts[lengths])].astype(float)
    # Tokens are the same whatever the bounds, so padded sizes alone are compared.
    best, choice = np.r_[0.0, np.full(len(lengths), np.inf)], []
    backwards = np.triu(np.ones((len(lengths), len(lengths)), bool), 1)
    for _ in range(min(buckets, len(lengths))):
        cost = best[None, :-1] + lengths[:, None] * (pieces[1:, None] - pieces[None, :-1])
        cost[backwards] = np.inf
        choice.append(cost.argmin(axis=1))
        best = np.r_[np.inf, cost.min(axis=1)]
    bounds, at = [], len(lengths)
    for previous in reversed(choice):
        bounds.append(int(lengths[at - 1]))
        at = int(previous[at - 1])
    return bounds[::-1]


def _cutter(context: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = words_of(block.data, block.bounds)
                count = np.bincount(words.part, minlength=len(block))
                first = np.cumsum(count) - count
                n_pieces = -(-count // context)
                row = np.repeat(np.arange(len(block)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                length = np.minimum(context, count[row] - piece * context)
                at = first[row] + piece * context
                columns = [batch.column(0).take(pa.array(block.first + row)),
                           pa.array(piece, pa.int32()), pa.array(length, pa.int32())]
                if with_text:
                    spans = zip(words.start[at], words.end[at + length - 1], strict=True)
                    raw = block.data.tobytes()
                    columns.append(pa.array([raw[a:b].decode() for a, b in spans], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    columns, [ROW, "piece", "n_tokens", "piece_text"][:len(columns)])
    return cut


def pieces_of(df: DataFrame, text: str, key: str, context: int, with_text: bool) -> DataFrame:
    """One row per piece: the input row without its text, ``piece`` (from 0), ``n_tokens``,
    ``cell`` and, if asked for, ``piece_text``, with its white space as it was. Tokens are
    words; a text without words gives no piece."""
    packed = pack(df, without=text, text=df[text])
    row = packed.schema[ROW].dataType.simpleString()
    pieces = packed.mapInArrow(_cutter(context, with_text), f"{ROW} {row}, piece int, n_tokens int"
                               + ", piece_text string" * with_text)
    return pieces.withColumn("cell", F.pmod(F.xxhash64(f"{ROW}.{key}", "piece"), F.lit(CELLS))
                                      .cast("int"))


def pack_batches(df: DataFrame, text: str = "text", key: str = "doc_id", context: int = CONTEXT,
                 buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece with its text and its place in a batch.

    The input columns other than ``text`` come first, as the struct ``input_row``. Then
    ``piece``, ``n_tokens``, ``bucket_length`` (the padded length), ``batch`` (from 0 within
    its bucket), ``place`` (from 0 within its batch) and ``piece_text``. All batches of a
    bucket but its last hold ``batch_tokens // bucket_length`` pieces, at least one. Null and
    wordless texts give no rows, repeated rows are packed each, an empty table gives none.
    """
    spark = df.sparkSession
    pieces = pieces_of(df, text, key, context, with_text=True)
    # At most context x CELLS rows; read for the histogram and again for the offsets.
    sizes = cut_lineage(pieces_of(df.select(key, text), text, key, context, False)
                        .groupBy("n_tokens", "cell").count())
    counts = np.zeros(context + 1, np.int64)
    for length, n in sizes.groupBy("n_tokens").agg(F.sum("count")).collect():
        counts[length] = n
    bounds = best_bounds(counts, buckets)
    lengths = spark.createDataFrame(
        [(n, next(b for b in bounds if b >= n)) for n in range(1, (bounds or [0])[-1] + 1)],
        "n_tokens int, bucket_length int")
    before = (Window.partitionBy("bucket_length").orderBy("cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.join(F.broadcast(lengths), "n_tokens").groupBy("bucket_length", "cell")
               .agg(F.sum("count").alias("n"))
               .select("bucket_length", "cell",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("bucket_length", "cell").orderBy(
        F.xxhash64(f"{ROW}.{key}", "piece"), "piece_text")
    rank = F.col("offset") + F.row_number().over(within) - 1
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    # Both joined tables are bounded by the context, the number of buckets and CELLS.
    return (pieces.join(F.broadcast(lengths), "n_tokens")
                  .join(F.broadcast(offsets), ["bucket_length", "cell"])
                  .withColumn("rank", rank)
                  .select(ROW, "piece", "n_tokens", "bucket_length",
                          F.floor(F.col("rank") / capacity).alias("batch"),
                          (F.col("rank") % capacity).cast("int").alias("place"), "piece_text"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-budget batches of all documents, for a training run to read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_batches(docs).select("input_row.doc_id", "piece", "n_tokens", "bucket_length",
                                     "batch", "place", "piece_text")

"""Find benchmark passages in documents, even where some of their words were replaced.

A spaced seed is a mask over some words in a row that looks at six of them, so a changed word
at an ignored position does not hide a match. Wherever the replaced words of a passage stand, one
of the masks fits. Seeds of every benchmark text and of every document position are hashed
alike. A bitmap of fixed size, made from the benchmark's seeds, lets document seeds that cannot
match pass no further; the rest are joined to the benchmark's. Around each joined pair the words
are then compared, and a passage counts when enough of a window agrees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.llm.bitmaps import bitmap_of, may_hold
from gradsift.llm.words import PUNCTUATION, Words, blocks, mix, words_of
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table

#: 1: the word counts, 0: it is ignored. Together they hit every passage of ``SHORTEST`` words or
#: more in which enough words agree.
MASKS = ("1111011", "110000010111", "1110001011", "1110111")
#: Benchmark texts with fewer words must occur unchanged ...
SHORTEST = 12
#: ... and those with fewer than this must be the whole document, or any text with 'yes' would match.
FEWEST = 5
#: A passage is a window of so many words (or a shorter benchmark text) ...
WINDOW = 20
#: ... of which this share agrees.
AGREEMENT = 0.8

_BEFORE = WINDOW - min(map(len, MASKS))
_AROUND = _BEFORE + WINDOW


def _runs(words: Words, first: np.ndarray, count: np.ndarray, lengths: Sequence[int], whole_only: bool
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, seed, start) of the runs of so many words: all of them, or only whole texts."""
    size, last = count[words.part], (first + count)[words.part]
    seed, place = np.zeros(len(size), np.uint64), np.arange(len(size))
    for n in range(1, min(max(lengths, default=0), len(size)) + 1):
        seed[:len(seed) - n + 1] = seed[:len(seed) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + words.hash[n - 1:]
        if n in lengths:
            fits = (size == n) if whole_only or n < FEWEST else (place + n <= last)
            start = np.flatnonzero(fits & ((place == last - n) | (size != n)))
            yield n, mix(seed[start] + np.uint64(len(MASKS) + n)), start


def _seeds(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None, pad: int, lengths: Sequence[int]
           ) -> Iterator[pa.RecordBatch]:
    """Per seed: key, seed, its first and last word, words around it and the number of words that
    must agree. Without a bitmap, the seeds of benchmark texts; with one, those of documents whose
    bit is set. ``lengths``: of the short texts, which are a seed as a whole."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = words_of(block.data, block.bounds, separators=PUNCTUATION)
            count = np.bincount(words.part, minlength=len(block))
            first = np.cumsum(count) - count
            last = (first + count)[words.part]
            enough = count[words.part] >= (SHORTEST if bitmap is None else 0)
            found = []
            for number, mask in enumerate(MASKS):
                whole = np.flatnonzero(enough & (np.arange(len(last)) + len(mask) <= last))
                seed = np.full(len(whole), number, np.uint64)
                for place in np.flatnonzero(np.array(list(mask)) == "1"):
                    seed = seed * np.uint64(0x9E3779B97F4A7C15) + words.hash[whole + place]
                seed = mix(seed)
                keep = slice(None) if bitmap is None else may_hold(bitmap, seed)
                found.append((seed[keep], whole[keep], whole[keep] + len(mask) - 1))
            for n, seed, start in _runs(words, first, count, lengths, bitmap is None):
                keep = slice(None) if bitmap is None else may_hold(bitmap, seed)
                found.append((seed[keep], start[keep], start[keep] + n - 1))
            seed, at, end = (np.concatenate(x) for x in zip(*found, strict=True))
            part = words.part[at]
            near = at[:, None] + np.arange(-_BEFORE, WINDOW)
            inside = (near >= first[part][:, None]) & (near < (first + count)[part][:, None])
            around = np.where(inside, words.hash[near.clip(0, len(words.hash) - 1)], np.uint64(pad))
            need = np.ceil(np.where(count[part] < SHORTEST, 1, AGREEMENT)
                           * np.minimum(WINDOW, count[part])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(block.first + part)), pa.array(seed.view(np.int64)),
                pa.array((at - first[part]).astype(np.int32)), pa.array((end - first[part]).astype(np.int32)),
                pa.FixedSizeListArray.from_arrays(around.view(np.int64).ravel(), _AROUND)
                  .cast(pa.list_(pa.int64())), pa.array(need)],
                ["key", "seed", "position", "last", "around", "need"])


def seeds(df: DataFrame, key: str, text: str, bitmap: np.ndarray | None, pad: int,
          lengths: Sequence[int] = range(1, SHORTEST)) -> DataFrame:
    keyed = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(
        lambda batches: _seeds(batches, bitmap, pad, lengths), f"key {keyed.schema['key'].dataType.simpleString()}, "
        "seed long, position int, last int, around array<long>, need int")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (batch.column(n).flatten().to_numpy().reshape(-1, _AROUND)
                       for n in ("around", "item_around"))
        sums = np.pad((left == right).cumsum(axis=1), ((0, 0), (1, 0)))
        agreeing = (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1)
        passed = pa.array(agreeing >= batch.column("need").to_numpy())
        yield (batch.select(["key", "item_key", "position", "last"])
                    .append_column("agreeing", pa.array(agreeing.astype(np.int32))).filter(passed))


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str, item_key: str,
                  text: str = "text") -> DataFrame:
    """One row per document key and benchmark text that share a passage: ``key``, ``item_key``,
    ``first_word`` and ``last_word`` (positions of the matched seeds) and ``agreeing``, the
    most equal words in a window.

    Words are runs of letters and digits, A-Z read as a-z. Null and empty texts match nothing.
    Benchmark texts of fewer than twelve words match only unchanged, and of fewer than five only as a
    whole document. Repeated benchmark texts count once, under the smallest key; different ones that
    share the passage all count. Documents with equal keys count as one. Empty tables give no rows.
    """
    items = benchmark.groupBy(text).agg(F.min(item_key).alias(item_key))
    known = cut_lineage(seeds(items, item_key, text, None, pad=1).select(
        "seed", F.col("around").alias("item_around"), "need", F.col("key").alias("item_key"),
        F.when(F.col("need") < SHORTEST, F.col("last") - F.col("position") + 1).alias("length")).distinct())
    lengths = [r[0] for r in known.where(F.col("length") == F.col("need")).select("length").distinct().collect()]
    known = known.drop("length")
    candidates = seeds(docs, key, text, bitmap_of(known, "seed"), pad=0, lengths=lengths).drop("need")
    pairs = candidates.join(known, "seed")
    found = pairs.select("key", "item_key", "position", "last", "around", "item_around", "need")
    kinds = {f.name: f.dataType.simpleString() for f in found.schema}
    verified = found.mapInArrow(
        _verify, f"key {kinds['key']}, item_key {kinds['item_key']}, position int, last int, agreeing int")
    return verified.groupBy("key", "item_key").agg(
        F.min("position").alias("first_word"), F.max("last").alias("last_word"),
        F.max("agreeing").alias("agreeing"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item_key: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged. Rows with a null
    text stay."""
    mark = F.xxhash64(docs[text])
    found = find_passages(docs.select(mark.alias("mark"), docs[text].alias("text")),
                          benchmark.select(item_key, F.col(text).alias("text")), "mark", item_key)
    hit = cut_lineage(found.select(F.col("key").alias("contaminated_mark")).distinct())
    return docs.join(hit, mark == hit["contaminated_mark"], "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the benchmark text it comes from."""
    found = find_passages(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"), "doc_id", "item_id")
    return found.withColumnsRenamed({"key": "doc_id", "item_key": "item_id"})

"""Quality rules whose limits adapt to each language and source.

Every document is measured once. Mergeable quantile sketches of each measure are built per
language and source, merged to languages and to the whole table, and turned into limits: the
upper quartile plus a multiple of the spread between quartiles. The limits of a source are mixed
with those of its language, and these with those of the whole table, by the number of documents, so
few documents hardly set limits of their own. The limits are then joined to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.llm.rows import bind, pack, unpack
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table

SPACES = "[ \t-\r]+"
WORDLIKE = "[^ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Each measured share or mean, with the least distance of its limit from the upper quartile:
#: in clean groups both quartiles are often equal, and a limit there would reject at random.
MEASURES = {
    "mean_word_chars": ("word_chars / n_words", 2.0),
    "symbol_share": ("n_symbols / word_chars", 0.05),
    "dup_line_share": ("n_dup_lines / n_lines", 0.3),
    "repeat_share": ("n_repeat_words / n_words", 0.15),
}
SPREADS = 6.0
#: So many documents of a group weigh as much as the limits of the group above it.
PARENT_WEIGHT = 200
#: The ratio between the bounds of a sketch's bucket: quartiles are exact to two percent.
BUCKET = 1.02
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _covered(starts: Column) -> Column:
    """Words covered by windows at the given sorted starts."""
    gaps = F.transform(starts, lambda at, i: F.when(i == 0, WINDOW).otherwise(
        F.least(F.lit(WINDOW), at - F.get(starts, i - 1))))
    return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)


def _repeated_words(words: Column) -> Column:
    """Words in windows of eight that occur twice or more, the first occurrence included."""
    def repeats(hashes):
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(placed, lambda p: F.filter(
            p, lambda x, i: x["h"].eqNullSafe(F.get(p, i - 1)["h"])
            | x["h"].eqNullSafe(F.get(p, i + 1)["h"])))
        sorted_starts = F.sort_array(F.transform(starts, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(sorted_starts, _covered))

    def joined(hashes, step):
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    # Hashes of one word, then of runs of two, four and eight.
    windows = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda one: bind(
        joined(one, 1), lambda two: bind(joined(two, 2), lambda four: F.slice(
            joined(four, 4), 1, F.size(words) - WINDOW + 1))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(windows, repeats))


def measures(text: Column) -> Column:
    """One struct of long counts: words, characters in words, symbols, lines with a word,
    lines equal to an earlier one, and words in repeated windows. Null counts as empty."""
    def counts(words, lines):
        values = (F.size(words), F.length(F.array_join(words, "")),
                  F.regexp_count(text, F.lit(SYMBOLS)), F.size(lines),
                  F.size(lines) - F.size(F.array_distinct(lines)), _repeated_words(words))
        return F.struct(*[c.cast("long").alias(n) for n, c in zip(COUNTS, values, strict=True)])

    text = F.coalesce(text, F.lit(""))
    return bind(F.array_remove(F.split(text, SPACES), ""), lambda words: bind(
        F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORDLIKE))),
        lambda lines: counts(words, lines)))


def measure(df: DataFrame, text: str, groups: Sequence[str]) -> DataFrame:
    """Each input row as a struct, its groups ``g0``, ``g1``, ..., counts and ratios."""
    packed = pack(df, m=measures(df[text]), **{f"g{i}": F.coalesce(df[g].cast("string"), F.lit(""))
                                               for i, g in enumerate(groups)})
    flat = packed.select("*", "m.*").drop("m")
    return flat.withColumns({name: F.coalesce(F.try_divide(*map(F.col, ratio.split(" / "))), F.lit(0.0))
                             for name, (ratio, _) in MEASURES.items()})


def base_failed() -> Column:
    """Too short, or made of repeated passages; these documents also stay out of the sketches."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _quartile(share: float) -> Column:
    """The upper bound of the first bucket up to which ``share`` of a group's documents lie."""
    bound = F.coalesce(F.pow(F.lit(BUCKET), F.col("bucket")), F.lit(0.0))
    return F.min(F.when(F.col("so_far") >= share * F.col("n_all"), bound))


def limits(measured: DataFrame, n_groups: int, spreads: float = SPREADS,
           parent_weight: int = PARENT_WEIGHT) -> DataFrame:
    """One row per group with its upper limit ``max_<measure>`` for every measure.

    The sketch of a group counts its documents in buckets whose bounds are the same everywhere, so
    sketches merge by adding up, and equal documents give equal limits however they are divided.
    """
    keys = [f"g{i}" for i in range(n_groups)]
    # Each bucket is a little wider than the one before; 0 has one of its own, which is NULL.
    bucket = lambda m: F.when(F.col(m) > 0, F.ceil(F.log(m) / math.log(BUCKET)))
    entries = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(m).alias("bucket")) for m in MEASURES]))
    sketches = cut_lineage(measured.where(~base_failed()).select(*keys, entries.alias("e")).select(*keys, "e.*")
                           .groupBy(*keys, "measure", "bucket").agg(F.count(F.lit(1)).alias("n")))

    def fences(level: int) -> DataFrame:
        group = [*keys[:level], "measure"]
        whole = Window.partitionBy(*group)
        merged = sketches.groupBy(*group, "bucket").agg(F.sum("n").alias("n")).withColumns({
            "n_all": F.sum("n").over(whole), "so_far": F.sum("n").over(whole.orderBy("bucket"))})
        quartiles = merged.groupBy(*group).agg(_quartile(0.25).alias("low"), _quartile(0.75).alias("high"),
                                               F.max("n_all").alias("n_all"))
        least = F.create_map(*[x for m, (_, d) in MEASURES.items() for x in (F.lit(m), F.lit(d))])[F.col("measure")]
        fence = F.col("high") + F.greatest(least, spreads * (F.col("high") - F.col("low")))
        return quartiles.groupBy(*keys[:level]).agg(F.struct(
            F.max("n_all").alias("n"), *[F.max(F.when(F.col("measure") == m, fence)).alias(m) for m in MEASURES])
            .alias(f"l{level}"))

    found = sketches.select(*keys).distinct().withColumn("l0", fences(0).select("l0").scalar())
    best = {m: F.col(f"l0.{m}") for m in MEASURES}
    for level in range(1, n_groups + 1):
        found = found.join(fences(level), keys[:level])
        n = F.col(f"l{level}.n")
        best = {m: (n * F.col(f"l{level}.{m}") + parent_weight * limit) / (n + parent_weight)
                for m, limit in best.items()}
    return found.select(*keys, *[limit.alias(f"max_{m}") for m, limit in best.items()])


def judge(measured: DataFrame, n_groups: int) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows, which are read twice."""
    keys = [f"g{i}" for i in range(n_groups)]
    bounds = cut_lineage(limits(measured, n_groups))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return (measured.join(bounds, keys, "left").withColumn("base_failed", base_failed())
                    .withColumn("kept", ~F.col("base_failed") & within))


def filter_quality(df: DataFrame, text: str = "text", groups: Sequence[str] = ("lang", "source")
                   ) -> DataFrame:
    """The rows of ``df`` that pass, unchanged.

    A null or empty text has no words and fails. Null groups form a group of their own.
    Repeated rows are judged alike. An empty table stays empty.
    """
    judged = judge(cut_lineage(measure(df, text, groups)), len(groups))
    return unpack(judged.where("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with the limits that applied to it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    narrow = measure(docs, "text", ["lang", "source"]).withColumn("doc_id", F.col("input_row.doc_id"))
    judged = judge(cut_lineage(narrow.drop("input_row")), 2)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept",
                         *[c for m in MEASURES for c in (m, f"max_{m}")])

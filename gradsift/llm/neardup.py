"""Near-duplicate documents by SuperMinHash signatures, confirmed on whole shingle sets.

SuperMinHash gives every shingle one random permutation of the signature's slots. In round j
each shingle offers j plus a random fraction to the j-th slot of its permutation, and each
slot keeps the least offer. Slots are thus sampled without replacement, which lowers the
variance, and a text is done as soon as all its slots hold less than the next round can offer,
after a few rounds for a long text (Ertl, "SuperMinHash", 2017).

Texts with equal shingle sets are merged first. Different sets that agree on a band of slots
meet in a bucket. There, members are compared with a few pivots at a time, and only while they
belong to different groups, so that a bucket of near copies takes few comparisons per member.
Each text also has a sketch of fixed size: one bit per slot, flipped by every shingle that falls
on it. Two sets differ in at least as many shingles as their sketches do in bits, which rules out
most of the pairs that remain before whole sets are read. No link between different groups is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.llm.bitmaps import bitmap_of, may_hold
from gradsift.llm.groups import linked_groups
from gradsift.llm.words import blocks, mix, shingles, words_of
from gradsift.session import cut_lineage, only_result_stays
from gradsift.sources.tables import read_table

BANDS = 32
BAND_ROWS = 5
SIMILARITY_PERCENT = 80
#: Words of 64 bits in a sketch; a power of two.
SKETCH = 16
#: Members of a bucket with which all others are compared after the first, and how many times more next.
FIRST_PIVOTS, MORE_PIVOTS = 8, 32
#: Members of a bucket that are compared in one task; a larger bucket is spread over several.
BUCKET_PART = 1024

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signatures(part: np.ndarray, value: np.ndarray, n_parts: int, slots: int) -> np.ndarray:
    """The SuperMinHash signature of each part's distinct hashes; infinite for empty parts."""
    best = np.full((n_parts, slots), np.inf)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(part), 1))
    row = np.arange(len(part))
    for j in range(slots):
        if not len(part):
            break
        draw = mix(value + np.uint64((j + 1) * int(_GOLDEN) % (1 << 64)))
        other = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        slot = order[row, other]
        order[row, other] = order[row, j]
        offer = j + (draw >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        np.minimum.at(best.reshape(-1), part * slots + slot, offer)
        going = (best.max(axis=1) >= j + 1)[part]
        if not going.all():
            part, value, row = part[going], value[going], row[going]
    return best


def sketches(part: np.ndarray, value: np.ndarray, n_parts: int) -> np.ndarray:
    """Per part, the parity of the number of its hashes on each of the sketch's bits."""
    out = np.zeros(n_parts * SKETCH, np.uint64)
    slot = (value >> np.uint64(32)) % np.uint64(SKETCH)
    np.bitwise_xor.at(out, part * SKETCH + slot.astype(np.int64), np.uint64(1) << (value >> np.uint64(58)))
    return out


def _describe(words_per_shingle: int):
    """Per text: set size, two independent hashes of the set, one hash per band and a sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                part, value = shingles(words_of(block.data, block.bounds), words_per_shingle)
                n = len(block)
                size = np.bincount(part, minlength=n)
                ends = np.r_[0, np.cumsum(size)]
                total = lambda x: np.diff(np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)][ends])
                best = signatures(part, value, n, BANDS * BAND_ROWS).view(np.uint64)
                best = best.reshape(n, BANDS, BAND_ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for r in range(BAND_ROWS):
                    band = mix(band.ravel()).reshape(n, BANDS) + best[:, :, r]
                band = mix(band.ravel())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, n), pa.array(size.astype(np.int64)),
                    pa.array(total(mix(value)).view(np.int64)),
                    pa.array(total(mix(value + _GOLDEN)).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                             pa.array(band.view(np.int64))),
                    pa.ListArray.from_arrays(np.arange(0, n * SKETCH + 1, SKETCH, dtype=np.int32),
                                             pa.array(sketches(part, value, n).view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return describe


def _sets(words_per_shingle: int, wanted: np.ndarray):
    """Whole shingle sets of the texts whose set hash may be among the wanted ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                part, value = shingles(words_of(block.data, block.bounds), words_per_shingle)
                ends = np.searchsorted(part, np.arange(len(block) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(value.view(np.int64)))
                total = np.r_[np.uint64(0), np.cumsum(mix(value), dtype=np.uint64)]
                keep = pa.array(may_hold(wanted, total[ends[1:]] - total[ends[:-1]]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)).filter(keep), lists.filter(keep)],
                    ["id", "shingles"])
    return read


def _alike(n: str, other: str) -> Column:
    """Set sizes that allow the similarity."""
    return 100 * F.least(n, other) >= SIMILARITY_PERCENT * F.greatest(n, other)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (u, v) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    both = pairs.join(left, "u").join(right, "v")
    return both.where(100 * shared >= SIMILARITY_PERCENT * (F.size("a") + F.size("b") - shared)
                      ).select(*pairs.columns)


def _reachable(one: str, two: str) -> Column:
    """Whether two texts can be similar, going by the bits in which their sketches differ."""
    differing = sum(F.bit_count(F.col(f"{one}.s{i}").bitwiseXOR(F.col(f"{two}.s{i}"))) for i in range(SKETCH))
    return ((100 - SIMILARITY_PERCENT) * (F.col(f"{one}.n") + F.col(f"{two}.n"))
            >= (100 + SIMILARITY_PERCENT) * differing)


def _first_shared(one: str, two: str) -> Column:
    """The first bucket that two texts share: the one in which they are compared."""
    return F.get(F.filter(F.zip_with(one, two, lambda a, b: F.when(a == b, a)),
                          lambda x: x.isNotNull()), F.lit(0))


def _undecided(members: DataFrame, labels: DataFrame, tried: int) -> DataFrame:
    """Members, with their labels, of the buckets that hold several groups and members not yet
    compared with all others."""
    placed = members.join(labels, "id")
    mixed = (placed.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b"),
                                          F.max("rank").alias("last"))
             .where((F.col("a") != F.col("b")) & (F.col("last") > tried + 1)))
    return placed.join(mixed.select("bucket", "last"), "bucket")


@only_result_stays
def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 5) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked when their sets of word runs have a Jaccard similarity of 0.8 or more;
    ``component_id`` is the least key that links lead to, and that row is kept. A text with
    fewer words than a run is one run; one without words (or null) is linked with nothing.
    Keys are longs. Rows with a null key are described but linked with nothing and kept; rows
    that share a key count as one document and are kept or not together. An empty table gives no rows.
    """
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = cut_lineage(narrow.mapInArrow(
        _describe(words_per_shingle),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(described.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
                          .agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
                          .select(*same, F.col("first.id").alias("u"), "first.bands", "first.sketch"))

    in_bucket = Window.partitionBy("bucket").orderBy("id")
    members = cut_lineage(
        classes.select(F.explode("bands").alias("bucket"), F.col("u").alias("id"),
                       F.col("n_shingles").alias("n"), "set_a")
        .select("*", F.row_number().over(in_bucket).alias("rank"), F.lead("id").over(in_bucket).alias("next"),
                F.first(F.struct("id", "n")).over(in_bucket).alias("pivot"))
        .where((F.col("rank") > 1) | F.col("next").isNotNull()).drop("next"))
    sets = narrow.mapInArrow(_sets(words_per_shingle, bitmap_of(members, "set_a")),
                             "id long, shingles array<long>")
    sets = cut_lineage(sets.join(members.select("id"), "id", "left_semi").dropDuplicates(["id"]))

    pairs = (members.where((F.col("rank") > 1) & _alike("n", "pivot.n"))
             .select(F.col("pivot.id").alias("u"), F.col("id").alias("v")).distinct())
    alone = sets.select(F.col("id").alias("u"), F.col("id").alias("v"))
    labels = linked_groups(cut_lineage(_links(pairs, sets)).unionByName(alone))
    details = classes.select(F.col("u").alias("id"), "bands",
                             *[F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(SKETCH)])
    tried, step = 1, FIRST_PIVOTS
    placed = cut_lineage(_undecided(members.select("bucket", "id", "n", "rank"), labels, tried).join(details, "id"))
    while not placed.isEmpty():
        part = lambda rank: F.floor(F.col(rank) / BUCKET_PART)
        one = (placed.where((F.col("rank") > tried) & (F.col("rank") <= tried + step))
               .withColumn("part", F.explode(F.sequence(part("rank"), part("last")))).alias("one"))
        two = placed.withColumn("part", part("rank")).alias("two")
        # Each pair is compared in one bucket only, so none comes twice.
        pairs = (one.join(two, ["bucket", "part"])
                 .where((F.col("one.rank") < F.col("two.rank"))
                        & (F.col("one.label") != F.col("two.label")) & _reachable("one", "two")
                        & (F.col("one.bucket") == _first_shared("one.bands", "two.bands")))
                 .select(F.col("one.id").alias("u"), F.col("two.id").alias("v"),
                         F.col("one.label").alias("label_u"), F.col("two.label").alias("label_v")))
        more = cut_lineage(_links(pairs, sets).select(F.col("label_u").alias("u"), F.col("label_v").alias("v")))
        tried, step = tried + step, step * MORE_PIVOTS
        if not more.isEmpty():
            labels = linked_groups(more.unionByName(labels.select(F.col("id").alias("u"), F.col("label").alias("v"))))
        placed = cut_lineage(_undecided(placed.drop("label", "last"), labels, tried))

    merged = cut_lineage(classes.join(labels, classes["u"] == labels["id"], "left").select(
        *same, F.coalesce("label", "u").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return described.drop("bands", "sketch").join(merged, same, "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))


def remove_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           words_per_shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` without near duplicates of another document, unchanged."""
    gone = near_duplicates(docs, key, text, words_per_shingle).where(~F.col("kept"))
    gone = cut_lineage(gone.select(F.col(key).alias("duplicate_key")).distinct())
    return docs.join(gone, docs[key] == gone["duplicate_key"], "left_anti")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of words, and which one of each stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=2)

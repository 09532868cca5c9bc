"""Remove lines that repeat an earlier line of any document, exactly or nearly.

Two lines match when the sets of their words have a Jaccard similarity of 0.8 or more. The
search is an exact set-similarity join. Words are ordered by rarity, and similar lines must
share one of their first few, rarest words. Lines that share one are compared by sketches first:
128 parities of their words, of which at most as many differ as words do. That tells little about
long lines, in which many words may differ, so these have a second sketch that grows with their
size. Only pairs that the sketches cannot rule out are compared by their whole sets.

Rarity comes from a table of fixed size that counts words by the leading bits of their hash.
Any order of the words gives exact results; a good one only makes fewer lines meet. Equal
lines are merged first. A line seeks one possible match for each of its words if the sketches are
almost surely right about it, or else a number of them, and more only if none proves right, so that
a large group of similar lines takes few comparisons per line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.llm.backoff import packed, unpacked
from gradsift.llm.bitmaps import BITS, bitmap_of, may_hold
from gradsift.llm.rows import ROW, bind, pack, unpack
from gradsift.llm.words import Block, blocks, mix, words_of
from gradsift.session import cut_lineage, only_result_stays
from gradsift.sources.tables import read_table

SLOT_BITS = 16
#: Similarity as a fraction, for exact arithmetic on whole numbers.
NUMERATOR, DENOMINATOR = 4, 5

#: Possible matches that a line seeks for each word at first, and how many times more next.
FIRST_SOUGHT, MORE = 64, 16
#: Lines are sorted in groups of 2 to this power.
LINE_BITS = 10
#: Text that is handled at once: small enough for the processor's cache.
BLOCK_BYTES = 1 << 18
#: Words of prefixes that one task searches at once, on average.
SHARE = 1 << 20
#: Rows that are compared in one go, unless a single word has more.
ROWS_AT_ONCE = 1 << 18

#: Long lines: sets of more words than the first number have a second sketch of as many longs.
LONG_LINES = ((160, 4), (400, 8), (900, 16), (1900, 32))

#: What tells sets apart: size, a hash and the sketch.
CLASS = ("size", "hash", "odd_a", "odd_b")
CLASS_TYPES = "size int, hash long, odd_a long, odd_b long"
#: Where a line stands: id and hash of the text, number of the line. Earlier lines have lower places.
PLACE = ("id", "mark", "line")
PLACE_TYPES = "id long, mark long, line int"
#: What a search for possible matches knows of a line, besides its word and second sketch.
LINE = (*PLACE, "size", "odd_a", "odd_b")
PAIR_TYPES = f"earlier struct<{PLACE_TYPES}>, later struct<{PLACE_TYPES}>, differ int, cut_word long"


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0), BLOCK_BYTES):
            slot = words_of(block.data, block.bounds).hash >> np.uint64(64 - SLOT_BITS)
            counts += np.bincount(slot.astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rarity_ranks(docs: DataFrame, text: str) -> np.ndarray:
    """Rank of each slot, rarest first; 65,536 counts reach the driver."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counted = docs.select(text).mapInArrow(_count_slots, "slot long, n long")
    for slot, n in counted.groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _long_sketches(size: np.ndarray, mixed: np.ndarray) -> pa.ListArray:
    """The second sketch of each set, null for short lines; ``mixed`` holds the words of all."""
    width = np.r_[0, [n for _, n in LONG_LINES]][np.searchsorted([s for s, _ in LONG_LINES], size)]
    ends, short = np.r_[0, np.cumsum(width)], width == 0
    long = np.repeat(width > 0, size)
    word, width, start = mixed[long], np.repeat(width, size)[long], np.repeat(ends[:-1], size)[long]
    out = np.zeros(ends[-1], np.uint64)
    np.bitwise_xor.at(out, start + ((word >> np.uint64(13)).astype(np.int64) & (width - 1)),
                      np.uint64(1) << (word >> np.uint64(7) & np.uint64(63)))
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(out.view(np.int64)), mask=pa.array(short))


def _long_differences(sketches: pa.ListArray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """In how many bits the second sketches of two rows differ; 0 if either has none."""
    ends, bits = sketches.offsets.to_numpy(), sketches.values.to_numpy()
    width = np.diff(ends)
    common, out = np.minimum(width[one], width[two]), np.zeros(len(one), np.int64)
    for n in np.unique(common[common > 0]):
        pair = np.flatnonzero(common == n)
        differ = np.zeros((len(pair), n), np.int64)
        # A wider sketch folds into a narrower one.
        for row in (one[pair], two[pair]):
            for at in range(0, width[row].max(), n):
                has = width[row] > at
                differ[has] ^= bits[ends[row[has]][:, None] + at + np.arange(n)]
        out[pair] = np.bitwise_count(differ.view(np.uint64)).sum(axis=1)
    return out


def _numbered_lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines, and for each the number of its text and its number in that text."""
    bounds = block.line_bounds()
    first = np.searchsorted(np.flatnonzero(block.data == 10), block.bounds) + np.arange(len(block.bounds))
    count = np.diff(first)
    return bounds, np.repeat(np.arange(len(block)), count), np.arange(first[-1]) - np.repeat(first[:-1], count)


def _line_sets(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines with a word: number of the line, its first word and the size of its set; and the words
    of all sets, each line's rarest first. A word is its rank and further bits of its hash, 54 in all."""
    words = words_of(data, bounds)
    low = np.uint64(64 - SLOT_BITS)
    by_rarity = ranks[(words.hash >> low).astype(np.int64)] << low | words.hash & ((np.uint64(1) << low) - np.uint64(1))
    # The number of the line goes before the word, so that plain numbers are sorted.
    shift = np.uint64(64 - LINE_BITS)
    key = (words.part.astype(np.uint64) << shift) | (by_rarity >> np.uint64(LINE_BITS))
    cuts = np.searchsorted(words.part, np.arange(0, len(bounds) + (1 << LINE_BITS), 1 << LINE_BITS))
    line, token = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        some = np.sort(key[start:end])
        some = some[np.diff(some, prepend=~some[:1]) != 0]
        line.append((some >> shift).astype(np.int64) + (number << LINE_BITS))
        token.append(some << np.uint64(LINE_BITS))
    line, token = np.concatenate(line), np.concatenate(token)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    return line[first], first, np.diff(first, append=len(line)), token


def _marks(first: np.ndarray, size: np.ndarray, mixed: np.ndarray) -> list[np.ndarray]:
    """Hash and sketch of each set."""
    sums = np.r_[np.uint64(0), np.cumsum(mixed, dtype=np.uint64)]
    bit = np.uint64(1) << (mixed & np.uint64(63))
    half = (mixed >> np.uint64(6)) & np.uint64(1)
    odd = [np.bitwise_xor.reduceat(bit * (half == k), first) if len(first) else bit for k in (0, 1)]
    return [x.view(np.int64) for x in (sums[first + size] - sums[first], *odd)]


def _lists(token: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.ListArray:
    """A list column: ``count`` words from ``first`` for every row."""
    ends = np.r_[0, np.cumsum(count)]
    at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(token[at].view(np.int64)))


def _as_bytes(lists: pa.ListArray) -> pa.Array:
    """Lists of longs as bytes, empty for null. Spark takes very long to hand over a column of lists
    that are mostly null."""
    ends, values = (8 * lists.offsets.to_numpy()).astype(np.int32), lists.values.to_numpy()
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _as_lists(column: pa.Array) -> pa.ListArray:
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1] // 8
    values = np.frombuffer(values, np.int64, ends[-1]) if ends[-1] else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(ends, values)


def _with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with lists of longs in place of bytes."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [_as_lists(c) if pa.types.is_binary(c.type) else c for c in batch.columns], batch.schema.names)


def _describe(ranks: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), BLOCK_BYTES):
                bounds, text, number = _numbered_lines(block)
                line, first, size, token = _line_sets(block.data, bounds, ranks)
                row, mixed = pa.array(block.first + text[line]), mix(token)
                prefix = size - -(-size * NUMERATOR // DENOMINATOR) + 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(row), batch.column(1).take(row),
                    pa.array(number[line].astype(np.int32)), pa.array(size.astype(np.int32)),
                    *map(pa.array, _marks(first, size, mixed)), _as_bytes(_long_sketches(size, mixed)),
                    _as_bytes(_lists(token, first, prefix))],
                    [*PLACE, *CLASS, "sketch", "prefix"])
    return describe


def _tag(place: str) -> Column:
    """A long whose leading bits tell lines apart; see ``_fetch``."""
    return F.col(f"{place}.mark").bitwiseXOR(F.shiftleft(F.col(f"{place}.line").cast("long"), 64 - BITS))


def _fetch(ranks: np.ndarray, wanted: np.ndarray):
    """Whole sets of the lines that may be among the wanted ones, by their tags."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for block in blocks(batch.column(2), BLOCK_BYTES):
                bounds, text, number = _numbered_lines(block)
                keep = may_hold(wanted, (marks[block.first + text] ^ (number << (64 - BITS))).view(np.uint64))
                length = np.diff(bounds)
                line, first, size, token = _line_sets(
                    block.data[np.repeat(keep, length)], np.r_[0, np.cumsum(length[keep])], ranks)
                line = np.flatnonzero(keep)[line]
                row = pa.array(block.first + text[line])
                place = pa.StructArray.from_arrays([batch.column(0).take(row), batch.column(1).take(row),
                                                    pa.array(number[line].astype(np.int32))], PLACE)
                yield pa.RecordBatch.from_arrays([place, _lists(token, first, size)], ["place", "words"])
    return fetch


def _deal(shares: int):
    """Deal the lines by each word of their prefixes. Many lines go together, packed by share."""
    def dealt(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        prefix, sketch = (pa.concat_arrays(table[c].chunks) for c in ("prefix", "sketch"))
        word, row = prefix.flatten().to_numpy().view(np.uint64), pc.list_parent_indices(prefix).to_numpy()
        share = ((mix(word) >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        share, word, row = share[order], word[order].view(np.int64), row[order]
        columns = {c: table[c].to_numpy() for c in LINE}
        first = np.flatnonzero(np.diff(share, prepend=-1))
        parts = []
        for start, end in zip(first, [*first[1:], len(share)]):
            rows = row[start:end]
            bits = sketch.take(pa.array(rows))
            parts.append([packed(word[start:end]), *(packed(columns[c][rows]) for c in LINE),
                          packed(pc.list_value_length(bits).to_numpy()),
                          packed(bits.flatten().to_numpy())])
        return pa.RecordBatch.from_arrays(
            [pa.array(share[first]), *(pa.array(c, pa.binary()) for c in zip(*parts))],
            ["share", "word", *LINE, "width", "bits"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in _with_lists(batches):
            held.append(batch)
            words += len(batch.column("prefix").flatten())
            if words >= SHARE:
                yield dealt(held)
                held, words = [], 0
        if held:
            yield dealt(held)
    return deal


def _search_share(sent: pa.Table) -> pa.Table:
    """Possible matches among the lines of one share, all of which seek."""
    types = {"line": np.int32, "size": np.int32, "width": np.int32}
    columns = {c: np.concatenate([unpacked(part, types.get(c, np.int64)) for part in sent[c].to_pylist()])
               for c in ("word", *LINE, "width", "bits")}
    sketch = pa.ListArray.from_arrays(np.r_[0, np.cumsum(columns.pop("width"))].astype(np.int32),
                                      pa.array(columns.pop("bits")))
    order = np.lexsort([columns[c] for c in (*reversed(PLACE), "word")])
    table = pa.table({c: values[order] for c, values in columns.items()})
    return _nearest(table.append_column("sketch", sketch.take(pa.array(order))).append_column(
        "seeks", pa.array(np.ones(len(order), bool))), FIRST_SOUGHT)


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, which are in order of ``word``, in large tables that never part a word."""
    held, rows, enough = [], 0, ROWS_AT_ONCE
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows >= enough:
            table = pa.concat_tables(held).combine_chunks()
            word = table["word"].to_numpy()
            last = int(np.searchsorted(word, word[-1]))
            if last:
                yield table.slice(0, last)
            held, rows = [table.slice(last)], len(table) - last
            enough = max(ROWS_AT_ONCE, 2 * rows)
    if rows:
        yield pa.concat_tables(held).combine_chunks()


def _nearest(table: pa.Table, sought: int) -> pa.Table:
    """For each row that seeks, the nearest ``sought`` earlier rows of its word that the sketches
    allow; ``cut_word`` is the word if its search ended with earlier rows left. A row that differs in
    half as many bits as it may is almost surely right and counts as ``FIRST_SOUGHT`` rows."""
    word, size, odd_a, odd_b = (table[c].to_numpy() for c in ("word", "size", "odd_a", "odd_b"))
    sketches = pa.concat_arrays(table["sketch"].chunks)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    place = np.arange(len(word)) - np.repeat(first, np.diff(first, append=len(word)))
    left = np.full(len(word), sought)
    row = np.flatnonzero((place > 0) & table["seeks"].to_numpy())
    back, found = 1, [(row[:0], row[:0], row[:0], row[:0] > 0)]
    # Similar sets differ in at most a quarter of the words of either. Half of the first sketch shows
    # that most rows differ in more.
    half, loose = odd_a.view(np.uint64), np.minimum(size // 4, 64).astype(np.uint8)
    while len(row):
        near = row[np.bitwise_count(half[row] ^ half[row - back]) <= loose[row]]
        near = near[(place[near] >= back) & (left[near] > 0)]
        other = near - back
        both = size[near] + size[other]
        most = both - 2 * -(-both * NUMERATOR // (NUMERATOR + DENOMINATOR))
        differ = np.maximum(abs(size[near] - size[other]), sum(
            np.bitwise_count(x[near] ^ x[other]).astype(np.int32) for x in (half, odd_b.view(np.uint64))))
        near, differ, most = (x[differ <= most] for x in (near, differ, most))
        differ = np.maximum(differ, _long_differences(sketches, near, near - back))
        hit, differ, most = (x[differ <= most] for x in (near, differ, most))
        left[hit] -= np.where(2 * differ <= most, FIRST_SOUGHT, 1)
        found.append((hit, hit - back, differ, (left[hit] <= 0) & (place[hit] > back)))
        back += 1
        # Rows that are done are passed over above, and dropped now and then.
        if back % 8 == 0 or len(row) < 1000:
            row = row[(place[row] >= back) & (left[row] > 0)]
    later, earlier, differ, more = (np.concatenate(x) for x in zip(*found, strict=True))
    places = pa.StructArray.from_arrays([pa.concat_arrays(table[c].chunks) for c in PLACE], PLACE)
    return pa.table({"earlier": places.take(pa.array(earlier)), "later": places.take(pa.array(later)),
                     "differ": pa.array(differ.astype(np.int32)), "cut_word": pa.array(word[later], mask=~more)})


def _search_on(sought: int):
    """Possible matches among rows in order of word and place."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_words(batches):
            yield from _nearest(table, sought).to_batches()
    return search


def _matching(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The later line, as ``place``, of each pair whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("w1", "w2"))
    union = F.size("w1") + F.size("w2") - shared
    return (pairs.join(whole.select(F.col("place").alias("earlier"), F.col("words").alias("w1")), "earlier")
            .join(whole.select(F.col("place").alias("later"), F.col("words").alias("w2")), "later")
            .where(DENOMINATOR * shared >= NUMERATOR * union).select(F.col("later").alias("place")))


@only_result_stays
def _compare(possible: DataFrame, texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Lines that match an earlier one, as ``place``, with a null ``word``; and lines without a match, with
    each ``word`` whose search ended early."""
    pairs = cut_lineage(possible)
    ends = pairs.select(F.explode(F.array("earlier", "later")).alias("place"))
    whole = cut_lineage(texts.mapInArrow(
        _fetch(ranks, bitmap_of(ends.select(_tag("place").alias("tag")), "tag")),
        f"place struct<{PLACE_TYPES}>, words array<long>").dropDuplicates(["place"]))
    # One match is enough. Most lines find it in the line with the nearest sketch, so only the others
    # are compared with all their possible matches.
    nearest = (pairs.groupBy("later").agg(F.min(F.struct("differ", "earlier")).alias("first"))
               .select("first.earlier", "later"))
    found = cut_lineage(_matching(nearest, whole))
    others = cut_lineage(pairs.join(found, pairs["later"] == found["place"], "left_anti"))
    found = found.unionByName(_matching(others.select("earlier", "later").distinct(), whole).distinct())
    unfinished = others.where("cut_word IS NOT NULL").select(F.col("later").alias("place"), F.col("cut_word").alias("word"))
    found = cut_lineage(found)
    return found.withColumn("word", F.lit(None).cast("long")).unionByName(
        unfinished.distinct().join(found, "place", "left_anti"))


def _postings_of(wanted: np.ndarray):
    """One row for each word of a prefix that may be among the wanted ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, others = batch.column(batch.num_columns - 1), batch.columns[:-1]
            word = prefix.flatten()
            keep = pa.array(may_hold(wanted, word.to_numpy().view(np.uint64)))
            row = pc.list_parent_indices(prefix).filter(keep)
            yield pa.RecordBatch.from_arrays([*(c.take(row) for c in others), word.filter(keep)],
                                             [*batch.schema.names[:-1], "word"])
    return find


def later_matches(classes: DataFrame, texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Places of the sets that match the set of an earlier line, as a struct ``place``. ``classes`` holds
    every set once, with its ``first`` place, second ``sketch`` and ``prefix``."""
    lines = classes.select("first.place.*", "size", "odd_a", "odd_b", "first.sketch", "first.prefix")
    words = lines.agg(F.coalesce(F.sum(F.octet_length("prefix") / 8), F.lit(0))).head()[0]
    shares = max(lines.sparkSession.sparkContext.defaultParallelism, int(words) // SHARE + 1)
    possible = lines.mapInArrow(_deal(shares), "share long, " + ", ".join(
        f"{c} binary" for c in ("word", *LINE, "width", "bits"))).groupBy("share").applyInArrow(_search_share, PAIR_TYPES)
    matched, sought = None, FIRST_SOUGHT
    while True:
        compared = _compare(possible, texts, ranks)
        found = compared.where("word IS NULL").select("place")
        matched = found if matched is None else matched.unionByName(found)
        # Lines whose search ended early and without a match look further back, for those words only.
        again = compared.where("word IS NOT NULL")
        if again.isEmpty():
            return matched
        sought *= MORE
        again = again.select("word", "place.*", F.lit(True).alias("seeks"))
        # Few words are left, so the others go before the lines are dealt by word.
        find = _postings_of(bitmap_of(again, "word"))
        postings = lines.mapInArrow(lambda batches, find=find: find(_with_lists(batches)), (
            f"{PLACE_TYPES}, size int, odd_a long, odd_b long, sketch array<long>, word long"))
        seeking = (postings.join(again.select("word").distinct(), "word", "left_semi")
                   .join(again, ["word", *PLACE], "left").withColumn("seeks", F.col("seeks").isNotNull()))
        possible = seeking.repartition("word").sortWithinPartitions("word", *PLACE).mapInArrow(
            _search_on(sought), PAIR_TYPES)


@only_result_stays
def repeated_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``mark`` (hash of the text) and ``lines``, the numbers of the lines to remove."""
    narrow = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("id"),
                         F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    ranks = rarity_ranks(narrow, "text")
    described = cut_lineage(narrow.mapInArrow(
        _describe(ranks), f"{PLACE_TYPES}, {CLASS_TYPES}, sketch binary, prefix binary"))
    place = F.struct(*PLACE)
    classes = cut_lineage(described.groupBy(*CLASS).agg(
        F.min(F.struct(place.alias("place"), "sketch", "prefix")).alias("first"), F.count(F.lit(1)).alias("n")))
    matched = later_matches(classes, narrow, ranks).withColumn("match", F.lit(True))
    gone = (classes.select(*CLASS, "first.place", "n").join(matched, "place", "left")
            .where((F.col("n") > 1) | F.col("match"))
            .select(*CLASS, F.when(F.col("match").isNull(), F.col("place")).alias("stays")))
    lines = described.select(*PLACE, *CLASS).join(gone, list(CLASS)).where(
        F.col("stays").isNull() | (F.col("stays") != place))
    return lines.groupBy("id", "mark").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text``; other columns unchanged.

    Documents come in order of ``key`` (nulls first), lines in their order. Lines without a word
    stay. Every row stays, even with no line left; a null text stays null.
    Rows equal in key and text count as one document and are cut alike. An empty table stays empty.
    """
    return unpack(_cut(docs, key, text).withColumn(ROW, F.col(ROW).withField(text, F.col("kept_text"))))


def _cut(docs: DataFrame, key: str, text: str) -> DataFrame:
    gone = repeated_lines(docs, key, text)
    packed = pack(docs, id=F.coalesce(docs[key].cast("long"), F.lit(-1 << 63)), mark=F.xxhash64(docs[text]))
    whole = F.col(f"{ROW}.{text}")
    without = bind(F.split(whole, "\n"), lambda old: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(old) - 1), F.col("lines")),
        lambda i: F.get(old, i)), "\n"))
    return packed.join(gone, ["id", "mark"], "left").withColumn(
        "kept_text", F.when(F.col("lines").isNull(), whole).otherwise(without))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _cut(docs, "doc_id", "text").select(
        f"{ROW}.doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"),
        F.col("kept_text").alias("text"))

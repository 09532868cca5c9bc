"""Score texts by a Katz backoff model of word pairs.

Counts of words and pairs are discounted by Good-Turing estimates. What a context's seen pairs
give up goes to the words not seen after it, in proportion to their own probability, by a
backoff weight that makes the probabilities after every context add up to one. Words not seen
at all share the probability that the single words give up, as one unknown word.

The tables grow with the corpus, so none is broadcast. Texts are held in blocks. A block sends
each of its different words once to the task that counts the word, and each different pair once
to the task that counts the pair, and gets the counts back. Everything sent is packed, so it
takes less room than the texts do. The pairs of a very frequent context are dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.llm.words import blocks, mix, words_of
from gradsift.session import cut_lineage, only_result_stays
from gradsift.sources.tables import read_table

#: Stands for the end of a text as a word.
END = 1
#: Counts above this are trusted and not discounted.
TRUSTED = 5
#: Tokens in one block of texts, and the most words or pairs that one task counts at once, on average.
BLOCK, SHARE = 1 << 21, 1 << 21

_SENT_WORDS = "share long, block long, words binary, counts binary"
_COUNTED_WORDS = "share long, block long, rank binary, count binary, sums array<long>"
_SENT_PAIRS = "share long, block long, contexts binary, words binary, counts binary, word_counts binary"
_COUNTED_PAIRS = "share long, block long, count binary, spread binary, covered binary, context long, sums array<double>"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the lowest byte of every number, then the next one."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type = np.int64) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size // width).T).view(dtype).reshape(-1)


def _joined(parts: list[bytes], dtype: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Packed parts as one array, and where each part begins and ends in it."""
    arrays = [unpacked(part, dtype) for part in parts]
    return np.concatenate(arrays), np.cumsum([0, *map(len, arrays)])


def _in_blocks(size: int):
    """Gather texts into blocks of about ``size`` tokens, each token a place among the block's words."""
    def block(number: int, held: list) -> pa.RecordBatch:
        ids, out, length, token = zip(*held)
        ids, out, length = pa.concat_arrays(ids), pa.concat_arrays(out), np.concatenate(length)
        words, place = np.unique(np.concatenate(token), return_inverse=True)
        learned = np.repeat(~out.to_numpy(zero_copy_only=False).astype(bool), length)
        counts = np.bincount(place[learned], minlength=len(words))
        rows = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([
            pa.array([number]), rows(ids), rows(out), pa.array([packed(length)]),
            pa.array([packed(place.astype(np.int32))]), pa.array([packed(words)]), pa.array([packed(counts)]),
            pa.array([len(place)]), pa.array([len(words)])],
            ["block", "ids", "held_out", "length", "token", "words", "counts", "n_tokens", "n_words"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in blocks(batch.column(2)):
                words = words_of(part.data, part.bounds)
                token = np.full(len(words.hash) + len(part), END, np.uint64)
                token[np.arange(len(words.hash)) + words.part] = words.hash
                held.append((batch.column(0).slice(part.first, len(part)),
                             batch.column(1).slice(part.first, len(part)),
                             np.bincount(words.part, minlength=len(part)) + 1, token))
                tokens += len(token)
                if tokens >= size:
                    yield block(number, held)
                    held, tokens, number = [], 0, number + 1
        if held:
            yield block(number, held)
    return gather


def _send_words(shares: int):
    """Deal the words of each block by ranges of their hashes, so that they stay in order."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpacked(row["words"], np.uint64), unpacked(row["counts"])
                share = (words >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
                yield _dealt(row["block"], share.astype(np.int64), words=words, counts=counts)
    return send


def _dealt(block: int, share: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per share of a block's entries, which are ordered by share."""
    first = np.flatnonzero(np.diff(share, prepend=-1))
    bounds = list(zip(first, [*first[1:], len(share)]))
    return pa.RecordBatch.from_pydict({
        "share": pa.array(share[first]), "block": pa.array(np.full(len(first), block)),
        **{name: pa.array([packed(values[a:b]) for a, b in bounds], pa.binary())
           for name, values in columns.items()}})


def _count_words(sent: pa.Table) -> pa.Table:
    """The count of every word of a share and its rank among the learned ones, for each block, and
    a row of sums: learned words, occurrences of trusted counts, and words of each lower count."""
    share = sent["share"][0].as_py()
    words, bounds = _joined(sent["words"].to_pylist(), np.uint64)
    words, place = np.unique(words, return_inverse=True)
    count = np.bincount(place, _joined(sent["counts"].to_pylist())[0]).astype(np.int64)
    rank = np.cumsum(count > 0) - 1
    having = np.bincount(np.minimum(count, TRUSTED + 2), minlength=TRUSTED + 2)[1:TRUSTED + 2]
    rows = [(share, block, packed(rank[place[a:b]]), packed(count[place[a:b]]), None)
            for block, a, b in zip(sent["block"].to_pylist(), bounds[:-1], bounds[1:])]
    rows.append((share, None, None, None,
                 [int((count > 0).sum()), int(count[count > TRUSTED].sum()), *having.tolist()]))
    return _table(rows, [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())], _COUNTED_WORDS)


def _table(rows: list[tuple], types: list[pa.DataType], columns: str) -> pa.Table:
    names = [column.split()[0] for column in columns.split(", ")]
    return pa.table([pa.array(values, t) for values, t in zip(zip(*rows), types)], names)


def discounts(having: list[float]) -> np.ndarray:
    """Katz's factor for counts 1 to TRUSTED, from how many entries have the counts 1 to TRUSTED + 1.

    Where the estimate is impossible, as in a small corpus, r / (r + 1) stands in."""
    n = [0, *having]
    rest = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, TRUSTED + 1):
        good = (r + 1) * n[r + 1] / n[r] / r if n[r] else 0.0
        factor = (good - rest) / (1 - rest) if rest < 1 else 0.0
        out.append(factor if 0 < factor < 1 else r / (r + 1))
    return np.array(out)


def _discounted(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return count * np.r_[1.0, factors, 1.0][np.minimum(count, TRUSTED + 1)]


@dataclass
class SingleWords:
    """What all blocks need to know of the single words."""
    first: np.ndarray  # number of the first learned word of each share
    total: int
    factors: np.ndarray
    scale: float
    unknown: float

    @classmethod
    def of(cls, sums: dict[int, list[int]], shares: int) -> SingleWords:
        table = np.array([sums.get(share, [0] * (TRUSTED + 3)) for share in range(shares)], np.int64)
        _, trusted, *having = table.sum(axis=0).tolist()
        counts = np.arange(1, TRUSTED + 1)
        total = trusted + int(counts @ having[:TRUSTED])
        factors = discounts(having)
        given = trusted + float(counts * factors @ having[:TRUSTED])
        # At least one part in total + 1 is left for unknown words.
        scale = min(1.0, total / (total + 1) * total / given) / total if given else 0.0
        return cls(np.cumsum([0, *table[:, 0]]), total, factors, scale, 1 - given * scale)

    @property
    def different(self) -> int:
        return int(self.first[-1])

    def chance(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, _discounted(count, self.factors) * self.scale, self.unknown)


class _Pairs:
    """The different pairs (context, word) of one block whose context was learned, ordered by the
    share that counts them. The start of a text is a context with the number after the last word's."""

    def __init__(self, row: dict, single: SingleWords, shares: int, frequent: int):
        self.token, self.length = unpacked(row["token"], np.int32), unpacked(row["length"])
        known = sorted(row["known"], key=lambda part: part["share"])
        rank, bounds = _joined([part["rank"] for part in known])
        self.count = _joined([part["count"] for part in known])[0]
        first = np.repeat(single.first[[part["share"] for part in known]], np.diff(bounds))
        number = np.r_[np.where(self.count > 0, first + rank, single.different), single.different]
        self.starts = np.cumsum(self.length) - self.length
        before = np.r_[0, self.token[:-1]].astype(np.int64)
        before[self.starts] = len(self.count)
        # As many texts start as end.
        context_count = np.r_[self.count, self.count[self.token[-1]]]
        pair, self.place = np.unique(before * len(number) + self.token, return_inverse=True)
        context, self.word = np.divmod(pair, len(number))
        split = context_count[context] > frequent
        share = mix(number[context]) + np.where(split, mix(number[self.word] + 1), np.uint64(0))
        share = (share % np.uint64(shares)).astype(np.int64) + shares * split
        share[context_count[context] == 0] = 2 * shares
        order = np.argsort(share, kind="stable")
        self.order = order[:np.searchsorted(share[order], 2 * shares)]
        self.share = share[self.order]
        self.context, self.next = number[context[self.order]], number[self.word[self.order]]


def _send_pairs(single: SingleWords, shares: int, frequent: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = _Pairs(row, single, shares, frequent)
                learned = np.repeat(~np.array(row["held_out"], bool), pairs.length)
                counts = np.bincount(pairs.place[learned], minlength=len(pairs.word))
                yield _dealt(row["block"], pairs.share, contexts=pairs.context, words=pairs.next,
                             counts=counts[pairs.order], word_counts=pairs.count[pairs.word[pairs.order]])
    return send


def _runs(context: np.ndarray) -> np.ndarray:
    """Where a new context begins."""
    return np.flatnonzero(np.diff(context, prepend=-1))


def _count_pairs(single: SingleWords, shares: int):
    """Count the pairs of a share. Each block gets the count of its pairs and, for each of their
    contexts, how many words follow it once, twice and so on, and how likely these words are alone.
    A context whose pairs are dealt over several shares gives a row of sums instead, and so does
    the whole share, as context -1."""
    def count(sent: pa.Table) -> pa.Table:
        share = sent["share"][0].as_py()
        context, bounds = _joined(sent["contexts"].to_pylist())
        pair, place = np.unique(context * (single.different + 1) + _joined(sent["words"].to_pylist())[0],
                                return_inverse=True)
        counts = np.bincount(place, _joined(sent["counts"].to_pylist())[0]).astype(np.int64)
        word_count = np.zeros(len(pair), np.int64)
        word_count[place] = _joined(sent["word_counts"].to_pylist())[0]
        owner = pair // (single.different + 1)
        first = _runs(owner)
        spread = np.stack([np.add.reduceat(np.where(counts == r, 1, 0), first) for r in range(1, TRUSTED + 2)]
                          + [np.add.reduceat(np.where(counts > TRUSTED, counts, 0), first)], axis=1)
        covered = np.add.reduceat(np.where(counts > 0, single.chance(word_count), 0.0), first)
        owner = owner[first]
        rows = []
        for block, a, b in zip(sent["block"].to_pylist(), bounds[:-1], bounds[1:]):
            asked = np.searchsorted(owner, context[a:b][_runs(context[a:b])]) if share < shares else []
            rows.append((share, block, packed(counts[place[a:b]]), packed(spread[asked].T.reshape(-1)),
                         packed(covered[asked]), None, None))
        rows.append((share, None, None, None, None, -1, [*spread.sum(axis=0).tolist(), 0.0]))
        if share >= shares:
            rows += [(share, None, None, None, None, c, [*s, p])
                     for c, s, p in zip(owner.tolist(), spread.tolist(), covered.tolist())]
        return _table(rows, [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(),
                             pa.list_(pa.float64())], _COUNTED_PAIRS)
    return count


def _score(single: SingleWords, shares: int, frequent: int, sums: dict[int, list[float]]):
    """Score the texts of each block, now that the counts of its pairs are known."""
    factors = discounts(sums.get(-1, [0] * (TRUSTED + 1))[:TRUSTED + 1])
    split = sorted(context for context in sums if context >= 0)
    split_sums = np.array([sums[context] for context in split]).reshape(-1, TRUSTED + 3)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(["ids"]).to_pylist()
            for ids, row in zip(batch.column("ids"), rows):
                pairs = _Pairs(row, single, shares, frequent)
                chance = single.chance(pairs.count)[pairs.word]
                if len(pairs.order):
                    parts = sorted(row["pairs"], key=lambda part: part["share"])
                    count = _joined([part["count"] for part in parts])[0]
                    spread = np.concatenate([unpacked(part["spread"]).reshape(TRUSTED + 2, -1).T for part in parts])
                    covered = _joined([part["covered"] for part in parts], np.float64)[0]
                    # One row for each run of a context, first of those that one share counts alone.
                    run = np.diff(pairs.context, prepend=-1) != 0
                    run |= np.diff(pairs.share, prepend=-1) != 0
                    first = np.flatnonzero(run)
                    dealt = np.searchsorted(split, pairs.context[first[len(covered):]])
                    spread = np.concatenate([spread, split_sums[dealt, :-1]])
                    covered = np.r_[covered, split_sums[dealt, -1]]
                    times = np.arange(1, TRUSTED + 1)
                    total = spread[:, :TRUSTED] @ times + spread[:, -1]
                    kept = spread[:, :TRUSTED] @ (times * factors) + spread[:, -1]
                    part = np.minimum(kept / total, total / (total + 1))
                    of = np.cumsum(run) - 1
                    chance[pairs.order] = np.where(
                        count > 0, _discounted(count, factors) * (part / kept)[of],
                        ((1 - part) / (1 - covered))[of] * chance[pairs.order])
                base = np.log10((pairs.count + 0.1) / (single.total + 0.1 * (single.different + 1)))
                per_text = lambda values: pa.array(np.add.reduceat(values, pairs.starts))
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(row["held_out"], pa.bool_()), pa.array(pairs.length),
                    per_text((pairs.count > 0).astype(np.int64)[pairs.token]),
                    per_text(base[pairs.token]), per_text(np.log10(chance)[pairs.place])],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def _answers(counted: DataFrame, name: str, *columns: str) -> DataFrame:
    """What the shares sent back, as one row per block."""
    return counted.where("block is not null").groupBy("block").agg(
        F.collect_list(F.struct("share", *columns)).alias(name))


@only_result_stays
def score_texts(docs: DataFrame, key: str, text: str, held_out: Column,
                block: int = BLOCK, share: int = SHARE) -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score`` of every text; the model learns from the rows where ``held_out`` is false.

    Tokens are the words, A-Z read as a-z, and one end. A null text is empty and has the end
    alone. ``base_score`` is the log10 probability by single words with 0.1 added to each
    count. Rows with equal keys are scored as one text. An empty table gives no rows.
    """
    id_type = docs.schema[key].dataType.simpleString()
    texts = cut_lineage(
        docs.select(F.col(key).alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
        .mapInArrow(_in_blocks(block), f"block long, ids array<{id_type}>, held_out array<boolean>, length binary, "
                                       "token binary, words binary, counts binary, n_tokens long, n_words long"))
    n_tokens, n_words = texts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_words")]).head()
    cores = docs.sparkSession.sparkContext.defaultParallelism

    shares = max(cores, -(-n_words // share))
    words = cut_lineage(texts.select("block", "words", "counts").mapInArrow(_send_words(shares), _SENT_WORDS)
                        .groupBy("share").applyInArrow(_count_words, _COUNTED_WORDS))
    single = SingleWords.of(dict(words.where("block is null").select("share", "sums").collect()), shares)
    texts = texts.select("block", "ids", "held_out", "length", "token").join(
        _answers(words, "known", "rank", "count"), "block")

    shares, frequent = max(cores, -(-n_tokens // share)), share // 8
    pairs = cut_lineage(texts.drop("ids").mapInArrow(_send_pairs(single, shares, frequent), _SENT_PAIRS)
                        .groupBy("share").applyInArrow(_count_pairs(single, shares), _COUNTED_PAIRS))
    sums = {context: values for context, *values in pairs.where("block is null").groupBy("context").agg(
        *[F.sum(F.get("sums", F.lit(i))) for i in range(TRUSTED + 3)]).collect()}
    scored = texts.join(_answers(pairs, "pairs", "count", "spread", "covered"), "block", "left").mapInArrow(
        _score(single, shares, frequent, sums),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.groupBy("id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(single.total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a tenth, chosen by its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", held_out)
    return scored.withColumnRenamed("id", "doc_id")

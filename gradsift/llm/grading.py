"""Grade documents by ordinal regression on hashed text.

The cumulative-link model has one weight per hashed feature, shared by all grades, and one
ordered threshold between neighbouring grades: P(grade > k) = sigmoid(w.x - threshold k). A
feature is a word, or the first or last bytes of a word, that occurs in the text. The model is
fitted on a bounded sample of rated documents and then scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.llm.rows import spread_sample
from gradsift.llm.words import PUNCTUATION, Block, blocks, mix, words_of
from gradsift.session import cut_lineage
from gradsift.sources.tables import read_table

FEATURE_BITS = 18
#: About how many rated documents the model is fitted on; twice as many at most.
SAMPLE_ROWS = 8000
PENALTY = 1.0
STEPS = 250
RATE = 0.05
MIN_TEXTS = 4
#: Standard errors by which the share of a feature's texts above some grade must differ from that of
#: all texts.
CLEARLY = 5.0
#: Bytes of a word's first and last part.
BEGINNING, ENDING = 6, 3
#: From this chance on a document counts as toxic. Few are, so the model is slow to be sure.
TOXIC = 0.2


def _bytes_between(data: np.ndarray, start: np.ndarray, end: np.ndarray, most: int) -> np.ndarray:
    """A hash of the bytes from ``start`` to ``end``, ``most`` at most, A-Z read as a-z."""
    out = np.zeros(len(start), np.uint64)
    for at in range(most if len(start) else 0):
        byte = data[(start + at).clip(0, len(data) - 1)]
        byte = byte + np.where((byte >= 65) & (byte <= 90), 32, 0).astype(np.uint8)
        out = np.where(start + at < end, out * np.uint64(257) + byte + np.uint64(1), out)
    return out


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of each different feature of each text, in this order."""
    plain = words_of(block.data, block.bounds, separators=PUNCTUATION)
    spaced = words_of(block.data, block.bounds)
    begins = _bytes_between(block.data, plain.start, np.minimum(plain.start + BEGINNING, plain.end), BEGINNING)
    ends = _bytes_between(block.data, np.maximum(spaced.end - ENDING, spaced.start), spaced.end, ENDING)
    kinds = [(plain.part, plain.hash), (plain.part, begins * np.uint64(3)), (spaced.part, ends * np.uint64(3) + np.uint64(1))]
    part = np.concatenate([p for p, _ in kinds])
    hashed = np.concatenate([mix(h + np.uint64(n)) for n, (_, h) in enumerate(kinds)]) >> np.uint64(64 - FEATURE_BITS)
    pairs = np.unique((part << FEATURE_BITS) | hashed.astype(np.int64))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every k, one row per text."""
        return 1 / (1 + np.exp(-(score[:, None] - self.thresholds[None, :]).clip(-30, 30)))


def fit(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_grades: int) -> Grader:
    """Fit weights and thresholds by full-batch Adam on the penalised mean log loss.

    ``text`` and ``feature`` list the features of each rated text. Only features whose texts are
    rated clearly otherwise than the rest get a weight: most others stand in a few texts, which the
    model would learn by heart. Without rated texts all weights are 0.
    """
    n, size = len(grades), 1 << FEATURE_BITS
    texts = np.bincount(feature, minlength=size)
    telling = np.zeros(size, bool)
    for k in range(n_grades - 1 if n else 0):
        above = grades > k
        lean = np.bincount(feature, (above - above.mean())[text], size)
        telling |= (texts >= MIN_TEXTS) & (np.abs(lean) > CLEARLY * above.std() * np.sqrt(texts))
    common = telling[feature]
    text = text[common]
    used, feature = np.unique(feature[common], return_inverse=True)
    # Thresholds are a first value and positive gaps, so that they stay in order.
    params = np.r_[np.zeros(len(used)), -1.0, np.zeros(n_grades - 2)]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    order = lambda p: np.cumsum(np.r_[p[len(used)], np.exp(p[len(used) + 1:])])
    for step in range(1, STEPS + 1 if n else 1):
        cuts = order(params)
        score = np.bincount(text, params[feature], n)
        edge = np.r_[-np.inf, cuts, np.inf]
        with np.errstate(over="ignore"):
            below = 1 / (1 + np.exp(score[:, None] - edge[None, :]))  # P(grade < k)
        slope = below * (1 - below)
        rows = np.arange(n)
        chance = (below[rows, grades + 1] - below[rows, grades]).clip(1e-9)
        by_score = (slope[rows, grades + 1] - slope[rows, grades]) / chance / n
        by_edge = (np.bincount(grades + 1, slope[rows, grades + 1] / chance, n_grades + 1)
                   - np.bincount(grades, slope[rows, grades] / chance, n_grades + 1))[1:-1] / -n
        by_gap = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.r_[np.bincount(feature, by_score[text], len(used)), by_gap[0],
                         by_gap[1:] * np.exp(params[len(used) + 1:])]
        gradient[:len(used)] += PENALTY / max(n, 1) * params[:len(used)]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(size)
    weights[used] = params[:len(used)]
    return Grader(weights, order(params))


def fit_grader(rated: DataFrame, n_grades: int) -> Grader:
    """Fit on the columns ``text`` and ``grade`` (0 to ``n_grades`` - 1) of ``rated``, which the
    caller bounds, as their features reach the driver. Rows with a null grade are left out."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                text, feature = features(block)
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, feature.astype(np.int32)),
                    batch.column(1).slice(block.first, len(block))], ["features", "grade"])

    chosen = rated.where(F.col("grade").isNotNull()).select("text", F.col("grade").cast("int"))
    table = chosen.mapInArrow(extract, "features array<int>, grade int").toArrow()
    lists = table["features"].combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(counts)), counts), lists.flatten().to_numpy().astype(np.int64),
               table["grade"].to_numpy().astype(np.int64), n_grades)


def grade(df: DataFrame, key: str, text: str, **graders: Grader) -> DataFrame:
    """``key`` and, under the name of each grader, P(grade >= k) for k from 1, for every row. Their sum
    is the expected grade. A null or empty text has no features and gets the model's base rates; an
    empty table gives no rows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                text, feature = features(block)
                out = [batch.column(0).slice(block.first, len(block))]
                for grader in graders.values():
                    tails = grader.tails(np.bincount(text, grader.weights[feature], len(block)))
                    out.append(pa.FixedSizeListArray.from_arrays(tails.ravel(), tails.shape[1])
                               .cast(pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(out, [key, *graders])

    narrow = df.select(key, text)
    return narrow.mapInArrow(score, ", ".join([f"{key} {narrow.schema[key].dataType.simpleString()}",
                                               *[f"{name} array<double>" for name in graders]]))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chances that a document is good and that it is toxic, and whether it is selected.

    Quality and toxicity are scales of their own: a well-written text can be toxic.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("quality IS NOT NULL OR toxic IS NOT NULL")
    sample = spread_sample(labels.select("doc_id", "quality", "toxic"), "doc_id", SAMPLE_ROWS)
    rated = cut_lineage(docs.join(F.broadcast(sample), "doc_id"))
    graders = {name: fit_grader(rated.withColumn("grade", F.col(name)), n_grades=2) for name in ("quality", "toxic")}
    graded = grade(docs, "doc_id", "text", **graders)
    good, toxic = F.col("quality")[0], F.col("toxic")[0]
    return graded.select("doc_id", good.alias("p_good"), toxic.alias("p_toxic"),
                         ((good >= 0.5) & (toxic < TOXIC)).alias("kept"))

"""Whitening of embedding vectors: their leading principal components, scaled to unit variance.

Tasks sum the covariance, so the driver sees one matrix whose size depends on the length of a
vector alone. Its eigenvectors are found in single precision, which is fast, and then corrected
by matrix products in extended precision (Ogita and Aishima, "Iterative refinement for symmetric
eigenvalue decomposition", 2018 and 2019). Each round squares the error. Eigenvalues too close to
tell apart are solved as a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 30


@dataclass
class Whitening:
    """``components`` has a column for each component, by falling variance; ``total`` is the
    variance of all dimensions together, ``sums`` holds their exact sums if they are whole."""
    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, sound), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each vector."""
    if len(vectors) and len(vectors.value_lengths().unique()) > 1:
        raise ValueError("vectors to whiten must have the same length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sums(df: DataFrame, column: str) -> tuple[int, list, bool]:
    """(vectors, sum of each dimension, whether entries are whole numbers). Sums of whole
    numbers are exact."""
    whole = df.schema[column].dataType.elementType.typeName() in ("integer", "long")
    kind = "long" if whole else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            if batch.num_rows:
                total, n = total + _matrix(batch.column(0)).sum(axis=0), n + batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "n": np.full(len(total), n),
                                              "total": total})

    rows = (df.select(column).mapInArrow(add, f"i long, n long, total {kind}")
            .groupBy("i").agg(F.sum("n"), F.sum("total")).orderBy("i").collect())
    return (rows[0][1] if rows else 0), [r[2] for r in rows], whole


def _covariance(df: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """The covariance in extended precision (divisor: the number of vectors).

    ``centre`` is taken off before multiplying. It may differ a little from the mean; the sums of
    what is left, gathered by an extra column of ones, correct for that.
    """
    size = len(centre) + 1
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = np.ones((batch.num_rows, size))
                rows[:, :-1] = _matrix(batch.column(0)) - centre
                total += rows.T @ rows
        if total[-1, -1]:
            yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "total": total[upper]})

    cells = (df.select(column).mapInArrow(multiply, "i long, j long, total double")
             .groupBy("i", "j").agg(F.sum("total")).collect())
    full = np.zeros((size, size), np.longdouble)
    for i, j, total in cells:
        full[i, j] = full[j, i] = total
    left = full[:-1, -1] / full[-1, -1]
    return full[:-1, :-1] / full[-1, -1] - np.outer(left, left)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    unit = np.abs(matrix).max() or 1
    a = matrix.astype(np.longdouble) / unit
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    enough = 4 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(ROUNDS):
        skew = np.eye(len(a)) - x.T @ x
        seen = x.T @ a @ x
        # Rounding must not make these lopsided: corrections would no longer be rotations.
        skew, seen = (skew + skew.T) / 2, (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(skew))
        mixed = seen - np.diag(np.diag(seen))
        if max(np.abs(skew).max(), np.abs(mixed).max()) <= enough:
            break
        near = 2 * (np.linalg.norm((seen - np.diag(values)).astype(float))
                    + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        x = x + x @ np.where(apart, (seen + values * skew) / np.where(apart, gap, 1), skew / 2)
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        edges = [0, *(np.flatnonzero(values[:-1] - values[1:] > near) + 1), len(a)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if high - low > 1:
                x[:, low:high] = _solve_cluster(a, x[:, low:high], values[low:high].mean())
    order = np.argsort(-values)
    return (values[order] * unit).astype(float), x[:, order].astype(float)


def _solve_cluster(a: np.ndarray, part: np.ndarray, centre: float) -> np.ndarray:
    """Turn the vectors of close eigenvalues within the space they span. With the common value
    taken off, what sets them apart is no longer lost to rounding."""
    small = part.T @ (a @ part - centre * part)
    unit = np.abs(small).max() or 1
    return part @ np.linalg.eigh((small / unit).astype(float))[1]


def fit_whitening(df: DataFrame, column: str, components: int = 8) -> Whitening:
    """Learn the whitening from all usable vectors of ``column``.

    Components without variance can't be scaled and are left out: there are fewer than
    ``components`` if the vectors span less, and none for an empty table or equal vectors.
    """
    rows = df.where(usable(F.col(column)))
    n, sums, whole = _sums(rows, column)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = np.array([s / n for s in sums])
    # Whole numbers less a whole number multiply and add up without rounding.
    covariance = _covariance(rows, column, np.rint(mean) if whole else mean)
    values, vectors = eigenvectors(covariance)
    kept = int((values[:components] > len(values) * np.finfo(float).eps * values[0]).sum())
    return Whitening(n, sums, vectors[:, :kept], values[:kept], float(np.trace(covariance)))


def whiten(df: DataFrame, column: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """The rows with a usable vector, with its whitened components in a new column ``into``
    (which replaces one of that name). Repeated rows stay."""
    if not model.n:
        return df.limit(0).withColumn(into, F.array().cast("array<double>"))
    mean, weights = model.mean, model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        out = (_matrix(vectors) - mean) @ weights if len(vectors) else np.zeros((0, weights.shape[1]))
        ends = np.arange(len(out) + 1, dtype=np.int32) * weights.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return df.where(usable(F.col(column))).withColumn(into, project(F.col(column)))


def identity_error(df: DataFrame, column: str, size: int) -> float:
    """The largest absolute entry of the covariance of whitened vectors less the identity."""
    if not size:
        return 0.0
    return float(np.abs(_covariance(df, column, np.zeros(size)) - np.eye(size)).max())

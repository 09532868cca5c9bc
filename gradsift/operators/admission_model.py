"""The chance of acceptance: logistic regression on scores and university.

Minimizes the log losses of all decided rows plus half the squared weights, by Newton's method. Each
university has a weight of its own, and two of them never meet in a row. So the equations for a step
come apart: tasks sum a few figures per university, the driver solves for the intercept and the score
weights alone, and the step of each university follows from its own sums, in Spark. Neither rows nor
universities pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradsift import profile as P
from gradsift.functions.text import starts_with_ci
from gradsift.session import cut_lineage

#: Newton's method squares the error in every step, so the step after this much is the last.
_CLOSE = 1e-9
_STEPS = 100
_X = ["x0", *[f"x{i + 1}" for i in range(len(P.SCORE_SCALES))]]


def valid_score(name: str, low: float, high: float, with_low: bool) -> Column:
    """The score if it lies on its scale, else NULL."""
    c = F.col(name)
    return F.when((c >= low if with_low else c > low) & (c <= high), c)


def _total(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out + c
    return out


def _solve(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, float]:
    """(objective, step of the common weights, how much the objective should still fall)."""
    n = len(_X)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    parts = [F.sum("loss") + F.sum(F.col("u") * F.col("u")) / 2, F.sum(F.col("pull") * F.col("pull") / F.col("bend"))]
    parts += [F.sum(f"r{i}") for i in range(n)] + [F.sum(F.col(f"h{i}") * F.col("pull") / F.col("bend")) for i in range(n)]
    parts += [F.sum(F.col(f"h{i}_{j}") - F.col(f"h{i}") * F.col(f"h{j}") / F.col("bend")) for i, j in pairs]
    row = np.array(groups.agg(*parts).head())
    objective, own, pull, shared, upper = row[0], row[1], row[2:2 + n], row[2 + n:2 + 2 * n], row[2 + 2 * n:]
    penalty = np.r_[0.0, np.ones(n - 1)]
    bend = np.diag(penalty)
    for (i, j), value in zip(pairs, upper, strict=True):
        bend[i, j] += value
        bend[j, i] = bend[i, j]
    slope = pull + penalty * weights - shared
    step = -np.linalg.solve(bend, slope)
    return objective + (penalty * weights ** 2).sum() / 2, step, own - slope @ step


def _sums(rows: DataFrame, groups: DataFrame, weights: np.ndarray) -> DataFrame:
    """For each university, with its weight u: the loss and its derivatives over its rows."""
    z = F.col("u") + _total([F.col(x) * float(w) for x, w in zip(_X, weights, strict=True)])
    p = 1 / (1 + F.exp(-F.col("z")))
    scored = (rows.join(groups.select("university", "u"), "university").withColumn("z", z)
              .withColumns({"r": p - F.col("y"), "h": p * (1 - p),
                            "loss": F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")}))
    product = lambda *names: F.sum(_product(names))
    n = len(_X)
    sums = [product("r", _X[i]).alias(f"r{i}") for i in range(n)] + [product("h", _X[i]).alias(f"h{i}") for i in range(n)]
    sums += [product("h", _X[i], _X[j]).alias(f"h{i}_{j}") for i in range(n) for j in range(i, n)]
    return cut_lineage(scored.groupBy("university", "u").agg(F.sum("loss").alias("loss"), *sums)
                       .withColumns({"pull": F.col("r0") + F.col("u"), "bend": F.col("h0") + 1}))


def _product(names) -> Column:
    out = F.col(names[0])
    for name in names[1:]:
        out = out * F.col(name)
    return out


def acceptance_chances(applicants: DataFrame) -> DataFrame:
    """(p_id, chance) for every undecided applicant, learned from all decided ones.

    Missing scores and universities without a decision add nothing. Without both an accepted and a
    rejected applicant there is nothing to learn from, and there are no rows.
    """
    accepted, rejected = (F.coalesce(starts_with_ci(F.col("status"), s), F.lit(False)) for s in ("accept", "reject"))
    names = [s[0] for s in P.SCORE_SCALES]
    rows = applicants.select(
        "p_id", F.when(accepted, 1.0).when(rejected, 0.0).alias("y"),
        # NULL is a university like any other.
        F.coalesce(F.concat(F.lit("="), "llm_generated_university"), F.lit("")).alias("university"),
        *[valid_score(*scale).alias(scale[0]) for scale in P.SCORE_SCALES])
    known = rows.where("y IS NOT NULL")
    facts = known.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0),
                      *[f(c) for c in names for f in (F.mean, F.stddev_pop)]).head()
    if not facts[0] or not facts[1]:
        return rows.select("p_id", F.lit(0.0).alias("chance")).limit(0)
    scaled = {"x0": F.lit(1.0)}
    for i, c in enumerate(names):
        mean, spread = facts[2 + 2 * i], facts[3 + 2 * i]
        scaled[f"x{i + 1}"] = F.coalesce((F.col(c) - mean) / spread, F.lit(0.0)) if spread else F.lit(0.0)
    known = cut_lineage(known.withColumns(scaled).select("university", "y", *_X))

    weights, best, share = np.zeros(len(_X)), np.inf, 1.0
    groups = _sums(known, known.select("university", F.lit(0.0).alias("u")).distinct(), weights)
    for _ in range(_STEPS):
        objective, step, fall = _solve(groups, weights)
        if objective > best * (1 + 1e-12):  # the step went too far: go half of it
            share /= 2
        else:
            start, best, share, direction, expected = (groups, weights), objective, 1.0, step, fall
        weights = start[1] + share * direction
        turn = _total([F.col(f"h{i}") * float(direction[i]) for i in range(len(_X))])
        moved = start[0].select("university", (F.col("u") - share * (F.col("pull") + turn) / F.col("bend")).alias("u"))
        if expected < _CLOSE and share == 1:
            break
        groups = _sums(known, moved, weights)
    z = F.coalesce("u", F.lit(0.0)) + _total([F.col(x) * float(w) for x, w in zip(_X, weights, strict=True)])
    open_rows = rows.where("y IS NULL").withColumns(scaled).select("p_id", "university", *_X)
    return open_rows.join(moved, "university", "left").select("p_id", (1 / (1 + F.exp(-z))).alias("chance"))

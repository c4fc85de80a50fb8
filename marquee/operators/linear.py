"""Linear binary classifiers trained by deterministic full-batch gradient descent.

Logistic regression (log loss) and a linear SVM (hinge loss), with no intercept, weights
starting at zero, learning rate ``step / sqrt(t)`` at iteration t and an optional L2 penalty:

    w <- w * (1 - eta * reg) - eta * mean_gradient

From the second iteration on a run stops once ``|w_new - w_old| < tol * max(|w_new|, 1)``.

Each iteration is one Spark aggregate over the (checkpointed) training rows.  Several runs --
a parameter sweep -- advance together: the aggregate carries one gradient per run, so a sweep
of five step sizes costs one scan per iteration, not five.  The weights are unrolled into the
expression as literals, so the dot products and gradient sums stay inside generated code; only
the gradient sums (runs x features numbers) return to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot_literal, dot_literal_sql
from marquee.session import cut_lineage

LOGISTIC = "logistic"
HINGE = "hinge"


@dataclass(frozen=True)
class Run:
    """One training run: step size, L2 strength and loss."""

    step: float = 1.0
    reg: float = 0.0
    loss: str = LOGISTIC


def _per_row_multiplier(loss: str, margin: str, y: str = "y") -> str:
    """SQL text of the scalar m such that the row's gradient is m * x."""
    if loss == LOGISTIC:
        return f"(1.0D / (1.0D + exp(-{margin})) - {y})"
    if loss == HINGE:
        return f"(CASE WHEN (2.0D * {y} - 1.0D) * {margin} < 1.0D THEN -(2.0D * {y} - 1.0D) ELSE 0.0D END)"
    raise ValueError(f"unknown loss {loss!r}")


def gradient_descent(
    data: DataFrame,
    dim: int,
    runs: Sequence[Run],
    iterations: int,
    snapshots: Sequence[int] | None = None,
    tol: float = 0.001,
    features: str = "features",
    label: str = "label",
    cache_input: bool = True,
) -> list[dict[int, list[float]]]:
    """Train every run for up to ``iterations`` steps; return, per run, weights by snapshot.

    ``snapshots`` lists iteration counts whose weights to keep (default: only the last).  A
    run that stops early keeps its final weights for every later snapshot, which is what a
    separate run with that iteration count would return.
    """
    snaps = sorted(set(snapshots or [iterations]))
    rows = data.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    if cache_input:
        rows = cut_lineage(rows)
    n_runs = len(runs)
    weights = [[0.0] * dim for _ in range(n_runs)]
    active = [True] * n_runs
    kept: list[dict[int, list[float]]] = [{} for _ in range(n_runs)]
    for t in range(1, iterations + 1):
        live = [r for r in range(n_runs) if active[r]]
        if not live:
            break
        # the per-row multiplier of each run is projected once, then reused by its dim sums
        mult = [f"{_per_row_multiplier(runs[r].loss, dot_literal_sql('x', weights[r]))} AS m{r}" for r in live]
        aggs = ["count(1) AS n"]
        for r in live:
            aggs += [f"sum(m{r} * x[{j}]) AS g{r}_{j}" for j in range(dim)]
        row = rows.selectExpr("x", *mult).selectExpr(*aggs).first()
        n = row["n"]
        for r in live:
            eta = runs[r].step / math.sqrt(t)
            old = weights[r]
            g = [(row[f"g{r}_{j}"] or 0.0) / n if n else 0.0 for j in range(dim)]
            new = [old[j] * (1.0 - eta * runs[r].reg) - eta * g[j] for j in range(dim)]
            weights[r] = new
            if t in snaps:
                kept[r][t] = list(new)
            if t >= 2:
                diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, old)))
                if diff < tol * max(math.sqrt(sum(a * a for a in new)), 1.0):
                    active[r] = False
                    for s in snaps:
                        if s > t:
                            kept[r][s] = list(new)
    for r in range(n_runs):
        for s in snaps:
            kept[r].setdefault(s, list(weights[r]))
    return kept


def train(
    data: DataFrame,
    dim: int,
    iterations: int = 10,
    step: float = 1.0,
    reg: float = 0.0,
    loss: str = LOGISTIC,
    features: str = "features",
    label: str = "label",
) -> list[float]:
    """Weights of one run."""
    return gradient_descent(data, dim, [Run(step, reg, loss)], iterations, features=features, label=label)[0][iterations]


def score(weights: Sequence[float], features: str = "features") -> Column:
    """w . x as a column."""
    return dot_literal(features, weights)


def predict(weights: Sequence[float], features: str = "features") -> Column:
    """1.0 when w . x > 0, else 0.0."""
    return F.when(score(weights, features) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def weights_frame(spark, weights: Sequence[float]) -> DataFrame:
    """(pos, weight) rows of a fitted weight vector."""
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(weights)], "pos int, weight double")

"""Multinomial naive Bayes, fitted in closed form with one grouped aggregate.

prior_c = (n_c + lambda) / (n + C lambda); likelihood_cj = (sum_cj + lambda) / (sum_c + D lambda).
Prediction takes the class with the largest log prior + sum_j x_j log likelihood_cj; ties go
to the smallest label.  Features must be non-negative (clip them first).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot_literal
from marquee.session import cut_lineage


@dataclass(frozen=True)
class ClassStats:
    """Per-class row counts and feature sums: the sufficient statistics of the model."""

    labels: tuple[float, ...]
    counts: tuple[int, ...]
    sums: tuple[tuple[float, ...], ...]


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: tuple[float, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]

    def priors(self) -> list[float]:
        return [math.exp(p) for p in self.log_priors]

    def likelihoods(self) -> list[list[float]]:
        return [[math.exp(v) for v in row] for row in self.log_likelihoods]

    def predict(self, features: str = "features") -> Column:
        """Class with the largest posterior score; ties to the smallest label."""
        if not self.labels:
            return F.lit(None).cast("double")
        scores = [dot_literal(features, ll) + F.lit(lp) for lp, ll in zip(self.log_priors, self.log_likelihoods)]
        best = F.lit(self.labels[0])
        best_score = scores[0]
        for lab, sc in zip(self.labels[1:], scores[1:]):
            better = sc > best_score
            best = F.when(better, F.lit(lab)).otherwise(best)
            best_score = F.when(better, sc).otherwise(best_score)
        return best.cast("double")


MAX_CLASSES = 1_000


def class_stats(data: DataFrame, dim: int, features: str = "features", label: str = "label") -> ClassStats:
    """One grouped aggregate: rows and per-position feature sums of each class.

    The statistics (classes x dim numbers) are the model and reach the driver; more than
    ``MAX_CLASSES`` distinct labels is refused before anything is collected.
    """
    n_classes = data.agg(F.count_distinct(F.col(label))).first()[0]
    if n_classes > MAX_CLASSES:
        raise ValueError(f"{n_classes} classes; naive Bayes here supports at most {MAX_CLASSES}")
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x.getItem(j)).alias(f"s{j}") for j in range(dim)]
    rows = data.groupBy(F.col(label).cast("double").alias("label")).agg(*aggs).orderBy("label").collect()
    return ClassStats(
        tuple(r["label"] for r in rows),
        tuple(r["n"] for r in rows),
        tuple(tuple(float(r[f"s{j}"] or 0.0) for j in range(dim)) for r in rows),
    )


def fit_from_stats(stats: ClassStats, smoothing: float = 1.0) -> NaiveBayesModel:
    n = sum(stats.counts)
    c = len(stats.labels)
    lam = smoothing
    log_priors = []
    log_lik = []
    for n_c, sums in zip(stats.counts, stats.sums):
        d = len(sums)
        log_priors.append(math.log((n_c + lam) / (n + c * lam)))
        total = sum(sums)
        log_lik.append(tuple(math.log((s + lam) / (total + d * lam)) for s in sums))
    return NaiveBayesModel(stats.labels, tuple(log_priors), tuple(log_lik))


def fit(data: DataFrame, dim: int, smoothing: float = 1.0, features: str = "features", label: str = "label") -> NaiveBayesModel:
    return fit_from_stats(class_stats(data, dim, features, label), smoothing)


def fit_many(data: DataFrame, dim: int, smoothings: Sequence[float], features: str = "features", label: str = "label") -> list[NaiveBayesModel]:
    """Models for several smoothing values from one pass over the data."""
    stats = class_stats(data, dim, features, label)
    return [fit_from_stats(stats, s) for s in smoothings]


def model_frame(spark, model: NaiveBayesModel) -> DataFrame:
    """(label, pos, prior, likelihood) rows of a fitted model."""
    rows = []
    for lab, p, lik in zip(model.labels, model.priors(), model.likelihoods()):
        rows += [(float(lab), j, float(p), float(v)) for j, v in enumerate(lik)]
    return spark.createDataFrame(rows, "label double, pos int, prior double, likelihood double")


def word_model(tokens: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Word likelihoods of a two-class text model, as a table: ``token``, ``likelihood_0``, ``likelihood_1``.

    ``tokens`` holds ``key``, ``token`` and ``n`` (occurrences), ``labels`` the ``key`` and ``label``
    (0 or 1) of the training texts.  The vocabulary may have any size: it never leaves Spark.
    """
    taught = tokens.join(labels, "key").groupBy("token")
    counts = cut_lineage(taught.agg(*(F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n_{c}") for c in (0, 1))))
    size, *totals = counts.agg(F.count("*"), *(F.coalesce(F.sum(f"n_{c}"), F.lit(0)) for c in (0, 1))).first()
    share = lambda c: (F.col(f"n_{c}") + smoothing) / F.lit(float(totals[c] + smoothing * size))
    return counts.select("token", *(share(c).alias(f"likelihood_{c}") for c in (0, 1)))


def word_scores(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """``key`` and ``evidence``: the log likelihood ratios of a text's known words, summed over all occurrences."""
    ratio = model.select("token", F.ln(F.col("likelihood_1") / F.col("likelihood_0")).alias("ratio"))
    return tokens.join(ratio, "token").groupBy("key").agg(F.sum(F.col("n") * F.col("ratio")).alias("evidence"))

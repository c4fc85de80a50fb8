"""Evaluation: confusion counts, accuracy, ROC and PR areas of hard predictions, AP@K, errors.

Binary metrics of 0/1 predictions need only the confusion counts, so several models are
scored in one aggregate over one scan.  For hard predictions the ROC curve runs through
(0,0), (FPR, TPR), (1,1), giving area (TPR + TNR) / 2.  The PR curve starts at (recall 0,
precision ``anchor``): 1.0 by default, or the first point's precision with ``anchor="first"``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.profile import running_sums


def confusion(label: Column, prediction: Column, prefix: str = "", where: Column | None = None) -> list[Column]:
    """tp, fp, fn, tn aggregates of one prediction column, over rows matching ``where``."""
    keep = F.lit(True) if where is None else where
    pos = (label == 1.0) & keep
    neg = (label != 1.0) & keep
    hit = prediction == 1.0
    return [
        F.count_if(pos & hit).alias(f"{prefix}tp"),
        F.count_if(neg & hit).alias(f"{prefix}fp"),
        F.count_if(pos & ~hit).alias(f"{prefix}fn"),
        F.count_if(neg & ~hit).alias(f"{prefix}tn"),
    ]


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b)


def scores_from_counts(tp: Column, fp: Column, fn: Column, tn: Column, anchor: str = "one") -> dict[str, Column]:
    """accuracy, pr_auc and roc_auc columns from confusion-count columns."""
    p = tp + fn
    neg = fp + tn
    n = p + neg
    tpr = _ratio(tp, p)
    tnr = _ratio(tn, neg)
    roc = F.when((p > 0) & (neg > 0), (tpr + tnr) / 2)
    recall = tpr
    precision = _ratio(tp, tp + fp)
    base = _ratio(p, n)
    start = F.lit(1.0) if anchor == "one" else F.coalesce(precision, base)
    # (0, start) -> (recall, precision) when anything is predicted 1
    first = F.when(tp + fp > 0, recall * (start + precision) / 2).otherwise(F.lit(0.0))
    r1 = F.when(tp + fp > 0, recall).otherwise(F.lit(0.0))
    p1 = F.when(tp + fp > 0, precision).otherwise(start)
    # (r1, p1) -> (1, base) when anything is predicted 0
    second = F.when(fn + tn > 0, (F.lit(1.0) - r1) * (p1 + base) / 2).otherwise(F.lit(0.0))
    pr = F.when(p > 0, first + second)
    return {"accuracy": _ratio(tp + tn, n), "pr_auc": pr, "roc_auc": roc}


def binary_report(
    scored: DataFrame,
    predictions: Mapping[str, Column],
    label: str = "label",
    name: str = "model",
    anchor: str = "one",
    where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per named prediction column: name, accuracy, pr_auc, roc_auc (one scan).

    ``where`` optionally restricts a named prediction to the rows matching a condition, so
    metrics of several subsets (such as train and test sides) come from the same scan.
    """
    y = F.col(label)
    aggs = []
    for i, (key, pred) in enumerate(predictions.items()):
        aggs += confusion(y, pred, f"m{i}_", (where or {}).get(key))
    wide = scored.agg(*aggs)
    rows = []
    for i, key in enumerate(predictions):
        c = {k: F.col(f"m{i}_{k}") for k in ("tp", "fp", "fn", "tn")}
        s = scores_from_counts(c["tp"], c["fp"], c["fn"], c["tn"], anchor)
        rows.append(F.struct(F.lit(key).alias(name), s["accuracy"].alias("accuracy"), s["pr_auc"].alias("pr_auc"), s["roc_auc"].alias("roc_auc")))
    return wide.select(F.inline(F.array(*rows)))


def confusion_report(scored: DataFrame, prediction: Column, label: str = "label") -> DataFrame:
    """One row: tp, fp, fn, tn."""
    return scored.agg(*confusion(F.col(label), prediction))


def average_precision_at_k(ranked: DataFrame, truth: DataFrame, users: DataFrame, k: int | None, key: str = "user", item: str = "item", rank: str = "rank") -> DataFrame:
    """AP@k per user: sum over hits at rank r <= k of (hits up to r) / r, / min(|truth|, k).

    ``ranked`` holds (key, item, rank) recommendations, ``truth`` (key, item) relevant pairs
    and ``users`` the users to score (one row each).  A repeated truth pair counts once as a
    hit but every time in |truth|.  Hits are found with a
    join on (key, item); the running hit count is a window per user over hits only, which is
    at most min(|truth|, k) rows.  With ``k=None`` there is no cut-off and the divisor is
    |truth|.  Users with no hits score 0; users with empty truth score 1.0 (nothing to miss).
    """
    r = ranked if k is None else ranked.filter(F.col(rank) <= k)
    hits = r.join(truth.select(key, item).distinct(), [key, item])
    w = Window.partitionBy(key).orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("_hits", F.count(F.lit(1)).over(w))
    sums = hits.groupBy(key).agg(F.sum(F.col("_hits") / F.col(rank)).alias("_sum"))
    sizes = truth.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))
    base = users.select(key).join(sizes, key, "left").join(sums, key, "left")
    size = F.coalesce(F.col("_size"), F.lit(0))
    denom = size if k is None else F.least(size, F.lit(k))
    ap = F.when(denom == 0, F.lit(1.0)).otherwise(F.coalesce(F.col("_sum"), F.lit(0.0)) / denom)
    return base.select(key, ap.alias("ap"))


def regression_errors(df: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse."""
    err = F.pow(F.col(actual).cast("double") - F.col(predicted), 2)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"))


def ranking_areas(scored: DataFrame, group: list[str], score: str = "score", label: str = "label", decimals: int = 9, anchor: str = "one") -> DataFrame:
    """PR and ROC areas of continuous scores (higher means more likely positive) for every ``group``.

    Scores that agree after rounding to ``decimals`` are tied and give one point of the curves;
    points are joined by straight lines.  The PR curve starts at recall 0 with precision 1, or with
    the first point's precision for ``anchor="first"``.  Output: the group's columns, ``n``,
    ``n_positive``, ``pr_auc`` (null without positives) and ``roc_auc`` (null with one class only).
    """
    rounded = F.round(F.col(score), decimals) + 0.0  # adding zero turns -0.0 into 0.0
    points = scored.groupBy(*group, rounded.alias("_score")).agg(F.count_if(F.col(label) == 1).alias("tp"), F.count_if(F.col(label) != 1).alias("fp"))
    curve = running_sums(points, group, [F.desc("_score")], ["tp", "fp"])
    tp, fp = F.col("tp_so_far"), F.col("fp_so_far")
    precision = tp / (tp + fp)
    start = F.lit(1.0) if anchor == "one" else precision
    before = F.coalesce(F.try_divide(tp - F.col("tp"), tp - F.col("tp") + fp - F.col("fp")), start)
    areas = curve.groupBy(*group).agg(
        F.sum("tp").alias("_p"),
        F.sum("fp").alias("_n"),
        F.sum(F.col("tp") * (before + precision) / 2).alias("_pr"),
        F.sum(F.col("fp") * (tp - F.col("tp") / 2)).alias("_roc"),
    )
    pr, roc = F.try_divide("_pr", "_p"), F.try_divide("_roc", F.col("_p") * F.col("_n"))
    return areas.select(*group, (F.col("_p") + F.col("_n")).alias("n"), F.col("_p").alias("n_positive"), pr.alias("pr_auc"), roc.alias("roc_auc"))


def curve_areas(scored: DataFrame, score: str, label: str = "label", anchor: str = "first") -> dict[str, float | None]:
    """ROC and PR areas of one score column: {"roc_auc": .., "pr_auc": ..}, None for one class only."""
    row = ranking_areas(scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).withColumn("_all", F.lit(0)), ["_all"], score, label, anchor=anchor).first()
    if row is None or not 0 < row["n_positive"] < row["n"]:
        return {"roc_auc": None, "pr_auc": None}
    return {"roc_auc": row["roc_auc"], "pr_auc": row["pr_auc"]}

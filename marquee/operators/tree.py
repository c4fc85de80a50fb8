"""Binary classification trees, via Spark ML's distributed tree learner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins per continuous feature when searching split points.
MAX_BINS = 32


def as_vectors(data: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Rows with an ML ``vec`` column and a double ``label``."""
    return data.select("*", array_to_vector(F.col(features)).alias("vec")).withColumn(label, F.col(label).cast("double"))


def _learner(max_depth: int, impurity: str, label: str) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="vec",
        labelCol=label,
        predictionCol="tree_prediction",
        probabilityCol="tree_probability",
        rawPredictionCol="tree_raw",
        maxDepth=max_depth,
        impurity=impurity,
        maxBins=MAX_BINS,
        seed=42,
    )


def fit(data: DataFrame, max_depth: int = 5, impurity: str = "entropy", features: str = "features", label: str = "label") -> DecisionTreeClassificationModel | None:
    """A tree of depth at most ``max_depth`` with the given impurity ('entropy' or 'gini').

    None when there are no training rows.
    """
    if data.isEmpty():
        return None
    return _learner(max_depth, impurity, label).fit(as_vectors(data, features, label))


def fit_grid(data: DataFrame, depths: Sequence[int], impurities: Sequence[str], features: str = "features", label: str = "label") -> dict[tuple[str, int], DecisionTreeClassificationModel]:
    """One tree per (impurity, depth), all fitted from the same vectorized input."""
    if data.isEmpty():
        return {}
    vecs = as_vectors(data, features, label).persist()
    try:
        out = {}
        learner = _learner(5, "entropy", label)
        maps = [{learner.impurity: imp, learner.maxDepth: d} for imp in impurities for d in depths]
        keys = [(imp, d) for imp in impurities for d in depths]
        for i, model in learner.fitMultiple(vecs, maps):
            out[keys[i]] = model
        return out
    finally:
        vecs.unpersist()


def predict(model: DecisionTreeClassificationModel | None, data: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """``data`` with a ``tree_prediction`` column (0.0 / 1.0; NULL without a model)."""
    if model is None:
        return data.withColumn("tree_prediction", F.lit(None).cast("double"))
    return model.transform(as_vectors(data, features, label)).drop("vec", "tree_probability", "tree_raw")


def prediction_column() -> Column:
    return F.col("tree_prediction")

"""Generic helpers and agreement with Spark ML's own evaluators."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RankingEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from marquee.functions.text import release_year
from marquee.functions.values import parse_features
from marquee.operators import features as ft, metrics
from marquee.operators.profile import impute


def test_release_year_sentinel(spark):
    df = spark.createDataFrame([("01-Jan-1995",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(release_year("d", default=1900)).collect()] == [1995, 1900, 1900]


def test_parse_features_custom_marker(spark):
    df = spark.createDataFrame([(['"1.5"', '"NA"'],)], "a array<string>")
    assert df.select(parse_features("a", missing="NA", fill=-1.0)).first()[0] == [1.5, -1.0]


def test_impute_median_and_mean(spark):
    df = spark.createDataFrame([(1990,), (1991,), (1994,), (1997,), (None,)], "y int")
    assert sorted(r.y for r in impute(df, "y").collect()) == [1990, 1991, 1992, 1994, 1997]
    d = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    assert sorted(r.x for r in impute(d, "x", "mean").collect()) == [1.0, 1.5, 2.0]


def test_train_test_split_is_keyed(spark):
    df = spark.range(2000).withColumnRenamed("id", "page_id")
    assert ft.split_cut(0.6) == "9999999a"
    train, test = ft.train_test_split(df, "page_id")
    a = {r.page_id for r in train.collect()}
    b = {r.page_id for r in test.collect()}
    assert not a & b and len(a | b) == 2000 and 0.55 < len(a) / 2000 < 0.65
    train2, _ = ft.train_test_split(df.repartition(7), "page_id")
    assert {r.page_id for r in train2.collect()} == a


def test_regression_errors_match_evaluator(spark):
    df = spark.createDataFrame([(3.0, 2.5), (4.0, 4.5), (1.0, 2.0), (5.0, 5.0)], "rating double, prediction double")
    ours = metrics.regression_errors(df).first()
    ev = RegressionEvaluator(labelCol="rating", predictionCol="prediction")
    assert ours.mse == pytest.approx(ev.setMetricName("mse").evaluate(df))
    assert ours.rmse == pytest.approx(ev.setMetricName("rmse").evaluate(df))


def test_full_map_matches_ranking_evaluator(spark):
    ranked = [(1, [1.0, 9.0, 2.0, 5.0]), (2, [3.0, 4.0, 7.0])]
    truth = {1: [1.0, 2.0, 3.0, 4.0], 2: [7.0]}
    df = spark.createDataFrame([(u, p, truth[u]) for u, p in ranked], "user long, prediction array<double>, label array<double>")
    expected = RankingEvaluator(metricName="meanAveragePrecision").evaluate(df)
    rows = spark.createDataFrame([(u, int(i), r + 1) for u, p in ranked for r, i in enumerate(p)], "user long, item long, rank int")
    t = spark.createDataFrame([(u, int(i)) for u, items in truth.items() for i in items], "user long, item long")
    users = spark.createDataFrame([(1,), (2,)], "user long")
    ap = metrics.average_precision_at_k(rows, t, users, None)
    assert ap.agg(F.avg("ap")).first()[0] == pytest.approx(expected)


def test_hard_prediction_roc_matches_evaluator(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, p double")
    ours = metrics.binary_report(df, {"m": F.col("p")}).first().roc_auc
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC", numBins=0)
    assert ours == pytest.approx(ev.evaluate(df))


def test_category_index_refuses_open_vocabularies(spark):
    df = spark.range(50).selectExpr("cast(id as string) as category")
    with pytest.raises(ValueError):
        ft.fit_category_index(df, max_categories=10)
    assert ft.fit_category_index(df.limit(5)).size == 5


def test_curve_areas_of_continuous_scores(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300).astype(float)
    s = y + rng.normal(0, 1.0, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(s, y)], "score double, label double")
    got = metrics.curve_areas(df, "score")
    pos, neg = s[y == 1], s[y == 0]
    # probability that a random positive outranks a random negative (ties count half)
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert got["roc_auc"] == pytest.approx(auc)
    assert 0 < got["pr_auc"] <= 1
    one_class = spark.createDataFrame([(0.3, 1.0), (0.9, 1.0)], "score double, label double")
    assert metrics.curve_areas(one_class, "score") == {"roc_auc": None, "pr_auc": None}

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import bayes, features as ft, linear, metrics
from marquee.operators.linear import HINGE, LOGISTIC, Run
from marquee.plans import pages
from tests.conftest import assert_same_rows, data_root, duck, rows_of, sql_rows

ODD = os.path.join(data_root(), "odd")

POINTS = [([1.0, 2.0], 1.0), ([2.0, 0.5], 1.0), ([-1.0, -1.0], 0.0), ([-2.0, 1.0], 0.0)]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "features array<double>, label double")


@pytest.mark.parametrize(
    "loss,iters,step,reg,expected",
    [
        (LOGISTIC, 1, 1.0, 0.0, [0.75, 0.3125]),
        (LOGISTIC, 10, 1.0, 0.0, [1.4945647730, 0.6129196914]),
        (LOGISTIC, 10, 1.0, 0.1, [1.2102737288, 0.4959076117]),
        (LOGISTIC, 10, 0.001, 0.0, [0.0012799710, 0.0005333183]),
        (HINGE, 10, 1.0, 0.01, [1.4407421281, 0.6003092200]),
    ],
)
def test_gradient_descent_weights(points, loss, iters, step, reg, expected):
    w = linear.train(points, 2, iters, step, reg, loss)
    assert w == pytest.approx(expected, abs=1e-9)


def test_sweep_runs_equal_separate_runs(points):
    runs = [Run(1.0, 0.0), Run(0.001, 0.0), Run(1.0, 0.1), Run(1.0, 0.01, HINGE)]
    together = linear.gradient_descent(points, 2, runs, 10, snapshots=[1, 10])
    for run, got in zip(runs, together):
        alone = linear.train(points, 2, 10, run.step, run.reg, run.loss)
        assert got[10] == pytest.approx(alone, abs=1e-12)
    assert together[0][1] == pytest.approx([0.75, 0.3125])


def test_naive_bayes_small_case(spark):
    df = spark.createDataFrame([([2.0, 0.0], 0.0), ([1.0, 1.0], 0.0), ([0.0, 3.0], 1.0)], "features array<double>, label double")
    m = bayes.fit(df, 2, 1.0)
    assert m.priors() == pytest.approx([0.6, 0.4])
    assert m.likelihoods()[0] == pytest.approx([2 / 3, 1 / 3])
    assert m.likelihoods()[1] == pytest.approx([0.2, 0.8])
    preds = [r[0] for r in df.select(m.predict()).collect()]
    assert preds == [0.0, 0.0, 1.0]


def test_binary_scores_from_counts(spark):
    # TP 3, FP 2, FN 1, TN 4
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, p double")
    one = metrics.binary_report(df, {"m": F.col("p")}).first()
    first = metrics.binary_report(df, {"m": F.col("p")}, anchor="first").first()
    assert one.roc_auc == pytest.approx(0.708333, abs=1e-6)
    assert one.pr_auc == pytest.approx(0.725)
    assert first.pr_auc == pytest.approx(0.575)
    assert one.accuracy == pytest.approx(0.7)


@pytest.mark.parametrize(
    "tp,fp,fn,tn,roc,pr",
    [
        (3792, 3585, 4, 14, 50.1418, 75.6759),
        (1764, 1071, 2032, 2528, 58.3559, 68.0851),
        (2383, 1188, 1413, 2411, 64.8837, 74.3081),
        (2560, 1236, 1236, 2363, 66.5483, 75.7964),
    ],
)
def test_recorded_confusion_scores(spark, tp, fp, fn, tn, roc, pr):
    df = spark.createDataFrame([(tp, fp, fn, tn)], "tp long, fp long, fn long, tn long")
    s = metrics.scores_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    r = df.select(s["roc_auc"], s["pr_auc"]).first()
    assert 100 * r[0] == pytest.approx(roc, abs=1e-4)
    assert 100 * r[1] == pytest.approx(pr, abs=1e-4)


def test_average_precision_rules(spark):
    ranked = spark.createDataFrame([(1, i, r) for r, i in enumerate([1, 9, 2], 1)] + [(2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 2), (3, 3, 3)], "user long, item long, rank int")
    truth = spark.createDataFrame([(1, i) for i in [1, 2, 3, 4]] + [(3, 1), (3, 1)], "user long, item long")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user long")
    ap3 = {r.user: r.ap for r in metrics.average_precision_at_k(ranked, truth, users, 3).collect()}
    assert ap3[1] == pytest.approx(5 / 9)
    assert ap3[2] == 1.0
    assert ap3[3] == pytest.approx(0.5)
    full = {r.user: r.ap for r in metrics.average_precision_at_k(ranked, truth.filter("user = 1"), users.filter("user = 1"), None).collect()}
    assert full[1] == pytest.approx(5 / 12)


def test_feature_summary_and_scaling(spark):
    df = spark.createDataFrame([([1.0, 5.0, 0.0],), ([2.0, 5.0, 0.0],), ([3.0, 5.0, 6.0],)], "features array<double>")
    summ = {r.pos: r for r in ft.feature_summary(df, 3).collect()}
    assert [summ[j].variance for j in range(3)] == pytest.approx([1.0, 0.0, 12.0])
    assert [summ[j].nonzeros for j in range(3)] == [3, 3, 1]
    scaler = ft.fit_standardizer(df, 3)
    first = df.select(scaler.column().alias("z")).collect()[0].z
    assert first == pytest.approx([-1.0, 0.0, -0.5773503], abs=1e-6)
    norm = ft.normalize(spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "features array<double>")).collect()
    assert norm[0].unit == pytest.approx([0.6, 0.8]) and norm[1].unit == [0.0, 0.0]


def test_parse_and_quarantine_pages(spark):
    raw = spark.read.parquet(f"{ODD}/web_pages.parquet")
    ok = ft.parse_pages(raw)
    bad = ft.quarantined_pages(raw)
    assert ok.count() + bad.count() == raw.count()
    assert all(len(r.features) == 22 for r in ok.collect())
    assert all(r.n_fields != 22 for r in bad.collect())


@pytest.mark.parametrize("name", ["page_holdout_split", "page_category_label_rates"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_queries_match_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    sql = {"page_holdout_split": pages.PAGE_HOLDOUT_SPLIT_SQL, "page_category_label_rates": pages.PAGE_CATEGORY_LABEL_RATES_SQL}[name]
    assert_same_rows(rows_of(getattr(pages, name)(spark, d)), sql_rows(duck(d), sql))


def _numpy_training(data_dir):
    import pandas as pd

    p = pd.read_parquet(f"{data_dir}/web_pages.parquet")
    p = p[p.raw_features.map(len).eq(22) & p.label.notna()]
    x = np.array([[0.0 if s.replace('"', "") == "?" else float(s.replace('"', "")) for s in r] for r in p.raw_features])
    return p.page_id.to_numpy(), x, p.label.to_numpy(dtype=float)


def _numpy_gd(x, y, iters, step, reg, loss="logistic"):
    w = np.zeros(x.shape[1])
    for t in range(1, iters + 1):
        m = x @ w
        if loss == "logistic":
            g = ((1 / (1 + np.exp(-m)) - y)[:, None] * x).mean(axis=0)
        else:
            s = 2 * y - 1
            g = (np.where(s * m < 1, -s, 0.0)[:, None] * x).mean(axis=0)
        eta = step / np.sqrt(t)
        new = w * (1 - eta * reg) - eta * g
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


def test_page_models_match_numpy(spark):
    ids, x, y = _numpy_training(ODD)
    w = _numpy_gd(x, y, 10, 1.0, 0.0)
    got = [r.weight for r in pages.logistic_gd_weights(spark, ODD).orderBy("pos").collect()]
    assert got == pytest.approx(list(w), rel=1e-9, abs=1e-9)
    ws = _numpy_gd(x, y, 10, 1.0, 0.01, "hinge")
    got = [r.weight for r in pages.svm_gd_weights(spark, ODD).orderBy("pos").collect()]
    assert got == pytest.approx(list(ws), rel=1e-9, abs=1e-9)
    pred = (x @ w > 0).astype(float)
    acc = pages.classifier_accuracy(spark, ODD).first()
    assert acc.correct == int((pred == y).sum()) and acc.n == len(y)
    roc = pages.binary_roc_auc(spark, ODD).first()
    assert roc.tp == int(((pred == 1) & (y == 1)).sum()) and roc.tn == int(((pred == 0) & (y == 0)).sum())
    nb = pages.naive_bayes_model(spark, ODD).collect()
    for lab in {r.label for r in nb}:
        assert sum(r.likelihood for r in nb if r.label == lab) == pytest.approx(1.0)
    assert sum({r.label: r.prior for r in nb}.values()) == pytest.approx(1.0)


def test_model_comparison_and_tree(spark):
    ids, x, y = _numpy_training(ODD)
    rows = {r.model: r for r in pages.model_comparison(spark, ODD).collect()}
    assert set(rows) == {"logistic", "svm", "naive_bayes", "decision_tree"}
    majority = max(y.mean(), 1 - y.mean())
    assert rows["decision_tree"].accuracy >= majority
    t = pages.decision_tree_model(spark, ODD).first()
    assert t.depth <= 5


def test_sweeps_shape(spark):
    it = {r.param: r.roc_auc for r in pages.sweep_iterations(spark, ODD).collect()}
    assert sorted(it) == [1.0, 5.0, 10.0, 50.0]
    ho = pages.holdout_l2_sweep(spark, ODD).collect()
    assert sorted(r.param for r in ho) == [0.0, 0.001, 0.0025, 0.005, 0.01]
    assert all(0 <= r.train_auc <= 1 and 0 <= r.test_auc <= 1 for r in ho)

"""Page features, comparisons and sweeps against a plain NumPy version of the same rules."""

import os

import numpy as np
import pandas as pd
import pytest

from marquee.plans import pages
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def parsed(data_dir):
    p = pd.read_parquet(f"{data_dir}/web_pages.parquet")
    p = p[p.raw_features.map(len).eq(22) & p.label.notna()].reset_index(drop=True)
    x = np.array([[0.0 if s.replace('"', "") == "?" else float(s.replace('"', "")) for s in r] for r in p.raw_features])
    return p, x, p.label.to_numpy(dtype=float)


def standardize(x, fit=None):
    fit = x if fit is None else fit
    mean = fit.mean(axis=0)
    sd = fit.std(axis=0, ddof=1) if len(fit) > 1 else np.full(x.shape[1], np.nan)
    out = np.zeros_like(x)
    ok = np.isfinite(sd) & (sd != 0)
    out[:, ok] = (x[:, ok] - mean[ok]) / sd[ok]
    return out


def one_hot(cats, vocab):
    pos = {c: i for i, c in enumerate(vocab)}
    m = np.zeros((len(cats), len(vocab)))
    for r, c in enumerate(cats):
        m[r, pos[c]] = 1.0
    return m


def gd(x, y, iters, step, reg):
    w = np.zeros(x.shape[1])
    for t in range(1, iters + 1):
        g = ((1 / (1 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        eta = step / np.sqrt(t)
        new = w * (1 - eta * reg) - eta * g
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


def nb_predict(x, y, lam):
    labels = np.unique(y)
    n, d = x.shape
    scores = []
    for c in labels:
        xc = x[y == c]
        prior = (len(xc) + lam) / (n + len(labels) * lam)
        s = xc.sum(axis=0)
        lik = (s + lam) / (s.sum() + d * lam)
        scores.append(np.log(prior) + x @ np.log(lik))
    scores = np.array(scores)
    best = np.zeros(n, dtype=int)
    for i in range(1, len(labels)):
        best = np.where(scores[i] > scores[best, np.arange(n)], i, best)
    return labels[best]


def roc(pred, y):
    p, n = (y == 1).sum(), (y == 0).sum()
    return ((pred[y == 1] == 1).sum() / p + (pred[y == 0] == 0).sum() / n) / 2


@pytest.fixture(scope="module")
def data():
    p, x, y = parsed(ODD)
    vocab = sorted(p.category.unique())
    feats = np.hstack([one_hot(p.category, vocab), standardize(x)])
    return p, x, y, vocab, feats


def test_standardized_and_category_features(spark, data):
    p, x, y, vocab, feats = data
    z = standardize(x)
    got = {r.page_id: r.features for r in pages.page_standardized_features(spark, ODD).collect()}
    for pid, row in zip(p.page_id, z):
        assert got[pid] == pytest.approx(list(row), abs=1e-9)
    cat = {r.page_id: (r.category_idx, r.features) for r in pages.page_category_features(spark, ODD).collect()}
    for pid, c, row in zip(p.page_id, p.category, feats):
        assert cat[pid][0] == vocab.index(c)
        assert cat[pid][1] == pytest.approx(list(row), abs=1e-9)


def test_feature_set_comparison(spark, data):
    p, x, y, vocab, feats = data
    c = len(vocab)
    got = {r.feature_set: r for r in pages.feature_set_comparison(spark, ODD).collect()}
    scaled = (feats[:, c:] @ gd(feats[:, c:], y, 10, 1.0, 0.0) > 0).astype(float)
    both = (feats @ gd(feats, y, 10, 1.0, 0.0) > 0).astype(float)
    cat_only = nb_predict(feats[:, :c], y, 1.0)
    for name, pred in (("scaled", scaled), ("scaled_category", both), ("category_only", cat_only)):
        assert got[name].accuracy == pytest.approx((pred == y).mean())
        assert got[name].roc_auc == pytest.approx(roc(pred, y))


def test_logistic_sweeps(spark, data):
    p, x, y, vocab, feats = data
    it = {r.param: r.roc_auc for r in pages.sweep_iterations(spark, ODD).collect()}
    for t in (1, 5, 10, 50):
        assert it[float(t)] == pytest.approx(roc((feats @ gd(feats, y, t, 1.0, 0.0) > 0).astype(float), y))
    st = {r.param: r.roc_auc for r in pages.sweep_step_size(spark, ODD).collect()}
    for s in pages.STEP_GRID:
        assert st[s] == pytest.approx(roc((feats @ gd(feats, y, 10, s, 0.0) > 0).astype(float), y))
    l2 = {r.param: r.roc_auc for r in pages.sweep_l2(spark, ODD).collect()}
    for r in pages.L2_GRID:
        assert l2[r] == pytest.approx(roc((feats @ gd(feats, y, 10, 1.0, r) > 0).astype(float), y))


def test_smoothing_sweep(spark, data):
    p, x, y, vocab, feats = data
    c = len(vocab)
    got = {r.param: r.roc_auc for r in pages.sweep_bayes_smoothing(spark, ODD).collect()}
    for lam in pages.SMOOTHING_GRID:
        assert got[lam] == pytest.approx(roc(nb_predict(feats[:, :c], y, lam), y))


def test_holdout_sweep(spark, data):
    import hashlib

    p, x, y, vocab, feats = data
    side = np.array(["train" if hashlib.md5(f"123:{pid}".encode()).hexdigest()[:8] < "9999999a" else "test" for pid in p.page_id])
    tr = side == "train"
    f = np.hstack([one_hot(p.category, vocab), standardize(x, x[tr])])
    got = {r.param: (r.train_auc, r.test_auc) for r in pages.holdout_l2_sweep(spark, ODD).collect()}
    for reg in pages.HOLDOUT_L2_GRID:
        w = gd(f[tr], y[tr], 10, 1.0, reg)
        pred = (f @ w > 0).astype(float)
        assert got[reg][0] == pytest.approx(roc(pred[tr], y[tr]))
        assert got[reg][1] == pytest.approx(roc(pred[~tr], y[~tr]))

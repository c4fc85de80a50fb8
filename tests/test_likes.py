"""Like predictions: the weights against the conditions of their optimum, and against a plain fit."""

import os
import re
import tempfile

import numpy as np
import pytest

from marquee.operators.likes import _in_blocks, _pull, score_likes, train_likes
from marquee.plans import recommender
from marquee.sources.snapshots import read_latest
from tests import plain_impl as ref
from tests.conftest import data_root

ROWS = "viewer_id long, film_id long, liked int"
WORK = "viewer_id long, occupation string"


def gaps(rows, occupation, weights):
    """Of each value, its gradient divided by its rows plus one."""
    total, n = dict(weights), dict.fromkeys(weights, 0)
    for viewer, film, y in rows:
        keys = [("film", str(film)), ("viewer", str(viewer))] + ([("occupation", occupation[viewer])] if viewer in occupation else [])
        p = 1 / (1 + np.exp(-sum(weights[k] for k in keys)))
        for k in keys:
            total[k] += p - y
            n[k] += 1
    return {k: abs(total[k]) / (n[k] + 1) for k in weights}, n


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_meets_the_optimum(spark, folder):
    data, out = os.path.join(data_root(), folder), tempfile.mkdtemp(prefix="likes-")
    got = recommender.like_prediction_job(spark, data, out_dir=out).collect()
    current = ref.current(ref.read(data, "film_ratings"))
    last = current.sort_values(["epoch_s", "film_id"]).groupby("viewer_id").tail(1)
    train = current.drop(last[last.viewer_id.map(current.viewer_id.value_counts()) > 1].index)
    viewers = ref.read(data, "viewers")
    known = viewers.assign(occupation=ref.norm_occ(viewers.occupation)).dropna(subset=["viewer_id", "occupation"])
    occupation = known.groupby("viewer_id").occupation.min().to_dict()
    rows = list(zip(train.viewer_id, train.film_id, (train.rating >= 4).astype(int)))
    off, n = gaps(rows, occupation, {(r.field, r.value): r.weight for r in got})
    assert {(r.field, r.value): r.n for r in got} == n and min(n.values()) > 0 and max(off.values()) <= 0.01
    assert sum(r.n_liked for r in got if r.field == "film") == sum(y for _, _, y in rows)
    assert read_latest(spark, f"{out}/metrics").first().n == len(current) - len(train)


def test_many_values_and_one_sided_outcomes(spark):
    rng = np.random.default_rng(5)
    rows = [(int(v), int(f), int(f % 3 == 0 or v < 40)) for v, f in zip(rng.integers(0, 20_000, 40_000), rng.zipf(1.3, 40_000) % 30_000)]
    rows += [(-1, f, 1) for f in range(5000)]  # one viewer who likes everything
    occupation = {v: f"job {v % 12_000}" for v in range(0, 20_000, 2)}
    work = spark.createDataFrame(list(occupation.items()), WORK)
    weights = train_likes(spark.createDataFrame(rows, ROWS), work)
    off, _ = gaps(rows, occupation, {(r.field, r.value): r.weight for r in weights.collect()})
    assert len(off) > 20_000 and max(off.values()) <= 0.01


def test_tight_tolerance_reaches_the_minimum_and_unknown_values_score_half(spark):
    rows, occupation = [(1, 1, 1), (1, 2, 0), (2, 1, 1), (3, 2, 1)], {1: "nurse", 2: "nurse"}
    work = spark.createDataFrame(list(occupation.items()), WORK)
    weights = train_likes(spark.createDataFrame(rows, ROWS), work, tolerance=1e-9)
    got = {(r.field, r.value): r.weight for r in weights.collect()}
    assert max(gaps(rows, occupation, got)[0].values()) <= 1e-8
    assert got["occupation", "nurse"] == pytest.approx(got["viewer", "1"] + got["viewer", "2"])
    scores = {r.viewer_id: r.score for r in score_likes(spark.createDataFrame([(9, 9), (1, 9)], "viewer_id long, film_id long"), work, weights).collect()}
    assert scores[9] == 0.5 and scores[1] == pytest.approx(1 / (1 + np.exp(-got["viewer", "1"] - got["occupation", "nurse"])))


def test_no_ratings(spark):
    assert train_likes(spark.createDataFrame([], ROWS), spark.createDataFrame([], WORK)).count() == 0


def test_ratings_do_not_move_again_in_every_step(spark):
    rated, blocks = _in_blocks(spark.createDataFrame([(v, v % 7, v % 2) for v in range(100)], ROWS))
    films = spark.createDataFrame([(f, 0.0) for f in range(7)], "film_id long, weight double")
    viewers = spark.createDataFrame([(v, 0.0, 0.0) for v in range(100)], "viewer_id long, weight double, shared double")
    pull = _pull(rated, blocks, films, viewers, "viewer_id")
    assert pull.count() == 100 and pull.agg({"_h": "sum"}).first()[0] == pytest.approx(25)
    plan = pull._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(_block#\d+, \d+\), ENSURE_REQUIREMENTS", plan)) == 1  # the weights

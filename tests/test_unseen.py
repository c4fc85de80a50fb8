"""Lists of unseen films, tastes and segments against plain versions."""

import os
import tempfile
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from marquee.operators import recommend as rc
from marquee.plans import recommender
from tests import plain_impl as ref
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def current():
    return ref.current(ref.read(ODD, "film_ratings"))


def by_viewer(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.viewer_id, r.rank)):
        out[r.viewer_id].append((r.rank, r.film_id, r.score))
    return out


def test_unseen_films_from_saved_factors(spark, current):
    out = tempfile.mkdtemp(prefix="unseen-")
    first = recommender.recommend_unseen_films(spark, ODD, out_dir=out)
    again = recommender.recommend_unseen_films(spark, ODD, factors_dir=f"{out}/factors")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    model = rc.read_factors(spark, f"{out}/factors")
    viewers, films = ({r.id: r.features for r in side.collect()} for side in (model.viewers, model.films))
    seen = current.groupby("viewer_id").film_id.apply(set)
    got = by_viewer(first.collect())
    for viewer, vector in viewers.items():
        left = [f for f in films if f not in seen[viewer]]
        scores = {f: sum(a * b for a, b in zip(vector, films[f])) for f in left}
        best = sorted(left, key=lambda f: (-scores[f], f))[:10]
        assert [f for _, f, _ in got[viewer]] == best and [r for r, _, _ in got[viewer]] == list(range(1, len(best) + 1))


def test_equal_vectors_and_full_lists(spark, monkeypatch):
    monkeypatch.setattr(rc, "FILMS_PER_BLOCK", 7)
    monkeypatch.setattr(rc, "VIEWERS_AT_ONCE", 2)
    viewers = spark.createDataFrame([(v, [1.0, 2.0]) for v in range(5)], "id long, features array<double>")
    films = spark.createDataFrame([(f, [0.1, 0.3]) for f in range(40)], "id long, features array<double>")
    seen = [(0, f) for f in range(0, 40, 2)] + [(1, f) for f in range(40)] + [(2, f) for f in range(38)] + [(3, 99)]
    got = by_viewer(rc.best_films(viewers, films, 3, spark.createDataFrame(seen, "viewer_id long, film_id long")).collect())
    assert {v: [f for _, f, _ in got[v]] for v in range(5)} == {0: [1, 3, 5], 1: [], 2: [38, 39], 3: [0, 1, 2], 4: [0, 1, 2]}


def test_tastes(spark, current):
    genres = {r.film_id: sorted(set(r.genres)) for r in spark.read.parquet(f"{ODD}/films.parquet").collect() if r.genres}
    got = by_viewer(recommender.recommend_by_taste(spark, ODD).collect())
    assert set(got) <= set(current.viewer_id)
    for viewer, rated in current.groupby("viewer_id"):
        taste = defaultdict(int)
        for f, r in zip(rated.film_id, rated.rating):
            for g in genres.get(f, ()):
                taste[g] += int(r) - 3
        score = {f: sum(taste[g] for g in gs) / len(gs) for f, gs in genres.items() if f not in set(rated.film_id)}
        best = sorted(score, key=lambda f: (-score[f], f))[:10]
        assert [(f, s) for _, f, s in got[viewer]] == [(f, score[f]) for f in best]


def test_segments(spark, current):
    out = tempfile.mkdtemp(prefix="segments-")
    rows = recommender.viewer_segments(spark, ODD, out_dir=out).collect()
    genres = {r.film_id: set(r.genres) for r in spark.read.parquet(f"{ODD}/films.parquet").collect()}
    names = sorted(set().union(*genres.values()))
    profile, films = {}, {}
    for viewer, rated in current.groupby("viewer_id"):
        counts = np.array([sum(g in genres.get(f, ()) for f in rated.film_id) for g in names], float)
        if counts.sum():
            profile[viewer], films[viewer] = counts / counts.sum(), len(rated)
    assert {r.viewer_id: r.n_films for r in rows} == films and {r.segment for r in rows} <= set(range(5))
    points = np.array([profile[r.viewer_id] for r in rows])
    own = np.array([r.segment for r in rows])
    means = np.array([points[own == s].mean(axis=0) for s in sorted(set(own))])
    gaps = ((points[:, None] - means) ** 2).sum(axis=2)
    within = sum(r.distance**2 for r in rows)
    assert [r.distance for r in rows] == pytest.approx(np.sqrt(gaps[np.arange(len(rows)), np.searchsorted(sorted(set(own)), own)]))
    assert within <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum() and gaps.min(axis=1).sum() >= 0.99 * within
    profiles = spark.read.parquet(f"{out}/profiles").collect()
    assert sum(p.size for p in profiles) == len(rows)


def test_held_out_ratings(spark, current):
    out = tempfile.mkdtemp(prefix="sweep-")
    rows = recommender.recommender_holdout_sweep(spark, ODD, params=(0.01, 0.3), out_dir=out).collect()
    last = current.sort_values(["epoch_s", "film_id"]).groupby("viewer_id").tail(1)
    last = last[last.viewer_id.map(current.viewer_id.value_counts()) > 1]
    train = current.drop(last.index)
    means = train.groupby("film_id").rating.mean()
    scored = last[last.film_id.isin(means.index)]
    error = ((scored.rating - scored.film_id.map(means)) ** 2).mean() ** 0.5
    assert [(r.param, r.n_train, r.n_test) for r in rows] == [(p, len(train), len(scored)) for p in (0.01, 0.3)]
    assert all(r.baseline_rmse == pytest.approx(error) for r in rows)
    assert rows[0].train_rmse <= 0.5 * train.rating.std(ddof=0)
    assert rc.read_factors(spark, out).viewers.count() == current.viewer_id.nunique()


def test_new_viewers_fold_in(spark, current, monkeypatch):
    monkeypatch.setattr(rc, "RATINGS_PER_SUM", 3)
    rows = recommender.fold_in_new_viewers(spark, ODD).collect()
    valid = ref.read(ODD, "film_ratings").query("1 <= rating <= 5")
    new = valid.groupby("viewer_id").epoch_s.min() >= recommender.NEW_SINCE
    films = {r.id: np.array(r.features) for r in rows if r.side == "film"}
    old = current[~current.viewer_id.map(new)]
    assert {r.id: r.n for r in rows if r.side == "film"} == old.film_id.value_counts().to_dict()
    rated = current[current.viewer_id.map(new) & current.film_id.isin(films)]
    got = {r.id: r for r in rows if r.side == "viewer"}
    assert set(got) == set(rated.viewer_id) and got
    for viewer, part in rated.groupby("viewer_id"):
        f = np.array([films[i] for i in part.film_id])
        exact = np.linalg.solve(f.T @ f + 0.01 * len(f) * np.eye(f.shape[1]), f.T @ part.rating.to_numpy(float))
        assert got[viewer].n == len(f) and np.linalg.norm(exact - got[viewer].features) <= 1e-6 * np.linalg.norm(exact)


def test_best_films_in_small_steps(monkeypatch):
    # vectors of very different lengths, many of them equal, and viewers who have seen most films
    monkeypatch.setattr(rc, "VIEWERS_AT_ONCE", 3)
    monkeypatch.setattr(rc, "FILMS_AT_ONCE", 5)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (12, 4)) * 10.0 ** rng.integers(-2, 2, (12, 1))
    films = pd.DataFrame({"id": rng.permutation(60) * 7, "features": [vectors[i % 12] for i in range(60)]})
    viewers = pd.DataFrame({"id": range(20), "features": list(np.vstack([np.zeros(4), rng.integers(-2, 3, (19, 4))]).astype(float))})
    viewers["seen"] = [None if i % 4 == 0 else rng.choice(films["id"], i * 3, replace=False) for i in range(20)]
    got = rc._best_in_cell(viewers, films, 4)
    for viewer, vector, seen in zip(viewers["id"], viewers["features"], viewers["seen"]):
        scores = {i: sum(vector * f) for i, f in zip(films["id"], films["features"]) if seen is None or i not in seen}
        mine = got[got["viewer_id"] == viewer]
        assert list(mine["film_id"]) == sorted(scores, key=lambda i: (-scores[i], i))[:4]


def test_films_with_equal_vectors_are_scored_once(monkeypatch):
    films = pd.DataFrame({"id": range(3000), "features": [np.eye(3)[i % 3] for i in range(3000)]})
    viewers = pd.DataFrame({"id": [1, 2], "features": [np.array([2.0, 1.0, 0.0])] * 2, "seen": [np.arange(2700), None]})
    ranked, first_k = [], rc._first_k
    monkeypatch.setattr(rc, "_first_k", lambda row, *rest: ranked.append(len(row)) or first_k(row, *rest))
    got = rc._best_in_cell(viewers, films, 4)
    assert list(got["film_id"]) == [2700, 2703, 2706, 2709, 0, 3, 6, 9] and set(got["score"]) == {2.0}
    assert max(ranked) < 1000


def test_each_vector_travels_to_few_blocks():
    assert rc.factor_blocks(100, 50) == (2, 2) and rc.factor_blocks(300_000, 40_000) == (8, 2)
    assert rc.factor_blocks(27_000_000, 3_500_000) == (12, 2)  # a viewer's vector travels twice at most
    assert rc.factor_blocks(400_000_000, 50_000_000) == (100, 100)  # a block never needs more than four million vectors
    assert rc.factor_blocks(400_000_000, 1_000_000) == (100, 25)


def test_predictions_in_blocks_equal_the_join(spark, monkeypatch):
    viewers = spark.createDataFrame([(v, [v + 0.1, 0.3, -1.7]) for v in range(50)], "id long, features array<double>")
    films = spark.createDataFrame([(f, [0.7, f / 3, 1.1]) for f in range(30)], "id long, features array<double>")
    pairs = spark.range(2000).selectExpr("id % 60 viewer_id", "if(id % 97 = 0, null, id % 37) film_id", "id note")
    joined = rc.predict_pairs(pairs, viewers, films, 3)
    monkeypatch.setattr(rc, "PAIRS_PER_TASK", 300)
    assert "FlatMapCoGroups" in rc.predict_pairs(pairs, viewers, films, 3)._jdf.queryExecution().toString()
    blocks = rc.predict_pairs(pairs, viewers, films, 3).select(*joined.columns)
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, joined.collect()))

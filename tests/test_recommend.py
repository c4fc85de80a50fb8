import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as rt, recommend as rc
from marquee.operators.recommend import best_films
from marquee.plans import recommender
from marquee.session import release_unused
from tests import plain_impl as ref
from tests.conftest import assert_same_rows, data_root, duck, rows_of, sql_rows

ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def fitted(spark):
    current = rt.current_ratings(spark.read.parquet(f"{ODD}/film_ratings.parquet"))
    model = rc.train_factors(current)
    vf = {r.id: np.array(r.features) for r in model.viewers.collect()}
    ff = {r.id: np.array(r.features) for r in model.films.collect()}
    return current, model, vf, ff


def test_factor_model_fits_training_ratings(spark, fitted):
    current, model, vf, ff = fitted
    cur = ref.current(ref.read(ODD, "film_ratings"))
    assert set(vf) == set(int(v) for v in cur.viewer_id) and set(ff) == set(int(f) for f in cur.film_id)
    assert all(len(v) == 50 and np.isfinite(v).all() for v in vf.values())
    pred = rc.predict_pairs(current.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating")), model.viewers, model.films)
    rows = pred.collect()
    assert len(rows) == len(cur)
    for r in rows[:100]:
        assert r.prediction == pytest.approx(float(vf[r.viewer_id] @ ff[r.film_id]), rel=1e-9, abs=1e-9)
    err = np.array([r.rating - r.prediction for r in rows])
    assert np.sqrt((err**2).mean()) <= 0.5 * cur.rating.std(ddof=0)


def test_recommendations_are_exact_top_k(spark, fitted):
    _, model, vf, ff = fitted
    recs = rc.recommend_all(model, 10).collect()
    films = np.array(sorted(ff))
    mat = np.stack([ff[f] for f in films])
    by_viewer = {}
    for r in recs:
        by_viewer.setdefault(r.viewer_id, []).append(r)
    assert set(by_viewer) == set(vf)
    for vid in list(by_viewer)[:200]:
        rows = sorted(by_viewer[vid], key=lambda r: r.rank)
        scores = mat @ vf[vid]
        order = np.lexsort((films, -scores))[: min(10, len(films))]
        assert [r.film_id for r in rows] == [int(films[i]) for i in order]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_similar_films_match_numpy(spark, fitted):
    _, model, vf, ff = fitted
    ids = sorted(ff)[:3]
    got = rc.cosine_to_queries(model.films, rc.query_vectors(model.films, ids), 10).collect()
    for q in ids:
        mine = sorted((r for r in got if r.query_film_id == q), key=lambda r: r.rank)
        cands = [(f, float(ff[q] @ ff[f] / (np.linalg.norm(ff[q]) * np.linalg.norm(ff[f])))) for f in ff if f != q]
        cands.sort(key=lambda t: (-t[1], t[0]))
        assert [r.film_id for r in mine] == [f for f, _ in cands[:10]]
        assert [r.cosine for r in mine] == pytest.approx([c for _, c in cands[:10]])


def test_popularity_average_precision_brute_force(spark):
    cur = ref.current(ref.read(ODD, "film_ratings"))
    counts = cur.groupby("film_id").size()
    ranking = sorted(counts.index, key=lambda f: (-counts[f], f))
    rank = {f: i + 1 for i, f in enumerate(ranking)}

    def ap(truth, k):
        hits, s = 0, 0.0
        for r, f in enumerate(ranking[: k or len(ranking)], 1):
            if f in truth:
                hits += 1
                s += hits / r
        return s / (min(len(truth), k) if k else len(truth))

    truths = {int(v): set(g.film_id) for v, g in cur.groupby("viewer_id")}
    got = {r.viewer_id: r.ap for r in recommender.popularity_average_precision(spark, ODD).collect()}
    assert got.keys() == truths.keys()
    for v in list(truths)[:300]:
        assert got[v] == pytest.approx(ap(truths[v], 10))
    maps = {r.k: r.map for r in recommender.popularity_map_at_k(spark, ODD).collect()}
    assert maps[10] == pytest.approx(np.mean([ap(t, 10) for t in truths.values()]))
    assert maps[2000] == pytest.approx(np.mean([ap(t, 2000) for t in truths.values()]))
    full = recommender.popularity_mean_average_precision(spark, ODD).first()
    assert full.n_viewers == len(truths)
    assert full.map == pytest.approx(np.mean([ap(t, None) for t in truths.values()]))
    assert rank  # ranking built


def test_baseline_error_matches_sql(spark):
    assert_same_rows(rows_of(recommender.baseline_rating_error(spark, ODD)), sql_rows(duck(ODD), recommender.BASELINE_RATING_ERROR_SQL))


def test_rating_cosine_neighbours_brute_force(spark):
    cur = ref.current(ref.read(ODD, "film_ratings"))
    mat = cur.pivot_table(index="viewer_id", columns="film_id", values="rating", fill_value=0).astype(float)
    got = recommender.film_cosine_neighbours(spark, ODD, [1, 2]).collect()
    for q in (1, 2):
        qv = mat[q].to_numpy()
        res = []
        for f in mat.columns:
            if f == q:
                continue
            fv = mat[f].to_numpy()
            c = qv @ fv / (np.linalg.norm(qv) * np.linalg.norm(fv))
            if c > 0:
                res.append((int(f), c, int(((qv > 0) & (fv > 0)).sum())))
        res.sort(key=lambda t: (-t[1], t[0]))
        mine = sorted((r for r in got if r.query_film_id == q), key=lambda r: r.rank)
        assert [(r.film_id, r.co_viewers) for r in mine] == [(f, n) for f, _, n in res[:10]]
        assert [r.cosine for r in mine] == pytest.approx([c for _, c, _ in res[:10]])


def test_factor_table_shape(spark):
    v = ref.valid(ref.read(ODD, "film_ratings"))
    got = {r.side: (r.n, r.rank) for r in recommender.factor_table_shape(spark, ODD).collect()}
    assert got == {"viewer": (v.viewer_id.nunique(), 50), "film": (v.film_id.nunique(), 50)}


def test_model_ranks_match_brute_force_and_top10_metric(spark, fitted):
    current, model, vf, ff = fitted
    ranks = rc.model_truth_ranks(model, current.select("viewer_id", "film_id"), films_per_block=64, viewer_blocks=3).collect()
    fids = np.array(sorted(ff))
    mat = np.stack([ff[f] for f in fids])
    for r in ranks[:300]:
        sc = mat @ vf[r.viewer_id]
        order = list(fids[np.lexsort((fids, -sc))])
        assert order.index(r.film_id) + 1 == r._rank
    # a huge film block leaves room for only two truth rows per scoring chunk
    chunked = rc.model_truth_ranks(model, current.select("viewer_id", "film_id"), films_per_block=2_000_000, viewer_blocks=2)
    assert sorted(tuple(r) for r in chunked.collect()) == sorted(tuple(r) for r in ranks)
    quality = recommender.model_ranking_quality(spark, ODD).first()
    job = recommender.film_recommender_job(spark, ODD).first()
    assert quality.map_at_10 == pytest.approx(job.map_at_10, abs=1e-9)
    assert 0 <= quality.map <= 1


def test_large_ids_are_indexed_for_training(spark):
    # made-up ratings whose viewer and film ids do not fit 32 bits
    big = 2**40
    rng = np.random.default_rng(7)
    rows = sorted({(big + int(v), 3 * big + int(f)) for v, f in zip(rng.integers(0, 40, 400), rng.integers(0, 25, 400))})
    df = spark.createDataFrame([(v, f, int(1 + (v + f) % 5)) for v, f in rows], "viewer_id long, film_id long, rating int")
    model = rc.train_factors(df, rank=5, iterations=5)
    vids = {r.id for r in model.viewers.collect()}
    fids = {r.id for r in model.films.collect()}
    assert vids == {v for v, _ in rows} and fids == {f for _, f in rows}
    recs = rc.recommend_all(model, 3).collect()
    assert {r.viewer_id for r in recs} == vids and all(r.film_id in fids for r in recs)
    some = spark.createDataFrame([(big + 1,), (big + 2,), (5,)], "viewer_id long")
    sub = rc.recommend_for(model, some, 3).collect()
    assert {r.viewer_id for r in sub} <= {big + 1, big + 2}


def test_ties_go_by_film_id_and_saved_factors_serve(spark, tmp_path):
    # made-up factors: 60 films share one vector, so their scores tie for every viewer
    viewers = [(i, [0.1 * i, 0.3, -0.2]) for i in range(1, 8)]
    films = [(i, [0.7, 0.1, 0.9]) for i in range(60, 0, -1)] + [(99, [-5.0, -5.0, 0.0])]
    v = spark.createDataFrame(viewers, "id long, features array<double>")
    f = spark.createDataFrame(films, "id long, features array<double>")
    v.write.parquet(str(tmp_path / "v"))
    f.write.parquet(str(tmp_path / "f"))
    expected = sorted((u, r, r) for u, _ in viewers for r in range(1, 11))
    for a, b in ((v, f), (spark.read.parquet(str(tmp_path / "v")), spark.read.parquet(str(tmp_path / "f")))):
        assert sorted(tuple(x)[:3] for x in best_films(a, b).collect()) == expected


def shuffles_on_disk(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
    return {int(b.split("_")[1]) for b in blocks.split() if b.startswith("shuffle_")}


def left_by_training(spark, ratings, iterations):
    before = max(shuffles_on_disk(spark), default=-1)
    model = rc.train_factors(ratings, rank=2, iterations=iterations)
    time.sleep(2)  # Spark deletes in the background
    return model, len([s for s in shuffles_on_disk(spark) if s > before])


def test_training_keeps_one_iteration_on_disk(spark):
    ratings = spark.range(400).selectExpr("id % 40 AS viewer_id", "id DIV 40 AS film_id", "cast(1 + id % 5 AS int) AS rating")
    one, least = left_by_training(spark, ratings, 1)
    many, left = left_by_training(spark, ratings, 9)
    assert left <= least


def test_training_reads_numbered_ratings_from_storage(spark, monkeypatch):
    # read from a join, they would keep its shuffles on disk as long as training runs
    given, fit = [], rc.ALS.fit
    monkeypatch.setattr(rc.ALS, "fit", lambda self, data: given.append(data) or fit(self, data))
    ratings = spark.range(40).selectExpr("id % 8 * 5000000000 AS viewer_id", "id DIV 8 AS film_id", "cast(1 + id % 5 AS int) AS rating")
    model = rc.train_factors(ratings, rank=2, iterations=1)
    assert given[0].inputFiles() and given[0].count() == 40
    assert {r.id for r in model.viewers.collect()} == {v * 5000000000 for v in range(8)}


def test_unused_shuffles_are_freed(spark):
    before = max(shuffles_on_disk(spark), default=-1)
    spark.range(1000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    for _ in range(20):
        release_unused(spark)
        if not (left := {s for s in shuffles_on_disk(spark) if s > before}):
            break
        time.sleep(0.2)
    assert not left

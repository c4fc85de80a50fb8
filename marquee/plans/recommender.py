"""Jobs of the film recommender: factor model, predictions, recommendations, ranking quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics, ratings as rt, recommend as rc
from marquee.operators.catalog import occupation_key, parse_films
from marquee.operators.likes import score_likes, train_likes
from marquee.operators.tastes import genre_shares, segment, tastes
from marquee.session import cut_lineage, scratch_path
from marquee.sources import load
from marquee.sources.snapshots import keep, save

DEFAULT_QUERY_FILMS = (1, 2, 3, 4, 5)
DEFAULT_VIEWERS = (1, 2, 3, 789)

BASELINE_RATING_ERROR_SQL = """
WITH v AS (
  SELECT DISTINCT viewer_id, film_id, rating, epoch_s, arrived_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT viewer_id, film_id, arg_max(rating, (epoch_s, arrived_at, rating)) AS rating FROM v GROUP BY viewer_id, film_id
), m AS (SELECT film_id, avg(rating) AS mean FROM cur GROUP BY film_id)
SELECT count(*)::BIGINT AS n, avg((rating - mean) ^ 2) AS mse, sqrt(avg((rating - mean) ^ 2)) AS rmse
FROM cur JOIN m USING (film_id)
"""


_POPULARITY_RANKS = """
v AS (SELECT DISTINCT viewer_id, film_id, rating, epoch_s, arrived_at FROM film_ratings WHERE rating BETWEEN 1 AND 5),
cur AS (SELECT viewer_id, film_id FROM v GROUP BY viewer_id, film_id),
pop AS (SELECT film_id, row_number() OVER (ORDER BY count(*) DESC, film_id) AS r FROM cur GROUP BY film_id),
t AS (SELECT c.viewer_id, p.r, row_number() OVER (PARTITION BY c.viewer_id ORDER BY p.r) AS i,
             count(*) OVER (PARTITION BY c.viewer_id) AS size
      FROM cur c JOIN pop p USING (film_id))"""

POPULARITY_AVERAGE_PRECISION_SQL = f"""
WITH {_POPULARITY_RANKS}
SELECT viewer_id, sum(CASE WHEN r <= 10 THEN i / r ELSE 0 END) / least(max(size), 10) AS ap FROM t GROUP BY viewer_id
"""

POPULARITY_MAP_AT_K_SQL = f"""
WITH {_POPULARITY_RANKS}, ks AS (SELECT unnest([10, 2000]) AS k),
ap AS (SELECT k, viewer_id, sum(CASE WHEN r <= k THEN i / r ELSE 0 END) / least(max(size), k) AS ap
       FROM t, ks GROUP BY k, viewer_id)
SELECT k::INT AS k, avg(ap) AS map FROM ap GROUP BY k
"""

POPULARITY_MEAN_AVERAGE_PRECISION_SQL = f"""
WITH {_POPULARITY_RANKS}, ap AS (SELECT viewer_id, sum(i / r) / max(size) AS ap FROM t GROUP BY viewer_id)
SELECT count(*)::BIGINT AS n_viewers, avg(ap) AS map FROM ap
"""

FACTOR_TABLE_SHAPE_SQL = """
SELECT 'viewer' AS side, count(DISTINCT viewer_id)::BIGINT AS n, 50 AS rank FROM film_ratings WHERE rating BETWEEN 1 AND 5
UNION ALL
SELECT 'film' AS side, count(DISTINCT film_id)::BIGINT AS n, 50 AS rank FROM film_ratings WHERE rating BETWEEN 1 AND 5
"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.current_ratings(load(spark, data_dir, "film_ratings"))


def _model(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> tuple[DataFrame, rc.FactorModel]:
    """Current ratings and the factor model: that saved in ``factors_dir`` if given, else one fitted now.

    The ratings are written once, since training and most callers read them several times.
    """
    current = keep(_current(spark, data_dir))
    return current, rc.read_factors(spark, factors_dir) if factors_dir else rc.train_factors(current)


def train_rating_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit rank-50 viewer and film vectors to current ratings and save them in ``out_dir`` for later jobs."""
    _, model = _model(spark, data_dir)
    return rc.factor_table(rc.save_factors(model, out_dir or scratch_path(spark, "factors")))


def factor_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers and films that get factor vectors (those with a valid rating), and the rank."""
    v = load(spark, data_dir, "film_ratings").filter(rt.is_valid_rating())
    counts = v.agg(F.count_distinct("viewer_id").alias("viewer"), F.count_distinct("film_id").alias("film"))
    long = counts.unpivot([], ["viewer", "film"], "side", "n")
    return long.select("side", F.col("n").cast("long"), F.lit(rc.RANK).alias("rank"))


def predict_known_ratings(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> DataFrame:
    """Prediction next to the actual value for every current rating."""
    current, model = _model(spark, data_dir, factors_dir)
    pairs = current.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating"))
    return rc.predict_pairs(pairs, model.viewers, model.films, model.rank)


def model_rating_error(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> DataFrame:
    """n, MSE and RMSE of the factor model on its own training ratings."""
    return metrics.regression_errors(predict_known_ratings(spark, data_dir, factors_dir))


def baseline_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE and RMSE of the film-mean baseline on current ratings."""
    return rc.baseline_errors(_current(spark, data_dir))


def recommend_all_viewers(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> DataFrame:
    """Top ten films for every viewer with factors."""
    _, model = _model(spark, data_dir, factors_dir)
    return rc.recommend_all(model, 10)


def recommend_for_viewers(spark: SparkSession, data_dir: str, viewer_ids: Sequence[int] = DEFAULT_VIEWERS, factors_dir: str | None = None) -> DataFrame:
    """Top ten films with titles for the given viewers."""
    _, model = _model(spark, data_dir, factors_dir)
    wanted = spark.createDataFrame([(int(v),) for v in viewer_ids], "viewer_id long")
    recs = rc.recommend_for(model, wanted, 10)
    titles = load(spark, data_dir, "films").select("film_id", "title")
    return recs.join(titles, "film_id", "left").select("viewer_id", "rank", "film_id", "score", "title")


def similar_films(spark: SparkSession, data_dir: str, film_ids: Sequence[int] = DEFAULT_QUERY_FILMS, factors_dir: str | None = None) -> DataFrame:
    """For each query film, the ten other films with the most similar factor vectors."""
    _, model = _model(spark, data_dir, factors_dir)
    queries = rc.query_vectors(model.films, film_ids)
    top = rc.cosine_to_queries(model.films, queries, 10)
    titles = load(spark, data_dir, "films").select("film_id", "title")
    return top.join(titles, "film_id", "left").select("query_film_id", "rank", "film_id", "cosine", "title")


def film_cosine_neighbours(spark: SparkSession, data_dir: str, film_ids: Sequence[int] = DEFAULT_QUERY_FILMS) -> DataFrame:
    """For each query film, the ten films with the most similar current-rating vectors."""
    return rc.rating_cosine_neighbours(_current(spark, data_dir), film_ids, 10)


def popularity_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@10 of the most-popular list for every viewer with current ratings."""
    return rc.popularity_ap(_current(spark, data_dir), [10]).select("viewer_id", F.col("ap_10").alias("ap"))


def popularity_map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of the most-popular list at K = 10 and K = 2000."""
    ap = rc.popularity_ap(_current(spark, data_dir), [10, 2000])
    means = ap.agg(F.avg("ap_10").alias("10"), F.avg("ap_2000").alias("2000"))
    long = means.unpivot([], ["10", "2000"], "k", "map")
    return long.select(F.col("k").cast("int").alias("k"), "map")


def popularity_mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of the full most-popular ranking (no cut-off) over viewers with current ratings."""
    ap = rc.popularity_ap(_current(spark, data_dir), [None])
    return ap.agg(F.count(F.lit(1)).alias("n_viewers"), F.avg("ap_all").alias("map"))


def model_ranking_quality(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> DataFrame:
    """MAP@10, MAP@2000 and full MAP of the factor model's ranking of all films, per viewer.

    Every film with factors is ranked for every viewer (rated films stay in); truth is the
    viewer's current-rated films.  Computed exactly from the ranks of the truth films.
    """
    current, model = _model(spark, data_dir, factors_dir)
    ranks = rc.model_truth_ranks(model, current.select("viewer_id", "film_id"))
    ap = rc.average_precision_from_ranks(ranks, [10, 2000, None])
    return ap.agg(
        F.count(F.lit(1)).alias("n_viewers"),
        F.avg("ap_10").alias("map_at_10"),
        F.avg("ap_2000").alias("map_at_2000"),
        F.avg("ap_all").alias("map"),
    )


def film_recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on current ratings, recommend ten films per viewer, report error and MAP@10.

    Under ``out_dir`` it writes the factor tables, every viewer's ``recommendations`` and last the
    row of ``metrics``, which marks a complete run.
    """
    out = out_dir or scratch_path(spark, "recommender")
    current = keep(_current(spark, data_dir))
    model = rc.save_factors(rc.train_factors(current), out)
    recs = save(rc.recommend_all(model, 10), f"{out}/recommendations")
    pairs = current.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating"))
    errors = metrics.regression_errors(rc.predict_pairs(pairs, model.viewers, model.films, model.rank))
    users = model.viewers.select(F.col("id").alias("viewer_id"))
    ap = metrics.average_precision_at_k(recs, current.select("viewer_id", "film_id"), users, 10, key="viewer_id", item="film_id", rank="rank")
    report = errors.select(F.col("n").alias("n_pairs"), "mse", "rmse", F.lit(ap.agg(F.avg("ap")).scalar()).alias("map_at_10"))
    return save(report, f"{out}/metrics")


def recommend_unseen_films(spark: SparkSession, data_dir: str, factors_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Ten films for every viewer that the viewer hasn't rated yet, from saved factors alone.

    Without ``factors_dir`` the factors are trained and saved first; either way ranking only reads
    the saved tables, so it can run again without a model.  Writes the lists to ``out_dir``.
    """
    current = keep(_current(spark, data_dir))
    out = out_dir or scratch_path(spark, "unseen")
    if not factors_dir:
        factors_dir = f"{out}/factors"
        rc.save_factors(rc.train_factors(current), factors_dir)
    model = rc.read_factors(spark, factors_dir)
    return save(_with_titles(spark, data_dir, rc.best_films(model.viewers, model.films, 10, current)), f"{out}/recommendations")


def _with_titles(spark: SparkSession, data_dir: str, ranked: DataFrame) -> DataFrame:
    titles = parse_films(load(spark, data_dir, "films")).select("film_id", "clean_title")
    return ranked.join(titles, "film_id", "left").select("viewer_id", "rank", "film_id", "score", "clean_title")


def recommend_by_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen films for every viewer by the genres the viewer rates well; unrated films take part."""
    films = load(spark, data_dir, "films")
    current = keep(_current(spark, data_dir))
    viewers, scored, scale = tastes(current, films)
    ranked = rc.best_films(viewers, scored, 10, current).withColumn("score", F.col("score") / scale)
    return _with_titles(spark, data_dir, ranked)


def viewer_segments(spark: SparkSession, data_dir: str, segments: int = 5, out_dir: str | None = None) -> DataFrame:
    """Viewers grouped by the genres they watch; writes each segment's size and mean shares to ``out_dir``."""
    shares = genre_shares(keep(_current(spark, data_dir)), load(spark, data_dir, "films"))
    placed, profiles = segment(shares, segments)
    save(profiles, f"{out_dir or scratch_path(spark, 'segments')}/profiles")
    return placed


REGULARIZATION_GRID = (0.01, 0.03, 0.1, 0.3, 1.0)


def recommender_holdout_sweep(spark: SparkSession, data_dir: str, params: Sequence[float] = REGULARIZATION_GRID, out_dir: str | None = None) -> DataFrame:
    """Errors of the factor model for several regularizations on every viewer's latest rating, held out.

    The best setting is then fitted to all current ratings and its factor tables go to ``out_dir``.
    """
    current = keep(_current(spark, data_dir))
    train, test = rc.hold_out_latest(current)
    means = train.groupBy("film_id").agg(F.avg("rating").alias("mean"))
    test = keep(test.join(means, "film_id"))
    rmse = lambda predicted: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(predicted), 2)))
    rows = []
    for param in params:
        model = rc.train_factors(train, reg=param)
        error = lambda rated: rc.predict_pairs(rated, model.viewers, model.films, model.rank).agg(F.count("*"), rmse("prediction")).first()
        (n_train, train_rmse), (n_test, test_rmse) = error(train), error(test)
        rows.append((float(param), n_train, n_test, train_rmse, test_rmse, test.agg(rmse("mean")).first()[0]))
    scored = [r for r in rows if r[4] is not None]
    best = min(scored, key=lambda r: (r[4], r[0]))[0] if scored else params[0]
    rc.save_factors(rc.train_factors(current, reg=best), out_dir or scratch_path(spark, "factors"))
    return spark.createDataFrame(rows, "param double, n_train long, n_test long, train_rmse double, test_rmse double, baseline_rmse double")


#: Viewers whose first valid rating is at or after this moment (2022-07-01 UTC) are new.
NEW_SINCE = 1_656_633_600


def fold_in_new_viewers(spark: SparkSession, data_dir: str, since: int = NEW_SINCE, out_dir: str | None = None) -> DataFrame:
    """Vectors for viewers who came after training, computed from the saved film vectors alone.

    The model is fitted to everyone else's ratings.  Writes its factor tables and the new viewers'
    vectors (``new_viewers``) under ``out_dir``; returns both sides with the ratings behind each row.
    """
    out = out_dir or scratch_path(spark, "fold-in")
    first = load(spark, data_dir, "film_ratings").where(rt.is_valid_rating()).groupBy("viewer_id").agg(F.min("epoch_s").alias("first"))
    current = keep(_current(spark, data_dir).join(first, "viewer_id").withColumn("new", F.col("first") >= since))
    known = current.where("not new")
    rc.save_factors(rc.train_factors(known), out)
    films = rc.read_factors(spark, out).films
    viewers = save(rc.fold_in(current.where("new"), films), f"{out}/new_viewers")
    counts = known.groupBy(F.col("film_id").alias("id")).agg(F.count("*").alias("n"))
    sides = films.join(counts, "id").select(F.lit("film").alias("side"), "id", "n", "features")
    return sides.unionByName(viewers.select(F.lit("viewer").alias("side"), "id", "n", "features"))


#: A viewer likes a film rated with this many stars or more.
LIKED_FROM = 4


def like_prediction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights of films, viewers and occupations that tell whether a viewer will like a film.

    Trained without every viewer's latest rating.  Writes the ``weights`` under ``out_dir``, then the
    ROC area of the held-out ratings scored from the written table (``metrics``).
    """
    out = out_dir or scratch_path(spark, "likes")
    liked = lambda rows: rows.select("viewer_id", "film_id", (F.col("rating") >= LIKED_FROM).cast("int").alias("liked"))
    train, test = map(liked, rc.hold_out_latest(keep(_current(spark, data_dir))))
    known = load(spark, data_dir, "viewers").select("viewer_id", occupation_key().alias("occupation")).where("occupation is not null")
    occupations = cut_lineage(known.groupBy("viewer_id").agg(F.min("occupation").alias("occupation")))
    weights = save(train_likes(train, occupations), f"{out}/weights")
    scored = score_likes(test, occupations, weights)
    save(metrics.ranking_areas(scored.withColumn("side", F.lit("test")), ["side"], label="liked"), f"{out}/metrics")
    return weights

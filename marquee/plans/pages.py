"""Jobs over the labelled web pages: parsing, features, classifiers, evaluation and sweeps.

Training rows are the labelled pages with exactly 22 feature fields.  Every score is on the
rows a model was trained on, unless a hold-out split is named.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import word_tokens
from marquee.functions.values import clip_negative
from marquee.operators import bayes, features as ft, linear, metrics, tree
from marquee.operators.activity import top_k_per_group
from marquee.operators.linear import HINGE, LOGISTIC, Run
from marquee.session import cut_lineage, scratch_path
from marquee.sources import load
from marquee.sources.snapshots import save

DIM = ft.N_FEATURES
ITERATIONS = 10
SVM_REG = 0.01
ITERATION_GRID = (1, 5, 10, 50)
STEP_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
L2_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
HOLDOUT_L2_GRID = (0.0, 0.001, 0.0025, 0.005, 0.01)
TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)
TREE_IMPURITIES = ("entropy", "gini")
SMOOTHING_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)

PAGE_HOLDOUT_SPLIT_SQL = """
SELECT page_id,
       CASE WHEN substr(md5('123:' || CAST(page_id AS VARCHAR)), 1, 8) < '9999999a' THEN 'train' ELSE 'test' END AS side
FROM web_pages
WHERE len(raw_features) = 22 AND label IS NOT NULL
"""

PAGE_CATEGORY_LABEL_RATES_SQL = """
SELECT category, count(*)::BIGINT AS n_pages, count(*) FILTER (WHERE label = 1)::BIGINT AS n_evergreen,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS rate
FROM web_pages WHERE label IS NOT NULL GROUP BY category
"""


_PARSED = """
p AS (
  SELECT page_id, url, category, label::DOUBLE AS label,
         list_transform(raw_features, lambda x: CASE WHEN replace(x, '"', '') = '?' THEN 0.0::DOUBLE
                                                ELSE CAST(replace(x, '"', '') AS DOUBLE) END) AS features
  FROM web_pages WHERE len(raw_features) = 22
)"""

INGEST_PAGES_SQL = f"WITH {_PARSED} SELECT * FROM p"

PAGE_FEATURE_SUMMARY_SQL = f"""
WITH {_PARSED}, e AS (SELECT pos - 1 AS pos, features[pos] AS x FROM p, range(1, 23) t(pos) WHERE label IS NOT NULL)
SELECT pos::INT AS pos, avg(x) AS mean, min(x) AS min, max(x) AS max, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros
FROM e GROUP BY pos
"""

PAGE_FEATURE_NORMALIZE_SQL = f"""
WITH {_PARSED}, n AS (SELECT page_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM p)
SELECT page_id, norm, CASE WHEN norm = 0 THEN features ELSE list_transform(features, lambda x: x / norm) END AS unit FROM n
"""

NAIVE_BAYES_MODEL_SQL = f"""
WITH {_PARSED},
t AS (SELECT label, list_transform(features, lambda x: greatest(x, 0.0)) AS f FROM p WHERE label IS NOT NULL),
e AS (SELECT label, pos - 1 AS pos, f[pos] AS x FROM t, range(1, 23) r(pos)),
cls AS (SELECT label, count(*) AS n_c FROM t GROUP BY label),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM t),
sums AS (SELECT label, pos, sum(x) AS s FROM e GROUP BY label, pos),
csum AS (SELECT label, sum(s) AS sc FROM sums GROUP BY label)
SELECT sums.label, sums.pos::INT AS pos,
       (cls.n_c + 1.0) / (tot.n + tot.c * 1.0) AS prior,
       (sums.s + 1.0) / (csum.sc + 22 * 1.0) AS likelihood
FROM sums JOIN cls USING (label) JOIN csum USING (label), tot
"""

PAGE_STANDARDIZED_FEATURES_SQL = f"""
WITH {_PARSED}, t AS (SELECT * FROM p WHERE label IS NOT NULL),
e AS (SELECT pos, features[pos] AS x FROM t, range(1, 23) r(pos)),
st AS (SELECT list(mean ORDER BY pos) AS m, list(sd ORDER BY pos) AS s
       FROM (SELECT pos, avg(x) AS mean, stddev_samp(x) AS sd FROM e GROUP BY pos))
SELECT page_id, label,
       list_transform(range(1, 23), lambda j: CASE WHEN st.s[j] IS NULL OR st.s[j] = 0 THEN 0.0
                                                 ELSE (features[j] - st.m[j]) / st.s[j] END) AS features
FROM t, st
"""

PAGE_CATEGORY_FEATURES_SQL = f"""
WITH {_PARSED}, t AS (SELECT * FROM p WHERE label IS NOT NULL),
e AS (SELECT pos, features[pos] AS x FROM t, range(1, 23) r(pos)),
st AS (SELECT list(mean ORDER BY pos) AS m, list(sd ORDER BY pos) AS s
       FROM (SELECT pos, avg(x) AS mean, stddev_samp(x) AS sd FROM e GROUP BY pos)),
cats AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS idx FROM (SELECT DISTINCT category FROM t)),
k AS (SELECT count(*) AS k FROM cats)
SELECT t.page_id, t.label, cats.idx AS category_idx,
       list_concat(list_transform(range((SELECT k FROM k)), lambda j: CASE WHEN j = cats.idx THEN 1.0 ELSE 0.0 END),
                   list_transform(range(1, 23), lambda j: CASE WHEN st.s[j] IS NULL OR st.s[j] = 0 THEN 0.0
                                                             ELSE (t.features[j] - st.m[j]) / st.s[j] END)) AS features
FROM t JOIN cats USING (category), st
"""

DUPLICATE_PAGE_URLS_SQL = """
SELECT url, count(*)::BIGINT AS n_pages, list_sort(list(page_id)) AS page_ids FROM web_pages GROUP BY url HAVING count(*) >= 2
"""


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_pages")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.labelled(ft.parse_pages(_pages(spark, data_dir)))


def _category_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ft.CategoryIndex]:
    rows = _training(spark, data_dir)
    index = ft.fit_category_index(rows)
    scaler = ft.fit_standardizer(rows)
    return ft.category_features(rows, index, scaler), index


# --- parsing and features --------------------------------------------------------------------


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with exactly 22 fields parsed to double feature vectors."""
    return ft.parse_pages(_pages(spark, data_dir))


def write_ingested_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed pages to ``out_dir/pages``, after wrong-width rows to ``out_dir/pages_quarantine``."""
    out = out_dir or scratch_path(spark, "pages")
    raw = _pages(spark, data_dir)
    save(ft.quarantined_pages(raw), f"{out}/pages_quarantine")
    return save(ft.parse_pages(raw), f"{out}/pages")


def page_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position mean, min, max, sample variance and non-zero count of training features."""
    return ft.feature_summary(_training(spark, data_dir))


def page_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features scaled to zero mean and unit sample stdev per position."""
    rows = _training(spark, data_dir)
    scaler = ft.fit_standardizer(rows)
    return rows.select("page_id", "label", scaler.column().alias("features"))


def page_feature_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Norm and unit-length vector of every parsed page (labelled or not)."""
    return ft.normalize(ingest_pages(spark, data_dir)).select("page_id", "norm", "unit")


def page_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category block followed by standardized features, per training page."""
    rows, _ = _category_training(spark, data_dir)
    return rows.select("page_id", "label", F.col("category_idx").cast("int"), "features")


def page_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 60/40 train/test side of every training page."""
    return _training(spark, data_dir).select("page_id", ft.holdout_side("page_id").alias("side"))


def page_category_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of evergreen pages per category among labelled pages (any field count)."""
    p = _pages(spark, data_dir).filter(F.col("label").isNotNull())
    agg = p.groupBy("category").agg(F.count(F.lit(1)).alias("n_pages"), F.count_if(F.col("label") == 1).alias("n_evergreen"))
    return agg.withColumn("rate", F.col("n_evergreen") / F.col("n_pages"))


def duplicate_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls held by two or more page ids, with the sorted ids."""
    p = _pages(spark, data_dir).select("url", "page_id")
    dup = p.groupBy("url").agg(F.count(F.lit(1)).alias("n_pages")).filter(F.col("n_pages") >= 2)
    ids = p.join(dup, "url", "left_semi").groupBy("url").agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))
    return dup.join(ids, "url").select("url", "n_pages", "page_ids")


# --- models ----------------------------------------------------------------------------------


def logistic_weights(spark: SparkSession, data_dir: str) -> list[float]:
    return linear.train(_training(spark, data_dir), DIM, ITERATIONS, 1.0, 0.0, LOGISTIC)


def logistic_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of logistic regression on raw features (10 full-batch steps, step 1, no penalty)."""
    return linear.weights_frame(spark, logistic_weights(spark, data_dir))


def svm_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a linear SVM on raw features (10 subgradient steps, step 1, L2 0.01)."""
    w = linear.train(_training(spark, data_dir), DIM, ITERATIONS, 1.0, SVM_REG, HINGE)
    return linear.weights_frame(spark, w)


def _clipped(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", clip_negative("features"))


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors and likelihoods of multinomial naive Bayes on clipped raw features (lambda 1)."""
    model = bayes.fit(_clipped(_training(spark, data_dir)), DIM, 1.0)
    return bayes.model_frame(spark, model)


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree of depth <= 5 on raw features: its shape and training scores."""
    rows = _training(spark, data_dir)
    model = tree.fit(rows, 5, "entropy")
    scored = tree.predict(model, rows)
    report = metrics.binary_report(scored, {"decision_tree": tree.prediction_column()})
    return report.select(
        F.lit("entropy").alias("impurity"),
        F.lit(5).alias("max_depth"),
        F.lit(model.depth if model else None).cast("int").alias("depth"),
        F.lit(model.numNodes if model else None).cast("int").alias("num_nodes"),
        "accuracy",
        "pr_auc",
        "roc_auc",
        F.lit(model.toDebugString if model else None).cast("string").alias("tree"),
    )


def score_unlabelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and 0/1 predictions of the logistic model for pages without a label."""
    w = logistic_weights(spark, data_dir)
    pages = ft.parse_pages(_pages(spark, data_dir)).filter(F.col("label").isNull())
    return pages.select("page_id", linear.score(w).alias("score"), linear.predict(w).alias("prediction"))


def write_scored_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scores of unlabelled pages to ``out_dir/scored_pages``."""
    return save(score_unlabelled_pages(spark, data_dir), f"{out_dir or scratch_path(spark, 'scores')}/scored_pages")


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct predictions, rows and accuracy of the raw logistic model on its training rows."""
    w = logistic_weights(spark, data_dir)
    rows = _training(spark, data_dir)
    agg = rows.agg(F.count_if(linear.predict(w) == F.col("label")).alias("correct"), F.count(F.lit(1)).alias("n"))
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def _logistic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    w = logistic_weights(spark, data_dir)
    return metrics.confusion_report(_training(spark, data_dir), linear.predict(w))


def binary_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ROC area of the raw logistic model's hard predictions."""
    c = _logistic_confusion(spark, data_dir)
    s = metrics.scores_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select("tp", "fp", "fn", "tn", s["roc_auc"].alias("roc_auc"))


def binary_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area of the raw logistic model's hard predictions, curve anchored at precision 1."""
    c = _logistic_confusion(spark, data_dir)
    s = metrics.scores_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"), "one")
    return c.select(s["pr_auc"].alias("pr_auc"))


@dataclass
class Prepared:
    """Training pages prepared once for a set of experiments (both tables checkpointed).

    ``raw``: page_id, category, label, features (the 22 parsed values).
    ``cat``: the same rows with category_idx, ``features`` = one-hot category block ++
    standardized values, and its two parts ``category`` and ``scaled``.
    """

    raw: DataFrame
    cat: DataFrame
    index: ft.CategoryIndex


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Parse, fit the category index and the standardizer, and materialize both feature tables."""
    raw = cut_lineage(_training(spark, data_dir).select("page_id", "category", "label", "features"))
    index = ft.fit_category_index(raw)
    scaler = ft.fit_standardizer(raw)
    c = index.size
    cat = ft.category_features(raw, index, scaler)
    cat = cat.withColumn("scaled", F.slice("features", c + 1, DIM)).withColumn("category", F.slice("features", 1, c))
    return Prepared(raw, cut_lineage(cat), index)


def _gd(data: DataFrame, dim: int, runs, iterations: int, snapshots=None, features: str = "features"):
    # inputs come from ``prepare`` and are already checkpointed
    return linear.gradient_descent(data, dim, runs, iterations, snapshots=snapshots, features=features, cache_input=False)


def compare_models(p: Prepared) -> DataFrame:
    rows = p.raw
    fitted = _gd(rows, DIM, [Run(1.0, 0.0, LOGISTIC), Run(1.0, SVM_REG, HINGE)], ITERATIONS)
    w_log, w_svm = fitted[0][ITERATIONS], fitted[1][ITERATIONS]
    nb = bayes.fit(_clipped(rows), DIM, 1.0)
    tree_model = tree.fit(rows, 5, "entropy")
    scored = tree.predict(tree_model, rows.withColumn("clipped", clip_negative("features")))
    preds = {
        "logistic": linear.predict(w_log),
        "svm": linear.predict(w_svm),
        "naive_bayes": nb.predict("clipped"),
        "decision_tree": tree.prediction_column(),
    }
    return metrics.binary_report(scored, preds)


def compare_feature_sets(p: Prepared) -> DataFrame:
    rows, c = p.cat, p.index.size
    w_scaled = _gd(rows, DIM, [Run()], ITERATIONS, features="scaled")[0][ITERATIONS]
    w_both = _gd(rows, c + DIM, [Run()], ITERATIONS)[0][ITERATIONS]
    nb = bayes.fit(rows, c, 1.0, features="category")
    preds = {
        "scaled": linear.predict(w_scaled, "scaled"),
        "scaled_category": linear.predict(w_both, "features"),
        "category_only": nb.predict("category"),
    }
    return metrics.binary_report(rows, preds, name="feature_set")


def _roc_rows(scored: DataFrame, preds: dict[str, object], params: list[float]) -> DataFrame:
    report = metrics.binary_report(scored, preds, name="key")
    keys = list(preds)
    mapping = F.create_map(*[x for k, p in zip(keys, params) for x in (F.lit(k), F.lit(float(p)))])
    return report.select(mapping[F.col("key")].alias("param"), "roc_auc")


def iterations_sweep(p: Prepared) -> DataFrame:
    dim = p.index.size + DIM
    fitted = _gd(p.cat, dim, [Run(1.0, 0.0)], max(ITERATION_GRID), snapshots=ITERATION_GRID)[0]
    preds = {f"it{t}": linear.predict(fitted[t]) for t in ITERATION_GRID}
    return _roc_rows(p.cat, preds, list(ITERATION_GRID))


def step_size_sweep(p: Prepared) -> DataFrame:
    dim = p.index.size + DIM
    fitted = _gd(p.cat, dim, [Run(s, 0.0) for s in STEP_GRID], ITERATIONS)
    preds = {f"s{i}": linear.predict(f[ITERATIONS]) for i, f in enumerate(fitted)}
    return _roc_rows(p.cat, preds, list(STEP_GRID))


def l2_sweep(p: Prepared) -> DataFrame:
    dim = p.index.size + DIM
    fitted = _gd(p.cat, dim, [Run(1.0, r) for r in L2_GRID], ITERATIONS)
    preds = {f"r{i}": linear.predict(f[ITERATIONS]) for i, f in enumerate(fitted)}
    return _roc_rows(p.cat, preds, list(L2_GRID))


def tree_sweep(p: Prepared) -> DataFrame:
    models = tree.fit_grid(p.raw, TREE_DEPTHS, TREE_IMPURITIES)
    if not models:
        return p.raw.sparkSession.createDataFrame([], "impurity string, depth int, accuracy double, roc_auc double")
    scored = tree.as_vectors(p.raw)
    preds = {}
    for i, (key, model) in enumerate(models.items()):
        col = f"p{i}"
        scored = model.copy().setPredictionCol(col).setProbabilityCol(f"prob{i}").setRawPredictionCol(f"raw{i}").transform(scored)
        preds[f"{key[0]}:{key[1]}"] = F.col(col)
    report = metrics.binary_report(scored, preds, name="key")
    parts = F.split(F.col("key"), ":")
    return report.select(parts[0].alias("impurity"), parts[1].cast("int").alias("depth"), "accuracy", "roc_auc")


def smoothing_sweep(p: Prepared) -> DataFrame:
    models = bayes.fit_many(p.cat, p.index.size, SMOOTHING_GRID, features="category")
    preds = {f"l{i}": m.predict("category") for i, m in enumerate(models)}
    return _roc_rows(p.cat, preds, list(SMOOTHING_GRID))


def holdout_sweep(p: Prepared) -> DataFrame:
    """Category index over all rows; standardizer fitted on the training side only."""
    rows = p.raw.withColumn("side", ft.holdout_side("page_id"))
    train_rows = rows.filter(F.col("side") == "train")
    scaler = ft.fit_standardizer(train_rows)
    feats = cut_lineage(ft.category_features(rows, p.index, scaler))
    dim = p.index.size + DIM
    fitted = _gd(feats.filter(F.col("side") == "train"), dim, [Run(1.0, r) for r in HOLDOUT_L2_GRID], ITERATIONS)
    preds, where = {}, {}
    for i, f in enumerate(fitted):
        for side in ("train", "test"):
            key = f"{i}:{side}"
            preds[key] = linear.predict(f[ITERATIONS])
            where[key] = F.col("side") == side
    report = metrics.binary_report(feats, preds, name="key", where=where)
    parts = F.split(F.col("key"), ":")
    params = F.create_map(*[x for i, r in enumerate(HOLDOUT_L2_GRID) for x in (F.lit(str(i)), F.lit(float(r)))])
    long = report.select(params[parts[0]].alias("param"), parts[1].alias("side"), "roc_auc")
    return long.groupBy("param").agg(
        F.max(F.when(F.col("side") == "train", F.col("roc_auc"))).alias("train_auc"),
        F.max(F.when(F.col("side") == "test", F.col("roc_auc"))).alias("test_auc"),
    )


def holdout_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the scores of both linear models rank pages of the training side and unseen ones."""
    rows = _training(spark, data_dir).withColumn("side", ft.holdout_side("page_id"))
    index = ft.fit_category_index(rows)
    train = rows.where("side = 'train'")
    feats = cut_lineage(ft.category_features(rows, index, ft.fit_standardizer(train)).select("side", "label", "features"))
    runs = {"logistic": Run(1.0, 0.0, LOGISTIC), "svm": Run(1.0, SVM_REG, HINGE)}
    fitted = _gd(feats.where("side = 'train'"), index.size + DIM, list(runs.values()), ITERATIONS)
    scores = F.array(*(F.struct(F.lit(name).alias("model"), linear.score(w[ITERATIONS]).alias("score")) for name, w in zip(runs, fitted)))
    scored = feats.select("side", "label", F.inline(scores))
    areas = metrics.ranking_areas(scored, ["model", "side"])
    return areas.select("model", "side", F.col("n").alias("n_pages"), "n_positive", "pr_auc", "roc_auc")


def _page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key``, ``label``, ``side`` and the ``tokens`` of title and body; unreadable JSON has none."""
    part = lambda name: word_tokens(F.coalesce(F.get_json_object("boilerplate", f"$.{name}"), F.lit("")))
    side = F.when(F.col("label").isNull(), "unlabelled").otherwise(ft.holdout_side("page_id"))
    return _pages(spark, data_dir).select(F.col("page_id").alias("key"), "label", side.alias("side"), F.concat(part("title"), part("body")).alias("tokens"))


def page_text_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the words of labelled pages which are evergreen, and score every page.

    Writes the ``model`` (a row for each word), the ``accuracy`` on both sides and the ``pages``
    with their scores under ``out_dir``; returns the pages.
    """
    out = out_dir or scratch_path(spark, "page-texts")
    texts = _page_texts(spark, data_dir)
    tokens = cut_lineage(texts.select("key", F.explode("tokens").alias("token")).groupBy("key", "token").agg(F.count("*").alias("n")))
    pages = cut_lineage(texts.select("key", "label", "side", F.size("tokens").cast("long").alias("n_tokens")))
    taught = pages.where("side = 'train'").select("key", "label")
    model = save(bayes.word_model(tokens, taught), f"{out}/model")
    good, bad = taught.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    score = F.lit(math.log((good + 1) / (bad + 1))) + F.coalesce("evidence", F.lit(0.0))
    scored = pages.join(bayes.word_scores(tokens, model), "key", "left").withColumn("score", score)
    judged = scored.select(F.col("key").alias("page_id"), "side", "n_tokens", "score", (F.col("score") > 0).cast("double").alias("prediction"), "label")
    judged = cut_lineage(judged)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    save(judged.where("label is not null").groupBy("side").agg(F.count("*").alias("n"), right.alias("accuracy")), f"{out}/accuracy")
    return save(judged.drop("label"), f"{out}/pages")


def page_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each page apart: frequent on the page, rare among all pages."""
    texts = _page_texts(spark, data_dir)
    tokens = cut_lineage(texts.select("key", F.explode("tokens").alias("token")).groupBy("key", "token").agg(F.count("*").alias("n")))
    spread = tokens.groupBy("token").agg(F.count("*").alias("df"))
    total = _pages(spark, data_dir).agg(F.count("*")).scalar()
    scored = tokens.join(spread, "token").withColumn("score", F.col("n") * F.ln(total / F.col("df"))).where("score > 0")
    top = top_k_per_group(scored, ["key"], [F.desc(F.round("score", 9)), F.asc("token")], k)
    return top.select(F.col("key").alias("page_id"), "rank", "token", "n", "score")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, PR and ROC area of logistic, SVM, naive Bayes and tree on raw training rows."""
    return compare_models(prepare(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic on standardized, logistic on category + standardized, Bayes on category only."""
    return compare_feature_sets(prepare(spark, data_dir))


def sweep_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of category + standardized logistic for 1, 5, 10 and 50 iterations."""
    return iterations_sweep(prepare(spark, data_dir))


def sweep_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of category + standardized logistic for five step sizes."""
    return step_size_sweep(prepare(spark, data_dir))


def sweep_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of category + standardized logistic for five L2 strengths."""
    return l2_sweep(prepare(spark, data_dir))


def sweep_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy and ROC area of trees on raw features for each depth and impurity."""
    return tree_sweep(prepare(spark, data_dir))


def sweep_bayes_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of naive Bayes on the category block for five smoothing values."""
    return smoothing_sweep(prepare(spark, data_dir))


def holdout_l2_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 60% side for five L2 strengths; ROC area on the train and test sides."""
    return holdout_sweep(prepare(spark, data_dir))


def page_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full classifier study as one long table: experiment, setting, accuracy, pr_auc, roc_auc.

    The pages are parsed and featurized once; every experiment reads the same checkpointed
    tables.
    """
    p = prepare(spark, data_dir)
    d = "double"
    none = F.lit(None).cast(d)
    parts = [
        compare_models(p).select(F.lit("models").alias("experiment"), F.col("model").alias("setting"), "accuracy", "pr_auc", "roc_auc"),
        compare_feature_sets(p).select(F.lit("feature_sets").alias("experiment"), F.col("feature_set").alias("setting"), "accuracy", "pr_auc", "roc_auc"),
    ]
    for name, fn in (("iterations", iterations_sweep), ("step_size", step_size_sweep), ("l2", l2_sweep), ("bayes_smoothing", smoothing_sweep)):
        parts.append(fn(p).select(F.lit(name).alias("experiment"), F.col("param").cast("string").alias("setting"), none.alias("accuracy"), none.alias("pr_auc"), "roc_auc"))
    trees = tree_sweep(p)
    parts.append(trees.select(F.lit("tree_depth").alias("experiment"), F.concat_ws(":", "impurity", F.col("depth").cast("string")).alias("setting"), "accuracy", none.alias("pr_auc"), "roc_auc"))
    hold = holdout_sweep(p)
    for side in ("train", "test"):
        parts.append(hold.select(F.lit(f"holdout_l2_{side}").alias("experiment"), F.col("param").cast("string").alias("setting"), none.alias("accuracy"), none.alias("pr_auc"), F.col(f"{side}_auc").alias("roc_auc")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _gradient_descent_sql(iterations: int, step: float, reg: float, loss: str) -> str:
    """DuckDB CTEs of full-batch gradient descent on raw features, one per iteration.

    Each step averages the per-row gradient over the training pages, applies the L2-shrunk
    update with rate step / sqrt(t), and from the second step freezes the weights once the
    change is below 0.001 x max(|w|, 1).
    """
    parts = [
        """p AS (
  SELECT label::DOUBLE AS y,
         list_transform(raw_features, lambda x: CASE WHEN replace(x, '"', '') = '?' THEN 0.0::DOUBLE
                                                     ELSE CAST(replace(x, '"', '') AS DOUBLE) END) AS x
  FROM web_pages WHERE len(raw_features) = 22 AND label IS NOT NULL
)""",
        "w0 AS (SELECT list_transform(range(22), lambda j: 0.0::DOUBLE) AS w, false AS stopped)",
    ]
    if loss == LOGISTIC:
        mult = "(1.0 / (1.0 + exp(-list_dot_product(p.x, w.w))) - p.y)"
    else:
        mult = "(CASE WHEN (2.0 * p.y - 1.0) * list_dot_product(p.x, w.w) < 1.0 THEN -(2.0 * p.y - 1.0) ELSE 0.0 END)"
    for t in range(1, iterations + 1):
        eta = f"({step!r}::DOUBLE / sqrt({t}))"
        parts.append(
            f"g{t} AS (SELECT list(g ORDER BY pos) AS g FROM (SELECT r.pos, avg({mult} * p.x[r.pos]) AS g "
            f"FROM p, w{t - 1} w, range(1, 23) r(pos) GROUP BY r.pos))"
        )
        new = f"list_transform(range(1, 23), lambda j: w.w[j] * (1.0 - {eta} * {reg!r}) - {eta} * g.g[j])"
        parts.append(f"n{t} AS (SELECT w.w AS old, {new} AS new, w.stopped FROM w{t - 1} w, g{t} g)")
        stop = "false"
        if t >= 2:
            stop = (
                "sqrt(list_sum(list_transform(range(1, 23), lambda j: (new[j] - old[j]) ^ 2))) < "
                "0.001 * greatest(sqrt(list_sum(list_transform(new, lambda v: v * v))), 1.0)"
            )
        parts.append(f"w{t} AS (SELECT CASE WHEN stopped THEN old ELSE new END AS w, stopped OR ({stop}) AS stopped FROM n{t})")
    # the final weights are the CTE ``w_final``
    parts.append(f"w_final AS (SELECT w FROM w{iterations})")
    return "WITH " + ",\n".join(parts) + "\n"


_LOGISTIC_CTES = _gradient_descent_sql(ITERATIONS, 1.0, 0.0, LOGISTIC)

LOGISTIC_GD_WEIGHTS_SQL = (
    _LOGISTIC_CTES + "SELECT (r.pos - 1)::INT AS pos, w.w[r.pos] AS weight FROM w_final w, range(1, 23) r(pos)\n"
)

_LOGISTIC_CONFUSION = (
    _LOGISTIC_CTES
    + """, pred AS (SELECT p.y, CASE WHEN list_dot_product(p.x, w.w) > 0 THEN 1.0 ELSE 0.0 END AS yhat FROM p, w_final w),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1)::BIGINT AS tp, count(*) FILTER (WHERE y <> 1 AND yhat = 1)::BIGINT AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0)::BIGINT AS fn, count(*) FILTER (WHERE y <> 1 AND yhat = 0)::BIGINT AS tn
      FROM pred)
"""
)

CLASSIFIER_ACCURACY_SQL = (
    _LOGISTIC_CONFUSION
    + "SELECT tp + tn AS correct, tp + fp + fn + tn AS n, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy FROM c\n"
)

BINARY_ROC_AUC_SQL = (
    _LOGISTIC_CONFUSION
    + "SELECT tp, fp, fn, tn, CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN (tp / (tp + fn) + tn / (fp + tn)) / 2 END AS roc_auc FROM c\n"
)

BINARY_PR_AUC_SQL = (
    _LOGISTIC_CONFUSION
    + """SELECT CASE WHEN tp + fn = 0 THEN NULL ELSE
         (CASE WHEN tp + fp > 0 THEN (tp / (tp + fn)) * (1.0 + tp / (tp + fp)) / 2 ELSE 0.0 END)
         + (CASE WHEN fn + tn > 0 THEN (1.0 - CASE WHEN tp + fp > 0 THEN tp / (tp + fn) ELSE 0.0 END)
                 * ((CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END) + (tp + fn) / (tp + fp + fn + tn)) / 2
            ELSE 0.0 END) END AS pr_auc
FROM c
"""
)

SCORE_UNLABELLED_PAGES_SQL = (
    _LOGISTIC_CTES
    + """, u AS (
  SELECT page_id,
         list_transform(raw_features, lambda x: CASE WHEN replace(x, '"', '') = '?' THEN 0.0::DOUBLE
                                                     ELSE CAST(replace(x, '"', '') AS DOUBLE) END) AS x
  FROM web_pages WHERE len(raw_features) = 22 AND label IS NULL
)
SELECT u.page_id, list_dot_product(u.x, w.w) AS score, CASE WHEN list_dot_product(u.x, w.w) > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM u, w_final w
"""
)

SVM_GD_WEIGHTS_SQL = (
    _gradient_descent_sql(ITERATIONS, 1.0, SVM_REG, HINGE)
    + "SELECT (r.pos - 1)::INT AS pos, w.w[r.pos] AS weight FROM w_final w, range(1, 23) r(pos)\n"
)


def _gd_chain(name: str, data: str, iterations: int, step: float, reg: float) -> list[str]:
    """Logistic gradient-descent CTEs over table ``data`` (columns x list, y), any vector length.

    The weights after iteration t are ``{name}_w{t}``.
    """
    mult = "(1.0 / (1.0 + exp(-list_dot_product(d.x, w.w))) - d.y)"
    out = [f"{name}_w0 AS (SELECT list_transform(range((SELECT max(len(x)) FROM {data})), lambda j: 0.0::DOUBLE) AS w, false AS stopped)"]
    for t in range(1, iterations + 1):
        eta = f"({step!r}::DOUBLE / sqrt({t}))"
        out.append(
            f"{name}_g{t} AS (SELECT list(g ORDER BY pos) AS g FROM (SELECT r.pos, avg({mult} * d.x[r.pos]) AS g "
            f"FROM {data} d, {name}_w{t - 1} w, range(1, (SELECT max(len(x)) FROM {data}) + 1) r(pos) GROUP BY r.pos))"
        )
        new = f"list_transform(range(1, len(w.w) + 1), lambda j: w.w[j] * (1.0 - {eta} * {reg!r}) - {eta} * g.g[j])"
        out.append(f"{name}_n{t} AS (SELECT w.w AS old, {new} AS new, w.stopped FROM {name}_w{t - 1} w, {name}_g{t} g)")
        stop = "false"
        if t >= 2:
            stop = (
                "sqrt(list_sum(list_transform(range(1, len(new) + 1), lambda j: (new[j] - old[j]) ^ 2))) < "
                "0.001 * greatest(sqrt(list_sum(list_transform(new, lambda v: v * v))), 1.0)"
            )
        out.append(
            f"{name}_w{t} AS (SELECT CASE WHEN stopped THEN old ELSE new END AS w, stopped OR ({stop}) AS stopped FROM {name}_n{t})"
        )
    return out


_CATEGORY_DATA = """t AS (SELECT * FROM p WHERE label IS NOT NULL),
e AS (SELECT pos, features[pos] AS v FROM t, range(1, 23) r(pos)),
st AS (SELECT list(mean ORDER BY pos) AS m, list(sd ORDER BY pos) AS s
       FROM (SELECT pos, avg(v) AS mean, stddev_samp(v) AS sd FROM e GROUP BY pos)),
cats AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS idx FROM (SELECT DISTINCT category FROM t)),
k AS (SELECT count(*) AS k FROM cats),
cf AS (SELECT t.label AS y,
              list_transform(range((SELECT k FROM k)), lambda j: CASE WHEN j = cats.idx THEN 1.0 ELSE 0.0 END) AS cat,
              list_transform(range(1, 23), lambda j: CASE WHEN st.s[j] IS NULL OR st.s[j] = 0 THEN 0.0
                                                        ELSE (t.features[j] - st.m[j]) / st.s[j] END) AS scaled
       FROM t JOIN cats USING (category), st),
both_x AS (SELECT list_concat(cat, scaled) AS x, y FROM cf)"""


def _roc_of(weights_cte: str, data: str) -> str:
    pred = f"CASE WHEN list_dot_product(d.x, w.w) > 0 THEN 1.0 ELSE 0.0 END"
    return (
        f"(SELECT ((count(*) FILTER (WHERE d.y = 1 AND {pred} = 1))::DOUBLE / count(*) FILTER (WHERE d.y = 1) "
        f"+ (count(*) FILTER (WHERE d.y <> 1 AND {pred} = 0))::DOUBLE / count(*) FILTER (WHERE d.y <> 1)) / 2 "
        f"FROM {data} d, {weights_cte} w)"
    )


def _sweep_sql(runs: list[tuple[float, int, float, float]]) -> str:
    """ROC areas of logistic runs (param, iterations, step, reg) on category + scaled features."""
    ctes = [_PARSED.strip(), _CATEGORY_DATA]
    selects = []
    for i, (param, iters, step, reg) in enumerate(runs):
        ctes += _gd_chain(f"r{i}", "both_x", iters, step, reg)
        selects.append(f"SELECT {param!r}::DOUBLE AS param, {_roc_of(f'r{i}_w{iters}', 'both_x')} AS roc_auc")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects) + "\n"


SWEEP_STEP_SIZE_SQL = _sweep_sql([(s, ITERATIONS, s, 0.0) for s in STEP_GRID])

SWEEP_L2_SQL = _sweep_sql([(r, ITERATIONS, 1.0, r) for r in L2_GRID])

SWEEP_ITERATIONS_SQL = _sweep_sql([(float(t), t, 1.0, 0.0) for t in ITERATION_GRID])


def _nb_predictions_sql(name: str, data: str, smoothing: float) -> list[str]:
    """CTEs of multinomial naive Bayes on table ``data`` (x list, y); ``{name}_pred`` holds (y, yhat).

    Ties between class scores go to the smaller label.
    """
    lam = f"{smoothing!r}::DOUBLE"
    return [
        f"{name}_cls AS (SELECT y AS label, count(*) AS n_c FROM {data} GROUP BY y)",
        f"{name}_tot AS (SELECT count(*) AS n, count(DISTINCT y) AS c, max(len(x)) AS d FROM {data})",
        f"{name}_sums AS (SELECT d.y AS label, r.pos, sum(d.x[r.pos]) AS s FROM {data} d, "
        f"range(1, (SELECT d FROM {name}_tot) + 1) r(pos) GROUP BY d.y, r.pos)",
        f"{name}_model AS (SELECT c.label, ln((c.n_c + {lam}) / (t.n + t.c * {lam})) AS lp, "
        f"list(ln((m.s + {lam}) / (tot_s.sc + t.d * {lam})) ORDER BY m.pos) AS ll "
        f"FROM {name}_cls c JOIN {name}_sums m USING (label) "
        f"JOIN (SELECT label, sum(s) AS sc FROM {name}_sums GROUP BY label) tot_s USING (label), {name}_tot t "
        f"GROUP BY c.label, c.n_c, t.n, t.c, t.d, tot_s.sc)",
        f"{name}_scores AS (SELECT row_number() OVER () AS rid, d.y, d.x FROM {data} d)",
        f"{name}_pred AS (SELECT y, arg_max(label, (score, -label)) AS yhat FROM ("
        f"SELECT s.rid, s.y, m.label, m.lp + list_dot_product(s.x, m.ll) AS score FROM {name}_scores s, {name}_model m) "
        f"GROUP BY rid, y)",
    ]


def _metrics_sql(pred: str) -> str:
    """accuracy, pr_auc (curve from precision 1) and roc_auc of table ``pred`` (y, yhat)."""
    return f"""(SELECT CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
        CASE WHEN tp + fn = 0 THEN NULL ELSE
             (CASE WHEN tp + fp > 0 THEN (tp / (tp + fn)) * (1.0 + tp / (tp + fp)) / 2 ELSE 0.0 END)
             + (CASE WHEN fn + tn > 0 THEN (1.0 - CASE WHEN tp + fp > 0 THEN tp / (tp + fn) ELSE 0.0 END)
                     * ((CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END) + (tp + fn) / n) / 2
                ELSE 0.0 END) END AS pr_auc,
        CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN (tp / (tp + fn) + tn / (fp + tn)) / 2 END AS roc_auc
      FROM (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y <> 1 AND yhat = 1)::DOUBLE AS fp,
                   count(*) FILTER (WHERE y = 1 AND yhat = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y <> 1 AND yhat = 0)::DOUBLE AS tn,
                   count(*)::DOUBLE AS n FROM {pred}))"""


def _feature_set_comparison_sql() -> str:
    ctes = [_PARSED.strip(), _CATEGORY_DATA, "scaled_x AS (SELECT scaled AS x, y FROM cf)", "cat_x AS (SELECT cat AS x, y FROM cf)"]
    ctes += _gd_chain("sc", "scaled_x", ITERATIONS, 1.0, 0.0) + _gd_chain("bo", "both_x", ITERATIONS, 1.0, 0.0)
    ctes += _nb_predictions_sql("nb", "cat_x", 1.0)
    ctes.append(f"sc_pred AS (SELECT d.y, CASE WHEN list_dot_product(d.x, w.w) > 0 THEN 1.0 ELSE 0.0 END AS yhat FROM scaled_x d, sc_w{ITERATIONS} w)")
    ctes.append(f"bo_pred AS (SELECT d.y, CASE WHEN list_dot_product(d.x, w.w) > 0 THEN 1.0 ELSE 0.0 END AS yhat FROM both_x d, bo_w{ITERATIONS} w)")
    rows = [f"SELECT '{label}' AS feature_set, * FROM {_metrics_sql(pred)}" for label, pred in (("scaled", "sc_pred"), ("scaled_category", "bo_pred"), ("category_only", "nb_pred"))]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(rows) + "\n"


FEATURE_SET_COMPARISON_SQL = _feature_set_comparison_sql()


def _smoothing_sweep_sql() -> str:
    ctes = [_PARSED.strip(), _CATEGORY_DATA, "cat_x AS (SELECT cat AS x, y FROM cf)"]
    rows = []
    for i, lam in enumerate(SMOOTHING_GRID):
        ctes += _nb_predictions_sql(f"nb{i}", "cat_x", lam)
        rows.append(f"SELECT {lam!r}::DOUBLE AS param, roc_auc FROM {_metrics_sql(f'nb{i}_pred')}")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(rows) + "\n"


SWEEP_BAYES_SMOOTHING_SQL = _smoothing_sweep_sql()

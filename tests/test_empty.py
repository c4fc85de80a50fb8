"""Jobs over empty tables return empty (or NULL) results instead of failing."""

import os

import pytest

from marquee.plans import pages, recommender, shop, text, viewing
from tests.conftest import data_root

TABLES = ("film_ratings", "viewers", "films", "shop_purchases", "web_pages", "corpus_lines")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root(), "odd", f"{t}.parquet")).limit(0).write.parquet(str(d / f"{t}.parquet"))
    return str(d)


@pytest.mark.parametrize(
    "job",
    [
        recommender.train_rating_factors,
        recommender.recommend_all_viewers,
        recommender.model_rating_error,
        pages.decision_tree_model,
        pages.sweep_tree_depth,
        pages.logistic_gd_weights,
        shop.purchase_report,
        text.word_count,
        viewing.viewer_rating_sessions,
        viewing.sample_ratings_per_film,
    ],
)
def test_job_on_empty_tables(spark, empty, job):
    job(spark, empty).collect()

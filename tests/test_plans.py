"""Properties of the physical plans that the jobs rely on at scale."""

import os

from marquee.plans import recommender, shop, viewing
from tests.conftest import data_root

DATA = os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_viewer_limits_before_the_shuffle(spark):
    p = plan(viewing.top_rated_by_viewer(spark, DATA))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns_and_push_filters(spark):
    p = plan(shop.top_products(spark, DATA))
    assert "ReadSchema: struct<product:string>" in p
    p = plan(viewing.rating_stats(spark, DATA))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in p


def test_current_ratings_combine_before_shuffling(spark):
    p = plan(viewing.genre_rating_summary(spark, DATA))
    assert "partial_max(struct(epoch_s" in p
    assert "partial_count(1)" in p


def test_no_cartesian_products(spark):
    for df in (
        recommender.film_cosine_neighbours(spark, DATA),
        viewing.viewer_rating_sessions(spark, DATA),
        viewing.rating_activity_means(spark, DATA),
        shop.purchase_report(spark, DATA),
    ):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p

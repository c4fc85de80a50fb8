from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.values import parse_price
from marquee.operators import shop
from marquee.plans import shop as shop_plans
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

SCHEMA = "buyer string, product string, price string"


def test_purchase_report_small_case(spark):
    df = spark.createDataFrame(
        [("ann", "mug", "4.50"), ("ann", "pen", "1.25"), ("bo", "mug", "4.50"), ("cy", "ink", "7.00")], SCHEMA
    )
    r = shop.purchase_report(df).first()
    assert (r.purchases, r.buyers, r.revenue, r.invalid_prices, r.top_product, r.top_count) == (
        4, 3, Decimal("17.25"), 0, "mug", 2
    )


def test_purchase_report_dirty_and_empty(spark):
    # made-up purchase rows with the kinds of damage the log shows
    rows = [
        ("Ann ", "mug", " 4.50 "),
        ("ann", "mug", "$4.50"),
        ("bo", "pen", "-1.25"),
        ("bo", "pen", "N/A"),
        ("cy", "ink", None),
        ("cy", "ink", "3,10"),
        ("dee", "ink", "7.5"),
        ("dee", "box", ""),
    ]
    r = shop.purchase_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert r.purchases == 8
    assert r.buyers == 4
    assert r.revenue == Decimal("10.75")
    assert r.invalid_prices == 5
    assert (r.top_product, r.top_count) == ("ink", 3)
    empty = shop.purchase_report(spark.createDataFrame([], SCHEMA)).first()
    assert tuple(empty) == (0, 0, Decimal("0.00"), 0, None, 0)


@pytest.mark.parametrize(
    "text,expected",
    [("12.34", "12.34"), (" 7 ", "7.00"), ("-0.5", "-0.50"), ("1.234", None), ("$1", None), ("1,5", None), ("", None), (None, None), ("99999999999999999999", None)],
)
def test_parse_price(spark, text, expected):
    v = spark.createDataFrame([(text,)], "p string").select(parse_price("p")).first()[0]
    assert v == (None if expected is None else Decimal(expected))


def test_ingest_purchases_partitions_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/shop_purchases.parquet")
    good = shop.typed_purchases(raw).count()
    bad = shop.quarantined_purchases(raw).count()
    assert good + bad == raw.count()
    assert dict(shop.typed_purchases(raw).dtypes)["price"] == "decimal(18,2)"


@pytest.mark.parametrize("name", ["purchase_report", "top_products", "product_revenue"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_queries_match_sql(spark, name, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    sql = {"purchase_report": shop_plans.PURCHASE_REPORT_SQL, "top_products": shop_plans.TOP_PRODUCTS_SQL, "product_revenue": shop_plans.PRODUCT_REVENUE_SQL}[name]
    assert_same_rows(rows_of(getattr(shop_plans, name)(spark, d)), sql_rows(duck(d), sql))


def test_buyer_spend_ranking(spark):
    rows = [("a", "x", "5.00"), ("A ", "y", "1.00"), ("b", "x", "6.00"), ("c", "x", "-2.00"), ("c", "y", "bad")]
    out = shop.buyer_spend_ranking(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert [(r.rank, r.buyer, r.purchases, r.spend) for r in out] == [(1, "a", 2, Decimal("6.00")), (2, "b", 1, Decimal("6.00"))]


def test_approx_distinct_buyers_is_close(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/shop_purchases.parquet")
    est = {r.product: r.buyers for r in shop.approx_distinct_buyers(raw).collect()}
    exact = {r.product: r.n for r in raw.groupBy("product").agg(F.count_distinct(shop.buyer_key()).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(est[p] - n) <= max(0.05 * n, 2)

"""Jobs over the purchase log (``shop_purchases``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import shop
from marquee.session import scratch_path
from marquee.sources import load
from marquee.sources.snapshots import save

# DuckDB SQL stating what the shop jobs return; the tests compare the jobs with it.
PURCHASE_REPORT_SQL = """
WITH p AS (
  SELECT buyer, product,
         CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) END AS amount
  FROM shop_purchases
), best AS (
  SELECT product, count(*) AS n FROM shop_purchases GROUP BY product
  ORDER BY n DESC, product ASC LIMIT 1
)
SELECT count(*)::BIGINT AS purchases,
       count(DISTINCT lower(regexp_replace(buyer, '^\\s+|\\s+$', '', 'g')))::BIGINT AS buyers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS invalid_prices,
       (SELECT product FROM best) AS top_product,
       coalesce((SELECT n FROM best), 0)::BIGINT AS top_count
FROM p
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, product) AS INT) AS rank, product, n
FROM (SELECT product, count(*)::BIGINT AS n FROM shop_purchases GROUP BY product)
QUALIFY rank <= 10
"""

PRODUCT_REVENUE_SQL = """
WITH p AS (
  SELECT product,
         CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) END AS amount
  FROM shop_purchases
)
SELECT product, count(*)::BIGINT AS purchases, count(amount)::BIGINT AS priced,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN count(amount) > 0
            THEN CAST(round(CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) / count(amount), 2) AS DECIMAL(28,2)) END AS mean_price
FROM p GROUP BY product
"""


BUYER_SPEND_RANKING_SQL = """
WITH p AS (
  SELECT lower(regexp_replace(buyer, '^\\s+|\\s+$', '', 'g')) AS buyer,
         CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) END AS amount
  FROM shop_purchases
), s AS (
  SELECT buyer, count(*)::BIGINT AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS spend FROM p GROUP BY buyer
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, buyer) AS INT) AS rank, buyer, purchases, spend FROM s QUALIFY rank <= 100
"""

INGEST_PURCHASES_SQL = """
SELECT lower(regexp_replace(buyer, '^\\s+|\\s+$', '', 'g')) AS buyer, product,
       TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) AS price
FROM shop_purchases
WHERE regexp_full_match(trim(price, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') AND TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT lower(regexp_replace(buyer, '^\\s+|\\s+$', '', 'g')) AS buyer, product FROM shop_purchases),
n AS (SELECT product, count(*) AS n FROM o GROUP BY product),
p AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers
      FROM o a JOIN o b ON a.buyer = b.buyer AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, buyers, x.n AS buyers_a, y.n AS buyers_b,
       buyers * (SELECT count(DISTINCT buyer) FROM o) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b
"""


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report: purchases, distinct buyers, revenue, invalid prices and the best seller."""
    return shop.purchase_report(load(spark, data_dir, "shop_purchases"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most purchased products."""
    return shop.top_products(load(spark, data_dir, "shop_purchases"), 10)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, priced purchases, revenue and mean price per product."""
    return shop.product_revenue(load(spark, data_dir, "shop_purchases"))


def buyer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred buyers who spent most."""
    return shop.buyer_spend_ranking(load(spark, data_dir, "shop_purchases"), 100)


def approx_distinct_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++)."""
    return shop.approx_distinct_buyers(load(spark, data_dir, "shop_purchases"))


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases with a decimal price (rows with unreadable prices left out)."""
    return shop.typed_purchases(load(spark, data_dir, "shop_purchases"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers bought both of two products, and how far that exceeds chance."""
    return shop.bought_together(load(spark, data_dir, "shop_purchases"))


def write_ingested_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed purchases to ``out_dir/purchases``, after unreadable rows to ``out_dir/purchases_quarantine``."""
    out = out_dir or scratch_path(spark, "purchases")
    raw = load(spark, data_dir, "shop_purchases")
    save(shop.quarantined_purchases(raw), f"{out}/purchases_quarantine")
    return save(shop.typed_purchases(raw), f"{out}/purchases")

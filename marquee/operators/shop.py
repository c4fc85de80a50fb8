"""The purchase log: typed purchases, the purchase report, product and buyer rollups.

Prices arrive as text.  A price is read only when it matches ``PRICE_PATTERN`` after trimming
spaces; everything else (NULL, 'N/A', '$' signs, decimal commas) is an invalid price, which
still counts as a purchase but adds nothing to revenue.  Money is summed as decimals so totals
do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import strip_ws
from marquee.functions.values import parse_price
from marquee.session import cut_lineage

REVENUE_TYPE = T.DecimalType(28, 2)


def buyer_key(col="buyer"):
    """Buyer handle with surrounding white space removed and lower-cased."""
    return F.lower(strip_ws(col))


def with_price(purchases: DataFrame) -> DataFrame:
    """Adds ``amount``: the parsed decimal(18,2) price, NULL when invalid."""
    return purchases.withColumn("amount", parse_price("price"))


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """Rows with a valid price: normalized buyer, product as given, decimal price."""
    p = with_price(purchases)
    return p.filter(F.col("amount").isNotNull()).select(
        buyer_key().alias("buyer"), "product", F.col("amount").alias("price")
    )


def quarantined_purchases(purchases: DataFrame) -> DataFrame:
    """Rows whose price is NULL or unreadable, with their raw values."""
    p = with_price(purchases)
    return p.filter(F.col("amount").isNull()).select("buyer", "product", "price")


def product_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product").agg(F.count(F.lit(1)).alias("n"))


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased products: rank, product, n (ties by product)."""
    top = product_counts(purchases).orderBy(F.desc("n"), F.asc("product")).limit(k)
    # k rows after the limit: numbering them in one partition is bounded work
    w = Window.orderBy(F.desc("n"), F.asc("product"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product", "n")


def purchase_report(purchases: DataFrame) -> DataFrame:
    """One row: purchases, buyers, revenue, invalid_prices, top_product, top_count.

    One aggregate over the log plus the best seller as a scalar subquery (a top-1 over the
    per-product counts), so no join is needed to put them in one row.
    """
    p = with_price(purchases)
    best = product_counts(purchases).orderBy(F.desc("n"), F.asc("product")).limit(1)
    best_row = best.select(F.struct("product", "n").alias("b")).scalar()
    report = p.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct(buyer_key()).alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("invalid_prices"),
    )
    return report.withColumn("b", best_row).select(
        "purchases",
        "buyers",
        "revenue",
        "invalid_prices",
        F.col("b.product").alias("top_product"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("top_count"),
    )


def product_revenue(purchases: DataFrame) -> DataFrame:
    """Per product: purchases, priced, revenue (0.00 if none), mean_price (half up, 2 places)."""
    p = with_price(purchases)
    agg = p.groupBy("product").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("amount").alias("priced"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )
    mean = F.when(F.col("priced") > 0, F.round(F.col("revenue") / F.col("priced"), 2))
    return agg.withColumn("mean_price", mean.cast(REVENUE_TYPE))


def buyer_spend_ranking(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The k buyers with the highest spend (refunds subtract), with their purchase counts."""
    p = with_price(purchases).withColumn("buyer", buyer_key())
    spend = p.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("spend"),
    )
    top = spend.orderBy(F.desc("spend"), F.asc("buyer")).limit(k)
    w = Window.orderBy(F.desc("spend"), F.asc("buyer"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "buyer", "purchases", "spend")


def approx_distinct_buyers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product, a HyperLogLog++ estimate of its distinct normalized buyers."""
    return purchases.groupBy("product").agg(F.approx_count_distinct(buyer_key(), rsd).alias("buyers"))


# Products of one buyer that meet all others of that buyer in one piece.
BASKET_PIECE = 64


def bought_together(purchases: DataFrame) -> DataFrame:
    """Product pairs with a common buyer: buyers of both, of each, and lift over chance.

    A buyer counts once for a product.  A basket of m products has m * (m - 1) / 2 pairs, so a
    large one is cut into pieces of ``BASKET_PIECE`` products, each joined to the whole basket on
    its own; pairs are summed before they are shuffled.
    """
    owned = cut_lineage(purchases.select(buyer_key().alias("buyer"), "product").distinct())
    sizes = owned.groupBy("buyer").agg(F.ceil(F.count("*") / BASKET_PIECE).cast("int").alias("pieces"))
    held = cut_lineage(owned.join(sizes, "buyer"))
    first = held.select("buyer", F.pmod(F.xxhash64("product"), F.col("pieces")).cast("int").alias("piece"), F.col("product").alias("product_a"))
    second = held.select("buyer", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.col("product").alias("product_b"))
    pairs = first.join(second, ["buyer", "piece"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("buyers"))
    each = owned.groupBy("product").agg(F.count("*").alias("n"))
    side = lambda letter: each.select(F.col("product").alias(f"product_{letter}"), F.col("n").alias(f"buyers_{letter}"))
    everyone = sizes.agg(F.count("*")).scalar()
    lift = F.col("buyers") * everyone / (F.col("buyers_a") * F.col("buyers_b"))
    counted = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    return counted.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))

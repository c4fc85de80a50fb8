"""Feature engineering for the labelled web pages.

Raw pages carry 22 quoted numeric strings.  ``parse_pages`` turns valid rows into
``features array<double>``; the fitted transforms below (standardizer, category index) are
fitted with one aggregate each, and only their small parameter vectors reach the driver, where
they become literal expressions that Spark evaluates inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import parse_features
from marquee.functions.vectors import l2_norm, one_hot
from marquee.operators.profile import dense_index

N_FEATURES = 22
# Seed of the hold-out rule and the share of pages it sends to training.
HOLDOUT_SEED = 123
# Pages whose hash prefix sorts below this go to training: 0x9999999a / 2**32 is 60%.
HOLDOUT_CUT = "9999999a"
# Most distinct values a category index (a fitted parameter kept on the driver) may hold.
MAX_CATEGORIES = 10_000


def check_pages(pages: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Pages with ``n_fields`` and ``valid`` (exactly ``n_features`` raw fields)."""
    n = F.size("raw_features")
    return pages.withColumn("n_fields", n).withColumn("valid", n == n_features)


def parse_pages(pages: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Valid pages: page_id, url, category, label (double, NULL when unlabelled), features."""
    checked = check_pages(pages, n_features).filter("valid")
    return checked.select(
        "page_id",
        "url",
        "category",
        F.col("label").cast("double").alias("label"),
        parse_features("raw_features").alias("features"),
    )


def quarantined_pages(pages: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Pages whose field count is not ``n_features``, with that count."""
    checked = check_pages(pages, n_features).filter(~F.col("valid"))
    return checked.select("page_id", "url", "category", "label", "raw_features", "n_fields")


def labelled(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("label").isNotNull())


def element(col: str, j: int) -> Column:
    return F.col(col).getItem(j)


def feature_summary(df: DataFrame, dim: int = N_FEATURES, col: str = "features") -> DataFrame:
    """Per position: mean, min, max, sample variance (NULL when n < 2) and non-zero count.

    One aggregate computes every statistic of every position; the wide row is then turned
    into one row per position.
    """
    aggs = []
    for j in range(dim):
        x = element(col, j)
        aggs.append(
            F.struct(
                F.lit(j).alias("pos"),
                F.avg(x).alias("mean"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.var_samp(x).alias("variance"),
                F.count_if(x != 0).alias("nonzeros"),
            ).alias(f"p{j}")
        )
    wide = df.agg(F.array(*aggs).alias("s"))
    return wide.select(F.inline("s"))


@dataclass(frozen=True)
class Standardizer:
    """Per-position mean and sample standard deviation; a zero or undefined stdev maps to 0."""

    means: tuple[float, ...]
    stdevs: tuple[float | None, ...]

    def column(self, col: str = "features") -> Column:
        out = []
        for j, (m, s) in enumerate(zip(self.means, self.stdevs)):
            if s is None or s == 0 or m is None:
                out.append(F.lit(0.0))
            else:
                out.append((element(col, j) - F.lit(m)) / F.lit(s))
        return F.array(*out)


def fit_standardizer(df: DataFrame, dim: int = N_FEATURES, col: str = "features") -> Standardizer:
    """Fit means and sample stdevs with one aggregate (2 x dim numbers reach the driver)."""
    aggs = []
    for j in range(dim):
        x = element(col, j)
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = df.agg(*aggs).first()
    return Standardizer(tuple(row[f"m{j}"] for j in range(dim)), tuple(row[f"s{j}"] for j in range(dim)))


def normalize(df: DataFrame, col: str = "features") -> DataFrame:
    """Adds ``norm`` (Euclidean) and ``unit`` (features / norm; a zero vector stays zero)."""
    norm = l2_norm(col)
    out = df.withColumn("norm", norm)
    unit = F.when(F.col("norm") == 0, F.col(col)).otherwise(F.transform(F.col(col), lambda x: x / F.col("norm")))
    return out.withColumn("unit", unit)


@dataclass(frozen=True)
class CategoryIndex:
    """Sorted distinct categories; ``index_column`` gives each row its 0-based category index."""

    categories: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.categories)

    def index_column(self, col: str = "category") -> Column:
        expr = None
        for i, c in enumerate(self.categories):
            cond = F.col(col) == F.lit(c)
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr if expr is not None else F.lit(None).cast("int")

    def one_hot_column(self, col: str = "category") -> Column:
        return one_hot(self.index_column(col), self.size)


def fit_category_index(df: DataFrame, col: str = "category", max_categories: int = MAX_CATEGORIES) -> CategoryIndex:
    """Distinct categories in code-point order.

    The index is a fitted model parameter written into expressions, so its values reach the
    driver; the number of distinct values is checked first (one aggregate) and more than
    ``max_categories`` is refused.  Use ``profile.dense_index`` for open vocabularies.
    """
    n = df.agg(F.count_distinct(F.col(col))).first()[0]
    if n > max_categories:
        raise ValueError(f"{col} has {n} distinct values; a category index holds at most {max_categories}")
    idx = dense_index(df, col).orderBy("idx").collect()
    return CategoryIndex(tuple(r[col] for r in idx))


def holdout_side(key: str, seed: int = HOLDOUT_SEED, cut: str = HOLDOUT_CUT) -> Column:
    """'train' or 'test' from the MD5 of '<seed>:<key>': a property of the row alone."""
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8)
    return F.when(h < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def split_cut(train_share: float) -> str:
    """The 8-hex-digit prefix below which a uniform MD5 prefix falls with ``train_share``."""
    return format(min(2**32 - 1, math.ceil(train_share * 2**32)), "08x")


def train_test_split(df: DataFrame, key: str, train_share: float = 0.6, seed: int = HOLDOUT_SEED) -> tuple[DataFrame, DataFrame]:
    """Repeatable (train, test) split by a hash of each row's key.

    Unlike ``randomSplit``, a row's side never depends on partitioning or on other rows.
    """
    side = holdout_side(key, seed, split_cut(train_share))
    tagged = df.withColumn("_side", side)
    return tagged.filter(F.col("_side") == "train").drop("_side"), tagged.filter(F.col("_side") == "test").drop("_side")


def category_features(df: DataFrame, index: CategoryIndex, scaler: Standardizer) -> DataFrame:
    """Adds category_idx and features = one-hot category block ++ standardized features."""
    return df.select(
        "*",
        index.index_column().alias("category_idx"),
    ).withColumn("features", F.concat(index.one_hot_column(), scaler.column("features")))

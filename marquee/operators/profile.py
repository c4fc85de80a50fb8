"""Profiling aggregates: counts, distinct counts, summary statistics, histograms, indexes.

Each statistic of one table is computed in a single ``agg`` so the table is scanned once;
aggregates are partial on the map side, so only one small row per task is shuffled.
One-row results from separate scans are combined with scalar subqueries, never joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage, parallelism


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per distinct value of ``col``, NULL as its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def distinct_nonempty(col) -> Column:
    """count(DISTINCT col) ignoring NULL and empty strings."""
    c = _c(col)
    return F.count_distinct(F.when(F.length(c) > 0, c))


def summary_stats(values: DataFrame, col: str) -> DataFrame:
    """One row: n, min, max, mean, exact median and population standard deviation.

    The exact median keeps the distinct values of a partition in its aggregation buffer,
    which suits low-cardinality columns such as ratings and years.
    """
    c = F.col(col)
    return values.agg(
        F.count(c).alias("n"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.avg(c.cast("double")).alias("mean"),
        F.median(c).cast("double").alias("median"),
        F.stddev_pop(c.cast("double")).alias("stdev"),
    )


def impute(df: DataFrame, col: str, strategy: str = "median") -> DataFrame:
    """Fill NULLs of ``col`` with its exact median or its mean over the non-null values.

    The statistic is a scalar subquery; for integer columns it is truncated toward zero.
    With no non-null values the column is left as it is.
    """
    c = F.col(col)
    stat = F.median(c) if strategy == "median" else F.avg(c) if strategy == "mean" else None
    if stat is None:
        raise ValueError(f"unknown strategy {strategy!r}")
    value = df.agg(stat.cast("double")).scalar()
    dtype = dict(df.dtypes)[col]
    fill = value.cast(dtype) if dtype in ("tinyint", "smallint", "int", "bigint") else value
    return df.withColumn(col, F.coalesce(c, fill))


def shares(counts: DataFrame, n: str = "n", name: str = "share") -> DataFrame:
    """Adds each row's share of the total of ``n`` (a scalar subquery over ``counts``)."""
    total = counts.agg(F.sum(n).alias("t")).scalar()
    return counts.withColumn(name, F.col(n) / total)


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width density histogram of a numeric column over [min, max].

    Bins 1..``bins`` each include their lower edge; the last also includes max.  When
    min = max the range widens to [min - 0.5, max + 0.5].  Empty bins are kept.  Output:
    bin, lo, hi, n, density with density = n / (total * width); no rows for no values.
    """
    x = F.col(col).cast("double")
    v = values.select(x.alias("x")).filter(F.col("x").isNotNull())
    stats = v.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("total"))
    stats = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        "total",
    )
    s = stats.select(F.struct("lo", "hi", "total").alias("s")).scalar()
    lo, hi, total = s.getField("lo"), s.getField("hi"), s.getField("total")
    width = (hi - lo) / F.lit(bins)

    def edge(b: Column) -> Column:
        return lo + (b - 1) * width

    first = F.least(F.greatest(F.floor((F.col("x") - lo) * F.lit(bins) / (hi - lo)) + 1, F.lit(1)), F.lit(bins))
    # fix the rare value that rounding puts one bin off its computed edges
    bin_ = (
        F.when((first > 1) & (F.col("x") < edge(first)), first - 1)
        .when((first < bins) & (F.col("x") >= edge(first + 1)), first + 1)
        .otherwise(first)
    )
    counts = v.groupBy(bin_.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.filter(F.col("total") > 0).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        F.when(F.col("bin") == bins, hi).otherwise(edge(F.col("bin") + 1)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out.withColumn("density", F.col("n") / (total * width))


def global_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in the global ``order`` (which should be unique).

    Distributed: rows are range-partitioned on the order and sorted within partitions; the
    position inside a partition comes from ``monotonically_increasing_id`` (partition number in
    the high bits, row number in the low 33), and each partition's offset is the running total
    of the sizes of the partitions before it -- a table with one row per partition.
    """
    n = partitions or parallelism(df.sparkSession)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__p", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    # one row per partition: a bounded broadcast
    out = tagged.join(F.broadcast(offsets), "__part").withColumn(name, F.col("__offset") + F.col("__p"))
    return out.drop("__mid", "__part", "__p", "__offset")


def dense_index(values: DataFrame, col: str, idx: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``col`` 0..V-1 in ascending order: (col, idx)."""
    distinct = values.select(F.col(col)).filter(F.col(col).isNotNull()).distinct()
    return global_position(distinct, [F.col(col)], idx, partitions).select(col, idx)


def running_sums(df: DataFrame, group: list[str], order: list[Column], sums: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``<name>_so_far`` for each of ``sums``: its total over the group's rows up to this one in ``order``.

    Distributed like ``global_position``: running totals inside each partition, plus the totals of
    the group in the partitions before, so one large group spreads over many tasks.
    """
    by = [F.col(g) for g in group] + order
    ordered = df.repartitionByRange(partitions or parallelism(df.sparkSession), *by).sortWithinPartitions(*by)
    rows = cut_lineage(ordered.withColumn("__at", F.monotonically_increasing_id())).withColumn("__part", F.shiftright("__at", 33))
    totals = rows.groupBy(*group, "__part").agg(*(F.sum(s).alias(f"__{s}") for s in sums))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__part", *(F.coalesce(F.sum(f"__{s}").over(before), F.lit(0)).alias(f"__{s}") for s in sums))
    here = Window.partitionBy(*group, "__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({f"{s}_so_far": F.sum(s).over(here) for s in sums}).join(offsets, [*group, "__part"])
    return local.select(*df.columns, *((F.col(f"{s}_so_far") + F.col(f"__{s}")).alias(f"{s}_so_far") for s in sums))

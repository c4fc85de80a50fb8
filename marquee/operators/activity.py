"""Rating-activity operators: rankings, rollups by genre and occupation, sessions, samples.

Hot keys are expected: one film can hold a large share of the log and viewer activity is
heavily skewed.  So rollups aggregate to one row per film (or per pair) *before* joining to
dimension tables, top-k per group relies on Spark's partial window group limit, and
sessionization and sampling work in bounded sub-groups rather than one group per viewer or
film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_timestamp
from marquee.operators.catalog import film_genres, occupation_key
from marquee.operators.ratings import PAIR, RATING_COLUMNS


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the shuffle, so
    each task forwards at most k rows per group and a hot group cannot flood one partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def utc_day(epoch_s) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def per_film_totals(current: DataFrame) -> DataFrame:
    """(film_id, n, total) of current ratings: one row per film before any join."""
    return current.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def genre_rating_summary(current: DataFrame, films: DataFrame) -> DataFrame:
    """Per genre: current ratings, films rated and mean rating (each distinct genre of a film counts)."""
    per_film = per_film_totals(current)
    g = film_genres(films)
    joined = per_film.join(g, "film_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_films"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def occupation_genre_affinity(current: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Per (occupation, genre): count and mean of current ratings; unknown occupations are NULL."""
    occ = viewers.select("viewer_id", occupation_key().alias("occupation"))
    with_occ = current.select("viewer_id", "film_id", "rating").join(occ, "viewer_id", "left")
    per = with_occ.groupBy("occupation", "film_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    joined = per.join(film_genres(films), "film_id")
    return joined.groupBy("occupation", "genre").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def rerating_changes(valid: DataFrame) -> DataFrame:
    """Pairs with two or more distinct valid rows: count, first and last rating, change."""
    order = F.struct("epoch_s", "arrived_at", "rating")
    agg = valid.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_events"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    return agg.filter(F.col("n_events") >= 2).select(
        *PAIR,
        "n_events",
        F.col("first.rating").alias("first_rating"),
        F.col("last.rating").alias("last_rating"),
        (F.col("last.rating") - F.col("first.rating")).alias("delta"),
    )


def daily_volume(valid: DataFrame) -> DataFrame:
    """Per UTC day: valid ratings, distinct viewers, distinct films."""
    return valid.groupBy(utc_day("epoch_s").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("viewer_id").alias("n_viewers"),
        F.count_distinct("film_id").alias("n_films"),
    )


def viewer_sessions(valid: DataFrame, gap_s: int = 1800, bucket_s: int = 86400) -> DataFrame:
    """Sessions of each viewer's ratings, split where the gap to the previous row exceeds gap_s.

    Work is done per (viewer, day bucket) so a very active viewer is spread over many small
    window partitions: the previous timestamp of a bucket's first row comes from the last
    timestamp of the viewer's previous non-empty bucket (a table with one row per viewer-day),
    and session numbers continue across buckets through per-bucket prefix counts.
    ``valid`` holds valid rating rows; exact repeats are dropped here first, with map-side
    partial de-duplication so copies of a row collapse before any shuffle.  The distinct rows
    are then hash partitioned once by (viewer, bucket), which the per-timestamp counts and the
    in-bucket window both reuse.
    Output: viewer_id, n_sessions, longest (rows in the biggest session), first_at, last_at.
    """
    rows = valid.select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)
    rows = rows.withColumn("bucket", F.floor(F.col("epoch_s") / bucket_s)).repartition("viewer_id", "bucket")
    stamps = rows.groupBy("viewer_id", "bucket", "epoch_s").agg(F.count(F.lit(1)).alias("rows"))
    in_bucket = Window.partitionBy("viewer_id", "bucket").orderBy("epoch_s")
    stamps = stamps.withColumn("prev_in", F.lag("epoch_s").over(in_bucket))

    buckets = stamps.groupBy("viewer_id", "bucket").agg(F.max("epoch_s").alias("last_in"))
    by_bucket = Window.partitionBy("viewer_id").orderBy("bucket")
    buckets = buckets.withColumn("prev_last", F.lag("last_in").over(by_bucket))

    s = stamps.join(buckets.select("viewer_id", "bucket", "prev_last"), ["viewer_id", "bucket"])
    prev = F.coalesce(F.col("prev_in"), F.col("prev_last"))
    s = s.withColumn("start", F.when(prev.isNull() | (F.col("epoch_s") - prev > gap_s), 1).otherwise(0))

    starts = s.groupBy("viewer_id", "bucket").agg(F.sum("start").alias("n_start"))
    before = Window.partitionBy("viewer_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("offset", F.coalesce(F.sum("n_start").over(before), F.lit(0)))
    run = Window.partitionBy("viewer_id", "bucket").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, 0)
    s = s.join(starts.select("viewer_id", "bucket", "offset"), ["viewer_id", "bucket"])
    s = s.withColumn("session", F.col("offset") + F.sum("start").over(run))

    sessions = s.groupBy("viewer_id", "session").agg(
        F.sum("rows").alias("rows"), F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi")
    )
    out = sessions.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.max("rows").alias("longest"),
        F.min("lo").alias("first_s"),
        F.max("hi").alias("last_s"),
    )
    return out.select(
        "viewer_id",
        "n_sessions",
        F.col("longest").cast("long").alias("longest"),
        utc_timestamp(F.col("first_s")).alias("first_at"),
        utc_timestamp(F.col("last_s")).alias("last_at"),
    )


def unit_hash(seed: int, cols: list[str]) -> Column:
    """A uniform number in [0, 1) from a row's values and a seed; same row, same number."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int, cols: list[str], sub_buckets: int = 64) -> DataFrame:
    """A repeatable sample of round(fraction * n) rows from every group of ``key``.

    Each row gets a seeded hash u in [0, 1); a group keeps its rows with the smallest u.
    Only rows below a per-group threshold a few standard deviations above the target are
    ranked, and they are ranked in ``sub_buckets`` slices of u per group with prefix counts,
    so a group holding a large share of the table never becomes one window partition.
    The result depends only on the rows and the seed, not on partitioning.
    """
    u = unit_hash(seed, cols)
    rows = df.select(*cols).withColumn("_u", u)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.round(F.col("_n") * F.lit(fraction)).cast("long")
    margin = F.lit(4.0) * F.sqrt(k.cast("double")) + F.lit(10.0)
    sizes = sizes.select(key, k.alias("_k"), F.least(F.lit(1.0), (k + margin) / F.col("_n")).alias("_t"))
    cand = rows.join(sizes, key).filter(F.col("_u") < F.col("_t"))
    cand = cand.withColumn("_sb", F.least(F.floor(F.col("_u") / F.col("_t") * sub_buckets), F.lit(sub_buckets - 1)))
    counts = cand.groupBy(key, "_sb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    ranked = cand.join(counts.select(key, "_sb", "_off"), [key, "_sb"])
    w = Window.partitionBy(key, "_sb").orderBy("_u", *cols)
    ranked = ranked.withColumn("_r", F.col("_off") + F.row_number().over(w))
    return ranked.filter(F.col("_r") <= F.col("_k")).select(*cols)


def film_leaderboard(current: DataFrame, films_parsed: DataFrame, min_count: int = 50, k: int = 20) -> DataFrame:
    """Best mean current rating among films with at least ``min_count`` ratings."""
    per = current.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    order = [F.desc("mean_rating"), F.desc("n"), F.asc("film_id")]
    top = per.filter(F.col("n") >= min_count).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    titles = films_parsed.select("film_id", "clean_title")
    return ranked.join(titles, "film_id", "left").select("rank", "film_id", "n", "mean_rating", "clean_title")


def log_head(ratings: DataFrame, n: int = 20) -> DataFrame:
    """First n rows of the log by arrival, then viewer, film, epoch and rating (NULLs first)."""
    order = [F.asc_nulls_first(c) for c in ["arrived_at", "viewer_id", "film_id", "epoch_s", "rating"]]
    head = ratings.select(*RATING_COLUMNS).orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "viewer_id",
        "film_id",
        "rating",
        "epoch_s",
        "arrived_at",
    )


def ratings_per_viewer(valid: DataFrame) -> DataFrame:
    return valid.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("n"))


def approx_quantiles(valid: DataFrame, key: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Per group: n and approximate 50th and 90th percentiles (values of the group)."""
    q = F.percentile_approx(F.col(col), [0.5, 0.9], accuracy)
    agg = valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(key, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


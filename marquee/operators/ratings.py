"""Cleaning of the rating log.

The log is the largest table: one row per rating event, with re-deliveries (exact repeats)
and re-ratings (same viewer and film, later time).  Three views of it are used everywhere:

* ``valid_ratings``  -- rows with a rating of 1..5, each distinct row once;
* ``current_ratings`` -- one row per (viewer, film): the latest valid rating;
* ``quarantine_ratings`` -- invalid rows with the first reason that applies.

Both reductions aggregate partially on the map side before their shuffle: copies of one row
collapse inside each task before de-duplication moves them, and a pair's events collapse to
one partial (latest, count) per task before the per-pair reduction.  So neither a row
re-delivered millions of times nor a pair rated millions of times makes one task large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import utc_timestamp

RATING_COLUMNS = ["viewer_id", "film_id", "rating", "epoch_s", "arrived_at"]
PAIR = ["viewer_id", "film_id"]


def is_valid_rating(col="rating") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.between(1, 5)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rows of the log with a rating of 1..5 (re-ratings kept, repeats once)."""
    return ratings.select(*RATING_COLUMNS).filter(is_valid_rating()).dropDuplicates(RATING_COLUMNS)


def latest_struct() -> Column:
    """Ordering of a pair's events: epoch_s, then arrived_at, then rating (greatest wins)."""
    return F.struct("epoch_s", "arrived_at", "rating")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (viewer_id, film_id) with a valid rating: the latest one.

    Columns: viewer_id, film_id, rating, epoch_s, arrived_at, rated_at, n_events, where
    n_events counts the pair's distinct valid rows.
    """
    valid = valid_ratings(ratings)
    latest = valid.groupBy(*PAIR).agg(F.max(latest_struct()).alias("m"), F.count(F.lit(1)).alias("n_events"))
    return latest.select(
        *PAIR,
        F.col("m.rating").alias("rating"),
        F.col("m.epoch_s").alias("epoch_s"),
        F.col("m.arrived_at").alias("arrived_at"),
        utc_timestamp(F.col("m.epoch_s")).alias("rated_at"),
        "n_events",
    )


def quarantine_reason(viewer_known: Column | None = None, film_known: Column | None = None) -> Column:
    """First failing check of a log row, or NULL for a valid row."""
    r = F.col("rating")
    reason = F.when(r.isNull(), F.lit("null_rating")).when(~r.between(1, 5), F.lit("rating_out_of_range"))
    if viewer_known is not None:
        reason = reason.when(~viewer_known, F.lit("unknown_viewer"))
    if film_known is not None:
        reason = reason.when(~film_known, F.lit("unknown_film"))
    return reason


def check_ratings(ratings: DataFrame, viewers: DataFrame | None = None, films: DataFrame | None = None) -> DataFrame:
    """The log with a ``reason`` column (NULL when valid), checking viewer and film ids when the tables are given.

    The id checks are left outer joins against the distinct keys of the dimension tables;
    adaptive execution broadcasts a key set when it is small at run time and otherwise
    shuffle-joins, splitting a skewed film's partition.
    """
    df = ratings.select(*RATING_COLUMNS)
    viewer_known = film_known = None
    if viewers is not None:
        vk = viewers.select(F.col("viewer_id").alias("_vk")).distinct()
        df = df.join(vk, df["viewer_id"] == vk["_vk"], "left")
        viewer_known = F.col("_vk").isNotNull()
    if films is not None:
        fk = films.select(F.col("film_id").alias("_fk")).distinct()
        df = df.join(fk, df["film_id"] == fk["_fk"], "left")
        film_known = F.col("_fk").isNotNull()
    out = df.withColumn("reason", quarantine_reason(viewer_known, film_known))
    return out.select(*RATING_COLUMNS, "reason")


def clean_ratings(checked: DataFrame) -> DataFrame:
    """Valid rows of ``check_ratings`` output, repeats once, with rated_at and is_late."""
    valid = checked.filter(F.col("reason").isNull()).select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)
    rated_at = utc_timestamp(F.col("epoch_s"))
    late = (F.unix_micros(F.col("arrived_at")) - F.col("epoch_s") * 1_000_000) > 3600 * 1_000_000
    return valid.select(*RATING_COLUMNS, rated_at.alias("rated_at"), late.alias("is_late"))


def quarantine_ratings(checked: DataFrame) -> DataFrame:
    """Invalid rows of ``check_ratings`` output, with their reason."""
    return checked.filter(F.col("reason").isNotNull())

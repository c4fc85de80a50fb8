"""What viewers like by genre: taste scores, shares of the genres watched, and segments of viewers."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.catalog import film_genres
from marquee.operators.profile import dense_index
from marquee.session import cut_lineage


def _dense(rows: DataFrame, key: str, size: int, value: Column) -> DataFrame:
    """``id`` and ``features``: one number per genre (column ``idx``), 0 where a ``key`` has no row."""
    held = rows.groupBy(F.col(key).alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("idx", value.cast("double")))).alias("_held"))
    each = F.transform(F.sequence(F.lit(0), F.lit(max(size, 1) - 1)), lambda i: F.coalesce(F.col("_held")[i.cast("long")], F.lit(0.0)))
    return held.select("id", each.alias("features"))


def _indexed_genres(films: DataFrame) -> tuple[DataFrame, int]:
    genres = film_genres(films)
    index = dense_index(genres, "genre")
    return cut_lineage(genres.join(index, "genre").select("film_id", "genre", "idx")), index.count()


def tastes(current: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Viewers and films as vectors whose product is ``scale`` times a viewer's mean taste for a film's genres.

    A taste is the sum of (rating - 3) over the viewer's films of that genre.  The scale is a common
    multiple of the films' genre counts, so products are whole numbers and equal means tie exactly.
    Films without a genre are left out; every viewer with a rating is there.
    """
    genres, size = _indexed_genres(films)
    counts = genres.groupBy("film_id").agg(F.count("*").alias("n"))
    scale = math.lcm(*(r.n for r in counts.select("n").distinct().collect())) if size else 1
    rated = current.select("viewer_id", "film_id", (F.col("rating") - 3).alias("liking"))
    found = rated.join(genres, "film_id").groupBy("viewer_id", "idx").agg(F.sum("liking").alias("taste"))
    known = _dense(found, "viewer_id", size, F.col("taste"))
    everyone = current.select(F.col("viewer_id").alias("id")).distinct()
    nothing = F.array_repeat(F.lit(0.0), F.lit(max(size, 1)))
    viewers = everyone.join(known, "id", "left").select("id", F.coalesce("features", nothing).alias("features"))
    return cut_lineage(viewers), cut_lineage(_dense(genres.join(counts, "film_id"), "film_id", size, F.lit(scale) / F.col("n"))), scale


def genre_shares(current: DataFrame, films: DataFrame) -> DataFrame:
    """``viewer_id``, ``n_films`` and ``features``: the share of each genre among those of the viewer's films.

    Viewers whose films have no genre are left out.
    """
    genres, size = _indexed_genres(films)
    watched = current.select("viewer_id", "film_id")
    found = watched.join(genres, "film_id").groupBy("viewer_id", "idx").agg(F.count("*").alias("n"))
    dense = _dense(found, "viewer_id", size, F.col("n")).withColumn("_total", F.aggregate("features", F.lit(0.0), lambda a, b: a + b))
    shares = dense.select(F.col("id").alias("viewer_id"), F.transform("features", lambda x: x / F.col("_total")).alias("features"))
    return shares.join(watched.groupBy("viewer_id").agg(F.count("*").alias("n_films")), "viewer_id")


def segment(shares: DataFrame, segments: int, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """K-means over ``features``: each viewer's segment and distance to its mean, and the segments' size and mean.

    Iterations stop once no mean moves by more than a ten-thousandth.
    """
    rows = cut_lineage(shares.withColumn("vector", array_to_vector("features")))
    if rows.isEmpty():
        placed = rows.withColumn("segment", F.lit(0))
    else:
        model = KMeans(k=segments, maxIter=100, tol=1e-4, seed=seed, featuresCol="vector", predictionCol="segment").fit(rows)
        placed = cut_lineage(model.transform(rows).drop("vector"))
    shares_of = placed.select("segment", F.posexplode("features").alias("pos", "share")).groupBy("segment", "pos").agg(F.avg("share").alias("mean"))
    means = shares_of.groupBy("segment").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda x: x["mean"]).alias("mean"))
    profiles = cut_lineage(placed.groupBy("segment").agg(F.count("*").alias("size")).join(means, "segment"))
    gaps = F.zip_with("features", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b))
    joined = placed.join(profiles.select("segment", "mean"), "segment")
    return joined.select("viewer_id", "segment", "n_films", distance.alias("distance")), profiles

"""Chance that a viewer likes a film, from one weight per film, viewer and occupation.

This is logistic regression over categories that may have any number of values.  The weights are
tables; gradients are sums per value, and no weight passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage, parallelism

#: Training stops once every value's gradient is below this share of its rows (plus one).
TOLERANCE = 0.005
#: Ratings that meet the weights in one task.
RATINGS_PER_BLOCK = 4_000_000


def chance(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _damped(step: Column, size: Column) -> Column:
    """``step`` shortened so that the loss always falls; ``size`` bounds by how much it moves any score."""
    return F.when(size > 0, step * F.log1p(size) / size).otherwise(step)


def _in_blocks(liked: DataFrame) -> tuple[DataFrame, int]:
    """``liked`` dealt out once by blocks of viewers, and the number of blocks.

    It is persisted, as a checkpoint forgets how its rows were dealt out and would move them in every step.
    """
    blocks = max(parallelism(liked.sparkSession), -(-liked.count() // RATINGS_PER_BLOCK))
    rows = liked.where("viewer_id is not null and film_id is not null").select(_block(blocks), "viewer_id", "film_id", "liked")
    return rows.repartition(blocks, "_block").persist(), blocks


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("viewer_id"), F.lit(blocks)).cast("int").alias("_block")


def _pull(rated: DataFrame, blocks: int, films: DataFrame, viewers: DataFrame, key: str) -> DataFrame:
    """``_g`` and ``_h`` per ``key``: the sums of chance minus outcome, and of the chance's variance.

    The ratings stay in their blocks.  A viewer's weight travels to one block and a film's once to
    each, never one with every rating.
    """

    def sums(rows: pa.Table, weights: pa.Table) -> pa.Table:
        score, found = np.zeros(rows.num_rows), {}
        for side in ("viewer_id", "film_id") if rows.num_rows else ():
            own = weights.filter(pa.compute.equal(weights["viewer"], side == "viewer_id")).sort_by("id")
            ids = own["id"].to_numpy()
            found[side] = ids, np.searchsorted(ids, rows[side].to_numpy())
            score += own["weight"].to_numpy()[found[side][1]]
        ids, at = found.get(key, (np.empty(0, np.int64), np.empty(0, np.int64)))
        p = 1 / (1 + np.exp(-score))
        used = np.bincount(at, minlength=len(ids)) > 0
        g, h = (np.bincount(at, x, len(ids))[used] for x in (p - rows["liked"].to_numpy(), p * (1 - p)))
        return pa.table({key: pa.array(ids[used], pa.int64()), "_g": pa.array(g, pa.float64()), "_h": pa.array(h, pa.float64())})

    own = viewers.select(_block(blocks), F.col("viewer_id").alias("id"), F.lit(True).alias("viewer"), (F.col("weight") + F.col("shared")).alias("weight"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    weights = own.unionByName(films.select(every, F.col("film_id").alias("id"), F.lit(False).alias("viewer"), "weight"))
    pull = rated.groupBy("_block").cogroup(weights.groupBy("_block")).applyInArrow(sums, f"{key} long, _g double, _h double")
    return pull if key == "viewer_id" else pull.groupBy(key).agg(F.sum("_g").alias("_g"), F.sum("_h").alias("_h"))


def _off(gradient: Column, n: Column) -> Column:
    return F.abs(gradient) / (n + 1)


def _move_films(films: DataFrame, pull: DataFrame) -> DataFrame:
    """One Newton step for every film on its own; ``off`` tells how far the old weight was from its best."""
    gradient = F.col("weight") + F.col("_g")
    step = -gradient / (1 + F.col("_h"))
    moved = F.col("weight") + _damped(step, F.abs(step))
    return films.join(pull, "film_id").select("film_id", "n", "n_liked", moved.alias("weight"), _off(gradient, F.col("n")).alias("off"))


def _move_viewers(viewers: DataFrame, pull: DataFrame) -> DataFrame:
    """One joint Newton step for each occupation (``shared``) and its viewers.

    Raising an occupation's weight and lowering those of its viewers changes no score, so taking
    turns would crawl; the joint step is solved exactly from four sums per occupation.
    """
    found = cut_lineage(viewers.drop("off").join(pull, "viewer_id").withColumn("_r", F.col("weight") + F.col("_g")))
    ease = 1 / (1 + F.col("_h"))
    groups = found.where("occupation is not null").groupBy("occupation").agg(
        (F.first("shared") + F.sum("_g")).alias("_all"),
        F.sum(F.col("_h") * F.col("_r") * ease).alias("_hr"),
        F.sum(F.col("_h") * ease).alias("_hh"),
        F.max(ease).alias("_ease"),
        F.max(F.abs("_r") * ease).alias("_most"),
        F.sum("n").alias("_n"),
    )
    rise = (F.col("_hr") - F.col("_all")) / (1 + F.col("_hh"))
    groups = groups.select("occupation", rise.alias("_rise"), (F.abs(rise) * F.col("_ease") + F.col("_most")).alias("_size"), _off(F.col("_all"), F.col("_n")).alias("_off"))
    both = found.join(groups, "occupation", "left")
    rise = F.coalesce("_rise", F.lit(0.0))
    step = -(F.col("_r") + F.col("_h") * rise) * ease
    size = F.coalesce("_size", F.abs(step))
    return both.select(
        *("viewer_id", "occupation", "n", "n_liked"),
        (F.col("weight") + _damped(step, size)).alias("weight"),
        (F.col("shared") + _damped(rise, size)).alias("shared"),
        F.greatest(_off(F.col("_r"), F.col("n")), F.coalesce("_off", F.lit(0.0))).alias("off"),
    )


def train_likes(liked: DataFrame, occupations: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Weights of all films, viewers and occupations: ``field``, ``value``, ``n``, ``n_liked``, ``weight``.

    ``liked`` holds ``viewer_id``, ``film_id`` and ``liked`` (1 or 0); ``occupations`` one row per
    viewer with a known occupation.  The weights minimize the log loss of all rows plus half the
    sum of squared weights: films and viewers take turns, each by Newton steps from the other's
    weights, until neither side needs to move.
    """
    start = lambda key: liked.groupBy(key).agg(F.count("*").alias("n"), F.sum("liked").cast("long").alias("n_liked")).withColumn("weight", F.lit(0.0))
    films = cut_lineage(start("film_id"))
    viewers = cut_lineage(start("viewer_id").join(occupations, "viewer_id", "left").withColumn("shared", F.lit(0.0)))
    rated, blocks = _in_blocks(liked)
    at_rest = 0
    while at_rest < 2:
        for side in ("film", "viewer"):
            pull = _pull(rated, blocks, films, viewers, f"{side}_id")
            moved = cut_lineage(_move_films(films, pull) if side == "film" else _move_viewers(viewers, pull))
            if (moved.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
                at_rest += 1  # the old weights are good enough and stay, so that the other side is judged by them
            else:
                at_rest = 0
                films, viewers = (moved, viewers) if side == "film" else (films, moved)
            if at_rest == 2:
                break
    rated.unpersist()
    groups = viewers.where("occupation is not null").groupBy("occupation").agg(F.sum("n").alias("n"), F.sum("n_liked").alias("n_liked"), F.first("shared").alias("weight"))
    sides = (("film", films, "film_id"), ("viewer", viewers, "viewer_id"), ("occupation", groups, "occupation"))
    tables = [t.select(F.lit(field).alias("field"), F.col(key).cast("string").alias("value"), "n", "n_liked", "weight") for field, t, key in sides]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def score_likes(rows: DataFrame, occupations: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` (``viewer_id``, ``film_id``) with ``score``, the chance of a like; unknown values add nothing."""
    out = rows.join(occupations, "viewer_id", "left")
    total = F.lit(0.0)
    for field, key in (("film", "film_id"), ("viewer", "viewer_id"), ("occupation", "occupation")):
        own = weights.where(F.col("field") == field).select(F.col("value").cast(out.schema[key].dataType).alias(key), F.col("weight").alias(f"_{field}"))
        out = out.join(own, key, "left")
        total = total + F.coalesce(f"_{field}", F.lit(0.0))
    return out.select(*rows.columns, chance(total).alias("score"))

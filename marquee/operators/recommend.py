"""Rating factor model (explicit-feedback ALS), recommendations, similarities and ranking quality.

Training uses Spark ML's blocked ALS.  The fitted factors are exported as plain tables
``(id, features array<double>)``; scores are always the double-precision dot product of the
stored vectors, so every number can be recomputed from the tables alone.

Top-k lists come from blocks of viewers and films that meet in one task each and keep k films
per viewer, exactly and with ties by film id; no viewer x film table is ever made.  Films that a
viewer has rated can be left out.  Cosine neighbours of a few query films use the query vectors as
literals in one projection over the film table -- no join at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.vectors import dot, dot_fixed, double_literal, l2_norm
from marquee.operators.activity import top_k_per_group
from marquee.operators.profile import dense_index, global_position
from marquee.session import checkpoint_root, parallelism, release_unused
from marquee.sources.snapshots import keep, read_latest, save

RANK = 50
ITERATIONS = 10
REG = 0.01
SEED = 42
# Ratings in one block of the model when there is only one; blocks and their size grow alike.
BLOCK_RATINGS = 5_000
# A vector travels to every block with one of its ratings, in every iteration, and all that travel lie
# on disk at once.  Most vectors are viewers', so a large model has few film blocks.  A task holds its
# block's ratings and the vectors they need, so more blocks follow once either would fill it.
VIEWER_BLOCKS, FILM_BLOCKS = 12, 2
RATINGS_PER_FULL_BLOCK = VECTORS_PER_FULL_BLOCK = 4_000_000
# A film block may hold more ratings where few viewers gave them: a rating takes a tenth of a vector's memory or less.
RATINGS_PER_FULL_FILM_BLOCK = 16_000_000
# Iterations whose shuffled vectors stay on disk.  They are by far the most that training writes, and
# one more pass over the films' ratings per iteration is cheap beside them.
CHECKPOINT_INTERVAL = 1


def factor_blocks(ratings: int, viewers: int) -> tuple[int, int]:
    """Viewer and film blocks for training on so many ratings of so many viewers."""
    fine, full = max(2, math.ceil(math.sqrt(ratings / BLOCK_RATINGS))), math.ceil(ratings / RATINGS_PER_FULL_BLOCK)
    full_films = full if viewers > VECTORS_PER_FULL_BLOCK else math.ceil(ratings / RATINGS_PER_FULL_FILM_BLOCK)
    return min(fine, max(VIEWER_BLOCKS, full)), min(fine, max(FILM_BLOCKS, full_films))


@dataclass
class FactorModel:
    """Fitted factors: ``viewers`` and ``films`` as (id, features array<double>)."""

    viewers: DataFrame
    films: DataFrame
    rank: int


def train_factors(current: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = REG, seed: int = SEED) -> FactorModel:
    """Fit explicit-feedback ALS on (viewer_id, film_id, rating) rows.

    Lineage of the iterations is cut at the session's checkpoint folder, so a lost executor
    does not replay every iteration.  Ids are numbered densely for training and mapped back, so
    any 64-bit id will do, and the number of blocks follows from the number of ratings: the same
    ratings give the same model on any cluster.  ``current`` is read several times, so it should be
    a stored table.  Only the numbered ratings stay on disk beside what training itself writes.
    """
    spark = current.sparkSession
    checkpoint_root(spark)
    vmap, fmap = dense_index(current, "viewer_id", "vidx"), dense_index(current, "film_id", "fidx")
    rows = current.select("viewer_id", "film_id", F.col("rating").cast("float").alias("rating")).join(vmap, "viewer_id").join(fmap, "film_id")
    data = keep(rows.select(F.col("vidx").cast("int").alias("viewer"), F.col("fidx").cast("int").alias("film"), "rating"))
    count = data.count()
    if not count:
        # nothing to fit: empty factor tables, and every downstream result is empty too
        empty = spark.createDataFrame([], "id long, features array<double>")
        return FactorModel(empty, empty, rank)
    viewer_blocks, film_blocks = factor_blocks(count, vmap.count())
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=False,
        userCol="viewer",
        itemCol="film",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
        numUserBlocks=viewer_blocks,
        numItemBlocks=film_blocks,
    )
    release_unused(spark)
    model = als.fit(data)
    release_unused(spark)
    named = lambda factors, ids, idx, key: factors.join(ids, factors["id"] == ids[idx]).select(F.col(key).alias("id"), F.col("features").cast("array<double>").alias("features"))
    return FactorModel(named(model.userFactors, vmap, "vidx", "viewer_id"), named(model.itemFactors, fmap, "fidx", "film_id"), rank)


def save_factors(model: FactorModel, folder: str) -> FactorModel:
    """Write both factor tables under ``folder`` and return the model as read back."""
    viewers = save(model.viewers, f"{folder}/viewer_factors")
    return FactorModel(viewers, save(model.films, f"{folder}/film_factors"), model.rank)


def read_factors(spark: SparkSession, folder: str) -> FactorModel:
    """The model last saved in ``folder``."""
    viewers, films = (read_latest(spark, f"{folder}/{side}_factors") for side in ("viewer", "film"))
    if viewers is None or films is None:
        raise FileNotFoundError(f"no saved factors in {folder}")
    first = films.select(F.size("features")).first()
    return FactorModel(viewers, films, first[0] if first else RANK)


def hold_out_latest(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows, and each viewer's latest rating (ties to the greatest film) if there is more than one."""
    last = current.groupBy("viewer_id").agg(F.max(F.struct("rated_at", "film_id")).alias("last"), F.count("*").alias("n"))
    held = last.where("n > 1").select("viewer_id", F.col("last.film_id").alias("film_id"))
    rows = current.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating"))
    return tuple(keep(rows.join(held, ["viewer_id", "film_id"], how)) for how in ("left_anti", "left_semi"))


# Ratings of one viewer that are summed together before the viewer's sums are added up.
RATINGS_PER_SUM = 4096


def fold_in(ratings: DataFrame, films: DataFrame, reg: float = REG) -> DataFrame:
    """Vectors of viewers that the model hasn't seen: ``id``, ``n`` (ratings used) and ``features``.

    Each minimizes the squared error over the viewer's ratings of films with a vector, plus
    ``reg`` * n times its own squared length, as training does with the film vectors held fixed.
    A viewer's normal equations are summed in pieces, so a heavy viewer never fills one task.
    """

    def sums(table: pa.Table) -> pa.Table:
        f = table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        both = np.concatenate([(f.T @ f).reshape(-1), f.T @ table["rating"].to_numpy()])
        return pa.table({"id": table["viewer_id"][:1], "n": pa.array([table.num_rows], pa.int64()), "sums": pa.array([both], pa.list_(pa.float64()))})

    def solve(table: pa.Table) -> pa.Table:
        n = sum(table["n"].to_pylist())
        both = table["sums"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        rank = math.isqrt(len(both))
        left = both[: rank * rank].reshape(rank, rank) + reg * n * np.eye(rank)
        return pa.table({"id": table["id"][:1], "n": pa.array([n], pa.int64()), "features": pa.array([np.linalg.solve(left, both[rank * rank :])], pa.list_(pa.float64()))})

    used = ratings.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating"))
    pieces = used.groupBy("viewer_id").agg(F.ceil(F.count("*") / RATINGS_PER_SUM).alias("pieces"))
    rows = used.join(pieces, "viewer_id").join(films.select(F.col("id").alias("film_id"), "features"), "film_id")
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("film_id"), F.col("pieces")))
    partial = rows.groupBy("viewer_id", "piece").applyInArrow(sums, "id long, n long, sums array<double>")
    return partial.groupBy("id").applyInArrow(solve, "id long, n long, features array<double>")


def factor_table(model: FactorModel) -> DataFrame:
    """(side, id, features) with side 'viewer' or 'film'."""
    return model.viewers.select(F.lit("viewer").alias("side"), "id", "features").unionByName(
        model.films.select(F.lit("film").alias("side"), "id", "features")
    )


# Pairs of viewers that are predicted in one task.
PAIRS_PER_TASK = 1_000_000


def predict_pairs(pairs: DataFrame, viewers: DataFrame, films: DataFrame, rank: int | None = None) -> DataFrame:
    """Adds ``prediction`` = dot(viewer vector, film vector) to (viewer_id, film_id, ...) rows.

    Pairs without both vectors are dropped.  With few pairs per task they are joined to the vectors.
    More pairs meet the vectors in blocks of viewers: a viewer's vector travels once and a film's once
    to each block that has a pair of it, never one with every pair.
    With the vector length ``rank`` known, the product is unrolled into generated code.
    """
    blocks = -(-pairs.count() // PAIRS_PER_TASK)
    if blocks > 1:
        return _predict_in_blocks(pairs, viewers, films, max(blocks, parallelism(pairs.sparkSession)))
    v = viewers.select(F.col("id").alias("viewer_id"), F.col("features").alias("_vf"))
    f = films.select(F.col("id").alias("film_id"), F.col("features").alias("_ff"))
    joined = pairs.join(f, "film_id").join(v, "viewer_id")
    product = dot("_vf", "_ff") if rank is None else dot_fixed("_vf", "_ff", rank)
    return joined.withColumn("prediction", product).drop("_vf", "_ff")


# Pairs whose products are formed at a time.
PRODUCTS_AT_ONCE = 65_536


def _predict_in_blocks(pairs: DataFrame, viewers: DataFrame, films: DataFrame, blocks: int) -> DataFrame:
    """``predict_pairs`` with the pairs and vectors of a viewer block in one task."""
    columns = ["viewer_id", "film_id", *(c for c in pairs.columns if c not in ("viewer_id", "film_id"))]
    at_once = PRODUCTS_AT_ONCE

    def predict(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        found, sides = np.ones(rows.num_rows, bool), []
        for side, key in ((True, "viewer_id"), (False, "film_id")):
            own = vectors.filter(pa.compute.equal(vectors["viewer"], side)).sort_by("id").combine_chunks()
            if not own.num_rows or not rows.num_rows:
                return rows.slice(0, 0).select(columns).append_column("prediction", pa.array([], pa.float64()))
            ids, wanted = own["id"].to_numpy(), rows[key].to_numpy()
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            found &= ids[at] == wanted
            sides.append((own["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), at))
        (v, v_at), (f, f_at) = sides
        rows, v_at, f_at = rows.filter(pa.array(found)), v_at[found], f_at[found]
        product = np.zeros(len(v_at))
        for lo in range(0, len(v_at), at_once):
            part = slice(lo, lo + at_once)
            both = v[v_at[part]] * f[f_at[part]]
            for j in range(both.shape[1]):
                product[part] += both[:, j]
        return rows.select(columns).append_column("prediction", pa.array(product))

    block = F.pmod(F.xxhash64("viewer_id"), F.lit(blocks)).cast("int").alias("_block")
    rows = pairs.where("viewer_id is not null and film_id is not null").select(*columns, block)
    needed = rows.select("_block", F.col("film_id").alias("id")).distinct().join(films.select("id", "features"), "id")
    own = viewers.select(F.col("id").alias("viewer_id"), "features").select(block, F.col("viewer_id").alias("id"), F.lit(True).alias("viewer"), "features")
    vectors = own.unionByName(needed.select("_block", "id", F.lit(False).alias("viewer"), "features"))
    schema = T.StructType([*(rows.schema[c] for c in columns), T.StructField("prediction", T.DoubleType())])
    return rows.groupBy("_block").cogroup(vectors.groupBy("_block")).applyInArrow(predict, schema)


RECS_SCHEMA = "viewer_id long, rank int, film_id long, score double"
# Viewers and films that meet in one task.  Each viewer travels once per film block and each film once
# per viewer block, so blocks are as large as a task can hold.
VIEWERS_PER_BLOCK = 131_072
FILMS_PER_BLOCK = 262_144
# Fewer viewers than this are not worth a task of their own.
VIEWERS_PER_TASK = 4096


# Viewers and films of a cell that are scored at a time: bounds a task's memory however many scores tie.
VIEWERS_AT_ONCE = 256
FILMS_AT_ONCE = 4096


def _first_k(row: np.ndarray, film: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best films of every row, by score and then film id."""
    order = np.lexsort((film, -score, row))
    row = row[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], film[order][keep], score[order][keep]


def _best_in_cell(viewers: pd.DataFrame, films: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best films of one film block for each viewer of one viewer block, ties by film id.

    Films with equal vectors score equally, so each distinct vector is scored once and stands for the
    smallest film id with it that is not in the viewer's list ``seen``.  The k best vectors hold the k
    best films.  Vectors are taken from the longest to the shortest: no score exceeds the product of
    both lengths, so a viewer is done once that product falls below the k-th best score.  A matrix
    product finds the vectors that can be among the best, with room for its rounding; their scores are
    then summed in the order of the factors, so equal vectors score equally in every cell.
    """
    out = [pd.DataFrame({"viewer_id": [], "film_id": [], "score": []})]
    if films.empty or viewers.empty:
        return out[0]
    films = films.sort_values("id")
    ids, f = films["id"].to_numpy(), np.stack(films["features"]).astype(float)
    vector = pd.factorize(pd.Series([x.tobytes() for x in f]))[0]
    f = f[np.unique(vector, return_index=True)[1]]
    size = np.sqrt((f * f).sum(axis=1))
    order = np.argsort(-size, kind="stable")
    f, size, vector = f[order], size[order], np.argsort(order)[vector]
    # films lie by vector, then id: those of vector i are at start[i] up to start[i + 1]
    by_vector = np.argsort(vector, kind="stable")
    place_of, vector = np.argsort(by_vector), vector[by_vector]
    start = np.searchsorted(vector, np.arange(len(f) + 1))
    for at in range(0, len(viewers), VIEWERS_AT_ONCE):
        part = viewers.iloc[at : at + VIEWERS_AT_ONCE]
        v = np.stack(part["features"]).astype(float)
        reach = np.sqrt((v * v).sum(axis=1)) * (1 + 1e-9)
        room = 1e-12 * v.shape[1] * np.abs(v).max(axis=1) * np.abs(f).max() + 1e-300
        lists = [np.asarray([] if s is None else s, dtype=np.int64) for s in part["seen"]]
        seen, row = np.concatenate(lists), np.repeat(np.arange(len(part)), [len(s) for s in lists])
        found = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
        known = ids[found] == seen
        seen = np.unique(row[known] * len(ids) + place_of[found[known]])
        row, place = np.divmod(seen, len(ids))
        # for each viewer and vector with seen films: how many, and how many before the first unseen one
        pair = row * len(f) + vector[place]
        touched, first, n_seen = np.unique(pair, return_index=True, return_counts=True)
        leading = place - start[vector[place]] == np.arange(len(pair)) - np.repeat(first, n_seen)
        skipped = np.bincount(np.repeat(np.arange(len(touched)), n_seen), leading, len(touched)).astype(np.int64)
        row, col = np.divmod(touched, len(f))
        used_up = skipped == start[col + 1] - start[col]
        gone_row, gone = row[used_up], col[used_up]

        def of_pair(row: np.ndarray, col: np.ndarray, values: np.ndarray) -> np.ndarray:
            """``values`` of the touched pairs, 0 for others."""
            if not len(touched):
                return np.zeros(len(row), np.int64)
            pair = row * len(f) + col
            near = np.minimum(np.searchsorted(touched, pair), len(touched) - 1)
            return np.where(touched[near] == pair, values[near], 0)

        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        cut = np.full(len(part), -np.inf)
        for lo in range(0, len(f), FILMS_AT_ONCE):
            going = np.flatnonzero(reach * size[lo] + room >= cut)
            if not len(going):
                break
            block = f[lo : lo + FILMS_AT_ONCE]
            rough = np.full((len(part), len(block)), -np.inf)
            rough[going] = v[going] @ block.T
            here = (gone >= lo) & (gone < lo + len(block))
            rough[gone_row[here], gone[here] - lo] = -np.inf
            least = cut
            if lo == 0:
                least = np.partition(rough, -min(k, len(block)), axis=1)[:, -min(k, len(block))]
            row, col = np.nonzero((rough >= (least - room)[:, None]) & (rough > -np.inf))
            if not len(row):
                continue
            score = np.zeros(len(row))
            for j in range(v.shape[1]):
                score += v[row, j] * block[col, j]
            film = ids[by_vector[start[lo + col] + of_pair(row, lo + col, skipped)]]
            best = _first_k(*(np.concatenate(both) for both in zip(best, (row, film, score))), k)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(part)) == k)
            cut[last] = best[2][np.searchsorted(best[0], last, side="right") - 1]
        if len(f) < len(ids):
            # the other films of the best vectors; one better vector is one better film at least
            row, film, score = best
            place = place_of[np.searchsorted(ids, film)]
            col = vector[place]
            wanted = k - (np.arange(len(row)) - np.searchsorted(row, row)) + of_pair(row, col, n_seen)
            n = np.minimum(wanted, start[col + 1] - place)
            place = np.repeat(place - np.cumsum(n) + n, n) + np.arange(n.sum())
            row, score = np.repeat(row, n), np.repeat(score, n)
            unseen = ~np.isin(row * len(ids) + place, seen)
            best = _first_k(row[unseen], ids[by_vector[place[unseen]]], score[unseen], k)
        out.append(pd.DataFrame({"viewer_id": part["id"].to_numpy()[best[0]], "film_id": best[1], "score": best[2]}))
    return pd.concat(out[1:])


def best_films(viewers: DataFrame, films: DataFrame, k: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """Exact top k films of every viewer from factor tables (id, features): viewer_id, rank, film_id, score.

    Works on any factor tables, freshly trained or read back.  Viewer and film blocks meet once
    each; a cell keeps k films per viewer, and the lists are merged per viewer.  Pairs in ``seen``
    (viewer_id, film_id) are left out; a viewer takes only the pairs of a film block into its cell,
    so neither a heavy viewer nor a popular film makes a long list.
    """
    n_viewers = viewers.count()
    v_blocks = max(1, -(-n_viewers // VIEWERS_PER_BLOCK), min(-(-n_viewers // VIEWERS_PER_TASK), parallelism(viewers.sparkSession)))
    f_blocks = max(1, -(-films.count() // FILMS_PER_BLOCK))
    block = lambda n, key="id": F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = viewers.select("id", "features", block(v_blocks).alias("vb")).withColumn("fb", every(f_blocks))
    if seen is None:
        left = left.withColumn("seen", F.lit(None).cast("array<long>"))
    else:
        known = seen.select(F.col("viewer_id").alias("id"), "film_id", block(f_blocks, "film_id").alias("fb"))
        left = left.join(known.groupBy("id", "fb").agg(F.collect_set("film_id").alias("seen")), ["id", "fb"], "left")
    right = films.select("id", "features", block(f_blocks).alias("fb")).withColumn("vb", every(v_blocks))
    cells = left.groupBy("vb", "fb").cogroup(right.groupBy("vb", "fb"))
    best = cells.applyInPandas(lambda v, f: _best_in_cell(v, f, k), "viewer_id long, film_id long, score double")
    return top_k_per_group(best, ["viewer_id"], [F.desc("score"), F.asc("film_id")], k).select("viewer_id", "rank", "film_id", "score")


def recommend_all(model: FactorModel, k: int = 10) -> DataFrame:
    """Top k films for every viewer with factors: viewer_id, rank, film_id, score."""
    return best_films(model.viewers, model.films, k)


def recommend_for(model: FactorModel, viewer_ids: DataFrame, k: int = 10) -> DataFrame:
    """Top k films for the given viewers (column ``viewer_id``); unknown viewers give no rows."""
    wanted = viewer_ids.select(F.col("viewer_id").alias("id")).distinct()
    return best_films(model.viewers.join(wanted, "id", "left_semi"), model.films, k)


def cosine_to_queries(films: DataFrame, queries: Sequence[tuple[int, Sequence[float]]], k: int = 10, include_self: bool = False) -> DataFrame:
    """For each (query id, vector), the k most cosine-similar other rows of ``films``.

    The query vectors are parameters (a short, given list), so they are written into one
    projection as literals; each film row yields one cosine per query.  Films with a zero
    vector are skipped.  Output: query_film_id, rank, film_id, cosine.
    """
    if not queries:
        return films.sparkSession.createDataFrame([], "query_film_id long, rank int, film_id long, cosine double")
    norm = l2_norm("features")
    base = films.select("id", "features", norm.alias("_norm")).filter(F.col("_norm") > 0)
    cols = []
    for qid, vec in queries:
        qn = sum(v * v for v in vec) ** 0.5
        if qn == 0:
            continue
        dot_sql = " + ".join(f"features[{j}] * {double_literal(v)}" for j, v in enumerate(vec))
        cos = F.expr(f"({dot_sql}) / (_norm * {double_literal(qn)})")
        cols.append(F.struct(F.lit(int(qid)).cast("long").alias("query_film_id"), cos.alias("cosine")))
    if not cols:
        return films.sparkSession.createDataFrame([], "query_film_id long, rank int, film_id long, cosine double")
    pairs = base.select(F.col("id").alias("film_id"), F.inline(F.array(*cols)))
    if not include_self:
        pairs = pairs.filter(F.col("film_id") != F.col("query_film_id"))
    top = top_k_per_group(pairs, ["query_film_id"], [F.desc("cosine"), F.asc("film_id")], k)
    return top.select("query_film_id", "rank", "film_id", "cosine")


def query_vectors(films: DataFrame, ids: Sequence[int]) -> list[tuple[int, list[float]]]:
    """Vectors of the given film ids (a parameter-sized list) for ``cosine_to_queries``."""
    rows = films.filter(F.col("id").isin([int(i) for i in ids])).select("id", "features").collect()
    return sorted((int(r["id"]), list(r["features"])) for r in rows)


def average_precision_from_ranks(ranked: DataFrame, cutoffs: Sequence[int | None], rank: str = "_rank") -> DataFrame:
    """AP of every viewer from the list ranks of the films in its truth set.

    ``ranked`` holds one row per (viewer_id, film_id) of the truth set with that film's rank
    in the viewer's list.  The i-th truth film in list order, at rank r, contributes i / r;
    AP@K sums contributions with r <= K and divides by min(|truth|, K) (by |truth| without a
    cut-off).  One window per viewer over at most its own truth films.
    Output: viewer_id and one column ``ap_<K>`` (or ``ap_all``) per cut-off.
    """
    w = Window.partitionBy("viewer_id").orderBy(rank, "film_id")
    ranked = ranked.withColumn("_i", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_size")]
    for k in cutoffs:
        name = "all" if k is None else str(k)
        contrib = F.col("_i") / F.col(rank)
        aggs.append(F.sum(contrib if k is None else F.when(F.col(rank) <= k, contrib).otherwise(F.lit(0.0))).alias(f"_s{name}"))
    per = ranked.groupBy("viewer_id").agg(*aggs)
    out = [F.col("viewer_id")]
    for k in cutoffs:
        name = "all" if k is None else str(k)
        denom = F.col("_size") if k is None else F.least(F.col("_size"), F.lit(k))
        out.append((F.col(f"_s{name}") / denom).alias(f"ap_{name}"))
    return per.select(*out)


def popularity_ap(current: DataFrame, cutoffs: Sequence[int | None]) -> DataFrame:
    """Average precision of the most-popular-films list for every viewer with current ratings.

    The list ranks films by current-rating count (desc), then film id, and is the same for
    every viewer, so each truth pair only needs its film's list rank -- the list is never
    expanded per viewer.
    """
    pairs = current.select("viewer_id", "film_id")
    counts = pairs.groupBy("film_id").agg(F.count(F.lit(1)).alias("_n"))
    pop = global_position(counts, [F.desc("_n"), F.asc("film_id")], "_pos").select(
        "film_id", (F.col("_pos") + 1).alias("_rank")
    )
    return average_precision_from_ranks(pairs.join(pop, "film_id"), cutoffs)


RANK_COUNT_SCHEMA = "viewer_id long, film_id long, higher long"
# Truth pairs per viewer block, and scores held at once inside a task (rows x films).
PAIRS_PER_BLOCK = 500_000
SCORE_CELLS = 4_000_000


def model_truth_ranks(model: FactorModel, truth: DataFrame, films_per_block: int = FILMS_PER_BLOCK, viewer_blocks: int | None = None) -> DataFrame:
    """Rank of each truth (viewer_id, film_id) pair in that viewer's full model ranking.

    The ranking orders every film with factors by score (desc), then film id.  Work is split
    into (viewer block, film block) cells: a viewer's vector and truth films are copied once per
    film block and film vectors once per viewer block, and each cell counts, from one row of
    scores per viewer, how many of its films outrank each truth film.  Only those counts leave the task -- never the viewer x
    film score matrix -- and rank = 1 + the sum of counts over film blocks.
    """
    # defined here so it travels to the Python workers by value
    def _count_higher(truth_pdf, films_pdf):
        """For each truth pair of a viewer block, films of a film block ranked above it."""
        import numpy as np
        import pandas as pd

        if truth_pdf.empty:
            return pd.DataFrame({"viewer_id": [], "film_id": [], "higher": []})
        known = truth_pdf["_known"].to_numpy()
        films = np.concatenate([[x["film_id"] for x in pairs] for pairs in known])
        own = np.concatenate([[x["_score"] for x in pairs] for pairs in known])
        ends = np.cumsum([len(pairs) for pairs in known])
        higher = np.zeros(len(films), dtype="int64")
        if not films_pdf.empty:
            films_pdf = films_pdf.sort_values("film_id")
            fmat, fids = np.stack(films_pdf["_ff"].to_numpy()), films_pdf["film_id"].to_numpy()
            before, upto = np.searchsorted(fids, films), np.searchsorted(fids, films, side="right")
            # bounded working set: viewers x films scores for some viewers at a time
            for lo in range(0, len(known), chunk):
                scores = np.stack(truth_pdf["_vf"].iloc[lo : lo + chunk].to_numpy()) @ fmat.T
                for at, row in enumerate(scores, lo):
                    for i in range(ends[at] - len(known[at]), ends[at]):
                        # at equal scores the smaller id comes first; the film itself doesn't count
                        higher[i] = np.count_nonzero(row[: before[i]] >= own[i]) + np.count_nonzero(row[upto[i] :] > own[i])
        ids = np.repeat(truth_pdf["viewer_id"].to_numpy(), [len(pairs) for pairs in known])
        return pd.DataFrame({"viewer_id": ids, "film_id": films, "higher": higher})

    spark = truth.sparkSession
    n_films = model.films.count()
    chunk = max(1, SCORE_CELLS // max(1, min(n_films, films_per_block)))
    pairs = truth.select("viewer_id", "film_id").distinct()
    fblocks = max(1, -(-n_films // films_per_block))
    if viewer_blocks is None:
        # enough viewer blocks to keep each cell's truth rows bounded and every core busy;
        # film vectors are copied once per viewer block, so no more than that
        n_pairs = pairs.count()
        parallel = -(-parallelism(spark) // fblocks)
        viewer_blocks = max(1, -(-n_pairs // PAIRS_PER_BLOCK), parallel)
    vblocks = viewer_blocks
    v = model.viewers.select(F.col("id").alias("viewer_id"), F.col("features").alias("_vf"))
    f = model.films.select(F.col("id").alias("film_id"), F.col("features").alias("_ff"))
    scored = predict_pairs(pairs, model.viewers, model.films, model.rank).groupBy("viewer_id").agg(
        F.collect_list(F.struct("film_id", F.col("prediction").alias("_score"))).alias("_known")
    ).join(v, "viewer_id")
    # block numbers must have one type on both sides: equal keys of different types hash apart
    left = scored.withColumn("_vb", F.pmod(F.xxhash64("viewer_id"), F.lit(vblocks)).cast("int")).withColumn(
        "_fb", F.explode(F.sequence(F.lit(0), F.lit(fblocks - 1)))
    )
    right = f.withColumn("_fb", F.pmod(F.xxhash64("film_id"), F.lit(fblocks)).cast("int")).withColumn(
        "_vb", F.explode(F.sequence(F.lit(0), F.lit(vblocks - 1)))
    )
    counts = left.groupBy("_vb", "_fb").cogroup(right.groupBy("_vb", "_fb")).applyInPandas(_count_higher, RANK_COUNT_SCHEMA)
    return counts.groupBy("viewer_id", "film_id").agg((F.sum("higher") + 1).alias("_rank"))


def baseline_errors(current: DataFrame) -> DataFrame:
    """n, mse, rmse of predicting each rating by its film's mean current rating.

    Squared errors around a film mean sum to sum(r^2) - (sum r)^2 / n per film, so one
    per-film aggregate (exact integer sums, decimal arithmetic) replaces a join back to the
    ratings.
    """
    per = current.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating").cast("long")).alias("s"),
        F.sum((F.col("rating") * F.col("rating")).cast("long")).alias("ss"),
    )
    dec = "decimal(38,0)"
    sse = (F.col("ss").cast(dec) * F.col("n") - F.col("s").cast(dec) * F.col("s").cast(dec)).cast("double") / F.col("n")
    agg = per.agg(F.sum("n").alias("n"), F.sum(sse).alias("sse"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )


def rating_cosine_neighbours(current: DataFrame, query_ids: Sequence[int], k: int = 10) -> DataFrame:
    """Films whose current-rating vectors over viewers are most cosine-similar to each query film.

    Products are formed only where a viewer rated both films: the query films' ratings are
    joined to all current ratings by viewer, and summed per (query, film) with the count of
    co-viewers.  Norms come from one per-film aggregate.
    Output: query_film_id, rank, film_id, cosine, co_viewers.
    """
    r = current.select("viewer_id", "film_id", F.col("rating").cast("double").alias("rating"))
    q = r.filter(F.col("film_id").isin([int(i) for i in query_ids])).select(
        "viewer_id", F.col("film_id").alias("query_film_id"), F.col("rating").alias("_qr")
    )
    prods = q.join(r, "viewer_id").filter(F.col("film_id") != F.col("query_film_id"))
    sums = prods.groupBy("query_film_id", "film_id").agg(
        F.sum(F.col("_qr") * F.col("rating")).alias("_dot"), F.count(F.lit(1)).alias("co_viewers")
    )
    norms = r.groupBy("film_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("_norm"))
    qn = norms.select(F.col("film_id").alias("query_film_id"), F.col("_norm").alias("_qnorm"))
    scored = sums.join(norms, "film_id").join(qn, "query_film_id")
    scored = scored.withColumn("cosine", F.col("_dot") / (F.col("_norm") * F.col("_qnorm"))).filter(F.col("cosine") > 0)
    top = top_k_per_group(scored, ["query_film_id"], [F.desc("cosine"), F.asc("film_id")], k)
    return top.select("query_film_id", "rank", "film_id", "cosine", "co_viewers")


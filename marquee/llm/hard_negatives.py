"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Vectors are packed into R-trees by sort-tile-recursion.  A node's bounding box gives an interval for
every inner product with its members; a best-first queue visits the most promising boxes and skips
those outside all score windows or strictly below the worst score kept.  Each tree holds a bounded
range of the rows and is searched for a block of anchors at once; the best of all trees are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.profile import global_position
from marquee.session import cut_lineage

#: Rows of one tree, and anchors that search it together.
TREE_ROWS = 16384
QUERIES = 4096
LEAF = 256
#: Boxes in one inner node.
NODE = 16


def tile(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Sort-tile-recursion: the row numbers of every leaf, neighbouring leaves next to each other."""

    def cut(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1:
            return [rows]
        slabs = leaves if axis == points.shape[1] - 1 else int(np.ceil(leaves ** (1 / (points.shape[1] - axis)) - 1e-9))
        size = leaf * -(-leaves // slabs)
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        return [part for at in range(0, len(rows), size) for part in cut(rows[at : at + size], min(axis + 1, points.shape[1] - 1))]

    return cut(np.arange(len(points)), 0)


def pack(points: np.ndarray) -> tuple[list[np.ndarray], list[list[int]], np.ndarray, np.ndarray]:
    """The leaves, the children of every inner node, and the lower and upper corners of all boxes; the root is last."""
    leaves = tile(points)
    low, high = [points[rows].min(axis=0) for rows in leaves], [points[rows].max(axis=0) for rows in leaves]
    children, level = [], list(range(len(leaves)))
    while len(level) > 1:
        above = []
        for at in range(0, len(level), NODE):
            part = level[at : at + NODE]
            children.append(part)
            low.append(np.min([low[i] for i in part], axis=0))
            high.append(np.max([high[i] for i in part], axis=0))
            above.append(len(low) - 1)
        level = above
    return leaves, children, np.array(low), np.array(high)


class Best:
    """The ``most`` best members of every list, by score, then key; a full list's worst score bounds what may still enter."""

    def __init__(self, lists: int, most: int, kind: type):
        self.most, self.worst = most, np.full(lists, -np.inf, kind)
        self.lists, self.scores, self.keys = np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64)
        self.waiting, self.count = [], 0

    def add(self, lists: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        self.waiting.append((lists, scores, keys))
        self.count += len(lists)
        if self.count > self.most * len(self.worst):
            self.settle()

    def settle(self) -> None:
        lists, scores, keys = (np.concatenate(x) for x in zip((self.lists, self.scores, self.keys), *self.waiting))
        order = np.lexsort((keys, -scores, lists))
        lists, scores, keys = lists[order], scores[order], keys[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = rank < self.most
        self.lists, self.scores, self.keys = lists[kept], scores[kept], keys[kept]
        full = rank == self.most - 1
        self.worst[lists[full]] = scores[full]
        self.waiting, self.count = [], 0


def search(queries: tuple, members: tuple, least: np.ndarray, greatest: np.ndarray, most: int, same: bool) -> Best:
    """For each query and score window, the best members of its own label (``same``) or of other labels.

    ``queries`` and ``members`` are keys, labels and whole-number vectors; ``least`` and ``greatest``
    have a row for each query and a column for each window.  A row is never its own result.
    """
    (own, labels, wanted), (keys, groups, points) = queries, members
    windows = least.shape[1]
    best = Best(len(own) * windows, most, points.dtype.type)
    worst = best.worst.reshape(-1, windows)
    leaves, children, low, high = pack(points)
    up, down = np.maximum(wanted, 0), np.minimum(wanted, 0)
    upper, lower = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    queue = [(-upper[:, -1].max(), len(low) - 1)]
    while queue:
        _, node = heapq.heappop(queue)
        open_ = (upper[:, node, None] >= np.maximum(least, worst)) & (lower[:, node, None] <= greatest)
        rows = np.flatnonzero(open_.any(axis=1))
        if not len(rows):
            continue
        if node >= len(leaves):
            for child in children[node - len(leaves)]:
                heapq.heappush(queue, (-upper[rows, child].max(), child))
            continue
        leaf = leaves[node]
        score = wanted[rows] @ points[leaf].T
        fits = ((labels[rows, None] == groups[leaf]) == same) & (own[rows, None] != keys[leaf])
        floor = np.maximum(least, worst)[rows]
        hits = fits[:, None] & (score[:, None] >= floor[:, :, None]) & (score[:, None] <= greatest[rows][:, :, None])
        if len(leaf) > most and np.count_nonzero(hits) > most * len(rows):
            held = np.where(hits, score[:, None], -np.inf)
            hits &= held >= np.partition(held, -most, axis=2)[:, :, -most, None]
        at, window, member = np.nonzero(hits)
        best.add(rows[at] * windows + window, score[at, member], keys[leaf][member])
    best.settle()
    return best


def _vectors(table: pa.Table, scale: int) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(table.num_rows, -1)


def _best(queries: DataFrame, rows: DataFrame, blocks: int, most: int, same: bool, scale: int) -> DataFrame:
    """The ``most`` best rows (``found``, ``score``, ``rank``) in every window (``id``) of every query (``anchor``)."""

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if asked.num_rows and held.num_rows:
            wanted, points = _vectors(asked, scale), _vectors(held, scale)
            if np.abs(wanted).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1] >= 2.0**53:
                wanted, points = wanted.astype(np.longdouble), points.astype(np.longdouble)
            windows = asked["windows"].to_pylist()
            width = max(map(len, windows))
            padded = [[(w["id"], w["least"], w["greatest"]) for w in ws] + [(0, 1, 0)] * (width - len(ws)) for ws in windows]
            names, least, greatest = np.moveaxis(np.array(padded, np.int64), 2, 0)
            ids = lambda table: (table["key"].to_numpy(), table["label"].to_numpy())
            best = search((*ids(asked), wanted), (*ids(held), points), least.astype(points.dtype), greatest.astype(points.dtype), most, same)
            columns = [asked["key"].to_numpy()[best.lists // width], names.reshape(-1)[best.lists], best.scores.astype(np.int64), best.keys]
        else:
            columns = [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor", "id", "score", "found"), columns)))

    if same:  # only trees that hold the label
        asked = queries.join(rows.select("tree", "label").distinct(), "label")
    else:
        trees = rows.agg(F.max("tree")).scalar()
        asked = queries.withColumn("tree", F.explode(F.sequence(F.lit(0), trees)))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    asked = asked.select("tree", block.alias("block"), "key", "label", "vector", "windows").groupBy("tree", "block")
    held = rows.toDF(*rows.columns).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tree", "block")
    found = asked.cogroup(held).applyInArrow(run, "anchor long, id long, score long, found long")
    order = Window.partitionBy("anchor", "id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, greatest: int = 90, scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """Hard negatives for the rows that the condition ``anchors`` picks, searched among all rows.

    Components count as ``floor(scale * x)`` and a score is their inner product.  An anchor's
    positives are its ``positives`` best other rows of the same label; for each of them the
    ``negatives`` best rows of other labels follow whose score is ``least`` to ``greatest`` percent
    of the positive's.  Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  Rows with a null key, label, vector or component, or with one that isn't
    finite, take no part; shorter vectors end in zeros; of rows with equal keys the smallest counts.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("chosen"))
    rows = rows.where("key is not null and label is not null and vector is not null").where(finite)
    rows = cut_lineage(rows.groupBy("key").agg(F.min(F.struct("label", "vector", "chosen")).alias("row")).select("key", "row.*"))

    asked, width = rows.agg(F.count_if("chosen"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    missing = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(width or 1) - F.size("vector"))
    filled = rows.withColumn("vector", F.concat("vector", missing))
    placed = global_position(filled, [F.col("label"), F.get("vector", F.lit(0)), F.col("key")], "at")
    trees = cut_lineage(placed.withColumn("tree", F.floor(F.col("at") / TREE_ROWS).cast("int")).drop("at"))
    members, queries, blocks = trees.drop("chosen"), trees.where("chosen").drop("chosen", "tree"), -(-asked // QUERIES) or 1

    anything = F.struct(F.lit(0).cast("long").alias("id"), F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("greatest"))
    near = _best(queries.withColumn("windows", F.array(anything)), members, blocks, positives, True, scale)
    near = cut_lineage(near.select("anchor", F.col("found").alias("id"), F.col("score").alias("positive_score")))
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    limits = F.struct("id", F.ceil(share(least)).cast("long").alias("least"), F.floor(share(greatest)).cast("long").alias("greatest"))
    windows = near.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(limits).alias("windows"))
    hard = _best(queries.join(windows, "key"), members, blocks, negatives, False, scale)
    return hard.join(near, ["anchor", "id"]).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

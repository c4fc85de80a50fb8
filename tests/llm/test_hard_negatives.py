"""Hard negatives against scoring every row; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives as h


def plain(rows, every, positives=5, negatives=10):
    rows = sorted({r[0]: r for r in reversed(sorted(rows, key=repr))}.values())
    width = max(len(r[2]) for r in rows)
    whole = np.array([[int(np.floor(256 * x)) for x in r[2]] + [0] * (width - len(r[2])) for r in rows], object)
    out = []
    for i, (key, label, _) in enumerate(rows):
        if key % every:
            continue
        ranked = sorted((-int(s), r[0], r[1]) for s, r in zip(whole @ whole[i], rows) if r[0] != key)
        for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
            fits = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            out += [(key, positive, n + 1, negative, -p, -s) for n, (s, negative, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(16384, 4096, 256, 16), (60, 4, 8, 2)])
def test_equals_scoring_every_row(spark, monkeypatch, sizes):
    for name, size in zip(("TREE_ROWS", "QUERIES", "LEAF", "NODE"), sizes):
        monkeypatch.setattr(h, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(size=6) / 4).round(1).tolist()) for i in range(300)]
    rows += [(400 + i, i % 2, [0.5] * 6) for i in range(80)] + [(500, 1, [0.5, 1.0]), (501, 0, [])]
    unusable = [(600, None, [1.0] * 6), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [float("nan")] * 6), (604, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[:20] + unusable], "vec_id long, label int, embedding array<double>, tree string")
    found = sorted(map(tuple, h.mine_hard_negatives(docs, F.col("vec_id") % 20 == 0).collect()))
    assert found == plain(rows, 20)


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [1e6 + i / 256, 2e5 - i / 256, 3.0]) for i in range(40)]
    rows += [(100 + i, 1, [5e5 + i / 256, 2e5, 1.0]) for i in range(20)]
    docs = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, h.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect())) == plain(rows, 10)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert h.mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert h.mine_hard_negatives(alone, F.col("vec_id") == 0).count() == 0


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).integers(-9, 9, (5000, 3)).astype(float)
    leaves = h.tile(points, 64)
    assert sorted(np.concatenate(leaves).tolist()) == list(range(5000)) and max(map(len, leaves)) <= 64

"""Fingerprints against plain sets and a plain walk over the documents, on made-up texts."""

import hashlib
import random

import pytest

from marquee.llm import fingerprints as f


def test_likeness_is_exact():
    rng = random.Random(4)
    pool = [f"paragraph {i}" for i in range(900)]
    for size in (0, 1, 5, 40, 400):
        for change in (0, 1, 9, 300):
            a, b = rng.sample(pool, size), rng.sample(pool, change)
            b = a[change // 2 :] + b
            x, y = f.digests("\n".join(a)), f.digests("\n".join(b))
            expected = len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1.0
            assert f.likeness(x, y, f.sketch(x), f.sketch(y)) == pytest.approx(expected)


@pytest.mark.parametrize("parts", [1, 7])
def test_follows_descending_keys(spark, parts):
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, "", "é" * 7, "One. Two! Three?\nFour", "x y " * rng.randrange(40)])) for _ in range(90)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars int")
    ordered = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    expected = []
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        expected.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    out = f.compare_with_edit(docs, parts).collect()
    assert sorted((tuple(r)[:3] for r in out), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert f.compare_with_edit(spark.createDataFrame([], "doc_id long, text string")).count() == 0

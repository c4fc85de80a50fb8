"""Near-duplicate groups and boilerplate removal against plain versions, on made-up texts."""

import random
from collections import defaultdict

import pytest

from marquee.llm import near_duplicates as n
from marquee.llm.line_spread import remove_boilerplate


@pytest.mark.parametrize("block", [1000, 6])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(n, "BLOCK", block)
    rng = random.Random(7)
    texts = [None, "", " \n", "One", "one", "a b c", "a b c"]
    for _ in range(3):
        base = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    out = n.near_duplicates(docs, words=4).drop("_hash").collect()
    assert sorted(map(tuple, out)) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]
    assert sorted(r.doc_id for r in n.keep_one_of_each(docs, words=4).collect()) == [i for i, r in enumerate(root) if r == i]
    assert n.near_duplicates(docs.limit(0)).count() == 0


def test_common_lines_stay_once(spark):
    rows = [(i, f"Own line {i}\nCommon\n\n on few ", f"s{i % 12}") for i in range(40)] + [(90, None, "s1"), (91, "Common", None), (92, "Common", "s3"), (93, "", "s3")]
    rows = [(i, t if i % 12 < 3 or i >= 90 else t.replace(" on few ", "x"), s) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in remove_boilerplate(docs.where("doc_id < 92 or doc_id = 93"), least_sites=10).collect()}
    count = defaultdict(int)
    for t in out.values():
        for line in (t or "").split("\n"):
            count[line.strip()] += 1
    assert count["Common"] in (1, 2) and count["on few"] == sum(i % 12 < 3 for i in range(40))
    assert all(f"Own line {i}" in out[i] for i in range(40)) and out[90] is None and out[93] == ""
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_copied_page_stays_once(spark):
    page = "First line of the page\nSecond line"
    rows = [(i, page, f"s{i % 10}") for i in range(60)] + [(100 + i, f"Own line {i}\nSecond line", "s0") for i in range(5)]
    out = [r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert sum("First line of the page" in t for t in out) == 1
    assert sum("Second line" in t for t in out) == 1
    assert all(any(f"Own line {i}" in t for t in out) for i in range(5))

"""Proofs of rows against a plain tree built in memory; all rows are made up."""

from hashlib import sha256

import pytest

from marquee.llm import manifest as m


def plain_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([m.digest("".join(last[i : i + 3])) for i in range(0, len(last), 3)])
    return levels


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 26, 27, 28, 60])
def test_log_positions(count):
    levels = plain_levels([m.digest(str(i)) for i in range(count)])
    log = m.append_nodes(levels[0], len(levels) - 1)
    assert len(log) == m.WIDTH * sum(map(len, levels))
    for level, nodes in enumerate(levels):
        for i, node in enumerate(nodes):
            at = m.position(level, i, count, len(levels) - 1)
            assert log[m.WIDTH * at : m.WIDTH * (at + 1)] == node


def steps(levels, at):
    out = []
    for nodes in levels[:-1]:
        first = at - at % 3
        out.append("".join("*" if i == at else nodes[i] for i in range(first, min(first + 3, len(nodes)))))
        at //= 3
    return out


@pytest.mark.parametrize("block_levels", [6, 1])
def test_rows_are_proved(spark, monkeypatch, block_levels):
    monkeypatch.setattr(m, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(m, "BLOCK", 3**block_levels)
    groups = [None, "", "a", "é", "z"] + ["hot"] * 7
    rows = [(i % 110, groups[i % 12], None if i % 10 == 0 else f"text {i % 97}\né", "x") for i in range(120)]
    rows += [(200, "a", "copy", "x")] * 3 + [(None, "a", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string")
    damaged = docs.selectExpr("*", "if(doc_id % 2 = 0, replace(text, '\\n', ''), text) as got")
    found = m.verify_rows(damaged, ["doc_id", "text"], {"text": "got"}).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha256((field(r[0]) + field(text)).encode()).hexdigest()
    named = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_levels([h for _, _, h in sorted((r[0] is not None, r[0] or 0, leaf(r, r[2])) for r in rows if r[1] == s)]) for s in named]
    top = plain_levels([t[-1][0] for t in trees])
    expected = sorted((h, t[-1][0], top[-1][0], steps(t, i) + steps(top, k)) for k, t in enumerate(trees) for i, h in enumerate(t[0]))
    assert sorted((r.leaf, r.subroot, r.root, r.path) for r in found) == expected
    changed = {leaf(r, r[2]) for r in rows if r[2] and "\n" in r[2] and r[0] % 2 == 0}
    assert all(r.verified == (r.leaf not in changed) and r.verified == (r.folded_root == r.root) for r in found)


def test_no_rows(spark):
    assert m.verify_rows(spark.createDataFrame([], "doc_id long, source string"), ["doc_id"]).count() == 0

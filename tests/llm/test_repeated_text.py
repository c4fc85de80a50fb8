"""Repeat removal against a plain dictionary of all strings, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from marquee.llm import repeated_text


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed):
    rng = random.Random(seed)
    passage = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [passage(n) for n in (90, 150, 199, 230, 400, 900)]
    texts = [None, "", "short", "short", "x" * 700, shared[5], shared[5]]
    for i in range(120):
        parts = [passage(rng.randrange(200))]
        for _ in range(rng.randrange(4)):
            whole = rng.choice(shared)
            at = rng.randrange(len(whole) // 2)
            parts += [whole[at : at + rng.randrange(60, 900)], passage(rng.randrange(120))]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("block", [2000, 8])
def test_equals_plain_removal(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_text, "BLOCK", block)  # small: common passages are split over blocks
    texts = made_up(3)
    rows = [(i if i != 9 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    out = repeated_text.remove_repeats(docs).collect()
    expected = plain([(t or "").encode() for t in texts], 200)
    assert sorted((tuple(r)[:5] for r in out), key=repr) == sorted(((r[0], *e) for r, e in zip(rows, expected)), key=repr)


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Token counts, prefix tables and packing against the tokenizer library, on made-up texts."""

import random
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import packing, token_counts
from marquee.llm.vocabulary import tokenizer_path


def made_up():
    rng = random.Random(3)
    pieces = ["don't", " the", "  ", "\n", "É", "naïve ", "12.5", "!?", "'ll", "<|endoftext|>", "日本", "\x1c", "\xa0", "ﬁ", "word"]
    return [None, "", " "] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(80)]


def test_counts_and_prefixes(spark):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    texts = made_up()
    docs = spark.createDataFrame([(i % 70, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    out = token_counts.count_tokens(docs, limit=9).collect()
    expected = [(i % 70, len((t or "").encode()), count(t or ""), count(t or "") > 9) for i, t in enumerate(texts)]
    assert sorted(map(tuple, out)) == sorted(expected)
    table = token_counts.prefix_table(docs)
    cut = table.select("prefix_tokens", token_counts.tokens_in_prefix(F.col("prefix_tokens"), 4), token_counts.chars_within_budget(F.col("prefix_tokens"), 3)).collect()
    prefixes = sorted([count((t or "")[:i]) for i in range(len(t or "") + 1)] for t in texts)
    assert sorted(r[0] for r in cut) == prefixes
    assert all(r[1] == r[0][min(4, len(r[0]) - 1)] and r[2] == max(i for i, n in enumerate(r[0]) if n <= 3) for r in cut)


def test_packed_pieces_hold_all_ids(spark):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = made_up() + ["many words " * 40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    out = packing.pack_documents(docs, length=32).collect()
    expected = []
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        expected += [(i, k, at, len(ids[at : at + 32]), zlib.crc32(array("I", ids[at : at + 32]).tobytes())) for k, at in enumerate(range(0, len(ids), 32))]
    assert sorted(tuple(r)[:5] for r in out) == sorted(expected)
    ends = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 32
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(1)
    size = rng.integers(1, 100, 400).astype(float)
    needs = np.stack([size, np.ones(400), size**2], axis=1)
    capacity = np.array([100.0, 4, 9900])
    bins, _ = packing.best_fit(needs, capacity, np.array([1.0, 0.2, 0.2]), rule)
    for b in np.unique(bins):
        assert (needs[bins == b].sum(axis=0) <= capacity + 1e-6).all()

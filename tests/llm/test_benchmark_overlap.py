"""Benchmark overlap against a plain window search, on made-up texts."""

import hashlib
import random
import re

from marquee.llm import benchmark_overlap as b


def plain_overlap(text, items, window=10):
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = find(text), set(), set()
    for name, item in items:
        item = find(item)
        size = min(window, len(item))
        wanted = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if wanted and tuple(words[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                names |= {str(name)} if name is not None else set()
    joined = ",".join(sorted(names)).encode()
    return len(words), len(hit), len(names), hashlib.sha256(joined).hexdigest(), bool(hit)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "c", "É", "x1", "é"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 2, 7, 12, 40])))) for i in range(12)] + [(3, "a b c"), (99, None), (None, "x1 x1")]
    docs = [(None, "a b"), (0, None), (1, ""), (1, "!?")]
    for i in range(60):
        text = " ".join(word() for _ in range(rng.randrange(60)))
        if i % 3 == 0:
            text += ", " + (rng.choice(items[:12])[1] or "").upper() + ". " + text
        docs.append((i, text))
    return docs, items


def test_counts_equal_plain_search(spark, monkeypatch):
    docs, items = made_up(1)
    d = spark.createDataFrame([(*r, 5) for r in docs], "doc_id long, text string, n_words int")
    i = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(((k, *plain_overlap(t, items)) for k, t in docs), key=repr)
    assert sorted(map(tuple, b.find_overlap(d, i).collect()), key=repr) == expected
    monkeypatch.setattr(b, "BLOCK_WORDS", 30)  # several automata
    assert sorted(map(tuple, b.find_overlap(d, i).collect()), key=repr) == expected


def test_all_blocks_share_one_pass_over_the_documents(spark, monkeypatch):
    monkeypatch.setattr(b, "BLOCK_WORDS", 30)
    docs, items = made_up(2)
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    assert len(b.matchers(i, 10, "item_id", "text")) > 2
    for out in (b.find_overlap(d, i), b.remove_overlap(d, i)):
        assert out._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_removal_leaves_no_window_and_clean_texts(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Own words before, {passage}! And many own words after it, enough to keep the rest of this text here as it was."),
            (2, "nothing to see"), (3, None), (4, passage), (5, "")]
    d = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    i = spark.createDataFrame([(7, passage)], "item_id long, text string")
    out = {r.doc_id: r.text for r in b.remove_overlap(d, i).collect()}
    assert out[2] == "nothing to see" and out[3] is None and out[5] == "" and 4 not in out
    assert out[1] == "Own words before, \n! And many own words after it, enough to keep the rest of this text here as it was."


def test_removal_is_the_same_with_several_blocks(spark, monkeypatch):
    items = [[f"i{n}w{k}" for k in range(20)] for n in range(4)]
    own = [f"own{k}" for k in range(60)]
    rows = [(1, own[:20] + [w for item in items for w in item]),  # 80 % in four items
            (2, own[:30] + items[0][:7] + items[3] + items[0][7:14] + own[30:]),  # 14 words close up after a cut
            (3, own[:30] + items[3][:7] + items[0] + items[3][7:14] + own[30:]),
            (4, own)]
    d = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")
    i = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string").coalesce(1)
    for words in (b.BLOCK_WORDS, 20):
        monkeypatch.setattr(b, "BLOCK_WORDS", words)
        out = {r.doc_id: r.text.split() for r in b.remove_overlap(d, i).collect()}
        assert out == {2: own, 3: own, 4: own}


def test_empty_tables(spark):
    d = spark.createDataFrame([], "doc_id long, text string")
    i = spark.createDataFrame([], "item_id long, text string")
    assert b.find_overlap(d, i).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert b.find_overlap(one, i).collect()[0][1:4] == (2, 0, 0)


def test_items_without_id_match(spark):
    d = spark.createDataFrame([(1, "some own words here and a secret")], "doc_id long, text string")
    i = spark.createDataFrame([(None, "a secret")], "item_id long, text string")
    assert b.find_overlap(d, i).drop("items_sha256").collect() == [(1, 7, 2, 0, True)]
    assert b.remove_overlap(d, i).collect() == [(1, "some own words here and \n")]

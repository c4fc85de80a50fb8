"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    item, twin = text(30), text(200)
    rows = [(i, text(80), "en", f"s{i % 9}") for i in range(40)]
    rows += [(50, "12 !!", None, "s1"), (51, None, None, None), (52, twin, "en", "s1"), (53, twin + " end", "en", "s2"), (54, text(90) + " " + item, "en", "s3")]
    rows += [(60 + i, "Same line on all sites\n" + text(60), "en", f"s{i}") for i in range(9)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {r[0] for r in rows} - {50, 51, 53}
    assert item not in left[54] and left[54].startswith(rows[44][1][:100])
    assert sum("Same line" in t for t in left.values()) == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(left)


def test_other_columns_never_matter(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(5)) for _ in range(60))
    docs = spark.createDataFrame([(i, text(), "en", f"s{i % 9}") for i in range(30)], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([("q1", text())], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["_key", "_row", "_hash", "_text", "a.b", "c1", "line"]
    wide = docs.selectExpr("*", *(f"concat(doc_id, '-{i}') as `{name}`" for i, name in enumerate(names)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, wide, str(tmp_path))
        assert kept.columns == wide.columns, name
        assert sorted(tuple(r)[4:] for r in kept.collect()) == sorted(tuple(f"{i}-{k}" for k in range(len(names))) for i in range(30)), name

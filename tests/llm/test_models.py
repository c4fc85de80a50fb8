"""Language and quality models on held-out made-up texts, and their odd rows."""

import random

from marquee.llm.language import identify_language
from marquee.llm.quality import score_quality


def sentences(letters, n, rng):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, sentences("abcdeé" if i % 2 else "nopqrs", 30, rng), "aa" if i % 2 else "nn") for i in range(200)]
    rows += [(900, None, "aa"), (901, "12 !?", "nn"), (902, "", None), (None, "abc dea", None)]
    out = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(out[i].lang_pred == ("aa" if i % 2 else "nn") for i in range(200)) and any(out[i].held_out for i in range(200))
    assert all(out[k].lang_pred == "und" and out[k].score == 0 for k in (900, 901, 902)) and out[None].lang_pred == "aa"
    nameless = identify_language(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")).collect()
    assert nameless[0].lang_pred == "und"


def test_quality(spark):
    rng = random.Random(2)
    rows, marks = [], []
    for i in range(300):
        text = sentences("abcdeilnort", 40, rng)
        rows.append((i, text if i % 2 else " ".join(w + " " + w for w in text.split())))
        marks.append((i, i % 2))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*marks, (5, None)], "doc_id long, quality int")
    out = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    held = [i for i in range(300) if out[i].held_out]
    assert held and min(out[i].score for i in held if i % 2) > max(out[i].score for i in held if i % 2 == 0)
    assert out[900].score == out[901].score
    assert score_quality(docs, labels.limit(0)).first().score == 0.5

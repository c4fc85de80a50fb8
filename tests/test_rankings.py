"""Curve areas, baskets and the text classifier against plain versions."""

import json
import math
import os
import random
import re
import tempfile
from collections import Counter
from itertools import combinations

import pytest

from marquee.operators import metrics, shop as baskets
from marquee.plans import pages, shop, viewing
from tests.conftest import assert_same_rows, data_root, duck, rows_of, sql_rows

ODD = os.path.join(data_root(), "odd")


def plain_areas(rows):
    p, n = sum(y for _, y in rows), sum(1 - y for _, y in rows)
    tp = fp = 0
    last, pr, roc = (0, 0, 1.0), 0, 0
    for s in sorted({round(s, 9) for s, _ in rows}, reverse=True):
        tp, fp = tp + sum(y for x, y in rows if round(x, 9) == s), fp + sum(1 - y for x, y in rows if round(x, 9) == s)
        pr += (tp - last[0]) * (last[2] + tp / (tp + fp)) / 2
        roc += (fp - last[1]) * (last[0] + tp) / 2
        last = tp, fp, tp / (tp + fp)
    return len(rows), p, pr / p if p else None, roc / p / n if p and n else None


def test_ranking_areas(spark):
    rng = random.Random(4)
    groups = {"small": [(2.0, 1), (2.0, 0), (1.0, 1)], "ones": [(1.0, 1), (0.5, 1)], "zeros": [(1.0, 0), (-0.0, 0), (0.0, 0)]}
    groups["large"] = [(rng.randrange(90) / 7 + rng.random() * 1e-12, int(rng.random() < 0.3)) for _ in range(3000)]
    scored = spark.createDataFrame([(g, s, y) for g, rows in groups.items() for s, y in rows], "model string, score double, label int")
    got = {r.model: tuple(r)[1:] for r in metrics.ranking_areas(scored, ["model"]).collect()}
    assert got["small"][2] == pytest.approx(2 / 3)
    for name, rows in groups.items():
        assert got[name] == pytest.approx(plain_areas(rows))


def test_scores_of_both_sides(spark):
    rows = pages.holdout_score_ranking(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert {(r.model, r.side) for r in rows} == {(m, s) for m in ("logistic", "svm") for s in ("train", "test")}
    assert all(0 <= r.roc_auc <= 1 and 0 <= r.pr_auc <= 1 and r.n_positive <= r.n_pages for r in rows)
    sides = Counter(r.side for r in pages.page_holdout_split(spark, os.path.join(data_root(), "sf0.01")).collect())
    assert {(r.side, r.n_pages) for r in rows} == set(sides.items())


def test_baskets_with_a_heavy_buyer(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKET_PIECE", 4)
    rng = random.Random(2)
    rows = [(f"b{rng.randrange(30)}", f"p{rng.randrange(40)}") for _ in range(300)] + [(" HEAVY ", f"p{i}") for i in range(40)] * 2
    owned = {}
    for b, p in rows:
        owned.setdefault(b.strip().lower(), set()).add(p)
    both = Counter(pair for ps in owned.values() for pair in combinations(sorted(ps), 2))
    one = Counter(p for ps in owned.values() for p in ps)
    expected = sorted((a, b, n, one[a], one[b], n * len(owned) / (one[a] * one[b])) for (a, b), n in both.items())
    found = baskets.bought_together(spark.createDataFrame(rows, "buyer string, product string")).collect()
    assert_same_rows(sorted(map(tuple, found)), expected)


def test_baskets_match_sql(spark):
    assert_same_rows(rows_of(shop.products_bought_together(spark, ODD)), sql_rows(duck(ODD), shop.PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_page_texts(spark):
    out = tempfile.mkdtemp(prefix="texts-")
    got = {r.page_id: r for r in pages.page_text_classifier_job(spark, ODD, out).collect()}
    source = spark.read.parquet(f"{ODD}/web_pages.parquet").collect()
    sides = {r.page_id: r.side for r in pages._page_texts(spark, ODD).selectExpr("key as page_id", "side").collect()}
    words, counts, taught = {}, (Counter(), Counter()), Counter()
    for r in source:
        try:
            fields = json.loads(r.boilerplate)
        except ValueError:
            fields = {}
        words[r.page_id] = [t.lower() for part in ("title", "body") for t in re.findall(r"[^\W_]+", fields.get(part) or "")]
        if sides[r.page_id] == "train":
            counts[r.label].update(words[r.page_id])
            taught[r.label] += 1
    known = set(counts[0]) | set(counts[1])
    totals = [sum(c.values()) + len(known) for c in counts]
    for page, tokens in words.items():
        score = math.log((taught[1] + 1) / (taught[0] + 1)) + sum(math.log((counts[1][t] + 1) / totals[1] * totals[0] / (counts[0][t] + 1)) for t in tokens if t in known)
        assert got[page].n_tokens == len(tokens) and got[page].score == pytest.approx(score, abs=1e-9)
        assert got[page].prediction == float(got[page].score > 0)
    assert spark.read.parquet(f"{out}/model").count() == len(known)
    assert {r.side for r in spark.read.parquet(f"{out}/accuracy").collect()} == {"train", "test"}


def test_page_keywords(spark):
    words = {r.key: Counter(r.tokens) for r in pages._page_texts(spark, ODD).collect()}
    spread = Counter(t for c in words.values() for t in c)
    expected = []
    for page, counts in words.items():
        scores = {t: n * math.log(len(words) / spread[t]) for t, n in counts.items() if spread[t] < len(words)}
        best = sorted(scores, key=lambda t: (-round(scores[t], 9), t))[:10]
        expected += [(page, i + 1, t, counts[t], scores[t]) for i, t in enumerate(best)]
    assert_same_rows(sorted(map(tuple, pages.page_keywords(spark, ODD).collect())), sorted(expected))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_films_match_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    assert_same_rows(rows_of(viewing.merge_duplicate_films(spark, data)), sql_rows(duck(data), viewing.MERGE_DUPLICATE_FILMS_SQL))

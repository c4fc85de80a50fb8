"""Importing delimited exports; all lines are made up for the test."""

import os
import tempfile

import pytest

from marquee.plans import shop
from marquee.sources.exports import LAYOUTS, Layout, import_exports, split_export

LINES = {
    "shop_purchases": ["ann,Tea,1.50", "ann,Tea,1.50", "bob,Tea,5,99", 'bob,"Milk",', "", "eve,Jam\r,2"],
    "viewers": ["1|30|F|artist|01234", "2||||", "x|1|M|a|1", "3|1|M|a"],
    "films": ["1|A (1990)|01-Jan-1990|", "2|A | B|x|y"],
    "film_ratings": ["1\t2\t5\t1600000000", "1\t2\t\t1600000000", "1 2 5 1"],
    "web_pages": ["\t".join(["u", "7", "{}", "news", *['"1"'] * 22, "1"]), "\t".join(["u", "8", "{}", "news", *['"1"'] * 21, "1"])],
}


def test_lines_load_or_wait(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, lines in LINES.items():
        os.makedirs(f"{folder}/text/{name}")
        with open(f"{folder}/text/{name}/part.txt", "w", newline="") as f:
            f.writelines(line + "\n" for line in lines)
    report = {r.source: tuple(r)[1:] for r in import_exports(spark, f"{folder}/text", f"{folder}/tables").collect()}
    assert report == {"shop_purchases": (6, 4, 3, 2), "viewers": (4, 2, 2, 2), "films": (2, 1, 1, 1), "film_ratings": (3, 2, 2, 1), "web_pages": (2, 1, 1, 1)}
    table = lambda name: spark.read.parquet(f"{folder}/tables/{name}.parquet")
    assert {tuple(r) for r in table("viewers").collect()} == {(1, 30, "F", "artist", "01234"), (2, None, None, None, None)}
    assert table("web_pages").first().raw_features == ['"1"'] * 22 and table("films").first().url is None
    bad = {(r.source, r.line) for r in spark.read.parquet(f"{folder}/tables/quarantine").collect()}
    assert bad == {("shop_purchases", "bob,Tea,5,99"), ("shop_purchases", ""), ("viewers", "x|1|M|a|1"), ("viewers", "3|1|M|a"), ("films", "2|A | B|x|y"), ("film_ratings", "1 2 5 1"), ("web_pages", LINES["web_pages"][1])}
    assert set(LAYOUTS) == set(LINES)
    row = shop.purchase_report(spark, f"{folder}/tables").first()
    assert (row.purchases, row.buyers, float(row.revenue), row.top_product) == (4, 3, 5.0, "Tea")


@pytest.mark.parametrize("delimiter", [",", "|", "\t", ".", "\\", "x", "::", "|."])
def test_delimiters_are_plain_text(spark, delimiter):
    lines = spark.createDataFrame([(f"1{delimiter}2",), ("1;2",)], "line string")
    rows, bad = split_export(lines, Layout(delimiter, (("a", "int"), ("b", "int"))))
    assert list(map(tuple, rows.collect())) == [(1, 2)] and bad.count() == 1
    # a quoted pattern would be compiled again for every line
    assert ("\\Q" in rows._jdf.queryExecution().analyzed().toString()) == (delimiter in ("x", "::", "|."))

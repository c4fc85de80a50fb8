import os
import tempfile
from decimal import Decimal

from marquee.functions.values import parse_features
from marquee.sources import read_items, read_labeled_tsv, read_lines, read_purchases, read_ratings, read_users


def write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(d, "part.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return d


def test_read_purchases(spark):
    # made-up purchase lines
    df = read_purchases(spark, write("Mira,Desk Lamp,18.40\nMira,Tea Towel,3.25\nOtto,Desk Lamp,18.40\nPia,Wool Socks,7.10\n"))
    rows = df.collect()
    assert len(rows) == 4
    assert sum(r.price for r in rows) == Decimal("47.15")
    assert rows[0].user_id == "Mira" and rows[1].product == "Tea Towel"


def test_read_users_items_ratings(spark):
    users = read_users(spark, write("1|24|M|technician|85711\n2|53|F|other|00501\n")).collect()
    assert (users[1].user_id, users[1].age, users[1].zip_code) == (2, 53, "00501")
    items = read_items(spark, write("1|Toy Story (1995)|01-Jan-1995||http://x|0|1\n267|unknown||||\n")).collect()
    assert (items[0].item_id, items[0].title, items[0].release_date) == (1, "Toy Story (1995)", "01-Jan-1995")
    assert items[1].release_date == ""
    # made-up rating line
    ratings = read_ratings(spark, write("71\t9\t4\t1640995200\n")).first()
    assert tuple(ratings) == (71, 9, 4.0, 1640995200)


def test_read_labeled_tsv_with_header(spark):
    # made-up labelled page lines: quotes around every field, a '?' marker, a header line
    header = '"url"\t"urlid"\t"boilerplate"\t"alchemy_category"\t"f1"\t"f2"\t"label"\n'
    body = '"http://a"\t"4042"\t"{""t"":1}"\t"business"\t"0.78"\t"?"\t"0"\n"http://b"\t"8471"\t"x"\t"?"\t"-0.5"\t"2"\t"1"\n'
    df = read_labeled_tsv(spark, write(header + body), header=True)
    rows = df.select("id", "category", parse_features("raw_features").alias("x"), "label").collect()
    assert [(r.id, r.category, r.x, r.label) for r in rows] == [("4042", "business", [0.78, 0.0], 0), ("8471", "?", [-0.5, 2.0], 1)]


def test_read_lines(spark):
    assert [r.line for r in read_lines(spark, write("a b\n\nc\n")).collect()] == ["a b", "", "c"]

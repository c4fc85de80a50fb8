import pytest
from pyspark.sql import functions as F

from marquee.functions.text import clean_title, release_year, single_space_tokens, word_tokens
from marquee.functions.time import hour_of_day, time_of_day
from marquee.functions.values import clip_negative, parse_features, parse_price
from marquee.functions.vectors import cosine, dot, l2_norm, one_hot


def one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


@pytest.mark.parametrize(
    "line,keep,expected",
    [
        (" a  b  ", True, ["", "a", "", "b", "", ""]),
        (" a  b  ", False, ["", "a", "", "b"]),
        ("", False, [""]),
        ("   ", False, []),
        ("a  b ", False, ["a", "", "b"]),
        ("Zen zen, \tx\r", False, ["Zen", "zen,", "\tx\r"]),
        ("ab \r", False, ["ab", "\r"]),
    ],
)
def test_single_space_tokens(spark, line, keep, expected):
    assert one(spark, line, "s string", single_space_tokens("s", keep_trailing=keep)) == expected


def test_word_tokens_fold_case_and_split_on_non_letters(spark):
    assert one(spark, "Rain, rain-GO 2day! Ünïcode_x", "s string", word_tokens("s")) == ["rain", "rain", "go", "2day", "ünïcode", "x"]


@pytest.mark.parametrize(
    "title,expected",
    [
        ("Rain (Pluie) (1998)", "Rain"),
        ("Rain (La Pluie) (1998)", "Rain (La Pluie)"),
        ("(500) Steps (2009)", ""),
        (" untitled ", " untitled "),
        ("  Spaced  Out  (V) (2001)", "Spaced  Out"),
    ],
)
def test_clean_title(spark, title, expected):
    assert one(spark, title, "s string", clean_title("s")) == expected


@pytest.mark.parametrize("date,year", [("01-Jan-1995", 1995), ("", None), ("95", None), ("Jan-95", None), ("1995", 1995), ("??", None), (None, None), ("x199a", None)])
def test_release_year(spark, date, year):
    assert one(spark, date, "s string", release_year("s")) == year


def test_hour_and_period(spark):
    assert one(spark, 881250949, "e long", hour_of_day("e")) == 15
    hours = [6, 7, 11, 12, 14, 18, 22, 23, 0]
    df = spark.createDataFrame([(h,) for h in hours], "h int").select(time_of_day("h"))
    assert [r[0] for r in df.collect()] == ["night", "morning", "morning", "lunch", "afternoon", "evening", "evening", "night", "night"]
    assert spark.createDataFrame([(23,)], "h int").select(time_of_day("h", night=None)).first()[0] is None


def test_feature_parsing_and_vectors(spark):
    raw = ['"0.5"', '"?"', '"-2"', '"46"']
    x = one(spark, raw, "a array<string>", parse_features("a"))
    assert x == [0.5, 0.0, -2.0, 46.0]
    assert one(spark, x, "a array<double>", clip_negative("a")) == [0.5, 0.0, 0.0, 46.0]
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 0.0])], "a array<double>, b array<double>")
    out = df.select(l2_norm("a"), dot("a", "b"), cosine("a", "b")).collect()
    assert out[0][0] == 5.0 and out[0][1] == 24.0 and abs(out[0][2] - 0.96) < 1e-12
    assert out[1][2] is None


def test_one_hot(spark):
    df = spark.createDataFrame([(2,), (None,), (0,)], "i int")
    assert [r[0] for r in df.select(one_hot(F.col("i"), 3)).collect()] == [[0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [1.0, 0.0, 0.0]]


def test_price_with_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("12.50",), (" 12.50 ",), ("12.50\n",), ("12.50\r",), ("12.50\r\n",)], "p string")
    assert [r[0] for r in rows.select(parse_price("p").isNotNull()).collect()] == [True, True, False, False, False]

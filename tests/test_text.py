import os
import tempfile

import pytest

from marquee.operators import text
from marquee.plans import text as text_plans
from marquee.sources import read_lines, write_pairs
from tests.conftest import assert_same_rows, data_root, duck, rows_of, sql_rows


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "d1" if i % 2 else "d2", i + 1, s) for i, s in enumerate(lines)], "line_id long, doc_name string, line_no long, line string")


def test_word_count_rules(spark):
    # made-up text lines covering empty, blank, doubled and trailing spaces
    df = lines_df(spark, ["", "   ", "a  b ", "Zen zen zen,", "a"])
    got = [(r.word, r.n) for r in text.word_count(df).collect()]
    assert got == [("", 2), ("a", 2), ("Zen", 1), ("b", 1), ("zen", 1), ("zen,", 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(rows_of(text_plans.word_count(spark, d)), sql_rows(duck(d), text_plans.WORD_COUNT_SQL))


def test_word_count_written_in_order_and_refuses_existing(spark):
    df = lines_df(spark, ["b a a", "c a b"])
    out = os.path.join(tempfile.mkdtemp(prefix="wc-"), "out")
    write_pairs(text.word_count(df), "word", "n", out)
    back = [r.line for r in read_lines(spark, out).collect()]
    assert back == ["(a,3)", "(b,2)", "(c,1)"]
    with pytest.raises(Exception):
        write_pairs(text.word_count(df), "word", "n", out)


def test_frequent_words_exact_counts(spark):
    df = lines_df(spark, ["x " * 50 + "y", "z"])
    got = {r.word: r.n_est for r in text.frequent_words(df, 0.05).collect()}
    assert got == {"x": 50}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_term_dictionary_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(rows_of(text_plans.title_term_dictionary(spark, d)), sql_rows(duck(d), text_plans.TITLE_TERM_DICTIONARY_SQL))


def test_term_vectors_use_dictionary_positions(spark, sf001):
    vecs = {r.film_id: (r.size, r.indices) for r in text_plans.title_term_vectors(spark, sf001).collect()}
    dic = {r.term: r.idx for r in text_plans.title_term_dictionary(spark, sf001).collect()}
    films = spark.read.parquet(f"{sf001}/films.parquet").collect()
    from marquee.functions.text import clean_title, single_space_tokens

    terms = {r.film_id: r.t for r in spark.read.parquet(f"{sf001}/films.parquet").select("film_id", single_space_tokens(clean_title("title")).alias("t")).collect()}
    assert len(vecs) == len(films)
    for fid, (size, idx) in vecs.items():
        assert size == len(dic)
        assert idx == sorted({dic[t] for t in terms[fid]})


def test_dense_index_is_consecutive_under_any_partitioning(spark):
    from marquee.operators.profile import dense_index

    vals = spark.createDataFrame([(f"w{i % 37:03d}",) for i in range(500)], "v string")
    for parts in (1, 3, 16):
        got = sorted((r.v, r.idx) for r in dense_index(vals.repartition(parts), "v", partitions=parts).collect())
        assert got == [(f"w{i:03d}", i) for i in range(37)]


def test_line_stats_and_document_frequency(spark):
    # made-up document lines
    df = lines_df(spark, ["Rain, rain", " \t\r", "", "go  home\tnow", "RAIN"])
    stats = {r.doc_name: (r.n_lines, r.n_blank, r.n_words, r.max_line_no) for r in text.line_stats(df).collect()}
    assert stats == {"d2": (3, 1, 3, 5), "d1": (2, 1, 3, 4)}
    freq = {r.token: (r.docs, r.occurrences) for r in text.document_frequency(df).collect()}
    assert freq == {"rain": (1, 3), "go": (1, 1), "home": (1, 1), "now": (1, 1)}

"""Jobs over text: the document shelf's lines (``corpus_lines``) and film titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import clean_title, single_space_tokens
from marquee.operators import text
from marquee.session import scratch_path
from marquee.sources import load, read_pairs, write_pairs

WORD_COUNT_SQL = """
WITH pieces AS (
  SELECT unnest(CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM corpus_lines
)
SELECT word, count(*)::BIGINT AS n FROM pieces GROUP BY word
"""

TITLE_TERM_DICTIONARY_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_matches(title, '\\([A-Za-z0-9_]+\\)')
              THEN regexp_replace(regexp_extract(title, '^(.*?)\\([A-Za-z0-9_]+\\)', 1), '^\\s+|\\s+$', '', 'g')
              ELSE title END AS clean_title
  FROM films
), terms AS (SELECT DISTINCT unnest(string_split(clean_title, ' ')) AS term FROM t)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS idx FROM terms
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of all lines, most frequent first."""
    return text.word_count(_lines(spark, data_dir))


def write_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write '(word,n)' lines in result order to a new folder, failing if it exists; returns what it holds."""
    out = out_dir or scratch_path(spark, "word-count")
    write_pairs(word_count(spark, data_dir), "word", "n", out)
    return read_pairs(spark, out, "word", "n").orderBy(F.desc("n"), "word")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences."""
    return text.frequent_words(_lines(spark, data_dir), 0.001)


def document_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, blank lines, words and last line number per document."""
    return text.line_stats(_lines(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents containing each case-folded token, and its total occurrences."""
    return text.document_frequency(_lines(spark, data_dir))


def _title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    films = load(spark, data_dir, "films")
    return films.select("film_id", single_space_tokens(clean_title("title")).alias("terms"))


def title_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean-title terms numbered from 0 in code-point order."""
    return text.term_dictionary(_title_terms(spark, data_dir), "terms").select("term", F.col("idx").cast("long"))


def title_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary bag-of-words vector of each film's clean title over the term dictionary."""
    terms = _title_terms(spark, data_dir)
    dictionary = text.term_dictionary(terms, "terms")
    return text.term_vectors(terms, "film_id", "terms", dictionary)


DOCUMENT_LINE_STATS_SQL = """
SELECT doc_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\r]*'))::BIGINT AS n_blank,
       sum(len(list_filter(regexp_split_to_array(line, '[ \\t\\r]+'), lambda x: len(x) > 0)))::BIGINT AS n_words,
       max(line_no) AS max_line_no
FROM corpus_lines GROUP BY doc_name
"""

WORD_DOCUMENT_FREQUENCY_SQL = """
WITH t AS (SELECT doc_name, unnest(regexp_extract_all(line, '[\\p{L}\\p{N}]+')) AS tok FROM corpus_lines)
SELECT lower(tok) AS token, count(DISTINCT doc_name)::BIGINT AS docs, count(*)::BIGINT AS occurrences
FROM t GROUP BY 1
"""

TITLE_TERM_VECTORS_SQL = """
WITH t AS (
  SELECT film_id,
         string_split(CASE WHEN regexp_matches(title, '\\([A-Za-z0-9_]+\\)')
                           THEN regexp_replace(regexp_extract(title, '(?s)^(.*?)\\([A-Za-z0-9_]+\\)', 1), '^\\s+|\\s+$', '', 'g')
                           ELSE title END, ' ') AS terms
  FROM films
), d AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx FROM (SELECT DISTINCT unnest(terms) AS term FROM t)),
e AS (SELECT film_id, unnest(terms) AS term FROM t)
SELECT e.film_id, (SELECT count(*) FROM d)::BIGINT AS size, list_sort(list(DISTINCT d.idx))::BIGINT[] AS indices
FROM e JOIN d USING (term) GROUP BY e.film_id
"""

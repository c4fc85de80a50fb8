"""Text operators: word counts, term dictionaries, bag-of-words vectors, line statistics.

Word frequencies are heavily skewed, so every count is a ``groupBy`` with map-side partial
aggregation: a very common word reaches its reducer as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import single_space_tokens, word_tokens
from marquee.operators.profile import dense_index


def words(lines: DataFrame, col: str = "line") -> DataFrame:
    """One ``word`` row per single-space piece of each line (trailing empty pieces dropped)."""
    return lines.select(F.explode(single_space_tokens(col, keep_trailing=False)).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """(word, n) over all lines, most frequent first, then word in code-point order."""
    counts = words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("word"))


def frequent_words(lines: DataFrame, share: float = 0.001, col: str = "line") -> DataFrame:
    """Words whose count is at least ``share`` of all word occurrences, with their counts.

    The counts are exact (a partial-aggregated ``groupBy``); the total is a scalar subquery.
    """
    counts = words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.filter(F.col("n_est") >= total * F.lit(share))


def term_dictionary(docs: DataFrame, tokens_col: str) -> DataFrame:
    """Distinct terms of an array column numbered 0..V-1 in code-point order: (term, idx)."""
    terms = docs.select(F.explode(F.col(tokens_col)).alias("term"))
    return dense_index(terms, "term")


def term_vectors(docs: DataFrame, key: str, tokens_col: str, dictionary: DataFrame) -> DataFrame:
    """Binary bag of words per document: (key, size, sorted distinct term indices).

    Terms are exploded and joined to the dictionary by term (a shuffle join, or a broadcast
    when adaptive execution finds the dictionary small); documents with no known term get an
    empty index list.
    """
    size = dictionary.agg(F.count(F.lit(1))).scalar()
    pairs = docs.select(key, F.explode(F.array_distinct(F.col(tokens_col))).alias("term"))
    hits = pairs.join(dictionary, "term").groupBy(key).agg(F.sort_array(F.collect_list("idx")).alias("indices"))
    all_docs = docs.select(key)
    return all_docs.join(hits, key, "left").select(
        key,
        size.cast("long").alias("size"),
        F.coalesce(F.col("indices"), F.array().cast("array<bigint>")).alias("indices"),
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per document: lines, blank lines, words (split at runs of space, tab, CR), last line number."""
    blank = F.col("line").rlike(r"^[ \t\r]*\z")
    n_words = F.size(F.filter(F.split(F.col("line"), r"[ \t\r]+", -1), lambda t: F.length(t) > 0))
    return lines.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.sum(n_words).cast("long").alias("n_words"),
        F.max("line_no").alias("max_line_no"),
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per case-folded letter/digit token: documents containing it and total occurrences.

    Tokens are first counted per (token, document) -- a partial-aggregated ``groupBy`` -- and
    that smaller table is rolled up to one row per token.
    """
    toks = lines.select("doc_name", F.explode(word_tokens("line")).alias("token"))
    per_doc = toks.groupBy("token", "doc_name").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("docs"), F.sum("c").alias("occurrences"))

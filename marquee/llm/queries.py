"""The corpus jobs: each takes a session and the data folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.benchmark_overlap import find_overlap
from marquee.llm.fingerprints import compare_with_edit
from marquee.llm.language import identify_language
from marquee.llm.line_spread import remove_boilerplate
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack_documents
from marquee.llm.quality import score_quality
from marquee.llm.repeated_text import remove_repeats
from marquee.llm.token_counts import count_tokens
from marquee.llm.url_filters import judge_urls

#: Which addresses to crawl and keep: action, host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in a benchmark item, by windows of ten words."""
    return find_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document and its probability."""
    return identify_language(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, compared with each other and the next document."""
    return compare_with_edit(_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that stand on many sites."""
    return remove_boilerplate(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of four words."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4).drop("_hash")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return remove_repeats(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, by rule or through its aliases."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)

"""Scans of the service's tables and of the classic delimited text layouts.

Parquet tables are read with their own schema, so filters and column selections made later
reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).  Text layouts are read with
a declared schema and no quote handling: the files use delimiters only, and a quote
character inside a field is data, not syntax.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw tables a data folder holds, one parquet file (or folder) each.
TABLES = ("film_ratings", "viewers", "films", "shop_purchases", "web_pages", "corpus_lines")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text file(s) as one ``line`` row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _text_fields(spark: SparkSession, path: str, sep: str) -> DataFrame:
    # read.text keeps every line whole; split keeps empty fields as "" rather than NULL
    return spark.read.text(path).select(F.split(F.col("value"), sep, -1).alias("f"))


def _field(i: int) -> Column:
    return F.col("f").getItem(i)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated ``user,product,price`` lines, price as decimal(18,2)."""
    return _text_fields(spark, path, ",").select(
        _field(0).alias("user_id"),
        _field(1).alias("product"),
        F.trim(_field(2)).cast(T.DecimalType(18, 2)).alias("price"),
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated ``id|age|gender|occupation|zip`` lines; zip stays text."""
    return _text_fields(spark, path, r"\|").select(
        _field(0).cast("int").alias("user_id"),
        _field(1).cast("int").alias("age"),
        _field(2).alias("gender"),
        _field(3).alias("occupation"),
        _field(4).alias("zip_code"),
    )


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated item lines; only the leading id, title and release date are kept."""
    return _text_fields(spark, path, r"\|").select(
        _field(0).cast("int").alias("item_id"),
        _field(1).alias("title"),
        _field(2).alias("release_date"),
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``user item rating epoch`` lines."""
    return _text_fields(spark, path, "\t").select(
        _field(0).cast("int").alias("user_id"),
        _field(1).cast("int").alias("item_id"),
        _field(2).cast("double").alias("rating"),
        _field(3).cast("long").alias("epoch_s"),
    )


def read_labeled_tsv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Tab-separated labelled pages: url, id, unused, category, numeric fields..., label.

    Every double quote is removed from the fields; the numeric fields stay strings in
    ``raw_features`` (see ``functions.values.parse_features``).  With ``header``, header lines
    -- recognized by a non-numeric id field -- are dropped from every file.
    """
    f = F.split(F.translate(F.col("value"), '"', ""), "\t", -1)
    n = F.size(f)
    rows = spark.read.text(path).select(f.alias("f"), n.alias("n"))
    if header:
        rows = rows.filter(F.col("f").getItem(1).rlike("^[0-9]+$"))
    return rows.select(
        F.col("f").getItem(0).alias("url"),
        F.col("f").getItem(1).alias("id"),
        F.col("f").getItem(3).alias("category"),
        F.slice(F.col("f"), 5, F.col("n") - 5).alias("raw_features"),
        F.col("f")[F.col("n") - 1].cast("int").alias("label"),
    )


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` text lines in the frame's order; fails if ``path`` exists."""
    df.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_pairs(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The pairs of ``write_pairs``: text ``key`` and whole-number ``value``; a key may hold commas and brackets."""
    part = lambda i: F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)$", i)
    return spark.read.option("lineSep", "\n").text(path).select(part(1).alias(key), part(2).cast("long").alias(value))

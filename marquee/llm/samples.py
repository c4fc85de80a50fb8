"""Bounded training samples of labelled texts, and the held-out fold that never enters one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the quarter of keys (CRC-32 of the key as text, mod 4, is 2) that models never learn from."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "utf-8")) % 4 == 2, F.lit(False))


def window(text: Column, chars: int) -> Column:
    """The whole text if it has at most ``chars`` characters, else as many from a place its hash picks."""
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars + 1, F.lit(1)))
    return F.substring(text, start.cast("int"), F.lit(chars))


def per_label(rows: DataFrame, label: str, order: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, the first by the hash of ``order``: the same ones every time."""
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(order), order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")

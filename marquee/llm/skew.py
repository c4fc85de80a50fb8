"""Joins on keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No task gets more than about this part of the rows for one key.
PARTS = 1000


def join_evenly(rows: DataFrame, table: DataFrame, key: str, count: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key`` and tells in ``count`` how many rows it meets.

    A frequent key is cut into pieces by the hash of column ``by``, and its row of ``table`` is
    copied for each piece.  Pieces follow from a key's share, so at most ``PARTS`` keys are cut and
    the broadcast list of them is bounded.  ``table`` is read several times; save it first.
    """
    total = table.agg(F.sum(count)).first()[0] or 1
    pieces = F.least(F.floor(F.col(count) * PARTS / F.lit(total)) + 1, F.col(count))
    often = table.where(pieces > 1).select(key, pieces.alias("_pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64(by), F.col("_pieces")), F.lit(0).cast("long"))
    dealt = rows.join(F.broadcast(often), key, "left").withColumn("_piece", piece).drop("_pieces")
    copies = table.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt.join(copies, [key, "_piece"]).drop("_piece")

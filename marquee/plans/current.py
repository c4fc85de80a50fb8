"""The current-ratings table, kept up to date by merging batches of the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import current
from marquee.session import scratch_path
from marquee.sources import load
from marquee.sources.snapshots import commit, read_latest


def merge_batch(spark: SparkSession, table_root: str, batch: DataFrame) -> int:
    """Merge one log batch into the table at ``table_root``; returns the new snapshot number."""
    existing = read_latest(spark, table_root, current.TABLE_SCHEMA)
    return commit(current.merge(existing, batch), table_root)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The reporting view of the table (empty when nothing was merged yet)."""
    t = read_latest(spark, table_root, current.TABLE_SCHEMA)
    if t is None:
        t = spark.createDataFrame([], current.TABLE_SCHEMA)
    return current.public_view(t)


def load_in_batches(spark: SparkSession, log: DataFrame, table_root: str, batches: int = 3) -> None:
    """Merge the log into the table in ``batches`` consecutive arrival-time ranges."""
    qs = [i / batches for i in range(1, batches)]
    cuts = log.agg(F.percentile_approx(F.unix_micros("arrived_at"), qs, 10000).alias("q")).first()["q"] if qs else []
    cuts = sorted(set(int(c) for c in (cuts or []) if c is not None))
    micros = F.unix_micros("arrived_at")
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        merge_batch(spark, table_root, log.filter(cond))
        lo = hi


def upsert_current_ratings(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Build the current-ratings table by merging the log in arrival-ordered batches."""
    root = scratch_path(spark, "current_ratings")
    load_in_batches(spark, load(spark, data_dir, "film_ratings"), root, batches)
    return read_current(spark, root)

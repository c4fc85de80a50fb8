"""Structured Streaming versions of the ingest and rollup jobs.

Sources are landing folders that receive parquet files in arrival order (the service's
loaders drop them there); every job keeps its progress and state in a checkpoint folder, so a
stopped job restarts where it left off.  Sinks are exactly-once:

* append-only outputs use the file sink, whose commit log ignores a batch replayed after a
  failure;
* running aggregates run in update mode and are upserted by key into a snapshot table in
  ``foreachBatch``; an upsert replaces a key's row with the aggregate's absolute value, so a
  replayed batch writes the same rows again.

State is bounded by event time: de-duplication state expires with a watermark on
``arrived_at`` (a re-delivered row carries the original's arrival time), daily rating counts
keep 11 days of event-time state for late rows, and arrival-day counts keep one day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.time import utc_timestamp
from marquee.operators import current as cur
from marquee.operators.ratings import RATING_COLUMNS, is_valid_rating, quarantine_reason
from marquee.operators.shop import REVENUE_TYPE, with_price
from marquee.session import parallelism, release_unused
from marquee.sources.snapshots import commit, read_latest

RATING_SCHEMA = "viewer_id bigint, film_id bigint, rating int, epoch_s bigint, arrived_at timestamp"
PURCHASE_SCHEMA = "buyer string, product string, price string"

DEDUP_DELAY = "1 hour"
LATE_DELAY = "11 days"
ARRIVAL_DELAY = "1 day"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_landing(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


# Tasks that share a stream's state, for each task that can run at once.
STATE_TASKS = 2


@contextmanager
def state_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams started inside split their state over a few tasks for each core at most.

    A batch opens and commits the state of every shuffle partition, even of those without a row, so
    hundreds of them cost more than the batch itself.  A stream keeps its number: it stands in the
    checkpoint.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), STATE_TASKS * parallelism(spark))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def upsert_snapshot(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], schema: str) -> None:
    """Replace the rows of ``keys`` found in ``updates`` in the snapshot table at ``root``."""
    existing = read_latest(spark, root, schema)
    merged = updates if existing is None else existing.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    commit(merged, root)


def _upsert_sink(root: str, keys: Sequence[str], schema: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        # the merge reads its updates twice; kept rows spare a second pass over the query's state
        updates = batch.persist()
        try:
            upsert_snapshot(batch.sparkSession, root, updates, keys, schema)
        finally:
            updates.unpersist()

    return sink


def deduplicated_valid(stream: DataFrame) -> DataFrame:
    """Valid rows (rating 1..5), exact repeats dropped with state that expires by arrival time."""
    valid = stream.filter(is_valid_rating())
    return valid.withWatermark("arrived_at", DEDUP_DELAY).dropDuplicates(RATING_COLUMNS)


def start_ratings_ingest(stream: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append clean, de-duplicated rows to ``out_dir`` and invalid rows (with a reason) to quarantine."""
    clean = deduplicated_valid(stream).select(*RATING_COLUMNS)
    bad = stream.filter(~is_valid_rating() | F.col("rating").isNull()).withColumn("reason", quarantine_reason())
    with state_tasks(stream.sparkSession):
        q1 = _writer(clean, f"{checkpoint_dir}/clean", available_now).format("parquet").start(out_dir)
    q2 = _writer(bad, f"{checkpoint_dir}/quarantine", available_now).format("parquet").start(quarantine_dir)
    return [q1, q2]


DAILY_SCHEMA = "film_id bigint, day date, n_ratings bigint, sum_rating bigint, mean_rating double"


def film_daily_counts(stream: DataFrame) -> DataFrame:
    """Running per-film, per-UTC-day counts, sums and means of de-duplicated valid ratings."""
    # one watermark per query: de-duplication shares the 11-day event-time bound
    rows = stream.filter(is_valid_rating()).withColumn("rated_at", utc_timestamp("epoch_s"))
    rows = rows.withWatermark("rated_at", LATE_DELAY).dropDuplicates(RATING_COLUMNS + ["rated_at"])
    agg = rows.groupBy("film_id", F.window("rated_at", "1 day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("long")).alias("sum_rating")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return agg.select(
        "film_id", day.alias("day"), "n_ratings", "sum_rating", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating")
    )


def start_film_daily_counts(stream: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    sink = _upsert_sink(table_root, ["film_id", "day"], DAILY_SCHEMA)
    with state_tasks(stream.sparkSession):
        return _writer(film_daily_counts(stream), checkpoint_dir, available_now, "update").foreachBatch(sink).start()


LATE_SCHEMA = "arrival_day date, n_rows bigint, n_late bigint, max_delay_s bigint"


def late_arrivals(stream: DataFrame) -> DataFrame:
    """Running per-arrival-day row counts, late rows (delay over an hour) and longest delay."""
    delay = F.floor(F.unix_micros("arrived_at") / 1_000_000) - F.col("epoch_s")
    rows = stream.withColumn("delay", delay).withWatermark("arrived_at", ARRIVAL_DELAY)
    agg = rows.groupBy(F.window("arrived_at", "1 day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("delay") > 3600).alias("n_late"), F.max("delay").alias("max_delay_s")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return agg.select(day.alias("arrival_day"), "n_rows", "n_late", F.col("max_delay_s").cast("long"))


def start_late_arrivals(stream: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    sink = _upsert_sink(table_root, ["arrival_day"], LATE_SCHEMA)
    with state_tasks(stream.sparkSession):
        return _writer(late_arrivals(stream), checkpoint_dir, available_now, "update").foreachBatch(sink).start()


def start_current_ratings(stream: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the current-ratings table (an idempotent merge)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        existing = read_latest(spark, table_root, cur.TABLE_SCHEMA)
        commit(cur.merge(existing, batch), table_root)
        release_unused(spark)  # a merge shuffles the whole table

    return _writer(stream, checkpoint_dir, available_now).foreachBatch(sink).start()


REVENUE_SCHEMA = "product string, purchases bigint, priced bigint, revenue decimal(28,2)"


def product_revenue(stream: DataFrame) -> DataFrame:
    """Running purchases, priced purchases and revenue per product (one state row per product)."""
    p = with_price(stream)
    return p.groupBy("product").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("amount").alias("priced"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )


def start_product_revenue(stream: DataFrame, table_root: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    sink = _upsert_sink(table_root, ["product"], REVENUE_SCHEMA)
    with state_tasks(stream.sparkSession):
        q1 = _writer(product_revenue(stream), f"{checkpoint_dir}/revenue", available_now, "update").foreachBatch(sink).start()
    bad = with_price(stream).filter(F.col("amount").isNull()).select("buyer", "product", "price")
    q2 = _writer(bad, f"{checkpoint_dir}/quarantine", available_now).format("parquet").start(quarantine_dir)
    return [q1, q2]


def run_to_end(queries: Sequence[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    qs = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    for q in qs:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

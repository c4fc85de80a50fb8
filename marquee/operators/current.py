"""Merging batches of the rating log into the current-ratings table.

The table holds one row per (viewer_id, film_id): the latest valid rating (greatest epoch_s,
then arrived_at, then rating), its time, the number of distinct valid events of the pair and
its earlier events.  Keeping the pair's distinct events makes the merge exact and
idempotent: a re-delivered row that arrives in a later batch, or a batch merged twice after a
restart, changes nothing, and a late row older than the stored rating only adds an event.
Most pairs have one event, so their list is empty and the table hardly larger than its latest ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import utc_timestamp
from marquee.operators.ratings import PAIR, is_valid_rating

EVENT = "struct<epoch_s:bigint,arrived_at:timestamp,rating:int>"
TABLE_SCHEMA = (
    "viewer_id bigint, film_id bigint, rating int, rated_at timestamp, n_events bigint, "
    f"epoch_s bigint, arrived_at timestamp, events array<{EVENT}>"
)


def batch_events(batch: DataFrame) -> DataFrame:
    """Valid rows of a log batch as (viewer_id, film_id, events): distinct events per pair."""
    valid = batch.filter(is_valid_rating())
    ev = F.struct(F.col("epoch_s"), F.col("arrived_at"), F.col("rating")).cast(EVENT)
    return valid.groupBy(*PAIR).agg(F.collect_set(ev).alias("events"))


def _finish(pairs: DataFrame) -> DataFrame:
    latest = F.array_max("events")
    return pairs.select(
        *PAIR,
        latest.getField("rating").alias("rating"),
        utc_timestamp(latest.getField("epoch_s")).alias("rated_at"),
        F.size("events").cast("long").alias("n_events"),
        latest.getField("epoch_s").alias("epoch_s"),
        latest.getField("arrived_at").alias("arrived_at"),
        F.array_remove("events", latest).alias("events"),
    )


def merge(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after merging one log batch into ``existing`` (None for an empty table).

    A full outer join by (viewer_id, film_id) unions the stored and the new events of each
    pair; pairs not in the batch pass through unchanged.
    """
    new = batch_events(batch)
    if existing is None:
        return _finish(new)
    stored = F.array(F.struct("epoch_s", "arrived_at", "rating").cast(EVENT))
    old = existing.select(*PAIR, F.concat("events", stored).alias("_old"))
    joined = old.join(new, PAIR, "full_outer")
    empty = F.array().cast(f"array<{EVENT}>")
    events = F.array_distinct(F.concat(F.coalesce("_old", empty), F.coalesce("events", empty)))
    return _finish(joined.select(*PAIR, events.alias("events")))


def public_view(table: DataFrame) -> DataFrame:
    """The table's reporting columns: viewer_id, film_id, rating, rated_at, n_events."""
    return table.select(*PAIR, "rating", "rated_at", "n_events")

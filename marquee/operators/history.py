"""What was known about a viewer and a film at the moment of each rating."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ratings import RATING_COLUMNS
from marquee.session import parallelism
from marquee.sources.snapshots import keep

SECOND = 1_000_000


def _with_known(rows: DataFrame, key: str, name: str, tasks: int) -> DataFrame:
    """``rows`` with ``<name>_n`` and ``<name>_total``: the ratings of their ``key`` that had arrived before their ``_moment``.

    Every rating lies twice on one time line per key: where it arrived, and where it asks what was
    known.  The line is split by time, so a film with a third of all ratings spreads over many tasks,
    and a rating travels with its own question instead of being joined to the answer.
    """
    added, kept = [f"{name}_n", f"{name}_total"], [*rows.columns, "_part"]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Questions with the sums of their key so far in this part; at the end a row with the last key's sums."""
        last, carried = None, {c: 0 for c in added}

        def answered(batch: pa.RecordBatch, sums: dict, is_end: bool) -> pa.RecordBatch:
            columns = {c: batch[c] for c in kept} | {c: pa.array(v, pa.int64()) for c, v in sums.items()}
            return pa.RecordBatch.from_pydict(columns | {"_end": pa.array([is_end] * len(batch))}, schema=arrow)

        for batch in batches:
            if not len(batch):
                continue
            ids, arrived = batch[key].to_numpy(), batch["_arrival"].to_numpy().astype(np.int64)
            start = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            length, sums = np.diff(np.append(start, len(ids))), {}
            for c, value in zip(added, (arrived, arrived * batch["rating"].to_numpy())):
                total = np.cumsum(value)
                before = total[start] - value[start]
                before[0] -= carried[c] if ids[0] == last else 0
                sums[c] = total - np.repeat(before, length)
                carried[c] = int(sums[c][-1])
            last, end = ids[-1], batch.slice(len(batch) - 1)
            asks = arrived == 0
            yield answered(batch.filter(pa.array(asks)), {c: v[asks] for c, v in sums.items()}, False)
        if last is not None:
            yield answered(end, {c: [v] for c, v in carried.items()}, True)

    arrival = F.col("_arrival") == 1
    line = rows.withColumn("_arrival", F.explode(F.array(F.lit(0), F.lit(1))))
    own = [F.col(c) if c in (key, "rating") else F.when(~arrival, F.col(c)).alias(c) for c in rows.columns]
    line = line.select(*own, "_arrival", F.when(arrival, F.col("_arrived")).otherwise(F.col("_moment")).alias("_at"))
    by = [key, "_at", "_arrival"]  # what arrives at the very moment of a question comes after it
    line = line.repartitionByRange(tasks, *by).sortWithinPartitions(*by).withColumn("_part", F.spark_partition_id())
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in rows.schema), T.StructField("_part", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in added), T.StructField("_end", T.BooleanType())])
    arrow = pa.schema([(f.name, {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_()}[f.dataType.simpleString()]) for f in schema])
    summed = keep(line.mapInArrow(sum_up, schema))
    # one row per part: a key that goes on in the next part starts there with its sums so far
    so_far = Window.partitionBy(key).orderBy("_part")
    after = F.lead("_part").over(Window.orderBy("_part"))
    ends = summed.where("_end").select(key, after.alias("_part"), *(F.sum(c).over(so_far).alias(f"_{c}") for c in added))
    found = summed.where("not _end").join(F.broadcast(ends), [key, "_part"], "left")
    return found.select(*rows.columns, *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in added))


def rating_history(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each rating with the number and mean of its viewer's and its film's earlier ratings.

    ``valid`` holds distinct ratings.  Only other rows that had arrived before a rating was made
    (``arrived_at`` before ``epoch_s``) count, so a model trained on the result never looks ahead.
    Adds ``viewer_n``, ``viewer_mean``, ``film_n`` and ``film_mean``; a mean of nothing is null.
    The work is split into ``tasks`` parts, by default one for each core.
    """
    tasks = tasks or parallelism(valid.sparkSession)
    moment, arrived = F.col("epoch_s") * SECOND, F.unix_micros("arrived_at")
    found = valid.where("viewer_id is not null and film_id is not null and epoch_s is not null")
    found = found.select("viewer_id", "film_id", "rating", moment.alias("_moment"), arrived.alias("_arrived"))
    for name in ("viewer", "film"):
        found = _with_known(found, f"{name}_id", name, tasks)
    found = found.withColumns({"epoch_s": F.expr(f"_moment div {SECOND}"), "arrived_at": F.timestamp_micros("_arrived")})
    itself = (F.col("_arrived") < F.col("_moment")).cast("int")  # a wrong clock may date an arrival before its rating
    out = list(RATING_COLUMNS)
    for name in ("viewer", "film"):
        n, total = F.col(f"{name}_n") - itself, F.col(f"{name}_total") - itself * F.col("rating")
        out += [n.alias(f"{name}_n"), F.try_divide(total, n).alias(f"{name}_mean")]
    return found.select(*out)

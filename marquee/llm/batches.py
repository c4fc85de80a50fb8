"""Running a Python function over the texts of a DataFrame in small Arrow slices."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most`` bytes (one row at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema, text: str = "text") -> DataFrame:
    """Apply ``function`` to every slice of ``df``; memory stays bounded however long the texts are."""

    def run(batches):
        for batch in batches:
            for piece in slices(batch, text):
                yield function(piece)

    return df.mapInArrow(run, schema)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A column as Python strings, null as the empty string."""
    return [x or "" for x in batch.column(column).to_pylist()]


def any_columns(*roles: str):
    """Let a function that returns its documents work whatever their other columns are called.

    The function sees ``docs`` with numbered column names, and those of its ``roles`` (parameters
    that name a column) to match; the result gets the original names back.
    """

    def wrap(function):
        signature = inspect.signature(function)

        @functools.wraps(function)
        def run(*args, **kwargs):
            bound = signature.bind(*args, **kwargs)
            bound.apply_defaults()
            docs = bound.arguments["docs"]
            plain = [f"c{i}" for i in range(len(docs.columns))]
            names = dict(zip(map(str.lower, docs.columns), plain))
            bound.arguments |= {"docs": docs.toDF(*plain)} | {role: names[bound.arguments[role].lower()] for role in roles}
            return function(*bound.args, **bound.kwargs).toDF(*docs.columns)

        return run

    return wrap

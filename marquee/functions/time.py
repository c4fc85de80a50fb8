"""Time expressions: epoch seconds to UTC timestamps, hours and named periods of the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_timestamp(epoch_s) -> Column:
    """Epoch seconds as a timestamp (an instant; shown in the session zone, UTC in our jobs)."""
    return F.timestamp_seconds(_c(epoch_s))


def hour_of_day(epoch_s, tz: str = "UTC") -> Column:
    """Hour 0..23 of epoch seconds in the given zone, independent of the session zone."""
    return F.hour(F.from_utc_timestamp(F.timestamp_seconds(_c(epoch_s)), tz)) if tz != "UTC" else F.floor(
        F.pmod(_c(epoch_s), F.lit(86400)) / 3600
    ).cast("int")


def time_of_day(hour, night: str | None = "night") -> Column:
    """Named period: morning 7-11, lunch 12-13, afternoon 14-17, evening 18-22, else night."""
    h = _c(hour)
    return (
        F.when(h.between(7, 11), F.lit("morning"))
        .when(h.between(12, 13), F.lit("lunch"))
        .when(h.between(14, 17), F.lit("afternoon"))
        .when(h.between(18, 22), F.lit("evening"))
        .otherwise(F.lit(night))
    )

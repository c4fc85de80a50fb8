"""Time-based jobs give the same instants and UTC days whatever the session time zone."""

import os

import pytest

from marquee.plans import viewing
from tests.conftest import data_root

DATA = os.path.join(data_root(), "sf0.001")


def as_numbers(df):
    cols = [f"unix_micros({c}) AS {c}" if t == "timestamp" else (f"unix_date({c}) AS {c}" if t == "date" else c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.selectExpr(*cols).collect())


@pytest.mark.parametrize("job", [viewing.daily_rating_volume, viewing.rating_hour_counts, viewing.viewer_rating_sessions, viewing.ingest_ratings])
def test_session_zone_does_not_matter(spark, job):
    utc = as_numbers(job(spark, DATA))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = as_numbers(job(spark, DATA))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other

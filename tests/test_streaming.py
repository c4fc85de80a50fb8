"""How the streaming jobs keep their state."""

import datetime as dt

import pytest

from marquee.streaming import jobs

START = dt.datetime(2022, 1, 1)


def ingest(stream, table, path):
    return jobs.start_ratings_ingest(stream, table, f"{path}/bad", f"{path}/ckpt")


def daily(stream, table, path):
    return jobs.start_film_daily_counts(stream, table, f"{path}/ckpt")


def revenue(stream, table, path):
    return jobs.start_product_revenue(stream, table, f"{path}/bad", f"{path}/ckpt")


@pytest.mark.parametrize("start, schema, row, state", [
    (ingest, jobs.RATING_SCHEMA, (1, 9, 5, 1640995200, START), "clean/state"),
    (daily, jobs.RATING_SCHEMA, (1, 9, 5, 1640995200, START), "state"),
    (revenue, jobs.PURCHASE_SCHEMA, ("Ann", "tea", "2.50"), "revenue/state"),
])
def test_few_state_partitions(spark, tmp_path, start, schema, row, state):
    spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get(jobs.SHUFFLE_PARTITIONS)
    spark.conf.set(jobs.SHUFFLE_PARTITIONS, "40")
    try:
        jobs.run_to_end(start(jobs.read_landing(spark, f"{tmp_path}/landing", schema), f"{tmp_path}/table", tmp_path))
        assert spark.conf.get(jobs.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(jobs.SHUFFLE_PARTITIONS, before)
    partitions = [p for p in (tmp_path / "ckpt" / state / "0").iterdir() if p.name.isdigit()]
    assert len(partitions) == jobs.STATE_TASKS * spark.sparkContext.defaultParallelism

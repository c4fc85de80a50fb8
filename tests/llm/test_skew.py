"""Joins that split frequent keys give the plain join's rows and spread them."""

from pyspark.sql import functions as F

from marquee.llm.skew import join_evenly


def test_equals_a_plain_join(spark):
    keys = [0] * 9000 + [1] * 900 + list(range(2, 3000)) + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    table = rows.where("key is not null and key % 3 < 2").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    columns = ["id", "key", "n", "last"]
    found = join_evenly(rows, table, "key", "n", "id").select(columns)
    plain = rows.join(table, "key").select(columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
    assert join_evenly(rows, table.limit(0), "key", "n", "id").count() == 0
    assert join_evenly(rows.limit(0), table, "key", "n", "id").count() == 0


def test_one_key_goes_to_many_tasks(spark):
    rows = spark.range(20_000).select("id", F.lit(7).alias("key"))
    table = rows.groupBy("key").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tasks = join_evenly(rows, table, "key", "n", "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(r["count"] for r in tasks) < 20_000 / 4

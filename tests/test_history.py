"""Rating history: one film's time line split over many tasks, against a plain count."""

import random

from pyspark.sql import functions as F

from marquee.operators.history import rating_history


def test_a_popular_film_is_split_by_time_and_no_rating_is_joined_to_its_answer(spark):
    rng = random.Random(3)
    rows = sorted({(rng.randrange(40), rng.choice([1, 1, 1, 2, 3]), rng.randint(1, 5), at := rng.randrange(60), at + rng.randrange(-2, 9)) for _ in range(900)})
    table = spark.createDataFrame(rows, "viewer_id long, film_id long, rating int, epoch_s long, arrived long")
    out = rating_history(table.withColumn("arrived_at", F.timestamp_seconds("arrived")).drop("arrived"), 7)
    got = {(r.viewer_id, r.film_id, r.rating, r.epoch_s, int(r.arrived_at.timestamp())): (r.viewer_n, r.viewer_mean, r.film_n, r.film_mean) for r in out.collect()}
    want = {}
    for row in rows:
        known = [[r[2] for r in rows if r != row and r[i] == row[i] and r[4] < row[3]] for i in (0, 1)]
        want[row] = tuple(x for k in known for x in (len(k), sum(k) / len(k) if k else None))
    assert got == want
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()

import datetime as dt
import os
import tempfile

from marquee.operators import ratings as rt
from marquee.operators.current import TABLE_SCHEMA
from marquee.plans import current
from marquee.sources.snapshots import read_latest
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")
SCHEMA = "viewer_id long, film_id long, rating int, epoch_s long, arrived_at timestamp"


def table(spark, root):
    return sorted(tuple(r) for r in current.read_current(spark, root).collect())


def test_batches_equal_one_load(spark):
    log = spark.read.parquet(f"{ODD}/film_ratings.parquet")
    one = tempfile.mkdtemp(prefix="cur-one-")
    many = tempfile.mkdtemp(prefix="cur-many-")
    current.load_in_batches(spark, log, one, 1)
    current.load_in_batches(spark, log, many, 4)
    expected = rt.current_ratings(log).select("viewer_id", "film_id", "rating", "rated_at", "n_events")
    exp = sorted(tuple(r) for r in expected.collect())
    assert table(spark, one) == exp
    assert table(spark, many) == exp


def test_replayed_batch_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="cur-late-")
    t0 = dt.datetime(2022, 1, 1)
    new = [(1, 9, 5, 2000, t0), (1, 9, 5, 2000, t0)]
    current.merge_batch(spark, root, spark.createDataFrame(new, SCHEMA))
    # a late, older re-rating arrives later; then the first batch is delivered again
    late = [(1, 9, 2, 1000, t0 + dt.timedelta(days=3)), (1, 9, 7, 3000, t0)]
    current.merge_batch(spark, root, spark.createDataFrame(late, SCHEMA))
    current.merge_batch(spark, root, spark.createDataFrame(new, SCHEMA))
    rows = current.read_current(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.rating, r.n_events) == (5, 2)
    assert r.rated_at == dt.datetime(1970, 1, 1, 0, 33, 20)


def test_table_repeats_no_event(spark):
    root = tempfile.mkdtemp(prefix="cur-small-")
    t0 = dt.datetime(2022, 1, 1)
    log = [(1, 9, 5, 2000, t0), (1, 9, 4, 1000, t0), (2, 9, 3, 2000, t0)]
    for _ in range(2):
        current.merge_batch(spark, root, spark.createDataFrame(log, SCHEMA))
    rows = read_latest(spark, root, TABLE_SCHEMA).orderBy("viewer_id").collect()
    assert [(r.n_events, [e.rating for e in r.events]) for r in rows] == [(2, [4]), (1, [])]


def test_upsert_query(spark):
    got = current.upsert_current_ratings(spark, ODD).count()
    assert got == rt.current_ratings(spark.read.parquet(f"{ODD}/film_ratings.parquet")).count()

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from marquee.plans import pages, recommender, shop, text, viewing
from marquee.sources.snapshots import read_latest, save
from tests.conftest import data_root, rows_of

ODD = os.path.join(data_root(), "odd")


def out_dir():
    return tempfile.mkdtemp(prefix="job-out-")


def test_ingest_ratings_writes_and_reruns(spark):
    out = out_dir()
    first = sorted(map(tuple, viewing.write_ingested_ratings(spark, ODD, out).collect()))
    viewing.write_ingested_ratings(spark, ODD, out)
    again = sorted(map(tuple, read_latest(spark, f"{out}/ratings").collect()))
    assert first == again and len(first) == len(set(first))
    q = read_latest(spark, f"{out}/ratings_quarantine")
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"null_rating", "rating_out_of_range", "unknown_viewer", "unknown_film"}
    raw = spark.read.parquet(f"{ODD}/film_ratings.parquet").count()
    assert q.count() + len(first) <= raw


def test_stop_between_writes_keeps_the_old_table(spark, monkeypatch):
    out = out_dir()
    first = viewing.write_ingested_ratings(spark, ODD, out).count()
    calls = []

    def stop_at_second(df, root):
        calls.append(root)
        if len(calls) == 2:
            raise InterruptedError("stopped for the test")
        return save(df, root)

    monkeypatch.setattr(viewing, "save", stop_at_second)
    with pytest.raises(InterruptedError):
        viewing.write_ingested_ratings(spark, ODD, out)
    assert read_latest(spark, f"{out}/ratings").count() == first
    monkeypatch.undo()
    assert viewing.write_ingested_ratings(spark, ODD, out).count() == first


def test_word_count_lines(spark):
    out = f"{out_dir()}/words"
    written = [tuple(r) for r in text.write_word_count(spark, ODD, out).collect()]
    assert written == [tuple(r) for r in text.word_count(spark, ODD).collect()]
    with pytest.raises(AnalysisException):
        text.write_word_count(spark, ODD, out)


def test_catalogs_written(spark):
    out = out_dir()
    assert rows_of(viewing.write_ingested_viewers(spark, ODD, out)) == rows_of(viewing.ingest_viewers(spark, ODD))
    assert rows_of(viewing.write_ingested_films(spark, ODD, out)) == rows_of(viewing.ingest_films(spark, ODD))


def test_ingest_purchases_and_pages_quarantine(spark):
    out = out_dir()
    shop.write_ingested_purchases(spark, ODD, out)
    raw = spark.read.parquet(f"{ODD}/shop_purchases.parquet").count()
    assert spark.read.parquet(f"{out}/purchases").count() + spark.read.parquet(f"{out}/purchases_quarantine").count() == raw
    pages.write_ingested_pages(spark, ODD, out)
    raw = spark.read.parquet(f"{ODD}/web_pages.parquet").count()
    assert spark.read.parquet(f"{out}/pages").count() + spark.read.parquet(f"{out}/pages_quarantine").count() == raw


def test_recommender_job_writes_outputs(spark):
    out = out_dir()
    report = recommender.film_recommender_job(spark, ODD, out).first()
    assert report.rmse == report.mse ** 0.5 and 0 <= report.map_at_10 <= 1
    recs = spark.read.parquet(f"{out}/recommendations")
    viewers = spark.read.parquet(f"{out}/viewer_factors").count()
    assert recs.select("viewer_id").distinct().count() == viewers
    assert spark.read.parquet(f"{out}/film_factors").count() > 0


def test_scored_pages_written(spark):
    out = out_dir()
    pages.write_scored_pages(spark, ODD, out)
    rows = spark.read.parquet(f"{out}/scored_pages").collect()
    assert rows and all(r.prediction == (1.0 if r.score > 0 else 0.0) for r in rows)

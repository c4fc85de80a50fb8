"""Viewer profiles and the film catalog: normalization and parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import clean_title, release_year, strip_ws

MIN_AGE, MAX_AGE = 5, 110


def _nonempty(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def occupation_key(col="occupation") -> Column:
    """Occupation trimmed and lower-cased; empty becomes NULL."""
    return _nonempty(F.lower(strip_ws(col)))


def gender_key(col="gender") -> Column:
    """Gender trimmed and upper-cased; empty becomes NULL."""
    return _nonempty(F.upper(strip_ws(col)))


def zip_key(col="zip_code") -> Column:
    """Zip code trimmed, kept as text; empty becomes NULL."""
    return _nonempty(strip_ws(col))


def plausible_age(col="age") -> Column:
    c = F.col(col)
    return F.when(c.between(MIN_AGE, MAX_AGE), c)


def clean_viewers(viewers: DataFrame) -> DataFrame:
    """One row per input row: gender M/F or NULL, lower-case occupation, text zip, plausible age."""
    g = gender_key()
    z = zip_key()
    return viewers.select(
        "viewer_id",
        plausible_age().alias("age"),
        F.when(g.isin("M", "F"), g).alias("gender"),
        occupation_key().alias("occupation"),
        z.alias("zip_code"),
        F.when(z.isNotNull(), z.rlike("^[0-9]{5}$")).alias("zip_is_numeric"),
    )


def parse_films(films: DataFrame) -> DataFrame:
    """Adds clean_title and release_year to each catalog row."""
    return films.select(
        "film_id",
        "title",
        clean_title("title").alias("clean_title"),
        release_year("release_date").alias("release_year"),
        "url",
        "genres",
    )


def film_genres(films: DataFrame) -> DataFrame:
    """(film_id, genre) for each distinct genre of each film; films without genres drop out."""
    return films.select("film_id", F.explode(F.array_distinct("genres")).alias("genre"))


def master_films(films: DataFrame) -> DataFrame:
    """``film_id`` and ``master_id``: the smallest id among entries with the same title.

    Titles are compared without outer white space and case; an entry without a title stands alone.
    """
    keyed = films.select("film_id", _nonempty(F.lower(strip_ws("title"))).alias("key"))
    masters = keyed.where("key is not null").groupBy("key").agg(F.min("film_id").alias("master_id"))
    return keyed.join(masters, "key", "left").select("film_id", F.coalesce("master_id", "film_id").alias("master_id"))

"""Jobs over the viewing data: viewers, films and the rating log.

Each job takes the Spark session and a data folder holding the raw tables and returns the
result as a DataFrame.  Jobs that persist results also have a ``write_*`` form taking an
output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import hour_of_day, time_of_day
from marquee.functions.vectors import one_hot
from marquee.operators import activity, catalog, profile, ratings as rt
from marquee.operators.history import rating_history
from marquee.plans.text import title_term_vectors
from marquee.session import parallelism, scratch_path
from marquee.sources import load
from marquee.sources.snapshots import save

# Year from which film ages are counted.
AGE_AS_OF = 1998
# Viewer looked up by default in the single-viewer report.
DEFAULT_VIEWER = 789


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "film_ratings")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.valid_ratings(_ratings(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.current_ratings(_ratings(spark, data_dir))


# --- viewers -------------------------------------------------------------------------------


def viewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers and distinct genders, occupations and zip codes (normalized, non-empty)."""
    v = load(spark, data_dir, "viewers")
    return v.agg(
        F.count(F.lit(1)).alias("n_viewers"),
        F.count_distinct(catalog.gender_key()).alias("n_genders"),
        F.count_distinct(catalog.occupation_key()).alias("n_occupations"),
        F.count_distinct(catalog.zip_key()).alias("n_zip_codes"),
    )


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per normalized occupation, least common first (NULL group last on ties)."""
    v = load(spark, data_dir, "viewers").select(catalog.occupation_key().alias("occupation"))
    counts = profile.value_counts(v, "occupation")
    return counts.orderBy(F.asc("n"), F.asc_nulls_last("occupation"))


def occupation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized occupations numbered 0..k-1 in code-point order."""
    v = load(spark, data_dir, "viewers").select(catalog.occupation_key().alias("occupation"))
    return profile.dense_index(v, "occupation").select("occupation", F.col("idx").cast("int").alias("idx"))


def viewer_occupation_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's occupation as a one-hot vector over the sorted occupation index."""
    v = load(spark, data_dir, "viewers").select("viewer_id", catalog.occupation_key().alias("occupation"))
    index = profile.dense_index(v, "occupation")
    k = index.agg(F.count(F.lit(1))).scalar()
    joined = v.join(index, "occupation", "left")
    return joined.select(
        "viewer_id",
        F.col("idx").cast("int").alias("occupation_idx"),
        one_hot(F.col("idx"), k).alias("one_hot"),
    )


def viewer_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of plausible viewer ages (5..110) in 20 bins."""
    v = load(spark, data_dir, "viewers").select(catalog.plausible_age().alias("age"))
    return profile.histogram(v, "age", 20)


def ingest_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned viewer profiles (one row per input row)."""
    return catalog.clean_viewers(load(spark, data_dir, "viewers"))


def write_ingested_viewers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned viewers to ``out_dir/viewers``."""
    return save(ingest_viewers(spark, data_dir), f"{out_dir or scratch_path(spark, 'viewers')}/viewers")


# --- films ---------------------------------------------------------------------------------


def ingest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed film catalog: clean title and release year."""
    return catalog.parse_films(load(spark, data_dir, "films"))


def write_ingested_films(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed catalog to ``out_dir/films``."""
    return save(ingest_films(spark, data_dir), f"{out_dir or scratch_path(spark, 'films')}/films")


def film_age_counts(spark: SparkSession, data_dir: str, as_of: int = AGE_AS_OF) -> DataFrame:
    """Films per age in years (as_of - release year); films without a year left out."""
    f = ingest_films(spark, data_dir).filter(F.col("release_year").isNotNull())
    ages = f.select((F.lit(as_of) - F.col("release_year")).cast("int").alias("age"))
    return profile.value_counts(ages, "age")


def film_year_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every film, missing years filled with the exact median year (truncated)."""
    f = ingest_films(spark, data_dir).select("film_id", "release_year")
    median = f.agg(F.median("release_year")).scalar()
    return f.select(
        "film_id",
        "release_year",
        F.coalesce(F.col("release_year"), median.cast("int")).alias("year_filled"),
        (F.col("release_year").isNull() & median.isNotNull()).alias("imputed"),
    )


# --- ratings -------------------------------------------------------------------------------


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, max, mean, exact median and population stdev of valid ratings."""
    return profile.summary_stats(_valid(spark, data_dir), "rating")


def rating_activity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per catalog viewer and per catalog film (true division)."""
    n_viewers = load(spark, data_dir, "viewers").agg(F.count(F.lit(1))).scalar()
    n_films = load(spark, data_dir, "films").agg(F.count(F.lit(1))).scalar()
    n = _valid(spark, data_dir).agg(F.count(F.lit(1)).alias("n_ratings"))
    return n.select(
        "n_ratings",
        F.try_divide(F.col("n_ratings").cast("double"), n_viewers).alias("per_viewer"),
        F.try_divide(F.col("n_ratings").cast("double"), n_films).alias("per_film"),
    )


def rating_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each valid rating value."""
    counts = profile.value_counts(_valid(spark, data_dir), "rating")
    return profile.shares(counts)


def ratings_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of each viewer who rated."""
    return activity.ratings_per_viewer(_valid(spark, data_dir))


def ratings_per_viewer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of ratings per viewer in 200 bins."""
    return profile.histogram(activity.ratings_per_viewer(_valid(spark, data_dir)), "n", 200)


def films_by_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct films each viewer rated validly."""
    pairs = _ratings(spark, data_dir).filter(rt.is_valid_rating()).select("viewer_id", "film_id").distinct()
    return pairs.groupBy("viewer_id").agg(F.sort_array(F.collect_list("film_id")).alias("film_ids"))


def rating_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per UTC hour, with the named period of the day."""
    hours = _valid(spark, data_dir).select(hour_of_day("epoch_s").alias("hour"))
    counts = profile.value_counts(hours, "hour")
    return counts.select(F.col("hour").cast("int").alias("hour"), time_of_day(F.col("hour")).alias("period"), "n")


def viewer_rating_lookup(spark: SparkSession, data_dir: str, viewer_id: int = DEFAULT_VIEWER) -> DataFrame:
    """All distinct valid ratings of one viewer, with film titles."""
    mine = _ratings(spark, data_dir).filter(F.col("viewer_id") == F.lit(viewer_id))
    v = rt.valid_ratings(mine)
    titles = load(spark, data_dir, "films").select("film_id", "title")
    return v.join(titles, "film_id", "left").select("viewer_id", "film_id", "rating", "epoch_s", "title")


def top_rated_by_viewer(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each viewer's k highest current ratings (ties by film id), with titles."""
    cur = _current(spark, data_dir).select("viewer_id", "film_id", "rating")
    top = activity.top_k_per_group(cur, ["viewer_id"], [F.desc("rating"), F.asc("film_id")], k)
    titles = load(spark, data_dir, "films").select("film_id", "title")
    return top.join(titles, "film_id", "left").select("viewer_id", "rank", "film_id", "rating", "title")


def rating_log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty log rows in arrival order."""
    return activity.log_head(_ratings(spark, data_dir), 20)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings, rated films and mean rating per genre."""
    return activity.genre_rating_summary(_current(spark, data_dir), load(spark, data_dir, "films"))


def occupation_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean current rating per (viewer occupation, film genre)."""
    return activity.occupation_genre_affinity(
        _current(spark, data_dir), load(spark, data_dir, "viewers"), load(spark, data_dir, "films")
    )


def film_leaderboard(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Twenty best-rated films with at least ``min_count`` current ratings."""
    return activity.film_leaderboard(_current(spark, data_dir), ingest_films(spark, data_dir), min_count, 20)


def rerating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once: first and last rating and the change."""
    return activity.rerating_changes(_valid(spark, data_dir))


RATING_HISTORY_FEATURES_SQL = """
WITH v AS (
  SELECT row_number() OVER () AS i, *, epoch_us(arrived_at) AS arrived, epoch_s * 1000000 AS moment
  FROM (SELECT DISTINCT viewer_id, film_id, rating, epoch_s, arrived_at FROM film_ratings WHERE rating BETWEEN 1 AND 5)
), by_viewer AS (
  SELECT v.i, count(*) AS n, avg(h.rating) AS mean
  FROM v JOIN v h ON h.viewer_id = v.viewer_id AND h.arrived < v.moment AND h.i <> v.i GROUP BY v.i
), by_film AS (
  SELECT v.i, count(*) AS n, avg(h.rating) AS mean
  FROM v JOIN v h ON h.film_id = v.film_id AND h.arrived < v.moment AND h.i <> v.i GROUP BY v.i
)
SELECT v.viewer_id, v.film_id, v.rating, v.epoch_s, v.arrived_at::TIMESTAMP AS arrived_at,
       coalesce(a.n, 0) AS viewer_n, a.mean AS viewer_mean, coalesce(b.n, 0) AS film_n, b.mean AS film_mean
FROM v LEFT JOIN by_viewer a USING (i) LEFT JOIN by_film b USING (i)
"""


# Ratings whose history one task sums up: about 200 MB to sort.
RATINGS_PER_TASK = 1_000_000


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with what was known about its viewer and its film when it was made."""
    tasks = max(parallelism(spark), -(-_ratings(spark, data_dir).count() // RATINGS_PER_TASK))
    return rating_history(_valid(spark, data_dir), tasks)


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, active viewers and rated films per UTC day."""
    return activity.daily_volume(_valid(spark, data_dir))


def viewer_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: sessions split at gaps over 30 minutes, the longest, first and last time."""
    return activity.viewer_sessions(_ratings(spark, data_dir).filter(rt.is_valid_rating()), 1800)


# Sketches that one task holds: about 130 MB.
FILMS_PER_TASK = 10_000


def approx_film_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers with a valid rating per film (HyperLogLog++, 1% rsd).

    A sketch takes 13 KB, so each film is counted in one task only, and no task has many films.
    """
    v = _ratings(spark, data_dir).filter(rt.is_valid_rating()).select("film_id", "viewer_id")
    films = v.agg(F.approx_count_distinct("film_id")).first()[0]
    v = v.repartition(max(parallelism(spark), -(-films // FILMS_PER_TASK)), "film_id")
    return v.groupBy("film_id").agg(F.approx_count_distinct("viewer_id", 0.01).alias("viewers"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: n and approximate median and 90th percentile of valid ratings."""
    return activity.approx_quantiles(_valid(spark, data_dir), "film_id", "rating")


def sample_ratings_per_film(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable per-film sample of distinct valid ratings."""
    return activity.stratified_sample(_valid(spark, data_dir), "film_id", fraction, seed, rt.RATING_COLUMNS)


def viewing_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of named metrics over viewers, films and valid ratings (metric, value)."""
    v = load(spark, data_dir, "viewers")
    vs = v.agg(
        F.struct(
            F.count(F.lit(1)).alias("n_viewers"),
            F.count_distinct(catalog.gender_key()).alias("n_genders"),
            F.count_distinct(catalog.occupation_key()).alias("n_occupations"),
            F.count_distinct(catalog.zip_key()).alias("n_zip_codes"),
        )
    ).scalar()
    n_films = load(spark, data_dir, "films").agg(F.count(F.lit(1))).scalar()
    stats = profile.summary_stats(_valid(spark, data_dir), "rating").withColumn("v", vs)
    d = "double"

    def when_rows(value, rows):
        # a metric over an empty input is NULL, not 0
        return F.when(rows > 0, value).cast(d)

    viewers_n = F.col("v.n_viewers")
    wide = stats.select(
        when_rows(viewers_n, viewers_n).alias("n_viewers"),
        when_rows(F.col("v.n_genders"), viewers_n).alias("n_genders"),
        when_rows(F.col("v.n_occupations"), viewers_n).alias("n_occupations"),
        when_rows(F.col("v.n_zip_codes"), viewers_n).alias("n_zip_codes"),
        when_rows(n_films, n_films).alias("n_films"),
        when_rows(F.col("n"), F.col("n")).alias("n_ratings"),
        F.col("min").cast(d).alias("rating_min"),
        F.col("max").cast(d).alias("rating_max"),
        F.col("mean").alias("rating_mean"),
        F.col("median").alias("rating_median"),
        F.col("stdev").alias("rating_stdev"),
        F.try_divide(F.col("n").cast(d), F.col("v.n_viewers")).alias("ratings_per_viewer"),
        F.try_divide(F.col("n").cast(d), n_films).alias("ratings_per_film"),
    )
    return wide.unpivot([], wide.columns, "metric", "value")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid log rows (known viewer and film) with rated_at and is_late."""
    checked = rt.check_ratings(_ratings(spark, data_dir), load(spark, data_dir, "viewers"), load(spark, data_dir, "films"))
    return rt.clean_ratings(checked)


def write_ingested_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected rows to ``out_dir/ratings_quarantine`` and the clean table to ``out_dir/ratings``.

    Both are snapshots: a run stopped part-way leaves the tables of the run before, and running
    again gives the same rows, none twice.  Each output re-reads the log: two scans cost less than
    writing the whole checked log once more to share it.
    """
    out = out_dir or scratch_path(spark, "ratings")
    checked = rt.check_ratings(_ratings(spark, data_dir), load(spark, data_dir, "viewers"), load(spark, data_dir, "films"))
    save(rt.quarantine_ratings(checked), f"{out}/ratings_quarantine")
    return save(rt.clean_ratings(checked), f"{out}/ratings")



def viewing_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features per current rating: viewer occupation one-hot, film year, title terms, time of day.

    Viewer and film features are built once per viewer and per film, then joined to the
    ratings, so the heavy per-row work is only the hour and period of each rating.
    """
    viewer_feats = viewer_occupation_one_hot(spark, data_dir)
    film_years = film_year_imputed(spark, data_dir).select("film_id", "year_filled")
    film_terms = title_term_vectors(spark, data_dir).select(
        "film_id", F.col("size").alias("title_size"), F.col("indices").alias("title_indices")
    )
    cur = _current(spark, data_dir).select("viewer_id", "film_id", "rating", "epoch_s")
    hour = hour_of_day("epoch_s")
    rows = cur.select("viewer_id", "film_id", "rating", hour.alias("hour"), time_of_day(hour).alias("period"))
    out = rows.join(viewer_feats, "viewer_id", "left").join(film_years, "film_id", "left").join(film_terms, "film_id", "left")
    return out.select(
        "viewer_id",
        "film_id",
        "rating",
        "hour",
        "period",
        "occupation_idx",
        F.col("one_hot").alias("occupation_one_hot"),
        F.col("year_filled").alias("release_year"),
        "title_size",
        "title_indices",
    )


# --- DuckDB SQL stating what the jobs above return (the tests compare the jobs with it) ------

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_YEAR = "CASE WHEN regexp_full_match(right(release_date, 4), '[0-9]{4}') THEN CAST(right(release_date, 4) AS INT) END"
_CLEAN = (
    r"CASE WHEN regexp_matches(title, '\([A-Za-z0-9_]+\)') "
    r"THEN regexp_replace(regexp_extract(title, '(?s)^(.*?)\([A-Za-z0-9_]+\)', 1), '^\s+|\s+$', '', 'g') ELSE title END"
)
_VALID = (
    "v AS (SELECT DISTINCT viewer_id, film_id, rating, epoch_s, arrived_at FROM film_ratings "
    "WHERE rating BETWEEN 1 AND 5)"
)
_CURRENT = (
    _VALID
    + ", cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id, film_id "
    "ORDER BY epoch_s DESC, arrived_at DESC, rating DESC) AS rn, count(*) OVER (PARTITION BY viewer_id, film_id) "
    "AS n_events FROM v) WHERE rn = 1)"
)
_OCC = f"NULLIF(lower({_TRIM.format('occupation')}), '')"

RATING_STATS_SQL = f"""
WITH {_VALID}
SELECT count(*)::BIGINT AS n, min(rating)::INT AS min, max(rating)::INT AS max, avg(rating)::DOUBLE AS mean,
       median(rating)::DOUBLE AS median, stddev_pop(rating)::DOUBLE AS stdev
FROM v
"""

RATING_VALUE_SHARES_SQL = f"""
WITH {_VALID}
SELECT rating::INT AS rating, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM v GROUP BY rating
"""

RATINGS_PER_VIEWER_SQL = f"""
WITH {_VALID}
SELECT viewer_id, count(*)::BIGINT AS n FROM v GROUP BY viewer_id
"""

RATING_ACTIVITY_MEANS_SQL = f"""
WITH {_VALID}
SELECT count(*)::BIGINT AS n_ratings,
       count(*)::DOUBLE / NULLIF((SELECT count(*) FROM viewers), 0) AS per_viewer,
       count(*)::DOUBLE / NULLIF((SELECT count(*) FROM films), 0) AS per_film
FROM v
"""

VIEWER_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS n_viewers,
       count(DISTINCT NULLIF(upper({_TRIM.format('gender')}), ''))::BIGINT AS n_genders,
       count(DISTINCT {_OCC})::BIGINT AS n_occupations,
       count(DISTINCT NULLIF({_TRIM.format('zip_code')}, ''))::BIGINT AS n_zip_codes
FROM viewers
"""

OCCUPATION_COUNTS_SQL = f"""
SELECT {_OCC} AS occupation, count(*)::BIGINT AS n FROM viewers GROUP BY 1
"""

OCCUPATION_INDEX_SQL = f"""
SELECT occupation, (row_number() OVER (ORDER BY occupation) - 1)::INT AS idx
FROM (SELECT DISTINCT {_OCC} AS occupation FROM viewers) WHERE occupation IS NOT NULL
"""

VIEWER_OCCUPATION_ONE_HOT_SQL = f"""
WITH o AS (SELECT viewer_id, {_OCC} AS occupation FROM viewers),
idx AS (SELECT occupation, (row_number() OVER (ORDER BY occupation) - 1)::INT AS idx
        FROM (SELECT DISTINCT occupation FROM o WHERE occupation IS NOT NULL)),
k AS (SELECT count(*) AS k FROM idx)
SELECT o.viewer_id, idx.idx AS occupation_idx,
       list_transform(range((SELECT k FROM k)), lambda j: CASE WHEN j = idx.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
FROM o LEFT JOIN idx USING (occupation)
"""

FILM_AGE_COUNTS_SQL = f"""
SELECT (1998 - y)::INT AS age, count(*)::BIGINT AS n FROM (SELECT {_YEAR} AS y FROM films) WHERE y IS NOT NULL GROUP BY 1
"""

FILMS_BY_VIEWER_SQL = """
SELECT viewer_id, list_sort(list(DISTINCT film_id)) AS film_ids
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY viewer_id
"""

FILM_YEAR_IMPUTED_SQL = f"""
WITH f AS (SELECT film_id, {_YEAR} AS y FROM films), m AS (SELECT median(y) AS med FROM f)
SELECT film_id, y AS release_year, coalesce(y, CAST(trunc((SELECT med FROM m)) AS INT)) AS year_filled,
       (y IS NULL AND (SELECT med FROM m) IS NOT NULL) AS imputed
FROM f
"""

RATING_HOUR_COUNTS_SQL = f"""
WITH {_VALID}, h AS (SELECT ((epoch_s // 3600) % 24)::INT AS hour FROM v)
SELECT hour,
       CASE WHEN hour BETWEEN 7 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 13 THEN 'lunch'
            WHEN hour BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS period,
       count(*)::BIGINT AS n
FROM h GROUP BY hour
"""

VIEWER_RATING_LOOKUP_SQL = f"""
WITH {_VALID}
SELECT v.viewer_id, v.film_id, v.rating, v.epoch_s, f.title FROM v LEFT JOIN films f USING (film_id)
WHERE v.viewer_id = {DEFAULT_VIEWER}
"""

TOP_RATED_BY_VIEWER_SQL = f"""
WITH {_CURRENT},
r AS (SELECT viewer_id, film_id, rating,
             row_number() OVER (PARTITION BY viewer_id ORDER BY rating DESC, film_id) AS rank FROM cur)
SELECT r.viewer_id, r.rank::INT AS rank, r.film_id, r.rating, f.title
FROM r LEFT JOIN films f USING (film_id) WHERE r.rank <= 10
"""

RATING_LOG_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY arrived_at NULLS FIRST, viewer_id NULLS FIRST, film_id NULLS FIRST,
                                   epoch_s NULLS FIRST, rating NULLS FIRST)::INT AS pos,
       viewer_id, film_id, rating, epoch_s, arrived_at::TIMESTAMP AS arrived_at
FROM film_ratings QUALIFY pos <= 20
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH {_CURRENT}, g AS (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films)
SELECT genre, count(*)::BIGINT AS n_ratings, count(DISTINCT film_id)::BIGINT AS n_films, avg(rating) AS mean_rating
FROM cur JOIN g USING (film_id) GROUP BY genre
"""

OCCUPATION_GENRE_AFFINITY_SQL = f"""
WITH {_CURRENT}, g AS (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films),
o AS (SELECT viewer_id, {_OCC} AS occupation FROM viewers)
SELECT o.occupation, g.genre, count(*)::BIGINT AS n, avg(cur.rating) AS mean_rating
FROM cur JOIN g USING (film_id) LEFT JOIN o USING (viewer_id) GROUP BY o.occupation, g.genre
"""

FILM_LEADERBOARD_SQL = f"""
WITH {_CURRENT},
p AS (SELECT film_id, count(*)::BIGINT AS n, avg(rating) AS mean_rating FROM cur GROUP BY film_id HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n DESC, film_id) AS rank FROM p)
SELECT r.rank::INT AS rank, r.film_id, r.n, r.mean_rating, {_CLEAN.replace('title', 'f.title')} AS clean_title
FROM r LEFT JOIN films f USING (film_id) WHERE r.rank <= 20
"""

RERATING_CHANGES_SQL = f"""
WITH {_VALID},
p AS (SELECT viewer_id, film_id, count(*)::BIGINT AS n_events,
             arg_min(rating, (epoch_s, arrived_at, rating))::INT AS first_rating,
             arg_max(rating, (epoch_s, arrived_at, rating))::INT AS last_rating
      FROM v GROUP BY viewer_id, film_id HAVING count(*) >= 2)
SELECT *, (last_rating - first_rating)::INT AS delta FROM p
"""

DAILY_RATING_VOLUME_SQL = f"""
WITH {_VALID}
SELECT (DATE '1970-01-01' + CAST(epoch_s // 86400 AS INT)) AS day, count(*)::BIGINT AS n_ratings,
       count(DISTINCT viewer_id)::BIGINT AS n_viewers, count(DISTINCT film_id)::BIGINT AS n_films
FROM v GROUP BY 1
"""

INGEST_VIEWERS_SQL = f"""
SELECT viewer_id,
       CASE WHEN age BETWEEN 5 AND 110 THEN age END AS age,
       CASE WHEN upper({_TRIM.format('gender')}) IN ('M', 'F') THEN upper({_TRIM.format('gender')}) END AS gender,
       {_OCC} AS occupation,
       NULLIF({_TRIM.format('zip_code')}, '') AS zip_code,
       CASE WHEN NULLIF({_TRIM.format('zip_code')}, '') IS NULL THEN NULL
            ELSE regexp_full_match({_TRIM.format('zip_code')}, '[0-9]{{5}}') END AS zip_is_numeric
FROM viewers
"""

INGEST_FILMS_SQL = f"""
SELECT film_id, title, {_CLEAN} AS clean_title, {_YEAR} AS release_year, url, genres FROM films
"""

INGEST_RATINGS_SQL = """
SELECT DISTINCT viewer_id, film_id, rating, epoch_s, arrived_at::TIMESTAMP AS arrived_at,
       make_timestamp(epoch_s * 1000000) AS rated_at,
       (epoch_us(arrived_at) - epoch_s * 1000000) > 3600000000 AS is_late
FROM film_ratings
WHERE rating BETWEEN 1 AND 5 AND viewer_id IN (SELECT viewer_id FROM viewers) AND film_id IN (SELECT film_id FROM films)
"""

UPSERT_CURRENT_RATINGS_SQL = f"""
WITH {_CURRENT}
SELECT viewer_id, film_id, rating, make_timestamp(epoch_s * 1000000) AS rated_at, n_events::BIGINT AS n_events FROM cur
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    """Equal-width density histogram of ``values_sql`` (one column ``x``), empty bins kept."""
    return f"""
WITH vals AS ({values_sql}),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS total FROM vals),
b AS (SELECT least(greatest(floor((x - lo) * {bins} / (hi - lo)) + 1, 1), {bins})::INT AS b0, x, lo, hi FROM vals, s),
c AS (SELECT CASE WHEN b0 > 1 AND x < lo + (b0 - 1) * ((hi - lo) / {bins}) THEN b0 - 1
                  WHEN b0 < {bins} AND x >= lo + b0 * ((hi - lo) / {bins}) THEN b0 + 1 ELSE b0 END AS bin
      FROM b),
n AS (SELECT bin, count(*) AS n FROM c GROUP BY bin)
SELECT g.bin::INT AS bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / {bins}) AS lo,
       CASE WHEN g.bin = {bins} THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / {bins}) END AS hi,
       coalesce(n.n, 0)::BIGINT AS n,
       coalesce(n.n, 0) / (s.total * ((s.hi - s.lo) / {bins})) AS density
FROM s, (SELECT unnest(range(1, {bins} + 1)) AS bin) g LEFT JOIN n USING (bin)
WHERE s.total > 0
"""


VIEWER_AGE_HISTOGRAM_SQL = _histogram_sql("SELECT age::DOUBLE AS x FROM viewers WHERE age BETWEEN 5 AND 110", 20)

RATINGS_PER_VIEWER_HISTOGRAM_SQL = _histogram_sql(
    f"WITH {_VALID} SELECT count(*)::DOUBLE AS x FROM v GROUP BY viewer_id", 200
)

VIEWING_DATA_PROFILE_SQL = f"""
WITH {_VALID},
vw AS (SELECT count(*) AS n_viewers,
              count(DISTINCT NULLIF(upper({_TRIM.format('gender')}), '')) AS n_genders,
              count(DISTINCT {_OCC}) AS n_occupations,
              count(DISTINCT NULLIF({_TRIM.format('zip_code')}, '')) AS n_zip_codes FROM viewers),
fm AS (SELECT count(*) AS n_films FROM films),
r AS (SELECT count(*) AS n, min(rating) AS mn, max(rating) AS mx, avg(rating) AS mean, median(rating) AS med,
             stddev_pop(rating) AS sd FROM v)
SELECT metric, value FROM (
  SELECT 'n_viewers' AS metric, CASE WHEN n_viewers > 0 THEN n_viewers END::DOUBLE AS value FROM vw
  UNION ALL SELECT 'n_genders', CASE WHEN n_viewers > 0 THEN n_genders END::DOUBLE FROM vw
  UNION ALL SELECT 'n_occupations', CASE WHEN n_viewers > 0 THEN n_occupations END::DOUBLE FROM vw
  UNION ALL SELECT 'n_zip_codes', CASE WHEN n_viewers > 0 THEN n_zip_codes END::DOUBLE FROM vw
  UNION ALL SELECT 'n_films', CASE WHEN n_films > 0 THEN n_films END::DOUBLE FROM fm
  UNION ALL SELECT 'n_ratings', CASE WHEN n > 0 THEN n END::DOUBLE FROM r
  UNION ALL SELECT 'rating_min', mn::DOUBLE FROM r
  UNION ALL SELECT 'rating_max', mx::DOUBLE FROM r
  UNION ALL SELECT 'rating_mean', mean::DOUBLE FROM r
  UNION ALL SELECT 'rating_median', med::DOUBLE FROM r
  UNION ALL SELECT 'rating_stdev', sd::DOUBLE FROM r
  UNION ALL SELECT 'ratings_per_viewer', (CASE WHEN n > 0 THEN n END)::DOUBLE / NULLIF(vw.n_viewers, 0) FROM r, vw
  UNION ALL SELECT 'ratings_per_film', (CASE WHEN n > 0 THEN n END)::DOUBLE / NULLIF(fm.n_films, 0) FROM r, fm
)
"""


MERGE_DUPLICATE_FILMS_SQL = """
WITH k AS (SELECT film_id, title, CASE WHEN regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '' THEN 'id ' || film_id
                                       ELSE 't ' || lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) END AS key FROM films),
m AS (SELECT film_id, min(film_id) OVER (PARTITION BY key) AS master_id, title FROM k),
cur AS (SELECT viewer_id, master_id, arg_max(rating, (epoch_s, arrived_at, rating)) AS rating
        FROM film_ratings JOIN m USING (film_id) WHERE rating BETWEEN 1 AND 5 GROUP BY viewer_id, master_id),
r AS (SELECT master_id, count(*) AS n, avg(rating) AS mean FROM cur GROUP BY master_id)
SELECT m.master_id AS film_id, max(CASE WHEN m.film_id = m.master_id THEN title END) AS title, count(*) AS n_entries,
       coalesce(max(r.n), 0) AS n_ratings, max(r.mean) AS mean_rating
FROM m LEFT JOIN r ON r.master_id = m.master_id GROUP BY m.master_id
"""


def merge_duplicate_films(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per film however many catalog entries it has, with the ratings of all of them.

    Writes the ``masters`` (the id that each entry goes by) and the merged ``current_ratings`` under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "masters")
    films = load(spark, data_dir, "films")
    masters = save(catalog.master_films(films), f"{out}/masters")
    log = _ratings(spark, data_dir).join(masters, "film_id").withColumn("film_id", F.col("master_id"))
    current = save(rt.current_ratings(log), f"{out}/current_ratings")
    rated = current.groupBy("film_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    entries = masters.groupBy(F.col("master_id").alias("film_id")).agg(F.count("*").alias("n_entries"))
    named = entries.join(films.select("film_id", "title"), "film_id").join(rated, "film_id", "left")
    return named.select("film_id", "title", "n_entries", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating")

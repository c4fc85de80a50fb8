import datetime as dt
import os

import numpy as np
import pytest

from marquee.plans import viewing
from tests import plain_impl as ref
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def log():
    return ref.read(ODD, "film_ratings")


def test_rating_stats(spark, log):
    v = ref.valid(log).rating.astype(float)
    r = viewing.rating_stats(spark, ODD).first()
    assert r.n == len(v) and r.min == v.min() and r.max == v.max()
    assert r.mean == pytest.approx(v.mean()) and r.median == pytest.approx(v.median())
    assert r.stdev == pytest.approx(v.std(ddof=0))


def test_value_shares_and_per_viewer(spark, log):
    v = ref.valid(log)
    shares = {r.rating: (r.n, r.share) for r in viewing.rating_value_shares(spark, ODD).collect()}
    counts = v.rating.value_counts()
    assert {k: n for k, (n, _) in shares.items()} == {int(k): int(c) for k, c in counts.items()}
    assert sum(s for _, s in shares.values()) == pytest.approx(1.0)
    per = {r.viewer_id: r.n for r in viewing.ratings_per_viewer(spark, ODD).collect()}
    assert per == {int(k): int(c) for k, c in v.groupby("viewer_id").size().items()}


def test_activity_means(spark, log):
    v = ref.valid(log)
    r = viewing.rating_activity_means(spark, ODD).first()
    assert r.n_ratings == len(v)
    assert r.per_viewer == pytest.approx(len(v) / len(ref.read(ODD, "viewers")))
    assert r.per_film == pytest.approx(len(v) / len(ref.read(ODD, "films")))


def test_current_ratings_top_and_lists(spark, log):
    cur = ref.current(log)
    films = ref.read(ODD, "films").set_index("film_id").title
    top = viewing.top_rated_by_viewer(spark, ODD).collect()
    exp = cur.sort_values(["viewer_id", "rating", "film_id"], ascending=[True, False, True]).groupby("viewer_id").head(10)
    exp_rows = sorted((int(a), int(b), int(c)) for a, b, c in zip(exp.viewer_id, exp.film_id, exp.rating))
    assert sorted((r.viewer_id, r.film_id, r.rating) for r in top) == exp_rows
    for r in top[:50]:
        assert r.title == films.get(r.film_id)
    lists = {r.viewer_id: r.film_ids for r in viewing.films_by_viewer(spark, ODD).collect()}
    assert lists == {int(k): sorted(int(x) for x in set(g.film_id)) for k, g in ref.valid(log).groupby("viewer_id")}


def test_rerating_and_daily_volume(spark, log):
    v = ref.valid(log)
    re = {(r.viewer_id, r.film_id): (r.n_events, r.first_rating, r.last_rating, r.delta) for r in viewing.rerating_changes(spark, ODD).collect()}
    exp = {}
    for key, g in v.sort_values(["epoch_s", "arrived_at", "rating"]).groupby(["viewer_id", "film_id"]):
        if len(g) >= 2:
            f, l = int(g.rating.iloc[0]), int(g.rating.iloc[-1])
            exp[(int(key[0]), int(key[1]))] = (len(g), f, l, l - f)
    assert re == exp
    days = {r.day: (r.n_ratings, r.n_viewers, r.n_films) for r in viewing.daily_rating_volume(spark, ODD).collect()}
    v = v.assign(day=[dt.date(1970, 1, 1) + dt.timedelta(days=int(s // 86400)) for s in v.epoch_s])
    exp_days = {d: (len(g), g.viewer_id.nunique(), g.film_id.nunique()) for d, g in v.groupby("day")}
    assert days == exp_days


def test_sessions_match_brute_force(spark, log):
    got = {r.viewer_id: (r.n_sessions, r.longest, int(r.first_at.timestamp()), int(r.last_at.timestamp())) for r in viewing.viewer_rating_sessions(spark, ODD).collect()}
    assert got == ref.sessions(ref.valid(log))


def test_sessions_across_day_boundaries(spark):
    from marquee.operators.activity import viewer_sessions

    # one made-up viewer whose sessions straddle midnight and repeat timestamps
    day = 86400
    times = [day - 100, day + 1000, day + 1000, day + 2900, 3 * day, 3 * day + 1801]
    rows = [(7, i, 4, t, dt.datetime(2021, 1, 1)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "viewer_id long, film_id long, rating int, epoch_s long, arrived_at timestamp")
    r = viewer_sessions(df).first()
    assert (r.n_sessions, r.longest) == (4, 3)


def test_hour_counts(spark, log):
    v = ref.valid(log)
    got = {r.hour: (r.period, r.n) for r in viewing.rating_hour_counts(spark, ODD).collect()}
    hours = (v.epoch_s // 3600) % 24
    assert {h: n for h, (_, n) in got.items()} == {int(h): int(c) for h, c in hours.value_counts().items()}
    assert got[23][0] == "night" and got[12][0] == "lunch"


def test_viewer_queries(spark):
    vw = ref.read(ODD, "viewers")
    prof = viewing.viewer_profile(spark, ODD).first()
    g = vw.gender.str.strip().str.upper()
    z = vw.zip_code.str.strip()
    assert prof.n_viewers == len(vw)
    assert prof.n_genders == g[g.str.len() > 0].nunique()
    assert prof.n_occupations == ref.norm_occ(vw.occupation).nunique()
    assert prof.n_zip_codes == z[z.str.len() > 0].nunique()
    counts = viewing.occupation_counts(spark, ODD).collect()
    occ = ref.norm_occ(vw.occupation)
    assert sum(r.n for r in counts) == len(vw)
    assert [r.n for r in counts] == sorted(r.n for r in counts)
    idx = [(r.occupation, r.idx) for r in viewing.occupation_index(spark, ODD).orderBy("idx").collect()]
    assert idx == [(o, i) for i, o in enumerate(sorted(occ.dropna().unique()))]
    hot = {r.viewer_id: (r.occupation_idx, r.one_hot) for r in viewing.viewer_occupation_one_hot(spark, ODD).collect()}
    k = len(idx)
    pos = dict(idx)
    for vid, o in zip(vw.viewer_id, occ):
        i, vec = hot[int(vid)]
        assert len(vec) == k
        if o is None or o != o:
            assert i is None and sum(vec) == 0
        else:
            assert i == pos[o] and vec[i] == 1.0 and sum(vec) == 1.0


def test_clean_viewers(spark):
    out = {r.viewer_id: r for r in viewing.ingest_viewers(spark, ODD).collect()}
    vw = ref.read(ODD, "viewers")
    assert len(out) == len(vw)
    for row in vw.itertuples():
        r = out[row.viewer_id]
        assert r.gender in ("M", "F", None)
        assert r.age is None or 5 <= r.age <= 110
        if r.zip_code is not None:
            assert r.zip_is_numeric == (len(r.zip_code) == 5 and r.zip_code.isdigit())


def test_histograms(spark, log):
    ages = ref.read(ODD, "viewers").age
    ages = ages[ages.notna() & ages.between(5, 110)].to_numpy(dtype=float)
    counts, edges, dens = ref.histogram(ages, 20)
    got = viewing.viewer_age_histogram(spark, ODD).orderBy("bin").collect()
    assert [r.n for r in got] == list(counts)
    assert [r.lo for r in got] == pytest.approx(list(edges[:-1]))
    assert [r.density for r in got] == pytest.approx(list(dens))
    per = ref.valid(log).groupby("viewer_id").size().to_numpy(dtype=float)
    counts, _, _ = ref.histogram(per, 200)
    got = viewing.ratings_per_viewer_histogram(spark, ODD).orderBy("bin").collect()
    assert [r.n for r in got] == list(counts)


def test_histogram_small_cases(spark):
    from marquee.operators.profile import histogram

    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 2.0, 5.0, 10.0]], "x double")
    assert [r.density for r in histogram(df, "x", 5).orderBy("bin").collect()] == pytest.approx([0.2, 0.1, 0.1, 0.0, 0.1])
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in same] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert histogram(spark.createDataFrame([], "x double"), "x", 3).count() == 0


def test_film_years(spark):
    films = ref.read(ODD, "films")
    tail = films.release_date.fillna("").str[-4:]
    years = tail.where(tail.str.fullmatch(r"[0-9]{4}")).astype(float)
    ages = {r.age: r.n for r in viewing.film_age_counts(spark, ODD).collect()}
    exp = (1998 - years.dropna()).astype(int).value_counts()
    assert ages == {int(k): int(v) for k, v in exp.items()}
    imp = {r.film_id: (r.release_year, r.year_filled, r.imputed) for r in viewing.film_year_imputed(spark, ODD).collect()}
    med = int(np.median(years.dropna()))
    for fid, y in zip(films.film_id, years):
        if y == y:
            assert imp[fid] == (int(y), int(y), False)
        else:
            assert imp[fid] == (None, med, True)


def test_genre_rollups_and_leaderboard(spark, log):
    cur = ref.current(log)
    films = ref.read(ODD, "films")
    fg = films[["film_id", "genres"]].assign(genre=films.genres.map(lambda g: sorted(set(g)))).explode("genre").dropna(subset=["genre"])
    j = cur.merge(fg[["film_id", "genre"]], on="film_id")
    exp = {g: (len(x), x.film_id.nunique(), x.rating.mean()) for g, x in j.groupby("genre")}
    got = {r.genre: (r.n_ratings, r.n_films, r.mean_rating) for r in viewing.genre_rating_summary(spark, ODD).collect()}
    assert got.keys() == exp.keys()
    for g in exp:
        assert got[g][:2] == exp[g][:2] and got[g][2] == pytest.approx(exp[g][2])
    vw = ref.read(ODD, "viewers")
    occ = dict(zip(vw.viewer_id, ref.norm_occ(vw.occupation)))
    j = j.assign(occupation=[occ.get(v) for v in j.viewer_id])
    j["occupation"] = j.occupation.where(j.occupation.notna(), None)
    exp2 = {(o if o == o else None, g): len(x) for (o, g), x in j.groupby(["occupation", "genre"], dropna=False)}
    got2 = {(r.occupation, r.genre): r.n for r in viewing.occupation_genre_affinity(spark, ODD).collect()}
    assert got2 == exp2
    per = cur.groupby("film_id").rating.agg(["size", "mean"]).reset_index()
    per = per[per["size"] >= 50].sort_values(["mean", "size", "film_id"], ascending=[False, False, True]).head(20)
    lb = viewing.film_leaderboard(spark, ODD).orderBy("rank").collect()
    assert [r.film_id for r in lb] == list(per.film_id)


def test_log_head_and_lookup(spark, log):
    head = viewing.rating_log_head(spark, ODD).orderBy("pos").collect()
    exp = log.sort_values(["arrived_at", "viewer_id", "film_id", "epoch_s", "rating"], na_position="first").head(20)
    assert [r.pos for r in head] == list(range(1, 21))
    assert [(r.viewer_id, r.film_id, r.epoch_s) for r in head] == [(int(a), int(b), int(c)) for a, b, c in zip(exp.viewer_id, exp.film_id, exp.epoch_s)]
    vid = int(log.viewer_id.iloc[0])
    got = viewing.viewer_rating_lookup(spark, ODD, vid).count()
    v = ref.valid(log)
    assert got == len(v[v.viewer_id == vid])


def test_ingest_ratings(spark, log):
    out = viewing.ingest_ratings(spark, ODD)
    vw = set(ref.read(ODD, "viewers").viewer_id)
    fl = set(ref.read(ODD, "films").film_id)
    v = ref.valid(log)
    v = v[v.viewer_id.isin(vw) & v.film_id.isin(fl)]
    rows = out.collect()
    assert len(rows) == len(v)
    for r in rows[:200]:
        assert r.is_late == ((r.arrived_at - r.rated_at).total_seconds() > 3600)


def test_sample_per_film(spark, log):
    s1 = viewing.sample_ratings_per_film(spark, ODD)
    rows = s1.collect()
    assert len(rows) == len(set(rows))
    again = viewing.sample_ratings_per_film(spark, ODD).collect()
    assert sorted(rows) == sorted(again)
    n = ref.valid(log).groupby("film_id").size()
    got = s1.groupBy("film_id").count().toPandas().set_index("film_id")["count"]
    for fid, cnt in n.items():
        s = int(got.get(fid, 0))
        assert abs(s - 0.01 * cnt) <= 3 * np.sqrt(0.01 * cnt) + 1


def test_approximations_within_bounds(spark, log):
    v = ref.valid(log)
    reach = {r.film_id: r.viewers for r in viewing.approx_film_reach(spark, ODD).collect()}
    for fid, g in v.groupby("film_id"):
        exact = g.viewer_id.nunique()
        assert abs(reach[fid] - exact) <= max(0.05 * exact, 2) and reach[fid] >= 1
    q = {r.film_id: (r.n, r.p50, r.p90) for r in viewing.approx_rating_quantiles(spark, ODD).collect()}
    for fid, g in v.groupby("film_id"):
        s = np.sort(g.rating.to_numpy())
        n = len(s)
        assert q[fid][0] == n
        for val, qq in ((q[fid][1], 0.5), (q[fid][2], 0.9)):
            lo, hi = qq * n - 0.01 * n - 1, qq * n + 0.01 * n + 1
            ranks = np.nonzero(s == val)[0] + 1
            assert len(ranks) and ranks.min() <= hi and ranks.max() >= lo


def test_viewing_profile_metrics(spark, log):
    got = {r.metric: r.value for r in viewing.viewing_data_profile(spark, ODD).collect()}
    v = ref.valid(log).rating.astype(float)
    assert got["n_ratings"] == len(v)
    assert got["rating_median"] == pytest.approx(v.median())
    assert got["ratings_per_film"] == pytest.approx(len(v) / len(ref.read(ODD, "films")))
    assert len(got) == 13


def test_profile_of_empty_tables_is_null(spark, tmp_path):
    empty = tmp_path / "empty"
    for name in ("film_ratings", "viewers", "films"):
        spark.read.parquet(f"{ODD}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    got = {r.metric: r.value for r in viewing.viewing_data_profile(spark, str(empty)).collect()}
    assert len(got) == 13 and all(v is None for v in got.values())


def test_feature_extraction_table(spark, log):
    cur = ref.current(log)
    vw = ref.read(ODD, "viewers")
    films = ref.read(ODD, "films")
    occ = ref.norm_occ(vw.occupation)
    vocab = sorted(occ.dropna().unique())
    occ_of = dict(zip(vw.viewer_id, occ))
    tail = films.release_date.fillna("").str[-4:]
    years = tail.where(tail.str.fullmatch(r"[0-9]{4}")).astype(float)
    med = int(np.median(years.dropna()))
    year_of = {f: (int(y) if y == y else med) for f, y in zip(films.film_id, years)}
    rows = {(r.viewer_id, r.film_id): r for r in viewing.viewing_feature_extraction(spark, ODD).collect()}
    assert len(rows) == len(cur)
    for c in cur.head(500).itertuples():
        r = rows[(c.viewer_id, c.film_id)]
        assert r.rating == c.rating and r.hour == (c.epoch_s // 3600) % 24
        o = occ_of.get(c.viewer_id)
        if o is None or o != o:
            assert r.occupation_idx is None
        else:
            assert r.occupation_idx == vocab.index(o) and r.occupation_one_hot[r.occupation_idx] == 1.0
        assert r.release_year == year_of.get(c.film_id)


def test_film_reach_counts_each_film_in_one_task(spark, sf001):
    plan = viewing.approx_film_reach(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # the rows move before they are counted, so no sketch does
    assert plan.index("partial_approx_count_distinct") < plan.index("Exchange")

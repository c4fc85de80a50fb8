"""Straightforward pandas versions of the rating-log rules, used to check the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

COLS = ["viewer_id", "film_id", "rating", "epoch_s", "arrived_at"]


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def valid(r: pd.DataFrame) -> pd.DataFrame:
    v = r[r.rating.notna() & r.rating.between(1, 5)][COLS]
    return v.drop_duplicates().reset_index(drop=True)


def current(r: pd.DataFrame) -> pd.DataFrame:
    v = valid(r).sort_values(["viewer_id", "film_id", "epoch_s", "arrived_at", "rating"])
    last = v.groupby(["viewer_id", "film_id"]).tail(1)
    n = v.groupby(["viewer_id", "film_id"]).size().rename("n_events").reset_index()
    return last.merge(n, on=["viewer_id", "film_id"]).reset_index(drop=True)


def norm_occ(s: pd.Series) -> pd.Series:
    t = s.str.strip().str.lower()
    return t.where(t.str.len() > 0)


def sessions(v: pd.DataFrame, gap: int = 1800) -> dict[int, tuple[int, int, int, int]]:
    out = {}
    for vid, g in v.groupby("viewer_id"):
        t = np.sort(g.epoch_s.to_numpy())
        starts = np.concatenate([[True], np.diff(t) > gap])
        sid = np.cumsum(starts)
        sizes = np.bincount(sid)[1:]
        out[int(vid)] = (int(starts.sum()), int(sizes.max()), int(t[0]), int(t[-1]))
    return out


def histogram(values: np.ndarray, bins: int):
    lo, hi = float(values.min()), float(values.max())
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    width = (hi - lo) / bins
    return counts, edges, counts / (len(values) * width)

"""Approximate, robust and learned results checked against exact or brute-force versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from meteolake.plans import observations


def _readings(lake):
    r = pd.read_parquet(os.path.join(lake, "readings.parquet"))
    r["city"] = r["city"].astype(object)
    return r


def _key(v):
    return "<NULL>" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _keys(series):
    return pd.Series([_key(v) for v in series], index=series.index, dtype=object)


def test_temperature_percentiles_are_ranked_values(spark, lake):
    r = _readings(lake)
    api = r[(r.source == "API") & r.temp_c.notna()]
    got = observations.temperature_percentiles(spark, lake).toPandas()
    groups = {_key(c): np.sort(g.temp_c.to_numpy()) for c, g in api.groupby(_keys(api.country))}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[_key(row.country)]
        n = len(values)
        assert row.readings == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_distinct_locations_within_error(spark, lake):
    r = _readings(lake)
    api = r[(r.source == "API") & r.obs_date.notna()]
    exact = {}
    for d, g in api.groupby("obs_date"):
        g = g[g.city.notna()]
        exact[d] = len(set(zip(g.city, g.country.map(_key))))
    got = observations.approx_distinct_locations_per_day(spark, lake).toPandas()
    assert set(got.obs_date) == set(exact)
    for row in got.itertuples(index=False):
        e = exact[row.obs_date]
        assert abs(row.locations_approx - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_top_conditions_thresholds(spark, lake):
    r = _readings(lake)
    norm = r.condition.dropna().str.strip().str.lower()
    counts, n = norm.value_counts(), len(norm)
    got = observations.approx_top_conditions(spark, lake).toPandas().set_index("condition_norm")["approx_count"]
    for c, k in counts.items():
        if k >= 0.011 * n:
            assert c in got.index
        if k < 0.009 * n:
            assert c not in got.index
    for c, k in got.items():
        assert abs(k - counts[c]) <= 0.001 * n


def test_sigma_clipping_matches_direct_iteration(spark, lake):
    r = _readings(lake)
    api = r[(r.source == "API") & r.obs_date.notna() & r.temp_c.notna()].copy()
    api["month"] = pd.to_datetime(api.obs_date).dt.to_period("M").dt.start_time.dt.date
    expected = {}
    for (city, country, month), g in api.groupby([_keys(api.city), _keys(api.country), "month"]):
        x = g.temp_c.to_numpy(dtype=float)
        passes = 0
        while True:
            m, s = x.mean(), x.std()
            keep = np.abs(x - m) <= 3 * s
            if keep.all():
                break
            x, passes = x[keep], passes + 1
        expected[(city, country, month)] = (len(x), len(g) - len(x), passes, x.mean(), x.std())
    got = observations.sigma_clipped_temperature(spark, lake).toPandas()
    assert len(got) == len(expected)
    for row in got.itertuples(index=False):
        kept, removed, passes, mean, std = expected[(_key(row.city), _key(row.country), row.month)]
        assert (row.kept, row.removed, row.iterations) == (kept, removed, passes)
        assert abs(row.clipped_mean - mean) < 1e-6 and abs(row.clipped_std - std) < 1e-6


def test_forecast_beats_persistence(spark, lake_sf001):
    got = observations.potential_forecast_model(spark, lake_sf001).toPandas()
    r = _readings(lake_sf001)
    api = r[(r.source == "API") & r.obs_date.notna()].copy()
    api["p"] = api.temp_c - 0.1 * api.humidity_pct
    api["loc"] = list(zip(_keys(api.city), _keys(api.country)))
    daily = api.groupby(["loc", "obs_date"]).p.mean().dropna().reset_index().sort_values(["loc", "obs_date"])
    daily["persist"] = daily.groupby("loc").p.shift(1)
    cutoff = pd.Timestamp("2025-10-31").date()
    later = daily[daily.obs_date > cutoff]
    assert len(got) == len(later)
    got["loc"] = list(zip(_keys(got.city), _keys(got.country)))
    merged = later.merge(got, on=["loc", "obs_date"])
    scored = merged[merged.persist.notna()]
    model_mae = (scored.predicted - scored.p).abs().mean()
    persist_mae = (scored.persist - scored.p).abs().mean()
    assert model_mae <= persist_mae


def test_climate_clusters_assign_each_location_once(spark, lake_sf001):
    got = observations.climate_clusters(spark, lake_sf001).toPandas()
    keys = list(zip(_keys(got.city), _keys(got.country)))
    assert len(keys) == len(set(keys))
    assert got.cluster.between(0, 3).all()

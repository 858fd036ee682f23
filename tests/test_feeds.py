"""Feeds from landing to silver: reliability audits, quarantines, landing, and streams that stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from meteolake.plans import lake_jobs, potential
from tests import bruteforce as bf
from tests.oracle import _norm, assert_same_rows


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _good(raw):
    return raw[(raw.http_status == 200) & raw.body.notna()]


def test_pivot_sources_dynamic(spark, lake):
    readings = _table(lake, "readings")
    readings["potential"] = readings.temp_c - 0.1 * readings.humidity_pct
    means = readings.groupby(["city", "country", "obs_date", "source"], dropna=False).potential.mean()
    expected = {tuple(_norm(v) for v in key): _norm(mean) for key, mean in means.items()}
    got = potential.pivot_sources_dynamic(spark, lake).toPandas()
    sources = {key[3] for key in expected}
    assert set(got.columns) == {"city", "country", "obs_date"} | {"null" if s is None else s for s in sources}
    assert len(got) == len({key[:3] for key in expected})
    for row in got.to_dict("records"):
        for source in sources:
            mean = expected.get((_norm(row["city"]), _norm(row["country"]), _norm(row["obs_date"]), source))
            assert _norm(row["null" if source is None else source]) == (None if mean is None else pytest.approx(mean, abs=1e-5))


def test_refine_current_job(spark, lake):
    docs = [doc for body in _good(_table(lake, "raw_current")).body for doc in bf.current_docs(body)]
    expected = pd.DataFrame([{**bf.flatten_current(doc), "source": "API"} for doc in docs])
    expected["city"] = [city or None for city in expected.city]
    assert_same_rows(lake_jobs.refine_current_job(spark, lake).drop("processed_at"), expected)


def test_refine_history_job(spark, lake):
    expected = []
    for body in _table(lake, "raw_history").body:
        for reading in bf.history_elements(body):
            row = bf.history_reading(reading)
            for weather in (reading.get("weather") or []) if isinstance(reading, dict) else []:
                expected.append((row["city"] or None, row["obs_date"], row["temp_c"], weather.get("main"), weather.get("description")))
    cols = ["city", "obs_date", "temp_c", "condition_group", "condition"]
    assert_same_rows(lake_jobs.refine_history_job(spark, lake).select(*cols), pd.DataFrame(expected, columns=cols))

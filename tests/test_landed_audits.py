"""Payload and history audits against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from tests import bruteforce as bf


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _ts(v):
    if v is None or v is pd.NaT:
        return None
    t = pd.Timestamp(v)
    return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()


def _rows(df, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if isinstance(v, float) and v != v:
                v = None
            elif v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = _ts(v)
            elif hasattr(v, "item"):
                v = v.item()
            row.append(v)
        out.append(tuple(row))
    return out


def _same(got, expected):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    g, e = sorted(got, key=key), sorted(expected, key=key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)


def test_unified_observations_cover_both_feeds(spark, lake):
    from meteolake.plans import lake_jobs

    got = lake_jobs.unified_observations(spark, lake).toPandas()
    raw = _table(lake, "raw_current")
    docs = [doc for body in raw.body[(raw.http_status == 200) & raw.body.notna()] for doc in bf.current_docs(body)]
    current = sum(isinstance(doc, dict) and any(isinstance(doc.get(part), dict) for part in ("location", "current")) for doc in docs)
    readings = sum(len(bf.history_elements(b)) for b in _table(lake, "raw_history").body)
    assert (got.source == "API").sum() == current
    assert (got.source == "History").sum() == readings
    catalog = set(_table(lake, "locations").country)
    assert set(got[got.source == "History"].country.dropna()) <= catalog

"""Jobs that write tables: each result against its batch equivalent or a pandas restatement."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteolake.operators import daily
from meteolake.plans import lake_jobs
from meteolake.schemas import SILVER_COLUMNS
from meteolake.sources.documents import refine_current_rows
from meteolake.sources.tables import load_table
from tests import bruteforce as bf
from tests.oracle import assert_same_rows


def _pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_silver_round_trip(spark, lake):
    expected = load_table(spark, lake, "readings").withColumn("city", F.nullif("city", F.lit(""))).toPandas()
    got = lake_jobs.silver_round_trip(spark, lake)
    assert got.columns == SILVER_COLUMNS
    assert_same_rows(got, expected[SILVER_COLUMNS])


def test_city_month_slice_prunes_partitions(spark, lake):
    got = lake_jobs.silver_city_month_slice(spark, lake)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Valmora" in plan
    r = load_table(spark, lake, "readings")
    expected = r.where((F.col("city") == "Valmora") & F.col("obs_date").between("2025-01-01", "2025-01-31"))
    assert_same_rows(got, expected.toPandas()[SILVER_COLUMNS])


def test_report_csv_round_trip(spark, lake):
    got = lake_jobs.report_csv_round_trip(spark, lake)
    exp = daily.best_worst_days(load_table(spark, lake, "readings"))
    for c in ("city", "country", "condition"):
        exp = exp.withColumn(c, F.nullif(F.trim(c), F.lit("")))
    assert_same_rows(got, exp.toPandas())


def test_publish_reports(spark, lake):
    got = {r.report: r.rows for r in lake_jobs.publish_reports_job(spark, lake).collect()}
    readings = load_table(spark, lake, "readings")
    assert got == {
        "best_worst_days": daily.best_worst_days(readings).count(),
        "condition_impact": daily.condition_impact(readings).count(),
        "observed_vs_predicted": daily.observed_vs_predicted(readings).count(),
    }


def test_refine_batches_replace_partitions(spark, lake):
    rows = refine_current_rows(load_table(spark, lake, "raw_current"), keep=["batch_id"]).drop("processed_at").toPandas()
    part = [None if c is None or c == "" else c for c in rows["city"]]
    key = pd.Series([f"{p!r}|{d!r}" for p, d in zip(part, rows["obs_date"])], index=rows.index)
    # A batch without any location or reading is refused by the job and replaces nothing.
    usable = rows.drop(columns=["batch_id", "source"]).notna().any(axis=1).groupby(rows["batch_id"]).transform("any")
    rows, key = rows[usable], key[usable]
    part = [c for c, keep in zip(part, usable) if keep]
    last = rows["batch_id"].groupby(key).transform("max")
    expected = rows[rows["batch_id"] == last].copy()
    expected["city"] = [part[i] for i in range(len(part)) if rows["batch_id"].iloc[i] == last.iloc[i]]
    cols = [c for c in SILVER_COLUMNS if c != "processed_at"]
    got = lake_jobs.refine_batches_replace_partitions(spark, lake).drop("processed_at")
    assert_same_rows(got, expected[cols])


def test_upsert_silver_readings(spark, lake):
    got = lake_jobs.upsert_silver_readings(spark, lake).toPandas()
    r = _pdf(lake, "readings")
    keys = ["city", "country", "observed_at", "source"]

    def plain(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, pd.Timestamp):
            return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v

    def key_of(df):
        return [tuple(plain(v) for v in row) for row in df[keys].itertuples(index=False, name=None)]

    latest = {}
    for k, p in zip(key_of(r), r["processed_at"]):
        latest[k] = max(latest.get(k, p), p)
    got_keys = key_of(got)
    assert len(got_keys) == len(set(got_keys)) == len(latest)
    for k, p in zip(got_keys, got["processed_at"]):
        assert plain(pd.Timestamp(p)) == plain(pd.Timestamp(latest[k]))


def _usable_location(status, body):
    if status != 200:
        return None
    doc = bf.first_document(body)
    if doc is None or not isinstance(doc.get("location"), dict):
        return None
    loc = doc["location"]

    def text(v):
        return v if isinstance(v, str) else None

    def number(v):
        return float(v) if bf.is_number(v) else None

    return (text(loc.get("name")), text(loc.get("region")), text(loc.get("country")), number(loc.get("lat")), number(loc.get("lon")))


def test_location_attribute_history(spark, lake):
    raw = _pdf(lake, "raw_current").sort_values(["landed_at", "payload_id"])
    expected = []
    by_loc = {}
    for row in raw.itertuples(index=False):
        attrs = _usable_location(row.http_status, row.body)
        if attrs is not None:
            by_loc.setdefault(row.location_id, []).append((row.landed_at, attrs))
    for loc, events in by_loc.items():
        runs = []
        for t, a in events:
            if runs and runs[-1][1] == a:
                runs[-1][2] += 1
            else:
                runs.append([t, a, 1])
        for i, (t, a, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.append((int(loc), t, nxt, *a, n))
    cols = ["location_id", "valid_from", "valid_to", "name", "region", "country", "lat", "lon", "payloads"]
    assert_same_rows(lake_jobs.location_attribute_history(spark, lake), pd.DataFrame(expected, columns=cols))


def test_refresh_location_catalog(spark, lake):
    raw = _pdf(lake, "raw_current").sort_values(["landed_at", "payload_id"])
    latest, counts = {}, {}
    for row in raw.itertuples(index=False):
        attrs = _usable_location(row.http_status, row.body)
        if attrs is not None:
            latest[row.location_id] = (attrs, row.landed_at)
            counts[row.location_id] = counts.get(row.location_id, 0) + 1
    expected = []
    for row in _pdf(lake, "locations").itertuples(index=False):
        if row.location_id in latest:
            attrs, seen = latest[row.location_id]
        else:
            attrs, seen = (row.name, row.region, row.country, row.lat, row.lon), None
        expected.append((row.location_id, *attrs, row.utc_offset_h, row.active, row.added_at, seen, counts.get(row.location_id, 0)))
    cols = ["location_id", "name", "region", "country", "lat", "lon", "utc_offset_h", "active", "added_at", "seen_at", "payloads"]
    assert_same_rows(lake_jobs.refresh_location_catalog(spark, lake), pd.DataFrame(expected, columns=cols))


def test_incremental_best_worst_days_equals_batch(spark, lake):
    got = lake_jobs.incremental_best_worst_days(spark, lake)
    assert_same_rows(got, daily.best_worst_days(load_table(spark, lake, "readings")).toPandas())


def test_land_raw_payloads(spark, lake):
    summary = lake_jobs.land_raw_payloads(spark, lake).toPandas()
    raw = _pdf(lake, "raw_current")
    ok = raw[(raw.http_status == 200) & raw.body.notna() & (raw.body != "")]
    exp = ok.groupby("batch_id").agg(payloads=("payload_id", "size"), first_landed_at=("landed_at", "min"), last_landed_at=("landed_at", "max")).reset_index()
    assert_same_rows(lake_jobs.land_raw_payloads(spark, lake), exp)
    assert summary.payloads.sum() == len(ok)

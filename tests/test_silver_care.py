"""Validation, layout by area and merging of silver readings."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteolake.operators.validation import RULES
from meteolake.plans import lake_jobs
from meteolake.schemas import SILVER_COLUMNS, SILVER_READINGS
from meteolake.sources import areas
from meteolake.sources.tables import table_path
from tests.oracle import assert_same_rows


def plain_failures(readings: pd.DataFrame) -> pd.DataFrame:
    """Failures per rule and source, row by row."""
    rows = [tuple(None if pd.isna(value) else value for value in row) for row in readings[SILVER_COLUMNS].itertuples(index=False)]
    at = {name: place for place, name in enumerate(SILVER_COLUMNS)}
    api = {(r[at["city"]], r[at["country"]], r[at["obs_date"]]) for r in rows if r[at["source"]] == "API"}
    seen, total, failed = set(), {}, {}
    for r in rows:
        city, country, day, observed, temp, humidity, source = (r[at[c]] for c in ("city", "country", "obs_date", "observed_at", "temp_c", "humidity_pct", "source"))
        broken = {
            "no_place": not city or country is None,
            "no_day": day is None,
            "no_potential": temp is None or humidity is None,
            "humidity_range": humidity is not None and not 0 <= humidity <= 100,
            "wrong_day": day is not None and observed is not None and abs((day - observed.date()).days) > 1,
            "repeated": r in seen,
            "unpaired": source == "Model" and (city, country, day) not in api,
        }
        seen.add(r)
        total[source] = total.get(source, 0) + 1
        for rule, fails in broken.items():
            failed[rule, source] = failed.get((rule, source), 0) + fails
    return pd.DataFrame([(rule, source, total[source], failed[rule, source]) for rule in RULES for source in total], columns=["rule", "source", "readings", "failures"])


def test_failures_per_rule_and_source(spark, lake):
    assert_same_rows(lake_jobs.validate_silver_job(spark, lake), plain_failures(pd.read_parquet(table_path(lake, "readings"))))


def kilometres(lat_a, lon_a, lat_b, lon_b):
    a, b, c, d = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    x, y = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in ((a, b), (c, d)))
    return 6371 * math.atan2(math.dist(x, y) / 2, math.sqrt(max(0, 1 - math.dist(x, y) ** 2 / 4))) * 2


@pytest.fixture(scope="module")
def globe(spark, scratch_dir):
    """Made-up readings all over the globe, two days of four months each, with odd coordinates."""
    points = [(lat, lon) for lat in range(-90, 91, 6) for lon in range(-180, 181, 6)]
    points += [(10.0, 185.0), (0.0, None), (None, 0.0), (math.nan, 0.0)]
    days = [dt.date(2025, month, day) for month in range(5, 9) for day in (1, 28)] + [None]
    rows = [(None if lat is None else float(lat), None if lon is None else float(lon), day) for lat, lon in points for day in days]
    table = spark.createDataFrame(rows, "lat double, lon double, obs_date date")
    table = table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_READINGS])
    path = os.path.join(scratch_dir, "globe")
    areas.write_by_area(table, path)
    return path, rows


@pytest.mark.parametrize("lat, lon, km", [(40.0, 10.0, 1000), (10.0, 179.0, 1500), (-12.0, -180.0, 700), (88.0, 30.0, 900), (-90.0, 0.0, 700), (0.0, 0.0, 21000)])
def test_readings_near_a_point(spark, globe, lat, lon, km):
    path, rows = globe
    first, last = dt.date(2025, 6, 28), dt.date(2025, 8, 1)
    expected = [r for r in rows if None not in r and r[0] == r[0] and first <= r[2] <= last and kilometres(lat, lon, *r[:2]) <= km]
    got = areas.read_near(spark, path, lat, lon, km, first, last).select("lat", "lon", "obs_date")
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected


def test_a_small_area_reads_few_rows(spark, lake_sf001, tmp_path):
    path = str(tmp_path / "silver")
    areas.write_by_area(spark.read.parquet(table_path(lake_sf001, "readings")), path, page_rows=100)
    lat, lon = spark.read.parquet(path).where("lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon").first()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        near = areas.read_near(spark, path, lat, lon, 100, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
        near.collect()
        scan = near._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < near.count() <= read < spark.read.parquet(path).count() / 4


def payload(city: str, day: str) -> str:
    return f'{{"location":{{"name":"{city}","country":"Testland"}},"current":{{"last_updated":"{day} 04:00","temp_c":20.5,"humidity":50}}}}'


def _tasks_and_files(spark, silver):
    files = spark.read.parquet(silver).select("city", "obs_date", F.col("_metadata.file_name").alias("file")).distinct()
    rows = files.select("city", "obs_date", F.substring_index("file", "-", 2).alias("task")).collect()
    return len({row.task for row in rows}), len(rows), len({(row.city, row.obs_date) for row in rows})

"""Cases at the edge of the reports and jobs, on small rows made up for each test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meteolake.operators import daily, sketches
from meteolake.plans import lake_jobs
from meteolake.schemas import SILVER_READINGS
from meteolake.sources.documents import refine_history_rows

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _readings(spark, temps, **changed):
    row = dict(
        city="A", region=None, country="X", lat=None, lon=None, observed_at=NOON, obs_date=NOON.date(),
        temp_c=0.0, humidity_pct=0, pressure_mb=None, condition="Sunny", processed_at=NOON, source="API",
    ) | changed
    return spark.createDataFrame([row | {"temp_c": t} for t in temps], SILVER_READINGS)


def test_large_values_count_in_the_mean(spark):
    assert daily.daily_potential(_readings(spark, [1e12, 1e12])).first().avg_potential == 1e12


@pytest.mark.parametrize("value", [float("inf"), float("nan"), 1e14])
def test_values_that_do_not_fit_raise(spark, value):
    with pytest.raises(Exception, match="out of range"):
        daily.daily_potential(_readings(spark, [1.0, value])).collect()


@pytest.mark.parametrize("value, count", [(0.1, 3), (-3.3, 6)])
def test_clipping_keeps_equal_values(spark, value, count):
    row = sketches.sigma_clipped_temperature(_readings(spark, [value] * count)).first()
    assert (row.kept, row.removed, row.iterations) == (count, 0, 0)
    assert abs(row.clipped_std) < 1e-9


def test_history_with_a_repeated_key_is_refined(spark):
    body = '[{"dt_iso": "2025-03-01 12:00:00", "lat": 1, "lat": 1, "city_name": "A", "main": {"temp": 2.5}, "weather": [{"main": "Rain"}]}]'
    rows = refine_history_rows(spark.createDataFrame([(body,)], "body string")).collect()
    assert [(row.city, row.temp_c, row.condition_group) for row in rows] == [("A", 2.5, "Rain")]


def test_silver_copy_follows_the_readings(spark, tmp_path):
    table = str(tmp_path / "readings.parquet")
    for temp in (1.0, 2.0):
        _readings(spark, [temp]).write.mode("overwrite").parquet(table)
        assert lake_jobs.silver_round_trip(spark, str(tmp_path)).first().temp_c == temp

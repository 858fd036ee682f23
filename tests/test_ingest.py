"""Jobs whose runs count all at once: daily ingest, rebuilt lake, fetched batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteolake.operators import daily, places
from meteolake.operators.forecast import forecast_error_by_lead_time
from meteolake.schemas import SILVER_READINGS


class Stopped(RuntimeError):
    """Stands for a lost driver."""


def body(city: str, updated: str, temp: float = 20.0) -> str:
    return f'{{"location":{{"name":"{city}","country":"Testland"}},"current":{{"last_updated":"{updated}","temp_c":{temp},"humidity":50}}}}'


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up payloads of four landing days, one of which brings nothing usable."""
    rows = [
        (1, "2024-01-01 05:00:00", 200, body("A", "2024-01-01 04:00")),
        (2, "2024-01-01 06:00:00", 200, body("A", "2024-01-01 04:00")),
        (3, "2024-01-01 07:00:00", 200, body("", "2024-01-01 04:00")),
        (4, "2024-01-02 05:00:00", 500, None),
        (5, "2024-01-03 05:00:00", 200, body("A", "2024-01-01 09:00")),
        (6, "2024-01-03 05:00:00", 200, body("a", "2024-01-01 09:00")),
        (7, "2024-01-03 05:00:00", 200, '{"a":1}] cut off'),
        (8, "2024-01-05 23:59:59", 200, f"[{body('', '2024-01-01 04:30')},{body('B', '2024-01-05 04:30')}]"),
    ]
    data = spark.createDataFrame(rows, "payload_id long, landed string, http_status int, body string")
    return data.select("payload_id", F.lit("b").alias("batch_id"), F.lit(1).alias("location_id"), F.concat("landed", F.lit("+00:00")).cast("timestamp").alias("landed_at"), "http_status", "body")


EXPECTED_LOG = {(1, 3, 0, 3, 2, 0), (2, 1, 1, 0, 0, 0), (3, 3, 1, 2, 2, 1), (5, 1, 0, 2, 2, 1)}


def test_readings_take_the_nearest_place(spark):
    catalog = [(1, "Port", "X", 10.0, 179.9), (2, "port ", "x", 10.0, 170.0), (3, "Port", "Y", None, None), (4, "Port", "X", 10.0, 179.9), (5, "Far", "Z", None, 1.0)]
    asked = [
        ("PORT", "X", 10.0, -179.9, 1), ("Port", " x", 10.0, 171.0, 2), ("Port", "Y", 1.0, 1.0, 3), ("Port", None, None, 5.0, 1), ("Port", "Q", 1.0, 1.0, None),
        (None, "X", 1.0, 1.0, None), ("Far", None, float("nan"), 1.0, 5), ("Port", "X", None, None, 1),
    ]
    locations = spark.createDataFrame(catalog, "location_id long, name string, country string, lat double, lon double")
    base = spark.createDataFrame([(city, country, lat, lon) for city, country, lat, lon, _ in asked] * 2, "city string, country string, lat double, lon double")
    readings = base.withColumns({"observed_at": F.lit(None).cast("timestamp"), "processed_at": F.current_timestamp(), "temp_c": F.lit(1.0)})
    found = Counter((row.city, row.country, row.location_id) for row in places.link_to_catalog(readings, locations).collect())
    assert found == Counter({(city, country, number): 2 for city, country, _, _, number in asked})


def test_lead_time_counts_reissued_predictions_once(spark):
    def reading(source, observed, processed, temp, country=None):
        return ("A", None, country, None, None, observed, observed[:10], temp, 0, None, None, processed, source)

    rows = [
        reading("API", "2024-01-10 12:00:00", "2024-01-10 13:00:00", 10.0), reading("API", "2024-01-10 18:00:00", "2024-01-10 19:00:00", 12.0),
        reading("Model", "2024-01-10 12:00:00", "2024-01-08 13:00:00", 8.0), reading("Model", "2024-01-10 12:00:00", "2024-01-09 13:00:00", 8.0),
        reading("Model", "2024-01-10 12:00:00", "2024-01-08 12:30:00", 13.0), reading("Model", "2024-01-10 12:00:00", "2024-01-10 12:00:01", 11.0),
        reading("Model", "2024-01-11 12:00:00", "2024-01-10 12:00:00", 11.0), reading("Model", "2024-01-10 12:00:00", "2024-01-08 12:30:00", 13.0, "X"),
    ]
    text = ", ".join(f"{field.name} {'string' if field.name in ('observed_at', 'obs_date', 'processed_at') else field.dataType.simpleString()}" for field in SILVER_READINGS)
    readings = spark.createDataFrame(rows, text).select(*(F.col(field.name).cast(field.dataType) for field in SILVER_READINGS))
    found = {tuple(row) for row in forecast_error_by_lead_time(readings).collect()}
    assert found == {(None, 1, 2, 2.5, 0.5), (None, -1, 1, 0.0, 0.0)}

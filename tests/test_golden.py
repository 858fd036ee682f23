"""The report job's seven example readings and the report rows worked out by hand from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.functions import analysis_date, parse_timestamp, round_temperature
from meteolake.operators import daily
from meteolake.schemas import SILVER_READINGS
from tests.oracle import assert_same_rows
import pandas as pd


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def golden(spark):
    ny = ("New York", "NY", "USA", 40.71, -74.00)
    la = ("Los Angeles", "CA", "USA", 34.05, -118.24)
    rows = [
        (*ny, "2025-10-23 10:00:00", 20.0, 50, 1012.0, "Clear", "API"),
        (*ny, "2025-10-23 11:00:00", 22.0, 40, 1011.0, "Clear", "API"),
        (*ny, "2025-10-24 10:00:00", 10.0, 95, 1005.0, "Heavy Rain", "API"),
        (*ny, "2025-10-25 10:00:00", 25.0, 30, 1010.0, "Sunny", "API"),
        (*la, "2025-10-23 10:00:00", 28.0, 30, 1015.0, "Sunny", "API"),
        (*la, "2025-10-24 10:00:00", 26.0, 35, 1014.0, "Sunny", "API"),
        (*la, "2025-10-24 10:00:00", 27.0, 30, 1015.0, "Sunny", "Model"),
    ]
    data = [
        (c, reg, co, lat, lon, _ts(t), dt.date.fromisoformat(t[:10]), temp, hum, p, cond, _ts(t[:10] + " 00:00:00"), src)
        for c, reg, co, lat, lon, t, temp, hum, p, cond, src in rows
    ]
    return spark.createDataFrame(data, SILVER_READINGS)


def _frame(rows, cols):
    return pd.DataFrame(rows, columns=cols)


def test_best_worst_days(golden):
    d = dt.date.fromisoformat
    expected = _frame(
        [
            ("Los Angeles", "USA", d("2025-10-23"), 25.0, "MAX_POTENTIAL", "Sunny"),
            ("Los Angeles", "USA", d("2025-10-24"), 23.25, "MIN_POTENTIAL", "Sunny"),
            ("New York", "USA", d("2025-10-25"), 22.0, "MAX_POTENTIAL", "Sunny"),
            ("New York", "USA", d("2025-10-24"), 0.5, "MIN_POTENTIAL", "Heavy Rain"),
        ],
        ["city", "country", "obs_date", "avg_potential", "day_type", "condition"],
    )
    assert_same_rows(daily.best_worst_days(golden), expected)


def test_condition_impact_is_mean_of_daily_means(golden):
    expected = _frame(
        [("Clear", "USA", 16.5, 16.5), ("Heavy Rain", "USA", 0.5, 0.5), ("Sunny", "USA", 23.416666666666668, 22.0)],
        ["condition", "country", "condition_avg", "condition_min"],
    )
    assert_same_rows(daily.condition_impact(golden), expected)


def test_observed_vs_predicted(golden):
    d = dt.date.fromisoformat
    expected = _frame(
        [
            ("Los Angeles", "USA", d("2025-10-23"), 25.0, None, None),
            ("Los Angeles", "USA", d("2025-10-24"), 22.5, 24.0, -1.5),
            ("New York", "USA", d("2025-10-23"), 16.5, None, None),
            ("New York", "USA", d("2025-10-24"), 0.5, None, None),
            ("New York", "USA", d("2025-10-25"), 22.0, None, None),
        ],
        ["city", "country", "obs_date", "observed", "predicted", "delta"],
    )
    assert_same_rows(daily.observed_vs_predicted(golden), expected)


def test_dynamic_pivot_names_columns_from_data(golden):
    pivoted = daily.pivot_sources(daily.daily_potential_by_source(golden))
    assert pivoted.columns == ["city", "country", "obs_date", "API", "Model"]
    with_delta = daily.forecast_delta(pivoted)
    assert {"observed", "predicted", "delta"} <= set(with_delta.columns)
    only_api = daily.pivot_sources(daily.daily_potential_by_source(golden.where("source = 'API'")))
    assert daily.forecast_delta(only_api).columns == ["city", "country", "obs_date", "API"]


def test_single_day_location_is_reported_once_as_max(spark, golden):
    one = golden.where("city = 'New York' AND obs_date = '2025-10-25'")
    rows = daily.best_worst_days(one).collect()
    assert [r.day_type for r in rows] == ["MAX_POTENTIAL"]


@pytest.mark.parametrize(
    "text, expected_ts, expected_day",
    [
        ("2024-03-01T23:30:00-05:00", dt.datetime(2024, 3, 2, 4, 30), dt.date(2024, 3, 1)),
        ("2024-03-01 00:00:00 +0000 UTC", None, dt.date(2024, 3, 1)),
        ("2024-03-01 09:15", dt.datetime(2024, 3, 1, 9, 15), dt.date(2024, 3, 1)),
        ("junk", None, None),
        ("2024-02-30 10:00", None, None),
        (None, None, None),
    ],
)
def test_time_parsing(spark, text, expected_ts, expected_day):
    df = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_timestamp("t"), "yyyy-MM-dd HH:mm:ss").alias("ts"), analysis_date("t").alias("d")
    )
    row = df.collect()[0]
    assert row.ts == (expected_ts.strftime("%Y-%m-%d %H:%M:%S") if expected_ts else None)
    assert row.d == expected_day


def test_rounding_half_away_from_zero(spark):
    got = spark.createDataFrame([(1.005,), (-2.675,)], "v double").select(round_temperature("v").alias("r")).collect()
    assert [r.r for r in got] == [1.01, -2.68]

"""Physical plans: what Spark runs for the reports, not only what they return."""

from __future__ import annotations

import pytest

from meteolake.plans import observations, potential


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["best_worst_days", "condition_impact"])
def test_flagship_reports_have_no_global_sort(spark, lake_sf001, name):
    plan = _plan(getattr(potential, name)(spark, lake_sf001))
    assert "rangepartitioning" not in plan.lower()


def test_best_worst_days_reads_only_needed_columns(spark, lake_sf001):
    plan = _plan(potential.best_worst_days(spark, lake_sf001))
    read = plan[plan.index("ReadSchema") :].split("\n")[0]
    for col in ("city", "country", "obs_date", "temp_c", "humidity_pct", "condition"):
        assert col in read
    for col in ("region", "lat", "lon", "pressure_mb", "processed_at", "observed_at", "source"):
        assert f"{col}:" not in read


def test_observed_filter_reaches_the_scan(spark, lake_sf001):
    plan = _plan(observations.daily_weather_summary(spark, lake_sf001))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,API)]" in plan


def test_top_k_is_limited_before_the_shuffle(spark, lake_sf001):
    plan = _plan(observations.top_hottest_days(spark, lake_sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_rank_windows_share_one_shuffle(spark, lake_sf001):
    plan = _plan(potential.rank_days(spark, lake_sf001))
    assert plan.count("Exchange hashpartitioning") == 2


def test_unified_readings_are_not_sorted_to_find_their_place(spark, lake_sf001):
    from meteolake.plans import lake_jobs

    assert "Window" not in _plan(lake_jobs.unified_observations(spark, lake_sf001))

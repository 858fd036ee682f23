"""Energy-potential reports over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import daily
from meteolake.sources.tables import load_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "readings")


def daily_potential(spark: SparkSession, root: str) -> DataFrame:
    """Mean potential per location, day and condition."""
    return daily.daily_potential(_readings(spark, root))


def daily_potential_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Mean potential per location, day and source."""
    return daily.daily_potential_by_source(_readings(spark, root))


def best_worst_days(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst day of every location (the flagship report)."""
    return daily.best_worst_days(_readings(spark, root))


def best_worst_days_observed(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst day of every location from observations only."""
    return daily.best_worst_days_observed(_readings(spark, root))


def condition_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean and lowest daily potential per condition and country."""
    return daily.condition_impact(_readings(spark, root))


def condition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min and max daily potential per condition and country."""
    return daily.condition_stats(daily.daily_potential(_readings(spark, root)))


def observed_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Observed and predicted daily potential side by side."""
    return daily.observed_vs_predicted(_readings(spark, root))


def pivot_sources_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """Daily potential with one column per source found in the data."""
    return daily.pivot_sources_dynamic(_readings(spark, root))


def rank_days(spark: SparkSession, root: str) -> DataFrame:
    """Every daily row with its rank from the best and from the worst mean."""
    ranked = daily.rank_days(daily.daily_potential(_readings(spark, root)))
    return ranked.select("city", "country", "obs_date", "condition", "avg_potential", "rank_best", "rank_worst")


def sort_by_potential(spark: SparkSession, root: str) -> DataFrame:
    """All daily rows in one total order with their position."""
    return daily.sort_by_potential(daily.daily_potential(_readings(spark, root)))

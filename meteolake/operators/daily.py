"""Energy-potential reports at the grain of a location's day.

The pipeline is: score every reading (``energy_potential``), average per
location, day and condition (``daily_potential``), then rank, pick extremes
or aggregate per condition.  Every step is a built-in aggregate or window, so
map-side partial aggregation shrinks the readings before the first shuffle,
and the later steps only see one row per location-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import day_type, energy_potential, fixed_point_units, stable_mean
from meteolake.operators.ordering import tie_key, with_positions

LOCATION = ["city", "country"]
DAY = ["city", "country", "obs_date"]
DAILY_KEYS = ["city", "country", "obs_date", "condition"]
SOURCE_KEYS = [*DAILY_KEYS, "source"]
OBSERVED_SOURCE = "API"
PREDICTED_SOURCE = "Model"


def with_potential(readings: DataFrame) -> DataFrame:
    """Add the ``potential`` column to readings."""
    return readings.withColumn("potential", energy_potential("temp_c", "humidity_pct"))


def daily_potential(readings: DataFrame) -> DataFrame:
    """Mean potential per (city, country, obs_date, condition) over all sources.

    NULL keys form their own groups; condition text is compared exactly.
    ``avg_potential`` is NULL when the group has no non-NULL potential.
    """
    return (
        readings.select(*DAILY_KEYS, energy_potential("temp_c", "humidity_pct").alias("potential"))
        .groupBy(*DAILY_KEYS)
        .agg(stable_mean("potential").alias("avg_potential"))
    )


def daily_sums(readings: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Mergeable daily state: fixed-point potential sum and count per daily key.

    Adding the sums of two batches gives the sums of both, so a daily mean
    can be maintained incrementally and equals ``daily_potential``.  Sums by
    ``SOURCE_KEYS`` are enough for all reports, which then need not read the
    readings again.
    """
    units = fixed_point_units(energy_potential("temp_c", "humidity_pct"))
    return readings.select(*keys, units.alias("_u")).groupBy(*keys).agg(
        F.sum("_u").alias("units"), F.count("_u").alias("n")
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """Daily rows (``daily_potential`` columns) from mergeable daily sums."""
    return sums.select(
        *DAILY_KEYS,
        F.when(F.col("n") > 0, F.col("units").cast("double") / F.col("n") / F.lit(1e6)).alias("avg_potential"),
    )


def daily_from_source_sums(sums: DataFrame) -> DataFrame:
    """Daily rows over all sources from sums by ``SOURCE_KEYS``."""
    return daily_from_sums(sums.groupBy(*DAILY_KEYS).agg(F.sum("units").alias("units"), F.sum("n").alias("n")))


def daily_potential_by_source(readings: DataFrame) -> DataFrame:
    """Mean potential per (city, country, obs_date, source), over all conditions."""
    keys = [*DAY, "source"]
    return (
        readings.select(*keys, energy_potential("temp_c", "humidity_pct").alias("potential"))
        .groupBy(*keys)
        .agg(stable_mean("potential").alias("avg_potential"))
    )


def _rank_order(descending: bool) -> list[Column]:
    key = tie_key("avg_potential")
    first = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return [first, F.col("obs_date").asc_nulls_last(), F.col("condition").asc_nulls_last()]


def rank_days(daily: DataFrame) -> DataFrame:
    """Number each location's daily rows from the best and from the worst mean.

    Means equal to 6 decimals tie; ties go to the earliest date, then the
    smallest condition (code point order), NULLs last; NULL means come last
    in both orders.  Both windows share one partitioning, so Spark plans a
    single shuffle for them.
    """
    return rank_worst(rank_best(daily))


def rank_best(daily: DataFrame) -> DataFrame:
    """Daily rows numbered within their location from the highest mean."""
    return daily.withColumn("rank_best", F.row_number().over(Window.partitionBy(*LOCATION).orderBy(*_rank_order(True))))


def rank_worst(daily: DataFrame) -> DataFrame:
    """Daily rows numbered within their location from the lowest mean (NULL means last)."""
    return daily.withColumn("rank_worst", F.row_number().over(Window.partitionBy(*LOCATION).orderBy(*_rank_order(False))))


def keep_extremes(ranked: DataFrame) -> DataFrame:
    """Rows ranked first from either end."""
    return ranked.where((F.col("rank_best") == 1) | (F.col("rank_worst") == 1))


def best_worst_days(readings: DataFrame) -> DataFrame:
    """Best and worst daily row of each location.

    Daily rows with a NULL mean are dropped first.  A row that is both best
    and worst appears once, as the max.
    """
    return best_worst_from_daily(daily_potential(readings))


def best_worst_from_daily(daily: DataFrame) -> DataFrame:
    """Best and worst day per location from daily rows (``daily_potential``'s output)."""
    return (
        keep_extremes(rank_days(daily.where(F.col("avg_potential").isNotNull())))
        .withColumn("day_type", day_type("rank_best"))
        .select("city", "country", "obs_date", "avg_potential", "day_type", "condition")
    )


def condition_stats(daily: DataFrame) -> DataFrame:
    """Mean, min and max of daily means per (condition, country).

    An unweighted mean of daily means, not of readings.
    """
    return daily.groupBy("condition", "country").agg(
        F.avg("avg_potential").alias("condition_avg"),
        F.min("avg_potential").alias("condition_min"),
        F.max("avg_potential").alias("condition_max"),
    )


def condition_impact(readings: DataFrame) -> DataFrame:
    """Mean and lowest daily potential per condition and country (no value filter)."""
    return condition_stats(daily_potential(readings)).select(
        "condition", "country", "condition_avg", "condition_min"
    )


def pivot_sources(by_source: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """One row per location-day and one column per source.

    With ``sources=None`` the columns are the source values found in the
    data (an extra job lists them; a NULL source becomes a column ``null``).
    Passing the list gives a fixed schema and skips that job.
    """
    grouped = by_source.groupBy(*DAY)
    pivoted = grouped.pivot("source", list(sources)) if sources is not None else grouped.pivot("source")
    return pivoted.agg(F.first("avg_potential"))


def forecast_delta(pivoted: DataFrame, observed: str = OBSERVED_SOURCE, predicted: str = PREDICTED_SOURCE) -> DataFrame:
    """Rename the observed and predicted columns and add ``delta`` = observed - predicted.

    When either column is missing the frame is returned unchanged.
    """
    if observed not in pivoted.columns or predicted not in pivoted.columns:
        return pivoted
    return (
        pivoted.withColumnRenamed(observed, "observed")
        .withColumnRenamed(predicted, "predicted")
        .withColumn("delta", F.col("observed") - F.col("predicted"))
    )


def observed_vs_predicted(
    readings: DataFrame, observed: str = OBSERVED_SOURCE, predicted: str = PREDICTED_SOURCE
) -> DataFrame:
    """Daily observed and predicted potential per location, with their difference.

    A pivot with a fixed source list, written as conditional means in one
    aggregate: one shuffle and no job to discover the pivot values.  Days
    that only have other sources still appear, with NULL values.
    """
    potential = energy_potential("temp_c", "humidity_pct")
    return (
        readings.select(
            *DAY,
            F.when(F.col("source") == observed, potential).alias("_obs"),
            F.when(F.col("source") == predicted, potential).alias("_pred"),
        )
        .groupBy(*DAY)
        .agg(stable_mean("_obs").alias("observed"), stable_mean("_pred").alias("predicted"))
        .withColumn("delta", F.col("observed") - F.col("predicted"))
    )


def observed_vs_predicted_from_sums(
    sums: DataFrame, observed: str = OBSERVED_SOURCE, predicted: str = PREDICTED_SOURCE
) -> DataFrame:
    """``observed_vs_predicted`` from daily sums by ``SOURCE_KEYS``."""

    def mean(source: str) -> Column:
        units, n = (F.sum(F.when(F.col("source") == source, F.col(column))) for column in ("units", "n"))
        return F.when(n > 0, units.cast("double") / n / F.lit(1e6))

    means = sums.groupBy(*DAY).agg(mean(observed).alias("observed"), mean(predicted).alias("predicted"))
    return means.withColumn("delta", F.col("observed") - F.col("predicted"))


def pivot_sources_dynamic(readings: DataFrame) -> DataFrame:
    """Daily potential per location with one column per source value in the data."""
    return pivot_sources(daily_potential_by_source(readings))


def sort_by_potential(daily: DataFrame) -> DataFrame:
    """All daily rows in one total order, best mean first, with a 1-based position."""
    order = [
        tie_key("avg_potential").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("obs_date").asc_nulls_last(),
        F.col("condition").asc_nulls_last(),
    ]
    return with_positions(daily, order).select(
        "position", "city", "country", "obs_date", "condition", "avg_potential"
    )


def best_worst_days_observed(readings: DataFrame, observed: str = OBSERVED_SOURCE) -> DataFrame:
    """Best and worst days computed from observations only."""
    return best_worst_days(readings.where(F.col("source") == observed))

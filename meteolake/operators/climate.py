"""Climate summaries of observed readings: daily, monthly, hourly and seasonal.

All of them are grouped aggregates.  Where a report needs a distinct count
next to plain counts, it aggregates twice (first to the finer grain, then to
the report grain) instead of a DISTINCT aggregate, which keeps both steps as
hash aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import energy_potential, month_start, stable_mean

OBSERVED = "API"
LOCATION = ["city", "country"]
DAY = ["city", "country", "obs_date"]


def observed(readings: DataFrame, source: str = OBSERVED) -> DataFrame:
    """Readings whose source is exactly the observation tag."""
    return readings.where(F.col("source") == source)


def _ratio(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def daily_weather_summary(readings: DataFrame) -> DataFrame:
    """Per location-day: reading count and temperature, humidity, pressure statistics."""
    return (
        observed(readings)
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temp_c").alias("temp_min"),
            F.max("temp_c").alias("temp_max"),
            F.avg("temp_c").alias("temp_avg"),
            F.avg("humidity_pct").alias("humidity_avg"),
            F.avg("pressure_mb").alias("pressure_avg"),
        )
    )


def monthly_potential_by_location(readings: DataFrame) -> DataFrame:
    """Per location and month: readings, distinct days and mean reading potential."""
    per_day = (
        observed(readings)
        .where(F.col("obs_date").isNotNull())
        .withColumn("potential", energy_potential())
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("potential").alias("p_sum"),
            F.count("potential").alias("p_n"),
        )
    )
    return (
        per_day.groupBy(*LOCATION, month_start("obs_date").alias("month"))
        .agg(
            F.sum("n").alias("readings"),
            F.count(F.lit(1)).alias("days"),
            F.sum("p_sum").alias("p_sum"),
            F.sum("p_n").alias("p_n"),
        )
        .select(*LOCATION, "month", "readings", "days", _ratio("p_sum", "p_n").alias("avg_potential"))
    )


def country_daily_potential(readings: DataFrame) -> DataFrame:
    """Per country and day: reporting locations, readings and mean potential."""
    per_city = (
        observed(readings)
        .withColumn("potential", energy_potential())
        .groupBy("country", "obs_date", "city")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("potential").alias("p_sum"),
            F.count("potential").alias("p_n"),
        )
    )
    return (
        per_city.groupBy("country", "obs_date")
        .agg(
            F.count("city").alias("locations"),
            F.sum("n").alias("readings"),
            F.sum("p_sum").alias("p_sum"),
            F.sum("p_n").alias("p_n"),
        )
        .select("country", "obs_date", "locations", "readings", _ratio("p_sum", "p_n").alias("avg_potential"))
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean temperature by UTC hour of day per location."""
    from meteolake.functions import utc_hour

    return (
        observed(readings)
        .where(F.col("observed_at").isNotNull())
        .groupBy(*LOCATION, utc_hour("observed_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("temp_avg"))
    )


def seasonal_climatology(readings: DataFrame) -> DataFrame:
    """Month-of-year normals per location, pooling all years."""
    per_year = (
        observed(readings)
        .where(F.col("obs_date").isNotNull())
        .groupBy(*LOCATION, F.month("obs_date").alias("month"), F.year("obs_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("temp_c").alias("t_sum"),
            F.count("temp_c").alias("t_n"),
            F.sum("humidity_pct").alias("h_sum"),
            F.count("humidity_pct").alias("h_n"),
        )
    )
    return (
        per_year.groupBy(*LOCATION, "month")
        .agg(
            F.sum("n").alias("readings"),
            F.count(F.lit(1)).alias("years"),
            F.sum("t_sum").alias("t_sum"),
            F.sum("t_n").alias("t_n"),
            F.sum("h_sum").alias("h_sum"),
            F.sum("h_n").alias("h_n"),
        )
        .select(
            *LOCATION,
            "month",
            "readings",
            "years",
            _ratio("t_sum", "t_n").alias("temp_avg"),
            _ratio("h_sum", "h_n").cast("double").alias("humidity_avg"),
        )
    )


def year_over_year_change(readings: DataFrame, first_year: int = 2024, second_year: int = 2025) -> DataFrame:
    """Change of mean potential between two years per location and calendar month."""
    potential = energy_potential()
    year = F.year("obs_date")
    result = (
        observed(readings)
        .where(year.isin(first_year, second_year))
        .groupBy(*LOCATION, F.month("obs_date").alias("month"))
        .agg(
            F.avg(F.when(year == first_year, potential)).alias(f"potential_{first_year}"),
            F.avg(F.when(year == second_year, potential)).alias(f"potential_{second_year}"),
        )
        .where(F.col(f"potential_{first_year}").isNotNull() & F.col(f"potential_{second_year}").isNotNull())
    )
    return result.withColumn("change", F.col(f"potential_{second_year}") - F.col(f"potential_{first_year}"))


def threshold_exceedance_days(readings: DataFrame, hot_c: float = 30.0, frost_c: float = 0.0) -> DataFrame:
    """Per location and year: days, days reaching ``hot_c`` and days at or below ``frost_c``."""
    per_day = (
        observed(readings)
        .where(F.col("obs_date").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy(*DAY)
        .agg(F.min("temp_c").alias("t_min"), F.max("temp_c").alias("t_max"))
    )
    return per_day.groupBy(*LOCATION, F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("t_max") >= hot_c, True)).alias("hot_days"),
        F.count(F.when(F.col("t_min") <= frost_c, True)).alias("frost_days"),
    )


def potential_histogram(readings: DataFrame, width: float = 5.0) -> DataFrame:
    """Count of readings per country and potential bin ``[bin_low, bin_low + width)``.

    The potential is rounded to 6 decimals before binning so a value that is
    exactly on an edge in decimal terms is not pushed into the lower bin by
    binary floating point.
    """
    p = F.round(energy_potential(), 6)
    return (
        observed(readings)
        .where(p.isNotNull())
        .groupBy("country", (F.floor(p / width) * width).cast("double").alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def humidity_temperature_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and humidity per country."""
    t = F.col("temp_c")
    h = F.col("humidity_pct").cast("double")
    stats = (
        observed(readings)
        .where(t.isNotNull() & h.isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.corr(t, h).alias("_r"),
            F.var_pop(t).alias("_vt"),
            F.var_pop(h).alias("_vh"),
        )
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vt") > 0) & (F.col("_vh") > 0)
    return stats.select(
        "country", "pairs", F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r")))).alias("correlation")
    )


def location_day_coverage(readings: DataFrame) -> DataFrame:
    """Span of observed days per location and how many days inside it are missing."""
    days = observed(readings).where(F.col("obs_date").isNotNull()).select(*DAY).distinct()
    return (
        days.groupBy(*LOCATION)
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.count(F.lit(1)).alias("days_with_readings"),
        )
        .withColumn(
            "missing_days",
            F.greatest(
                F.lit(0).cast("bigint"),
                (F.datediff("last_day", "first_day") + 1).cast("bigint") - F.col("days_with_readings"),
            ),
        )
    )


def daily_observed_potential(readings: DataFrame) -> DataFrame:
    """Observed potential per location-day over all conditions (``daily_potential`` column)."""
    return (
        observed(readings)
        .where(F.col("obs_date").isNotNull())
        .withColumn("potential", energy_potential())
        .groupBy(*DAY)
        .agg(stable_mean("potential").alias("daily_potential"))
    )

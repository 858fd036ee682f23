"""Reports over observed readings: climate, series, quality, forecasts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import climate, forecast, places, quality, series, sketches
from meteolake.sources.tables import load_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "readings")


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and weather statistics per location."""
    return climate.daily_weather_summary(_readings(spark, root))


def monthly_potential_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean potential per location with reading and day counts."""
    return climate.monthly_potential_by_location(_readings(spark, root))


def country_daily_potential(spark: SparkSession, root: str) -> DataFrame:
    """Daily potential per country with the number of reporting locations."""
    return climate.country_daily_potential(_readings(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per UTC hour of day per location."""
    return climate.hourly_profile(_readings(spark, root))


def seasonal_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Month-of-year normals per location."""
    return climate.seasonal_climatology(_readings(spark, root))


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in mean potential from 2024 to 2025 per location and month."""
    return climate.year_over_year_change(_readings(spark, root))


def threshold_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    """Hot and frost days per location and year."""
    return climate.threshold_exceedance_days(_readings(spark, root))


def potential_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Potential distribution per country in bins five units wide."""
    return climate.potential_histogram(_readings(spark, root))


def humidity_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of temperature and humidity per country."""
    return climate.humidity_temperature_correlation(_readings(spark, root))


def location_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed day span and missing days per location."""
    return climate.location_day_coverage(_readings(spark, root))


def longest_gap_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of days without readings per location."""
    return series.longest_gap_per_location(_readings(spark, root))


def latest_reading_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Most recent observed reading per location."""
    return series.latest_reading_per_location(_readings(spark, root))


def top_hottest_days(spark: SparkSession, root: str) -> DataFrame:
    """Ten hottest location-days per country."""
    return series.top_hottest_days(_readings(spark, root))


def rolling_7day_potential(spark: SparkSession, root: str) -> DataFrame:
    """Daily potential with its trailing seven-day mean."""
    return series.rolling_7day_potential(_readings(spark, root))


def potential_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days far from their location's monthly mean potential."""
    return series.potential_anomalies(_readings(spark, root))


def condition_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of condition changes between consecutive readings."""
    return series.condition_transitions(_readings(spark, root))


def fill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Complete daily temperature series with interpolated gaps."""
    return series.fill_missing_days(_readings(spark, root))


def condition_potential_effect(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each condition on daily potential relative to the location's level."""
    return series.condition_potential_effect(_readings(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without exact repeated rows."""
    return quality.dedupe_readings(_readings(spark, root))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies and reprocessed versions per source."""
    return quality.duplicate_readings_report(_readings(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Processing delay per source and month."""
    return quality.late_arrivals(_readings(spark, root))


def city_country_collisions(spark: SparkSession, root: str) -> DataFrame:
    """City names shared by several countries."""
    return quality.city_country_collisions(_readings(spark, root))


def normalize_condition_text(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of every raw condition text."""
    return quality.normalize_condition_text(_readings(spark, root))


def condition_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of each condition per country."""
    return quality.condition_frequency(_readings(spark, root))


def forecast_error_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error statistics per location."""
    return forecast.forecast_error_by_location(_readings(spark, root))


def prediction_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Linear calibration of predictions against observations per country."""
    return forecast.prediction_calibration(_readings(spark, root))


def model_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed, predicted and shared days per location."""
    return forecast.model_coverage(_readings(spark, root))


def station_vs_api_difference(spark: SparkSession, root: str) -> DataFrame:
    """Daily station minus API temperature per location."""
    return forecast.station_vs_api_difference(_readings(spark, root))


def potential_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of daily potential for the days after the training cutoff."""
    return forecast.potential_forecast_model(_readings(spark, root))


def temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate temperature percentiles per country."""
    return sketches.temperature_percentiles(_readings(spark, root))


def approx_distinct_locations_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting locations per day."""
    return sketches.approx_distinct_locations_per_day(_readings(spark, root))


def approx_top_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent normalized conditions with their counts."""
    return sketches.approx_top_conditions(_readings(spark, root))


def sigma_clipped_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Robust monthly mean temperature per location."""
    return sketches.sigma_clipped_temperature(_readings(spark, root))


def climate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Locations grouped into clusters of similar yearly climate."""
    from meteolake.operators.clusters import climate_clusters as cluster

    return cluster(_readings(spark, root))


def forecast_error_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How the error of predictions grows with the days they look ahead, per country."""
    return forecast.forecast_error_by_lead_time(_readings(spark, root))


def link_readings_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All readings with the catalog location that each belongs to."""
    return places.link_to_catalog(_readings(spark, root), load_table(spark, root, "locations"))

"""Data-quality reports over the readings table: copies, late rows, naming problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import normalize_condition, utc_month_start
from meteolake.schemas import SILVER_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all columns with NULL equal to NULL."""
    return readings.select(*SILVER_COLUMNS).dropDuplicates()


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows, exact copies and reprocessed versions.

    Aggregates to distinct full rows, then to distinct rows without
    ``processed_at``, then to sources; each step is a plain grouped count.
    """
    without_time = [c for c in SILVER_COLUMNS if c != "processed_at"]
    full = readings.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    versions = full.groupBy(*without_time).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (
        versions.groupBy("source")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("_distinct").alias("distinct_rows"),
            F.count(F.lit(1)).alias("_readings"),
        )
        .select(
            "source",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
            (F.col("distinct_rows") - F.col("_readings")).alias("reprocessed"),
        )
    )


def late_arrivals(readings: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per source and UTC month of observation: rows, late rows and the largest delay in hours."""
    delay = F.unix_micros("processed_at") - F.unix_micros("observed_at")
    return (
        readings.where(F.col("observed_at").isNotNull())
        .groupBy("source", utc_month_start("observed_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(delay > late_hours * _MICROS_PER_HOUR, True)).alias("late_rows"),
            (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def city_country_collisions(readings: DataFrame) -> DataFrame:
    """City names used in more than one country, with their reading counts."""
    pairs = (
        readings.where(F.col("city").isNotNull() & F.col("country").isNotNull())
        .groupBy("city", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("city")
        .agg(F.count(F.lit(1)).alias("countries"), F.sum("_n").alias("readings"))
        .where(F.col("countries") >= 2)
    )


def normalize_condition_text(readings: DataFrame) -> DataFrame:
    """Each raw condition value with its canonical form and its row count."""
    return (
        readings.groupBy(F.col("condition").alias("condition_raw"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("condition_raw", normalize_condition("condition_raw").alias("condition_norm"), "readings")
    )


def condition_frequency(readings: DataFrame, source: str = "API") -> DataFrame:
    """Share of each normalized condition among a country's observed readings."""
    counts = (
        readings.where((F.col("source") == source) & F.col("condition").isNotNull())
        .groupBy("country", normalize_condition("condition").alias("condition_norm"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    # One row per (country, condition) here: the window sees a bounded vocabulary.
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(Window.partitionBy("country")))

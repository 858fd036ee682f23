"""Per-location time series: gaps, rolling means, interpolation, transitions.

Windows here are partitioned by location only over *daily* rows, whose count
per location is bounded by the calendar, never by the number of readings.
The one report that must order raw readings (condition transitions) splits
each location's stream into hourly buckets and stitches the bucket edges in
a second, much smaller pass, so a location holding a large share of all rows
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import energy_potential, month_start, normalize_condition, stable_mean
from meteolake.operators.climate import DAY, LOCATION, daily_observed_potential, observed

_MICROS_PER_HOUR = 3_600_000_000


def longest_gap_per_location(readings: DataFrame) -> DataFrame:
    """Longest run of days without an observed reading between a location's first and last day."""
    days = observed(readings).where(F.col("obs_date").isNotNull()).select(*DAY).distinct()
    prev = F.lag("obs_date").over(Window.partitionBy(*LOCATION).orderBy("obs_date"))
    gaps = days.withColumn("_prev", prev).withColumn(
        "_gap", F.when(F.col("_prev").isNotNull(), F.datediff("obs_date", "_prev") - 1).otherwise(0)
    )
    # Largest gap first, earliest pair on ties: the minimum of (-gap, previous day).
    best = gaps.groupBy(*LOCATION).agg(
        F.min(F.struct((-F.col("_gap")).alias("neg_gap"), F.col("_prev").alias("prev"))).alias("_b")
    )
    longest = (-F.col("_b.neg_gap")).cast("int")
    return best.select(
        *LOCATION,
        longest.alias("longest_gap_days"),
        F.when(longest > 0, F.date_add(F.col("_b.prev"), 1)).alias("gap_start"),
    )


def latest_reading_per_location(readings: DataFrame) -> DataFrame:
    """Most recent observed reading per location (greatest observed_at, then processed_at).

    A grouped maximum over a struct ordered by the two timestamps: partial
    aggregation keeps one candidate per location per task before the shuffle.
    """
    latest = (
        observed(readings)
        .where(F.col("observed_at").isNotNull())
        .groupBy(*LOCATION)
        .agg(
            F.max(F.struct("observed_at", "processed_at", "temp_c", "humidity_pct", "condition")).alias("_r")
        )
    )
    return latest.select(*LOCATION, "_r.observed_at", "_r.processed_at", "_r.temp_c", "_r.humidity_pct", "_r.condition")


def top_hottest_days(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest location-days per country by daily maximum temperature.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit
    before the shuffle, so each task ships at most ``k`` rows per country.
    """
    per_day = (
        observed(readings)
        .where(F.col("obs_date").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy(*DAY)
        .agg(F.max("temp_c").alias("temp_max"))
    )
    order = Window.partitionBy("country").orderBy(
        F.col("temp_max").desc(), F.col("city").asc_nulls_last(), F.col("obs_date").asc()
    )
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "city", "obs_date", "temp_max")
    )


def rolling_7day_potential(readings: DataFrame, days: int = 7) -> DataFrame:
    """Daily observed potential with the trailing ``days``-calendar-day mean."""
    daily = daily_observed_potential(readings)
    window = (
        Window.partitionBy(*LOCATION)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        *DAY,
        "daily_potential",
        F.avg("daily_potential").over(window).alias("rolling_7d"),
        F.count("daily_potential").over(window).cast("int").alias("days_in_window"),
    )


def potential_anomalies(readings: DataFrame, min_days: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Days whose observed potential is more than ``sigmas`` sample deviations from the month mean."""
    daily = daily_observed_potential(readings).where(F.col("daily_potential").isNotNull())
    month = Window.partitionBy(*LOCATION, month_start("obs_date"))
    stats = daily.select(
        *DAY,
        "daily_potential",
        F.count(F.lit(1)).over(month).alias("_n"),
        F.avg("daily_potential").over(month).alias("month_mean"),
        F.stddev_samp("daily_potential").over(month).alias("month_std"),
    )
    far = (F.col("_n") >= min_days) & (F.col("month_std") > 0) & (
        F.abs(F.col("daily_potential") - F.col("month_mean")) > sigmas * F.col("month_std")
    )
    return stats.where(far).select(
        *DAY,
        "daily_potential",
        "month_mean",
        "month_std",
        ((F.col("daily_potential") - F.col("month_mean")) / F.col("month_std")).alias("z"),
    )


def condition_transitions(readings: DataFrame) -> DataFrame:
    """Counts of condition changes between consecutive observed readings of a location.

    Readings are ordered by (observed_at, normalized condition).  One chain,
    one scan: a ``lag`` inside each location-hour bucket finds the changes
    there; an aggregate on the same partitioning keeps, per bucket, its first
    and last condition and its changes; a second ``lag`` over the buckets of
    a location (a small table) adds the change from one bucket's last reading
    to the next bucket's first.
    """
    rows = (
        observed(readings)
        .where(F.col("observed_at").isNotNull() & F.col("condition").isNotNull())
        .select(
            *LOCATION,
            "observed_at",
            normalize_condition("condition").alias("norm"),
            F.floor(F.unix_micros("observed_at") / F.lit(_MICROS_PER_HOUR)).alias("_bucket"),
        )
    )
    in_bucket = Window.partitionBy(*LOCATION, "_bucket").orderBy("observed_at", "norm")
    # norm is never NULL here, so a NULL neighbour marks the bucket's first or last row.
    marked = rows.select(
        *LOCATION,
        "_bucket",
        "norm",
        F.lag("norm").over(in_bucket).alias("_prev"),
        F.lead("norm").over(in_bucket).alias("_next"),
    )
    change = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("norm"))
    inner = marked.where(change).groupBy(F.col("_prev").alias("f"), F.col("norm").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    # Only the ends of each bucket meet in the window over a whole location.
    buckets = marked.groupBy(*LOCATION, "_bucket").agg(
        F.max(F.when(F.col("_prev").isNull(), F.col("norm"))).alias("_first"),
        F.max(F.when(F.col("_next").isNull(), F.col("norm"))).alias("_last"),
    )
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*LOCATION).orderBy("_bucket")))
    across = buckets.where(F.col("_prev_last") != F.col("_first")).select(
        F.col("_prev_last").alias("f"), F.col("_first").alias("t"), F.lit(1).cast("bigint").alias("n")
    )
    return inner.unionByName(across).groupBy(F.col("f").alias("from_condition"), F.col("t").alias("to_condition")).agg(
        F.sum("n").alias("transitions")
    )


def fill_missing_days(readings: DataFrame) -> DataFrame:
    """Daily mean temperature for every day between a location's first and last observed day.

    Missing days are interpolated linearly between the nearest observed days
    before and after; each gap is expanded with ``sequence`` from the pair of
    neighbouring observed days, so nothing is collected per location.
    """
    daily = (
        observed(readings)
        .where(F.col("obs_date").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy(*DAY)
        .agg(F.avg("temp_c").alias("temp_avg"))
    )
    ordered = Window.partitionBy(*LOCATION).orderBy("obs_date")
    pairs = daily.withColumn("_d1", F.lead("obs_date").over(ordered)).withColumn(
        "_v1", F.lead("temp_avg").over(ordered)
    )
    span = F.datediff("_d1", "obs_date")
    gaps = pairs.where(span > 1).select(
        *LOCATION,
        F.col("obs_date").alias("_d0"),
        F.col("temp_avg").alias("_v0"),
        "_d1",
        "_v1",
        F.explode(F.sequence(F.date_add("obs_date", 1), F.date_sub("_d1", 1))).alias("obs_date"),
    )
    filled = gaps.select(
        *DAY,
        (
            F.col("_v0")
            + (F.col("_v1") - F.col("_v0")) * F.datediff("obs_date", "_d0") / F.datediff("_d1", "_d0")
        ).alias("temp_avg"),
        F.lit(True).alias("filled"),
    )
    return daily.select(*DAY, "temp_avg", F.lit(False).alias("filled")).unionByName(filled)


def condition_potential_effect(readings: DataFrame) -> DataFrame:
    """Mean deviation of a condition's daily potential from its location's usual level."""
    daily = (
        observed(readings)
        .where(F.col("condition").isNotNull())
        .select(*DAY, normalize_condition("condition").alias("condition_norm"), energy_potential().alias("p"))
        .groupBy(*DAY, "condition_norm")
        .agg(stable_mean("p").alias("daily_mean"))
        .where(F.col("daily_mean").isNotNull())
    )
    with_level = daily.withColumn("_level", F.avg("daily_mean").over(Window.partitionBy(*LOCATION)))
    return with_level.groupBy("country", "condition_norm").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("daily_mean") - F.col("_level")).alias("effect"),
    )

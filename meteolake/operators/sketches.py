"""Approximate and robust statistics: percentiles, distinct counts, heavy hitters, clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import month_start, normalize_condition
from meteolake.operators.climate import LOCATION, observed
from meteolake.session import lineage_cut


def temperature_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of observed temperature per country.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is partial aggregation; every result is an actual temperature value,
    with rank error at most ``n / accuracy``.
    """
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        observed(readings)
        .where(F.col("temp_c").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("country", "readings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_distinct_locations_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (city, country) pairs reporting each day."""
    pair = F.when(F.col("city").isNotNull(), F.struct("city", "country"))
    return (
        observed(readings)
        .where(F.col("obs_date").isNotNull())
        .groupBy("obs_date")
        .agg(F.approx_count_distinct(pair, rsd).alias("locations_approx"))
    )


def approx_top_conditions(readings: DataFrame, support: float = 0.01) -> DataFrame:
    """Conditions (normalized) making up at least ``support`` of all readings with a condition.

    Counts are exact grouped counts, which meet any error bound; the map-side
    combine means each task ships one row per condition it saw, so a dominant
    condition costs nothing extra.  The total is a scalar subquery.
    """
    rows = readings.where(F.col("condition").isNotNull()).select(normalize_condition("condition").alias("condition_norm"))
    counts = rows.groupBy("condition_norm").agg(F.count(F.lit(1)).alias("approx_count"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(support) * total)


def sigma_clipped_temperature(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Monthly mean temperature per location after iterative 3-sigma clipping.

    Readings are first reduced to a histogram (group, value, count), exact
    and usually far smaller than the readings.  A pass takes the mean and the
    population deviation of each group and drops the values further than
    ``sigmas`` deviations from the mean.  A group that drops nothing is
    finished; only the others go into the next pass, so passes shrink and end
    by themselves.  Each pass is written to the shared checkpoint folder.
    """
    group = [*LOCATION, "month"]
    by_group = Window.partitionBy(*group)
    rest = (
        observed(readings)
        .where(F.col("obs_date").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy(*LOCATION, month_start("obs_date").alias("month"), F.col("temp_c").alias("x"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("removed", F.lit(0).cast("bigint"))
    )
    finished = None
    passes = 0
    while finished is None or not rest.isEmpty():
        total = F.sum("n").over(by_group)
        moments = rest.withColumn("m", F.sum(F.col("n") * F.col("x")).over(by_group) / total)
        distance = F.col("x") - F.col("m")
        moments = moments.withColumn("s", F.sqrt(F.sum(F.col("n") * distance * distance).over(by_group) / total))
        dropped = F.when(F.abs(distance) > F.lit(sigmas) * F.col("s"), F.col("n")).otherwise(0)
        marked = lineage_cut(moments.withColumn("dropped", dropped).withColumn("now", F.sum("dropped").over(by_group)))
        done = (
            marked.where("now = 0")
            .groupBy(*group)
            .agg(
                F.sum("n").cast("bigint").alias("kept"),
                F.first("removed").alias("removed"),
                F.lit(passes).alias("iterations"),
                F.first("m").alias("clipped_mean"),
                F.first("s").alias("clipped_std"),
            )
        )
        finished = done if finished is None else finished.unionByName(done)
        rest = marked.where("now > 0 AND dropped = 0").select(*group, "x", "n", (F.col("removed") + F.col("now")).alias("removed"))
        passes += 1
    return finished

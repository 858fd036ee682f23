"""Comparing predictions with observations, and learning a daily forecast.

Predictions arrive as readings whose source is ``Model``; observations are
``API`` readings.  All comparisons are aggregates over the daily
observed/predicted table, which has one row per location-day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import energy_potential, stable_mean
from meteolake.operators.climate import DAY, LOCATION
from meteolake.operators.daily import OBSERVED_SOURCE, PREDICTED_SOURCE, observed_vs_predicted
from meteolake.operators.joins import join_null_safe


def _paired(readings: DataFrame) -> DataFrame:
    return observed_vs_predicted(readings).where(F.col("observed").isNotNull() & F.col("predicted").isNotNull())


def forecast_error_by_location(readings: DataFrame) -> DataFrame:
    """Mean absolute error, root mean squared error and bias of predictions per location."""
    return _paired(readings).groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs("delta")).alias("mae"),
        F.sqrt(F.avg(F.col("delta") * F.col("delta"))).alias("rmse"),
        F.avg("delta").alias("bias"),
    )


def forecast_error_by_lead_time(readings: DataFrame) -> DataFrame:
    """Error of predictions per country and number of whole days from issue to the predicted time.

    A prediction that was refined again, and so differs in processed_at only,
    is one prediction, issued when it was first processed; lead_days is
    negative if that was after the predicted time.  Each is compared with the
    observed daily mean of its location and day, and left out without one.
    """
    key = [name for name in readings.columns if name != "processed_at"]
    potential = energy_potential("temp_c", "humidity_pct")
    issued = (
        readings.where((F.col("source") == PREDICTED_SOURCE) & F.col("observed_at").isNotNull() & potential.isNotNull())
        .groupBy(*key)
        .agg(F.min("processed_at").alias("issued_at"))
    )
    ahead = F.unix_micros("observed_at") - F.unix_micros("issued_at")
    predictions = issued.select(*DAY, F.floor(ahead / F.lit(86_400_000_000)).cast("int").alias("lead_days"), potential.alias("potential"))
    observed = observed_vs_predicted(readings).where(F.col("observed").isNotNull()).select(*DAY, "observed")
    error = F.col("observed") - F.col("potential")
    return (
        join_null_safe(predictions, observed, DAY)
        .groupBy("country", "lead_days")
        .agg(F.count(F.lit(1)).alias("predictions"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))
    )


def prediction_calibration(readings: DataFrame) -> DataFrame:
    """Least-squares line observed = intercept + slope * predicted, and r², per country."""
    o, p = F.col("observed"), F.col("predicted")
    stats = (
        _paired(readings)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.covar_pop(o, p).alias("_cov"),
            F.var_pop(p).alias("_vp"),
            F.var_pop(o).alias("_vo"),
            F.avg(o).alias("_mo"),
            F.avg(p).alias("_mp"),
        )
    )
    fit = (F.col("days") >= 2) & (F.col("_vp") > 0)
    slope = F.col("_cov") / F.col("_vp")
    r2 = F.col("_cov") * F.col("_cov") / (F.col("_vp") * F.col("_vo"))
    return stats.select(
        "country",
        "days",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("_mo") - slope * F.col("_mp")).alias("intercept"),
        F.when(fit & (F.col("_vo") > 0), F.least(F.lit(1.0), r2)).alias("r2"),
    )


def model_coverage(readings: DataFrame) -> DataFrame:
    """Observed days, predicted days and days with both, per location."""
    per_day = (
        readings.where(F.col("obs_date").isNotNull() & F.col("source").isin(OBSERVED_SOURCE, PREDICTED_SOURCE))
        .groupBy(*DAY)
        .agg(
            F.max((F.col("source") == OBSERVED_SOURCE).cast("int")).alias("_obs"),
            F.max((F.col("source") == PREDICTED_SOURCE).cast("int")).alias("_pred"),
        )
    )
    return (
        per_day.groupBy(*LOCATION)
        .agg(
            F.sum("_obs").cast("bigint").alias("observed_days"),
            F.sum("_pred").cast("bigint").alias("predicted_days"),
            F.sum(F.col("_obs") * F.col("_pred")).cast("bigint").alias("both_days"),
        )
        .withColumn(
            "prediction_share",
            F.when(F.col("observed_days") > 0, F.col("both_days") / F.col("observed_days")),
        )
    )


def station_vs_api_difference(readings: DataFrame, station: str = "Station", api: str = OBSERVED_SOURCE) -> DataFrame:
    """Daily mean station temperature minus daily mean API temperature, where both exist."""
    t = F.col("temp_c")
    return (
        readings.where(t.isNotNull() & F.col("source").isin(api, station))
        .groupBy(*DAY)
        .agg(
            F.avg(F.when(F.col("source") == api, t)).alias("api_temp_avg"),
            F.avg(F.when(F.col("source") == station, t)).alias("station_temp_avg"),
        )
        .where(F.col("api_temp_avg").isNotNull() & F.col("station_temp_avg").isNotNull())
        .withColumn("difference", F.col("station_temp_avg") - F.col("api_temp_avg"))
    )


def daily_observed_values(readings: DataFrame) -> DataFrame:
    """Observed daily mean potential per location-day; days without a value are absent."""
    return (
        readings.where((F.col("source") == OBSERVED_SOURCE) & F.col("obs_date").isNotNull())
        .select(*DAY, energy_potential().alias("p"))
        .groupBy(*DAY)
        .agg(stable_mean("p").alias("actual"))
        .where(F.col("actual").isNotNull())
    )


FEATURES = ["last", "mean_7", "level", "doy_sin", "doy_cos"]


def forecast_features(daily: DataFrame) -> DataFrame:
    """Features of each location-day built from strictly earlier days only.

    ``last``: the latest earlier daily value; ``mean_7``: mean of the values of
    the seven calendar days before; ``level``: mean of all earlier values;
    plus the day of year on the unit circle.
    """
    ordered = Window.partitionBy(*LOCATION).orderBy("obs_date")
    by_day = Window.partitionBy(*LOCATION).orderBy(F.unix_date("obs_date"))
    doy = 2 * math.pi * F.dayofyear("obs_date") / 365.25
    return daily.select(
        *DAY,
        "actual",
        F.lag("actual").over(ordered).alias("last"),
        F.avg("actual").over(by_day.rangeBetween(-7, -1)).alias("mean_7"),
        F.avg("actual").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("level"),
        F.sin(doy).alias("doy_sin"),
        F.cos(doy).alias("doy_cos"),
    )


def potential_forecast_model(readings: DataFrame, cutoff: str = "2025-10-31") -> DataFrame:
    """Train a linear forecast of daily potential on days up to ``cutoff``; predict the days after.

    Each predicted day uses only features from earlier days.  Missing
    ``mean_7`` falls back to ``last``; a location with no earlier value gets
    the training mean of its country (or of all training days).  Fitting uses
    Spark ML's distributed linear regression.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = forecast_features(daily_observed_values(readings)).withColumn(
        "mean_7", F.coalesce("mean_7", "last")
    )
    cut = F.lit(cutoff).cast("date")
    complete = F.col("last").isNotNull() & F.col("level").isNotNull()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.where((F.col("obs_date") <= cut) & complete))
    model = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.0).fit(train)

    later = feats.where(F.col("obs_date") > cut)
    scored = model.transform(assembler.transform(later.where(complete))).select(
        *DAY, F.col("prediction").alias("predicted")
    )
    fresh = later.where(~complete).select(*DAY)
    country_mean = (
        feats.where(F.col("obs_date") <= cut).groupBy("country").agg(F.avg("actual").alias("_cm"))
    )
    overall = feats.where(F.col("obs_date") <= cut).agg(F.avg("actual")).scalar()
    fallback = (
        fresh.join(country_mean, fresh["country"].eqNullSafe(country_mean["country"]), "left")
        .drop(country_mean["country"])
        .select(*DAY, F.coalesce("_cm", overall).alias("predicted"))
    )
    return scored.unionByName(fallback)

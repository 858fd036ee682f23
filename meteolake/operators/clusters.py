"""Grouping locations by their yearly climate with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.climate import LOCATION, observed

MONTHS = list(range(1, 13))


def climate_profiles(readings: DataFrame) -> DataFrame:
    """Per location: mean temperature and humidity of each calendar month (24 features).

    A pivot over the fixed list of months: one aggregation, no job to find
    the pivot values.  A month without data takes the location's mean.
    """
    base = (
        observed(readings)
        .where(F.col("obs_date").isNotNull() & F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull())
        .select(*LOCATION, F.month("obs_date").alias("m"), "temp_c", F.col("humidity_pct").cast("double").alias("hum"))
    )
    monthly = base.groupBy(*LOCATION).pivot("m", MONTHS).agg(F.avg("temp_c").alias("t"), F.avg("hum").alias("h"))
    overall = base.groupBy(*LOCATION).agg(
        F.avg("temp_c").alias("temp_mean"), F.avg("hum").alias("humidity_mean"), F.count(F.lit(1)).alias("readings")
    )
    joined = monthly.join(overall, [monthly[c].eqNullSafe(overall[c]) for c in LOCATION]).drop(*[overall[c] for c in LOCATION])
    filled = [F.coalesce(F.col(f"{m}_t"), F.col("temp_mean")).alias(f"t{m:02d}") for m in MONTHS] + [
        F.coalesce(F.col(f"{m}_h"), F.col("humidity_mean")).alias(f"h{m:02d}") for m in MONTHS
    ]
    return joined.select(*LOCATION, "readings", "temp_mean", "humidity_mean", *filled)


def climate_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster locations by standardized monthly temperature and humidity profiles.

    Spark ML's distributed k-means (k-means|| initialisation) over one row per
    location.  Returns each location with its cluster and profile summary.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = climate_profiles(readings)
    features = [f"t{m:02d}" for m in MONTHS] + [f"h{m:02d}" for m in MONTHS]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        *LOCATION, F.col("cluster").cast("int").alias("cluster"), "readings", "temp_mean", "humidity_mean"
    )

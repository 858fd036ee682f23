"""Schemas of the raw documents and the silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested schema of a current-conditions payload: only the fields refining uses.
CURRENT_DOCUMENT = T.StructType(
    [
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("lat", T.DoubleType()),
                    T.StructField("lon", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "current",
            T.StructType(
                [
                    T.StructField("last_updated_epoch", T.LongType()),
                    T.StructField("last_updated", T.StringType()),
                    T.StructField("temp_c", T.DoubleType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("pressure_mb", T.DoubleType()),
                    T.StructField("condition", T.StructType([T.StructField("text", T.StringType())])),
                ]
            ),
        ),
    ]
)

# Silver table of refined readings (current conditions and all report inputs).
SILVER_READINGS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("humidity_pct", T.IntegerType()),
        T.StructField("pressure_mb", T.DoubleType()),
        T.StructField("condition", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_READINGS.fields]

# Raw payload table: one answer of the weather API per row.
RAW_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Silver table of refined history readings: one row per reading and condition.
SILVER_HISTORY = T.StructType(
    [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("humidity_pct", T.IntegerType()),
        T.StructField("pressure_mb", T.DoubleType()),
        T.StructField("condition_group", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in SILVER_HISTORY.fields]

# Partition layout of both silver tables.
SILVER_PARTITIONS = ("city", "obs_date")

# Report schemas, used to read published CSV back with its types.
BEST_WORST_DAYS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("avg_potential", T.DoubleType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("condition", T.StringType()),
    ]
)
CONDITION_IMPACT = T.StructType(
    [
        T.StructField("condition", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("condition_avg", T.DoubleType()),
        T.StructField("condition_min", T.DoubleType()),
    ]
)
OBSERVED_VS_PREDICTED = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
    ]
)

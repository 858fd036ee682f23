"""Which catalog location a reading belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import normalize_condition
from meteolake.operators.joins import join_null_safe

#: Parts into which the readings of one place name are split for the join.
SALTS = 8


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance between two points on a sphere as the angle between them, in radians; NULL without coordinates."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(part) for part in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    # Rounding may lift the half chord of opposite points above 1.
    return F.when(~F.isnan(half), 2 * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half))))


def link_to_catalog(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """``readings`` with the ``location_id`` of the place they were taken at; every row stays, once.

    Names and countries are compared without regard to case and outer white
    space.  Of the catalog locations with the reading's city and country, the
    nearest by great-circle distance is taken; where a coordinate is missing
    it counts as farthest, and ties go to the lowest location_id.  A reading
    without a country may belong to any country; one without a city, or whose
    city the catalog lacks, has a NULL location_id.

    The catalog is folded into one row per name and country, which holds the
    few locations that share them, and one per name for readings without a
    country.  A city with a large share of all readings is split over
    several tasks.
    """
    place = F.struct("location_id", "lat", "lon")
    named = locations.select(normalize_condition("name").alias("_city"), normalize_condition("country").alias("_country"), place.alias("place"))
    named = named.where("_city IS NOT NULL")
    both = named.where("_country IS NOT NULL").union(named.withColumn("_country", F.lit(None).cast("string")))
    candidates = both.groupBy("_city", "_country").agg(F.collect_list("place").alias("_places"))
    candidates = candidates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    keyed = readings.withColumns(
        {
            "_city": normalize_condition("city"),
            "_country": normalize_condition("country"),
            "_salt": F.pmod(F.xxhash64("observed_at", "processed_at", "temp_c"), F.lit(SALTS)).cast("int"),
        }
    )

    def by_distance(one: Column) -> Column:
        distance = great_circle(F.col("lat"), F.col("lon"), one["lat"], one["lon"])
        known = distance.isNotNull() & ~F.isnan(distance)
        return F.struct(F.when(known, distance).otherwise(F.lit(float("inf"))).alias("distance"), one["location_id"].alias("location_id"))

    nearest = F.array_min(F.transform("_places", by_distance))["location_id"]
    return join_null_safe(keyed, candidates, ["_city", "_country", "_salt"], "left").select(*readings.columns, nearest.alias("location_id"))

"""Silver readings laid out by place and time, so that a small area and season can be read alone.

Folders hold one month each.  Inside a month rows follow a Z-order curve over
latitude and longitude, then the day, so the value ranges that Parquet keeps
for files, row groups and pages are narrow and rule most of them out.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators.places import great_circle
from meteolake.schemas import SILVER_COLUMNS, SILVER_READINGS

EARTH_KM = 6371.0
MONTH = "month"
#: Rows per Parquet page, the smallest part that a scan can skip.
PAGE_ROWS = 1000
#: A little more than rounding can add to a computed angle, in degrees.
_MARGIN = 1e-6


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _spread(cell: Column) -> Column:
    """The 16 bits of a whole number with a free bit before each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return cell


def z_order(lat: Column, lon: Column) -> Column:
    """Place on a Z-order curve over the globe; points that are near on it are near each other."""
    cells = [F.least(F.greatest(F.floor((x + half) / (2 * half) * 65536), F.lit(0)), F.lit(65535)).cast("long") for x, half in ((lat, 90), (lon, 180))]
    return F.shiftleft(_spread(cells[0]), 1).bitwiseOR(_spread(cells[1]))


def write_by_area(readings: DataFrame, path: str, page_rows: int = PAGE_ROWS) -> None:
    """Write silver readings in the layout that ``read_near`` skips through, replacing ``path``.

    The order goes on with the time of observation, so a place with a large
    share of all readings is spread over several tasks and files.
    """
    order = [MONTH, "_curve", "obs_date", "observed_at", "processed_at"]
    placed = readings.select(*SILVER_COLUMNS, _month(F.col("obs_date")).alias(MONTH), z_order(F.col("lat"), F.col("lon")).alias("_curve"))
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    sorted_rows.write.mode("overwrite").option("parquet.page.row.count.limit", page_rows).partitionBy(MONTH).parquet(path)


def _box(lat: float, lon: float, km: float) -> Column:
    """Whether a point may lie within ``km``, by comparisons with constants that Parquet can use.

    Coordinates beyond the usual ranges are let through to the exact check.
    """
    reach = km / EARTH_KM
    angle = math.degrees(reach) + _MARGIN
    south, north = lat - angle, lat + angle
    inside = F.col("lat").between(south, north)
    if south > -90 and north < 90:
        width = math.degrees(math.asin(min(1.0, math.sin(reach) / math.cos(math.radians(lat))))) + _MARGIN
        west, east = lon - width, lon + width
        around = F.col("lon").between(west, east)
        if west < -180:
            around |= F.col("lon") >= west + 360
        if east > 180:
            around |= F.col("lon") <= east - 360
        inside &= around | (F.col("lon") < -180) | (F.col("lon") > 180)
    return inside | (F.col("lat") < -90) | (F.col("lat") > 90)


def read_near(spark: SparkSession, path: str, lat: float, lon: float, km: float, first: dt.date, last: dt.date) -> DataFrame:
    """Readings within ``km`` of a point, of the days from ``first`` to ``last``; rows without coordinates or day are left out."""
    rows = spark.read.schema(T.StructType([*SILVER_READINGS.fields, T.StructField(MONTH, T.StringType())])).parquet(path)
    season = F.col(MONTH).between(f"{first:%Y-%m}", f"{last:%Y-%m}") & F.col("obs_date").between(first, last)
    distance = great_circle(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")) * EARTH_KM
    return rows.where(season & _box(lat, lon, km)).where(distance <= km).select(*SILVER_COLUMNS)

"""Parsing landed JSON documents held in a text column.

Current-conditions payloads are read under a fixed nested schema with
``from_json``: a wrong-typed field becomes NULL on its own, an object gives
one reading, a top-level array one reading per element, and text that is not
JSON gives one reading with every field NULL (the behaviour of Spark's
permissive JSON reader on a file).  History documents are parsed to VARIANT,
which keeps each value's own JSON type, and cast to the silver types when the
fields are extracted.  Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions import analysis_date, json_value_count, parse_timestamp, round_temperature
from meteolake.schemas import CURRENT_DOCUMENT, HISTORY_COLUMNS, SILVER_COLUMNS

_BLANK = r"^\s*$"
_ARRAY_START = r"^\s*\["
_OBJECT_START = r"^\s*\{"


def current_document_array(body: Column | str = "body") -> Column:
    """The readings of one payload body as an array of ``CURRENT_DOCUMENT`` structs.

    Blank text gives an empty array; a malformed array gives one NULL reading.
    """
    b = F.col(body) if isinstance(body, str) else body
    as_array = F.from_json(b, T.ArrayType(CURRENT_DOCUMENT))
    as_object = F.from_json(b, CURRENT_DOCUMENT)
    unreadable = F.array(F.lit(None).cast(CURRENT_DOCUMENT))
    return (
        F.when(b.isNull() | b.rlike(_BLANK), F.array().cast(T.ArrayType(CURRENT_DOCUMENT)))
        .when(b.rlike(_ARRAY_START), F.coalesce(as_array, unreadable))
        .otherwise(F.array(as_object))
    )


def first_current_document(body: Column | str = "body", schema: T.StructType = CURRENT_DOCUMENT) -> Column:
    """The reading of a body that is exactly one JSON object, or the first element of a
    top-level array; NULL for anything else (two objects, truncated text, scalars)."""
    b = F.col(body) if isinstance(body, str) else body
    single = json_value_count(b) == 1
    return (
        F.when(single & b.rlike(_OBJECT_START), F.from_json(b, schema))
        .when(single & b.rlike(_ARRAY_START), F.get(F.from_json(b, T.ArrayType(schema)), 0))
    )


def explode_current(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per reading of each payload body, as column ``doc``, with ``keep`` columns."""
    keep = keep or []
    return payloads.select(*keep, F.explode(current_document_array("body")).alias("doc"))


def flatten_current(docs: DataFrame, processed_at: Column | None = None, source: str = "API", keep: list[str] | None = None) -> DataFrame:
    """Silver columns from exploded current readings (column ``doc``)."""
    keep = keep or []
    loc, cur = F.col("doc.location"), F.col("doc.current")
    updated = cur.getField("last_updated")
    return docs.select(
        *keep,
        loc.getField("name").alias("city"),
        loc.getField("region").alias("region"),
        loc.getField("country").alias("country"),
        loc.getField("lat").alias("lat"),
        loc.getField("lon").alias("lon"),
        parse_timestamp(updated).alias("observed_at"),
        analysis_date(updated).alias("obs_date"),
        round_temperature(cur.getField("temp_c")).alias("temp_c"),
        cur.getField("humidity").alias("humidity_pct"),
        cur.getField("pressure_mb").alias("pressure_mb"),
        cur.getField("condition").getField("text").alias("condition"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
        F.lit(source).alias("source"),
    )


def usable_payloads(raw: DataFrame) -> DataFrame:
    """Payloads a refining job reads: HTTP 200 with a body."""
    return raw.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def refine_current_rows(
    raw: DataFrame, processed_at: Column | None = None, source: str = "API", keep: list[str] | None = None
) -> DataFrame:
    """Silver readings of landed current payloads, with optional payload columns kept in front."""
    docs = explode_current(usable_payloads(raw), keep=keep)
    rows = flatten_current(docs, processed_at, source, keep=keep)
    return rows.select(*(keep or []), *SILVER_COLUMNS)


def has_reading(docs: DataFrame) -> DataFrame:
    """Exploded readings that carry a location or current object."""
    return docs.where(F.col("doc.location").isNotNull() | F.col("doc.current").isNotNull())


# ---- history documents -------------------------------------------------------

WEATHER_ELEMENTS = "array<struct<main string, description string>>"


#: What refining reads of a history reading, for documents that can't become a VARIANT.
_READING_FIELDS = (
    "array<struct<dt:bigint,dt_iso:string,city_name:string,lat:double,lon:double,"
    "main:struct<temp:double,humidity:double,pressure:double>,weather:array<struct<main:string,description:string>>>>"
)


def history_array(body: Column) -> Column:
    """The readings of a history body as an array of VARIANT; NULL if it isn't one JSON array.

    A document with a repeated key is valid JSON, yet no VARIANT; it is read
    by the fields that refining needs.
    """
    known = F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")
    repeated_key = F.try_parse_json(body).isNull() & (json_value_count(body) == 1) & F.ltrim(body).startswith("[")
    return F.coalesce(known, F.when(repeated_key, F.transform(F.from_json(body, _READING_FIELDS), F.to_variant_object)))


def history_elements(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per reading element of each history body (column ``e``, a VARIANT).

    Bodies are JSON arrays; ``[]`` and unparseable bodies give no element.
    """
    keep = keep or []
    return docs.select(*keep, F.explode(history_array(F.col("body"))).alias("e"))


def _get(path: str, kind: str) -> Column:
    return F.try_variant_get(F.col("e"), path, kind)


def element_time_text() -> Column:
    return _get("$.dt_iso", "string")


def history_reading_columns() -> list[Column]:
    """Typed columns of one history reading element ``e``, before condition explode."""
    dt = element_time_text()
    return [
        parse_timestamp(dt, utc_suffix=True).alias("observed_at"),
        analysis_date(dt).alias("obs_date"),
        _get("$.city_name", "string").alias("city"),
        _get("$.lat", "double").alias("lat"),
        _get("$.lon", "double").alias("lon"),
        round_temperature(_get("$.main.temp", "double")).alias("temp_c"),
        _get("$.main.humidity", "int").alias("humidity_pct"),
        _get("$.main.pressure", "double").alias("pressure_mb"),
    ]


def flatten_history(elements: DataFrame, processed_at: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Silver history rows: one per reading and weather element; no weather, no row."""
    keep = keep or []
    readings = elements.select(*keep, *history_reading_columns(), F.explode(_get("$.weather", WEATHER_ELEMENTS)).alias("w"))
    return readings.select(
        *keep,
        "observed_at",
        "obs_date",
        "city",
        "lat",
        "lon",
        "temp_c",
        "humidity_pct",
        "pressure_mb",
        F.col("w.main").alias("condition_group"),
        F.col("w.description").alias("condition"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
    )


def refine_history_rows(raw_history: DataFrame, processed_at: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Silver history rows of landed history documents."""
    rows = flatten_history(history_elements(raw_history, keep=keep), processed_at, keep=keep)
    return rows.select(*(keep or []), *HISTORY_COLUMNS)

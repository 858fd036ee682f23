"""One merged schema of the history feed, kept up to date as files land.

The kinds of values that a field takes are flags, so the schemas of any files
merge by a bitwise or, in any order.  A stream reads each landed file once and
keeps what it found per micro-batch; reading the schema merges those parts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schemas import HISTORY_COLUMNS
from meteolake.sources.json_files import add_lineage, explode_conditions, flatten_history
from meteolake.streaming.jobs import run_available

WHOLE, FRACTION, TEXT, BOOLEAN, OBJECT, ARRAY = (1 << bit for bit in range(6))
_FOUND = "field string, above array<string>, kinds int, documents long, since timestamp"
#: Fields that refining reads, beside the conditions.
REFINED_FIELDS = ("dt_iso", "city_name", "lat", "lon", "main", "main.temp", "main.humidity", "main.pressure")
_CONDITIONS = "array<struct<main string, description string>>"


class _Members(tuple):
    """All members of a JSON object as (name, value), also those whose name is repeated."""


_KINDS = {int: WHOLE, float: FRACTION, str: TEXT, bool: BOOLEAN, _Members: OBJECT, list: ARRAY, type(None): 0}


def _not_json(text: str) -> None:
    raise ValueError(f"{text} is not a JSON value")


def fields_of(body: str | None) -> dict[tuple[str, ...], int]:
    """Kinds of values by field, for the objects in a JSON array; nothing for any other text.

    A field is given by all steps that lead to it, each written in full:
    ``("weather", "weather[]", "weather[].id")``.
    """
    try:
        # Only the kind of a number counts, so whole numbers of any length will do.
        elements = json.loads(body or "", object_pairs_hook=_Members, parse_int=lambda digits: 0, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, ...], int] = {}
    waiting = [((), one) for one in elements if isinstance(one, _Members)] if isinstance(elements, list) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            inner = [(f"{path[-1]}.{name}" if path else name, one) for name, one in value]
        else:
            inner = [(f"{path[-1]}[]", one) for one in value]
        for name, one in inner:
            kind = _KINDS[type(one)]
            found[*path, name] = found.get((*path, name), 0) | kind
            if kind in (OBJECT, ARRAY):
                waiting.append(((*path, name), one))
    return found


def _encodable(name: str) -> str:
    return name.encode("utf-8", "replace").decode()


def _merged(parts: DataFrame) -> DataFrame:
    """One row per field; names that contain dots count as the nested field that is written alike."""
    return parts.groupBy("field").agg(
        F.max("above").alias("above"),
        F.bit_or("kinds").alias("kinds"),
        F.sum("documents").alias("documents"),
        F.min("since").alias("since"),
    )


def fields_found(files: DataFrame) -> DataFrame:
    """The fields in history files (``body``, ``landed_at``) with their kinds, files and earliest landing time."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, landed in zip(batch["body"], batch["landed_at"], strict=True):
                for path, kinds in fields_of(body.as_py()).items():
                    *above, field = map(_encodable, path)
                    rows.append((field, above, kinds, 1, landed.value))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), _ARROW_TYPES)] if rows else [pa.array([], kind) for kind in _ARROW_TYPES]
            yield pa.RecordBatch.from_arrays(columns, names=["field", "above", "kinds", "documents", "since"])

    return _merged(files.select("body", "landed_at").mapInArrow(describe, _FOUND))


_ARROW_TYPES = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64(), pa.timestamp("us", "UTC")]


def merge_schemas_stream(
    spark: SparkSession, staged: str, schema: T.StructType, out: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> None:
    """Add the fields of newly landed history files (Parquet with ``body`` and ``landed_at``) to the schema kept at ``out``.

    The checkpoint remembers which files were read, so a run reads only those
    that no earlier run has taken.  A retried micro-batch replaces its own part.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(staged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fields_found(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        stream.select("body", "landed_at")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def _type_name(kinds: Column) -> Column:
    named = F.when(kinds == WHOLE, "bigint").when(kinds.isin(FRACTION, WHOLE | FRACTION), "double")
    return named.when(kinds == BOOLEAN, "boolean").when(kinds == OBJECT, "struct").when(kinds == ARRAY, "array").otherwise("string")


def read_merged_schema(spark: SparkSession, out: str) -> DataFrame:
    """(field, type, documents, since) of every field seen so far.

    A field that takes values of kinds that don't go together is text, and
    what lies below it isn't listed.  Whole and fractional numbers together
    are doubles; a field that is always null is text.
    """
    fields = _merged(spark.read.schema(f"{_FOUND}, batch long").parquet(out)).withColumn("type", _type_name(F.col("kinds")))
    texts = fields.where("type = 'string'").select(F.col("field").alias("text"))
    hidden = fields.select("field", F.explode("above").alias("text")).join(texts, "text", "left_semi").select("field").distinct()
    return fields.join(hidden, "field", "left_anti").select("field", "type", "documents", "since")


def reading_type(merged: DataFrame) -> T.StructType:
    """The merged schema of a reading, as far as refining reads it; fields that no file has are left out."""
    types = dict(merged.where(F.col("field").isin(*REFINED_FIELDS, "weather")).select("field", "type").collect())
    inner = [f"{name.split('.')[1]}: {types[name]}" for name in REFINED_FIELDS if "." in name and name in types]
    own = {"main": f"struct<{', '.join(inner)}>", "weather": _CONDITIONS}
    outer = [f"{name} {own.get(name, kind) if kind in ('struct', 'array') else kind}" for name, kind in types.items() if "." not in name]
    return T.StructType.fromDDL(", ".join(outer)) if outer else T.StructType()


def refine_by_schema(files: DataFrame, reading: T.StructType, processed_at: Column | None = None) -> DataFrame:
    """Silver history rows of landed files, read under one schema whatever the files hold; absent fields are NULL."""
    readings = files.select(F.inline(F.from_json("body", T.ArrayType(reading))))
    return add_lineage(flatten_history(explode_conditions(readings)), processed_at=processed_at).select(*HISTORY_COLUMNS)

"""The merged schema of the history feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from meteolake.streaming import feed_schema

# Made-up history files: numbers of both kinds, objects beside text, nulls, repeated names, and bodies that are no array.
BODIES = [
    '[{"lat": 1, "main": {"temp": 2}, "tags": [], "odd": {"deep": 1}, "none": null}]',
    '[{"lat": 1.5, "main": {"temp": 2e1, "temp": 3}, "tags": ["a", null], "odd": "text"}, 7]',
    '[{"lat": ' + "9" * 5000 + ', "Lat": true, "tags": [[{"x": 1}]]}]',
    '{"lat": "text"}',
    '[{"lat": "text"}] [1]',
    '[{"lat": NaN}]',
    "[]",
    "",
    None,
]


def merged(spark, folder, parts):
    schema = "body string, landed_at timestamp"
    table = spark.createDataFrame([(body, dt.datetime(2024, 1, day + 1)) for day, body in enumerate(BODIES)], schema)
    for number, days in enumerate(parts):
        table.where(F.dayofmonth("landed_at").isin([day + 1 for day in days])).write.mode("append").parquet(f"{folder}/staged")
        feed_schema.merge_schemas_stream(spark, f"{folder}/staged", table.schema, f"{folder}/out", f"{folder}/checkpoint")
    rows = feed_schema.read_merged_schema(spark, f"{folder}/out").collect()
    return {row.field: (row.type, row.documents, row.since.day) for row in rows}


def test_schemas_merge_alike_in_any_order(spark, tmp_path):
    expected = {
        "lat": ("double", 3, 1),
        "Lat": ("boolean", 1, 3),
        "main": ("struct", 2, 1),
        "main.temp": ("double", 2, 1),
        "tags": ("array", 3, 1),
        "tags[]": ("string", 2, 2),
        "odd": ("string", 2, 1),
        "none": ("string", 1, 1),
    }
    assert merged(spark, tmp_path / "once", [range(9)]) == expected
    assert merged(spark, tmp_path / "parts", [[8, 2, 5], [1, 3], [0, 4, 6, 7]]) == expected


def test_a_new_file_is_the_only_one_read(spark, tmp_path):
    merged(spark, tmp_path, [[0], [1]])
    parts = spark.read.parquet(str(tmp_path / "out")).where("field = 'lat'").select("batch", "documents").collect()
    assert sorted(map(tuple, parts)) == [(0, 1), (1, 1)]

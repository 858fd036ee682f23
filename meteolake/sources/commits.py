"""Folders of runs, and a log that says which of them count.

A job writes all its tables below a folder of its own, ``<root>/.../run=<name>``,
and then adds one row to ``<root>/log``.  That row is a single file moved into
place at once, so a reader sees all of a run or nothing of it.  What a stopped
run has left behind is never in the log; the next run starts a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

RUN = "run"
_LOG = T.StructType(
    [T.StructField(RUN, T.StringType()), T.StructField("replaces", T.ArrayType(T.StringType())), T.StructField("details", T.StringType())]
)
_ARROW_LOG = pa.schema([(RUN, pa.string()), ("replaces", pa.list_(pa.string())), ("details", pa.string())])


class Commit(NamedTuple):
    """A finished run, the runs that it takes the place of, and what the job notes about it as JSON."""

    run: str
    replaces: list[str]
    details: str | None


def new_run() -> str:
    """A name that no other run has; names sort by time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that needs no Python worker to read."""
    return spark.range(0).select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in schema))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All commits below ``root`` as rows (run, replaces, details); none if there is no log yet."""
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _no_rows(spark, _LOG)


def current_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the runs that count, oldest first: committed and not replaced."""
    commits = [Commit(*row) for row in read_log(spark, root).collect()]
    gone = {name for commit in commits for name in commit.replaces}
    return sorted(commit.run for commit in commits if commit.run not in gone)


def commit(spark: SparkSession, root: str, run: str, replaces: Iterable[str] = (), details: str | None = None) -> None:
    """Make ``run`` count, and the runs in ``replaces`` no longer, in one step."""
    commit_all(spark, root, [Commit(run, list(replaces), details)])


def commit_all(spark: SparkSession, root: str, commits: list[Commit]) -> None:
    """Add several commits in one step: a reader sees all of them or none."""
    # As an Arrow table the rows need no Python workers, which would stay and take memory.
    rows = pa.Table.from_pylist([each._asdict() for each in commits], _ARROW_LOG)
    spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_runs(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``<root>/<table>`` that the current runs have written; folders of other runs aren't read."""
    runs = current_runs(spark, root)
    if not runs:
        return _no_rows(spark, schema)
    with_run = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    rows = spark.read.schema(with_run).parquet(f"{root}/{table}")
    return rows.where(F.col(RUN).isin(runs)).select(*schema.fieldNames())

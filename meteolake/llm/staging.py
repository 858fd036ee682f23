"""Intermediate tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteolake.session import scratch_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it as read from there.

    Later steps neither repeat the work nor depend on the executors that did
    it, see the true size of the table, and read only the columns they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

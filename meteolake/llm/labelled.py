"""Labelled documents for fitting classifiers, apart from those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fitting_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the rows that classifiers may learn from: 0 or 1, and not held out."""
    return labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))

"""The pipeline from documents to sequences, over a folder of small tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from meteolake.llm import secret_scan
from meteolake.llm.queries import secret_ledger
from meteolake.sources.commits import read_runs


def test_secrets_come_from_the_ledger(spark):
    """The texts are scanned into the ledger, and its findings decide which of them are rewritten."""
    texts = ["made up for this test, password: hunter3333 ok", "made up for this test, without any", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in corpus_pipeline.blank_out_secrets(spark, docs, "").collect()}
    assert found == {0: texts[0].replace("hunter3333", "[secret]"), 1: texts[1], 2: None}
    ledger = read_runs(spark, secret_ledger(spark), "findings", secret_scan.LEDGER)
    known = docs.join(ledger, secret_scan.blob_id(docs["text"]) == ledger["blob_id"]).select("doc_id", F.size("findings").alias("n"))
    assert {tuple(row) for row in known.collect()} == {(0, 1), (1, 0), (2, 0)}

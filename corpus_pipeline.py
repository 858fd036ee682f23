"""From raw documents to packed training sequences.

Each stage reads what its predecessor wrote: toxic documents go, one document
of each near-duplicate group stays, documents with benchmark passages go,
secrets are blanked out, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from meteolake.llm.queries import secret_ledger, word_tokenizer
from meteolake.llm.staging import staged
from meteolake.sources.tables import load_table

#: Benchmark items of fewer words are ordinary phrases, which clean documents hold too.
SHORTEST_ITEM = 5
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Rows that go to a Python worker at once; whole texts need smaller batches than the usual numbers.
BATCH_ROWS = 1000


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def remove_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the folder's labels doesn't find toxic, by the threshold that suits these labels.

    Null and empty texts are scored like any other, as texts without words.
    """
    _use_small_batches(spark)
    network, threshold = toxicity.train_toxicity_filter(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return toxicity.remove_toxic(docs, network, threshold)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; null and blank texts all stay."""
    _use_small_batches(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item, and no shorter item as a whole.

    Items of fewer than SHORTEST_ITEM words are cut out of the texts, and the
    documents stay.  Null and empty texts hold nothing and stay.
    """
    _use_small_batches(spark)
    benchmark = load_table(spark, sf_dir, "benchmark")
    clean = decontamination.remove_benchmark_passages(docs, benchmark, whole_documents=True, shortest=SHORTEST_ITEM)
    phrases = benchmark.where(F.regexp_count("text", F.lit(_WORD)).between(1, SHORTEST_ITEM - 1))
    if phrases.isEmpty():
        return clean
    # Written in between, so that a task never runs two Python workers at once.
    return decontamination.remove_benchmark_passages(staged(clean, "clean"), phrases)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced; null texts stay null.

    Texts that the ledger knows from earlier runs aren't scanned again.
    """
    return secret_scan.redact_documents(docs, secret_scan.update_ledger(docs, secret_ledger(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids; a null text is an empty one."""
    _use_small_batches(spark)
    return packing.pack_documents(docs, word_tokenizer(), block_tokens=1_000_000, known_words=50_000)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("secrets", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs

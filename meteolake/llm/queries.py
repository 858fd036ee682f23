"""The corpus operators over the tables of a corpus folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    alignment,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    pivot_search,
    quality,
    ranked_search,
    repeated_spans,
    secret_scan,
    token_counts,
    toxicity,
)
from meteolake.llm.labelled import fitting_labels, held_out
from meteolake.llm.staging import staged
from meteolake.session import checkpoint_root
from meteolake.sources.tables import load_table

#: Files in the folder named by TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Folder below the checkpoint folder.
SECRET_LEDGER = "secret-ledger"


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """Path of the word tokenizer."""
    return tokenizer_path(WORD_TOKENIZER)


def token_counts_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = load_table(spark, sf_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, text, word_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens, one row per piece."""
    pieces = packing.pack_documents(load_table(spark, sf_dir, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_overlap(docs, load_table(spark, sf_dir, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def secret_ledger(spark: SparkSession) -> str:
    """Folder of the ledger of texts scanned for secrets, which later runs go on with."""
    return f"{checkpoint_root(spark).rstrip('/')}/{SECRET_LEDGER}"


def secrets_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, counts and places of secrets in its text.

    The ledger of scanned texts stays in the shared checkpoint folder, so a
    later run scans only texts that no earlier one has seen.
    """
    docs = load_table(spark, sf_dir, "documents")
    ledger = secret_scan.update_ledger(docs, secret_ledger(spark))
    found = secret_scan.findings_by_document(docs, ledger)
    spans = F.array_join(
        F.transform("findings", lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ","
    )
    kinds = F.transform("findings", lambda one: one["kind"])
    counts = [
        (F.size("findings") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.RULES
    ]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of adjacent words, and which document of it to keep."""
    groups = near_duplicates.near_duplicate_groups(load_table(spark, sf_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, scored by a network that learned from labelled ones."""
    docs = load_table(spark, sf_dir, "documents")
    network = toxicity.train_toxicity(docs, load_table(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(spark, F.col("text"), network).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    return language_id.identify_languages(load_table(spark, sf_dir, "pages"), load_table(spark, sf_dir, "documents"))


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = load_table(spark, sf_dir, "embeddings")
    return pivot_search.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled ones."""
    docs = load_table(spark, sf_dir, "documents")
    rows = staged(docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics")), "statistics")
    scored = quality.score_quality(rows, fitting_labels(load_table(spark, sf_dir, "labels"), "quality"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when strings of 100 bytes stay only where they first occur."""
    return repeated_spans.summarize_removal(load_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when lines that three or more documents share stay only in the last."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = line_dedup.with_kept_lines(docs, line_dedup.add_documents(docs))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def best_documents_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.top_documents(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer lie over every document."""
    docs = load_table(spark, sf_dir, "documents")
    aligned = alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = staged(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned")
    return alignment.with_link_counts(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

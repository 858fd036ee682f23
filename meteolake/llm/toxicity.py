"""Toxicity scores of whole documents from a recurrent network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import recurrent
from meteolake.llm.labelled import fitting_labels

#: Texts are scored in slices of about so many bytes, which bounds a worker's memory.
SLICE_BYTES = 500_000


def train_toxicity(docs: DataFrame, labels: DataFrame, **options: int) -> tuple:
    """The network of :func:`train_toxicity_filter` alone."""
    return train_toxicity_filter(docs, labels, **options)[0]


def train_toxicity_filter(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, longest: int = 20_000) -> tuple[tuple, float]:
    """A network that tells documents labelled toxic (``labels``: doc_id, toxic) from others, and its best threshold.

    It is fitted on a bounded sample: ``toxic_rows`` documents labelled toxic
    and twice as many others, in the order of a hash of their ids, leaving out texts of
    more than ``longest`` characters.  The share of toxic labels is counted
    over all of them.  Held-out documents are never read.  Without documents
    of both labels every text gets the same score.
    """
    rows = fitting_labels(labels, "toxic")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    toxic, other = (rows.where(F.col("label") == label).orderBy(order) for label in (1, 0))
    chosen = toxic.limit(toxic_rows).union(other.limit(2 * toxic_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest)
    sample = sorted(texts.select("doc_id", F.col("text").cast("binary"), "label").collect())
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return recurrent.train_with_threshold([bytes(row["text"]) for row in sample], [row["label"] for row in sample], prior)


def score_slices(texts: Iterable[bytes], network: tuple) -> np.ndarray:
    """The score of every text, worked out for SLICE_BYTES of them at a time."""
    scores, held, size = [np.zeros(0)], [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            scores.append(recurrent.score_texts(held, *network))
            held, size = [], 0
    return np.concatenate((*scores, recurrent.score_texts(held, *network)))


def toxicity(spark: SparkSession, text: Column, network: tuple) -> Column:
    """The chance that a text is toxic (double, 0 to 1): that of its worst window of words.

    Windows overlap by half and cover the whole text; a null or empty text
    counts as a window without words.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_slices((text.as_py() or b"" for text in texts), shared.value), pa.float64())

    return score(text.cast("binary"))


def remove_toxic(docs: DataFrame, network: tuple, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``; columns stay as they are."""
    return docs.where(toxicity(docs.sparkSession, F.col("text"), network) < threshold)

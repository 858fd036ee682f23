"""Ranked lexical search by sequential reads only (no random access, NRA).

Documents are searched block by block.  In a block, every term has a list of
its documents, highest impact first.  Reading the lists of an item from the
top narrows an interval for each document's score: what was read is its lower
end, and the next impact of every list in which it hasn't turned up may still
be added.  Reading ends when every document that can reach the best ones has
an interval of one value.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.staging import staged
from meteolake.llm.words import words_of

#: Documents of a block, and at most so many marks (terms of an item times documents).
BLOCK_DOCUMENTS, BLOCK_MARKS = 20_000, 100_000_000
FIRST_READ = 512
_FOUND = "item_id long, doc_id long, score long"


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of each document with terms; only terms in ``numbers`` are listed."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py() or b"")
                ids = np.fromiter(map(shared.value.get, words, repeat(-1)), np.int32, len(words))
                found = np.unique(ids[ids >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found[0])
                counts.append(found[1].astype(np.int32))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


def narrow_scores(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents (0 to ``documents`` - 1) that may be among the ``k`` best, with their scores.

    Each list holds documents and impacts, highest first.  All documents of
    at least the k-th best score are returned, so ties are complete; none
    below ``floor``, which is at least 1.
    """
    lower = np.zeros(documents, np.int64)
    unread = np.ones((len(lists), documents), bool)
    start, end = 0, FIRST_READ
    while True:
        upper = np.zeros(documents, np.int64)
        for (owners, impacts), missing in zip(lists, unread, strict=True):
            own = owners[start:end]
            lower[own] += impacts[start:end]
            missing[own] = False
            if end < len(impacts):
                upper += impacts[end] * missing
        upper += lower
        least = max(floor, np.partition(lower, -k)[-k] if documents >= k else 0)
        if (upper[upper >= least] == lower[upper >= least]).all():
            found = np.flatnonzero(lower >= least)
            return found, lower[found]
        start, end = end, 4 * end


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), size):
            held.append(batch.slice(start, size))
            if sum(map(len, held)) >= size:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _impact_lists(block: pa.Table, weights: np.ndarray, documents: int, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, its documents (by place in the block) and impacts, highest impact first."""
    terms = block["terms"].combine_chunks()
    owners = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    counts = block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    sizes = 10 + 90 * block["n_terms"].to_numpy() * documents // words
    impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * sizes[owners]))
    order = np.lexsort((-impacts, terms))
    edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    return [(owners[order[a:b]], impacts[order[a:b]]) for a, b in zip(edges, edges[1:])]


def _search(postings: DataFrame, items: dict[int, np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every item, given as its terms."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))
    size = max(1, min(BLOCK_DOCUMENTS, BLOCK_MARKS // max(map(len, items.values()))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = dict.fromkeys(items, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for block in _blocks(batches, size):
            lists = _impact_lists(block, weights, documents, words)
            ids = block["doc_id"].to_numpy()
            for item, terms in items.items():
                old_ids, old_scores = best[item]
                floor = int(old_scores[-1]) if len(old_scores) == k else 1
                own = [lists[term] for term in terms if len(lists[term][0])]
                found, scores = narrow_scores(own, len(block), k, floor)
                found, scores = np.concatenate((old_ids, ids[found])), np.concatenate((old_scores, scores))
                order = np.lexsort((found, -scores))[:k]
                best[item] = found[order], scores[order]
        owners = np.repeat(np.array(list(best)), [len(found) for found, _ in best.values()])
        columns = [owners, *(np.concatenate(column) for column in zip(*best.values(), strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["item_id", "doc_id", "score"])

    return postings.select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, _FOUND)


def _search_items(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """(item_id, doc_id, score) of candidates for items given as (item_id, text)."""
    spark = docs.sparkSession
    own: dict[int, set[bytes]] = defaultdict(set)
    for item_id, text in rows:
        own[item_id].update(words_of(text.encode()))
    numbers = {term: number for number, term in enumerate(sorted(set().union(*own.values())))}
    postings = staged(term_counts(docs, numbers), "postings")
    documents, words = postings.agg(F.count("doc_id"), F.sum("n_terms")).first()
    held = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    items = {item_id: np.array([numbers[term] for term in terms if held[numbers[term]]], np.int64) for item_id, terms in own.items()}
    items = {item_id: terms for item_id, terms in items.items() if len(terms)}
    if not items:
        return spark.createDataFrame([], _FOUND)
    return _search(postings, items, weights, documents, words, k)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 5_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term is a run of digits, letters and non-ASCII characters, A-Z in lower
    case.  A score adds, for each of the item's terms that the document
    holds, its weight times its saturated frequency, in whole numbers: rare
    terms weigh more, and long documents need more occurrences.  Only scores
    above 0 count; equal ones go by ascending doc_id.

    Rows of ``items`` with the same id are one item with the terms of all.
    Rows without an id are left out, on both sides; a text that is null or has
    no terms finds nothing and isn't found.  Other columns are not read.
    Items are searched in blocks of about ``block_chars`` characters, each with
    its own pass over the documents, so what tasks hold is bounded.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = found.union(_search_items(docs, rows, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

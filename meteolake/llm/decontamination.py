"""Finding passages of benchmark items inside training documents.

The windows of all benchmark items form a hash set that every task holds.  A
document is scanned once: stretches of words that all occur in the benchmark
are looked up window by window, and a hit is a window whose words are equal,
not merely their hashes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.words import words_of
from meteolake.session import lineage_cut

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
_OVERLAP_DDL = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def index_windows(items: list[tuple[str | None, str | None]], size: int, shortest: int = 1) -> tuple[dict, dict]:
    """Word numbers (from 1), and by window length the windows with the ids of their items.

    An item of fewer than ``size`` words is one window, and none at all if it
    has fewer than ``shortest``.  A window is keyed by its word numbers.
    """
    numbers: dict[bytes, int] = {}
    windows: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of((text or "").encode())
        if len(words) < max(1, shortest):
            continue
        ids = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int32)
        length = min(size, len(ids))
        for start in range(len(ids) - length + 1):
            windows[length][ids[start : start + length].tobytes()].add(item_id)
    return numbers, {length: {key: tuple(ids) for key, ids in found.items()} for length, found in windows.items()}


def find_windows(text: bytes, numbers: dict, windows: dict) -> tuple[int, np.ndarray, set]:
    """Number of words, a mask of the words inside benchmark windows, and the items of these windows."""
    words = words_of(text)
    ids = np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words))
    edges = np.concatenate(([-1], np.flatnonzero(ids == 0), [len(ids)]))
    known = np.diff(edges) - 1
    change, items = np.zeros(len(ids) + 1, np.int32), set()
    for length, found in windows.items():
        for run in np.flatnonzero(known >= length):
            first = int(edges[run]) + 1
            keys, width = ids[first : first + int(known[run])].tobytes(), 4 * length
            for at in range(0, len(keys) - width + 4, 4):
                if (owners := found.get(keys[at : at + width])) is not None:
                    start = first + at // 4
                    change[start] += 1
                    change[start + length] -= 1
                    items.update(owners)
    return len(words), np.cumsum(change[:-1]) > 0, items


def _byte_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    places = [match.span() for match in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [(places[first][0], places[after - 1][1]) for first, after in edges.reshape(-1, 2)]


def _overlap(spark: SparkSession, text: Column, before: Column, items: list, size: int, shortest: int) -> Column:
    """The overlap of texts with one block of items, added to what earlier blocks have found."""
    shared = spark.sparkContext.broadcast(index_windows(items, size, shortest))

    @F.arrow_udf(_OVERLAP_DDL)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers, windows = shared.value
        for texts, earlier in batches:
            rows = []
            for value, old in zip(texts, earlier.to_pylist(), strict=True):
                body = value.as_py() or b""
                n_words, hit, found = find_windows(body, numbers, windows)
                if old and old["spans"]:
                    places = [match.start() for match in _WORD.finditer(body)]
                    for span in old["spans"]:
                        hit[np.searchsorted(places, span["start"]) : np.searchsorted(places, span["end"])] = True
                names = {*found, *(old["items"] if old else ())} - {None}
                spans = [{"start": start, "end": end} for start, end in _byte_spans(body, hit)] if hit.any() else []
                rows.append({"n_words": n_words, "n_hit": int(hit.sum()), "items": sorted(names), "spans": spans})
            yield pa.array(rows, OVERLAP)

    return scan(text.cast("binary"), before)


def with_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, into: str = "overlap", size: int = 10, shortest: int = 1, block_chars: int = 50_000_000
) -> DataFrame:
    """``docs`` with a struct column that says which of its words benchmark items (item_id, text) hold.

    The column ``into`` (it takes the place of one of that name) has n_words,
    n_hit (words inside any occurrence of a benchmark window), items (the ids
    of items with such windows, as strings, each once) and spans (start and
    end of the hit passages, in UTF-8 bytes).  A window is ``size`` words; an
    item with fewer is one window, unless it has fewer than ``shortest``.
    Null and empty texts have no words; an item without an id still hits, but
    isn't listed.  Other columns are kept as they are.

    Tasks hold the windows of at most ``block_chars`` characters of items, or
    of one item.  A larger benchmark takes one pass over the documents for
    each block, the rows being written to the checkpoint folder in between.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    found = F.lit(None).cast(_OVERLAP_DDL)
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        docs = docs.withColumn(into, _overlap(spark, F.col("text"), found, [tuple(row) for row in own.collect()], size, shortest))
        if block < blocks - 1:
            docs, found = lineage_cut(docs), F.col(into)
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte spans; what stood around one is joined by a space."""
    body = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda span: span["end"]))
    ends = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.octet_length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring(body, start.cast("int") + 1, (end - start).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(kept, " ")).otherwise(text)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without benchmark passages: cut out of the texts, or with the documents that hold them.

    Columns stay as they are; ``options`` are those of :func:`with_benchmark_overlap`.
    """
    into = "overlap"
    while into in {name.lower() for name in docs.columns}:
        into += "_"
    found = with_benchmark_overlap(docs, benchmark, into=into, **options)
    if whole_documents:
        return found.where(F.col(into)["n_hit"] == 0).drop(into)
    return found.withColumn("text", without_spans(F.col("text"), F.col(into)["spans"])).drop(into)

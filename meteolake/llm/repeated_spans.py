"""Removal of repeated passages: every string of a given length stays only where it first occurs.

This is a sparse suffix array.  Sorting all suffixes of a corpus would move
many times its size, so only suffixes at anchors are compared: the anchor of
a string is the least hash of the short cores inside it, and equal strings
have their anchors at equal places.  Anchors whose core occurs once in the
corpus can't be part of a repetition and never leave their task.  Where a
whole stretch of strings with one anchor equals an earlier one, it goes at
once; only at the edges of passages are strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.membership import may_be_in
from meteolake.llm.staging import staged

CORE = 32
#: Strings next to each other that are ruled out together.
NEIGHBOURS = 8
_PLACE_BITS = np.uint64(30)
_BASE = 0x9E3779B97F4A7C15
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_STRETCHES = "doc_id long, start long, strings long, core long, content long, again boolean"


class Hashes:
    """Hashes of any substring of one text in constant time."""

    _codes = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, text: bytes, powers: tuple[np.ndarray, np.ndarray]):
        self.down = powers[1]
        terms = self._codes[np.frombuffer(text, np.uint8)] * powers[0][: len(text)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A mixed 64-bit hash of each substring."""
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 to the 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(
        np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64))) for base in (_BASE, inverse)
    )


def anchored(hashes: Hashes, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all cores of a text of ``size`` bytes, and the place of the anchor of each of its strings."""
    count = size - length + 1
    places = np.arange(size - CORE + 1)
    cores = hashes.of(places, places + CORE)
    # The place makes every value unique; among equal cores the first wins, in all copies alike.
    keys = (cores >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width = length - CORE + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    return cores, (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def stretches(text: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first start, number of strings, hash of the core and of the whole run."""
    count = len(text) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(text, powers)
    cores, anchors = anchored(hashes, len(text), length)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    sizes = np.diff(starts, append=count)
    return starts, sizes, cores[anchors[starts]].view(np.int64), hashes.of(starts, starts + sizes + length - 1).view(np.int64)


def seen_before(contents: np.ndarray) -> np.ndarray:
    """Whether a value has occurred earlier in the array."""
    again = np.ones(len(contents), bool)
    again[np.unique(contents, return_index=True)[1]] = False
    return again


class _Powers:
    """Powers that grow with the longest text seen."""

    def __init__(self) -> None:
        self.table = powers_up_to(1 << 16)

    def up_to(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size >= len(self.table[0]):
            self.table = powers_up_to(2 * size)
        return self.table


def _all_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [text.as_py() or b"" for text in part["text"]]
                found = [stretches(text, length, powers.up_to(len(text) + 1)) for text in texts]
                ids = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), [len(one[0]) for one in found])
                columns = [pa.array(ids, pa.int64()), *(pa.array(np.concatenate(column), pa.int64()) for column in zip(*found, strict=True))]
                columns.append(pa.array(np.concatenate([seen_before(one[3]) for one in found]), pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "strings", "core", "content", "again"])

    return docs.mapInArrow(find, _STRETCHES)


def _neighbours(windows: DataFrame, length: int) -> DataFrame:
    """The strings of the runs in ``windows``, up to NEIGHBOURS of them in a row.

    Neighbours lie at the same places around their anchor in every copy, and
    ``shared`` is the hash of the bytes that all of them have in common.  If
    these bytes occur once in the corpus, so does each of the strings.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                run_starts, texts = part["runs"].flatten().flatten()
                texts = texts.to_pylist()
                body, sizes = b"".join(texts), np.fromiter(map(len, texts), np.int64, len(texts))
                counts = sizes - length + 1
                run = np.repeat(np.arange(len(texts)), counts)
                inner = np.arange(len(run)) - (np.cumsum(counts) - counts)[run]
                at = (np.cumsum(sizes) - sizes)[run] + inner
                hashes = Hashes(body, powers.up_to(len(body) + 1))
                anchors = anchored(hashes, len(body), length)[1][at]
                group = (anchors - at) // NEIGHBOURS
                heads = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
                last = (anchors - group * NEIGHBOURS)[heads]
                shared = hashes.of(last, last - NEIGHBOURS + 1 + length).view(np.int64)
                content = hashes.of(at, at + length).view(np.int64)
                docs = np.repeat(np.arange(len(part)), part["runs"].value_lengths().to_numpy(zero_copy_only=False))[run]
                order = np.lexsort((content, docs))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (np.diff(content[order]) == 0) & (np.diff(docs[order]) == 0)
                edges = pa.array(np.append(heads, len(run)), pa.int32())
                columns = [
                    part["doc_id"].take(pa.array(docs[heads])),
                    pa.array(run_starts.to_numpy(zero_copy_only=False)[run[heads]] + inner[heads]),
                    pa.array(shared),
                    pa.ListArray.from_arrays(edges, pa.array(content)),
                    pa.ListArray.from_arrays(edges, pa.array(again)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "shared", "content", "again"])

    return windows.mapInArrow(find, "doc_id long, start long, shared long, content array<long>, again array<boolean>")


def _single_strings(windows: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, content, again) of the strings in ``windows`` that may occur more than once."""
    found = _neighbours(windows, length)
    recurring = found.groupBy("shared").agg(F.count("shared").alias("n")).where("n > 1").select("shared")
    each = found.where(may_be_in(recurring, F.col("shared"))).select(
        "doc_id", "start", F.posexplode(F.arrays_zip("content", "again")).alias("place", "string")
    )
    return each.select("doc_id", (F.col("start") + F.col("place")).alias("start"), "string.content", "string.again")


def _with_first(rows: DataFrame) -> DataFrame:
    """Rows with the smallest document of their content as ``first``, null if no other document has it.

    ``rows`` must be a written table.  Repetitions inside a document are
    marked in it (``again``), so that only documents remain to be compared.
    """
    shared = rows.where("NOT again").groupBy("content").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n"))
    return rows.join(staged(shared.where("n > 1").drop("n"), "firsts"), "content", "left")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, spans) of the documents with repeated passages; spans are sorted and apart, in UTF-8 bytes.

    A byte is in a span if a string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller doc_id, or before in the
    same one.  doc_id is a key; rows without one are left out.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = _all_stretches(texts, length)
    recurring = found.groupBy("core").agg(F.count("core").alias("n")).where("n > 1").select("core")
    runs = staged(found.where(may_be_in(recurring, F.col("core"))), "stretches")
    runs = staged(_with_first(runs).withColumn("later", F.expr("again OR coalesce(doc_id > first, false)")), "runs")
    different = runs.where("NOT later")
    edges = staged(different.groupBy("core").agg(F.count("core").alias("n")).where("n > 1").select("core"), "edges")
    open_runs = staged(
        different.join(edges, "core").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "strings"))).alias("runs")), "open_runs"
    )
    asked = texts.where(may_be_in(open_runs.select("doc_id"), F.col("doc_id"))).join(open_runs, "doc_id")
    # Only the text of the runs is kept, so that whole texts are moved once.
    passages = F.expr(f"transform(runs, run -> struct(run.start AS start, substring(text, int(run.start + 1), int(run.strings + {length - 1})) AS text))")
    windows = staged(asked.select("doc_id", passages.alias("runs")), "windows")
    single = staged(_single_strings(windows, length), "strings")
    recurring = single.groupBy("content").agg(F.count("content").alias("n")).where("n > 1").select("content")
    single = staged(single.where(may_be_in(recurring, F.col("content"))), "recurring")
    later = _with_first(single).where("again OR doc_id > first").select("doc_id", "start", F.lit(1).cast("long").alias("strings"))
    removed = runs.where("later").select("doc_id", "start", "strings").union(later)
    # Bring the starts of a document in order and join those that touch.
    pieces = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("strings") + length - 1).alias("end"))))
    return removed.groupBy("doc_id").agg(pieces.alias("pieces")).select("doc_id", _joined(F.col("pieces")).alias("spans"))


@F.arrow_udf(_SPANS)
def _joined(column: pa.Array) -> pa.Array:
    rows = []
    for pieces in column:
        starts, ends = (np.asarray(pieces.values.field(name)) for name in ("start", "end"))
        reach = np.maximum.accumulate(ends)
        first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
        last = np.concatenate((first[1:] - 1, [len(starts) - 1]))
        rows.append([{"start": int(a), "end": int(b)} for a, b in zip(starts[first], reach[last], strict=True)])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def kept_bytes(text: bytes, spans: list[dict]) -> bytes:
    """A text without the given spans."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
    return b"".join(text[edges[at] : edges[at + 1]] for at in range(0, len(edges), 2))


@F.arrow_udf(T.StringType())
def _kept_sha256(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts, spans.to_pylist(), strict=True)
    return pa.array([hashlib.sha256(kept_bytes(text.as_py(), own)).hexdigest() for text, own in pairs], pa.string())


@F.arrow_udf(T.BinaryType())
def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([kept_bytes(text.as_py(), own) for text, own in zip(texts, spans.to_pylist(), strict=True)], pa.binary())


def _with_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that surely have no spans, and the others with theirs (null if none after all)."""
    spans = staged(spans, "spans")
    maybe = may_be_in(spans.select("doc_id"), F.coalesce(F.col("doc_id"), F.lit(-1)))
    return docs.where(~maybe), docs.where(maybe).join(spans, "doc_id", "left")


def summarize_removal(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row: what removing repeated passages leaves.

    A null text is an empty one.  Only documents with repetitions are joined
    to their spans; the others' texts stay where they are read.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    clean, others = _with_spans(docs, repeated_spans(docs, length))
    size, none = F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long")
    own = F.coalesce("spans", F.array().cast(_SPANS))
    lost = F.aggregate(own, none, lambda total, span: total + span["end"] - span["start"])
    return clean.select("doc_id", size, none.alias("n_removed"), none.alias("n_spans"), F.sha2("text", 256).alias("kept_sha256")).union(
        others.select("doc_id", size, lost, F.size(own).cast("long"), _kept_sha256(F.col("text").cast("binary"), own))
    )


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; all rows and columns stay.

    A cut may fall inside a character of several bytes; what is left of one
    becomes a replacement character.
    """
    clean, others = _with_spans(docs, repeated_spans(docs, length))
    cut = F.when(F.col("spans").isNotNull(), F.decode(_kept(F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.coalesce("spans", F.array().cast(_SPANS))), "UTF-8"))
    return clean.union(others.withColumn("text", F.coalesce(cut, F.col("text"))).select(*docs.columns))

"""Reversible removal of lines that many documents share.

An index holds which documents have which lines, and per line the exact number
of documents and the last of them.  Lines in enough documents are repeated;
their fingerprints lie in cuckoo filters, one per shard of the key range, from
which they can be taken again.  Documents may come and go: both only change
the counts of their own lines, and a line whose count falls far enough is kept
everywhere again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meteolake.llm.membership import may_be_in
from meteolake.llm.staging import staged

#: Repeated lines that one filter is made for; more of them take more shards.
SHARD_KEYS = 180_000
#: Up to so many filters (of 512 KB) are sent to all tasks; with more, the exact join does without them.
FILTERS_AT_ONCE = 64
#: Parts into which the documents of one line are split for a join.
SALTS = 8
_KEY = ["high", "low"]
_LINES = pa.struct([("kept", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
_LINES_TYPE = from_arrow_type(_LINES)


class CuckooFilter:
    """A set of 64-bit keys by 16-bit fingerprints, each in one of two buckets of four slots.

    It never denies a key that it holds; about one other key in 8,000 seems to
    be in it.
    """

    BUCKETS, SLOTS = 1 << 16, 4

    def __init__(self, data: bytes | None = None):
        shape = (self.BUCKETS, self.SLOTS)
        self.table = np.frombuffer(data, np.uint16).reshape(shape).copy() if data else np.zeros(shape, np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return ((keys >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (keys % np.uint64(self.BUCKETS)).astype(np.int64)

    def _other(self, prints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The other bucket of each fingerprint, whichever of the two is given."""
        return places ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 8) % self.BUCKETS)

    def add(self, keys: np.ndarray) -> None:
        """Add keys; one that is added twice has to be removed twice."""
        prints, places = self._places(keys)
        for turn in range(1000):
            order = np.argsort(places, kind="stable")
            prints, places = prints[order], places[order]
            rank = np.arange(len(places)) - np.searchsorted(places, places)
            taken = self.table[places] > 0
            fits = rank < self.SLOTS - taken.sum(axis=1)
            free = np.argsort(taken, axis=1, kind="stable")[fits, rank[fits]]
            self.table[places[fits], free] = prints[fits]
            prints, places = prints[~fits], places[~fits]
            if not len(prints):
                return
            if turn:  # Both buckets were full: one newcomer to each bucket takes the slot of a fingerprint, which moves on.
                first = np.unique(places, return_index=True)[1]
                slot = turn % self.SLOTS
                prints[first], self.table[places[first], slot] = self.table[places[first], slot], prints[first]
            places = self._other(prints, places)
        raise OverflowError("the filter is full")

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added; KeyError if one wasn't."""
        prints, places = self._places(keys)
        while len(prints):
            # Equal fingerprints in the same buckets leave one after another.
            pairs = np.minimum(places, self._other(prints, places)) << 16 | prints
            now = np.unique(pairs, return_index=True)[1]
            own, bucket = prints[now], places[now]
            bucket = np.where((self.table[bucket] == own[:, None]).any(axis=1), bucket, self._other(own, bucket))
            found = self.table[bucket] == own[:, None]
            if not found.any(axis=1).all():
                raise KeyError("a key that was never added can't be removed")
            self.table[bucket, found.argmax(axis=1)] = 0
            prints, places = np.delete(prints, now), np.delete(places, now)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        prints, places = self._places(keys)
        return (self.table[places] == prints[:, None]).any(axis=1) | (self.table[self._other(prints, places)] == prints[:, None]).any(axis=1)


class LineIndex(NamedTuple):
    """The state between runs; each part is a written table.

    references (high, low, doc_id): a line's key, once for each document with
    it; counts (high, low, documents, last); filters (shard, filter).
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    def write(self, path: str) -> None:
        """Write the index below ``path``, which must not hold one yet."""
        for name, table in self._asdict().items():
            table.write.parquet(f"{path}/{name}")


def read_index(spark: SparkSession, path: str) -> LineIndex:
    """An index written to ``path``."""
    return LineIndex(*(spark.read.parquet(f"{path}/{name}") for name in LineIndex._fields))


def line_keys(text: bytes, least: int) -> list[bytes | None]:
    """The key of each line: a digest of it without outer white space, A-Z in lower case; None under ``least`` characters."""
    keys = (line.strip().lower() for line in text.split(b"\n"))
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= least and (key.isascii() or len(key.decode()) >= least) else None for key in keys
    ]


def _references(docs: DataFrame, least: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(line_keys(text.as_py() or b"", least)) - {None} for text in batch["text"]]
            keys = np.frombuffer(b"".join(key for own in found for key in own), np.int64).reshape(-1, 2)
            owners = np.repeat(batch["doc_id"].to_numpy(), [len(own) for own in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(owners)], names=[*_KEY, "doc_id"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(find, "high long, low long, doc_id long").distinct()


def _shard(shards: int) -> Column:
    return F.pmod("high", F.lit(shards))


def _with_filters(references: DataFrame, counts: DataFrame, old: DataFrame | None, fewest: int) -> LineIndex:
    """The index of ``references`` and ``counts``, whose column ``before`` says how many documents a line had."""
    spark = counts.sparkSession
    counts = staged(counts, "counts")
    now, before = F.col("documents") >= fewest, F.col("before") >= fewest
    shards = 1 << (counts.where(now).count() // SHARD_KEYS).bit_length()
    if old is None or old.count() != shards:
        old = spark.range(shards).select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("filter"))
        before = F.lit(False)
    changes = counts.where(now != before).select(_shard(shards).alias("shard"), "low", now.alias("added"))

    def update(filters: pa.Table, changes: pa.Table) -> pa.Table:
        own = CuckooFilter(filters["filter"][0].as_py())
        keys, added = changes["low"].to_numpy(), changes["added"].to_numpy()
        own.remove(keys[~added])
        own.add(keys[added])
        return pa.table({"shard": filters["shard"], "filter": [own.table.tobytes()]})

    filters = old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, "shard long, filter binary")
    return LineIndex(references, counts.where("documents > 0").drop("before"), staged(filters, "filters"))


def add_documents(docs: DataFrame, index: LineIndex | None = None, least: int = 20, fewest: int = 3) -> LineIndex:
    """The index with the lines of ``docs`` (doc_id, text) added; a new one if none is given.

    Only lines of at least ``least`` characters count, and those in ``fewest``
    documents are repeated; both must stay the same for an index.  The index
    must not hold the documents yet.  Rows with the same doc_id are one
    document.  Rows without one and null texts add nothing.
    """
    new = staged(_references(docs, least), "references")
    counts = new.groupBy(*_KEY).agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    if index is None:
        return _with_filters(new, counts.withColumn("before", F.lit(0).cast("long")), None, fewest)
    old = index.counts.withColumnsRenamed({"documents": "before", "last": "old_last"})
    before = F.coalesce("before", F.lit(0).cast("long"))
    merged = old.join(counts, _KEY, "full").select(
        *_KEY, (before + F.coalesce("documents", F.lit(0))).alias("documents"), F.greatest("last", "old_last").alias("last"), before.alias("before")
    )
    return _with_filters(staged(index.references.union(new), "references"), merged, index.filters, fewest)


def delete_documents(doc_ids: DataFrame, index: LineIndex, fewest: int = 3) -> LineIndex:
    """The index without the documents in ``doc_ids`` (doc_id), as if they had never been added.

    Ids that the index doesn't hold change nothing.
    """
    ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
    left = staged(index.references.join(ids, "doc_id", "left_anti").select(*_KEY, "doc_id"), "references")
    touched = staged(index.references.join(ids, "doc_id", "left_semi").select(*_KEY).distinct(), "touched")
    counted = left.join(touched, _KEY, "left_semi").groupBy(*_KEY).agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    changed = touched.join(counted, _KEY, "left").join(index.counts.select(*_KEY, F.col("documents").alias("before")), _KEY)
    changed = changed.select(*_KEY, F.coalesce("documents", F.lit(0).cast("long")).alias("documents"), "last", "before")
    same = index.counts.join(touched, _KEY, "left_anti").select(*_KEY, "documents", "last", F.col("documents").alias("before"))
    return _with_filters(left, same.union(changed), index.filters, fewest)


def _lost_lines(index: LineIndex, fewest: int) -> DataFrame:
    """(doc_id, keys) of the lines that documents lose: repeated ones, except in the last document."""
    references, shards = index.references, index.filters.count()
    if shards <= FILTERS_AT_ONCE:
        tables = {row.shard: bytes(row["filter"]) for row in index.filters.collect()}
        shared = references.sparkSession.sparkContext.broadcast(tables)

        @F.arrow_udf("boolean")
        def may_be_repeated(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            filters = {shard: CuckooFilter(data) for shard, data in shared.value.items()}
            for owners, keys in batches:
                owners, keys = owners.to_numpy(), keys.to_numpy()
                found = np.zeros(len(keys), bool)
                for shard in np.unique(owners):
                    found[owners == shard] = filters[shard].holds(keys[owners == shard])
                yield pa.array(found)

        references = references.where(may_be_repeated(_shard(shards), F.col("low")))
    repeated = index.counts.where(F.col("documents") >= fewest).select(*_KEY, "last")
    # A line may be in most documents: these are spread over several tasks.
    repeated = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lost = references.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(repeated, [*_KEY, "salt"])
    return lost.where("doc_id < last").groupBy("doc_id").agg(F.collect_list(F.struct(*_KEY)).alias("keys"))


@F.arrow_udf(_LINES_TYPE)
def _without_lines(texts: pa.Array, lost: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, lost.to_pylist(), strict=True):
        body = text.as_py()
        gone = {np.array([key["high"], key["low"]]).tobytes() for key in own or ()}
        lines = body.split(b"\n")
        kept = [line for line, key in zip(lines, line_keys(body, 0) if gone else lines, strict=True) if key not in gone]
        rows.append({"kept": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    return pa.array(rows, _LINES)


def with_kept_lines(docs: DataFrame, index: LineIndex, into: str = "lines", fewest: int = 3) -> DataFrame:
    """``docs`` with a struct column of what is left of each text: kept, n_lines (before) and n_dropped.

    A repeated line goes from all documents but the last that has it, the one
    with the largest doc_id; there all its occurrences stay.  Other lines stay
    as they are.  ``index`` must hold the documents.  A null text is one empty
    line; a row without a doc_id loses nothing.  The column takes the place of
    one of its name.  Only texts that may lose a line are moved.
    """
    lost = staged(_lost_lines(index, fewest).withColumnRenamed("doc_id", "owner"), "lost")
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long")
    whole = F.struct(text.alias("kept"), size.alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    names = [name for name in docs.columns if name != into]
    doc_id = F.col("doc_id").cast("long")
    maybe = may_be_in(lost.select("owner"), F.coalesce(doc_id, F.lit(-1)))
    asked = docs.where(maybe).join(lost, doc_id == F.col("owner"), "left")
    return docs.where(~maybe).select(*names, whole.alias(into)).union(
        asked.select(*names, _without_lines(text.cast("binary"), F.col("keys")).alias(into))
    )


def remove_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` without repeated lines; all rows and columns stay.  Without an index, one is made of ``docs``."""
    into = "lines"
    while into in {name.lower() for name in docs.columns}:
        into += "_"
    found = with_kept_lines(docs, index or add_documents(docs), into)
    changed = F.when(F.col(into)["n_dropped"] > 0, F.col(into)["kept"]).otherwise(F.col("text"))
    return found.withColumn("text", changed).select(*docs.columns)

"""Groups of near-duplicate documents by MinHash.

One-permutation hashing splits the hash range of a document's shingles into
bins and keeps the least hash of each; an empty bin takes the value of the
first filled bin in an order of its own (optimal densification).  Bands of
bins are buckets, and documents that share one are candidates, which are
confirmed on their full shingle sets.  Members of a bucket are compared with
one hub only.  Those that this links need no comparison with each other.
Others are compared if they differ from the hub in the same rare shingles, so
a large group costs one comparison for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components
from meteolake.llm.membership import may_be_in, passing, shared_map, slot
from meteolake.llm.staging import staged
from meteolake.llm.words import slices

BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_TO_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_FEATURES = "doc_id long, n_shingles long, content binary, buckets array<long>"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(_MIX[1])
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(_MIX[2])
    return hashes ^ (hashes >> np.uint64(31))


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    Words lie between ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    parts = text.translate(_TO_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    if not size:
        return hashes
    joined = np.full(len(parts) - size + 1, size, np.uint64)
    for place in range(size):
        joined = _mixed(joined * np.uint64(_MIX[0]) + hashes[place : len(hashes) - size + 1 + place])
    return np.unique(joined)


def bin_orders() -> np.ndarray:
    """For each bin, the order in which it looks for a filled one: itself, then the others at random."""
    draw = np.random.default_rng(7)
    return np.array([[own, *draw.permutation(np.delete(np.arange(BINS), own))] for own in range(BINS)])


def bucket_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a document with shingles."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.searchsorted(bins, np.arange(BINS + 1, dtype=np.uint64))
    filled = first[1:] > first[:-1]
    least = shingles[np.minimum(first[:-1], len(shingles) - 1)]
    if not filled.all():
        least = least[orders[np.arange(BINS), filled[orders].argmax(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(_MIX[0]) + values)
    return keys.view(np.int64)


def _features(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = bin_orders()
        for batch in slices(batches):
            sizes, contents, buckets = [], [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text.as_py() or b"", words)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
                buckets.append(bucket_keys(shingles, orders) if len(shingles) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "content", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(describe, _FEATURES)


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingles of the documents in ``wanted`` and of a few others, found without moving any text."""
    shared = shared_map(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batch.filter(passing(shared.value, batch["slot"])) for batch in batches):
            found = [shingle_hashes(text.as_py() or b"", words).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.withColumn("slot", slot(F.col("doc_id"))).mapInArrow(sets, "doc_id long, shingles array<long>")


def _around_hubs(texts: DataFrame) -> DataFrame:
    """(hub, hub_size, doc_id, n_shingles) for all ``texts`` that share a bucket with a hub.

    The hub of a bucket is the member whose buckets together are largest:
    mostly the text that the others were made from.
    """
    members = texts.select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles")
    shared = staged(members.groupBy("bucket").agg(F.count("doc_id").alias("size")).where("size > 1"), "shared")
    members = staged(members.where(may_be_in(shared.select("bucket"), F.col("bucket"))).join(shared, "bucket"), "members")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = staged(members.join(weights, "doc_id"), "members")
    first = F.min(F.struct((-F.col("weight")).alias("order"), F.col("doc_id").alias("hub"), F.col("n_shingles").alias("hub_size")))
    hubs = members.groupBy("bucket").agg(first.alias("first")).select("bucket", "first.hub", "first.hub_size")
    return staged(members.join(hubs, "bucket").where("doc_id <> hub").select("hub", "hub_size", "doc_id", "n_shingles").distinct(), "around")


def _with_differences(around: DataFrame, sets: DataFrame) -> DataFrame:
    """``around`` with the shingles that only one of the hub and the document has."""
    differences = F.concat(F.array_except("shingles", "hub_set"), F.array_except("hub_set", "shingles"))
    both = around.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_set")), "hub").join(sets, "doc_id")
    return staged(both.select(*around.columns, differences.alias("differences")).dropDuplicates(["hub", "doc_id"]), "differences")


def _pairs_apart_from_hub(around: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """(a, b) for documents of one hub that may be similar though they are not linked yet.

    Two sets differ in what only one of them has different from the hub.  So
    similar ones share at least (excess + excess) / (200 + 2 * percent)
    differences, where excess is what a document differs by beyond its share
    of what similar sets may.  At least one of the two is not similar to the
    hub, and the one with the larger excess is.  Of the other's differences
    all but the number to be shared, and one more, must then hold a shared
    one; the rarest are taken, which copies edited separately seldom share.
    """
    less, more = 100 - percent, 100 + percent
    rooted = around.join(roots, around["doc_id"] == roots["node"], "left").select(
        "hub", "hub_size", "doc_id", "differences", F.coalesce("root", "doc_id").alias("root"),
        F.expr(f"{more} * size(differences) - {less} * n_shingles").alias("excess"),
    )
    rooted = staged(rooted, "rooted")
    mixed = rooted.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    rooted = staged(rooted.join(mixed, "hub", "left_semi"), "mixed")
    far = rooted.where(f"excess > {less} * hub_size").select("hub", "doc_id", "root", "excess", F.explode("differences").alias("difference"))
    far = staged(far, "far")
    holders = far.groupBy("hub", "difference").agg(F.count("doc_id").alias("holders"))
    to_share = F.expr(f"(excess + greatest(excess, {less} * hub_size + 1) + {2 * more - 1}) div {2 * more}")
    own = rooted.select("hub", "doc_id", "root", "excess", to_share.alias("to_share"), F.explode("differences").alias("difference"))
    document = Window.partitionBy("hub", "doc_id")
    # Differences without a holder are the rarest; they are gone after this join, but count.
    ranked = own.join(holders, ["hub", "difference"]).select(
        "*", F.count("difference").over(document).alias("held"), F.row_number().over(document.orderBy("holders", "difference")).alias("place")
    )
    rarest = ranked.where("place + to_share <= held + 1").select("hub", "difference", "doc_id", "root", "excess")
    others = far.toDF("hub", "other_id", "other_root", "other_excess", "difference")
    return (
        rarest.join(others, ["hub", "difference"])
        .where("root <> other_root AND excess <= other_excess")
        .select(F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose shingle sets are similar."""
    sets = sets.where(may_be_in(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), F.col("doc_id")))
    shared = "size(array_intersect(a_set, b_set))"
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .where(f"100 * {shared} >= {percent} * (size(a_set) + size(b_set) - {shared})")
        .select("a", "b")
    )


def _roots(docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root) for every one of ``texts`` that links lead from to a smaller doc_id."""
    around = _around_hubs(texts)
    sets = staged(_shingle_sets(docs, around.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")), words), "sets")
    around = _with_differences(around, sets)
    similar = f"{100 + percent} * size(differences) <= {100 - percent} * (n_shingles + hub_size)"
    links = staged(around.where(similar).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), "links")
    roots = connected_components(links)
    pairs = staged(_pairs_apart_from_hub(around, roots, percent), "pairs")
    found = staged(_confirmed(pairs, sets, percent), "found")
    return roots if found.isEmpty() else connected_components(links.union(found))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  component_id is
    the smallest doc_id that links lead to, itself included.  Null, empty and
    blank texts have no shingles and no links.  Documents with equal sets are
    one node of the graph, so copies cost one row each.  A pair at exactly 80
    hundredths shares no bucket with a chance of 1 in 16,000.

    doc_id is a key; a row without one is compared, but has no id to lend to
    its group.  Other columns are not read.
    """
    features = staged(_features(docs, words), "features")
    texts = staged(
        features.where("content IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("least"))
        .select("content", "least.*"),
        "texts",
    )
    roots = _roots(docs, texts, words, percent)
    groups = staged(
        texts.join(roots, texts["doc_id"] == roots["node"], "left").select("content", F.coalesce("root", "doc_id").alias("component_id")),
        "groups",
    )
    return features.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id in its group.

    All columns are kept; rows without a doc_id stay.
    """
    repeats = staged(near_duplicate_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id"), "repeats")
    maybe = may_be_in(repeats, F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    # Only documents that may be repeats are moved to the list of repeats.
    return docs.where(~maybe).union(docs.where(maybe).join(repeats, "doc_id", "left_anti").select(*docs.columns))

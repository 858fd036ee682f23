"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into pieces of the same bytes.  Within a batch,
``pandas.merge_asof`` finds for every token start the token of the other side
that covers it, document by document; both directions together give all pairs
that overlap.  Where tokens of both sides end at the same byte, a group ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteolake.llm.staging import staged
from meteolake.llm.wordpieces import letter_bytes

#: The split pattern of byte-level vocabularies of this kind.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of ids whose counts tasks hold at once.
PAIRS_AT_ONCE = 2_000_000
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_ALIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups", pa.string()),
        ("links", pa.list_(_LINK)),
    ]
)
_ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Ids by token bytes of a byte-level tokenizer's JSON file, in merge order; ValueError for another kind.

    Special tokens are left out, so their strings in texts are plain text.
    """
    tokenizer = Tokenizer.from_file(path)
    settings = json.loads(tokenizer.to_str())
    splitter = settings["pre_tokenizer"] or {}
    ids = tokenizer.get_vocab(with_added_tokens=False)
    special = {token["content"] for token in settings["added_tokens"]}
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in settings["model"]["merges"]]
    merged = [ids["".join(pair)] for pair in merges]
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not plain or settings["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path}: a byte-level tokenizer without a normalizer is needed")
    letters = letter_bytes()
    return {bytes(letters[letter] for letter in entry): token for entry, token in ids.items() if entry not in special}


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: U+2581 is a space, <0xHH> one byte."""
    pieces = [processor.id_to_piece(number) for number in range(processor.get_piece_size())]
    single = re.compile("<0x([0-9A-F]{2})>")
    return [bytes.fromhex(own[1]) if (own := single.fullmatch(piece)) else piece.replace("▁", " ").encode() for piece in pieces]


class Tokenizers(NamedTuple):
    """What tasks need of both sides; its size is that of the vocabularies."""

    ranks: dict[bytes, int]
    model: bytes


def load_tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """A byte-level tokenizer (JSON) for side A and a sentencepiece model for side B."""
    with open(b_path, "rb") as model:
        return Tokenizers(byte_level_ranks(a_path), model.read())


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, tokenizers: Tokenizers):
        ranks, model = tokenizers
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.b)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        # Ids as text with what follows: a comma, or the end of the side's part of a group.
        names = [f"{number}{end}" for number in range(len(self.a_sizes)) for end in ",|"]
        names += [f"{number}{end}" for number in range(len(self.b_sizes)) for end in ",;"]
        self.names = np.array(names, object)

    def _encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for a text that is empty or that one of them can't give back byte for byte."""
        a_ids, b_ids = [], []
        for text, b_own in zip(texts, self.b.encode([text or "" for text in texts], num_threads=1), strict=True):
            body = b" " + text.encode() if text else b""
            a_own = self.a.encode_ordinary(" " + text) if text else b_own
            if b"".join(map(self.b_bytes.__getitem__, b_own)) != body or self.a.decode_bytes(a_own) != body:
                a_own = b_own = []
            a_ids.append(np.array(a_own, np.int64))
            b_ids.append(np.array(b_own, np.int64))
        return a_ids, b_ids

    @staticmethod
    def _tokens(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
        """One row per token, with its place among the bytes of the whole batch."""
        token = np.concatenate(ids)
        ends = np.cumsum(sizes[token])
        document = np.repeat(np.arange(len(ids)), [len(own) for own in ids])
        return pd.DataFrame({"document": document, "start": ends - sizes[token], "end": ends, "token": token})

    def _group_texts(self, a: pd.DataFrame, b: pd.DataFrame, a_last: np.ndarray, b_last: np.ndarray, documents: int) -> list[str]:
        """Ids of each document's groups: ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_places = np.arange(len(a)) + np.concatenate(([0], b_ends))[np.cumsum(a_last) - a_last]
        b_places = np.arange(len(b)) + np.concatenate((a_ends, [0]))[np.cumsum(b_last) - b_last]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[a_places] = 2 * a["token"].to_numpy() + a_last
        codes[b_places] = 2 * (len(self.a_sizes) + b["token"].to_numpy()) + b_last
        names = self.names[codes].tolist()
        sizes = np.bincount(a["document"], minlength=documents) + np.bincount(b["document"], minlength=documents)
        edges = [0, *np.cumsum(sizes).tolist()]
        return ["".join(names[start:end])[:-1] for start, end in zip(edges, edges[1:])]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of the result but the first, one row per text."""
        a_ids, b_ids = self._encode(texts)
        a, b = self._tokens(a_ids, self.a_sizes), self._tokens(b_ids, self.b_sizes)
        columns = ["document", "start", "token"]
        over_a = pd.merge_asof(a[columns], b[columns], on="start", by="document", suffixes=("_a", "_b"))
        # Tokens that start together are found from both sides; here only later starts count.
        over_b = pd.merge_asof(b[columns], a[columns], on="start", by="document", suffixes=("_b", "_a"), allow_exact_matches=False)
        inner = ~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
        pairs = pd.concat([over_a, over_b[inner]])[["document", "token_a", "token_b"]].to_numpy(np.int64)
        width = len(self.b_sizes)
        codes, counts = np.unique((pairs[:, 0] * len(self.a_sizes) + pairs[:, 1]) * width + pairs[:, 2], return_counts=True)
        owners, codes = np.divmod(codes, len(self.a_sizes) * width)
        links = pa.StructArray.from_arrays(
            [pa.array(codes // width, pa.int32()), pa.array(codes % width, pa.int32()), pa.array(counts, pa.int32())], fields=list(_LINK)
        )
        edges = np.searchsorted(owners, np.arange(len(texts) + 1))
        a_last = np.isin(a["end"].to_numpy(), b["end"].to_numpy(), assume_unique=True)
        b_last = np.isin(b["end"].to_numpy(), a["end"].to_numpy(), assume_unique=True)
        return [
            pa.array([len(ids) for ids in a_ids], pa.int64()),
            pa.array([len(ids) for ids in b_ids], pa.int64()),
            pa.array(np.bincount(a["document"][a_last], minlength=len(texts)), pa.int64()),
            pa.array(self._group_texts(a, b, a_last, b_last, len(texts)), pa.string()),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), links),
        ]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, slice_chars: int = 500_000) -> DataFrame:
    """How the tokens of tokenizers A and B lie over each text of ``docs`` (doc_id, text).

    A encodes the text after a space, as B adds one itself.  The result has
    n_a and n_b (tokens), groups (their ids between common token ends, as
    ``a1,a2|b1;a3|b2,b3``), n_groups, and links (a, b, n): how often tokens
    with these ids overlap in the text.  A null or empty text has no tokens,
    nor has one that a side can't give back byte for byte.  Every row of
    ``docs`` gives one row; other columns are not read.  Tasks work on slices
    of about ``slice_chars`` characters, or one text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(load_tokenizers(a_path, b_path)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Tokenizers(*shared.value))

        def aligned() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *aligner.align(texts)], schema=_ALIGNED)

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= slice_chars:
                    yield aligned()
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield aligned()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED_DDL)


def _counted(links: Column, counts: DataFrame) -> Column:
    """For each list of links, how many are the most frequent of their B id, and the sum of their counts.

    ``counts`` (a, b, n) must hold all pairs of every B id that it holds; links
    of other B ids add nothing.
    """
    table = counts.toPandas().sort_values(["a", "b"])
    best = table["n"] == table.groupby("b")["n"].transform("max")
    keys = (table["a"].to_numpy(np.int64) << 32) | table["b"].to_numpy(np.int64)
    shared = counts.sparkSession.sparkContext.broadcast((keys, table["n"].to_numpy(np.int64), best.to_numpy(np.int64)))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def look_up(lists: pa.Array) -> pa.Array:
        keys, counts, best = shared.value
        own = lists.flatten()
        n = own.field("n").to_numpy(zero_copy_only=False).astype(np.int64)
        wanted = (own.field("a").to_numpy(zero_copy_only=False).astype(np.int64) << 32) | own.field("b").to_numpy(zero_copy_only=False)
        places = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
        n = np.where(keys[places] == wanted, n, 0) if len(keys) else n[:0]
        edges = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
        sums = [np.concatenate(([0], np.cumsum(n * found[places] if len(keys) else n)))[edges] for found in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(total), pa.int64()) for total in sums], names=["n_best", "count_sum"])

    return look_up(links)


def with_link_counts(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of links.

    A pair of ids counts as often as its tokens overlap in all rows together.
    n_best is the number of a row's links whose pair is the most frequent one
    of its B id, ties included; count_sum adds the counts of all its links.

    ``aligned`` must be a written table.  Tasks hold the counts of about
    ``pairs_at_once`` pairs; with more, the rows are passed over once for
    each part of the B ids.
    """
    one = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
    counts = staged(one.agg(F.sum("link.n").alias("n")), "pairs")
    parts = counts.count() // pairs_at_once + 1
    zero = F.lit(0).cast("long")
    rows = aligned.withColumns(
        {"n_links": F.aggregate("links", zero, lambda total, link: total + link["n"]), "n_best": zero, "count_sum": zero}
    )
    for part in range(parts):
        found = _counted(F.col("links"), counts.where(F.pmod("b", F.lit(parts)) == part))
        rows = rows.withColumn("found", found).withColumns(
            {name: F.col(name) + F.col("found")[name] for name in ("n_best", "count_sum")}
        )
        rows = rows.drop("found") if part == parts - 1 else staged(rows.drop("found"), "counted")
    return rows.drop("links")

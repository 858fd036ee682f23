"""Packing tokenized documents into training sequences of fixed length.

Harmonic packing: a document of n tokens belongs to class k = capacity // n,
and every sequence of a class takes k of its documents.  What such a sequence
still lacks is cut from filler documents, first those longer than a sequence.
Each block of documents is packed by itself, so no rows move between workers
and a lost task is simply run again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.wordpieces import ChunkTokens, load_vocabulary

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Sequence ids of a task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 40


def harmonic_pack(lengths: Sequence[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that place every token exactly once.

    All sequences are full, but for the last tokens of the block: these form
    sequences whose lengths are different powers of two.  ``capacity`` must be
    a power of two, and every length at least 1.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    classes: dict[int, list[int]] = defaultdict(list)
    for document, length in enumerate(lengths):
        classes[capacity // length].append(document)
    filler = classes.pop(0, [])
    order = sorted(classes)
    cut = 0  # tokens already taken from the last filler document
    sequence, left = 0, sum(lengths)

    def fill(offset: int, end: int) -> None:
        nonlocal cut
        while offset < end:
            if not filler:
                filler.append(next(classes[k] for k in order if classes[k]).pop())
            document = filler[-1]
            length = min(end - offset, lengths[document] - cut)
            pieces.append((document, cut, length, sequence, offset))
            offset, cut = offset + length, cut + length
            if cut == lengths[document]:
                filler.pop()
                cut = 0

    for k in order:
        while len(classes[k]) >= k and left >= capacity:
            offset = 0
            for document in [classes[k].pop() for _ in range(k)]:
                pieces.append((document, 0, lengths[document], sequence, offset))
                offset += lengths[document]
            # A filler document is needed only while tokens remain, and `left` says that enough do.
            fill(offset, capacity)
            sequence, left = sequence + 1, left - capacity
    while left:
        size = min(capacity, 1 << (left.bit_length() - 1))
        fill(0, size)
        sequence, left = sequence + 1, left - size
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    block_tokens: int = 8_000_000,
    known_words: int = 700_000,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text
    is that one id.  One row per piece: the document, the piece's start and
    length in it, its ids (little-endian 32-bit), the document's tokens, the
    sequence and the offset there.  A document that lies in ``docs`` twice is
    packed twice; other columns are not read.  Workers pack blocks of about
    ``block_tokens`` tokens and remember the ids of about ``known_words``
    words, which bounds their memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(load_vocabulary(tokenizer_path)))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkTokens(shared.value, known_words)
        next_sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        doc_ids, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = [len(ids) // 4 for ids in tokens]
            rows = harmonic_pack(lengths, capacity)
            documents, starts, sizes, sequences, offsets = zip(*rows, strict=True)
            columns = [
                pa.array([doc_ids[d] for d in documents], pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array([tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(documents, starts, sizes, strict=True)], pa.binary()),
                pa.array([lengths[d] for d in documents], pa.int64()),
                pa.array([next_sequence + s for s in sequences], pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            next_sequence += sequences[-1] + 1
            return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PIECES.split(", ")])

        for batch in batches:
            encoded = encoder.encode((text.as_py() or b"" for text in batch["text"]), min(4_000_000, 10 * known_words))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                tokens.append(ids + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    yield packed()
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pack, PIECES)

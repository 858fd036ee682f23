"""Words of texts as byte strings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Lower-cases A-Z and turns every byte outside words into a space.
_TO_WORDS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(_TO_WORDS).split()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in parts whose texts have about ``most`` bytes, or of one row.

    What a worker makes of one part can be handed on before the next.
    """
    for batch in batches:
        sizes = batch[column].nbytes // max(1, len(batch))
        step = max(1, most // max(1, sizes))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)

"""Exact token counts of whole texts.

Most words of a text are vocabulary strings that encode alone as one token.
These are proven before any text is read and counted by lookup; only the
remaining chunks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.wordpieces import ChunkTokens, load_vocabulary


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column (long); a null or empty text has none.

    The tokenizer file must drop white space and split words at it.  Special
    strings inside texts count as the tokenizer's default handles them; no
    begin or end token is added.  What is broadcast is bounded by the size of
    the vocabulary.
    """
    shared = spark.sparkContext.broadcast(tuple(load_vocabulary(tokenizer_path)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = ChunkTokens(shared.value)
        for texts in batches:
            yield pa.array([len(ids) // 4 for ids in tokens.encode(text.as_py() or b"" for text in texts)], pa.int64())

    return count(text.cast("binary"))

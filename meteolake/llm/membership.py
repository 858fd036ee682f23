"""A bitmap of fixed size that tells rows which may belong to a set, before any shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 4 MB.  A larger set fills it more, which lets more rows pass but loses none.
SLOTS = 1 << 25


def slot(key: Column) -> Column:
    """The place of a key in the map."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def shared_map(members: DataFrame) -> Broadcast:
    """The map of the values of the only column of ``members``, for :func:`passing`.

    It is built by aggregation, so the driver receives its 4 MB at most.
    """
    place = slot(F.col(members.columns[0])) + 1
    rows = members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in rows.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(part)
        bits[start : start + len(part)] = part
    return members.sparkSession.sparkContext.broadcast(bits)


def passing(bits: np.ndarray, slots: pa.Array) -> pa.Array:
    """Whether the bit of each slot is set."""
    places = slots.to_numpy(zero_copy_only=False)
    return pa.array((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1)


def may_be_in(members: DataFrame, key: Column) -> Column:
    """Whether ``key`` may be among the values of the only column of ``members``; true for all that are.

    Join the rows that pass to ``members`` for the exact answer.  Before
    ``mapInArrow``, call :func:`passing` in the mapped function instead: each
    Python step of a stage has a worker process of its own in every task.
    """
    shared = shared_map(members)

    @F.arrow_udf("boolean")
    def found(slots: pa.Array) -> pa.Array:
        return passing(shared.value, slots)

    return found(slot(key))

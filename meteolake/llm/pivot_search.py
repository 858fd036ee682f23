"""Exact search for the highest inner products, by pivot-table elimination.

The distances of every vector to a few pivots are computed once.  Their
differences bound a query's distance to a vector from below, and so the inner
product from above.  Vectors are evaluated in the order of that bound, and a
search stops when no bound reaches the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
_MATCHES = "query_id long, vec_id long, score long"


def usable(embedding: Column) -> Column:
    """Whether a vector exists, has components, and all of them are finite numbers."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & (F.size(embedding) > 0) & ~bad


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    distance = np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class PivotSearch:
    """Keeps the best ``top`` matches of each query while blocks of vectors pass."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, top: int):
        self.ids, self.queries, self.top = query_ids, queries, top
        self.pivots = choose_pivots(queries)
        self.to_pivots = _distances(queries, self.pivots)
        self.squares = (queries**2).sum(axis=1)
        self.best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # (-score, vec_id), ascending

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Evaluate what a block of vectors may add to the best matches."""
        table = np.ascontiguousarray(_distances(vectors, self.pivots).T)
        squares = (vectors**2).sum(axis=1)
        for number, query in enumerate(self.queries):
            apart = np.zeros(len(vectors))
            for pivot, distance in zip(table, self.to_pivots[number], strict=True):
                np.maximum(apart, np.abs(pivot - distance), out=apart)
            # Scores are whole numbers, so one unit covers the rounding of distances.
            bounds = (self.squares[number] + squares - apart**2) / 2 + 1
            self._evaluate(number, query, vec_ids, vectors, bounds)

    def _evaluate(self, number: int, query: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
        best, size = self.best[number], 32
        open_ = np.arange(len(bounds))
        while True:
            if len(best) == self.top:
                open_ = open_[bounds[open_] >= -best[-1][0]]
            if not len(open_):
                break
            if size < len(open_):
                order = np.argpartition(-bounds[open_], size)
                chosen, open_ = open_[order[:size]], open_[order[size:]]
            else:
                chosen, open_ = open_, open_[:0]
            scores = vectors[chosen] @ query
            found = [(-int(s), int(v)) for s, v in zip(scores, vec_ids[chosen], strict=True) if v != self.ids[number]] if size == 32 else [
                (-int(scores[at]), int(vec_ids[chosen[at]]))
                for at in np.flatnonzero(scores >= (-best[-1][0] if len(best) == self.top else -np.inf))
                if vec_ids[chosen[at]] != self.ids[number]
            ]
            best[:] = sorted(best + found)[: self.top]
            size *= 2


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = 5, scale: float = 256.0, block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` highest inner products of every query with other vectors.

    Both tables have vec_id and embedding; components are rounded down to
    whole multiples of 1 / ``scale`` and scores are in these units.  Equal
    scores go by the smaller vec_id.  Vectors that are null or hold a null or
    non-finite component take no part, nor do pairs of different length.
    Queries are broadcast in blocks of about ``block`` rows, each of which
    meets all vectors once.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = queries.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    blocks = asked.count() // block + 1
    parts = []
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        parts.append(rows.mapInArrow(_searcher(spark.sparkContext.broadcast(_by_length(own, scale)), top, scale), _MATCHES))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_length(batch: pa.RecordBatch | pa.Table, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled vectors by the number of components."""
    ids = batch["vec_id"].to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch["vec_id"].to_numpy()
    column = batch["embedding"] if isinstance(batch, pa.RecordBatch) else batch["embedding"].combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
    starts = np.cumsum(sizes) - sizes
    return {
        int(size): (ids[sizes == size], values[starts[sizes == size][:, None] + np.arange(size)]) for size in np.unique(sizes)
    }


def _searcher(shared, top: int, scale: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {size: PivotSearch(*queries, top) for size, queries in shared.value.items()}
        for batch in batches:
            for size, (ids, values) in _by_length(batch, scale).items():
                if size in searches:
                    searches[size].add(ids, values)
        found = [(q, v, -s) for one in searches.values() for q, best in zip(one.ids.tolist(), one.best, strict=True) for s, v in best]
        columns = [pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ([], [], []))]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return search

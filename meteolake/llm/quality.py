"""Document quality from text statistics, by an approximate Gaussian kernel machine.

Statistics of each text are mapped to random Fourier features, whose inner
products approximate a Gaussian kernel.  Tasks sum the normal equations of a
ridge regression over their labelled rows, so the fit covers all of them and
only matrices of fixed size travel.  Isotonic calibration turns the fitted
values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 256
#: Fitted values are calibrated in so many steps between -0.5 and 1.5.
STEPS = 400
_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "space": b" \t\r",
    "line": b"\n", "stop": b".,;:", "shout": b"!?", "bar": b"|", "mark": b"#$%&*@^~=+_<>\\/{}[]", "other": bytes(range(128, 256)),
}
N_STATISTICS = len(_GROUPS) + 10


def text_statistics(text: bytes) -> np.ndarray:
    """Shares of character groups, and lengths and repetition of words and lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    shares = [np.sqrt(counts[list(group)].sum() / size) for group in _GROUPS.values()]
    words, lines = text.split(), text.splitlines()
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    ends = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    return np.array(
        [
            *shares,
            np.log1p(len(text)),
            np.log1p(len(words)),
            np.log1p(len(lines)),
            np.log1p(lengths.mean()),
            lengths.std() / (1 + lengths.mean()),
            np.log1p(lengths.max()),
            len(set(words)) / max(1, len(words)),
            len(set(lines)) / max(1, len(lines)),
            ends / max(1, len(lines)),
            (lengths <= 3).mean(),
        ]
    )


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_statistics(text.as_py() or b"") for text in texts], pa.list_(pa.float64()))


def statistics(text: Column) -> Column:
    """The statistics of a whole text as an array; a null text is an empty one."""
    return _statistics(text.cast("binary"))


def fourier_features(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardized statistics, with a constant beside them."""
    draw = np.random.default_rng(5)
    frequencies = draw.normal(0, 1 / np.sqrt(rows.shape[1]), (rows.shape[1], FEATURES))
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / spread, -8, 8)
    return np.hstack((np.sqrt(2 / FEATURES) * np.cos(scaled @ frequencies + phases), np.ones((len(rows), 1))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _equations(labelled: DataFrame, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The normal equations of all rows: products of features with each other and, last, with the label."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                features = fourier_features(_matrix(batch["statistics"]), mean, spread)
                total += features.T @ np.hstack((features, batch["label"].to_numpy(zero_copy_only=False)[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = _matrix(table["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"line": table["line"][:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    shape = "line long, sums array<double>"
    rows = labelled.select("statistics", "label").mapInArrow(partial, shape).groupBy("line").applyInArrow(add, shape).collect()
    return np.array([row["sums"] for row in sorted(rows)]).reshape(-1, FEATURES + 2)


def isotonic(counts: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The non-decreasing shares of ones closest to those of the steps, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for count, one in zip(counts, ones, strict=True):
        pools.append([one, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            one_, count_, steps = pools.pop()
            pools[-1] = [pools[-1][0] + one_, pools[-1][1] + count_, pools[-1][2] + steps]
    return np.concatenate([np.full(int(steps), one / count) for one, count, steps in pools])


def _fitted(mean: np.ndarray, spread: np.ndarray, weights: np.ndarray):
    @F.arrow_udf("double")
    def value(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        return pa.array(fourier_features(_matrix(column), mean, spread) @ weights, pa.float64())

    return value(F.col("statistics"))


def score_quality(rows: DataFrame, labels: DataFrame, ridge: float = 0.1) -> DataFrame:
    """``rows`` (doc_id, statistics) with a column score: the chance that a document is labelled 1.

    ``labels`` (doc_id, label) are those to learn from; all of them are used.
    ``rows`` are read several times and should be a written table.  Without
    labels of both kinds, everyone's score is the smoothed share of ones.
    """
    labelled = rows.join(labels, "doc_id")
    moments = rows.agg(
        *(F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(N_STATISTICS)),
        *(F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(N_STATISTICS)),
    ).first()
    mean = np.array([value or 0.0 for value in moments[:N_STATISTICS]])
    spread = np.array([value if value and value > 1e-6 else 1.0 for value in moments[N_STATISTICS:]])
    sums = _equations(labelled, mean, spread)
    if not len(sums):
        return rows.withColumn("score", F.lit(0.5))
    products, targets = sums[:, :-1], sums[:, -1]
    weights = np.linalg.solve(products + ridge * np.eye(len(products)), targets)
    fitted = _fitted(mean, spread, weights)
    step = F.least(F.greatest(F.floor((F.col("fitted") + 0.5) * (STEPS / 2)), F.lit(0)), F.lit(STEPS - 1)).cast("int")
    table = np.full((STEPS, 2), 0.0)
    for row in labelled.withColumn("fitted", fitted).groupBy(step.alias("step")).agg(F.count("label").alias("n"), F.sum("label").alias("ones")).collect():
        table[row["step"]] = row["n"], row["ones"]
    # Two rows at the overall share, spread over the steps in use, keep chances off 0 and 1.
    used = np.flatnonzero(table[:, 0])
    share = (table[:, 1].sum() + 1) / (table[:, 0].sum() + 2)
    known = isotonic(table[used, 0] + 2 / len(used), table[used, 1] + 2 * share / len(used))
    curve = np.interp(np.arange(STEPS), used, known)
    chance = F.element_at(F.array(*(F.lit(float(value)) for value in curve)), step + 1)
    return rows.withColumn("fitted", fitted).withColumn("score", chance).drop("fitted")

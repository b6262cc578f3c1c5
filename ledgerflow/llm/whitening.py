"""Whitening of vectors: components without correlation and with a variance of one.

Covariances come from variances alone. Squares are summed for every dimension and for the sum
of every two dimensions; half of what the variance of a sum exceeds the two variances by is the
covariance. Entries are whole numbers on a fixed grid, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAFE = 1 << 62
LARGEST = float(1 << 30)


@dataclass(frozen=True)
class Whitening:
    """What maps grid vectors to whitened components; its size depends on the dimensions alone."""

    count: int
    sums: list[int]  # of each dimension
    eigenvalues: np.ndarray  # falling; only those above zero
    directions: np.ndarray  # unit eigenvectors as columns
    explained: np.ndarray  # share of the whole variance


def on_grid(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 1024,
            offset: int = 100_000) -> DataFrame:
    """id and grid: the entries as whole numbers, floor(steps * entry) + offset.

    Vectors that are null, hold null or non-finite entries, or have fewer entries than the
    longest one are left out. Repeated rows and null ids stay. Entries beyond 2^30 count as 2^30.
    """
    entries = F.col(vector_col).cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    kept = vectors.where(F.coalesce(sound, F.lit(False))).select(F.col(id_col).alias("id"), entries.alias("entries"))
    longest = kept.agg(F.max(F.size("entries"))).first()[0] or 0
    return kept.where((F.size("entries") == longest) & (F.size("entries") > 0)).select(
        "id", F.transform("entries", lambda c: F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * steps) + offset).alias("grid"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a batch as a matrix; never called without rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """Whole numbers as they are if `terms` of their squared sums fit 64 bits, else of any size."""
    largest = max(abs(int(values.min())), abs(int(values.max())), 1)
    return values if 4 * largest * largest * terms < SAFE else values.astype(object)


def _summed(grid: DataFrame, measure) -> dict[int, int]:
    """Exact totals over all rows of what measure gives for a matrix of rows, by position.

    Every task sends one row a position, so the driver gets as many rows as there are positions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0))).astype(object)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))],
                                             names=["position", "total"])

    parts = grid.select("grid").mapInArrow(run, "position int, total decimal(38,0)")
    return {r.position: int(r.total) for r in parts.groupBy("position").agg(F.sum("total").alias("total")).collect()}


def squared_pair_sums(centred: np.ndarray) -> np.ndarray:
    """Sums over rows of the square of every dimension, then of every sum of two dimensions."""
    exact = _exact(centred, len(centred))
    own = (exact * exact).sum(0)
    pairs = [((exact[:, i, None] + exact[:, i + 1:]) ** 2).sum(0) for i in range(exact.shape[1] - 1)]
    return np.concatenate([own, *pairs])


def covariance_from_variances(count: int, sums: list[int], squares: dict[int, int]) -> np.ndarray:
    """Covariances, divisor count, from exact sums of values and of squares as squared_pair_sums lists them."""
    size = len(sums)
    spread = lambda k, total: count * squares[k] - total * total  # count² times a variance
    own = [spread(i, s) for i, s in enumerate(sums)]
    covariance, k = np.zeros((size, size)), size
    for i in range(size):
        covariance[i, i] = Fraction(own[i], count * count)
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = Fraction(spread(k, sums[i] + sums[j]) - own[i] - own[j], 2 * count * count)
            k += 1
    return covariance


def fit_whitening(grid: DataFrame, components: int = 8) -> Whitening:
    """The leading eigenvectors of the covariance of all grid vectors; none without any vector.

    Components along which the vectors don't vary can't be scaled to a variance of one and are
    left out.
    """
    count = grid.count()
    if not count:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    totals = _summed(grid, lambda x: np.append(_exact(x, len(x)), np.ones((len(x), 1), int), axis=1).sum(0))
    sums = [totals[i] for i in range(len(totals) - 1)]
    middle = np.array([s // count for s in sums])
    squares = _summed(grid, lambda x: squared_pair_sums(x - middle))
    covariance = covariance_from_variances(count, [s - int(m) * count for s, m in zip(sums, middle)], squares)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * len(values) * np.finfo(float).eps]
    return Whitening(count, sums, values[order], directions[:, order], values[order] / np.trace(covariance))


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """id, whitened (array of components) and deviation, the exact sum of (count * x - sum)² over dimensions.

    A deviation of more than 38 digits is null.
    """
    count, middle = model.count, np.array([s // model.count for s in model.sums])
    rest = np.array([s - int(m) * count for s, m in zip(model.sums, middle)])  # below count each
    scale = model.directions / np.sqrt(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed = sum(int(r) ** 2 for r in rest)
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _matrix(batch.column(1)) - middle
            exact = _exact(centred, centred.shape[1])
            cross = (exact if count * int(abs(centred).max()) * len(rest) < SAFE else exact.astype(object)) @ rest
            deviation = [count * count * s - 2 * count * c + fixed for s, c in zip((exact * exact).sum(1).tolist(), cross.tolist())]
            whitened = (centred - rest / count) @ scale
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(centred) + 1) * scale.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array([Decimal(d) if d < 10 ** 38 else None for d in deviation], pa.decimal128(38, 0))],
                                             names=["id", "whitened", "deviation"])

    return grid.select("id", "grid").mapInArrow(
        run, f"id {grid.schema['id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute difference between the covariance of whitened rows and the identity; 0 without components."""
    places = [(i, j) for i in range(components) for j in range(i, components)]
    if not places:
        return 0.0
    w = F.col("whitened")
    found = whitened.agg(*[F.covar_pop(w[i], w[j]).alias(f"c{i}_{j}") for i, j in places]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, places))

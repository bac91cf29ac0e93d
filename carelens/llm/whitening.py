"""Whiten embeddings: project them on their leading directions, with unit variance in each.

Entries are taken in fixed point, ``floor(1024 * entry) + 100000``, so sums over any
number of vectors are exact and do not depend on how Spark splits the rows.

1. One pass sums each dimension.
2. A second pass centres the vectors by the rounded means before it multiplies them.
   Every task adds up its own products, and one small row per pair of dimensions is
   summed by Spark; what the rounding left is taken off exactly afterwards.
3. The driver holds only this covariance.  Householder reflections make it
   tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse
   iteration their vectors, kept orthogonal where eigenvalues lie close together.
4. The components are broadcast, and each vector is projected where it lies.

Vectors that are null or hold a null, an infinity or a NaN are left out, and so are
those whose length is not the commonest one.  Repeated rows count and return each on
its own.  A direction without variance has ``whitened`` null.  Entries beyond
``LARGEST`` count as ``LARGEST``.  Without usable vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100000
LARGEST = float(1 << 42)
NO_VARIANCE = 1e-12  # share of all variance below which a direction has none
_CLOSE = 1e-3  # eigenvalues nearer than this share of the largest form a cluster
_DIGITS = 10**38  # numbers from here on do not fit a decimal


@dataclass
class Whitening:
    """Sums over the fitted vectors, and their leading directions."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column per direction
    variances: np.ndarray
    trace: float

    def __post_init__(self) -> None:
        self.middle = np.array([round(s / self.n) for s in self.sums], dtype=np.int64)
        self.left = [s - self.n * int(m) for s, m in zip(self.sums, self.middle)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Fixed-point vectors as coordinates of unit variance."""
        centred = (x - self.middle) - np.array(self.left, dtype=np.float64) / self.n
        flat = self.variances <= NO_VARIANCE * self.trace
        return np.where(flat, np.nan, centred @ self.components / np.sqrt(np.where(flat, 1.0, self.variances)))

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector the sum of ``(n * x - sum) ** 2`` over its dimensions, exactly."""
        y, left = x - self.middle, np.array(self.left, dtype=object)
        most = int(np.abs(y).max(initial=0)) * max(1, y.shape[1])
        if most * max(most, self.n) < 1 << 62:  # no sum below can leave 64 bits
            left = left.astype(np.int64)
        else:
            y = y.astype(object)
        squares, mixed, rest = (y * y).sum(axis=1), (y * left).sum(axis=1), sum(v * v for v in self.left)
        return [self.n * (self.n * int(a) - 2 * int(b)) + rest for a, b in zip(squares, mixed)]


def _usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows with a usable vector of ``width`` entries, and these vectors in fixed point."""
    rows = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == width)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), width)
    finite = np.isfinite(entries).all(axis=1)
    entries = np.clip(entries[finite], -LARGEST, LARGEST)
    return rows[finite], np.floor(SCALE * entries).astype(np.int64) + SHIFT


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of usable vectors of the commonest length, the longer on a tie, and the sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["vector"]
            for width in pc.list_value_length(column).drop_null().unique().to_pylist():
                rows, x = _usable(column, width)
                if width and len(rows):
                    one = [pa.array(np.full(width, v)) for v in (width, len(rows))]
                    yield pa.RecordBatch.from_arrays([*one, pa.array(np.arange(width)), pa.array(x.sum(axis=0))], ["width", "n", "at", "total"])

    found = vectors.mapInArrow(run, "width long, n long, at long, total long").groupBy("width", "at")
    totals = found.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = totals.where("at = 0").orderBy(F.desc("n"), F.desc("width")).first()
    if best is None:
        return 0, []
    return best["n"], [int(r["total"]) for r in totals.where(F.col("width") == best["width"]).orderBy("at").collect()]


def _products(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``centred(x)ᵀ centred(x)`` over all usable vectors; only one matrix reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = centred(_usable(batch["vector"], width)[1]).astype(np.float64)
            total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    found = vectors.mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).toPandas().to_numpy()
    i, j = found[:, 0].astype(int), found[:, 1].astype(int)
    out = np.zeros((i.max() + 1,) * 2)
    out[i, j] = out[j, i] = found[:, 2]
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of the tridiagonal form of a symmetric matrix, and the rotation back."""
    a, back = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            back[:, k + 1 :] -= 2 * np.outer(back[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), back


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.abs(diagonal)
    reach[:-1] += np.abs(side)
    reach[1:] += np.abs(side)
    bound = float(reach.max())
    low, high = np.full(count, -bound), np.full(count, bound)
    tiny = np.finfo(float).eps * max(bound, np.finfo(float).tiny)
    while (high - low).max() > tiny:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        above, pivot = np.zeros(count, dtype=int), np.ones(count)
        for i, value in enumerate(diagonal):
            pivot = value - middle - (side[i - 1] ** 2 / pivot if i else 0)
            pivot[np.abs(pivot) < tiny * 1e-3] = -tiny * 1e-3
            above += pivot > 0
        enough = above > np.arange(count)
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    return (low + high) / 2


def leading_directions(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, side, back = tridiagonal(matrix)
    count = min(count, len(matrix))
    values = largest_eigenvalues(diagonal, side, count)
    form = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size = max(float(np.abs(values).max()), np.finfo(float).tiny)
    random, vectors = np.random.default_rng(0), np.zeros((len(matrix), count))
    for i, value in enumerate(values):
        cluster = vectors[:, :i][:, np.abs(values[:i] - value) < _CLOSE * size]
        # A hair beside the eigenvalue the system can still be solved.
        beside = form - (value + 4 * np.finfo(float).eps * size * (i + 1)) * np.eye(len(form))
        v = random.standard_normal(len(form))
        for _ in range(4):
            for _ in range(2):
                v = v - cluster @ (cluster.T @ v)
            v = np.linalg.solve(beside, v / np.linalg.norm(v))
        for _ in range(2):
            v = v - cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, i] = v
    return np.maximum(values, 0.0), back @ vectors


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``vector``; None if no vector is usable."""
    n, sums = _sums(vectors)
    if not n:
        return None
    start = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    middle, left = start.middle, np.array(start.left, dtype=np.float64) / n
    covariance = _products(vectors, len(sums), lambda x: x - middle) / n - np.outer(left, left)
    variances, components = leading_directions(covariance, count) if covariance.any() else (np.zeros(min(count, len(sums))), np.eye(len(sums))[:, :count])
    return Whitening(n, sums, components, variances, float(np.trace(covariance)))


def whiten_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the row's ``key``.

    ``deviation`` is the exact squared distance from the mean, times the square of ``n``
    (null from 10**38 on).  ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of ``whitened`` is from the identity.
    """
    vectors = table.select(F.col(vector).alias("vector"))
    kind = table.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, count)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    width, varied = len(model.sums), model.variances > NO_VARIANCE * model.trace
    held = table.sparkSession.sparkContext.broadcast(model)
    error = 0.0
    if varied.any():
        spread = _products(vectors, width, lambda x: held.value.whiten(x)[:, varied]) / model.n
        error = float(np.abs(spread - np.eye(len(spread))).max())
    explained = model.variances / (model.trace or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, size = held.value, len(explained)
        for batch in batches:
            rows, x = _usable(batch["vector"], width)
            each = pa.array(np.repeat(np.arange(len(rows)), size))
            deviations = pa.array([v if v < _DIGITS else None for v in model.deviations(x)], pa.decimal128(38, 0))
            columns = [
                batch["key"].take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.n)), deviations.take(each), pa.array(model.whiten(x).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on its eight leading components.

    ``deviation`` is null where it leaves 64 bits; ``deviation_exact`` has it in full.
    """
    found = whiten_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error",
        F.col("deviation").alias("deviation_exact"),
    )

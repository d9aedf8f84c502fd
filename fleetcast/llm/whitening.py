"""Whitening of embeddings: uncorrelated components of equal variance, in order of the variance they explain.

Vectors are put on an integer grid first. Sums over integers are exact, so the centre does not depend on how the rows are
dealt to machines, and a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import ship_to_workers

COMPONENTS = 32
# Grid steps per unit, and where the grid starts.
STEPS = 64
ORIGIN = 1_000_000
# A component that explains a smaller share of the variance than this is rounding noise.
LEAST_SHARE = 1e-11
# Eigenvalues closer than this share of the largest one are one cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
# Finite entries beyond this end at it, so that they fit 64 bits.
LARGEST = 9e18


def on_grid(vector: Column) -> Column:
    """The entries of a vector as whole numbers of grid steps."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + ORIGIN)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _fits(largest: int) -> bool:
    return largest < 2**62


def _largest(x: np.ndarray) -> int:
    return int(np.abs(x).max(initial=0))


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors (x) and the exact sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, [0] * size
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            x = x if _fits(_largest(x) * len(x)) else x.astype(object)
            n += len(x)
            sums = [a + int(b) for a, b in zip(sums, x.sum(axis=0))]
        entries = [Decimal(s) for s in (n, *sums)] if n else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(entries)), pa.int32()), pa.array(entries, pa.decimal128(38, 0))], names=["entry", "s"])

    parts = vectors.select("x").mapInArrow(add, "entry int, s decimal(38,0)")
    found = {r.entry: int(r.s) for r in parts.groupBy("entry").agg(F.sum("s").alias("s")).collect()}
    return found.get(0, 0), [found.get(k + 1, 0) for k in range(size)]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each entry's distance from the mean, exactly: n*x - sum."""
    if _fits(_largest(x) * n + max(map(abs, sums), default=0)):
        return x * n - np.array(sums, np.int64)
    return x.astype(object) * n - np.array(sums, object)


def _covariance(vectors: DataFrame, n: int, centred: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Covariance matrix, with divisor ``n``, of the vectors that ``centred`` makes of each batch.

    Every task adds up its own products, so what is shuffled and collected depends on the number of entries only.
    """
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            z = centred(batch)
            products += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(products[upper])], names=["cell", "v"])

    cells = vectors.mapInArrow(multiply, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect()
    matrix = np.zeros((size, size))
    for cell, v in cells:
        i, j = upper[0][cell], upper[1][cell]
        matrix[i, j] = matrix[j, i] = v / n
    return matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of T, and Q, with matrix = Q T Q', by Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        column = a[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        if not np.any(column[1:]):
            continue
        v = column.copy()
        v[0] += np.copysign(length, column[0])
        v /= np.linalg.norm(v)
        block = a[k + 1 :, k + 1 :]
        p = block @ v
        w = p - (v @ p) * v
        block -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, column[0])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each limit, how many eigenvalues of the tridiagonal matrix lie below it: the negative pivots of a Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - limits
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - limits - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until no double lies between its bounds."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle == low) | (middle == high)):
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(values).max(initial=0) or 1.0
    found = np.zeros((len(matrix), count))
    for k, value in enumerate(values):
        close = found[:, :k][:, values[:k] - value < CLUSTER * scale]
        # A shift by a rounding error keeps the system solvable without changing its solution's direction.
        shifted = whole - (value + (k + 1) * np.finfo(float).eps * scale) * np.eye(len(matrix))
        y = np.random.default_rng(k).normal(size=len(matrix))
        for _ in range(4):
            y = np.linalg.solve(shifted, y)
            y /= np.linalg.norm(y)
            for _ in range(2):
                y -= close @ (close.T @ y)
            y /= np.linalg.norm(y)
        found[:, k] = y
    return values, q @ found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector (vec_id, embedding), one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors), deviation (``n*n`` times the squared distance from the
    mean, in grid steps), whitened, explained (share of the variance) and identity_error (how far the covariance of all
    whitened vectors is from the identity matrix, at most in one entry).

    Null vectors and those with null or non-finite entries are left out. Should lengths differ, the most frequent one
    counts (of several, the longest) and vectors of other lengths are left out. Components without variance have a null
    ``whitened``, as equal vectors have. A deviation that exceeds 64 bits is null. Repeated rows and ids all count.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.filter(is_usable(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths or not lengths["size"]:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    usable = usable.filter(F.size("x") == size)
    n, sums = _sums(usable, size)
    covariance = _covariance(usable.select("x"), n, lambda batch: _deviations(_matrix(batch.column("x"), size), n, sums).astype(float) / n, size)
    count = min(components, size)
    values, directions = leading_components(covariance, count)
    total = float(np.trace(covariance))
    kept = int(np.sum(values > LEAST_SHARE * total))
    scaled = directions[:, :kept] / np.sqrt(values[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _deviations(_matrix(batch.column("x"), size), n, sums)
            exact = apart if _fits(_largest(apart) ** 2 * size) else apart.astype(object)
            squares = [s if s < 2**63 else None for s in (exact * exact).sum(axis=1).tolist()]
            flat = (apart.astype(float) / n @ scaled).ravel()
            ends = np.arange(len(apart) + 1, dtype=np.int32) * kept
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(squares, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat))],
                                             names=["vec_id", "deviation", "whitened"])

    vec_id = usable.schema["vec_id"].dataType.simpleString()
    projected = common.save(usable.mapInArrow(project, f"vec_id {vec_id}, deviation long, whitened array<double>"), "whitening")
    error = 0.0
    if kept:
        means = np.array(projected.agg(*(F.avg(F.col("whitened")[k]) for k in range(kept))).first(), float)
        again = _covariance(projected.select("whitened"), n, lambda batch: _matrix(batch.column("whitened"), kept) - means, kept)
        error = float(np.abs(again - np.eye(kept)).max())
    shares = F.lit((np.maximum(values, 0) / total).tolist() if total else [None] * count).cast("array<double>")
    return projected.select("vec_id", "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("component")).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every row of ``embeddings``."""
    return whiten(common.read(spark, folder, "embeddings"))

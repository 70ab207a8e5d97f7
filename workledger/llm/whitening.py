"""Whitened coordinates of embeddings along their principal components.

Entries are rounded down to multiples of 1 / ``scale`` and kept as integers, so
sums over any number of vectors are exact. Each different vector counts once in
the covariance, however many copies there are. Spark adds up the mean first and
then the centred products; only matrices of the vectors' width leave it.

The components come from contour integration: complex shifted solves on a circle
around an interval of eigenvalues project random directions onto the eigenvectors
inside, and a Rayleigh-Ritz step separates those. The inertia of a tridiagonal
form counts the eigenvalues in the interval, so none is missed.

Rows whose vector is null or holds a null, infinite or NaN entry are left out.
Shorter vectors count as padded with zeros. Repeated rows and ids give rows of
their own. Directions without any spread aren't components: a table in which all
vectors are equal, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import stored

SCALE = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part``, an array for a matrix of vectors, over all batches."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column("x"), width)).ravel() for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    found = vectors.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(found.collect())])


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a``."""
    a = a.copy()
    for i in range(len(a) - 2):
        u = a[i + 1:, i].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        if (size := np.linalg.norm(u)) > 0:
            u /= size
            a[i + 1:] -= 2 * np.outer(u, u @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: its positive pivots after the shift."""
    tiny = np.finfo(float).tiny ** 0.5
    found, pivot = 0, 1.0
    for d, b in zip(diagonal, [0.0, *beside], strict=True):
        pivot = d - shift - b * b / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        found += pivot > 0
    return found


def principal_components(v: np.ndarray, most: int, nodes: int = 8, passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns."""
    width, size = len(v), float(np.trace(v)) if len(v) else 0.0
    if not size > 0:
        return np.empty(0), np.empty((width, 0))
    a = v / size
    form = tridiagonal(a)
    wanted = min(most, count_above(*form, width * np.finfo(float).eps))
    low, high = 0.0, 1.0 + 1e-9  # no eigenvalue exceeds the trace
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(*form, middle) >= wanted else (low, middle)
    high = 1.0 + 1e-9
    while count_above(*form, low + (high - low) / 2) == 0:  # a circle that isn't much larger than needed
        high = low + (high - low) / 2
    inside = count_above(*form, low)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(nodes) + 0.5) / nodes)  # the lower half of the circle is its mirror image
    basis = np.random.default_rng(0).standard_normal((width, min(width, 2 * inside + 16)))
    for _ in range(passes):
        projected = sum((radius * t * np.linalg.solve((centre + radius * t) * np.eye(width) - a, basis)).real for t in turns)
        q, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(q.T @ a @ q)
        basis = q @ mixed
        values, vectors = values[::-1][:inside], basis[:, ::-1][:, :inside]
        if np.abs(a @ vectors - vectors * values).max() < 1e-14 and (values > low).all():
            return values[:wanted] * size, vectors[:, :wanted]
    raise ArithmeticError(f"{inside} eigenvalues lie above {low * size}, but their vectors didn't settle")


def whiten(embeddings: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """Coordinates of each vector (vec_id, embedding) along the components of most spread.

    Returns vec_id, component (from 1), n (different vectors), deviation (summed
    squares of n times the vector less the sum of all; null beyond 64 bits),
    whitened (its spread over all vectors is 1), explained (share of the whole
    spread) and identity_error (how far the covariance of the whitened
    coordinates is from the identity matrix, at most).
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = embeddings.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not width:
        return embeddings.sparkSession.createDataFrame([], schema)
    different = stored(rows.select("x").distinct(), "vectors")
    *total, n = summed(different, width, lambda x: np.append(x.sum(0), len(x)), "long").tolist()
    total = np.array(total)
    mean = total / n
    covariance = summed(different, width, lambda x: (x - mean).T @ (x - mean)).reshape(width, width) / n
    spread, directions = principal_components(covariance, components)
    if not len(spread):
        return embeddings.sparkSession.createDataFrame([], schema)
    whitening, explained = directions / np.sqrt(spread), spread / np.trace(covariance)
    after = summed(different, width, lambda x: ((x - mean) @ whitening).T @ ((x - mean) @ whitening)) / n
    error = float(np.abs(after - np.eye(len(spread)).ravel()).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(spread)
        for b in batches:
            x = matrix(b.column("x"), width)
            yield pa.RecordBatch.from_arrays([
                b.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n)),
                pa.array([d for d in deviations(x, n, total) for _ in range(k)], pa.int64()),
                pa.array(((x - mean) @ whitening).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(k * len(x), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Summed squares of ``n * x - total`` for each row, null beyond 64 bits."""
    if len(x) and np.square(n * x.astype(float) - total).sum(1).max() < 2.0 ** 62:
        return np.square(n * x - total).sum(1).tolist()
    exact = [sum((n * c - s) ** 2 for c, s in zip(row, total.tolist(), strict=True)) for row in x.tolist()]
    return [d if d < 2 ** 63 else None for d in exact]

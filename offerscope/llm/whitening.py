"""Vectors projected on their leading principal components and scaled to unit variance.

Spark sums means and then products of centred vectors; what reaches the driver
has the size of one covariance matrix.  There Householder reflections make the
matrix tridiagonal, Sturm counts bisect for its leading eigenvalues, and inverse
iteration finds their vectors, kept orthogonal where eigenvalues lie close.  The
components go back to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.session import materialize

EPSILON = np.finfo(float).eps
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after reflections, and the reflections' unit normals."""
    a, n = matrix.astype(float), len(matrix)
    off, normals = np.zeros(max(n - 1, 0)), []
    for k in range(n - 2):
        normal = a[k + 1 :, k].copy()
        length = np.linalg.norm(normal)
        off[k] = -np.copysign(length, normal[0])
        normal[0] -= off[k]
        normal /= np.linalg.norm(normal) or 1.0
        rest = a[k + 1 :, k + 1 :]
        moved = 2 * (rest @ normal)
        moved -= (moved @ normal) * normal
        rest -= np.outer(normal, moved) + np.outer(moved, normal)
        normals.append(normal)
    if n > 1:
        off[-1] = a[-1, -2]
    return a.diagonal().copy(), off, normals


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each limit: the negative terms of its Sturm sequence."""
    tiny = EPSILON * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    term, count = diagonal[0] - limits, np.zeros(len(limits), int)
    for d, e in zip([*diagonal[1:], 0.0], [*off, 0.0]):
        count += term < 0
        term = d - limits - e * e / np.where(np.abs(term) < tiny, -tiny, term)
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to the last digit."""
    n, beside = len(diagonal), np.abs([*off, 0.0]) + np.abs([0.0, *off])
    low = np.full(k, (diagonal - beside).min())
    high = np.full(k, (diagonal + beside).max())
    place = n - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            return middle
        less = eigenvalues_below(diagonal, off, middle) >= place
        low, high = np.where(less, low, middle), np.where(less, middle, high)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """x with (T - shift) x = right, by elimination with row exchange; a vanishing pivot becomes a tiny one."""
    n, x = len(diagonal), right.tolist()
    tiny = EPSILON * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) or 1.0
    main, above, off = (diagonal - shift).tolist(), [*off.tolist(), 0.0], off.tolist()
    rows = []
    pivot, beside = main[0], above[0]
    for i in range(n - 1):
        if abs(pivot) >= abs(off[i]):
            pivot = pivot or tiny
            factor = off[i] / pivot
            rows.append((pivot, beside, 0.0))
            x[i + 1] -= factor * x[i]
            pivot, beside = main[i + 1] - factor * beside, above[i + 1]
        else:
            factor = pivot / off[i]
            rows.append((off[i], main[i + 1], above[i + 1]))
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
            pivot, beside = beside - factor * main[i + 1], -factor * above[i + 1]
    rows.append((pivot if abs(pivot) > tiny else tiny, 0.0, 0.0))
    x += [0.0, 0.0]
    for i in reversed(range(n)):
        first, second, third = rows[i]
        x[i] = (x[i] - second * x[i + 1] - third * x[i + 2]) / first
    return np.array(x[:n])


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    At most ``k``, and only those that stand out from rounding errors.
    """
    diagonal, off, normals = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    values = values[values > 10 * len(matrix) * EPSILON * np.abs(matrix).sum(axis=1).max()]
    found: list[np.ndarray] = []
    random = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = [found[j] for j in range(i) if values[j] - value < CLUSTER * values[0]]
        vector = random.standard_normal(len(matrix))
        for _ in range(5):
            vector = solve_tridiagonal(diagonal, off, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in near:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    vectors = np.array(found).reshape(-1, len(matrix)).T
    for k in reversed(range(len(normals))):
        vectors[k + 1 :] -= 2 * np.outer(normals[k], normals[k] @ vectors[k + 1 :])
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of vectors of the array that ``part`` makes of one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch["x"])).ravel() for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": pa.array([total])})

    parts = vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance, with divisor ``n``, of what ``of`` makes of the vectors; they are centred before multiplying."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = of(x) - mean
        return centred.T @ centred

    return _summed(vectors, products, "double").reshape(len(mean), -1) / n


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for every vector and component.

    ``vectors`` has vec_id and x, an array of whole numbers below 2^40.  Each
    different x counts once in means and covariances.  deviation is the sum of
    (n * x - sum of all x) squared, exactly; explained is a component's share of
    the variance; identity_error is how far the covariance of the result is from
    the identity.  Rows with a null vector or one of another length than most
    take no part.  Directions without variance are no components, so that equal
    vectors alone, or an empty table, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "x").where("size(x) > 0 and not exists(x, c -> c is null)")
    fit = materialize(rows.select("x").distinct(), "whitening-fit")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "n long, deviation decimal(38,0), whitened array<double>"
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    if lengths is None:
        length, n, values = 0, 0, np.empty(0)
    else:
        length, n = lengths
        fit = fit.where(F.size("x") == length)
        total = _summed(fit, lambda x: x.sum(axis=0), "long")
        mean = total / n
        spread = covariance(fit, n, mean, lambda x: x)
        values, vectors_of = leading_components(spread, components)
    if not len(values):
        return spark.createDataFrame(
            [],
            f"vec_id {vec_id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
        )
    scaled = vectors_of / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scaled

    centre = _summed(fit, lambda x: project(x).sum(axis=0), "double") / n
    error = float(np.abs(covariance(fit, n, centre, project) - np.eye(len(values))).max())
    largest = int(np.abs(total).max())

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            fits = length * (n * int(np.abs(x).max()) + largest) ** 2 < 1 << 63
            away = n * (x if fits else x.astype(object)) - total
            squares = [Decimal(int(s)) for s in (away * away).sum(axis=1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"],
                    "n": pa.array([n] * len(batch), pa.int64()),
                    "deviation": pa.array(squares, pa.decimal128(38, 0)),
                    "whitened": pa.array(list(project(x)), pa.list_(pa.float64())),
                }
            )

    found = rows.where(F.size("x") == length).mapInArrow(result, f"vec_id {vec_id}, {schema}")
    explained = F.array(*map(F.lit, (values / np.trace(spread)).tolist()))
    return found.select(
        "vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )

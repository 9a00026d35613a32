"""Whitening of vectors: coordinates along their main directions, each with variance one.

The directions are the leading eigenvectors of the covariance matrix, which is never built.
Spark multiplies it with a few vectors at a time: each task centres its rows and returns one
small sum. Around these products runs the Jacobi-Davidson method. A search space gives the best
approximations so far (Rayleigh-Ritz). For each that is not exact yet, a correction equation,
projected off the directions found, is solved roughly by MINRES; all of them share each pass
over the data. The corrections extend the search space. Directions whose residuals have come
down to the rounding errors of the products are locked: they get no more corrections.

The vectors are written once, in blocks of rows, to the session's shared folder, and every pass
reads them from there. Rows whose vector is null, empty, holds null or non-finite entries or
has another length than most take no part and are left out of the result. Vectors that all lie
in fewer dimensions than asked for have no variance along the rest; what depends on it is null.
An empty table gives an empty result. Repeated rows and null ids count like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail.session import materialize

COMPONENTS = 8
#: Rows of a block, and the most tasks (each returns one small matrix) of a pass.
BLOCK_ROWS, TASKS = 4096, 2000
EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """``vectors`` has a unit vector per column; ``values`` are the variances along them, largest first."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        """The columns that take a centred vector to its whitened coordinates; NaN where there is no variance."""
        there = self.values > len(self.sums) * EPS * max(self.trace, 0.0)
        return self.vectors / np.sqrt(np.where(there, self.values, np.nan))


def complete(table: DataFrame, col: str) -> DataFrame:
    """Rows whose vector is not null or empty and has neither null nor non-finite entries."""
    return table.where(F.coalesce((F.size(col) > 0) & F.forall(col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False)))


def _of_common_length(table: DataFrame, col: str) -> DataFrame:
    lengths = complete(table, col).groupBy(F.size(col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete(table, col).where(F.size(col) == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Blocks:
    """Vectors written as matrices of up to BLOCK_ROWS rows, and sums over them."""

    def __init__(self, table: DataFrame, col: str):
        whole = table.schema[col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
        self.kind = kind = "<i8" if whole else "<f8"

        def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for i in range(0, len(part), BLOCK_ROWS):
                    rows = _matrix(part.column(0).slice(i, BLOCK_ROWS)).astype(kind)
                    yield pa.RecordBatch.from_pydict({"n": pa.array([len(rows)], pa.int64()), "rows": [rows.tobytes()]})

        vectors = table.select(F.col(col).cast("array<bigint>" if whole else "array<double>"))
        self.frame = materialize(vectors.mapInArrow(packed, "n long, rows binary"))

    def total(self, work: Callable[[np.ndarray], np.ndarray], kind: str = "<f8") -> np.ndarray | None:
        """The sum of what ``work`` makes of each block, flat; one array of its size per task comes back. None without blocks."""
        own = self.kind

        def one(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for part in parts:
                for n, rows in zip(part.column(0).to_pylist(), part.column(1)):
                    made = work(np.frombuffer(rows.as_buffer(), own).reshape(n, -1))
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": [total.astype(kind).tobytes()]})

        parts = self.frame.coalesce(TASKS).mapInArrow(one, "total binary").collect()
        return np.sum([np.frombuffer(p.total, kind) for p in parts], axis=0) if parts else None


def _orthonormal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``new`` adds to the orthonormal ``base``."""
    for _ in range(3):
        new = new - base @ (base.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        left, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, weight > 1e-10]
    return new


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Rough solutions of symmetric equations, one for each column of ``right``, by ``steps`` shared products."""
    size = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    now, old = right / np.maximum(size, tiny), np.zeros_like(right)
    way, way_old, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta, left, cos, cos_old, sin, sin_old = size, size.copy(), 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        new = product(now)
        alpha = (now * new).sum(axis=0)
        new = new - alpha * now - beta * old
        beta_new = np.linalg.norm(new, axis=0)
        first = cos * alpha - cos_old * sin * beta
        diagonal = np.maximum(np.hypot(first, beta_new), tiny)
        way_new = (now - sin_old * beta * way_old - (sin * alpha + cos_old * cos * beta) * way) / diagonal
        cos_old, sin_old, cos, sin = cos, sin, first / diagonal, beta_new / diagonal
        found = found + cos * left * way_new
        left = -sin * left
        way_old, way, old, now, beta = way, way_new, now, new / np.maximum(beta_new, tiny), beta_new
        if (np.abs(left) <= enough * size).all():
            break
    return found


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], d: int, k: int, steps: int = 4, most: int = 60, rounds: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, which ``product`` multiplies with columns, and unit eigenvectors.

    Ends when every residual has come down to the rounding errors of a product. ``steps`` bounds
    the products of one correction, ``most`` the columns of the search space.
    """
    space = _orthonormal(np.random.default_rng(1).standard_normal((d, min(d, 2 * k))), np.zeros((d, 0)))
    image, least = product(space), np.inf
    stalled = 0
    for _ in range(rounds):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = space @ turn[:, :k], image @ turn[:, :k]
        rest = ritz_image - ritz * values[:k]
        size = np.linalg.norm(rest, axis=0)
        exact = 4 * np.sqrt(d) * EPS * max(values[0], 0.0)
        stalled = stalled + 1 if size.max() > least / 2 else 0
        least = min(least, size.max())
        # Rounding errors keep some residuals just above the bound; they then no longer shrink.
        if (size <= exact).all() or space.shape[1] == d or (stalled > 2 and least < 100 * exact):
            break
        if space.shape[1] + k > most:
            space, image = space @ turn[:, : 3 * k], image @ turn[:, : 3 * k]
        open_ = size > exact
        shift, off = values[:k][open_], lambda x: x - ritz @ (ritz.T @ x)
        change = _minres(lambda x: off(product(x) - x * shift), off(-rest[:, open_]), steps, 0.01)
        new = _orthonormal(change, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(space.shape[1]).standard_normal((d, 1)), space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    return values[:k], ritz / np.linalg.norm(ritz, axis=0)


def fit(table: DataFrame, col: str = "vector", k: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The ``k`` leading directions of all complete vectors of the common length, and how far they are from white.

    The second value is the largest absolute entry of the whitened vectors' covariance minus the
    identity, NaN where a direction has no variance. None if there are no vectors.
    """
    blocks = _Blocks(_of_common_length(table, col), col)
    sums = blocks.total(lambda rows: np.append(rows.sum(axis=0), len(rows)), blocks.kind)
    if sums is None:
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean, d = sums / n, len(sums)
    trace = float(blocks.total(lambda rows: np.array([np.square(rows - mean).sum()]))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def one(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ columns)

        return blocks.total(one).reshape(columns.shape) / n

    found = Whitening(n, sums, trace, *leading_eigenvectors(product, d, min(k, d)))

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ found.scaled
        return np.vstack([white.sum(axis=0), white.T @ white])

    first, second = np.split(blocks.total(moments).reshape(-1, min(k, d)) / n, [1])
    return found, float(np.abs(second - first.T @ first - np.eye(min(k, d))).max())


def whiten(table: DataFrame, found: Whitening, id_col: str, col: str = "vector") -> DataFrame:
    """For each vector that :func:`fit` took in: its id, its squared distance from the mean and its whitened coordinates.

    For whole numbers ``deviation`` is the exact sum of squares of n times the vector minus the
    sums (null beyond 64 bits); for others it is rounded.
    """
    mean, n, sums, scaled = found.sums / found.n, found.n, found.sums, found.scaled

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in (part.slice(i, BLOCK_ROWS) for i in range(0, len(part), BLOCK_ROWS)):
                rows = _matrix(some.column(1))
                off = n * rows - sums
                fits = np.square(off.astype(float)).sum(axis=1) < 2.0**63
                white = (rows - mean) @ scaled
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(np.where(fits, np.square(off).sum(axis=1), 0).astype(np.int64), mask=~fits),
                    pa.array([[None if np.isnan(x) else x for x in row] for row in white.tolist()], pa.list_(pa.float64())),
                ], names=["id", "deviation", "whitened"])

    rows = _of_common_length(table, col).select(F.col(id_col).alias("id"), F.col(col).alias("v"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(read, schema).withColumnRenamed("id", id_col)


def whitened_rows(table: DataFrame, id_col: str, col: str = "vector", k: int = COMPONENTS) -> DataFrame:
    """One row per vector and direction: id, component (from 1), n, deviation, whitened, explained, identity_error."""
    fitted = fit(table, col, k)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    if fitted is None:
        return table.limit(0).select(id_col, *[F.lit(None).cast(kind).alias(c) for c, kind in zip(names, ("int", "long", "long", "double", "double", "double"))])
    found, error = fitted
    shares = F.array(*[F.lit(float(v / found.trace) if found.trace else None).cast("double") for v in found.values])
    rows = whiten(table, found, id_col, col).select(id_col, "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return rows.select(
        id_col, (F.col("_at") + 1).cast("int").alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(None if np.isnan(error) else error).cast("double").alias("identity_error"),
    )

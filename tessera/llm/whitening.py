"""Whitening embeddings: uncorrelated components of variance 1, strongest first.

Vectors are rounded down to multiples of 1/256, and copies count once.  Their centred
scatter matrix is as wide as a vector, and comes from sums over blocks of rows.  Its
factors are found without forming a product again, which would double the error of small
eigenvalues:  pivoted Cholesky writes the scatter as ``L L'`` and stops at its rank, and
one-sided Jacobi rotates the columns of ``L`` until they are orthogonal.  The squared norms
of the columns are then the eigenvalues, and the normalised columns are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

STEPS = 256  # per unit
GREATEST = 1 << 30  # the sums of larger entries might not fit a long
LONGS = range(-(1 << 63), 1 << 63)


def in_steps(vector: Column | str) -> Column:
    """The entries of a vector as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("long"))


def usable(vector: str) -> Column:
    """True for a vector with entries, none of them null, NaN or as large as ``GREATEST``."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < GREATEST))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & fine


def _matrix(part: pa.RecordBatch, name: str) -> np.ndarray:
    return part[name].flatten().to_numpy().reshape(len(part), -1)


def _sums(vectors: DataFrame, name: str, kind: str, of) -> np.ndarray:
    """Sum over all rows of an array of numbers that ``of`` makes of a block of vectors."""
    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(part, name)) for part in parts if len(part))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])
    parts = vectors.select(name).mapInArrow(summed, f"at long, total {kind}")
    return parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").toArrow()["total"].to_numpy()


def covariance(vectors: DataFrame, name: str, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, centred before they are multiplied; the divisor is ``count``."""
    def scatter(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred).ravel()
    return _sums(vectors, name, "double", scatter).reshape(len(mean), -1) / count


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L L'`` equal to a positive semi-definite matrix, and as many columns as its rank."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * max(np.diag(matrix).max(), 0)
    while len(columns) < len(matrix):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.empty((len(matrix), 0))


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Squared norms, falling, and directions of the columns once rotations have made them orthogonal."""
    columns = factor.T.copy()
    wide = len(columns) + len(columns) % 2
    for _ in range(sweeps):
        turned = 0.0
        # A round-robin tournament: each round turns pairs that share no column, all at once.
        seats = np.arange(wide)
        for _ in range(wide - 1):
            pairs = np.stack([seats[:wide // 2], seats[:wide // 2 - 1:-1]])
            a, b = pairs[:, (pairs < len(columns)).all(axis=0)]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            skew = np.abs(xy) / np.sqrt(xx * yy)
            turned = max(turned, skew.max(initial=0))
            half = (yy - xx) / (2 * np.where(xy == 0, 1, xy))
            tangent = np.where(xy == 0, 0, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(half, 1)))[:, None]
            cosine = 1 / np.hypot(tangent, 1)
            columns[a], columns[b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats[1:] = np.roll(seats[1:], 1)
        if turned < 1e-15 * len(columns):
            break
    norms = (columns * columns).sum(axis=1)
    order = np.argsort(-norms, kind="stable")
    return norms[order], (columns[order] / np.sqrt(norms[order])[:, None])


@dataclass(frozen=True)
class Whitening:
    """What whitening learns: the number and sums of the distinct vectors (in steps), their
    eigenvalues, components as rows, and the greatest error of the whitened covariance."""

    count: int
    sums: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float

    def project(self, block: np.ndarray) -> np.ndarray:
        return (block - self.sums / self.count) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def fit_whitening(vectors: DataFrame, name: str, components: int) -> Whitening | None:
    """Learn from a column of equally long arrays of longs; None without any."""
    path = scratch_path(vectors.sparkSession, "whitening")
    vectors.select(name).distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    count = distinct.count()
    if not count:
        return None
    sums = _sums(distinct, name, "long", lambda block: block.sum(axis=0))
    whole = covariance(distinct, name, count, sums / count)
    values, directions = one_sided_jacobi(pivoted_cholesky(whole))
    fitted = Whitening(count, sums, float(np.trace(whole)), values[:components], directions[:components], 0.0)
    if not len(fitted.eigenvalues):
        return fitted
    mean = _sums(distinct, name, "double", lambda block: fitted.project(block).sum(axis=0)) / count

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = fitted.project(block) - mean
        return (centred.T @ centred).ravel()
    white = _sums(distinct, name, "double", scatter).reshape(len(mean), -1) / count
    return Whitening(count, sums, fitted.trace, fitted.eigenvalues, fitted.components, float(np.abs(white - np.eye(len(white))).max()))


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """The strongest components of every vector: one row per input row and component.

    Returns ``key``, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean in steps, times ``n`` squared, exact; null
    where it doesn't fit a long), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (greatest difference of the whitened covariance from the identity).

    Rows whose vector is null, empty, or has entries that are null, NaN, infinite or beyond
    ``GREATEST`` are left out.  So are vectors of another length than most (of equally
    frequent lengths, the greatest counts).  Copies get
    equal results.  Components without any variance don't exist, so equal vectors alone
    give no rows.  Other columns are left out.
    """
    stepped = rows.where(usable(vector)).select(F.col(key).alias("key"), in_steps(vector).alias("steps"))
    sizes = stepped.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    stepped = stepped.where(F.size("steps") == (sizes["size"] if sizes else 0))
    fitted = fit_whitening(stepped, "steps", components)
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    numbers = len(fitted.eigenvalues)
    square, largest = sum(int(s) ** 2 for s in fitted.sums), max(int(np.abs(fitted.sums).max()), GREATEST * STEPS)

    def projected(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not len(part):
                continue
            block = _matrix(part, "steps")
            whole = block if len(block.T) * int(np.abs(block).max()) * largest < 1 << 63 else block.astype(object)
            own, common = (whole * whole).sum(axis=1).astype(object), (whole @ fitted.sums).astype(object)
            deviation = [x if x in LONGS else None for x in fitted.count ** 2 * own - 2 * fitted.count * common + square]
            yield pa.RecordBatch.from_arrays([
                part["key"].take(pa.array(np.repeat(np.arange(len(part)), numbers))),
                pa.array(np.tile(np.arange(1, numbers + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(part) * numbers, fitted.count)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(part)), numbers))),
                pa.array(fitted.project(block).ravel()),
                pa.array(np.tile(fitted.eigenvalues / fitted.trace if numbers else np.empty(0), len(part))),
                pa.array(np.full(len(part) * numbers, fitted.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return stepped.mapInArrow(projected, schema)

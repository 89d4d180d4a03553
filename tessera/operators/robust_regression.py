"""Linear regression that gross label errors barely move.

The loss of a residual ``r`` is ``r^2 / 2`` up to a width and grows linearly beyond it, so a
wrong label pulls with the same force however wrong it is.  The loss is quadratic between
the places where residuals cross the width, and Newton steps end at its exact minimum.
Each step is one distributed pass that tries several step lengths at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.regression import DEPENDENT, MERGING_TASKS, moments

# Step lengths tried in each pass.
STEPS = 0.25 ** np.arange(16)
# Weight of the squared weights in the loss: picks the smallest of several best fits.
RIDGE = 1e-9
MAX_PASSES = 100


def _summed(measure, width: int):
    """mapInArrow body: the sum of ``measure`` over the batches of a task."""
    def total(parts):
        sums = np.zeros(width)
        for part in parts:
            if len(part):
                sums += measure(part["row"].flatten().to_numpy().reshape(len(part), -1))
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["row"])
    return total


def huber_weights(df: DataFrame, features: str, label: str, dim: int, width: float) -> list[float]:
    """Weights without an intercept that minimize the loss over ``df``, which is read once a step.

    Of several best weights these are the smallest; without samples, all are 0.
    """
    found = moments(df, features, label, dim)
    _, strengths, directions = np.linalg.svd(found.triangle[:-1, :-1])
    kept = strengths > DEPENDENT * strengths[0]
    if not found.n or not strengths[0]:
        return [0.0] * dim
    # In these coordinates the features are uncorrelated and of equal strength.
    basis = directions[kept].T / strengths[kept] * np.sqrt(found.n)
    ridge = RIDGE * (strengths[kept].min() / strengths[kept]) ** 2
    size = basis.shape[1]
    rows = df.select(F.concat(F.col(features).cast("array<double>"), F.array(F.col(label).cast("double"))).alias("row"))

    def evaluate(points: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """Loss, gradient and curvature at each point."""
        def measure(samples):
            x, out = samples[:, :-1] @ basis, []
            for point in points:
                r = samples[:, -1] - x @ point
                pull, inner = np.clip(r, -width, width), x[np.abs(r) <= width]
                out += [[float(pull @ (r - pull / 2))], -(pull @ x), (inner.T @ inner).ravel()]
            return np.concatenate(out)
        total = lambda batch: batch.sum(axis=0)
        length = len(points) * (1 + size + size * size)
        parts = rows.mapInArrow(_summed(measure, length), "row array<double>").repartition(MERGING_TASKS)
        sums = np.sum([r["row"] for r in parts.mapInArrow(_summed(total, length), "row array<double>").collect()], axis=0) / found.n
        return [(s[0] + ridge @ (p * p) / 2, s[1:1 + size] + ridge * p, s[1 + size:].reshape(size, size) + np.diag(ridge))
                for s, p in zip(sums.reshape(len(points), -1), points)]

    at = np.linalg.lstsq(basis, -found.solve(np.zeros(dim)), rcond=None)[0]
    _, gradient, curvature = evaluate(at[None])[0]
    for _ in range(MAX_PASSES):
        step = np.linalg.solve(curvature, -gradient)
        if np.abs(step).max() <= 1e-7 * (1 + np.abs(at).max()):  # the last piece of the loss: the step is exact
            return (basis @ (at + step)).tolist()
        points = at + STEPS[:, None] * step
        tried = evaluate(points)
        best = min(range(len(tried)), key=lambda i: tried[i][0])
        at, (_, gradient, curvature) = points[best], tried[best]
    raise ArithmeticError(f"no minimum found in {MAX_PASSES} passes")

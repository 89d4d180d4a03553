"""No-intercept linear regression: validation, moments, trainers, scoring, persistence.

Both trainers need only the sample moments: the triangle ``R`` of ``[X y] = Q R``, gathered in
one distributed pass that never squares the features:

* gradient descent: ``w <- w - lr * (X^T X w - X^T y) / n``, the full-batch mean
  squared-loss gradient (no factor 2), from ``w = 0``;
* damped pseudo-inverse updates: ``w <- w - lr * pinv(X) (X w - y)``, from all ones.

So a run of any length costs one pass over the samples instead of one per
update.  Errors of given weights are always computed exactly, row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import all_finite, dot_literal, element, entries, is_finite
from tessera.session import checkpointed


# -- validation -----------------------------------------------------------------

def sample_issue(features: str, label: str, dim: int) -> Column:
    """First reason a sample is unusable, or null: null_features, wrong_length,
    nan_feature (NaN or infinite), null_target, nan_target."""
    f = F.col(features)
    y = F.col(label)
    finite = all_finite(f, dim)
    return (F.when(f.isNull(), F.lit("null_features"))
            .when(F.size(f) != dim, F.lit("wrong_length"))
            .when(~finite, F.lit("nan_feature"))
            .when(y.isNull(), F.lit("null_target"))
            .when(~is_finite(y.cast("double")), F.lit("nan_target")))


def usable(df: DataFrame, features: str, label: str, dim: int) -> DataFrame:
    return df.where(sample_issue(features, label, dim).isNull())


# -- moments and trainers ---------------------------------------------------------

# Widest feature vector whose triangle is gathered; wider ones train with distributed passes over the samples.
MAX_MOMENT_DIM = 1024
# Tasks that merge the triangles of all others before the driver merges theirs.
MERGING_TASKS = 8
# Directions in which the features vary by less than this share of the strongest count as dependent.
DEPENDENT = 1e-12


@dataclass(frozen=True)
class Moments:
    """Number of samples and the triangle ``R`` of the factorisation ``[X y] = Q R`` with orthonormal ``Q``.

    ``R`` has the products of the columns of ``[X y]`` without their squared condition, so
    weights along nearly dependent features keep their digits.
    """

    n: int
    triangle: np.ndarray  # (d + 1) x (d + 1)

    @property
    def dim(self) -> int:
        return len(self.triangle) - 1

    @cached_property
    def products(self) -> np.ndarray:
        return self.triangle.T @ self.triangle

    @property
    def gram(self) -> np.ndarray:
        return self.products[:-1, :-1]

    @property
    def xty(self) -> np.ndarray:
        return self.products[:-1, -1]

    @property
    def yty(self) -> float:
        return float(self.products[-1, -1])

    @cached_property
    def pseudo_inverse(self) -> np.ndarray:
        """``pinv(R)`` for the features' part of ``R``; dependent directions are left out."""
        return np.linalg.pinv(self.triangle[:-1, :-1], rcond=DEPENDENT)

    def solve(self, w) -> np.ndarray:
        """``pinv(X) (X w - y)``."""
        return self.pseudo_inverse @ (self.triangle[:-1, :-1] @ np.asarray(w, dtype=float) - self.triangle[:-1, -1])

    def merge(self, other: "Moments") -> "Moments":
        """Moments of the samples of both."""
        return Moments(self.n + other.n, _triangle(np.vstack([self.triangle, other.triangle])))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangle of a QR factorisation of ``rows``."""
    found = np.linalg.qr(rows, mode="r")
    return np.vstack([found, np.zeros((rows.shape[1] - len(found), rows.shape[1]))])


def _reduced(width: int):
    """mapInArrow body: the rows of one triangle for all rows of a task, and their number on the first."""
    def reduce(parts):
        triangle, n = np.zeros((0, width)), 0
        for part in parts:
            if len(part):
                rows = part["row"].flatten().to_numpy().reshape(-1, width)
                triangle = np.linalg.qr(np.vstack([triangle, rows]), mode="r")
                n += pc.sum(part["n"]).as_py()
        if len(triangle):
            lists = pa.ListArray.from_arrays(np.arange(len(triangle) + 1, dtype=np.int32) * width, triangle.ravel())
            yield pa.RecordBatch.from_arrays([lists, pa.array([n] + [0] * (len(triangle) - 1), pa.int64())], ["row", "n"])
    return reduce


def moments(df: DataFrame, features: str, label: str, dim: int) -> Moments:
    """Moments of all samples in one distributed pass.

    Each task reduces its samples to a triangle as wide as a sample.  A triangle's rows stand for
    the samples, so triangles are merged by the same step, first by a few tasks and then here.
    """
    row = F.concat(F.col(features).cast("array<double>"), F.array(F.col(label).cast("double")))
    reduce, schema = _reduced(dim + 1), "row array<double>, n long"
    parts = df.select(row.alias("row"), F.lit(1).cast("long").alias("n")).mapInArrow(reduce, schema)
    merged = parts.repartition(MERGING_TASKS).mapInArrow(reduce, schema).toArrow()
    rows = merged["row"].combine_chunks().flatten().to_numpy().reshape(-1, dim + 1)
    return Moments(pc.sum(merged["n"]).as_py() or 0, _triangle(rows) if len(rows) else np.zeros((dim + 1, dim + 1)))


def _reduced_by_group(width: int):
    """mapInArrow body: as :func:`_reduced`, with one triangle for each group."""
    def reduce(parts):
        triangles, counts = {}, {}
        for part in parts:
            rows, n = part["row"].flatten().to_numpy().reshape(-1, width), part["n"].to_numpy()
            groups = part["group"].to_numpy()
            for group in np.unique(groups).tolist():
                own = groups == group
                triangles[group] = np.linalg.qr(np.vstack([triangles.get(group, np.zeros((0, width))), rows[own]]), mode="r")
                counts[group] = counts.get(group, 0) + int(n[own].sum())
        for group, triangle in triangles.items():
            size = len(triangle)
            yield pa.RecordBatch.from_arrays([pa.array([group] * size, pa.int64()), pa.array(list(triangle), pa.list_(pa.float64())),
                                              pa.array([counts[group]] + [0] * (size - 1), pa.int64())], ["group", "row", "n"])
    return reduce


def moments_by_group(df: DataFrame, features: str, label: str, dim: int, group: Column) -> dict[int, Moments]:
    """Moments of the samples of each group, in one distributed pass.

    ``group`` is a whole number with few values, such as a month: each task keeps a triangle
    for every group that it meets, so a large group is reduced in all tasks.
    """
    row = F.concat(F.col(features).cast("array<double>"), F.array(F.col(label).cast("double")))
    reduce, schema = _reduced_by_group(dim + 1), "group long, row array<double>, n long"
    parts = df.select(group.cast("long").alias("group"), row.alias("row"), F.lit(1).cast("long").alias("n")).mapInArrow(reduce, schema)
    found: dict[int, Moments] = {}
    for merged in parts.repartition(MERGING_TASKS).mapInArrow(reduce, schema).collect():
        part = Moments(merged["n"], _triangle(np.array([merged["row"]])))
        found[merged["group"]] = found[merged["group"]].merge(part) if merged["group"] in found else part
    return found


def _partial_gradient(features: str, label: str, dim: int, weights: np.ndarray):
    """mapInPandas body: per-task sums of ``(x.w - y) x`` and the row count."""
    def partial(batches):
        total = np.zeros(dim + 1)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(float).reshape(len(pdf), dim)
            y = pdf[label].to_numpy(dtype=float)
            total[:dim] += x.T @ (x @ weights - y)
            total[dim] += len(pdf)
        yield pd.DataFrame({"slot": np.arange(dim + 1, dtype=np.int32), "value": total})
    return partial


def gradient_pass(df: DataFrame, features: str, label: str, dim: int, weights) -> np.ndarray:
    """Mean squared-loss gradient at ``weights`` in one distributed pass (for very wide data)."""
    w = np.asarray(weights, dtype=float)
    rows = df.select(features, F.col(label).cast("double").alias(label))
    parts = rows.mapInPandas(_partial_gradient(features, label, dim, w), "slot int, value double")
    sums = {r["slot"]: r["total"] for r in parts.groupBy("slot").agg(F.sum("value").alias("total")).collect()}
    n = sums.get(dim, 0.0)
    if n == 0:
        raise ValueError("no usable samples")
    return np.array([sums.get(i, 0.0) for i in range(dim)]) / n


def least_norm_step(df: DataFrame, features: str, label: str, dim: int, w, tolerance: float = 1e-12) -> np.ndarray:
    """``pinv(X) (X w - y)`` for very wide data, by conjugate gradients with one distributed pass per step.

    Starting from zero keeps the result free of directions in which the features don't vary.
    """
    products = df.withColumn(label, F.lit(0.0))
    rest = gradient_pass(df, features, label, dim, w)
    found, ahead, size = np.zeros(dim), rest, rest @ rest
    least = tolerance ** 2 * size
    for _ in range(2 * dim):
        if size <= least:
            break
        turned = gradient_pass(products, features, label, dim, ahead)
        length = size / (ahead @ turned)
        found, rest = found + length * ahead, rest - length * turned
        size, before = rest @ rest, size
        ahead = rest + size / before * ahead
    return found


def gradient(m: Moments, w) -> np.ndarray:
    """Mean squared-loss gradient ``(1/n) sum (x.w - y) x`` (no factor 2)."""
    if m.n == 0:
        raise ValueError("no usable samples")
    return (m.gram @ np.asarray(w, dtype=float) - m.xty) / m.n


def gd_path(m: Moments, rate: float, updates: int, start=None) -> list[np.ndarray]:
    """Weights after each gradient-descent update (index 0 is the start)."""
    w = np.zeros(m.dim) if start is None else np.asarray(start, dtype=float)
    path = [w]
    for _ in range(updates):
        w = w - rate * gradient(m, w)
        path.append(w)
    return path


def pinv_path(m: Moments, rate: float, updates: int, start=None) -> list[np.ndarray]:
    """Weights after each damped pseudo-inverse update (index 0 is the start).

    Above a rate of 2 every update raises the error, so training stops after the second.
    """
    if m.n == 0:
        raise ValueError("no usable samples")
    w = np.ones(m.dim) if start is None else np.asarray(start, dtype=float)
    path = [w]
    for _ in range(updates if rate <= 2 else min(updates, 2)):
        w = w - rate * m.solve(w)
        path.append(w)
    return path


def until_worse(m: Moments, path: list[np.ndarray], tolerance: float = 1e-9) -> list[np.ndarray]:
    """A training path up to the first update whose loss exceeds that of the update before it.

    Relative rises within ``tolerance`` count as rounding.
    """
    losses = [(w @ m.gram @ w - 2 * (w @ m.xty) + m.yty) / m.n for w in path]
    for i in range(2, len(path)):
        if losses[i] > losses[i - 1] * (1 + tolerance):
            return path[:i + 1]
    return path


def least_squares(m: Moments) -> np.ndarray:
    """Minimum-norm minimizer of ``sum (y - x.w)^2``: ``pinv(X) y``."""
    return -m.solve(np.zeros(m.dim))


# -- scoring ----------------------------------------------------------------------

def prediction(features: str | Column, weights) -> Column:
    """``x . w``; null when features are null or of another length, NaN if a feature is."""
    f = F.col(features) if isinstance(features, str) else features
    w = [float(v) for v in weights]
    return F.when(F.size(f) == len(w), dot_literal(f, w))


def squared_errors(features: str, label: str, weights_list) -> list[Column]:
    """``(y - x.w)^2`` for each weight vector in ``weights_list``."""
    y = F.col(label).cast("double")
    out = []
    for w in weights_list:
        r = y - prediction(features, w)
        out.append(r * r)
    return out


def mean_squared_errors(df: DataFrame, features: str, label: str, weights_list) -> tuple[int, list]:
    """Exact mean squared error of several weight vectors in one pass."""
    errs = squared_errors(features, label, weights_list)
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(e).alias(f"mse_{i}") for i, e in enumerate(errs)]).first()
    return int(row["n"]), [row[f"mse_{i}"] for i in range(len(errs))]


def sql_scorer_statement(name: str, weights) -> str:
    """``CREATE TEMPORARY FUNCTION`` text for a SQL scorer ``name(array<double>) -> double``."""
    w = [float(v) for v in weights]
    terms = " + ".join(f"get(features, {i}) * ({v!r})" for i, v in enumerate(w)) or "0.0D"
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(features ARRAY<DOUBLE>) RETURNS DOUBLE "
            f"RETURN CASE WHEN size(features) = {len(w)} THEN CAST({terms} AS DOUBLE) END")


# -- pyspark.ml estimator and model ---------------------------------------------

class _RegressionParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    learningRate = Param(Params._dummy(), "learningRate", "step size of each update",
                         typeConverter=TypeConverters.toFloat)
    numIterations = Param(Params._dummy(), "numIterations",
                          "iteration setting: gradient descent applies numIterations - 1 updates, "
                          "the pseudo-inverse solver numIterations + 1",
                          typeConverter=TypeConverters.toInt)
    solver = Param(Params._dummy(), "solver", "'gd' (gradient descent from zeros), "
                   "'pinv' (damped pseudo-inverse updates from ones) or 'exact' (least squares of smallest norm)",
                   typeConverter=TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(featuresCol="features", labelCol="target", predictionCol="prediction",
                         learningRate=1e-6, numIterations=100, solver="gd")

    def getLearningRate(self) -> float:
        return self.getOrDefault(self.learningRate)

    def getNumIterations(self) -> int:
        return self.getOrDefault(self.numIterations)

    def getSolver(self) -> str:
        return self.getOrDefault(self.solver)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setLearningRate(self, value: float):
        return self._set(learningRate=value)

    def setNumIterations(self, value: int):
        return self._set(numIterations=value)

    def setSolver(self, value: str):
        return self._set(solver=value)

    def updates(self) -> int:
        it = self.getNumIterations()
        return max(it - 1, 0) if self.getSolver() == "gd" else it + 1


class LinearRegression(Estimator, _RegressionParams, MLReadable, MLWritable):
    """Estimator for a no-intercept linear model trained from sample moments.

    Features are arrays of numbers or ML vectors; different lengths are an error.  Rows whose features are null or not finite, or
    whose label is null or not finite, are set aside (use
    :func:`sample_issue` to report them); an empty training set is an error.
    """

    def __init__(self, *, featuresCol: str = "features", labelCol: str = "target",
                 predictionCol: str = "prediction", learningRate: float = 1e-6,
                 numIterations: int = 100, solver: str = "gd"):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol,
                  learningRate=learningRate, numIterations=numIterations, solver=solver)

    def _fit(self, dataset: DataFrame) -> "LinearRegressionModel":
        f, y = self.getFeaturesCol(), self.getLabelCol()
        dataset = dataset.withColumn(f, entries(dataset, f))
        dims = dataset.where(F.col(f).isNotNull()).agg(F.min(F.size(f)), F.max(F.size(f))).first()
        if dims[0] is None:
            raise ValueError("no samples with features")
        if dims[0] != dims[1]:
            raise ValueError(f"feature vectors have from {dims[0]} to {dims[1]} entries; keep those of one length")
        dim = int(dims[1])
        train = usable(dataset, f, y, dim)
        if dim > MAX_MOMENT_DIM:
            train = checkpointed(train.select(f, y))
            rate, w = self.getLearningRate(), np.zeros(dim)
            if self.getSolver() == "exact":
                w = -least_norm_step(train, f, y, dim, w)
            elif self.getSolver() == "pinv":
                # Every update shrinks what is left of the same step.
                updates = self.updates() if rate <= 2 else min(self.updates(), 2)
                w = np.ones(dim) - (1 - (1 - rate) ** updates) * least_norm_step(train, f, y, dim, np.ones(dim))
            for _ in range(self.updates() if self.getSolver() == "gd" else 0):
                w = w - rate * gradient_pass(train, f, y, dim, w)
            return self._copyValues(LinearRegressionModel(coefficients=[float(v) for v in w]))
        m = moments(train, f, y, dim)
        if m.n == 0:
            raise ValueError("no usable samples")
        if self.getSolver() == "gd":
            w = gd_path(m, self.getLearningRate(), self.updates())[-1]
        elif self.getSolver() == "pinv":
            w = pinv_path(m, self.getLearningRate(), self.updates())[-1]
        elif self.getSolver() == "exact":
            w = least_squares(m)
        else:
            raise ValueError(f"unknown solver {self.getSolver()!r}")
        model = LinearRegressionModel(coefficients=[float(v) for v in w])
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class LinearRegressionModel(Model, _RegressionParams, MLReadable, MLWritable):
    """Scores ``x . w`` into the prediction column; no intercept."""

    def __init__(self, coefficients=None):
        super().__init__()
        self._coefficients = [float(v) for v in (coefficients or [])]

    @property
    def coefficients(self) -> list[float]:
        return list(self._coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), prediction(entries(dataset, self.getFeaturesCol()), self._coefficients))

    def register_sql_function(self, spark: SparkSession, name: str) -> None:
        """Make the scorer callable from SQL as ``name(features)``."""
        spark.sql(sql_scorer_statement(name, self._coefficients))

    def copy(self, extra=None):
        that = super().copy(extra)
        that._coefficients = list(self._coefficients)
        return that

    def write(self) -> MLWriter:
        return _CoefficientsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CoefficientsReader(cls)


class _CoefficientsWriter(MLWriter):
    """Params as metadata, coefficients as one Parquet row under ``data/``."""

    def __init__(self, instance: LinearRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        data = self.sparkSession.createDataFrame([(self.instance.coefficients,)], "coefficients array<double>")
        data.coalesce(1).write.parquet(f"{path}/data")


class _CoefficientsReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> LinearRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model = self.cls(coefficients=list(row["coefficients"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model

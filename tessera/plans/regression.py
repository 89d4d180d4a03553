"""Regression jobs over labelled samples and saved coefficient sets.

Samples are de-duplicated by ``sample_id`` (repeats are copies) and the
unusable ones are set aside with a reason.  Training gathers the sample
moments in one pass; the update loops run on ``d x d`` numbers.  Errors of
given weights are exact row-by-row aggregations; several weight vectors are
evaluated in the same pass.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_month
from tessera.operators import regression as L
from tessera.operators.robust_regression import huber_weights
from tessera.session import checkpointed, scratch_path
from tessera.sources.synthetic import regression_samples
from tessera.sources.tables import read_table

DIM = 3
FEATURES = "features"
LABEL = "target"
TRUE_WEIGHTS = (1.5, 0.3, -0.7)
EPOCH = date(1970, 1, 1)  # months are counted from here
# Saved models evaluated in one pass; more are processed in slices of this size.
MODELS_PER_PASS = 64


def distinct_samples(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """One row per sample; repeats are copies, so the split is picked before they are dropped."""
    samples = read_table(spark, root, "samples")
    if split is not None:
        samples = samples.where(F.col("split") == split)
    return samples.dropDuplicates(["sample_id"])


def usable_samples(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    return L.usable(distinct_samples(spark, root, split), FEATURES, LABEL, DIM)


def saved_weights(spark: SparkSession, root: str, model_id: str) -> list[float]:
    row = read_table(spark, root, "linreg_models").where(F.col("model_id") == model_id).select("coefficients").first()
    if row is None:
        raise KeyError(f"no saved model {model_id!r}")
    return [float(v) for v in row["coefficients"]]


def _weights_frame(spark: SparkSession, weights) -> DataFrame:
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "index int, weight double")


def train_moments(spark: SparkSession, root: str) -> L.Moments:
    return L.moments(usable_samples(spark, root, "train"), FEATURES, LABEL, DIM)


# -- jobs -------------------------------------------------------------------------

def validate_samples(spark: SparkSession, root: str) -> DataFrame:
    """``(sample_id, reason)`` quarantine; usable samples go to a clean table.

    Both tables are written to the shared folder; the quarantine is returned.
    """
    samples = distinct_samples(spark, root).withColumn("reason", L.sample_issue(FEATURES, LABEL, DIM))
    base = scratch_path(spark, "samples")
    samples.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    samples.where(F.col("reason").isNotNull()).select("sample_id", "reason").write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def fit_gd(spark: SparkSession, root: str) -> DataFrame:
    """``(index, weight)``: gradient descent, rate 1e-6, 100 iterations; model saved."""
    model = L.LinearRegression(learningRate=1e-6, numIterations=100, solver="gd").fit(usable_samples(spark, root, "train"))
    model.write().save(scratch_path(spark, "linreg_gd_model"))
    return _weights_frame(spark, model.coefficients)


def fit_gd_stable(spark: SparkSession, root: str) -> DataFrame:
    """``(index, weight)``: gradient descent at rate 1e-4 for 999 updates."""
    w = L.gd_path(train_moments(spark, root), 1e-4, 999)[-1]
    return _weights_frame(spark, w)


def fit_pinv(spark: SparkSession, root: str) -> DataFrame:
    """``(index, weight)``: 1001 damped pseudo-inverse updates at rate 0.01 from ones."""
    model = L.LinearRegression(learningRate=0.01, numIterations=1000, solver="pinv").fit(usable_samples(spark, root, "train"))
    return _weights_frame(spark, model.coefficients)


def least_squares(spark: SparkSession, root: str) -> DataFrame:
    """``(index, weight)``: minimum-norm least-squares weights (no intercept)."""
    return _weights_frame(spark, L.least_squares(train_moments(spark, root)))


def gradient(spark: SparkSession, root: str) -> DataFrame:
    """``(index, gradient)`` of saved model m02 over the training samples."""
    g = L.gradient(train_moments(spark, root), saved_weights(spark, root, "m02"))
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(g)], "index int, gradient double")


def pinv_step(spark: SparkSession, root: str) -> DataFrame:
    """``(index, weight)``: one pseudo-inverse update of saved model m01 at rate 0.5."""
    w = L.pinv_path(train_moments(spark, root), 0.5, 1, start=saved_weights(spark, root, "m01"))[-1]
    return _weights_frame(spark, w)


def mse(spark: SparkSession, root: str) -> DataFrame:
    """``(mse, n)`` of saved model m02 on the validation samples."""
    n, (err,) = L.mean_squared_errors(usable_samples(spark, root, "validation"), FEATURES, LABEL,
                                      [saved_weights(spark, root, "m02")])
    return spark.createDataFrame([(err, n)], "mse double, n bigint")


def residuals(spark: SparkSession, root: str) -> DataFrame:
    """``(sample_id, prediction, residual, sq_error)`` of model m02 on validation."""
    w = saved_weights(spark, root, "m02")
    df = usable_samples(spark, root, "validation").select("sample_id", LABEL, L.prediction(FEATURES, w).alias("prediction"))
    df = df.withColumn("residual", F.col(LABEL) - F.col("prediction"))
    return df.select("sample_id", "prediction", "residual", (F.col("residual") * F.col("residual")).alias("sq_error"))


def predict(spark: SparkSession, root: str) -> DataFrame:
    """``(sample_id, prediction)`` of saved model m04 for every distinct sample."""
    model = L.LinearRegressionModel(coefficients=saved_weights(spark, root, "m04"))
    return model.transform(distinct_samples(spark, root)).select("sample_id", "prediction")


def sql_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Model m04 registered as SQL function ``linreg_m04_score`` and applied through SQL."""
    model = L.LinearRegressionModel(coefficients=saved_weights(spark, root, "m04"))
    model.register_sql_function(spark, "linreg_m04_score")
    distinct_samples(spark, root).createOrReplaceTempView("linreg_scoring_samples")
    return spark.sql("SELECT sample_id, linreg_m04_score(features) AS prediction FROM linreg_scoring_samples")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Train by gradient descent, save, reload in a new session and score validation."""
    model = L.LinearRegression(learningRate=1e-6, numIterations=100, solver="gd").fit(usable_samples(spark, root, "train"))
    path = scratch_path(spark, "linreg_roundtrip_model")
    model.write().save(path)
    fresh = spark.newSession()
    loaded = L.LinearRegressionModel.read().session(fresh).load(path)
    if loaded.getLearningRate() != 1e-6 or loaded.getNumIterations() != 100:
        raise AssertionError("reloaded model lost its settings")
    validation = L.usable(fresh.read.parquet(f"{root.rstrip('/')}/samples.parquet")
                          .where(F.col("split") == "validation").dropDuplicates(["sample_id"]), FEATURES, LABEL, DIM)
    return loaded.transform(validation).select("sample_id", "prediction")


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """``(mse, weights, n_train, n_validation)``: pseudo-inverse fit, validation error."""
    m = train_moments(spark, root)
    w = L.pinv_path(m, 0.01, 1001)[-1]
    n_val, (err,) = L.mean_squared_errors(usable_samples(spark, root, "validation"), FEATURES, LABEL, [w])
    return spark.createDataFrame([(err, [float(v) for v in w], m.n, n_val)],
                                 "mse double, weights array<double>, n_train bigint, n_validation bigint")


def loss_trace(spark: SparkSession, root: str) -> DataFrame:
    """``(iteration, loss, weights)`` after updates 0, 100, ..., 1000 of the pseudo-inverse run.

    The eleven losses are exact training errors computed in one pass.
    """
    train = usable_samples(spark, root, "train")
    path = L.pinv_path(L.moments(train, FEATURES, LABEL, DIM), 0.01, 1001)
    marks = list(range(0, 1001, 100))
    snapshots = [path[i + 1] for i in marks]
    _, losses = L.mean_squared_errors(train, FEATURES, LABEL, snapshots)
    rows = [(i, loss, [float(v) for v in w]) for i, loss, w in zip(marks, losses, snapshots)]
    return spark.createDataFrame(rows, "iteration int, loss double, weights array<double>")


def gd_loss_trace(spark: SparkSession, root: str) -> DataFrame:
    """``(updates, loss, weights)`` every ten updates of gradient descent at the default rate."""
    train = usable_samples(spark, root, "train")
    path = L.gd_path(L.moments(train, FEATURES, LABEL, DIM), 1e-6, 99)
    marks = [*range(0, 99, 10), 99]
    _, losses = L.mean_squared_errors(train, FEATURES, LABEL, [path[i] for i in marks])
    rows = [(i, loss, [float(v) for v in path[i]]) for i, loss in zip(marks, losses)]
    return spark.createDataFrame(rows, "updates int, loss double, weights array<double>")


def pinv_early_stop(spark: SparkSession, root: str, rates=(0.001, 0.01, 2.5)) -> DataFrame:
    """``(learning_rate, updates, loss, weights)``: pseudo-inverse runs that end once their training loss rises."""
    train = usable_samples(spark, root, "train")
    m = L.moments(train, FEATURES, LABEL, DIM)
    runs = [L.until_worse(m, L.pinv_path(m, rate, 1001)) for rate in rates]
    _, losses = L.mean_squared_errors(train, FEATURES, LABEL, [run[-1] for run in runs])
    rows = [(float(rate), len(run) - 1, loss, [float(v) for v in run[-1]]) for rate, run, loss in zip(rates, runs, losses)]
    return spark.createDataFrame(rows, "learning_rate double, updates int, loss double, weights array<double>")


def rate_search(spark: SparkSession, root: str, rates=(1e-6, 1e-5, 1e-4)) -> DataFrame:
    """``(learning_rate, weights, mse)``: 99 gradient updates per rate, validation error."""
    m = train_moments(spark, root)
    fits = [L.gd_path(m, r, 99)[-1] for r in rates]
    _, errs = L.mean_squared_errors(usable_samples(spark, root, "validation"), FEATURES, LABEL, fits)
    rows = [(float(r), [float(v) for v in w], e) for r, w, e in zip(rates, fits, errs)]
    return spark.createDataFrame(rows, "learning_rate double, weights array<double>, mse double")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """``(model_id, n, mse)`` of every saved coefficient set on validation samples.

    Saved models are a small catalog; they are evaluated as literal weight
    vectors, ``MODELS_PER_PASS`` per pass over the samples.
    """
    models = read_table(spark, root, "linreg_models").select("model_id", "coefficients")
    catalog = models.orderBy("model_id").collect()
    validation = usable_samples(spark, root, "validation")
    rows = []
    for start in range(0, len(catalog), MODELS_PER_PASS):
        part = catalog[start:start + MODELS_PER_PASS]
        scorable = [r for r in part if len(r["coefficients"]) == DIM]
        n, errs = L.mean_squared_errors(validation, FEATURES, LABEL, [r["coefficients"] for r in scorable])
        err_by_id = {r["model_id"]: e for r, e in zip(scorable, errs)}
        rows += [(r["model_id"], n, err_by_id.get(r["model_id"])) for r in part]
    return spark.createDataFrame(rows, "model_id string, n bigint, mse double")


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """``(month, n_train, n_validation, mse, weights)``: each month's validation error of the fit on all earlier months.

    Samples are read once a split and reduced to one small triangle a month; the fits and their
    errors follow from these.
    """
    month = F.months_between(utc_month("recorded_at"), F.lit(EPOCH)).cast("long")
    train, validation = (L.moments_by_group(usable_samples(spark, root, split).where("recorded_at is not null"), FEATURES, LABEL, DIM, month)
                         for split in ("train", "validation"))
    rows = []
    for at, tested in sorted(validation.items()):
        earlier = [m for since, m in train.items() if since < at]
        if earlier:
            fitted = reduce(L.Moments.merge, earlier)
            weights = L.least_squares(fitted)
            errors = tested.triangle @ np.append(weights, -1.0)
            rows.append((date(1970 + at // 12, at % 12 + 1, 1), fitted.n, tested.n, float(errors @ errors) / tested.n, weights.tolist()))
    return spark.createDataFrame(rows, "month date, n_train long, n_validation long, mse double, weights array<double>")


def label_errors(spark: SparkSession, root: str, noise: float = 5.0) -> DataFrame:
    """``(sample_id, target, prediction, suspect)``: samples whose label is farther than ``noise`` from a robust fit.

    The weights come from the training split; gross errors there pull with a bounded force.
    """
    train = checkpointed(usable_samples(spark, root, "train").select(FEATURES, LABEL))
    weights = huber_weights(train, FEATURES, LABEL, DIM, noise)
    scored = usable_samples(spark, root).select("sample_id", LABEL, L.prediction(FEATURES, weights).alias("prediction"))
    return scored.withColumn("suspect", F.abs(F.col(LABEL) - F.col("prediction")) > noise)


def synthetic_samples(spark: SparkSession, root: str) -> DataFrame:
    """``(sample_id, features, target)``: as many seeded synthetic rows as distinct samples."""
    rows = read_table(spark, root, "samples").select("sample_id").distinct().count()
    return regression_samples(spark, rows, TRUE_WEIGHTS, seed=0)


def synthetic_recovery(spark: SparkSession, root: str) -> DataFrame:
    """``(weights, mse)``: pseudo-inverse fit on seed-0 synthetic data, scored on seed 1."""
    rows = read_table(spark, root, "samples").select("sample_id").distinct().count()
    train = regression_samples(spark, rows, TRUE_WEIGHTS, seed=0)
    validation = regression_samples(spark, rows, TRUE_WEIGHTS, seed=1)
    w = L.pinv_path(L.moments(train, FEATURES, LABEL, DIM), 0.01, 1001)[-1]
    _, (err,) = L.mean_squared_errors(validation, FEATURES, LABEL, [w])
    return spark.createDataFrame([([float(v) for v in w], err)], "weights array<double>, mse double")


# -- equivalent SQL (DuckDB dialect), used by the tests to check the jobs above --

_USABLE_CTE = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
u AS (
  SELECT sample_id, split, features[1] AS x0, features[2] AS x1, features[3] AS x2, target AS y FROM s
  WHERE features IS NOT NULL AND len(features) = 3
    AND coalesce(isfinite(features[1]), false) AND coalesce(isfinite(features[2]), false) AND coalesce(isfinite(features[3]), false)
    AND target IS NOT NULL AND coalesce(isfinite(target), false)
),
m AS (SELECT coefficients AS w FROM linreg_models WHERE model_id = 'm02')
"""

VALIDATE_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples)
SELECT sample_id, CASE
  WHEN features IS NULL THEN 'null_features'
  WHEN len(features) <> 3 THEN 'wrong_length'
  WHEN NOT (coalesce(isfinite(features[1]), false) AND coalesce(isfinite(features[2]), false) AND coalesce(isfinite(features[3]), false)) THEN 'nan_feature'
  WHEN target IS NULL THEN 'null_target'
  WHEN NOT isfinite(target) THEN 'nan_target' END AS reason
FROM s WHERE features IS NULL OR len(features) <> 3
  OR NOT (coalesce(isfinite(features[1]), false) AND coalesce(isfinite(features[2]), false) AND coalesce(isfinite(features[3]), false))
  OR target IS NULL OR NOT isfinite(target)
"""

MSE_SQL = _USABLE_CTE + """
SELECT avg(power(y - (x0 * w[1] + x1 * w[2] + x2 * w[3]), 2)) AS mse, count(*) AS n
FROM u, m WHERE split = 'validation'
"""

RESIDUALS_SQL = _USABLE_CTE + """
SELECT sample_id, p AS prediction, y - p AS residual, power(y - p, 2) AS sq_error
FROM (SELECT sample_id, y, x0 * w[1] + x1 * w[2] + x2 * w[3] AS p FROM u, m WHERE split = 'validation')
"""

GRADIENT_SQL = _USABLE_CTE + """
, r AS (SELECT x0, x1, x2, x0 * w[1] + x1 * w[2] + x2 * w[3] - y AS e FROM u, m WHERE split = 'train')
SELECT 0 AS index, avg(e * x0) AS gradient FROM r
UNION ALL SELECT 1, avg(e * x1) FROM r
UNION ALL SELECT 2, avg(e * x2) FROM r
"""

COMPARE_MODELS_SQL = _USABLE_CTE.replace("m AS (SELECT coefficients AS w FROM linreg_models WHERE model_id = 'm02')",
                                         "m AS (SELECT model_id, coefficients AS w FROM linreg_models)") + """
SELECT m.model_id, (SELECT count(*) FROM u WHERE split = 'validation') AS n,
       CASE WHEN len(m.w) = 3 THEN (SELECT avg(power(y - (x0 * m.w[1] + x1 * m.w[2] + x2 * m.w[3]), 2))
                                    FROM u WHERE split = 'validation') END AS mse
FROM m
"""

PREDICT_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
m AS (SELECT coefficients AS w FROM linreg_models WHERE model_id = 'm04')
SELECT sample_id,
       CASE WHEN len(features) = 3 THEN features[1] * w[1] + features[2] * w[2] + features[3] * w[3] END AS prediction
FROM s, m
"""

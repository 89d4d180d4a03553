"""Regression: hand-computed updates, brute-force agreement and persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tessera.operators import regression as L

# Made-up samples for the test.
ROWS = [(1, [1.0, 0.0, 0.0], 3.0, "x"), (2, [0.0, 1.0, 0.0], 6.0, "y"), (3, [0.0, 0.0, 1.0], -3.0, "z")]
SCHEMA = "id bigint, features array<double>, target double, unrelated string"


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_gradient_and_mse_at_zero(tiny):
    m = L.moments(tiny, "features", "target", 3)
    assert np.allclose(L.gradient(m, [0, 0, 0]), [-1, -2, 1])
    n, (mse,) = L.mean_squared_errors(tiny, "features", "target", [[0, 0, 0]])
    assert n == 3 and mse == pytest.approx(18.0)


def test_one_gradient_update(tiny):
    model = L.LinearRegression(learningRate=0.1, numIterations=2).fit(tiny)
    assert np.allclose(model.coefficients, [0.1, 0.2, -0.1])


def test_one_pinv_update(tiny):
    m = L.moments(tiny, "features", "target", 3)
    assert np.allclose(L.pinv_path(m, 0.5, 1)[-1], [2, 3.5, -1])


def test_runs_end_once_the_loss_rises(tiny):
    m = L.moments(tiny, "features", "target", 3)
    assert len(L.until_worse(m, L.pinv_path(m, 0.01, 50))) == 51
    assert len(L.until_worse(m, L.gd_path(m, 7.0, 50))) == 3


def test_prediction_fixture(spark):
    model = L.LinearRegressionModel(coefficients=[2, 0.5, -0.6])
    df = spark.createDataFrame([([-2.0, -0.6, 1.6],), ([-1.4, 0.3, 1.8],), (None,), ([1.0, 2.0],),
                                ([float("nan"), 1.0, 1.0],)], "features array<double>")
    got = [r["prediction"] for r in model.transform(df).collect()]
    assert got[0] == pytest.approx(-5.26) and got[1] == pytest.approx(-3.73)
    assert got[2] is None and got[3] is None and np.isnan(got[4])


def test_invalid_samples_are_set_aside(spark):
    rows = [(1, None, 1.0), (2, [1.0, 2.0], 1.0), (3, [1.0, float("nan"), 0.0], 1.0),
            (4, [1.0, 2.0, 3.0], None), (5, [1.0, 2.0, 3.0], float("inf")), (6, [1.0, 2.0, 3.0], 2.0),
            (7, [1.0, None, 3.0], 2.0)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>, target double")
    got = {r["id"]: r["r"] for r in df.select("id", L.sample_issue("features", "target", 3).alias("r")).collect()}
    assert got == {1: "null_features", 2: "wrong_length", 3: "nan_feature", 4: "null_target",
                   5: "nan_target", 6: None, 7: "nan_feature"}


def test_trainers_match_row_level_iteration(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 10, size=(200, 3))
    y = x @ np.array([1.5, 0.3, -0.7]) + rng.uniform(0, 1, size=200)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(200)],
                               "features array<double>, target double").repartition(5)
    w = np.zeros(3)
    for _ in range(49):
        w = w - 1e-3 * x.T @ (x @ w - y) / len(y)
    gd = L.LinearRegression(learningRate=1e-3, numIterations=50).fit(df)
    assert np.allclose(gd.coefficients, w, rtol=1e-9, atol=1e-12)
    p = np.linalg.pinv(x)
    w = np.ones(3)
    for _ in range(11):
        w = w - 0.01 * p @ (x @ w - y)
    pv = L.LinearRegression(learningRate=0.01, numIterations=10, solver="pinv").fit(df)
    assert np.allclose(pv.coefficients, w, rtol=1e-9, atol=1e-12)
    ls = L.least_squares(L.moments(df, "features", "target", 3))
    assert np.allclose(ls, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-8)


def test_model_save_load_and_pipeline(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pipe = Pipeline(stages=[L.LinearRegression(learningRate=0.1, numIterations=2)]).fit(df)
    model = pipe.stages[0]
    path = str(tmp_path / "model")
    model.write().save(path)
    loaded = L.LinearRegressionModel.load(path)
    assert loaded.coefficients == model.coefficients
    assert loaded.getLearningRate() == 0.1 and loaded.getNumIterations() == 2
    a = [r["prediction"] for r in model.transform(df).orderBy("id").collect()]
    b = [r["prediction"] for r in loaded.transform(df).orderBy("id").collect()]
    assert a == b


def test_sql_scorer_matches_transform(spark, tiny):
    model = L.LinearRegressionModel(coefficients=[2, 0.5, -0.6])
    model.register_sql_function(spark, "fixture_score")
    tiny.createOrReplaceTempView("fixture_samples")
    got = {r["id"]: r["p"] for r in spark.sql("SELECT id, fixture_score(features) AS p FROM fixture_samples").collect()}
    exp = {r["id"]: r["prediction"] for r in model.transform(tiny).collect()}
    assert got == exp


def test_synthetic_samples_are_deterministic_and_bounded(spark):
    from tessera.sources.synthetic import regression_samples
    a = regression_samples(spark, 500, (1.5, 0.3, -0.7), seed=0, partitions=3)
    b = regression_samples(spark, 500, (1.5, 0.3, -0.7), seed=0, partitions=7)
    ra = sorted((r[0], tuple(r[1]), r[2]) for r in a.collect())
    assert ra == sorted((r[0], tuple(r[1]), r[2]) for r in b.collect())
    for sid, x, t in ra:
        assert all(0 <= v < 100 for v in x)
        assert -1e-9 <= t - (1.5 * x[0] + 0.3 * x[1] - 0.7 * x[2]) < 5 + 1e-9
    assert a.select("sample_id").distinct().count() == 500
    assert a.agg(F.min("sample_id"), F.max("sample_id")).first() == (0, 499)


def test_wide_moments_match_native_and_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 20))
    y = x @ rng.normal(size=20) + rng.normal(size=300)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(300)],
                               "features array<double>, target double").repartition(4)
    m = L.moments(df, "features", "target", 20)
    assert m.n == 300
    assert np.allclose(m.gram, x.T @ x) and np.allclose(m.xty, x.T @ y) and np.isclose(m.yty, y @ y)
    narrow = L.moments(df.select(F.slice("features", 1, 3).alias("features"), "target"), "features", "target", 3)
    assert np.allclose(narrow.gram, x[:, :3].T @ x[:, :3])
    model = L.LinearRegression(learningRate=0.5, numIterations=200, solver="pinv").fit(df)
    assert np.allclose(model.coefficients, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)


def test_per_update_gradient_passes_match_moments(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 1, size=(120, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0])
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(120)],
                               "features array<double>, target double")
    assert np.allclose(L.gradient_pass(df, "features", "target", 5, np.ones(5)),
                       x.T @ (x @ np.ones(5) - y) / 120)
    expected = L.LinearRegression(learningRate=0.5, numIterations=6).fit(df).coefficients
    monkeypatch.setattr(L, "MAX_MOMENT_DIM", 4)
    per_step = L.LinearRegression(learningRate=0.5, numIterations=6).fit(df).coefficients
    assert np.allclose(per_step, expected, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("partitions", [1, 6])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dependent_features_get_the_weights_of_least_norm(spark, seed, partitions):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 100, size=(100_000, 3))
    x[:, 2] = 0.7 * x[:, 0] + 1.3 * x[:, 1]
    y = x @ np.array([1.5, 0.3, -0.7]) + rng.uniform(0, 5, size=len(x))
    columns = spark.createDataFrame(pd.DataFrame(np.column_stack([x, y]), columns=["a", "b", "c", "target"]))
    df = columns.select(F.array("a", "b", "c").alias("features"), "target").repartition(partitions)
    m = L.moments(df, "features", "target", 3)
    exact = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(L.least_squares(m), exact, atol=1e-8)
    # The part of the first weights that the features can't see stays.
    seen = np.linalg.pinv(x[:1000], rcond=1e-12) @ x[:1000]
    expected = exact + (np.eye(3) - seen) @ np.ones(3) + 0.99 ** 1001 * (seen @ np.ones(3) - exact)
    assert np.allclose(L.pinv_path(m, 0.01, 1001)[-1], expected, atol=1e-8)


def test_pseudo_inverse_updates_take_any_number_of_features(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(250, 3000))
    y = rng.normal(size=250)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "features array<double>, target double").repartition(4)
    model = L.LinearRegression(learningRate=0.5, numIterations=60, solver="pinv").fit(df)
    expected = np.ones(3000) - np.linalg.lstsq(x, x @ np.ones(3000) - y, rcond=None)[0]
    assert np.allclose(model.coefficients, expected, atol=1e-8)

"""Inputs that must neither be dropped nor hidden; the rows are made up for the tests."""

import math

import pytest

from tessera.functions.vectors import dot_literal
from tessera.operators.regression import LinearRegression


def test_features_of_mixed_lengths_are_an_error(spark):
    rows = [([1.0, 2.0], 3.0)] * 5 + [([1.0, 2.0, 3.0], 6.0)]
    with pytest.raises(ValueError, match="from 2 to 3 entries"):
        LinearRegression().fit(spark.createDataFrame(rows, "features array<double>, target double"))


@pytest.mark.parametrize("width", [3, 200])
def test_zero_weight_does_not_hide_a_nan_feature(spark, width):
    rows = spark.createDataFrame([([math.nan] + [1.0] * (width - 1),)], "v array<double>")
    assert math.isnan(rows.select(dot_literal("v", [0.0] + [1.0] * (width - 1))).first()[0])

"""Correlations of many features against the plain matrix and against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.correlation import pair_correlations
from ledgerlens.operators.credit import RISK_FEATURES, correlation_matrix
from ledgerlens.sources.tables import APPLICATIONS, read_raw


def by_pair(df):
    return {(r.feature, r.other): (r.n_rows, r.correlation) for r in df.collect()}


def test_equals_the_plain_matrix(spark, sf001):
    apps = read_raw(spark, sf001, APPLICATIONS)
    matrix = {r.feature: r for r in correlation_matrix(apps).collect()}
    found = by_pair(pair_correlations(apps.repartition(7), RISK_FEATURES))
    assert len(found) == 10
    for (a, b), (_, r) in found.items():
        assert r == pytest.approx(matrix[a][b], rel=1e-9)


def test_three_hundred_features_with_gaps(spark):
    pick = np.random.default_rng(4)
    x = pick.normal(size=(500, 300)) @ np.diag(pick.uniform(0.1, 1e3, 300)) + pick.uniform(-1e6, 1e6, 300)
    x[:, 1] += x[:, 0]
    x[pick.random(x.shape) < 0.2] = np.nan
    frame = pd.DataFrame(x, columns=[f"f{i}" for i in range(300)])
    found = by_pair(pair_correlations(spark.createDataFrame(frame).repartition(5), list(frame.columns)))
    want, there = frame.corr().to_numpy(), frame.notna().to_numpy().astype(int)
    assert len(found) == 300 * 299 // 2
    for (a, b), (n, r) in found.items():
        i, j = int(a[1:]), int(b[1:])
        assert n == there[:, i] @ there[:, j]
        assert r == pytest.approx(want[i, j], abs=1e-8)


def test_undefined_pairs(spark):
    rows = [(1.0, 0.1, None, float("nan"), 1), (2.0, 0.1, None, 5.0, 2), (4.0, 0.1, 3.0, None, 3)]
    df = spark.createDataFrame(rows, "a double, same double, once double, gaps double, part int").repartition(3)
    found = by_pair(pair_correlations(df, ["a", "same", "once", "gaps", "part"]))
    assert found["a", "same"] == (3, None) and found["a", "once"] == (1, None) and found["once", "gaps"] == (0, None)
    assert found["a", "part"] == (3, pytest.approx(0.9819805060619657))
    assert by_pair(pair_correlations(df.where("once = 0"), ["a", "part"])) == {}
    assert by_pair(pair_correlations(df.select("a", F.expr("NULLIF(part, part)").alias("none")), ["a", "none"])) == {("a", "none"): (0, None)}
    assert pair_correlations(df, ["a"]).count() == 0

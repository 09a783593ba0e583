"""Evaluation operators on a hand-written scored table with known answers."""

import pytest

from homescope.operators import evaluation

# Made-up (actual, predicted) pairs.
SCORED = [(100000.0, 110000.0), (200000.0, 180000.0), (300000.0, 300000.0),
          (500000.0, 550000.0), (600000.0, 570000.0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(a, p, "test") for a, p in SCORED], "actual double, predicted double, split string")


def test_regression_metrics(scored):
    r = evaluation.regression_metrics(scored).first()
    assert r["mse"] == pytest.approx(780_000_000)
    assert r["mae"] == pytest.approx(22_000)
    assert r["r2"] == pytest.approx(0.977326, abs=1e-6)


def test_mape(scored):
    assert evaluation.mape(scored).first()["mape"] == pytest.approx(7.0)


def test_error_summary(scored):
    r = evaluation.error_summary(scored).first()
    assert r["bias"] == pytest.approx(2000)
    assert r["median_abs_error"] == pytest.approx(20000)
    assert r["p95_abs_error"] == pytest.approx(46000)
    assert r["max_abs_error"] == pytest.approx(50000)
    assert r["mape"] == pytest.approx(7.0)


def test_error_by_price_range(scored):
    got = {r["price_range"]: (r["mape"], r["n"]) for r in evaluation.error_by_price_range(scored).collect()}
    assert got == {"Low": (pytest.approx(10), 2), "Med-Low": (pytest.approx(0), 1),
                   "Med-High": (pytest.approx(10), 1), "High": (pytest.approx(5), 1)}


def test_constant_group_is_medium_and_zero_variance_r2_is_null(spark):
    df = spark.createDataFrame([(5.0, 4.0, "test"), (5.0, 6.0, "test")], "actual double, predicted double, split string")
    assert {r["price_range"] for r in evaluation.price_range_bins(df).collect()} == {"Medium"}
    assert evaluation.regression_metrics(df).first()["r2"] is None


def test_zero_actual_is_skipped(spark):
    df = spark.createDataFrame([(0.0, 4.0), (10.0, 11.0)], "actual double, predicted double")
    m = evaluation.mape(df).first()
    assert (m["mape"], m["n_used"], m["n_skipped"]) == (pytest.approx(10.0), 1, 1)
    assert evaluation.residuals(df).where("actual = 0").first()["pct_error"] is None


def test_correlation_matches_pandas_pairwise(spark):
    import numpy as np
    import pandas as pd

    from homescope.operators import profiling

    rng = np.random.default_rng(3)
    n = 300
    frame = pd.DataFrame({
        "price": rng.normal(5e5, 1e5, n), "beds": rng.integers(1, 6, n).astype(float),
        "sqft": rng.normal(2000, 400, n), "days_on_market": np.full(n, 7.0),
    })
    frame.loc[rng.choice(n, 40, replace=False), "sqft"] = np.nan
    frame.loc[rng.choice(n, 25, replace=False), "beds"] = np.nan
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None))
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profiling.correlation_matrix(df, list(frame.columns)).collect()}
    expected = frame.corr(min_periods=2)
    for (a, b), v in got.items():
        e = expected.loc[a, b]
        if a == "days_on_market" or b == "days_on_market":
            assert v is None
        else:
            assert v == pytest.approx(e, abs=1e-9)
            assert got[(b, a)] == v

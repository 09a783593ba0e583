"""Exact distributed order statistics against numpy on data with many ties."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homescope.operators.quantiles import exact_quantiles, key_ranks, quantile_table

FRACTIONS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]


def _np_quantile(values, f):
    return float(np.quantile(np.array(values, dtype=float), f, method="linear"))


def test_whole_frame_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 400), rng.normal(0, 1e6, 300), [5.0] * 300, [1e-300, -1e300, 1e300]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    for f, q in zip(FRACTIONS, exact_quantiles(df, "v", FRACTIONS)):
        assert q == pytest.approx(_np_quantile(values, f), rel=1e-12, abs=1e-9)
    assert exact_quantiles(df.where("v IS NULL"), "v", [0.5]) is None


def test_grouped_and_null_groups(spark):
    rows = [("a", float(i)) for i in range(11)] + [("b", 3.0), ("b", 3.0), ("b", None)] + [(None, 1.0), (None, 9.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    res = {r["g"]: (r["n"], r["quantiles"]) for r in quantile_table(df, "v", [0.5, 0.95], by=("g",)).collect()}
    assert res == {"a": (11, [5.0, pytest.approx(9.5)]), "b": (2, [3.0, 3.0]), None: (2, [5.0, pytest.approx(8.6)])}


def test_many_groups_and_a_hot_one(spark):
    small = spark.range(360_000).selectExpr("id % 120000 AS g", "double(id div 120000) AS v")
    hot = spark.range(200_000).selectExpr("-1 AS g", "double(id * 7 % 200000) AS v")
    res = quantile_table(small.unionAll(hot), "v", [0.5, 0.9], by=("g",))
    assert res.where("g >= 0 AND n = 3 AND quantiles[0] = 1 AND abs(quantiles[1] - 1.8) < 1e-12").count() == 120_000
    (rest,) = res.where("g < 0").collect()
    assert (rest["n"], rest["quantiles"]) == (200_000, [99_999.5, pytest.approx(179_999.1)])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(-5, 5) | st.floats(-1e9, 1e9, allow_nan=False), min_size=1, max_size=60),
       st.floats(0, 1))
def test_property_against_numpy(spark, values, f):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert exact_quantiles(df, "v", [f])[0] == pytest.approx(_np_quantile(values, f), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("buckets,limit", [(4096, 200_000), (4, 3), (2, 1)])
def test_key_ranks_report_keys_below(spark, buckets, limit):
    rng = np.random.default_rng(2)
    keys = {"a": sorted([1, 2, 2, 2, 3, 9, *map(int, rng.integers(0, 1 << 60, 200))]), None: [5] * 40, "b": [0, (1 << 60) - 1]}
    rows = [(g, k) for g, ks in keys.items() for k in ks]
    wanted = {("a",): [0, 2, 4, 5, 100, 205], (None,): [0, 39], ("b",): [1]}
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    found = key_ranks(df, "k", wanted, {(g,): len(ks) for g, ks in keys.items()}, (1 << 60) - 1, ("g",), buckets, limit)
    assert found == {(g, r): (keys[g[0]][r], sum(k < keys[g[0]][r] for k in keys[g[0]])) for g, rs in wanted.items() for r in rs}

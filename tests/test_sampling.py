"""Split and fold invariants: exact quotas, disjoint, complete, partition-independent."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homescope.operators import sampling


def _rows(n, copies=()):
    rows = [(1000 + i, float((i * 37) % 101)) for i in range(n)]
    rows += [rows[i] for i in copies]
    return rows


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 5, 1: 5, 2: 5}, 4) == {0: 2, 1: 1, 2: 1}
    assert sampling.largest_remainder_quotas({0: 10, 1: 30}, 8) == {0: 2, 1: 6}
    q = sampling.largest_remainder_quotas({0: 1, 1: 1, 2: 1, 3: 1, 4: 3}, 2)
    assert sum(q.values()) == 2 and q[4] == 1 and q[0] == 1


def test_split_counts_exact_and_stable(spark):
    df = spark.createDataFrame(_rows(503, copies=(3, 3, 40)), "listing_id long, price double")
    binned = sampling.quantile_bins(df)
    n = binned.count()
    split = sampling.stratified_split(binned)
    got = split.groupBy("price_bin", "split").count().collect()
    sizes = {r["price_bin"]: 0 for r in got}
    tests = {}
    for r in got:
        sizes[r["price_bin"]] += r["count"]
        if r["split"] == "test":
            tests[r["price_bin"]] = r["count"]
    t = math.ceil(0.2 * n)
    assert sum(tests.values()) == t
    assert tests == sampling.largest_remainder_quotas(sizes, t)
    assert split.count() == n
    again = sampling.stratified_split(binned.repartition(11)).select("listing_id", "split")
    a = sorted(map(tuple, split.select("listing_id", "split").collect()))
    assert a == sorted(map(tuple, again.collect()))


def test_single_bin_is_unstratified(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(17)], "listing_id long, price double")
    split = sampling.stratified_split(sampling.quantile_bins(df))
    assert split.where("split = 'test'").count() == math.ceil(0.2 * 17)


def test_folds_sizes_and_ties(spark):
    df = spark.createDataFrame(_rows(97, copies=(5, 5, 5, 9)), "listing_id long, price double")
    m = df.count()
    k = sampling.evaluation_fold_count(m)
    folds = sampling.assign_folds(df, k)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == sampling.fold_sizes(m, k)
    assert folds.count() == m
    assert folds.where(F.col("fold").isNull()).count() == 0


@pytest.mark.parametrize("m,evaluation,tuning", [(9, 2, 2), (10, 3, 2), (20, 4, 3), (49, 5, 4),
                                                 (50, 5, 4), (60, 5, 5), (99, 5, 5), (100, 5, 5)])
def test_fold_counts(m, evaluation, tuning):
    assert sampling.evaluation_fold_count(m) == evaluation
    assert sampling.tuning_fold_count(m) == tuning


def test_bins_merge_equal_edges(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 60 else float(i)) for i in range(100)], "listing_id long, price double")
    edges, q = sampling.quantile_bin_edges(df)
    assert q == 5 and len(edges) == len(set(edges))
    binned = sampling.quantile_bins(df)
    assert binned.where("price = 1.0").select("price_bin").distinct().collect()[0][0] == 0


def test_hot_copies_split_exactly(spark):
    # Made-up table where one listing's copies are a third of all rows.
    rows = [(i, float(i % 50)) for i in range(200)] + [(7, 7.0)] * 100
    df = spark.createDataFrame(rows, "listing_id long, price double").repartition(5)
    from homescope.operators.copies import spread_copies
    spread = spread_copies(df, chunk=16, num_partitions=4)
    copies = sorted(r["_copy"] for r in spread.where("listing_id = 7").collect())
    assert copies == list(range(101))
    k = 3
    folds = sampling.assign_folds(df, k)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == sampling.fold_sizes(300, k)
    split = sampling.stratified_split(sampling.quantile_bins(df))
    assert split.where("split = 'test'").count() == 60


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=20, max_size=80))
def test_bins_match_pandas_cut_at_exact_edges(spark, prices):
    import pandas as pd

    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(prices)], "listing_id long, price double")
    got = {r["listing_id"]: r["price_bin"] for r in sampling.quantile_bins(df).collect()}
    from fractions import Fraction

    q = sampling.quantile_bin_count(len(prices))
    values = sorted(prices)

    def quantile(f):
        h = f * (len(values) - 1)
        lo = int(h)
        hi = min(lo + 1, len(values) - 1)
        return float(values[lo] + (h - lo) * (values[hi] - values[lo]))

    # Edges at exact fractions i / q (pandas' own qcut rounds i / q * 100 first).
    edges = sorted({quantile(Fraction(i, q)) for i in range(q + 1)})
    if len(edges) < 2:
        expected = [0] * len(prices)
    else:
        cut = pd.cut(pd.Series(prices, dtype=float), bins=edges, labels=False, include_lowest=True)
        expected = [int(v) for v in cut]
    assert [got[i] for i in range(len(prices))] == expected


def test_split_selects_lowest_keys_brute_force(spark):
    import hashlib

    # Made-up rows: 120 listings, one of them repeated 40 times.
    rows = [(i, float((i * 7) % 23)) for i in range(120)] + [(55, float((55 * 7) % 23))] * 40
    df = spark.createDataFrame(rows, "listing_id long, price double").repartition(6)
    binned = sampling.quantile_bins(df)
    got = sorted((r["listing_id"], r["split"]) for r in sampling.stratified_split(binned).collect())

    bins = {r["listing_id"]: r["price_bin"] for r in binned.select("listing_id", "price_bin").distinct().collect()}
    sizes = {}
    for lid, _ in rows:
        sizes[bins[lid]] = sizes.get(bins[lid], 0) + 1
    quotas = sampling.largest_remainder_quotas(sizes, math.ceil(0.2 * len(rows)))

    def key(lid):
        return int(hashlib.md5(f"42:split:{lid}".encode()).hexdigest()[:15], 16)

    expected = []
    for b, quota in quotas.items():
        members = sorted((key(lid), lid) for lid, _ in rows if bins[lid] == b)
        expected += [(lid, "test" if i < quota else "train") for i, (_, lid) in enumerate(members)]
    assert got == sorted(expected)


def test_folds_follow_key_order_brute_force(spark):
    import hashlib

    # Made-up training rows with one listing repeated.
    rows = [(i, 1.0) for i in range(53)] + [(9, 1.0)] * 6
    df = spark.createDataFrame(rows, "listing_id long, price double").repartition(4)
    k = 4
    got = sorted((r["listing_id"], r["fold"]) for r in sampling.assign_folds(df, k).collect())

    def key(lid):
        return int(hashlib.md5(f"42:fold:{lid}".encode()).hexdigest()[:15], 16)

    order = sorted((key(lid), lid) for lid, _ in rows)
    sizes = sampling.fold_sizes(len(rows), k)
    bounds = [sum(sizes[:j]) for j in range(k + 1)]
    expected = [(lid, next(j for j in range(k) if bounds[j] <= r < bounds[j + 1]))
                for r, (_, lid) in enumerate(order)]
    assert got == sorted(expected)

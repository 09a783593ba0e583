"""The search with shared trees: single splits by brute force, forests against Spark ML, tie order."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from homescope.operators import forest, training
from homescope.operators.forest_search import bin_features, fold_errors, tree_predictions
from homescope.operators.training import ForestParams


class EveryRowOnce(np.random.Generator):
    """Draws each row exactly once, so that a tree's splits can be recomputed."""

    def __init__(self):
        super().__init__(np.random.PCG64(0))

    def poisson(self, lam, size):
        return np.ones(size, int)


@pytest.mark.parametrize("min_leaf", [1, 7])
def test_first_split_is_the_best_one(min_leaf):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (60, 4)).astype(float)
    y = x[:, 2] * 3 + rng.normal(size=60)
    bins = bin_features(x, 32)
    whole, split = tree_predictions(bins, y, bins, EveryRowOnce(), 4, min_leaf, [0, 1])
    errors = []
    for k in range(4):
        for edge in np.unique(bins[:, k]):
            left = bins[:, k] <= edge
            if min(left.sum(), (~left).sum()) >= min_leaf:
                errors.append((np.where(left, y[left].mean(), y[~left].mean()) - y).var())
    assert whole == pytest.approx(np.full(60, y.mean()))
    assert ((split - y) ** 2).mean() == pytest.approx(min(errors))


def test_a_full_tree_knows_its_rows():
    x = np.arange(40.0)[:, None]
    y = np.random.default_rng(1).normal(size=40)
    bins = bin_features(x, 64)
    assert tree_predictions(bins, y, bins, EveryRowOnce(), 1, 1, [30])[0] == pytest.approx(y)
    assert tree_predictions(bins, np.full(40, 2.5), bins, EveryRowOnce(), 1, 1, [5])[0] == pytest.approx(np.full(40, 2.5))


@pytest.mark.parametrize("max_features", [2, 5])
def test_small_nodes_split_like_large_ones(monkeypatch, max_features):
    """Levels of many small nodes are summed in another way, with the same tree as a result."""
    rng = np.random.default_rng(2)
    bins, weight = rng.integers(0, 32, (3000, 5)).astype(np.uint8), rng.integers(1, 4, 3000).astype(float)
    total = weight * rng.integers(-1000, 1000, 3000)
    dense = forest.grow_tree(bins, weight, total, np.random.default_rng(1), max_features, 1, 30)
    monkeypatch.setattr(forest, "CELLS", 0)
    sparse = forest.grow_tree(bins, weight, total, np.random.default_rng(1), max_features, 1, 30)
    assert len(dense["value"]) > 4000
    for name in dense:
        assert np.array_equal(dense[name], sparse[name])


def test_a_deep_tree_needs_no_room_for_empty_bins():
    rng = np.random.default_rng(2)
    bins, weight = rng.integers(0, 32, (60_000, 5)).astype(np.uint8), np.ones(60_000)
    tracemalloc.start()
    forest.grow_tree(bins, weight, rng.normal(size=60_000), rng, 5, 1, 30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    x = rng.random((600, 3))
    y = 100_000 + 300_000 * x[:, 0] + 50_000 * (x[:, 1] > 0.5) + rng.normal(0, 5000, 600)
    rows = [(i, float(p), *map(float, r), i % 3) for i, (r, p) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "listing_id long, price double, a double, b double, c double, fold int")
    return training.training_table(df, ("a", "b", "c"), keep=["fold"])


def test_errors_are_those_of_spark_forests(table):
    candidates = [ForestParams(n, d, leaf, k) for n in (50, 100) for d in (2, 8) for leaf in (1, 9) for k in (1, 3)]
    for c, errors in zip(candidates, fold_errors(table, candidates, "fold")):
        if c.num_trees == 100 and c.min_samples_leaf == 1:
            theirs = training.cross_validate(table, c, "fold", 3, parallelism=3)
            assert errors == pytest.approx(list(theirs.fold_mse), rel=0.25)


def test_forest_is_as_good_as_that_of_spark(table):
    train, test = table.where("fold > 0"), table.where("fold = 0")
    theirs = RandomForestRegressor(labelCol="price", numTrees=60, maxDepth=8, minInstancesPerNode=2, featureSubsetStrategy="2", seed=1).fit(train)
    ours = training.fit_forest(train, ForestParams(60, 8, 2, 2))
    error = F.avg((F.col("prediction") - F.col("price")) ** 2)
    assert ours.transform(test).agg(error).first()[0] == pytest.approx(theirs.transform(test).agg(error).first()[0], rel=0.25)
    assert ours.importances == pytest.approx(list(theirs.featureImportances.toArray()), abs=0.1)


def test_cross_validation_gathers_no_forest(table, monkeypatch):
    params, expected = ForestParams(25, 8, 2, 2), []
    for fold in range(3):
        error = F.avg((F.col("prediction") - F.col("price")) ** 2)
        expected.append(training.fit_forest(table.where(f"fold <> {fold}"), params).transform(table.where(f"fold = {fold}")).agg(error).first()[0])
    monkeypatch.setattr(forest, "Forest", None)
    assert training.cross_validate(table, params, "fold", 3).fold_mse == pytest.approx(expected, rel=1e-9)


def test_a_tree_moves_sums_not_rows(spark):
    """A thousand copies of ten homes give each tree at most ten sums for every partition."""
    homes = spark.range(10_000).selectExpr("double(id % 10) AS a", "1000 * (id % 10) + id % 7 AS price")
    rows = homes.selectExpr("array(a) AS x", "double(price) AS y")
    edges, n = forest.bin_edges(rows.select("x"), 32)
    assert n == 10_000 and edges[0].tolist() == list(range(9))
    found = training.fit_forest(training.assemble(homes, ("a",)), ForestParams(20, 5, 1, 1))
    assert max(len(tree["value"]) for tree in found.nodes) == 19
    got = found.transform(training.assemble(spark.range(10).selectExpr("double(id) AS a"), ("a",))).toPandas()
    assert got.prediction.to_numpy() == pytest.approx(1000 * got.a.to_numpy() + 3, abs=0.5)


def test_the_earliest_of_equal_candidates_wins_and_is_kept(table):
    candidates = [ForestParams(50, d, 1, 3) for d in (1, 30, 29)]
    found = training.grid_search(table, candidates, "fold")
    assert found.cv_mse[0] > found.cv_mse[1] == found.cv_mse[2]
    assert found.best_index == 1 and found.folds == 3
    assert found.best_model.getNumTrees == 50

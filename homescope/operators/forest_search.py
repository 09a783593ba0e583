"""Cross-validated errors of many forest settings from one set of trees.

Forests that differ only in their depth or number of trees share their trees: a forest of 150
trees is the first half of one of 300, and a tree of depth 10 is the top of a deeper one. So trees are
grown once for each fold, leaf size and number of features, to the greatest depth, and the held-out rows'
prices are noted at every depth asked for.

A tree needs all training rows, but only as bin numbers, one byte for each feature. That
table is broadcast, and Spark deals blocks of trees to tasks. Their predictions are added and compared with
the prices in ordinary aggregates. The model that is kept is fitted on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.operators.forest import grow_tree

#: Rows that a search learns from at most; of a larger table it takes those of the least hash.
SEARCH_ROWS = 1_000_000
#: Trees of one task. Numbers of trees to compare must be multiples of it.
BLOCK_TREES = 50

PREDICTIONS = "setting int, fold int, block int, held_row int, depth int, total double"


def bin_features(features: np.ndarray, max_bins: int) -> np.ndarray:
    """The number of each value's quantile bin, feature by feature."""
    binned = np.empty(features.shape, np.uint8)
    for k, column in enumerate(features.T):
        edges = np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1], method="lower"))
        binned[:, k] = np.searchsorted(edges, column)
    return binned


def walk_levels(tree: dict[str, np.ndarray], held: np.ndarray, depths: list[int]) -> np.ndarray:
    """The values of the nodes that rows have reached at each of ``depths``."""
    at, first, found = np.zeros(len(held), np.int64), np.arange(len(held)) * held.shape[1], {}
    bins = held.ravel()
    for depth in range(max(depths) + 1):
        if depth in depths:
            found[depth] = tree["value"].take(at)
        at = tree["child"].take(at) + (bins.take(first + tree["feature"].take(at)) > tree["cut"].take(at))
    return np.stack([found[d] for d in depths])


def tree_predictions(bins: np.ndarray, target: np.ndarray, held: np.ndarray, rng: np.random.Generator, max_features: int, min_leaf: int, depths: list[int]) -> np.ndarray:
    """What a bagged regression tree, cut at each of ``depths``, predicts for the held-out rows."""
    weight = rng.poisson(1.0, len(target)).astype(float)
    rows = np.flatnonzero(weight)
    if not len(rows):
        return np.full((len(depths), len(held)), target.mean())
    weight = weight[rows]
    tree = grow_tree(bins[rows], weight, weight * target[rows], rng, max_features, min_leaf, max(depths))
    return walk_levels(tree, held, depths)


def fold_errors(table: DataFrame, candidates: list, fold_col: str, features_col: str = "features", label_col: str = "price", max_rows: int = SEARCH_ROWS) -> list[list[float]]:
    """The mean squared error of each candidate on each fold, learnt from the other folds.

    ``candidates`` have num_trees, max_depth, min_samples_leaf, max_features (a number), max_bins and seed;
    the last two are those of the first candidate for all. ``table`` holds a feature vector, the price and
    the fold number. All rows count up to ``max_rows``.
    """
    spark = table.sparkSession
    order = F.xxhash64(features_col, label_col)
    rows = table.select(vector_to_array(features_col).alias("x"), F.col(label_col).alias("y"), F.col(fold_col).alias("fold"), order.alias("h"))
    rows = rows.orderBy("h", "y", "fold").limit(max_rows).toPandas()
    folds = sorted(int(f) for f in rows["fold"].unique())
    target = rows["y"].to_numpy(float)
    seed = candidates[0].seed
    shared = spark.sparkContext.broadcast((bin_features(np.stack(rows["x"].to_numpy()), candidates[0].max_bins), target - target.mean(), rows["fold"].to_numpy()))

    settings: dict[tuple, list[int]] = {}
    for c in candidates:
        settings.setdefault((c.min_samples_leaf, int(c.max_features)), []).append(c.max_depth)
    settings = {key: sorted(set(depths)) for key, depths in settings.items()}
    keys = list(settings)
    blocks = -(-max(c.num_trees for c in candidates) // BLOCK_TREES)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, price, fold = shared.value
        for task in (t for batch in batches for t in batch["id"]):
            setting, held_fold, block = tasks[task]
            min_leaf, max_features = keys[setting]
            depths = settings[keys[setting]]
            train, held = np.flatnonzero(fold != held_fold), np.flatnonzero(fold == held_fold)
            total = np.zeros((len(depths), len(held)))
            for tree in range(block * BLOCK_TREES, (block + 1) * BLOCK_TREES):
                rng = np.random.default_rng([seed, held_fold, tree])
                total += tree_predictions(bins[train], price[train], bins[held], rng, max_features, min_leaf, depths)
            for depth, values in zip(depths, total):
                yield pd.DataFrame({"setting": setting, "fold": held_fold, "block": block, "held_row": held, "depth": depth, "total": values})

    # Costly settings go first, so that the last tasks are short.
    order_by_cost = sorted(range(len(keys)), key=lambda s: (-keys[s][1], keys[s][0]))
    tasks = [(s, f, b) for s in order_by_cost for f in folds for b in range(blocks)]
    dealt = spark.range(0, len(tasks), 1, len(tasks))
    sizes = sorted({c.num_trees for c in candidates})
    sums = dealt.mapInPandas(grow, PREDICTIONS).groupBy("setting", "fold", "depth", "held_row").agg(
        *(F.sum(F.when(F.col("block") < n // BLOCK_TREES, F.col("total"))).alias(f"n{n}") for n in sizes))
    prices = spark.createDataFrame(pd.DataFrame({"held_row": np.arange(len(target), dtype=np.int32), "y": target - target.mean()}))
    errors = sums.join(prices, "held_row").groupBy("setting", "depth", "fold").agg(*(F.avg((F.col(f"n{n}") / n - F.col("y")) ** 2).alias(f"n{n}") for n in sizes))
    found = {(r.setting, r.depth, r.fold): r for r in errors.collect()}
    shared.unpersist()
    return [[found[keys.index((c.min_samples_leaf, int(c.max_features))), c.max_depth, f][f"n{c.num_trees}"] for f in folds] for c in candidates]

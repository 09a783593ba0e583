"""Random forests grown from the statistics of binned rows.

A split only asks in which bin a feature lies, so all rows with the same bins act as one: a tree needs their
drawn weight and the sum of their prices, not the rows. Spark deals the rows by their bins, each task draws
the bootstrap weights of its rows for every tree, and what goes on to the task that grows a tree are
these sums. Their number is bounded by the distinct combinations of bins, which homes soon exhaust,
however long the table is. Only the finished trees reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

#: Points that describe the values of a feature in one partition. Up to so many distinct values are exact.
SUMMARY_POINTS = 1000
#: Trees of one task.
BLOCK_TREES = 10
#: Up to so many histogram cells of a level are always summed, whether or not they have rows.
CELLS = 200_000
TREES = "tree int, feature binary, cut binary, child binary, value binary, importance array<double>"
#: What a tree, or all trees of a block (tree -1), get from a partition.
DRAWN = "block int, tree int, part int, a binary, b binary"
#: Stands for a tree in rows that carry the bins of held-out rows.
HELD = -2
NODES = {"feature": np.int8, "cut": np.uint8, "child": np.int32, "value": np.float64}


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of numbers, one for each row, as a matrix. Missing numbers are an error."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if np.isnan(values).any():
        raise ValueError("features must not be null or NaN")
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def max_features_count(strategy: int | str | None, n_features: int) -> int:
    """Candidate features per split for 'sqrt', 'log2', 'all' or an integer."""
    if strategy == "sqrt":
        return max(1, int(math.sqrt(n_features)))
    if strategy == "log2":
        return max(1, int(math.log2(n_features)))
    if strategy in ("all", "none", None):
        return n_features
    return min(int(strategy), n_features)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, value, n) of a partition: each value, or as many quantiles as SUMMARY_POINTS."""
    parts = [_matrix(batch.column(0)) for batch in batches if len(batch)]
    if not parts:
        return
    for k, column in enumerate(np.concatenate(parts).T):
        values, counts = np.unique(column, return_counts=True)
        if len(values) > SUMMARY_POINTS:
            upto = np.cumsum(counts)
            last = np.unique(np.searchsorted(upto, np.linspace(0, upto[-1], SUMMARY_POINTS + 1)[1:]))
            values, counts = values[last], np.diff(upto[last], prepend=0)
        yield pa.RecordBatch.from_pydict({"feature": np.full(len(values), k, np.int32), "value": values, "n": counts.astype(np.int64)})


def bin_edges(rows: DataFrame, max_bins: int) -> tuple[list[np.ndarray], int]:
    """The greatest value of each bin but the last, feature by feature, and the number of rows.

    Features with few values have a bin for each; others have about as many rows in every bin.
    ``rows`` has an array of numbers.
    """
    points = rows.mapInArrow(_summarise, "feature int, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n")).toArrow()
    points = points.sort_by([("feature", "ascending"), ("value", "ascending")])
    feature, value, count = (points[c].to_numpy() for c in ("feature", "value", "n"))
    edges = []
    for k in range(feature.max() + 1 if len(feature) else 0):
        values, upto = value[feature == k], np.cumsum(count[feature == k])
        at = np.arange(len(values)) if len(values) <= max_bins else np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, max_bins) / max_bins))
        edges.append(values[at[at < len(values) - 1]])
    return edges, int(count[feature == 0].sum())


def to_bins(edges: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    bins = np.empty((len(x), len(edges)), np.uint8)
    for k, edge in enumerate(edges):
        bins[:, k] = np.searchsorted(edge, x[:, k])
    return bins


def _gains(count: np.ndarray, left: np.ndarray, size: np.ndarray, whole: np.ndarray, min_leaf: int) -> np.ndarray:
    """The squared sums over weights of both sides of a split, -1 if a side is too small."""
    rest, right = size - count, whole - left
    gain = left**2 / np.maximum(count, 1) + right**2 / np.maximum(rest, 1)
    gain[(count < min_leaf) | (rest < min_leaf)] = -1
    return gain


def best_splits(columns: np.ndarray, rows: np.ndarray, node: np.ndarray, weight: np.ndarray, total: np.ndarray, chosen: np.ndarray, min_leaf: int, n_bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature or -1, last bin on the left, gain) of each node's best split.

    ``columns`` has the bins of each feature, and ``rows`` the places there of the rows that ``node``, ``weight`` and
    ``total`` describe. ``total`` is the weighted sum of a row's prices, and the gain is what the split takes off
    the squared errors.
    """
    n, flat = len(chosen), columns.ravel()
    own, start = np.arange(n), node * n_bins
    # Many small nodes have far fewer rows than bins; then only the bins that occur are summed, in order.
    sparse = n * n_bins > max(CELLS, 2 * len(rows))
    size, whole = np.bincount(node, weight, n), np.bincount(node, total, n)
    shift, place = len(rows).bit_length(), np.arange(len(rows))
    best, feature, cut = np.full(n, -1.0), np.full(n, -1), np.zeros(n, int)
    for k in range(chosen.shape[1]):
        if chosen.shape[1] == len(columns):
            cell = start + columns[k].take(rows)
        else:
            cell = start + flat.take((chosen[:, k] * columns.shape[1]).take(node) + rows)
        if sparse:
            order = np.sort((cell << shift) | place)
            cell, order = order >> shift, order & ((1 << shift) - 1)
            last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
            cell = cell.take(last)
            owner = cell // n_bins
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            count, left = (np.cumsum(values.take(order)).take(last) for values in (weight, total))
            count, left = (upto - np.append(0, upto).take(first).take(owner) for upto in (count, left))
            gain = _gains(count, left, size.take(owner), whole.take(owner), min_leaf)
            top = np.maximum.reduceat(gain, first)
            # Of equal bins the first is written last.
            hit = np.flatnonzero(gain == top.take(owner))[::-1]
            at = np.empty(n, int)
            at[owner.take(hit)] = cell.take(hit) % n_bins
        else:
            count, left = (np.bincount(cell, values, n * n_bins).reshape(n, n_bins).cumsum(axis=1) for values in (weight, total))
            if not k:
                whole = left[:, -1].copy()
            gain = _gains(count, left, count[:, -1:], left[:, -1:], min_leaf)
            at = gain.argmax(axis=1)
            top = gain[own, at]
        better = np.flatnonzero(top > best)
        best[better], feature[better], cut[better] = top[better], chosen[better, k], at[better]
    whole = whole**2 / size
    splits = best > whole * (1 + 1e-12) + 1e-9
    return np.where(splits, feature, -1), cut, np.where(splits, best - whole, 0)


def grow_tree(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, rng: np.random.Generator, max_features: int, min_leaf: int, max_depth: int) -> dict[str, np.ndarray]:
    """The nodes of a regression tree, level by level, and each feature's share of what it explains.

    Rows in bins up to ``cut`` go on to the node ``child``, others to the one after it. A leaf is its own child.
    """
    n_features, n_bins = bins.shape[1], int(bins.max()) + 1
    columns, rows = np.ascontiguousarray(bins.T), np.arange(len(bins))
    node, size, levels, explained = np.zeros(len(bins), int), np.array([weight.sum()]), [], np.zeros(n_features)
    value, n_nodes = np.array([total.sum() / size[0]]), 1
    for depth in range(max_depth + 1):
        # A leaf sends every bin to the left, which is the leaf itself.
        level = {"feature": np.zeros(len(size), np.int8), "cut": np.full(len(size), 255, np.uint8), "child": np.arange(n_nodes - len(size), n_nodes, dtype=np.int32), "value": value}
        levels.append(level)
        # Nodes that can still split, numbered anew.
        splits = (size >= 2 * min_leaf) & (np.bincount(node, minlength=len(size)) > 1)
        if depth == max_depth or not splits.any():
            break
        if not splits.all():
            stays = np.flatnonzero(splits.take(node))
            rows, weight, total, node = (values.take(stays) for values in (rows, weight, total, node))
            node = (np.cumsum(splits) - 1).take(node)
        if 2 * len(rows) < columns.shape[1]:
            columns, rows = columns.take(rows, axis=1), np.arange(len(rows))
        parents = np.flatnonzero(splits)
        chosen = np.tile(np.arange(n_features), (len(parents), 1))
        if max_features < n_features:
            chosen = rng.random(chosen.shape).argpartition(max_features, axis=1)[:, :max_features]
        feature, cut, gain = best_splits(columns, rows, node, weight, total, chosen, min_leaf, n_bins)
        found = feature >= 0
        if not found.any():
            break
        explained += np.bincount(feature[found], gain[found], n_features)
        child = np.where(found, 2 * (np.cumsum(found) - 1), -1)
        level["feature"][parents[found]], level["cut"][parents[found]], level["child"][parents[found]] = feature[found], cut[found], n_nodes + child[found]
        if not found.all():
            stays = np.flatnonzero(found.take(node))
            rows, weight, total, node = (values.take(stays) for values in (rows, weight, total, node))
        node = child.take(node) + (columns.ravel().take((feature * columns.shape[1]).take(node) + rows) > cut.take(node))
        size = np.bincount(node, weight)
        value = np.bincount(node, total) / size
        n_nodes += len(size)
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in NODES}
    return nodes | {"importance": explained / max(explained.sum(), 1e-300)}


def _draw(edges: list[np.ndarray], num_trees: int, rate: float, seed: int) -> Callable:
    """For each block of trees the distinct bins of a partition with their mean price, and for each tree what was drawn of them.

    Sums are of differences from these means, so that single precision is enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8), batch.column(1).to_numpy()) for batch in batches if len(batch)]
        if not parts:
            return
        part = TaskContext.get().partitionId()
        bins, price = np.concatenate([b for b, _ in parts]).reshape(-1, len(edges)), np.concatenate([p for _, p in parts])
        new = np.append(True, (bins[1:] != bins[:-1]).any(axis=1))
        cell, bins = np.cumsum(new) - 1, bins[new]
        # The first price of a cell plus the mean difference from it is exact if all are equal.
        first = price[new]
        mean = first + np.bincount(cell, price - first[cell]) / np.bincount(cell)
        apart = price - mean[cell]

        def row(block: int, tree: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "tree": pa.array([tree], pa.int32()), "part": pa.array([part], pa.int32()), "a": [a.tobytes()], "b": [b.tobytes()]})

        for tree in range(num_trees):
            if tree % BLOCK_TREES == 0:
                yield row(tree // BLOCK_TREES, -1, bins, mean)
            weight = np.random.default_rng([seed, tree, part]).poisson(rate, len(price)).astype(float)
            yield row(tree // BLOCK_TREES, tree, np.bincount(cell, weight).astype(np.uint32), np.bincount(cell, weight * apart).astype(np.float32))

    return run


def _joined(block: pa.Table, tree: int, column: str, kind: type) -> np.ndarray:
    """What all partitions sent for a tree, in a block that is in order of trees."""
    first, end = np.searchsorted(block["tree"].to_numpy(), [tree, tree + 1])
    return np.frombuffer(b"".join(block[column].slice(first, end - first).to_pylist()), kind)


def _block_trees(block: pa.Table, n_features: int, max_features: int, min_leaf: int, max_depth: int, seed: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The number and the nodes of each tree of a block."""
    bins, mean = _joined(block, -1, "a", np.uint8).reshape(-1, n_features), _joined(block, -1, "b", np.float64)
    trees = block["tree"].to_numpy()
    for tree in np.unique(trees[trees >= 0]).tolist():
        weight = _joined(block, tree, "a", np.uint32)
        # A table of a few rows may have none drawn; then each counts once.
        drawn = np.flatnonzero(weight) if weight.any() else np.arange(len(weight))
        weight = np.maximum(weight[drawn], 1).astype(float)
        total = weight * mean[drawn] + _joined(block, tree, "b", np.float32)[drawn]
        middle = total.sum() / weight.sum()
        nodes = grow_tree(bins[drawn], weight, total - weight * middle, np.random.default_rng([seed, tree]), max_features, min_leaf, max_depth)
        nodes["value"] = nodes["value"] + middle
        yield tree, nodes


def _grow(*settings) -> Callable:
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("tree", "ascending"), ("part", "ascending")])
        rows = [{"tree": tree, **{name: nodes[name].astype(kind).tobytes() for name, kind in NODES.items()}, "importance": nodes["importance"].tolist()} for tree, nodes in _block_trees(block, *settings)]
        kinds = [("tree", pa.int32()), *((name, pa.binary()) for name in NODES), ("importance", pa.list_(pa.float64()))]
        return pa.Table.from_pylist(rows, pa.schema(kinds))

    return run


def _price_held(n_features: int, *settings) -> Callable:
    """The sum of a block's prices for each combination of bins that was sent as tree HELD."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("tree", "ascending"), ("part", "ascending")])
        held = _joined(block, HELD, "a", np.uint8)
        row = np.arange(len(held) // n_features) * n_features
        total = np.zeros(len(row))
        for _, nodes in _block_trees(block, n_features, *settings):
            total += _leaf_values(nodes, held, row)
        bins = pa.FixedSizeBinaryArray.from_buffers(pa.binary(n_features), len(row), [None, pa.py_buffer(held)])
        return pa.table({"bins": bins.cast(pa.binary()), "total": total})

    return run


class Forest:
    """A fitted forest: one row for each tree with its nodes, and the bins' edges."""

    def __init__(self, table: pa.Table, edges: list[np.ndarray]):
        self.table, self.edges = table.sort_by("tree"), edges
        self.features_col, self.prediction_col = "features", "prediction"
        self._shared = None

    @property
    def getNumTrees(self) -> int:
        return len(self.table)

    @property
    def importances(self) -> list[float]:
        """The mean of the trees' importances, which add up to 1 if any tree splits."""
        mean = np.array(self.table["importance"].to_pylist()).mean(axis=0)
        return (mean / (mean.sum() or 1)).tolist()

    @cached_property
    def nodes(self) -> list[dict[str, np.ndarray]]:
        """The nodes of each tree."""
        columns = {name: self.table[name] for name in NODES}
        return [{name: np.frombuffer(columns[name][k].as_buffer(), kind) for name, kind in NODES.items()} for k in range(len(self.table))]

    @property
    def trees(self) -> list["Forest"]:
        """Each tree as a forest of its own."""
        return [Forest(self.table.slice(k, 1), self.edges) for k in range(len(self.table))]

    def copy(self) -> "Forest":
        return Forest(self.table, self.edges)

    def setPredictionCol(self, name: str) -> "Forest":
        self.prediction_col = name
        return self

    def shared(self, spark):
        """The nodes and edges, sent to each executor once."""
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast((self.edges, self.nodes))
        return self._shared

    def release(self) -> None:
        """Free the copies that ``shared`` sent. Tables priced by this forest can't be read any more."""
        if self._shared is not None:
            self._shared.destroy()
            self._shared = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the predictions for a vector column."""
        shared = self.shared(df.sparkSession)

        @pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            return pd.Series(_walk(*shared.value, np.stack(x.to_numpy()), None)[0])

        return df.withColumn(self.prediction_col, predict(vector_to_array(self.features_col)))


def _leaf_values(tree: dict[str, np.ndarray], bins: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The price that a tree has for each row, whose bins start at ``row``."""
    at = np.zeros(len(row), np.int64)
    while True:
        below = tree["child"].take(at) + (bins.take(row + tree["feature"].take(at)) > tree["cut"].take(at))
        if np.array_equal(below, at):
            return tree["value"].take(at)
        at = below


def _walk(edges: list[np.ndarray], trees: list[dict[str, np.ndarray]], x: np.ndarray, centre: float | None) -> list[np.ndarray]:
    """The mean of the trees' prices for each row, and that of their squared distances from ``centre`` if there is one."""
    bins = to_bins(edges, x).ravel()
    row = np.arange(len(x)) * len(edges)
    price, squares = np.zeros(len(x)), np.zeros(len(x))
    for tree in trees:
        found = _leaf_values(tree, bins, row)
        price += found
        if centre is not None:
            squares += (found - centre) ** 2
    return [price / len(trees)] + ([] if centre is None else [squares / len(trees)])


def add_predictions(forest: Forest, df: DataFrame, features, out: str, centre: float | None = None, out_squares: str = "_mean_square") -> DataFrame:
    """``df`` with the forest's predictions instead of the features, in one narrow pass.

    With ``centre``, ``out_squares`` is the mean squared distance of the trees' predictions from it.
    """
    kept = [c for c in df.columns if c not in (*features, out, out_squares)]
    rows = df.select(*kept, F.array(*[F.col(f).cast("double") for f in features]).alias("_features"))
    added = [out] if centre is None else [out, out_squares]
    shared = forest.shared(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _walk(*shared.value, _matrix(batch.column(len(kept))), centre) if len(batch) else [np.empty(0)] * len(added)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*kept, *added])

    schema = StructType([*rows.schema.fields[:-1], *(StructField(name, DoubleType()) for name in added)])
    return rows.mapInArrow(run, schema)


def _binned(edges: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bins = to_bins(edges, _matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bins], pa.binary()), batch.column(1)], ["bins", "y"])

    return run


def _drawn_rows(table: DataFrame, params, partitions: Callable[[int], int], features_col: str, label_col: str) -> tuple[DataFrame, list[np.ndarray], tuple]:
    """What each tree draws of an assembled table, the bins' edges, and the settings for growing."""
    rows = table.select(vector_to_array(features_col).alias("x"), F.col(label_col).cast("double").alias("y"))
    edges, n = bin_edges(rows.select("x"), params.max_bins)
    if not n:
        raise ValueError("a forest needs at least one row")
    dealt = rows.mapInArrow(_binned(edges), "bins binary, y double").repartition(partitions(n), "bins").sortWithinPartitions("bins", "y")
    drawn = dealt.mapInArrow(_draw(edges, params.num_trees, params.subsampling_rate, params.seed), DRAWN)
    return drawn, edges, (len(edges), max_features_count(params.max_features, len(edges)), params.min_samples_leaf, params.max_depth, params.seed)


def grow_forest(table: DataFrame, params, partitions: Callable[[int], int], features_col: str, label_col: str) -> Forest:
    """A forest of all rows of an assembled table. The same rows and seed give the same forest, however they are stored."""
    drawn, edges, settings = _drawn_rows(table, params, partitions, features_col, label_col)
    blocks = drawn.repartitionById(-(-params.num_trees // BLOCK_TREES), F.col("block")).groupBy("block")
    return Forest(blocks.applyInArrow(_grow(*settings), TREES).toArrow(), edges)


def held_out_error(table: DataFrame, held: DataFrame, params, partitions: Callable[[int], int], features_col: str, label_col: str) -> float | None:
    """The mean squared error on ``held`` of the forest that ``grow_forest`` makes of ``table``.

    The trees price the held-out combinations of bins where they grow, and are then forgotten: no forest is
    gathered or sent around.
    """
    drawn, edges, settings = _drawn_rows(table, params, partitions, features_col, label_col)
    n_blocks = -(-params.num_trees // BLOCK_TREES)
    rows = held.select(vector_to_array(features_col).alias("x"), F.col(label_col).cast("double").alias("y"))
    cells = rows.mapInArrow(_binned(edges), "bins binary, y double").groupBy("bins").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = b"".join(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(n_blocks), pa.int32()), "tree": pa.array([HELD] * n_blocks, pa.int32()), "part": pa.array([0] * n_blocks, pa.int32()),
                "a": pa.array([bins] * n_blocks, pa.binary()), "b": pa.array([b""] * n_blocks, pa.binary())})

    blocks = drawn.unionByName(cells.select("bins").mapInArrow(send, DRAWN)).repartitionById(n_blocks, F.col("block")).groupBy("block")
    priced = blocks.applyInArrow(_price_held(*settings), "bins binary, total double").groupBy("bins").agg((F.sum("total") / params.num_trees).alias("price"))
    squares = F.col("n") * ((F.col("price") - F.col("mean")) ** 2 + F.col("spread"))
    return cells.join(priced, "bins").agg(F.sum(squares) / F.sum("n")).first()[0]

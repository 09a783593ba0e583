"""Random-forest price models: fitting, cross validation, search.

Forests grow from sums over rows with equal bins (see ``forest``). The training
table's rows are placed by a hash of their content (copies of one row spread
over partitions in chunks, see ``spread_copies``) into a partition count that
depends only on the row count, and sorted within partitions, so the bins, the
bootstrap draws, and hence the forest, repeat for the same data and seed
whatever the input layout.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.features import MODEL_FEATURES
from homescope.operators.copies import spread_copies
from homescope.operators.forest import Forest, grow_forest, held_out_error, max_features_count
from homescope.operators.forest_search import fold_errors
from homescope.operators.scoring import SquareForest
from homescope.session import materialize

FEATURES_COL = "features"
LABEL_COL = "price"
# Layout of the fitting table. Each partition sends its sums for every tree,
# so large tables get large partitions (about a million rows, at most 4,000 partitions); small tables
# still get up to 8 partitions of at least 10,000 rows so fits use several
# cores. The count depends only on the row count, which keeps forests
# repeatable for the same data and seed.
ROWS_PER_PARTITION = 1_000_000
MAX_TRAINING_PARTITIONS = 4_000
SMALL_TABLE_PARTITIONS = 8
MIN_ROWS_PER_PARTITION = 10_000
# Stands for an unlimited depth.
UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class ForestParams:
    """Forest settings. Defaults are the model's standard configuration."""

    num_trees: int = 200
    max_depth: int = 15
    min_samples_leaf: int = 2
    max_features: int | str = 3
    seed: int = 42
    max_bins: int = 32
    subsampling_rate: float = 1.0


def assemble(df: DataFrame, features=MODEL_FEATURES, out: str = FEATURES_COL) -> DataFrame:
    """Pack feature columns, in order, into one vector column."""
    cast = df.withColumns({f: F.col(f).cast("double") for f in features})
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(cast)


def training_partitions(n_rows: int) -> int:
    small = min(SMALL_TABLE_PARTITIONS, math.ceil(n_rows / MIN_ROWS_PER_PARTITION))
    large = min(MAX_TRAINING_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    return max(1, small, large)


def training_table(df: DataFrame, features=MODEL_FEATURES, key: str = "listing_id",
                   n_rows: int | None = None, keep=()) -> DataFrame:
    """Assembled, deterministically partitioned and checkpointed fitting table."""
    n_rows = df.count() if n_rows is None else n_rows
    cols = [key, LABEL_COL, *features, *[c for c in keep if c not in (key, LABEL_COL)]]
    laid_out = (
        spread_copies(df.select(*cols), out="_copy", num_partitions=training_partitions(n_rows))
        .sortWithinPartitions(key, LABEL_COL, *features, "_copy")
        .drop("_copy")
    )
    return materialize(assemble(laid_out, features).drop(*features))


def fit_forest(table: DataFrame, params: ForestParams = ForestParams()) -> Forest:
    """Fit a forest on an assembled table (see ``training_table``)."""
    return grow_forest(table, params, training_partitions, FEATURES_COL, LABEL_COL)


@dataclass(frozen=True)
class CrossValidation:
    folds: int
    fold_mse: tuple
    cv_mse: float
    cv_std: float


def cross_validate(table: DataFrame, params: ForestParams, fold_col: str = "fold",
                   folds: int | None = None, parallelism: int = 5) -> CrossValidation:
    """k-fold MSE of the forest: each fold scored by a forest fit on the others.

    Returns the mean and the population standard deviation of the k errors.
    Fold fits are submitted from ``parallelism`` driver threads, each one a
    distributed job, so that one fold's rows are dealt while another's trees grow; no
    extra model is fitted on all rows.
    """
    folds = folds or int(table.agg(F.max(fold_col)).first()[0]) + 1

    def score(i: int) -> float:
        train, held = table.where(F.col(fold_col) != i), table.where(F.col(fold_col) == i)
        return held_out_error(train, held, params, training_partitions, FEATURES_COL, LABEL_COL)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
        errors = list(pool.map(score, range(folds)))
    mean = sum(errors) / folds
    std = math.sqrt(sum((e - mean) ** 2 for e in errors) / folds)
    return CrossValidation(folds, tuple(errors), mean, std)


def search_candidates(m: int) -> list:
    """The search grid for m training rows, in search order."""
    if m >= 100:
        grid = []
        for trees in (150, 200, 300):
            for depth in (10, 15, 20, UNLIMITED_DEPTH):
                for leaf in (1, 2, 4):
                    for feats in (3, 14):
                        grid.append(ForestParams(trees, depth, leaf, feats))
        return grid
    return [ForestParams(trees, depth, 1, 3) for trees in (100, 200) for depth in (10, 15)]


@dataclass
class SearchResult:
    candidates: list
    cv_mse: list
    best_index: int
    best_model: Forest | None = None
    folds: int = 0

    @property
    def best(self) -> ForestParams:
        return self.candidates[self.best_index]


def grid_search(table: DataFrame, candidates: list, fold_col: str = "tuning_fold") -> SearchResult:
    """Exhaustive search for the lowest cross-validated MSE.

    Candidates are scored on the same folds with shared trees (see ``forest_search``). The winner, of
    equal ones the earliest, is fitted once on all rows.
    """
    errors = fold_errors(table, candidates, fold_col, FEATURES_COL, LABEL_COL)
    scores = [sum(e) / len(e) for e in errors]
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    return SearchResult(list(candidates), scores, best, fit_forest(table, candidates[best]), len(errors[0]))


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model and everything needed to score with it."""

    forest: Forest
    squares: SquareForest | None
    features: tuple
    params: ForestParams
    listing_state: object
    medians: dict = field(default_factory=dict)
    price_min: float | None = None
    price_max: float | None = None

    def with_params(self, params: ForestParams) -> "PriceModel":
        return replace(self, params=params)

    def save(self, spark, path: str) -> None:
        """Write the forest and the scoring state under ``path`` (any shared file system)."""
        base = path.rstrip("/")
        spark.createDataFrame(self.forest.table).write.mode("overwrite").parquet(f"{base}/forest")
        state = {
            "features": list(self.features),
            "edges": [edge.tolist() for edge in self.forest.edges],
            "centre": None if self.squares is None else self.squares.centre,
            "params": asdict(self.params),
            "luxury_threshold": self.listing_state.luxury_threshold,
            "n_statuses": self.listing_state.codes.size,
            "medians": {k: [m, n] for k, (m, n) in self.medians.items()},
            "price_min": self.price_min,
            "price_max": self.price_max,
        }
        self.listing_state.codes.table.write.mode("overwrite").parquet(f"{base}/statuses")
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1) \
            .write.mode("overwrite").text(f"{base}/state")

    @classmethod
    def load(cls, spark, path: str) -> "PriceModel":
        """Read a model written by ``save``."""
        from homescope.operators.cleaning import ListingState, StatusCodes
        base = path.rstrip("/")
        state = json.loads(spark.read.text(f"{base}/state").first()[0])
        forest = Forest(spark.read.parquet(f"{base}/forest").toArrow(), [np.array(edge, float) for edge in state["edges"]])
        squares = None if state["centre"] is None else SquareForest(forest, state["centre"])
        codes = StatusCodes(spark.read.parquet(f"{base}/statuses"), state["n_statuses"])
        return cls(
            forest=forest, squares=squares, features=tuple(state["features"]),
            params=ForestParams(**state["params"]),
            listing_state=ListingState(state["luxury_threshold"], codes),
            medians={k: (v[0], v[1]) for k, v in state["medians"].items()},
            price_min=state["price_min"], price_max=state["price_max"],
        )


def feature_importance(model: PriceModel, spark) -> DataFrame:
    """(rank, feature, importance): normalised impurity importance, descending.

    Ties rank in training feature order. All features are returned; displays
    take the top 10 or 15.
    """
    values = model.forest.importances
    total = sum(values)
    rows = [(f, (v / total) if total > 0 else 0.0, i) for i, (f, v) in enumerate(zip(model.features, values))]
    ordered = sorted(rows, key=lambda r: (-r[1], r[2]))
    ranked = [(i + 1, f, float(v)) for i, (f, v, _) in enumerate(ordered)]
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")

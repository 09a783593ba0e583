"""Training pipeline: clean, prepare, split, fit, cross-validate, score.

``train_price_model`` runs the whole batch training of the price model once
and returns a ``ModelRun`` holding the fitted ``PriceModel`` (forest, square
forest, feature order, listing statistics, medians), the hold-out metrics,
the cross-validation result and the scored model rows.

Heavy intermediate tables (the cleaned rows, the split model rows and the fitting
table) are checkpointed to reliable storage, so each statistic, forest fit and fold
re-reads them instead of parsing the listings again. Runs are kept per
session and input, so every job of one session that needs "the trained
model" trains it once.
"""

from __future__ import annotations

import threading
from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.features import LEAK_FREE_FEATURES, MODEL_FEATURES
from homescope.operators import cleaning, evaluation, preparation, sampling, scoring, training
from homescope.operators.training import ForestParams, PriceModel
from homescope.session import checkpoint_dir, materialize


@dataclass
class ModelRun:
    model: PriceModel
    metrics: dict
    cv: training.CrossValidation
    scored: DataFrame                  # listing_id, split, actual, predicted
    split_rows: DataFrame              # prepared rows with price_bin and split
    search: training.SearchResult | None = None
    extra: dict = field(default_factory=dict)


# The latest training runs, and a lock for each run that is under way.
MAX_RUNS = 8
_RUNS: OrderedDict = OrderedDict()
_RUN_LOCKS: dict = {}
_LOCK = threading.Lock()


def _run_key(raw: DataFrame, params: ForestParams, features, tune: bool):
    """Identity of a training run: session, input files and their state, plan, settings."""
    files = tuple(sorted(raw.inputFiles()))
    if files:
        try:
            state = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        except AnalysisException:  # derived rows, whose plan names their source
            state = None
        if state is not None:
            files = tuple(sorted(tuple(r) for r in state.distinct().collect()))
    return (id(raw.sparkSession), files, raw.semanticHash(), params, tuple(features), tune)


def split_model_rows(prepared: DataFrame, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Prepared rows with price_bin and split, checkpointed."""
    binned = sampling.quantile_bins(prepared)
    return materialize(sampling.stratified_split(binned, seed=seed))


def model_metrics(scored: DataFrame) -> dict:
    """Hold-out metrics of a scored table (split, actual, predicted)."""
    by_split = {r["split"]: r for r in evaluation.regression_metrics(scored, by=("split",)).collect()}
    test_mape = evaluation.mape(scored.where(F.col("split") == "test")).first()
    train, test = by_split.get("train"), by_split.get("test")
    return {
        "train_rows": int(train["n"]) if train else 0,
        "test_rows": int(test["n"]) if test else 0,
        "train_mse": train["mse"] if train else None,
        "test_mse": test["mse"] if test else None,
        "train_r2": train["r2"] if train else None,
        "test_r2": test["r2"] if test else None,
        "test_mae": test["mae"] if test else None,
        "test_mape": test_mape["mape"] if test_mape else None,
    }


def train_price_model(raw: DataFrame, params: ForestParams = ForestParams(),
                      features=MODEL_FEATURES, tune: bool = False,
                      cv_parallelism: int = 5) -> ModelRun:
    """Train (once per session and input) and evaluate the price model.

    Input files count as other input once their size or time changes.
    """
    key = _run_key(raw, params, features, tune)
    with _LOCK:
        own = _RUN_LOCKS.setdefault(key, threading.Lock())
    with own:
        with _LOCK:
            run = _RUNS.get(key)
        if run is None:
            run = _train(raw, params, tuple(features), tune, cv_parallelism)
        with _LOCK:
            _RUNS[key] = run
            _RUNS.move_to_end(key)
            while len(_RUNS) > MAX_RUNS:
                _RUN_LOCKS.pop(_RUNS.popitem(last=False)[0], None)
        return run


def _train(raw, params, features, tune, cv_parallelism) -> ModelRun:
    spark = raw.sparkSession
    rows, state = cleaning.preprocess_listings(raw)
    prepared, medians = preparation.prepare_features(materialize(rows.select("listing_id", "price", *MODEL_FEATURES)))
    split_rows = split_model_rows(prepared, params.seed)

    train = split_rows.where(F.col("split") == "train")
    m = train.count()
    k_eval = sampling.evaluation_fold_count(m)
    folded = sampling.assign_folds(train, k_eval, seed=params.seed, m=m)
    searching = tune and m >= 50
    keep = ["fold"]
    if searching:
        folded = sampling.assign_folds(
            folded, sampling.tuning_fold_count(m), seed=params.seed,
            salt=sampling.TUNING_FOLD_SALT, out="tuning_fold", m=m,
        )
        keep.append("tuning_fold")
    table = training.training_table(folded, features, n_rows=m, keep=keep)

    search = None
    if searching:
        candidates = [
            ForestParams(c.num_trees, c.max_depth, c.min_samples_leaf, c.max_features,
                         params.seed, params.max_bins)
            for c in training.search_candidates(m)
        ]
        search = training.grid_search(table, candidates, "tuning_fold")
        params = search.best
        forest = search.best_model
    else:
        forest = training.fit_forest(table, params)
    cv = training.cross_validate(table, params, "fold", k_eval, parallelism=cv_parallelism)

    scored = materialize(
        scoring.predict_prices(forest, split_rows.select("listing_id", "split", "price", *features),
                               features, out="predicted")
        .select("listing_id", "split", F.col("price").alias("actual"), "predicted")
    )
    metrics = model_metrics(scored)
    metrics.update({"num_trees": params.num_trees, "n_features": len(features),
                    "cv_mse": cv.cv_mse, "cv_std": cv.cv_std, "folds": cv.folds})
    price_range = train.agg(F.min("price"), F.max("price"), F.avg("price")).first()
    squares = scoring.square_forest(spark, forest, f"{checkpoint_dir(spark)}/models", price_range[2])
    model = PriceModel(
        forest=forest, squares=squares, features=features, params=params, listing_state=state,
        medians=medians, price_min=price_range[0], price_max=price_range[1],
    )
    return ModelRun(model, metrics, cv, scored, split_rows, search)


def default_run(raw: DataFrame) -> ModelRun:
    """The standard model: default forest on all 14 features, no search."""
    return train_price_model(raw)


def leak_free_run(raw: DataFrame) -> ModelRun:
    """The default forest without the flag derived from the target price."""
    return train_price_model(raw, features=LEAK_FREE_FEATURES)


def tuned_run(raw: DataFrame) -> ModelRun:
    """Start-up training with a cross-validated search of forest settings."""
    return train_price_model(raw, tune=True)


def price_validated(model: PriceModel, validated: DataFrame, with_band: bool = True,
                    mode: str = "serving", key: str = "request_id") -> DataFrame:
    """Price every row of a validated request table in one narrow pass.

    Rows with an ``error_kind`` keep their place and get NULL estimates;
    valid rows get the forest's mean prediction and, with ``with_band``, the
    tree-spread band. No join is needed, so repeated request ids stay
    repeated and a bad row never stops the rest.
    """
    if model is None:
        raise ValueError("no trained model was given; train or load one before pricing")
    if mode == "serving":
        feats = scoring.serving_features(validated, key=key, keep=validated.columns)
    else:
        feats = scoring.consistent_features(validated, model.listing_state.codes, model.medians,
                                            key=key, keep=validated.columns)
    missing = [f for f in model.features if f not in feats.columns]
    if missing:
        raise ValueError(f"request features lack {missing}")
    feats = preparation.fill_with_medians(feats, model.medians, model.features)
    valid = F.col("error_kind").isNull()
    feats = feats.withColumns({
        f: F.when(valid, F.col(f)).otherwise(F.lit(0.0)) for f in model.features
    })
    names = list(model.features)
    extra = [f for f in MODEL_FEATURES if f in feats.columns and f not in names]
    feats = feats.drop(*extra)
    if with_band:
        priced = scoring.predict_with_band(model.forest, model.squares, feats, names)
        outs = ["predicted_price", "prediction_std", "ci_low", "ci_high"]
    else:
        priced = scoring.predict_prices(model.forest, feats, names)
        outs = ["predicted_price"]
    return priced.withColumns({c: F.when(valid, F.col(c)) for c in outs})

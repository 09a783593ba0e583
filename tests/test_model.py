"""Model invariants on a small forest trained over the smallest listings table."""

import math
import threading

import pytest
from pyspark.sql import functions as F

from homescope.operators import scoring, training
from homescope.operators.training import ForestParams
from homescope.plans import model_pipeline
from homescope.plans.request_jobs import price_request_table
from homescope.sources import read_listings, read_price_requests

SMALL = ForestParams(num_trees=12, max_depth=6)


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return model_pipeline.train_price_model(read_listings(spark, small_dir), params=SMALL)


def test_counts_and_metrics(run):
    m = run.metrics
    n = m["train_rows"] + m["test_rows"]
    assert m["test_rows"] == math.ceil(0.2 * n)
    assert m["train_mse"] >= 0 and m["test_mse"] >= 0 and m["cv_mse"] > 0 and m["cv_std"] >= 0
    assert m["test_r2"] > 0.5


def test_importances(run, spark):
    imp = training.feature_importance(run.model, spark).collect()
    assert len(imp) == 14
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in imp)
    assert any("sqft" in r["feature"] for r in imp[:3])


def test_predictions_within_training_range(run):
    lo, hi = run.model.price_min, run.model.price_max
    stats = run.scored.agg(F.min("predicted"), F.max("predicted")).first()
    assert lo - 1e-6 <= stats[0] and stats[1] <= hi + 1e-6


def test_square_forest_spread_equals_per_tree_spread(run, spark, small_dir):
    requests = read_price_requests(spark, small_dir).limit(40)
    valid = scoring.validate_requests(requests).where("error_kind IS NULL")
    feats = scoring.serving_features(valid)
    banded = scoring.predict_with_band(run.model.forest, run.model.squares, feats, list(run.model.features))
    got = {r["request_id"]: r for r in banded.collect()}
    assembled = training.assemble(feats, run.model.features, out="features")
    per_tree = assembled
    cols = []
    for i, tree in enumerate(run.model.forest.trees):
        tree = tree.copy()
        tree.setPredictionCol(f"t{i}")
        per_tree = tree.transform(per_tree)
        cols.append(f"t{i}")
    for r in per_tree.select("request_id", *cols).collect():
        preds = [r[c] for c in cols]
        mean = sum(preds) / len(preds)
        std = math.sqrt(sum((p - mean) ** 2 for p in preds) / len(preds))
        g = got[r["request_id"]]
        assert g["predicted_price"] == pytest.approx(mean, rel=1e-9)
        assert g["prediction_std"] == pytest.approx(std, rel=1e-6, abs=1e-3)
        assert g["ci_high"] - g["predicted_price"] == pytest.approx(g["predicted_price"] - g["ci_low"])


def test_trees_that_agree_have_no_spread(spark, scratch):
    rows = [(i, 123_456.7 + 600_000 * (i % 2), float(i % 2)) for i in range(40)]
    table = training.training_table(spark.createDataFrame(rows, "listing_id long, price double, side double"), ("side",))
    forest = training.fit_forest(table, ForestParams(num_trees=30, max_depth=3, max_features=1))
    squares = scoring.square_forest(spark, forest, scratch, 400_000.0)
    homes = spark.createDataFrame([(0, 0.0), (1, 1.0)], "request_id long, side double")
    for r in scoring.predict_with_band(forest, squares, homes, ["side"]).collect():
        assert r["predicted_price"] == pytest.approx(rows[r["request_id"]][1]) and r["prediction_std"] == 0


def test_batch_pricing_keeps_every_row(run, spark, small_dir):
    requests = read_price_requests(spark, small_dir)
    out = price_request_table(run.model, requests)
    assert out.count() == requests.count()
    bad = out.where("error_kind IS NOT NULL")
    assert bad.where("predicted_price IS NOT NULL OR price_text IS NOT NULL").count() == 0
    good = out.where("error_kind IS NULL")
    assert good.where("predicted_price IS NULL").count() == 0
    alone = price_request_table(run.model, requests.limit(1)).first()
    together = out.where(F.col("request_id") == alone["request_id"]).first()
    assert alone["predicted_price"] == together["predicted_price"]


def test_same_data_and_seed_repeat(run, spark, small_dir):
    again = model_pipeline._train(read_listings(spark, small_dir), SMALL, run.model.features, False, 2)
    a = sorted(map(tuple, run.scored.collect()))
    b = sorted(map(tuple, again.scored.collect()))
    assert a == b


def test_untrained_model_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        model_pipeline.price_validated(None, scoring.validate_requests(read_price_requests(spark, small_dir)))


def test_save_and_load_round_trip(run, spark, small_dir, scratch):
    from homescope.operators.training import PriceModel
    path = f"{scratch}/model"
    run.model.save(spark, path)
    loaded = PriceModel.load(spark, path)
    assert loaded.features == run.model.features and loaded.params == run.model.params
    state, kept = loaded.listing_state, run.model.listing_state
    assert (state.luxury_threshold, state.status_codes, state.codes.size) == (kept.luxury_threshold, kept.status_codes, kept.codes.size)
    assert loaded.medians == run.model.medians
    requests = read_price_requests(spark, small_dir)
    a = price_request_table(run.model, requests).select("request_id", "predicted_price", "prediction_std")
    b = price_request_table(loaded, requests).select("request_id", "predicted_price", "prediction_std")
    key = lambda t: (t[0], t[1] is None, t[1] or 0.0)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_pricing_is_one_narrow_stage(run, spark, small_dir):
    out = price_request_table(run.model, read_price_requests(spark, small_dir))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_listings_are_parsed_once_for_each_learned_value_and_once_for_training(spark, small_dir):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    raw = read_listings(spark, small_dir)
    model_pipeline.train_price_model(raw.mapInArrow(count, raw.schema), params=ForestParams(num_trees=2, max_depth=2))
    # For the luxury threshold, the status codes and the cleaned rows.
    assert read.value <= 3 * raw.count()


def test_all_folds_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(5, timeout=20)

    def meet(*_):
        together.wait()
        return 1.0

    monkeypatch.setattr(training, "held_out_error", meet)
    table = spark.range(10).select((F.col("id") % 5).alias("fold"))
    assert training.cross_validate(table, SMALL).fold_mse == (1.0,) * 5

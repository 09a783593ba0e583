"""Band coverage and feature drift, recomputed with pandas."""

import numpy as np
import pytest

from homescope.functions.features import MODEL_FEATURES
from homescope.operators.training import ForestParams
from homescope.plans import listing_jobs, model_pipeline, monitoring_jobs, request_jobs
from homescope.sources import read_listings, read_price_requests


def test_drift_example(spark):
    def rows(values, **more):
        return [dict.fromkeys(MODEL_FEATURES, float(v)) | more for v in values]

    training = spark.createDataFrame(rows([1, 2, 3, 4]))
    requests = spark.createDataFrame(rows([3, 4, 4, 4], month="a") + rows([1, 2, 3, 4], month="b") + rows([9], month="c"))
    got = {(r["feature"], r["month"]): r["distance"] for r in monitoring_jobs.feature_drift(training, requests).collect()}
    assert got == {(f, m): pytest.approx(d, abs=1e-12) for f in MODEL_FEATURES for m, d in (("a", 0.5), ("b", 0), ("c", 1))}


def test_drift_of_all_requests(spark, small_dir):
    training = listing_jobs.prepare_features(spark, small_dir).toPandas()
    requests = request_jobs.request_features(spark, small_dir).toPandas().drop_duplicates("request_id")
    sent = read_price_requests(spark, small_dir).toPandas().drop_duplicates("request_id")
    requests = requests.merge(sent[["request_id", "submitted_at"]], on="request_id")
    requests["month"] = requests.submitted_at.dt.to_period("M").dt.start_time.dt.date
    got = monitoring_jobs.request_feature_drift(spark, small_dir).toPandas().set_index(["feature", "month"])
    assert len(got) == 14 * requests.month.nunique() or got.n.min() >= 1
    for feature in MODEL_FEATURES:
        a = np.sort(training[feature].dropna().round(6))
        for month, part in requests.groupby("month"):
            b = np.sort(part[feature].dropna().round(6))
            if not len(b):
                continue
            at = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            row = got.loc[(feature, month)]
            assert row.n == len(b) and row.distance == pytest.approx(gap, abs=1e-9)
            assert row.training_mean == pytest.approx(training[feature].mean()) and row.request_mean == pytest.approx(part[feature].mean())


def test_band_coverage(spark, small_dir):
    run = model_pipeline.train_price_model(read_listings(spark, small_dir), params=ForestParams(num_trees=12, max_depth=6))
    rows = {r["price_range"]: r for r in monitoring_jobs.band_coverage(run).collect()}
    everything = rows.pop("All")
    assert everything["n"] == run.metrics["test_rows"] == sum(r["n"] for r in rows.values())
    assert everything["covered"] == sum(r["covered"] for r in rows.values())
    assert 0 < everything["coverage_pct"] <= 100

"""Calibrated bands, contributions and models of sale prices with small forests over the smallest listings table."""

import math

import pandas as pd
import pytest

from homescope.operators.training import ForestParams, PriceModel
from homescope.plans import model_pipeline, pricing_jobs, request_jobs
from homescope.sources import read_listings

SMALL = ForestParams(num_trees=12, max_depth=6)


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return model_pipeline.train_price_model(read_listings(spark, small_dir), SMALL)


def test_band_factor(spark):
    def factor(rows):
        return pricing_jobs.band_factor(spark.createDataFrame(rows, "price double, predicted_price double, prediction_std double"))

    rows = [(100.0, 100.0 + k, 2.0) for k in range(1, 20)]
    assert factor(rows + [(1.0, 2.0, 0.0)]) == 9.5
    assert factor(rows + [(1.0, 2.0, 0.0)] * 2) is None
    assert factor([(5.0, 5.0, 0.0)]) == 0 and factor([]) is None


def test_band_holds_unseen_homes(spark, small_dir, run):
    requests = request_jobs.request_features(spark, small_dir)
    got = pricing_jobs.calibrated_prices(run, requests.union(requests)).toPandas()
    assert sorted(got.request_id) == sorted({r[0] for r in requests.select("request_id").collect()})
    assert got.band_factor.nunique() == 1
    assert (got.ci_high - got.predicted_price).to_numpy() == pytest.approx((got.band_factor * got.prediction_std).to_numpy(), abs=1e-6)


def test_contributions_add_up(spark, small_dir, run):
    requests = request_jobs.request_features(spark, small_dir)
    got = pricing_jobs.explain_prices(run.model, requests).toPandas()
    served = model_pipeline.price_validated(run.model, request_jobs.validate_requests(spark, small_dir).where("error_kind IS NULL"), with_band=False)
    served = served.select("request_id", "predicted_price").toPandas().drop_duplicates("request_id").set_index("request_id").predicted_price
    total = got.groupby("request_id").agg(credit=("contribution", "sum"), base=("base_price", "first"), rows=("feature", "nunique"))
    assert set(total.index) == set(served.index) and set(total.rows) == {14} and total.base.nunique() == 1
    assert (total.base + total.credit).to_numpy() == pytest.approx(served[total.index].to_numpy(), rel=1e-9)
    assert got[got.feature == "is_luxury"].contribution.max() <= 1e-6


def test_sale_prices(spark, small_dir, tmp_path):
    sales = spark.read.parquet(f"{small_dir}/sale_valuations.parquet")
    model, report = pricing_jobs.learn_from_sales(read_listings(spark, small_dir), sales, SMALL)
    assert model.forest._shared is None, "the comparison must not keep forests in memory"
    got = {r["learned_from"]: r for r in report.collect()}
    last = sales.toPandas().sort_values(["sold_at", "valuation_id"]).drop_duplicates("listing_id", keep="last")
    homes = model_pipeline.cleaning.preprocess_listings(read_listings(spark, small_dir))[0].where("price > 0").select("listing_id").toPandas()
    last = last[(last.sale_price > 0) & last.listing_id.isin(homes.listing_id)].sort_values(["sold_at", "listing_id"])
    n_test = math.ceil(len(last) / 5)
    assert set(got) == {"sale_price", "asking_price"}
    for r in got.values():
        assert (r["train_rows"], r["test_rows"]) == (len(last) - n_test, n_test)
        assert pd.Timestamp(r["test_from"]) == last.sold_at.iloc[-n_test] and r["test_r2"] > 0.4
    model.save(spark, str(tmp_path / "model"))
    assert PriceModel.load(spark, str(tmp_path / "model")).price_max == model.price_max
    none, report = pricing_jobs.learn_from_sales(read_listings(spark, small_dir), sales.where("false"), SMALL)
    assert none is None and report.collect() == []

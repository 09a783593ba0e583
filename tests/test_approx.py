"""Approximate quantile jobs: returned values are data values within the rank tolerance."""

import pytest
from pyspark.sql import functions as F

from homescope.operators import cleaning
from homescope.plans import listing_jobs, valuation_jobs
from homescope.sources import read_listings, read_valuations

TOLERANCE = 0.001


def _rank_ok(values, v, f):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= (f + TOLERANCE) * n and at_most >= (f - TOLERANCE) * n


@pytest.fixture(scope="module")
def kept_prices(spark, small_dir):
    kept = cleaning.clean_listings(read_listings(spark, small_dir))
    return [r[0] for r in kept.select("price").collect()]


def test_approx_describe_price(spark, small_dir, kept_prices):
    r = listing_jobs.approx_describe_price(spark, small_dir).first()
    exact = listing_jobs.describe_price(spark, small_dir).first()
    for col, f in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert _rank_ok(kept_prices, r[col], f)
    for col in ("count", "mean", "std", "min", "max"):
        assert r[col] == pytest.approx(exact[col])


def test_approx_cleaning_summary(spark, small_dir, kept_prices):
    r = listing_jobs.approx_cleaning_summary(spark, small_dir).first()
    assert _rank_ok(kept_prices, r["median_price"], 0.5)
    exact = listing_jobs.cleaning_summary(spark, small_dir).first()
    assert (r["rows_removed"], r["rows_kept"]) == (exact["rows_removed"], exact["rows_kept"])


def test_approx_luxury_threshold(spark, small_dir):
    parsed = cleaning.parse_listing_fields(read_listings(spark, small_dir))
    prices = [r[0] for r in parsed.where(F.col("price").isNotNull()).select("price").collect()]
    r = listing_jobs.approx_luxury_threshold(spark, small_dir).first()
    assert _rank_ok(prices, r["price_p75"], 0.75)
    assert r["priced_rows"] == len(prices)
    assert r["luxury_rows"] == sum(1 for p in prices if p >= r["price_p75"])


def test_approx_price_quantile_bins_laws(spark, small_dir, kept_prices):
    rows = listing_jobs.approx_price_quantile_bins(spark, small_dir).orderBy("price_bin").collect()
    assert sum(r["n"] for r in rows) == len(kept_prices)
    assert rows[-1]["upper_edge"] == max(kept_prices)
    lower = min(kept_prices) - 1
    for r in rows:
        assert r["n"] == sum(1 for p in kept_prices if lower < p <= r["upper_edge"])
        lower = r["upper_edge"]


def test_approx_feature_medians(spark, small_dir):
    approx = {r["feature"]: r for r in listing_jobs.approx_feature_medians(spark, small_dir).collect()}
    exact = {r["feature"]: r for r in listing_jobs.feature_medians(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    rows, _ = cleaning.preprocess_listings(read_listings(spark, small_dir))
    for f, r in approx.items():
        assert r["non_null"] == exact[f]["non_null"]
        values = [float(v[0]) for v in rows.select(f).collect() if v[0] is not None]
        assert _rank_ok(values, r["median"], 0.5)


def test_approx_error_summary(spark, small_dir):
    test_rows = read_valuations(spark, small_dir).where("split = 'test'")
    by_version = {}
    for r in test_rows.select("model_version", F.abs(F.col("predicted") - F.col("actual")).alias("e")).collect():
        by_version.setdefault(r["model_version"], []).append(r["e"])
    for r in valuation_jobs.approx_error_summary(spark, small_dir).collect():
        errors = by_version[r["model_version"]]
        assert r["n"] == len(errors)
        assert _rank_ok(errors, r["median_abs_error"], 0.5)
        assert _rank_ok(errors, r["p95_abs_error"], 0.95)
        assert r["max_abs_error"] == pytest.approx(max(errors))


"""Jobs against the plain SQL statements of their results, run in DuckDB."""

import os

import pytest

from homescope.plans import listing_jobs as LJ
from homescope.plans import listing_sql as L
from homescope.plans import request_jobs as RJ
from homescope.plans import request_sql as R
from homescope.plans import valuation_jobs as VJ
from homescope.plans import valuation_sql as V
from homescope.streaming import requests as RS
from tests.oracle import compare

CASES = [
    (LJ.parse_listing_fields, L.PARSE_LISTING_FIELDS_SQL),
    (LJ.listing_ratios, L.LISTING_RATIOS_SQL),
    (LJ.market_timing_features, L.MARKET_TIMING_FEATURES_SQL),
    (LJ.size_categories, L.SIZE_CATEGORIES_SQL),
    (LJ.luxury_threshold, L.LUXURY_THRESHOLD_SQL),
    (LJ.status_codes, L.STATUS_CODES_SQL),
    (LJ.preprocess_listings, L.PREPROCESS_LISTINGS_SQL),
    (LJ.cleaning_summary, L.CLEANING_SUMMARY_SQL),
    (LJ.describe_price, L.DESCRIBE_PRICE_SQL),
    (LJ.column_ranges, L.COLUMN_RANGES_SQL),
    (LJ.status_counts, L.STATUS_COUNTS_SQL),
    (LJ.size_category_counts, L.SIZE_CATEGORY_COUNTS_SQL),
    (LJ.correlation_matrix, L.CORRELATION_MATRIX_SQL),
    (LJ.price_correlations, L.PRICE_CORRELATIONS_SQL),
    (LJ.feature_medians, L.FEATURE_MEDIANS_SQL),
    (LJ.prepare_features, L.PREPARE_FEATURES_SQL),
    (LJ.price_quantile_bins, L.PRICE_QUANTILE_BINS_SQL),
    (LJ.stratified_split, L.STRATIFIED_SPLIT_SQL),
    (LJ.rejected_listings, L.REJECTED_LISTINGS_SQL),
    (LJ.monthly_sales_report, L.MONTHLY_SALES_REPORT_SQL),
    (LJ.assign_folds, L.ASSIGN_FOLDS_SQL),
    (VJ.regression_metrics, V.REGRESSION_METRICS_SQL),
    (VJ.test_mape, V.TEST_MAPE_SQL),
    (VJ.valuation_residuals, V.VALUATION_RESIDUALS_SQL),
    (VJ.error_summary, V.ERROR_SUMMARY_SQL),
    (VJ.price_range_bins, V.PRICE_RANGE_BINS_SQL),
    (VJ.error_by_price_range, V.ERROR_BY_PRICE_RANGE_SQL),
    (VJ.model_scorecard, V.MODEL_SCORECARD_SQL),
    (RJ.validate_requests, R.VALIDATE_REQUESTS_SQL),
    (RJ.request_features, R.REQUEST_FEATURES_SQL),
    (RJ.comparable_listings, R.COMPARABLE_LISTINGS_SQL),
    (RJ.prediction_band, R.PREDICTION_BAND_SQL),
    (RJ.format_estimates, R.FORMAT_ESTIMATES_SQL),
    (RS.request_error_counts_stream, R.REQUEST_ERROR_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} data not present")
    problem = compare(job(spark, data_dir), data_dir, sql)
    assert problem is None, problem

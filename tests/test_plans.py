"""Physical-plan checks: no Python evaluation, pruned scans, pushed filters."""

import pytest

from homescope.plans import listing_jobs, request_jobs, valuation_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    listing_jobs.parse_listing_fields, listing_jobs.listing_ratios, listing_jobs.column_ranges,
    listing_jobs.status_counts, valuation_jobs.regression_metrics, valuation_jobs.error_by_price_range,
    request_jobs.validate_requests, request_jobs.request_features, request_jobs.prediction_band,
])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(listing_jobs.size_categories(spark, small_dir))
    assert "ReadSchema: struct<listing_id:bigint,sqft:string>" in plan


def test_split_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(valuation_jobs.test_mape(spark, small_dir))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in plan


def test_profiles_aggregate_partially_before_the_exchange(spark, small_dir):
    plan = _plan(valuation_jobs.regression_metrics(spark, small_dir))
    assert plan.count("HashAggregate") >= 2

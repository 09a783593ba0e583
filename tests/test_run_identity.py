"""A training run belongs to the state of its input files."""

from homescope.plans.listing_sql import MODEL_FEATURES
from homescope.operators.training import ForestParams
from homescope.plans.model_pipeline import _run_key
from homescope.sources import read_listings


def test_changed_listings_are_other_input(spark, small_dir, scratch):
    def key():
        return _run_key(read_listings(spark, scratch), ForestParams(), MODEL_FEATURES, False)

    path = f"{scratch}/listings.parquet"
    rows = read_listings(spark, small_dir)
    rows.limit(50).coalesce(1).write.parquet(path)
    first = key()
    assert key() == first
    rows.limit(90).coalesce(1).write.mode("overwrite").parquet(path)
    assert key() != first


def test_derived_rows_have_an_identity(spark, small_dir):
    rows = read_listings(spark, small_dir).groupBy("listing_id").count()
    assert _run_key(rows, ForestParams(), MODEL_FEATURES, False) == _run_key(rows, ForestParams(), MODEL_FEATURES, False)

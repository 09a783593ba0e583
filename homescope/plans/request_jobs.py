"""Jobs over pricing requests and stored per-tree predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions.features import LEAK_FREE_FEATURES, MODEL_FEATURES
from homescope.operators import cleaning, comparables, preparation, scoring
from homescope.plans import model_pipeline
from homescope.sources import read_listings, read_price_requests, read_tree_predictions

BAND_COLUMNS = ("predicted_price", "prediction_std", "ci_low", "ci_high")
TEXT_COLUMNS = ("price_text", "low_text", "high_text", "std_text")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request typed field by field, with its first missing or invalid field and range flag."""
    return scoring.validate_requests(read_price_requests(spark, data_dir))


def _valid(spark, data_dir) -> DataFrame:
    return validate_requests(spark, data_dir).where(F.col("error_kind").isNull())


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 serving-rule features of every valid request."""
    return scoring.serving_features(_valid(spark, data_dir)).select("request_id", *MODEL_FEATURES)


def consistent_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 training-rule features of every valid request, with listing statistics.

    Status codes come from the vocabulary of all raw listings; a NULL log of
    days is filled with its median over cleaned listings.
    """
    raw = read_listings(spark, data_dir)
    parsed = cleaning.parse_listing_fields(raw)
    codes = cleaning.StatusCodes.learn(parsed)
    medians = preparation.feature_medians(cleaning.clean_listings(raw), ("days_on_market_log",))
    return scoring.consistent_features(_valid(spark, data_dir), codes, medians).select(
        "request_id", *LEAK_FREE_FEATURES
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five real listings most like the home of each valid request, with their asking prices."""
    listings = cleaning.clean_listings(read_listings(spark, data_dir)).where("price > 0")
    return comparables.comparable_listings(_valid(spark, data_dir), listings)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forest prediction for every valid request (the default model)."""
    run = model_pipeline.default_run(read_listings(spark, data_dir))
    priced = model_pipeline.price_validated(run.model, _valid(spark, data_dir), with_band=False)
    return priced.select("request_id", "predicted_price")


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and tree-spread band for every valid request."""
    run = model_pipeline.default_run(read_listings(spark, data_dir))
    priced = model_pipeline.price_validated(run.model, _valid(spark, data_dir))
    return priced.select("request_id", *BAND_COLUMNS)


def price_request_table(model, requests: DataFrame) -> DataFrame:
    """Validate, price and format a raw request table; error rows get NULL estimates."""
    validated = scoring.validate_requests(requests)
    priced = model_pipeline.price_validated(model, validated)
    return scoring.format_estimates(priced).select(
        "request_id", "error_kind", "error_field", "in_range", *BAND_COLUMNS, *TEXT_COLUMNS
    )


def price_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request validated, priced with the trained model and formatted; bad rows get NULLs."""
    run = model_pipeline.default_run(read_listings(spark, data_dir))
    return price_request_table(run.model, read_price_requests(spark, data_dir))


def prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and 1.96-sigma band of each stored per-tree array."""
    return scoring.band_from_tree_predictions(read_tree_predictions(spark, data_dir)).select(
        "request_id", "model_version", "n_trees", *BAND_COLUMNS
    )


def format_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar text for the price, band and spread of every non-empty stored per-tree array."""
    band = prediction_band(spark, data_dir).where(F.col("n_trees") > 0)
    return scoring.format_estimates(band).select("request_id", *TEXT_COLUMNS)

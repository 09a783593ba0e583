"""Declared raw schemas and readers for the four stored tables.

Tables are read with their declared schema rather than an inferred one, so a
file with a drifted type fails at the scan instead of deep inside a job.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan of whatever query is built on top of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("mls_number", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("beds", T.StringType()),
    T.StructField("baths", T.StringType()),
    T.StructField("sqft", T.StringType()),
    T.StructField("days_on_market", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("lot_acres", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

PRICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("beds", T.StringType()),
    T.StructField("baths", T.StringType()),
    T.StructField("sqft", T.StringType()),
    T.StructField("days_on_market", T.StringType()),
    T.StructField("status", T.StringType()),
])

VALUATIONS_SCHEMA = T.StructType([
    T.StructField("valuation_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TREE_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("tree_predictions", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "price_requests": PRICE_REQUESTS_SCHEMA,
    "valuations": VALUATIONS_SCHEMA,
    "tree_predictions": TREE_PREDICTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (or the file's own, if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests")


def read_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valuations")


def read_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_predictions")

"""Jobs over stored valuations: accuracy and error analysis per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.operators import evaluation
from homescope.sources import read_table, read_valuations

BY_MODEL = ("model_version",)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valuations(spark, data_dir).where(F.col("split") == "test")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mse, mae, r2 per (model_version, split)."""
    return evaluation.regression_metrics(read_valuations(spark, data_dir), by=("model_version", "split"))


def test_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of each model version on its test rows, skipping zero actual prices."""
    return evaluation.mape(_test_rows(spark, data_dir), by=BY_MODEL)


def valuation_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, absolute and percentage error of every stored estimate."""
    return evaluation.residuals(read_valuations(spark, data_dir)).select(
        "valuation_id", "model_version", "split", "actual", "predicted", "error", "abs_error", "pct_error"
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, exact median / 95th-percentile / max absolute error and MAPE per model version."""
    return evaluation.error_summary(_test_rows(spark, data_dir), by=BY_MODEL)


def approx_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error summary with approximate percentiles, one grouped pass."""
    return evaluation.error_summary(_test_rows(spark, data_dir), by=BY_MODEL, approx=True)


def price_range_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width price ranges of each model version's test rows."""
    return evaluation.price_range_bins(_test_rows(spark, data_dir), by=BY_MODEL).select(
        "valuation_id", "model_version", "actual", "price_range"
    )


def error_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and row count per non-empty price range of each model version."""
    return evaluation.error_by_price_range(_test_rows(spark, data_dir), by=BY_MODEL).select(
        "model_version", "price_range", "range_order", "n", "mape"
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model version: train and test metrics and test error statistics.

    Three small aggregates over the same scan are joined on model_version;
    each has one row per version.
    """
    val = read_valuations(spark, data_dir)
    versions = val.select("model_version").distinct()
    metrics = evaluation.regression_metrics(val, by=("model_version", "split"))
    train = metrics.where(F.col("split") == "train").select(
        "model_version", F.col("mse").alias("train_mse"), F.col("r2").alias("train_r2"))
    test = metrics.where(F.col("split") == "test").select(
        "model_version", F.col("n").alias("test_n"), F.col("mse").alias("test_mse"),
        F.col("r2").alias("test_r2"), F.col("mae").alias("test_mae"))
    test_rows = val.where(F.col("split") == "test")
    mape = evaluation.mape(test_rows, by=BY_MODEL).select("model_version", F.col("mape").alias("test_mape"))
    errors = evaluation.error_summary(test_rows, by=BY_MODEL).select(
        "model_version", "bias", "median_abs_error", "p95_abs_error", "max_abs_error")
    out = versions
    for part in (train, test, mape, errors):
        out = out.join(part, "model_version", "left")
    return out.select(
        "model_version", "train_mse", "train_r2", "test_n", "test_mse", "test_r2", "test_mae",
        "test_mape", "bias", "median_abs_error", "p95_abs_error", "max_abs_error",
    )


def model_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out bias and MAPE of each model version per month (UTC) in which it scored homes.

    Hold-out rows are the test rows of the stored valuations and all later sales.
    ``mape_change`` is against the version's earliest month.
    """
    tested = _test_rows(spark, data_dir).select("model_version", "scored_at", "predicted", "actual")
    sold = read_table(spark, data_dir, "sale_valuations").select("model_version", "scored_at", "predicted", F.col("sale_price").alias("actual"))
    utc = F.to_utc_timestamp("scored_at", F.current_timezone())
    error = F.col("predicted") - F.col("actual")
    months = tested.union(sold).groupBy("model_version", F.trunc(utc, "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"),
        (100 * F.avg(F.when(F.col("actual") != 0, F.abs(error / F.nullif("actual", F.lit(0.0)))))).alias("mape"),
    )
    first = F.first("mape").over(Window.partitionBy("model_version").orderBy("month"))
    return months.withColumn("mape_change", F.col("mape") - first)

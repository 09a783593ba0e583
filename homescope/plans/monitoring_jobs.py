"""Whether the served model still does what users are told, and still meets the homes it learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions.features import MODEL_FEATURES
from homescope.operators import cleaning, evaluation, preparation, scoring
from homescope.operators.ordering import running_total
from homescope.plans import model_pipeline
from homescope.session import materialize
from homescope.sources import read_listings, read_price_requests


def band_coverage(run: model_pipeline.ModelRun) -> DataFrame:
    """How often the served band holds the true price of hold-out homes, per price range and in all.

    Each hold-out row is priced as a request for that home would be, so it meets the serving rules for
    features and no luxury flag.
    """
    codes = run.model.listing_state.codes.table.select("status", "status_encoded")
    homes = run.split_rows.where("split = 'test'").join(F.broadcast(codes), "status_encoded").select(
        "listing_id", F.col("price").alias("actual"), "beds", "baths", "sqft", "days_on_market",
        F.coalesce("status", F.lit(scoring.DEFAULT_STATUS)).alias("status"), F.lit(None).cast("string").alias("error_kind"))
    priced = model_pipeline.price_validated(run.model, homes, key="listing_id").withColumnRenamed("predicted_price", "predicted")
    rows = evaluation.price_range_bins(priced).select("price_range", "range_order", "actual", "predicted", "ci_low", "ci_high")
    everything = rows.withColumns({"price_range": F.lit("All"), "range_order": F.lit(0)})
    held = F.count_if(F.col("actual").between(F.col("ci_low"), F.col("ci_high")))
    found = rows.unionByName(everything).groupBy("price_range", "range_order").agg(
        F.count("*").alias("n"), held.alias("covered"), F.avg(F.col("predicted") - F.col("actual")).alias("bias"))
    return found.select("price_range", "range_order", "n", "covered", (100 * F.col("covered") / F.col("n")).alias("coverage_pct"), "bias")


def served_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of hold-out homes whose price lies in the band that users see as a 95% interval."""
    return band_coverage(model_pipeline.default_run(read_listings(spark, data_dir)))


def _values(rows: DataFrame, *keep: str) -> DataFrame:
    """(feature, value) of all model features, without nulls."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in MODEL_FEATURES)
    return rows.selectExpr(*keep, f"stack({len(MODEL_FEATURES)}, {pairs}) AS (feature, value)").where("value IS NOT NULL")


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """The greatest gap between the distributions of a feature in training and in each month's requests.

    ``training`` and ``requests`` have the model features, ``requests`` also month. Values are compared at six
    decimals. Each distinct value moves the gap by its share of the training rows less its share of the month's
    requests. All moves of a feature and month add up to nothing, so one running sum over the sorted
    values of all of them gives every gap, however many values a feature has.
    """
    # Written down first: the rules behind each feature would otherwise be worked out again for every one.
    learnt = _values(materialize(training.select(*MODEL_FEATURES)))
    asked = _values(materialize(requests.select("month", *MODEL_FEATURES)), "month")
    means = learnt.groupBy("feature").agg(F.avg("value").alias("training_mean"), F.count("*").alias("_learnt"))
    months = asked.groupBy("feature", "month").agg(F.avg("value").alias("request_mean"), F.count("*").alias("n")).join(F.broadcast(means), "feature")
    at = F.round("value", 6).alias("value")
    learnt = learnt.groupBy("feature", at).agg(F.count("*").alias("c")).join(F.broadcast(months.select("feature", "month", "_learnt")), "feature")
    asked = asked.groupBy("feature", "month", at).agg(F.count("*").alias("c")).join(F.broadcast(months.select("feature", "month", "n")), ["feature", "month"])
    moves = learnt.select("feature", "month", "value", (F.col("c") / F.col("_learnt")).alias("move")).unionByName(
        asked.select("feature", "month", "value", (-F.col("c") / F.col("n")).alias("move")))
    moves = moves.groupBy("feature", "month", "value").agg(F.sum("move").alias("move"))
    gaps = running_total(moves, "feature", "month", "value", amount="move")
    distance = gaps.groupBy("feature", "month").agg(F.max(F.abs(F.col("before") + F.col("move"))).alias("distance"))
    return months.join(distance, ["feature", "month"]).select("feature", "month", "n", "training_mean", "request_mean", "distance")


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requested homes are from those that the model learnt from, per feature."""
    rows, _ = cleaning.preprocess_listings(read_listings(spark, data_dir))
    training, _ = preparation.prepare_features(rows, preparation.missing_medians(rows))
    requests = read_price_requests(spark, data_dir).dropDuplicates(["request_id"])
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("submitted_at") / 86_400_000_000).cast("int"))
    months = requests.select("request_id", F.trunc(day, "month").alias("month"))
    valid = scoring.validate_requests(requests).where("error_kind IS NULL")
    return feature_drift(training, scoring.serving_features(valid).join(months, "request_id"))

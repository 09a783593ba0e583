"""Prices that can be relied on and explained: calibrated bands, feature contributions, models of sale prices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions.features import LEAK_FREE_FEATURES
from homescope.operators import cleaning, preparation, scoring, training
from homescope.operators.ordering import number_rows, running_total
from homescope.operators.training import ForestParams, PriceModel
from homescope.plans import model_pipeline, request_jobs
from homescope.session import checkpoint_dir, materialize
from homescope.sources import read_listings
from homescope.sources.tables import read_table

COVERED_PERCENT = 95


def band_factor(priced: DataFrame, percent: int = COVERED_PERCENT) -> float | None:
    """The least k for which k times the spread covers the error of ``percent`` of the homes.

    ``priced`` has price, predicted_price and prediction_std. None without homes, or if too many have an
    error but no spread.
    """
    error, spread = F.abs(F.col("predicted_price") - F.col("price")), F.col("prediction_std")
    needed = F.when(error == 0, 0.0).when(spread > 0, error / spread).otherwise(float("inf"))
    counts = priced.select(needed.alias("k")).groupBy("k").agg(F.count("*").alias("homes"))
    upto = running_total(counts, "k", amount="homes").withColumn("upto", F.col("before") + F.col("homes"))
    upto = materialize(upto)
    n = upto.agg(F.max("upto")).first()[0]
    if not n:
        return None
    k = upto.where(100 * F.col("upto") >= percent * n).agg(F.min("k")).first()[0]
    return None if k == float("inf") else k


def calibrated_prices(run: model_pipeline.ModelRun, requests: DataFrame) -> DataFrame:
    """Prices of request features, with a band as wide as the model's hold-out errors demand.

    Hold-out homes with a copy among the training rows are left out: the model knows their price.
    """
    model = run.model

    def price(rows: DataFrame) -> DataFrame:
        return scoring.predict_with_band(model.forest, model.squares, rows, list(model.features)).drop("ci_low", "ci_high")

    known = run.split_rows.where("split = 'train'").select("listing_id").distinct()
    unseen = run.split_rows.where("split = 'test'").join(known, "listing_id", "left_anti")
    factor = F.lit(band_factor(price(unseen.select("price", *model.features)))).cast("double")
    filled = preparation.fill_with_medians(requests.dropDuplicates(["request_id"]), model.medians, model.features)
    priced = price(filled.select("request_id", *model.features)).withColumn("band_factor", factor)
    half = F.col("band_factor") * F.col("prediction_std")
    return priced.withColumns({"ci_low": F.col("predicted_price") - half, "ci_high": F.col("predicted_price") + half})


def price_requests_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request priced as a training home would be, with a band that holds 95% of unseen homes' prices."""
    run = model_pipeline.leak_free_run(read_listings(spark, data_dir))
    return calibrated_prices(run, request_jobs.consistent_request_features(spark, data_dir))


def _forest_nodes(model: PriceModel) -> dict[str, np.ndarray]:
    """All nodes of the forest as arrays, tree after tree; leaves have feature -1."""
    trees = model.forest.nodes
    sizes = [len(tree["value"]) for tree in trees]
    roots = np.cumsum(sizes) - sizes
    value, feature, cut, child = (np.concatenate([tree[name] for tree in trees]) for name in ("value", "feature", "cut", "child"))
    child = child + np.repeat(roots, sizes)
    leaf = child == np.arange(len(child))
    threshold = np.zeros(len(value))
    for k, edges in enumerate(model.forest.edges):
        at = np.flatnonzero(~leaf & (feature == k))
        threshold[at] = edges[cut[at]]
    return {"roots": roots, "value": value, "threshold": threshold, "feature": np.where(leaf, -1, feature), "left": child, "right": child + 1}


def feature_credits(nodes: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """What each feature adds to the mean root value on the way to the leaves; rows and columns as in ``x``."""
    credits = np.zeros(x.shape)
    for root in nodes["roots"]:
        rows, at = np.arange(len(x)), np.full(len(x), root)
        while True:
            inner = nodes["feature"][at] >= 0
            rows, at = rows[inner], at[inner]
            if not len(rows):
                break
            feature = nodes["feature"][at]
            below = np.where(x[rows, feature] <= nodes["threshold"][at], nodes["left"][at], nodes["right"][at])
            credits[rows, feature] += nodes["value"][below] - nodes["value"][at]
            at = below
    return credits / len(nodes["roots"])


def explain_prices(model: PriceModel, requests: DataFrame) -> DataFrame:
    """One row per request and feature: the dollars that the feature adds to the average price.

    Each split on a home's way through a tree moves the mean price of the training homes it is among; the
    move is credited to the split's feature.
    """
    names = list(model.features)
    spark = requests.sparkSession
    nodes = _forest_nodes(model)
    shared, base = spark.sparkContext.broadcast(nodes), float(nodes["value"][nodes["roots"]].mean())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[names].to_numpy(float)
            credits = feature_credits(shared.value, x)
            yield pd.DataFrame({
                "request_id": np.repeat(batch["request_id"].to_numpy(), len(names)), "feature": names * len(batch), "feature_value": x.ravel(),
                "contribution": credits.ravel(), "base_price": base, "predicted_price": np.repeat(base + credits.sum(axis=1), len(names)),
            })

    filled = preparation.fill_with_medians(requests.dropDuplicates(["request_id"]), model.medians, names)
    return filled.select("request_id", *names).mapInPandas(
        run, "request_id long, feature string, feature_value double, contribution double, base_price double, predicted_price double")


def explain_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dollars each feature of a requested home adds to or takes from the average price."""
    run = model_pipeline.default_run(read_listings(spark, data_dir))
    return explain_prices(run.model, request_jobs.request_features(spark, data_dir))


def latest_sales(sales: DataFrame) -> DataFrame:
    """listing_id, sale_price and sold_at of each home's last sale, if its price is above 0."""
    last = F.max_by(F.struct("sale_price", "sold_at"), F.struct("sold_at", "valuation_id")).alias("sale")
    return sales.groupBy("listing_id").agg(last).select("listing_id", "sale.*").where("sale_price > 0")


def learn_from_sales(raw: DataFrame, sales: DataFrame, params: ForestParams = ForestParams()) -> tuple[PriceModel | None, DataFrame]:
    """A model of sale prices, and how it does on later sales beside one of asking prices.

    The last fifth of the sold homes tests both models, which learn from the same other homes. The model can be
    saved and price requests like any other; it is None, and the comparison empty, with fewer than two homes.
    """
    spark = raw.sparkSession
    rows, state = cleaning.preprocess_listings(raw)
    rows = materialize(rows.select("listing_id", "price", *LEAK_FREE_FEATURES))
    medians = preparation.feature_medians(rows, LEAK_FREE_FEATURES)
    homes = preparation.fill_with_medians(rows, medians, LEAK_FREE_FEATURES).where("price > 0").dropDuplicates(["listing_id"])
    sold = materialize(number_rows(homes.join(latest_sales(sales), "listing_id"), "sold_at", "listing_id"))
    n = sold.count()
    n_train = n - -(-n // 5)
    train, test = sold.where(F.col("place") < n_train), sold.where(F.col("place") >= n_train)
    model, reports = None, []
    for name, label in (("sale_price", "sale_price"), ("asking_price", "price")) if n_train else ():
        learnt = train.withColumn("price", F.col(label).cast("double"))
        forest = training.fit_forest(training.training_table(learnt, LEAK_FREE_FEATURES, n_rows=n_train), params)
        if model is None:
            low, high, mean = learnt.agg(F.min("price"), F.max("price"), F.avg("price")).first()
            squares = scoring.square_forest(spark, forest, f"{checkpoint_dir(spark)}/models", mean)
            model = PriceModel(forest, squares, LEAK_FREE_FEATURES, params, state, medians, low, high)
        priced = scoring.predict_prices(forest, test.select("sale_price", "sold_at", *LEAK_FREE_FEATURES), LEAK_FREE_FEATURES)
        # Written down at once, so that the driver need not hold both forests and what was sent of them.
        reports.append(materialize(priced.withColumn("learned_from", F.lit(name))))
        forest.release()
    if model is None:
        reports = [test.select("sale_price", "sold_at", F.lit(0.0).alias("predicted_price"), F.lit("").alias("learned_from")).where("false")]
    error = F.col("predicted_price") - F.col("sale_price")
    spread = F.when(F.min("sale_price") < F.max("sale_price"), F.var_pop("sale_price"))
    report = reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])
    return model, report.groupBy("learned_from").agg(
        F.lit(n_train).cast("long").alias("train_rows"), F.count("*").alias("test_rows"), F.min("sold_at").alias("test_from"),
        F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("test_mae"), (100 * F.avg(F.abs(error / F.col("sale_price")))).alias("test_mape"),
        (1 - F.avg(error * error) / spread).alias("test_r2"),
    )


def train_on_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether learning what homes sell for beats learning what sellers ask, judged by later sales.

    The model of sale prices is kept under ``models/sale-prices-*`` in checkpoint storage for pricing.
    """
    model, report = learn_from_sales(read_listings(spark, data_dir), read_table(spark, data_dir, "sale_valuations"))
    if model is not None:
        model.save(spark, f"{checkpoint_dir(spark)}/models/sale-prices-{uuid.uuid4().hex}")
    return report

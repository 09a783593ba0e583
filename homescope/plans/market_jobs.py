"""What homes should cost, judged by models that never saw the price in question."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions.features import LEAK_FREE_FEATURES
from homescope.operators import cleaning, preparation, sampling, scoring, training
from homescope.operators.training import ForestParams
from homescope.session import checkpoint_dir, materialize
from homescope.sources import read_listings
from homescope.sources.tables import read_table

OUT_OF_FOLD_SALT = "out-of-fold"


def model_homes(raw: DataFrame) -> DataFrame:
    """listing_id, price, status and the leak-free features of all cleaned listings, written down."""
    rows, _ = cleaning.preprocess_listings(raw)
    rows = materialize(rows.select("listing_id", "price", "status", *LEAK_FREE_FEATURES))
    return preparation.fill_with_medians(rows, preparation.missing_medians(rows, LEAK_FREE_FEATURES), LEAK_FREE_FEATURES)


def price_with(table: DataFrame, homes: DataFrame, params: ForestParams) -> DataFrame:
    """``homes`` with the price and band of a forest fitted on an assembled training table."""
    spark = table.sparkSession
    forest = training.fit_forest(table, params)
    centre = table.agg(F.avg(training.LABEL_COL)).first()[0]
    squares = scoring.square_forest(spark, forest, f"{checkpoint_dir(spark)}/models", centre)
    return scoring.predict_with_band(forest, squares, homes, list(LEAK_FREE_FEATURES))


def out_of_fold_prices(homes: DataFrame, folds: int = 5, params: ForestParams = ForestParams()) -> DataFrame:
    """Each home once, priced by the forest that learnt from all other folds.

    Whole homes are dealt to folds by a hash of their id, so copies stay together, and the price of a home
    has no part in its own estimate.
    """
    ids = homes.select("listing_id").distinct()
    dealt = materialize(homes.join(sampling.assign_folds(ids, folds, seed=params.seed, salt=OUT_OF_FOLD_SALT), "listing_id"))
    table = training.training_table(dealt, LEAK_FREE_FEATURES, keep=["fold"])
    once = dealt.dropDuplicates(["listing_id"])

    def price(fold: int) -> DataFrame:
        return price_with(table.where(F.col("fold") != fold), once.where(F.col("fold") == fold), params)

    with ThreadPoolExecutor(folds) as pool:
        first, *rest = pool.map(price, range(folds))
    for part in rest:
        first = first.unionByName(part)
    return first.drop("fold")


def find_underpriced(homes: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Each home's asking price against what a model that never saw it expects."""
    priced = out_of_fold_prices(homes, params=params).withColumnRenamed("predicted_price", "expected_price")
    gap = 100 * F.try_divide(F.col("expected_price") - F.col("price"), F.col("expected_price"))
    return priced.select(
        "listing_id", "status", "price", "expected_price", "prediction_std", "ci_low", gap.alias("gap_pct"),
        ((F.col("price") > 0) & (F.col("price") < F.col("ci_low"))).alias("underpriced"),
    )


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes offered for less than the lower end of the band that other homes suggest."""
    return find_underpriced(model_homes(read_listings(spark, data_dir)))


def backtest(homes: DataFrame, sales: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Stored estimates of sold homes against those of a model trained on the homes that did not sell.

    ``sales`` has listing_id, model_version, predicted and sale_price. Sales at price 0 and of homes without
    a cleaned listing are left out.
    """
    sold = sales.select("listing_id").distinct()
    unsold = homes.join(sold, "listing_id", "left_anti")
    table = training.training_table(unsold, LEAK_FREE_FEATURES)
    priced = price_with(table, homes.join(sold, "listing_id", "left_semi").dropDuplicates(["listing_id"]), params)
    both = sales.where("sale_price <> 0").join(priced.select("listing_id", "predicted_price"), "listing_id")

    def errors(name: str, estimate: str):
        error = F.col(estimate) - F.col("sale_price")
        return F.avg(error).alias(f"{name}_bias"), (100 * F.avg(F.abs(error / F.col("sale_price")))).alias(f"{name}_mape")

    (stored_bias, stored_mape), (new_bias, new_mape) = errors("stored", "predicted"), errors("new", "predicted_price")
    compared = both.groupBy("model_version").agg(F.count("*").alias("n"), stored_bias, new_bias, stored_mape, new_mape)
    return compared.withColumn("new_is_better", F.col("new_mape") < F.col("stored_mape"))


def backtest_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a retrained model would have priced the homes that sold better than each serving version."""
    return backtest(model_homes(read_listings(spark, data_dir)), read_table(spark, data_dir, "sale_valuations"))

"""Jobs over the listings table: scan, cleaning, features, profiling, sampling.

Each job takes ``(spark, data_dir)``, reads the whole table under
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.operators import cleaning, preparation, profiling, sampling
from homescope.operators.quantiles import DEFAULT_ACCURACY, quantile_table
from homescope import sources
from homescope.session import checkpoint_dir, materialize
from homescope.sources import read_listings
from homescope.sources.tables import read_table

PREVIEW_COLUMNS = ("listing_id", "mls_number", "price", "beds", "baths", "sqft", "days_on_market", "status")


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored listing row and column, as stored, with the declared raw schema."""
    return sources.scan_listings(spark, data_dir)


def preview_listings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest listing_id, with the table's row and column counts."""
    return profiling.preview(read_listings(spark, data_dir), n, cols=PREVIEW_COLUMNS)


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with price, beds, baths, sqft and days on market read as numbers."""
    return cleaning.parse_listing_fields(read_listings(spark, data_dir))


def listing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per sqft, bed/bath ratio, rooms, sqft per room and size interactions of every row."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return cleaning.add_listing_ratios(parsed).select(
        "listing_id", "price_per_sqft", "bed_bath_ratio", "total_rooms", "sqft_per_room",
        "bed_sqft_interaction", "bath_sqft_interaction",
    )


def market_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-listing flag and log of days on market of every row."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return cleaning.add_market_timing(parsed).select(
        "listing_id", "days_on_market", "is_new_listing", "days_on_market_log"
    )


def size_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size label and ordinal code of every row from its living area."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return cleaning.add_size_category(parsed).select(
        "listing_id", "sqft", "size_category", "size_category_encoded"
    )


def _luxury_frame(parsed: DataFrame, threshold) -> DataFrame:
    thr = F.lit(threshold).cast("double")
    return parsed.agg(F.count("price").alias("priced_rows"), F.count_if(F.col("price") >= thr).alias("luxury_rows")).select(
        thr.alias("price_p75"), "priced_rows", "luxury_rows"
    )


def luxury_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75th percentile of all parsed prices, before any row is dropped."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return _luxury_frame(parsed, cleaning.luxury_threshold(parsed))


def approx_luxury_threshold(spark: SparkSession, data_dir: str,
                            accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The luxury threshold from one percentile_approx pass, for very large tables."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return _luxury_frame(parsed, parsed.agg(F.percentile_approx("price", 0.75, accuracy)).first()[0])


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status vocabulary over all raw rows: code-point order, NULL last."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return cleaning.status_vocabulary(parsed)


def preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, feature-enriched listing rows; incomplete rows dropped after learning statistics."""
    rows, _ = cleaning.preprocess_listings(read_listings(spark, data_dir))
    return rows


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and kept by cleaning, and what the kept listings cost (exact median)."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return profiling.cleaning_summary(parsed)


def approx_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning summary with an approximate median, one pass over the table."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir))
    return profiling.cleaning_summary(parsed, approx=True)


def describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of cleaned prices."""
    return profiling.describe_column(cleaning.clean_listings(read_listings(spark, data_dir)), "price")


def approx_describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary with approximate quartiles, one pass over the table."""
    kept = cleaning.clean_listings(read_listings(spark, data_dir))
    return profiling.describe_column(kept, "price", approx=True)


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of beds, baths, sqft and days on market over cleaned listings."""
    return profiling.column_ranges(cleaning.clean_listings(read_listings(spark, data_dir)))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per exact status value, ranked by count."""
    return profiling.value_counts(cleaning.clean_listings(read_listings(spark, data_dir)), "status")


def size_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per size class, empty classes included, ranked by count."""
    return profiling.category_counts(cleaning.clean_listings(read_listings(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among price and ten listing features."""
    return profiling.correlation_matrix(cleaning.clean_listings(read_listings(spark, data_dir)))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the absolute value of their correlation with price."""
    kept = cleaning.clean_listings(read_listings(spark, data_dir))
    return profiling.target_correlations(profiling.correlation_matrix(kept, rows=["price"]))


def explore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long profile table of cleaned listings.

    Rows are (section, item, statistic, value): the price summary, the ranges
    of beds, baths, sqft and days, counts per status and per size class, and
    each feature's absolute correlation with price.
    """
    kept = cleaning.clean_listings(read_listings(spark, data_dir))
    desc = profiling.describe_column(kept, "price")
    price = desc.select(F.inline(F.array(*[
        F.struct(F.lit("price").alias("section"), F.lit("price").alias("item"),
                 F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value"))
        for c in desc.columns
    ])))
    ranges = profiling.column_ranges(kept).select(F.inline(F.array(
        F.struct(F.lit("ranges").alias("section"), F.col("column_name").alias("item"),
                 F.lit("min").alias("statistic"), F.col("min_value").alias("value")),
        F.struct(F.lit("ranges").alias("section"), F.col("column_name").alias("item"),
                 F.lit("max").alias("statistic"), F.col("max_value").alias("value")),
    )))
    status = profiling.value_counts(kept, "status").select(
        F.lit("status_counts").alias("section"), F.col("status").alias("item"),
        F.lit("n").alias("statistic"), F.col("n").cast("double").alias("value"))
    sizes = profiling.category_counts(kept).select(
        F.lit("size_category_counts").alias("section"), F.col("size_category").alias("item"),
        F.lit("n").alias("statistic"), F.col("n").cast("double").alias("value"))
    corr = profiling.target_correlations(profiling.correlation_matrix(kept, rows=["price"])).select(
        F.lit("price_correlations").alias("section"), F.col("feature").alias("item"),
        F.lit("abs_corr").alias("statistic"), F.col("abs_corr").alias("value"))
    return price.unionByName(ranges).unionByName(status).unionByName(sizes).unionByName(corr)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and non-null count of each model feature over cleaned listings."""
    rows, _ = cleaning.preprocess_listings(read_listings(spark, data_dir))
    return preparation.medians_frame(spark, preparation.feature_medians(rows))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the model features, one grouped pass."""
    rows, _ = cleaning.preprocess_listings(read_listings(spark, data_dir))
    return preparation.approx_feature_medians(rows)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: the features in training order with gaps filled by their medians."""
    rows, _ = cleaning.preprocess_listings(read_listings(spark, data_dir))
    return preparation.prepare_features(rows, preparation.missing_medians(rows))[0]


def _model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id and price of every model row.

    Model rows are the cleaned listings; filling features with medians and the
    learned luxury and status columns change neither which rows they are nor
    their prices, so strata need no statistics pass before them.
    """
    return cleaning.clean_listings(read_listings(spark, data_dir)).select("listing_id", "price")


def price_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equal-frequency price stratum of every model row."""
    return sampling.quantile_bins(_model_prices(spark, data_dir)).select("listing_id", "price", "price_bin")


def approx_price_quantile_bins(spark: SparkSession, data_dir: str,
                               accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Bins from approximate edges: (price_bin, upper_edge, n) per bin."""
    prepared = _model_prices(spark, data_dir)
    n = prepared.count()
    q = sampling.quantile_bin_count(n)
    if q <= 1:
        return prepared.agg(
            F.lit(0).alias("price_bin"), F.max("price").alias("upper_edge"), F.count(F.lit(1)).alias("n")
        )
    edge_cols = [F.percentile_approx("price", i / q, accuracy) for i in range(1, q)]
    stats = prepared.agg(F.min("price"), F.max("price"), *edge_cols).first()
    lo, hi = stats[0], stats[1]
    edges = sorted(set([lo, *[stats[2 + i] for i in range(q - 1)], hi]))
    binned = prepared.withColumn("price_bin", sampling.bin_by_edges("price", edges))
    uppers = edges[1:] if len(edges) > 1 else [hi]
    upper_col = F.element_at(F.array(*[F.lit(float(u)) for u in uppers]), F.col("price_bin") + 1)
    return binned.groupBy("price_bin").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("price_bin").cast("int"), upper_col.alias("upper_edge"), "n"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact, reproducible 80/20 train/test split of the model rows by price stratum."""
    binned = sampling.quantile_bins(_model_prices(spark, data_dir)).select("listing_id", "price", "price_bin")
    return sampling.stratified_split(materialize(binned)).select("listing_id", "price", "price_bin", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validation fold of every training row, folds of near-equal size."""
    binned = sampling.quantile_bins(_model_prices(spark, data_dir)).select("listing_id", "price", "price_bin")
    split = materialize(sampling.stratified_split(materialize(binned)))
    train = split.where(F.col("split") == "train")
    m = train.count()
    k = sampling.evaluation_fold_count(m)
    return sampling.assign_folds(train, k, m=m).select(
        "listing_id", F.col("fold").cast("int"), F.lit(k).cast("int").alias("folds")
    )


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing row once, with the number of exact copies removed."""
    return cleaning.unique_listings(read_listings(spark, data_dir))


def unique_listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning summary of distinct listings, with the total number of copies removed before it."""
    unique = materialize(dedupe_listings(spark, data_dir))
    summary = profiling.cleaning_summary(cleaning.parse_listing_fields(unique))
    return summary.crossJoin(F.broadcast(unique.agg(F.sum("copies_removed").alias("copies_removed"))))


def rejected_listings(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the listings that cleaning drops to a quarantine table, with every field at fault, and read it.

    ``quarantine`` is a new folder for the table; without one it goes to checkpoint storage.
    """
    quarantine = quarantine or f"{checkpoint_dir(spark)}/rejected-listings-{uuid.uuid4().hex}"
    cleaning.rejected_fields(read_listings(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def price_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and interquartile range of cleaned asking prices per postal code."""
    parsed = cleaning.parse_listing_fields(read_listings(spark, data_dir), keep=("postal_code",))
    found = quantile_table(cleaning.drop_incomplete(parsed), "price", [0.25, 0.5, 0.75], ("postal_code",))
    q = F.col("quantiles")
    return found.select("postal_code", "n", q[0].alias("p25"), q[1].alias("median_price"), q[2].alias("p75"), (q[2] - q[0]).alias("iqr"))


def sales_report(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Sale prices, their ratio to asking prices and days to sell, per month (UTC) and postal code.

    ``sales`` may hold a home several times; its latest sale counts. Each month also has a row ``All``. Homes
    without a sale price and an asking price above 0 are left out. Medians are exact.
    """
    latest = sales.groupBy("listing_id").agg(F.max_by(F.struct("sale_price", "sold_at"), F.struct("sold_at", "valuation_id")).alias("s"))
    asked = cleaning.parse_listing_fields(listings, keep=("postal_code", "listed_at")).dropDuplicates(["listing_id"])
    homes = asked.join(latest, "listing_id").where("price > 0 AND s.sale_price > 0")
    days = (F.unix_micros("s.sold_at") - F.unix_micros("listed_at")) / 86_400_000_000
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("s.sold_at") / 86_400_000_000).cast("int"))
    medians_of = {"median_sale_price": F.col("s.sale_price"), "median_sale_to_asking": F.col("s.sale_price") / F.col("price"), "median_days_to_sell": days}
    places = F.explode(F.array(F.col("postal_code"), F.lit("All"))).alias("postal_code")
    rows = homes.select(F.trunc(day, "month").alias("month"), places, F.array(*medians_of.values()).alias("values"))
    rows = rows.select("month", "postal_code", F.posexplode("values").alias("measure", "value"))
    medians = quantile_table(rows, "value", [0.5], ("month", "postal_code", "measure"))

    columns = [F.max(F.when(F.col("measure") == i, F.col("quantiles")[0])).alias(name) for i, name in enumerate(medians_of)]
    return medians.groupBy("month", "postal_code").agg(F.max("n").alias("n_sold"), *columns)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What homes really sold for, against their asking prices, per month and postal code."""
    return sales_report(read_listings(spark, data_dir), read_table(spark, data_dir, "sale_valuations"))

"""Pricing requests: validation, features, prediction, tree-spread band, text.

Every step is narrow, the same for a batch table and a stream: no shuffle, and
Python only for whole Arrow batches on their way through the trees. The forest is
broadcast once.

The spread band needs the population standard deviation of the trees'
predictions p. The same pass gives the mean of their squared distances from a typical
price c, and std = sqrt(E[(p - c)^2] - (E[p] - c)^2).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions import features as fx
from homescope.functions.parsing import NUMERIC_PATTERN, finite, whole_number_int
from homescope.functions.text import dollars
from homescope.operators.cleaning import StatusCodes, encode_status
from homescope.operators.forest import Forest, add_predictions

Z_95 = 1.96
REQUEST_FIELDS = ("beds", "baths", "sqft", "days_on_market", "status")
DEFAULT_STATUS = "ACTIVE"

# Ranges of the request form.
BEDS_RANGE = (1, 10)
BATHS_RANGE = (1.0, 10.0)
SQFT_RANGE = (500, 10000)
DAYS_RANGE = (0, 365)

#: A variance below this share of the squared distance from the centre is rounding.
ROUNDING = 4e-15


@dataclass(frozen=True)
class SquareForest:
    """A forest that predicts the mean squared distance of its trees' prices from ``centre``."""

    forest: Forest
    centre: float


def validate_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Type raw request fields, report the first failing field, flag form ranges.

    Fields are checked in the order beds, baths, sqft, days_on_market, status.
    beds and sqft are whole numbers; baths is any number; days_on_market
    defaults to 0 when absent; status defaults to ACTIVE. Bad rows are kept
    with ``error_kind`` ('missing' or 'invalid') and ``error_field``; their
    typed columns are NULL.
    """
    beds_ok = whole_number_int("beds").isNotNull()
    sqft_ok = whole_number_int("sqft").isNotNull()
    baths_val = finite(F.when(F.col("baths").rlike(NUMERIC_PATTERN), F.trim("baths").try_cast("double")))
    baths_ok = baths_val.isNotNull()
    days_ok = F.col("days_on_market").isNull() | whole_number_int("days_on_market").isNotNull()
    checks = [
        ("beds", F.col("beds").isNull(), ~beds_ok),
        ("baths", F.col("baths").isNull(), ~baths_ok),
        ("sqft", F.col("sqft").isNull(), ~sqft_ok),
        ("days_on_market", F.lit(False), ~days_ok),
    ]
    kind = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    for name, missing, invalid in reversed(checks):
        kind = F.when(missing, F.lit("missing")).when(invalid, F.lit("invalid")).otherwise(kind)
        field = F.when(missing | invalid, F.lit(name)).otherwise(field)
    typed = {
        "beds": whole_number_int("beds"),
        "baths": baths_val,
        "sqft": whole_number_int("sqft"),
        "days_on_market": F.coalesce(whole_number_int("days_on_market"), F.lit(0)),
        "status": F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)),
    }
    staged = df.select(key, *REQUEST_FIELDS).withColumns({"error_kind": kind, "error_field": field})
    valid = F.col("error_kind").isNull()
    out = staged.withColumns({c: F.when(valid, e) for c, e in typed.items()})
    b, h, s, d = F.col("beds"), F.col("baths"), F.col("sqft"), F.col("days_on_market")
    in_range = (
        valid
        & b.between(*BEDS_RANGE)
        & h.between(*BATHS_RANGE) & ((h * 2) == F.floor(h * 2))
        & s.between(*SQFT_RANGE)
        & d.between(*DAYS_RANGE)
    )
    return out.withColumn("in_range", F.coalesce(in_range, F.lit(False))).select(
        key, "beds", "baths", "sqft", "days_on_market", "status", "error_kind", "error_field", "in_range"
    )


def serving_features(valid: DataFrame, key: str = "request_id", keep=()) -> DataFrame:
    """The 14 model features of valid requests under the serving rules, as doubles.

    Zero baths give a ratio of beds, zero rooms give sqft per room of sqft,
    status is 0 for exactly 'ACTIVE' and 1 otherwise, non-positive sqft is
    size code 0 and the luxury flag is 0.
    """
    b = F.col("beds").cast("double")
    h = F.col("baths").cast("double")
    s = F.col("sqft").cast("double")
    d = F.col("days_on_market").cast("double")
    rooms = fx.total_rooms(b, h)
    cols = {
        "beds": b, "baths": h, "sqft": s, "days_on_market": d,
        "status_encoded": fx.serving_status_code("status"),
        "bed_bath_ratio": fx.serving_bed_bath_ratio(b, h),
        "total_rooms": rooms,
        "sqft_per_room": fx.serving_sqft_per_room(s, rooms),
        "is_new_listing": fx.is_new_listing(d),
        "days_on_market_log": fx.days_on_market_log(d),
        "size_category_encoded": fx.serving_size_code(s),
        "is_luxury": F.lit(0),
        "bed_sqft_interaction": fx.interaction(b, s),
        "bath_sqft_interaction": fx.interaction(h, s),
    }
    passed = [c for c in keep if c != key and c not in cols]
    return valid.select(key, *passed, *[c.cast("double").alias(n) for n, c in cols.items()])


def consistent_features(valid: DataFrame, status_codes: StatusCodes, medians: dict | None = None,
                        key: str = "request_id", keep=()) -> DataFrame:
    """The 13 leak-free features of valid requests under the training definitions.

    Ratios and size code follow the listing formulas; status uses the listing
    vocabulary, unseen values getting the vocabulary size; a NULL log of days
    is filled with its training median.
    """
    b = F.col("beds").cast("double")
    h = F.col("baths").cast("double")
    s = F.col("sqft").cast("double")
    d = F.col("days_on_market").cast("double")
    rooms = fx.total_rooms(b, h)
    coded = encode_status(valid, status_codes, out="_status_code")
    dlog = fx.days_on_market_log(d)
    med = (medians or {}).get("days_on_market_log", (None, 0))[0]
    if med is not None:
        dlog = F.coalesce(dlog, F.lit(float(med)))
    cols = {
        "beds": b, "baths": h, "sqft": s, "days_on_market": d,
        "status_encoded": F.col("_status_code"),
        "bed_bath_ratio": fx.bed_bath_ratio(b, h),
        "total_rooms": rooms,
        "sqft_per_room": fx.sqft_per_room(s, rooms),
        "is_new_listing": fx.is_new_listing(d),
        "days_on_market_log": dlog,
        "size_category_encoded": fx.size_category_code(s),
        "bed_sqft_interaction": fx.interaction(b, s),
        "bath_sqft_interaction": fx.interaction(h, s),
    }
    passed = [c for c in keep if c != key and c not in cols]
    return coded.select(key, *passed, *[c.cast("double").alias(n) for n, c in cols.items()])


def square_forest(spark, forest: Forest, folder: str, centre: float) -> SquareForest:
    """The same forest, asked for its trees' squared distances from ``centre``.

    The nearer ``centre`` is to the prices, the less the spread suffers from rounding. Nothing is
    written under ``folder``: the squares come from the nodes that the prices come from.
    """
    return SquareForest(forest, centre)


def predict_prices(forest: Forest, features: DataFrame, feature_names,
                   out: str = "predicted_price") -> DataFrame:
    """Mean of the trees' predictions for each row of a feature table."""
    return add_predictions(forest, features, feature_names, out)


def predict_with_band(forest: Forest, squares: SquareForest,
                      features: DataFrame, feature_names, z: float = Z_95) -> DataFrame:
    """Prediction, population std of the tree predictions, and the +/- z std band."""
    scored = add_predictions(forest, features, feature_names, "predicted_price", squares.centre)
    from_centre = (F.col("predicted_price") - squares.centre) ** 2
    var = F.col("_mean_square") - from_centre
    std = F.when(var > ROUNDING * from_centre, F.sqrt(var)).otherwise(0.0)
    return scored.withColumn("prediction_std", std).withColumns({
        "ci_low": F.col("predicted_price") - z * F.col("prediction_std"),
        "ci_high": F.col("predicted_price") + z * F.col("prediction_std"),
    }).drop("_mean_square")


def band_from_tree_predictions(df: DataFrame, col: str = "tree_predictions", z: float = Z_95) -> DataFrame:
    """n_trees, mean, population std and +/- z std band of a per-tree prediction array.

    An empty array gives n_trees 0 and NULL statistics. The two array passes
    (sum, then squared deviations from the mean) are higher-order functions
    evaluated inside codegen.
    """
    arr = F.col(col)
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    out = df.withColumn("n_trees", n.cast("int")).withColumn("predicted_price", mean)
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - F.col("predicted_price")) * (x - F.col("predicted_price")))
    out = out.withColumn("prediction_std", F.when(n > 0, F.sqrt(sq / n)))
    return out.withColumns({
        "ci_low": F.col("predicted_price") - z * F.col("prediction_std"),
        "ci_high": F.col("predicted_price") + z * F.col("prediction_std"),
    })


def format_estimates(df: DataFrame) -> DataFrame:
    """Add dollar text for the price, the band bounds and the spread."""
    return df.withColumns({
        "price_text": dollars("predicted_price"),
        "low_text": dollars("ci_low"),
        "high_text": dollars("ci_high"),
        "std_text": dollars("prediction_std"),
    })

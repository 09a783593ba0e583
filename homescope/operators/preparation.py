"""Model-ready rows: features in training order, gaps filled with medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.features import INT_FEATURES, MODEL_FEATURES
from homescope.operators.quantiles import DEFAULT_ACCURACY, quantile_table


def _long_form(df: DataFrame, features) -> DataFrame:
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    return df.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, value)")


def feature_medians(df: DataFrame, features=MODEL_FEATURES) -> dict:
    """{feature: (median or None, non-null count)} for every feature.

    All features are unpivoted into one long (feature, value) column and their
    exact medians are found together, grouped by feature.
    """
    found = {r["feature"]: (r["quantiles"][0], r["n"]) for r in
             quantile_table(_long_form(df, features), "value", [0.5], ("feature",)).collect()}
    return {f: found.get(f, (None, 0)) for f in features}


def missing_medians(df: DataFrame, features=MODEL_FEATURES) -> dict:
    """The medians of those features that have a missing value; one count finds them."""
    nulls = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    gaps = [f for f in features if nulls[f]]
    return feature_medians(df, gaps) if gaps else {}


def approx_feature_medians(df: DataFrame, features=MODEL_FEATURES,
                           accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """(feature, median, non_null) with ``percentile_approx`` medians, one aggregate."""
    long = _long_form(df, features)
    return long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.count("value").alias("non_null"),
    )


def medians_frame(spark, medians: dict) -> DataFrame:
    rows = [(f, None if m is None else float(m), int(n)) for f, (m, n) in medians.items()]
    return spark.createDataFrame(rows, "feature string, median double, non_null bigint")


def fill_with_medians(df: DataFrame, medians: dict, features=MODEL_FEATURES) -> DataFrame:
    """Replace NULL double features by their median; int features are never NULL."""
    fills = {}
    for f in features:
        if f in INT_FEATURES:
            continue
        m = medians.get(f, (None, 0))[0]
        if m is not None:
            fills[f] = F.coalesce(F.col(f), F.lit(float(m)))
    return df.withColumns(fills) if fills else df


def prepare_features(df: DataFrame, medians: dict | None = None, features=MODEL_FEATURES,
                     key: str = "listing_id", label: str = "price"):
    """(rows, medians): key, label and features in order, NULLs filled by medians."""
    medians = feature_medians(df, features) if medians is None else medians
    out = fill_with_medians(df.select(key, label, *features), medians, features)
    return out, medians

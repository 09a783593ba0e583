"""Accuracy and error analysis of price estimates.

The operators take any table with ``actual`` and ``predicted`` columns plus
optional grouping columns (for example ``model_version`` and ``split``).
Grouped statistics are single hash aggregates with map-side combine; the
per-group min and max used for equal-width ranges are joined back as a small,
size-checked lookup instead of a window that would shuffle every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.operators.quantiles import DEFAULT_ACCURACY, approx_quantile_columns, quantile_table
from homescope.session import attach

RANGE_LABELS = ("Low", "Med-Low", "Medium", "Med-High", "High")


def residuals(scored: DataFrame) -> DataFrame:
    """Add error = predicted - actual, abs_error and pct_error = abs_error / actual * 100.

    pct_error keeps the sign of actual and is NULL when actual is 0.
    """
    err = F.col("predicted") - F.col("actual")
    return scored.withColumns({"error": err}).withColumns({
        "abs_error": F.abs(F.col("error")),
    }).withColumn("pct_error", F.try_divide(F.col("abs_error"), F.col("actual")) * 100)


def regression_metrics(scored: DataFrame, by=("split",)) -> DataFrame:
    """n, mse, mae and r2 = 1 - mse / var_pop(actual) (NULL when that variance is 0)."""
    err = F.col("predicted") - F.col("actual")
    out = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual").alias("_var"),
        (F.min("actual") < F.max("actual")).alias("_varies"),
    )
    # The variance is zero exactly when min equals max; merged moment buffers
    # can leave a constant group with a tiny non-zero variance.
    r2 = F.when(F.col("_varies"), 1 - F.col("mse") / F.col("_var"))
    return out.withColumn("r2", r2).drop("_var", "_varies")


def mape(scored: DataFrame, by=()) -> DataFrame:
    """100 * mean |(actual - predicted) / actual| over rows with actual not 0.

    Also reports the rows used and the rows skipped for a zero actual.
    """
    ratio = F.when(F.col("actual") != 0, F.abs((F.col("actual") - F.col("predicted")) / F.col("actual")))
    return scored.groupBy(*by).agg(
        (F.avg(ratio) * 100).alias("mape"),
        F.count(ratio).alias("n_used"),
        F.count_if(F.col("actual") == 0).alias("n_skipped"),
    )


def error_summary(scored: DataFrame, by=(), approx: bool = False,
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """n, bias, median / p95 / max absolute error and mape (mean pct_error) per group."""
    res = residuals(scored)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("error").alias("bias"),
        F.max("abs_error").alias("max_abs_error"),
        F.avg("pct_error").alias("mape"),
    ]
    if approx:
        med, p95 = approx_quantile_columns("abs_error", [0.5, 0.95], accuracy)
        out = res.groupBy(*by).agg(*aggs, med.alias("median_abs_error"), p95.alias("p95_abs_error"))
    else:
        grouped = res.groupBy(*by).agg(*aggs)
        found = quantile_table(res, "abs_error", [0.5, 0.95], by).drop("n")
        found = found.withColumnsRenamed({c: f"_{c}" for c in by})
        same = F.lit(True)
        for c in by:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        out = grouped.join(found, same, "left").withColumns({
            "median_abs_error": F.col("quantiles")[0], "p95_abs_error": F.col("quantiles")[1]})
    return out.select(*by, "n", "bias", "median_abs_error", "p95_abs_error", "max_abs_error", "mape")


def price_range_bins(scored: DataFrame, by=(), col: str = "actual", out: str = "price_range") -> DataFrame:
    """Five equal-width, right-closed ranges of ``col`` from each group's min to max.

    Edges are lo + i (hi - lo) / 5; the min is Low, the max High, a value on an
    edge takes the lower range, and a constant group is all Medium. Adds
    ``price_range`` and ``range_order`` (1..5).
    """
    bounds = scored.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = attach(scored, bounds, list(by), how="inner") if by else scored.crossJoin(F.broadcast(bounds))
    lo, hi, v = F.col("_lo"), F.col("_hi"), F.col(col)

    def edge(i):
        return lo + (F.lit(float(i)) * (hi - lo)) / 5

    order = (
        F.when(hi == lo, F.lit(3))
        .when(v <= edge(1), F.lit(1))
        .when(v <= edge(2), F.lit(2))
        .when(v <= edge(3), F.lit(3))
        .when(v <= edge(4), F.lit(4))
        .otherwise(F.lit(5))
    )
    labels = F.element_at(F.array(*[F.lit(l) for l in RANGE_LABELS]), order)
    return joined.withColumn("range_order", order.cast("int")).withColumn(out, labels).drop("_lo", "_hi")


def error_by_price_range(scored: DataFrame, by=()) -> DataFrame:
    """MAPE (mean pct_error) and row count per non-empty price range, in range order."""
    ranged = residuals(price_range_bins(scored, by))
    return ranged.groupBy(*by, "price_range", "range_order").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pct_error").alias("mape"),
    )

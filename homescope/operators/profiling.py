"""Profiling of cleaned listings: summaries, ranges, counts and correlations.

Every profile is one or two aggregates with map-side partial aggregation;
exact quantiles come from ``exact_quantiles``, so no profile gathers a
column in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.features import SIZE_LABELS
from homescope.operators.cleaning import is_complete
from homescope.operators.quantiles import approx_quantile_columns, exact_quantiles

CORRELATION_COLUMNS = (
    "price", "beds", "baths", "sqft", "days_on_market", "price_per_sqft",
    "bed_bath_ratio", "total_rooms", "sqft_per_room", "days_on_market_log",
    "bed_sqft_interaction",
)
#: A sum of squared deviations below this share of the sum of squares is rounding.
ROUNDING = 1e-13
RANGE_COLUMNS = ("beds", "baths", "sqft", "days_on_market")


def preview(df: DataFrame, n: int = 5, key: str = "listing_id", cols=None) -> DataFrame:
    """The n rows with the smallest ``key`` plus the table's row and column counts.

    The head is a top-n (TakeOrderedAndProject), not a full sort; the counts
    come from one more pass.
    """
    n_rows = df.count()
    n_columns = len(df.columns)
    cols = list(cols or df.columns)
    head = df.select(*cols).orderBy(key, *[c for c in cols if c != key]).limit(n)
    return head.withColumns({
        "n_rows": F.lit(n_rows).cast("long"),
        "n_columns": F.lit(n_columns).cast("int"),
    })


def cleaning_summary(parsed: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Rows removed and kept by cleaning, and min, max, mean and median kept price.

    ``parsed`` holds every raw row with typed fields; one aggregate counts both
    sides, and the median is exact unless ``approx`` is set.
    """
    keep = is_complete()
    kept_price = F.when(keep, F.col("price"))
    aggs = [
        F.count(F.lit(1)).alias("_raw"),
        F.count_if(keep).alias("rows_kept"),
        F.min(kept_price).alias("min_price"),
        F.max(kept_price).alias("max_price"),
        F.avg(kept_price).alias("mean_price"),
    ]
    if approx:
        aggs.append(approx_quantile_columns("_kept_price", [0.5], accuracy)[0].alias("median_price"))
        out = parsed.withColumn("_kept_price", kept_price).agg(*aggs)
    else:
        first = parsed.agg(*aggs).first()
        median = (exact_quantiles(parsed.where(keep), "price", [0.5]) or [None])[0]
        out = parsed.sparkSession.createDataFrame(
            [(first["_raw"], first["rows_kept"], first["min_price"], first["max_price"],
              first["mean_price"], median)],
            "_raw bigint, rows_kept bigint, min_price double, max_price double, "
            "mean_price double, median_price double",
        )
    return out.select(
        (F.col("_raw") - F.col("rows_kept")).alias("rows_removed"),
        "rows_kept", "min_price", "max_price", "mean_price", "median_price",
    )


def describe_column(df: DataFrame, col: str = "price", approx: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max of one column."""
    c = F.col(col)
    aggs = [
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), F.max(c).alias("max"),
    ]
    fractions = [0.25, 0.5, 0.75]
    if approx:
        qs = approx_quantile_columns(col, fractions, accuracy)
        out = df.agg(*aggs, *[q.alias(f"p{int(f * 100)}") for q, f in zip(qs, fractions)])
    else:
        first = df.agg(*aggs).first()
        qv = exact_quantiles(df, col, fractions) or [None] * len(fractions)
        out = df.sparkSession.createDataFrame(
            [(first["count"], first["mean"], first["std"], first["min"], *qv, first["max"])],
            "count bigint, mean double, std double, min double, p25 double, p50 double, "
            "p75 double, max double",
        )
    return out.select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def column_ranges(df: DataFrame, cols=RANGE_COLUMNS) -> DataFrame:
    """(column_name, min_value, max_value) for each column, from one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min__{c}"),
                 F.max(F.col(c).cast("double")).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `min__{c}`, `max__{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, min_value, max_value)")


def value_counts(df: DataFrame, col: str = "status", name: str | None = None) -> DataFrame:
    """Rows per distinct non-null value, with rank 1 for the largest count.

    Ties rank by value in code-point order. The ranking window runs over the
    aggregated counts (one row per distinct value), not over the rows.
    """
    name = name or col
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy(F.desc("n"), F.asc(name))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def category_counts(df: DataFrame, col: str = "size_category", labels=SIZE_LABELS) -> DataFrame:
    """Rows per label of a fixed label list, empty labels included with n = 0.

    Ranked by n descending, ties in label order.
    """
    spark = df.sparkSession
    label_df = spark.createDataFrame([(l, i) for i, l in enumerate(labels)], f"{col} string, _order int")
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    full = F.broadcast(label_df).join(counts, col, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.orderBy(F.desc("n"), F.asc("_order"))
    return full.withColumn("rank", F.row_number().over(w).cast("int")).select(col, "n", "rank")


def correlation_matrix(df: DataFrame, cols=CORRELATION_COLUMNS, rows=None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` on pairwise-complete rows.

    Rows are grouped by which of the columns they lack, and each such pattern sums its values and
    their products, with map-side combine. A pair's sums are those of all patterns that have both columns,
    so no row is repeated for a pair. There are at most 2 ** len(cols) patterns, few in practice. Values are
    taken from their column's least one, which keeps the sums small and those of a constant column 0.

    The correlation is NULL with fewer than two rows or zero variance; the
    diagonal is exactly 1 where defined and values are clamped to [-1, 1]
    against rounding. ``rows`` limits the output to pairs whose first column
    is listed (and the work to the pairs they need).
    """
    cols = [c for c in cols if c in df.columns]
    wanted_rows = [c for c in (rows or cols) if c in cols]
    least = df.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shifted = df.select(
        *[F.coalesce(F.col(c).cast("double") - F.lit(least[c] or 0.0), F.lit(0.0)).alias(c) for c in cols],
        sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(cols)), F.lit(0)).alias("_has"),
    )
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols)) if i == j or cols[i] in wanted_rows or cols[j] in wanted_rows]
    patterns = shifted.groupBy("_has").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i, j in pairs],
    ).collect()

    def correlation(i: int, j: int) -> float | None:
        both = [r for r in patterns if r["_has"] >> i & r["_has"] >> j & 1]
        n, x, y, xx, yy, xy = (math.fsum(r[c] for r in both) for c in ("n", f"s{i}", f"s{j}", f"p{i}_{i}", f"p{j}_{j}", f"p{min(i, j)}_{max(i, j)}"))
        if n < 2:
            return None
        var_x, var_y = xx - x * x / n, yy - y * y / n
        if var_x <= ROUNDING * xx or var_y <= ROUNDING * yy:
            return None
        return 1.0 if i == j else max(-1.0, min(1.0, (xy - x * y / n) / math.sqrt(var_x * var_y)))

    found = [(a, b, correlation(cols.index(a), cols.index(b))) for a in wanted_rows for b in cols]
    return df.sparkSession.createDataFrame(found, "col_a string, col_b string, corr double")


def target_correlations(corr: DataFrame, target: str = "price") -> DataFrame:
    """Features by absolute correlation with ``target``, descending, NULLs last."""
    rows = corr.where((F.col("col_a") == target) & (F.col("col_b") != target)).select(
        F.col("col_b").alias("feature"), F.abs("corr").alias("abs_corr")
    )
    w = Window.orderBy(F.desc_nulls_last("abs_corr"), F.asc("feature"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))

"""Reproducible sampling: price strata, stratified train/test split, CV folds.

Row selection is exact and independent of partitioning. Each row gets a
64-bit order key from ``md5(seed:salt:listing_id)``; a segment of a group is
the set of rows between two exact order statistics of that key, found by
``key_ranks`` without ranking the whole group in one task. Rows that
tie on the key (copies of one listing) are numbered by ``spread_copies``,
which never gathers a hot group of copies in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.operators.copies import spread_copies
from homescope.operators.quantiles import exact_quantiles, key_ranks
from homescope.session import attach

SPLIT_SALT = "split"
FOLD_SALT = "fold"
KEY_HEX_DIGITS = 15
TUNING_FOLD_SALT = "tuning-fold"
DEFAULT_SEED = 42

# How a cut applies to a group: at an order-statistic value, or beyond
# every row (all rows before it), or before every row (all rows after it).
_AT_VALUE, _ALL_BEFORE, _ALL_AFTER = 0, 1, 2


def order_key(key: str, seed: int, salt: str):
    """A 60-bit non-negative order key from the md5 of 'seed:salt:key'."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, KEY_HEX_DIGITS), 16, 10).cast("long")


def quantile_bin_count(n: int, max_bins: int = 5) -> int:
    """q = min(5, n // 10) equal-frequency bins for n rows."""
    return min(max_bins, n // 10)


def quantile_bin_edges(df: DataFrame, col: str = "price", q: int | None = None):
    """Distinct interpolated quantile edges at i / q, i = 0..q, and the q used."""
    if q is None:
        q = quantile_bin_count(df.where(F.col(col).isNotNull()).count())
    if q <= 1:
        return [], q
    return sorted(set(exact_quantiles(df, col, [i / q for i in range(q + 1)]) or [])), q


def bin_by_edges(col: str, edges, out: str = "price_bin"):
    """Bin number = count of inner edges strictly below the value (right-closed)."""
    inner = list(edges)[1:-1]
    expr = F.lit(0)
    for e in inner:
        expr = expr + F.when(F.col(col) > F.lit(float(e)), F.lit(1)).otherwise(F.lit(0))
    return expr.cast("int").alias(out)


def quantile_bins(df: DataFrame, col: str = "price", q: int | None = None,
                  out: str = "price_bin") -> DataFrame:
    """Add equal-frequency bins of ``col``; merged edges, right-closed, min in bin 0."""
    edges, q = quantile_bin_edges(df, col, q)
    if q <= 1 or len(edges) < 2:
        return df.withColumn(out, F.lit(0))
    return df.withColumn(out, bin_by_edges(col, edges, out))


def largest_remainder_quotas(sizes: dict, total: int) -> dict:
    """Share ``total`` among groups in proportion to their sizes.

    Each group gets floor(total * n_g / n); the rest go one each to the groups
    with the largest fractional parts, ties to the lower group.
    """
    n = sum(sizes.values())
    if n == 0:
        return {g: 0 for g in sizes}
    quotas = {}
    remainders = []
    for g in sorted(sizes):
        exact_num = total * sizes[g]
        quotas[g] = exact_num // n
        remainders.append((-(exact_num % n), g))
    left = total - sum(quotas.values())
    for _, g in sorted(remainders)[:left]:
        quotas[g] += 1
    return quotas


def _cut_condition(df: DataFrame, cut_df: DataFrame, by):
    cond = F.lit(True)
    for c in by:
        cond = cond & df[c].eqNullSafe(cut_df[f"_g_{c}"])
    return cond


def rank_segments(df: DataFrame, key: str, cuts: dict, sizes: dict, by=(), out: str = "segment") -> DataFrame:
    """Cut each group, ordered by an ``order_key``, into consecutive segments of exact sizes.

    ``sizes`` has the rows of each group. ``cuts[group]`` lists ascending rank cuts: a cut c sends the c smallest
    rows of the group to earlier segments. Each row gets ``out`` = the number
    of cuts it lies after. Rows tying on ``key`` at a cut (copies of one
    listing) are numbered by ``spread_copies``; only the few distinct tied
    rows are ordered, by a window over those rows alone.
    """
    by = tuple(by)
    wanted = {g: sorted(cs) for g, cs in cuts.items()}

    inner = {g: [c - 1 for c in cs if 0 < c < sizes[g]] for g, cs in wanted.items() if g in sizes}
    found = key_ranks(df, key, inner, sizes, 16**KEY_HEX_DIGITS - 1, by)
    spark = df.sparkSession
    key_type = df.schema[key].dataType
    cut_rows = []
    for group, n in sizes.items():
        entries = []
        for c in wanted.get(group, []):
            if c >= n:
                entries.append((None, 0, _ALL_BEFORE))
            elif c <= 0:
                entries.append((None, 0, _ALL_AFTER))
            else:
                value, less = found[(group, c - 1)]
                entries.append((value, c - less, _AT_VALUE))
        cut_rows.append(tuple(group) + (entries,))
    cut_type = T.ArrayType(T.StructType([
        T.StructField("v", key_type), T.StructField("need", T.LongType()),
        T.StructField("mode", T.IntegerType()),
    ]))
    fields = [T.StructField(f"_g_{c}", df.schema[c].dataType) for c in by]
    fields.append(T.StructField("_cuts", cut_type))
    cut_df = spark.createDataFrame(cut_rows, T.StructType(fields))

    joined = df.join(F.broadcast(cut_df), _cut_condition(df, cut_df, by), "left").drop(
        *[f"_g_{c}" for c in by])
    cuts_col = F.coalesce(F.col("_cuts"), F.array().cast(cut_type))
    k = F.col(key)
    is_tie = F.exists(cuts_col, lambda c: (c["mode"] == _AT_VALUE) & (c["v"] == k))

    def seg(tie_rank):
        def step(acc, c):
            at_value = k > c["v"]
            if tie_rank is not None:
                at_value = at_value | ((k == c["v"]) & (tie_rank > c["need"]))
            after = (c["mode"] == _ALL_AFTER) | ((c["mode"] == _AT_VALUE) & at_value)
            return acc + F.when(after, 1).otherwise(0)
        return F.aggregate(cuts_col, F.lit(0), step).cast("int")

    plain = joined.where(~is_tie).withColumn(out, seg(None))

    # Rows tying on the key at a cut: number identical rows with
    # spread_copies, then order distinct tied rows by a content hash; only
    # the handful of distinct tied rows is ever windowed.
    tied = spread_copies(joined.where(is_tie).drop("_cuts"), out="_copy", count_col="_n_copies")
    content = list(df.columns)
    distinct = tied.where(F.col("_copy") == 0).select(
        *[F.col(c).alias(f"_d_{c}") for c in content], "_n_copies",
        F.xxhash64(*[F.col(c) for c in content]).alias("_content"),
    )
    w = Window.partitionBy(*[F.col(f"_d_{c}") for c in (*by, key)]).orderBy(
        "_content", *[F.col(f"_d_{c}") for c in content]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = distinct.withColumn("_offset", F.coalesce(F.sum("_n_copies").over(w), F.lit(0))).drop(
        "_n_copies", "_content")
    same_row = F.lit(True)
    for c in content:
        same_row = same_row & tied[c].eqNullSafe(offsets[f"_d_{c}"])
    ranked = attach(tied, offsets, same_row, how="inner").drop(*[f"_d_{c}" for c in content]).withColumn(
        "_tie_rank", F.col("_offset") + F.col("_copy") + 1)
    ranked = ranked.join(F.broadcast(cut_df), _cut_condition(ranked, cut_df, by), "left").drop(
        *[f"_g_{c}" for c in by])
    ties = ranked.withColumn(out, seg(F.col("_tie_rank"))).select(*df.columns, out)
    return plain.drop("_cuts").unionByName(ties)


def stratified_split(df: DataFrame, key: str = "listing_id", strata: str = "price_bin",
                     test_size: float = 0.2, seed: int = DEFAULT_SEED,
                     out: str = "split") -> DataFrame:
    """Exact stratified train/test split.

    t = ceil(test_size * n) rows are 'test'; with more than one stratum they
    are shared by largest remainder and each stratum's lowest order keys are
    taken. With one stratum the split ignores strata.
    """
    sizes = {r[strata]: int(r["count"]) for r in df.groupBy(strata).count().collect()}
    n = sum(sizes.values())
    if n == 0:
        raise ValueError("cannot split an empty table")
    t = math.ceil(round(test_size * n, 9))
    keyed = df.withColumn("_ok", order_key(key, seed, SPLIT_SALT))
    if len(sizes) > 1:
        quotas = largest_remainder_quotas(sizes, t)
        seg = rank_segments(keyed, "_ok", {(g,): [q] for g, q in quotas.items()}, {(g,): s for g, s in sizes.items()}, by=(strata,), out="_seg")
    else:
        seg = rank_segments(keyed, "_ok", {(): [t]}, {(): n}, out="_seg")
    return seg.withColumn(out, F.when(F.col("_seg") == 0, F.lit("test")).otherwise(F.lit("train"))).drop("_ok", "_seg")


def evaluation_fold_count(m: int) -> int:
    return min(5, m // 10 + 2)


def tuning_fold_count(m: int) -> int:
    return min(5, m // 20 + 2)


def fold_sizes(m: int, k: int) -> list:
    return [m // k + (1 if i < m % k else 0) for i in range(k)]


def assign_folds(df: DataFrame, k: int, key: str = "listing_id", seed: int = DEFAULT_SEED,
                 salt: str = FOLD_SALT, out: str = "fold", m: int | None = None) -> DataFrame:
    """Assign k disjoint folds; the first m mod k folds get one extra row."""
    m = df.count() if m is None else m
    sizes = fold_sizes(m, k)
    cuts = [sum(sizes[: i + 1]) for i in range(k - 1)]
    keyed = df.withColumn("_ok", order_key(key, seed, salt))
    return rank_segments(keyed, "_ok", {(): cuts}, {(): m}, out=out).drop("_ok")

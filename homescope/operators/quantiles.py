"""Exact and approximate order statistics that never gather a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one final task, which breaks
when a group holds billions of them. Two ways around that are here:

``quantile_table`` finds quantiles of any number of groups. Equal values are counted first, with
map-side combine. The distinct ones are sorted over all tasks, which tells how many rows of a group
lie before each partition, and only the partitions that hold a wanted rank are looked into.

``key_ranks`` cuts groups by an evenly spread whole-number key, such as a hash. It needs no sort: each
pass counts the rows in a few thousand equal ranges of the key and goes on in the one that holds the
wanted rank.

Quantiles interpolate linearly between order statistics: with n values v0 <= ... <= v(n-1) and
h = f (n - 1), q(f) = v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.operators.ordering import sorted_rows

KEY_BUCKETS = 4096
#: A range of keys with at most this many rows is sorted instead of divided again.
SORTED_ROWS = 200_000
# percentile_approx accuracy; its rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def quantile_table(df: DataFrame, value: str, fractions, by=()) -> DataFrame:
    """Exact quantiles per group of ``by``: its columns, n (non-null values) and quantiles.

    ``quantiles`` is an array in the order of ``fractions``. A null in ``by`` is a group of its own, and
    groups without a value are absent.
    """
    group = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("all"))
    counts = df.select(group.alias("g"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    counts = sorted_rows(counts.groupBy("g", "v").agg(F.count("*").alias("c")), "g", "v", part="part")

    # One row for each group and partition that holds some of it.
    so_far = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.groupBy("g", "part").agg(F.sum("c").alias("held")).select(
        "g", "part", "held", (F.sum("held").over(so_far) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy("g")).alias("n"),
    )
    places = F.array(*[F.lit(float(f)) * (F.col("n") - 1) for f in fractions])
    ranks = F.flatten(F.transform(places, lambda h: F.array(F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1))))
    wanted = F.filter(F.array_distinct(ranks), lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("held")))
    shares = shares.withColumn("ranks", wanted).where(F.size("ranks") > 0).select("g", "part", "before", "n", "ranks")

    # Values up to and including each one, within a group's share of one partition.
    running = F.sum("c").over(Window.partitionBy("g", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    looked_into = counts.join(shares, ["g", "part"]).withColumn("upto", F.col("before") + running)
    hits = F.filter("ranks", lambda k: (k >= F.col("upto") - F.col("c")) & (k < F.col("upto")))
    found = looked_into.select("g", "n", "v", F.explode(hits).alias("k")).groupBy("g", "n").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("at"))

    def interpolated(h):
        low = F.element_at("at", F.floor(h))
        high = F.element_at("at", F.least(F.floor(h) + 1, F.col("n") - 1))
        return F.when(h == F.floor(h), low).otherwise(low + (h - F.floor(h)) * (high - low))

    return found.select(*([F.col(f"g.{c}").alias(c) for c in by]), "n", F.transform(places, interpolated).alias("quantiles"))


def exact_quantiles(df: DataFrame, value: str, fractions) -> list | None:
    """Interpolated quantiles over the whole frame; None when it has no values."""
    row = quantile_table(df, value, fractions).first()
    return None if row is None else list(row["quantiles"])


@dataclass
class _Range:
    group: tuple
    low: int        # inclusive
    high: int
    below: int      # keys of the group below low
    count: int      # keys of the group within
    ranks: list     # wanted ranks within, 0-based in the group


def _in_ranges(df: DataFrame, key: str, by, ranges: list) -> DataFrame:
    """The keys that lie in one of ``ranges``, with the range's number and data."""
    fields = [T.StructField(f"g_{i}", df.schema[c].dataType) for i, c in enumerate(by)]
    fields += [T.StructField(c, T.LongType()) for c in ("number", "low", "high", "below")]
    fields.append(T.StructField("ranks", T.ArrayType(T.LongType())))
    rows = [(*r.group, i, r.low, r.high, r.below, r.ranks) for i, r in enumerate(ranges)]
    wanted = df.sparkSession.createDataFrame(rows, T.StructType(fields))
    keys = df.select(F.col(key).alias("v"), *[F.col(c).alias(f"k_{i}") for i, c in enumerate(by)])
    same = F.col("v").between(F.col("low"), F.col("high"))
    for i in range(len(by)):
        same = same & F.col(f"k_{i}").eqNullSafe(F.col(f"g_{i}"))
    return keys.join(F.broadcast(wanted), same)


def key_ranks(df: DataFrame, key: str, wanted: dict, sizes: dict, high: int, by=(),
              bucket_count: int = KEY_BUCKETS, sorted_rows: int = SORTED_ROWS) -> dict:
    """The keys at given ranks of a few groups: {(group, rank): (key, keys below it)}.

    ``key`` is a whole number from 0 to ``high``, never null. ``wanted`` lists each group's ranks, from 0, and
    ``sizes`` its rows, both by the values of ``by``. Ranks that share a range of keys are searched together.
    """
    ranges = [_Range(g, 0, high, 0, sizes[g], sorted(set(ks))) for g, ks in wanted.items() if ks]
    while large := [r for r in ranges if r.count > sorted_rows and r.low < r.high]:
        ranges = [r for r in ranges if r.count <= sorted_rows or r.low == r.high]
        width = F.expr(f"(high - low) div {bucket_count} + 1")
        held = _in_ranges(df, key, by, large).groupBy("number", "below", "ranks", F.call_function("div", F.col("v") - F.col("low"), width).alias("bucket")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        running = F.sum("n").over(Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        held = held.withColumn("upto", F.col("below") + running)
        hits = F.filter("ranks", lambda k: (k >= F.col("upto") - F.col("n")) & (k < F.col("upto")))
        for r in held.withColumn("ranks", hits).where(F.size("ranks") > 0).collect():
            ranges.append(_Range(large[r["number"]].group, r["low"], r["high"], r["upto"] - r["n"], r["n"], list(r["ranks"])))
    single = [r for r in ranges if r.low == r.high]
    found = {(r.group, k): (r.low, r.below) for r in single for k in r.ranks}
    ranges = [r for r in ranges if r.low < r.high]
    if ranges:
        keys = _in_ranges(df, key, by, ranges).groupBy("number", "below", "ranks").agg(F.sort_array(F.collect_list("v")).alias("s"))
        picked = F.transform("ranks", lambda k: F.element_at("s", (k - F.col("below") + 1).cast("int")))
        picked = keys.select("number", F.explode(F.arrays_zip("ranks", picked.alias("v"))).alias("p"), "below", "s")
        for r in picked.select("number", "p.*", (F.col("below") + F.array_position("s", F.col("p.v")) - 1).alias("less")).collect():
            found[(ranges[r["number"]].group, r["ranks"])] = (r["v"], r["less"])
    return found


def approx_quantile_columns(value: str, fractions, accuracy: int = DEFAULT_ACCURACY):
    """``percentile_approx`` columns, one per fraction; each returns an input value."""
    return [
        F.percentile_approx(F.col(value), float(f), accuracy) for f in fractions
    ]

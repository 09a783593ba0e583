"""Places in a sorted order of all rows, without a task that sees all of them.

Rows are range-partitioned and sorted, so a row's place is its place in its partition plus the
number of rows in the partitions before. Only that number, one for each partition, is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import materialize

_ROW_BITS = 33  # of monotonically_increasing_id, below the partition's number


def sorted_rows(df: DataFrame, *order: str, part: str = "_part", row: str = "_row") -> DataFrame:
    """``df`` sorted by ``order``, written down with each row's partition and place in it."""
    laid = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(row, F.monotonically_increasing_id())
    # The bounds of the ranges are sampled, so the places hold for what is written only.
    return materialize(laid).withColumns({part: F.shiftright(row, _ROW_BITS), row: F.col(row).bitwiseAND((1 << _ROW_BITS) - 1)})


def number_rows(df: DataFrame, *order: str, out: str = "place") -> DataFrame:
    """Add each row's place, from 0, in the order of all rows."""
    laid = sorted_rows(df, *order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return laid.join(F.broadcast(starts), "_part").withColumn(out, F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")


def running_total(df: DataFrame, *order: str, amount: str, out: str = "before") -> DataFrame:
    """Add the sum of ``amount`` over all rows that come before each one in the order of all rows."""
    laid = sorted_rows(df, *order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("_part").agg(F.sum(amount).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return laid.join(F.broadcast(sums), "_part").withColumn(out, F.col("_start") + F.col("_inside")).drop("_part", "_row", "_start", "_inside")

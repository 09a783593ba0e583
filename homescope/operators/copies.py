"""Numbering identical rows without gathering a hot group in one task.

Listing tables repeat rows, and one repeated row may account for a large
share of a table. Numbering copies with a window over the row's key would
put every copy of a hot row into one task. ``spread_copies`` instead

1. counts identical rows with a hash aggregate (map-side combine collapses
   the copies inside each partition before anything is shuffled),
2. cuts each distinct row's count into chunks of at most ``chunk`` copies
   and hash-partitions the chunk rows by (content, chunk), so the chunks of
   a hot row land in different tasks,
3. regenerates the copies of each chunk with ``explode(sequence(...))``.

Each output row carries ``copy`` in 0..c-1. The numbering depends only on
row content, never on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 50_000


def spread_copies(df: DataFrame, out: str = "_copy", chunk: int = DEFAULT_CHUNK,
                  num_partitions: int | None = None, count_col: str | None = None) -> DataFrame:
    """Every input row once, with its index among identical rows in ``out``.

    ``num_partitions`` fixes the output partition count (rows are placed by
    a hash of their content and chunk); ``count_col`` keeps each row's copy
    count.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / F.lit(chunk)).cast("long")
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    place = [F.xxhash64(*[F.col(c) for c in cols]), F.col("_chunk")]
    placed = chunks.repartition(num_partitions, *place) if num_partitions else chunks.repartition(*place)
    start = F.col("_chunk") * chunk
    stop = F.least(F.col("_copies"), start + chunk) - 1
    spread = placed.withColumn(out, F.explode(F.sequence(start, stop)))
    if count_col:
        spread = spread.withColumnRenamed("_copies", count_col)
    else:
        spread = spread.drop("_copies")
    return spread.drop("_chunk")

"""Connected components of a graph of document links, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours, then the node itself, at its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return small.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two id columns ``a`` and ``b``, in any order and repeated at
    will; links of an id with itself and null ids are ignored. Returns (id,
    component), one row for each id with a link but the smallest of its own
    component. Large and small stars alternate until every id points at the
    smallest one; rounds grow with the logarithm of the graph's size. Each round
    is written to checkpoint storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, links = new, materialize(_star(links))

"""Bounded samples of labelled rows, the same for the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labelled(labelled: DataFrame, rows: int, id_column: str = "doc_id") -> Column:
    """A filter on the id that holds for about ``rows`` labelled rows, or for all if there are fewer.

    Rows are taken in order of a hash of their id, whose ``rows``-th value is the bound.
    Only ids are read, and the filter needs no join.
    """
    order = F.xxhash64(F.col(id_column))
    bound = labelled.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return F.lit(False) if bound is None else order <= bound

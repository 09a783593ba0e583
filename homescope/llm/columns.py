"""Documents whose other columns can't get in the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REST = "_rest_of_the_row"


def text_apart(docs: DataFrame) -> DataFrame:
    """The text, and all other columns packed into one."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias(REST))


def with_text(found: DataFrame, text: Column, columns: list[str], *more: Column) -> DataFrame:
    """The packed columns again, in their order, with ``text`` in place of the text, and ``more`` behind them."""
    return found.select(*[(text if c == "text" else F.col(REST)[c]).alias(c) for c in columns], *more)

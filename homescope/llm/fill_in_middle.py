"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One unit of a text, where it may be cut: any code point.
CODE_POINT = "(?s:.)"
#: Units that one match takes. Each capture costs tens of bytes, so a longer text takes several matches.
MATCH_UNITS = 1 << 20


def unit_ends(text: str, unit: regex.Pattern) -> np.ndarray | None:
    """Where each unit of a text ends, or None if units don't cover all of it.

    ``unit`` repeats one group; the match keeps every repetition of it, not only the last.
    """
    if len(text) <= MATCH_UNITS:
        found = unit.fullmatch(text)
        return None if found is None else np.array(found.ends(1), np.int64)
    ends, at = [], 0
    while at < len(text):
        found = unit.match(text, at)
        if found.end() == at:
            return None
        ends.append(np.array(found.ends(1), np.int64))
        at = found.end()
    return np.concatenate(ends)


def _cuts(unit: str):
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pattern = regex.compile(f"({unit}){{0,{MATCH_UNITS}}}+")
        for texts, first, second in batches:
            counts, starts, stops = [], [], []
            for text, a, b in zip(texts, first.to_pylist(), second.to_pylist()):
                ends = unit_ends(text.as_py() or "", pattern)
                n = None if ends is None else len(ends)
                low, high = (0, 0) if ends is None else sorted((a % (n + 1), b % (n + 1)))
                counts.append(n)
                starts.append(int(ends[low - 1]) if low else 0)
                stops.append(int(ends[high - 1]) if high else 0)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (counts, starts, stops)], ["n", "start", "stop"])

    return F.arrow_udf(run, "struct<n:long,start:long,stop:long>")


def _draw(key: Column, which: int) -> Column:
    """One of the 32-bit numbers in a row's hash."""
    return F.conv(F.substring(key, 8 * which - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = CODE_POINT, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    r"""Turn texts into training examples that ask for the middle of a text.

    Of all texts, ``percent`` are cut into prefix, middle and suffix at two random places between
    units, and written as ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or, for
    ``suffix_first_percent`` of them, ``<S>suffix<P>prefix<M>middle`` (``spm``). The rest stay ``plain``.
    ``unit`` is a regular expression without groups, matched from left to right; a word with the space
    behind it, ``\S+\s*|\s+``, keeps words whole. Choices depend on doc_id and ``seed`` alone.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n (units in the text),
    form, prefix_chars and middle_chars (code points, null if plain) and output. A null text counts as
    empty. Plain are also empty texts, those that hold one of the three marks, and those that units don't
    cover, whose n is null. A null doc_id draws as an empty one. Each row gives one row, repeated rows too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *(_draw(key, i).alias(f"h{i}") for i in (1, 2, 3, 4)))
    rows = rows.withColumn("cut", _cuts(unit)("text", "h1", "h2"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | F.col("cut.n").isNull() | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", F.col("cut.n").alias("n"), form.alias("form"), F.col("cut.start").alias("start"), F.col("cut.stop").alias("stop"))

    prefix = F.expr("substring(text, 1, int(start))")
    middle = F.expr("substring(text, int(start) + 1, int(stop - start))")
    suffix = F.expr("substring(text, int(stop) + 1)")
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "n", "form", F.when(cut, F.col("start")).alias("prefix_chars"), F.when(cut, F.col("stop") - F.col("start")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
    )


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made of, from the example and its form.

    No mark can arise where a part meets a mark, so each of the three occurs once.
    """
    def part(mark: str, number: int) -> Column:
        return F.split_part(F.col(output), F.lit(mark), F.lit(number))

    behind_prefix = F.split_part(part(SUFFIX, 1), F.lit(PREFIX), F.lit(2))
    psm = F.concat(behind_prefix, part(MIDDLE, 2), F.split_part(part(MIDDLE, 1), F.lit(SUFFIX), F.lit(2)))
    spm = F.concat(F.split_part(part(MIDDLE, 1), F.lit(PREFIX), F.lit(2)), part(MIDDLE, 2), F.split_part(part(PREFIX, 1), F.lit(SUFFIX), F.lit(2)))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))

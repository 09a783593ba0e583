"""Quality rules: a table of thresholds compiled into one projection of Spark expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A document fails unless ``low <= measure <= high``; a missing bound or measure holds always."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Words so common in prose that any text of some length holds one of them.
STOP_WORDS = (
    "the be to of and that have with is in it for on as was "
    "le la les de des et un une est que dans pour "
    "der die das und ist von mit ein eine den zu auf "
    "el los las y en del que por con una es no"
).split()

RULES = (
    Rule("words", "measures.n_words", low=20),
    Rule("repeated_words", "100 * measures.n_repeat_words / nullif(measures.n_words, 0)", high=30),
    Rule("word_length", "measures.word_chars / nullif(measures.n_words, 0)", low=2, high=25),
    Rule("symbols", "measures.n_symbols / nullif(measures.n_words, 0)", high=0.25),
    Rule("stop_words", "measures.n_stop_words", low=1),
    Rule("repeated_lines", "measures.n_dup_lines / nullif(measures.n_lines, 0)", high=0.5),
)

#: Words of a window that counts as repeated if the text holds it twice.
WINDOW = 8


def _once(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words(hashes: str) -> str:
    """SQL for the number of words in windows that occur twice or more, by position."""
    window = ", ".join(f"get({hashes}, i + {k})" for k in range(WINDOW))
    grams = f"transform(sequence(0, size({hashes}) - {WINDOW}), i -> xxhash64({window}))"
    again = "coalesce(k > 0 AND get(s, k - 1).gram = e.gram, false) OR coalesce(get(s, k + 1).gram = e.gram, false)"
    twice = _once("sort_array(transform(g, (x, i) -> struct(x AS gram, i AS at)))", "s", f"filter(s, (e, k) -> {again})")
    covered = (
        f"aggregate(sort_array(transform({twice}, e -> e.at)), struct(0L AS n, 0 AS end), "
        f"(a, i) -> struct(a.n + i + {WINDOW} - greatest(a.end, i) AS n, i + {WINDOW} AS end), a -> a.n)"
    )
    return f"CASE WHEN size({hashes}) <= {WINDOW} THEN 0L ELSE " + _once(grams, "g", f"CASE WHEN size(array_distinct(g)) = size(g) THEN 0L ELSE {covered} END") + " END"


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures that rules use to ``docs``, in a struct column ``measures``.

    Words are runs of characters other than white space. A null text has none.
    """
    text = "coalesce(text, '')"
    words = docs.withColumns({
        "_words": F.expr(f"regexp_extract_all({text}, '[^ \\\\x09-\\\\x0D]+', 0)"),
        "_lines": F.expr(f"filter(split({text}, '\\n'), line -> line RLIKE '[^ \\\\x09-\\\\x0D]')"),
    })
    hashed = words.withColumn("_hashes", F.expr("transform(_words, word -> xxhash64(word))"))
    stop_words = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    measures = {
        "n_words": "CAST(size(_words) AS long)",
        "word_chars": "CAST(length(array_join(_words, '')) AS long)",
        "n_symbols": f"CAST(regexp_count({text}, '[#*$%&|<>]') AS long)",
        "n_lines": "CAST(size(_lines) AS long)",
        "n_dup_lines": "CAST(size(_lines) - size(array_distinct(_lines)) AS long)",
        "n_repeat_words": _repeated_words("_hashes"),
        "n_stop_words": f"CAST(size(array_intersect(_words, array({stop_words}))) AS long)",
    }
    struct = F.struct(*(F.expr(sql).alias(name) for name, sql in measures.items()))
    return hashed.withColumn("measures", struct).drop("_words", "_lines", "_hashes")


def verdict(rules: tuple[Rule, ...] = RULES) -> str:
    """SQL over the measures that lists the names of the rules a document fails."""
    failed = []
    for rule in rules:
        bounds = [f"({rule.measure}) >= {rule.low}"] * (rule.low is not None) + [f"({rule.measure}) <= {rule.high}"] * (rule.high is not None)
        failed.append(f"CASE WHEN NOT coalesce({' AND '.join(bounds)}, true) THEN '{rule.name}' END")
    # The partition's number makes the expression one that Spark won't move into a filter, where all measures would be computed again.
    return f"CASE WHEN spark_partition_id() >= 0 THEN array_compact(array({', '.join(failed)})) END"


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure each document and name the rules that it fails.

    ``docs`` has a column text; all columns stay, and ``measures`` (struct) and
    ``failed_rules`` (array of names, empty for a good document) are added, in place
    of columns of those names. A null, empty or blank text has no words: ratios to its
    words are undefined and hold, so it fails for its length alone. No row is
    dropped, and repeated rows are judged one by one.
    """
    return measure(docs.drop("measures", "failed_rules")).withColumn("failed_rules", F.expr(verdict(rules)))

"""Personal data in texts: exact patterns, and looser candidates that boosted trees judge.

Everything runs as Spark expressions: trees are trained with Spark ML and compiled
into one expression, so texts are read once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.columns import text_apart, with_text
from homescope.session import materialize


class Kind(NamedTuple):
    """``exact`` matches count if ``valid`` holds for the match m; ``loose`` ones for which ``sound`` holds are candidates.

    ``rewritten`` are other ways to write an exact match, and ``cue`` matches words that announce one.
    ``hint`` is a cheap condition on the text t without which nothing matches.
    Possessive quantifiers and looks behind keep long runs of characters linear.
    """

    name: str
    exact: str
    valid: str
    loose: str
    hint: str
    sound: str
    rewritten: tuple[str, ...]
    cue: str


_DIGITS = "regexp_replace(m, '[^0-9]+', '')"
_GROUPED = f"regexp_replace({_DIGITS}, '([0-9]{{4}})(?=[0-9])', '$1%s')"
#: Dates, and from one year to another.
_DATE = "[0-9]{4}[ .-]+[0-9]{1,2}[ .-]+[0-9]{1,2}(?:[^0-9].*)?|[0-9]{1,2}[ .-]+[0-9]{1,2}[ .-]+[0-9]{4}(?:[^0-9].*)?|[12][0-9]{3}[ -]+[12][0-9]{3}"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]++(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]++)*+",
        r"t LIKE '%@%' OR t LIKE '%[at]%' OR t LIKE '%(at)%'",
        "m RLIKE '(?:@|[^A-Za-z0-9._%+-]at[^A-Za-z0-9._%+-]) ?[A-Za-z0-9-]+ ?(?:[.]|.dot.)'",
        (
            "concat(substring_index(m, '@', 1), ' [at] ', replace(substring_index(m, '@', -1), '.', ' [dot] '))",
            "replace(m, '@', '(at)')",
            "replace(m, '@', ' @ ')",
        ),
        "e?-?mail|contact|write|addr",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"m RLIKE '^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
        r"(?:\G|(?<![0-9]))[0-9]++(?: ?\. ?[0-9]++){3}",
        r"t RLIKE '[0-9] ?[.] ?[0-9]++ ?[.] ?[0-9]'",
        f"m RLIKE '^{_BYTE}(?: ?[.] ?{_BYTE}){{3}}$'",
        ("replace(m, '.', ' . ')", "replace(m, '.', '. ')"),
        "ip|host|server|addr",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})",
        r"[0-9](?:[ ./_-]?[0-9])++",
        r"t RLIKE '[0-9](?:[ ./_-]?[0-9]){12}'",
        f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})",
        (_GROUPED % ".", _GROUPED % "/", _GROUPED % "_"),
        "card|visa|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 8 AND 15",
        r"(?:\+|\G|(?<![0-9A-Za-z+]))\(?[0-9][ ().0-9-]+[0-9]",
        r"t RLIKE '[0-9](?:[ ().-]*+[0-9]){6}'",
        f"length({_DIGITS}) BETWEEN 8 AND 15 AND NOT regexp_like(m, '^(?:{_DATE})$')",
        ("replace(m, '+', '')", "regexp_replace(m, '^[+][0-9]{1,3}[ .-]+(?=.{9})', '')"),
        "phone|t[eé]l|call|mobile|fax|contact",
    ),
)

_CUE = " OR ".join(f"(k = '{kind.name}' AND before RLIKE '(?i)(?<![a-z])(?:{kind.cue})')" for kind in KINDS)
#: What the trees see of a candidate m of kind k after the text ``before``. A plus sign is left out, for it decides what an exact phone is.
FEATURES = {
    **{f"is_{kind.name}": f"int(k = '{kind.name}')" for kind in KINDS},
    "characters": "length(m)",
    "digits": f"length({_DIGITS})",
    "digit_groups": "regexp_count(m, '[0-9]+')",
    "longest_group": "array_max(transform(regexp_extract_all(m, '[0-9]*', 0), g -> length(g)))",
    "dots": "regexp_count(m, '[.]')",
    "spaces": "regexp_count(m, ' ')",
    "brackets": "regexp_count(m, '[(\\\\[]')",
    "at_sign": "int(m LIKE '%@%')",
    "checksum": f"int(luhn_check({_DIGITS}))",
    "large_part": "int(m RLIKE '(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[0-9]{4})')",
    "cue": f"int({_CUE})",
    "after_letter": "int(before RLIKE '[A-Za-z0-9]$')",
}
CONTEXT = 24
#: The precision that candidates need to be redacted.
PRECISION = 0.99
_SPAN = "struct<start:int,end:int,m:string,before:string>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(pattern: str, valid: str, hint: str) -> str:
    """SQL for the matches of a pattern in t from left to right, with places in code points.

    Matches are set between marks; cut there, every other part is a match, and the
    parts' lengths give its place.
    """
    marked = f"split(regexp_replace(t, {_quoted(pattern)}, '\\u0001$0\\u0001'), '\\u0001')"
    found = f"concat(s.found, array(struct(s.at AS start, s.at + length(p) AS end, p AS m, s.before AS before)))"
    valid = valid.replace("(m", "(p").replace("m RLIKE", "p RLIKE")
    step = (
        f"struct(s.at + length(p) AS at, NOT s.inside AS inside, right(p, {CONTEXT}) AS before, "
        f"CASE WHEN s.inside AND {valid} THEN {found} ELSE s.found END AS found)"
    )
    start = f"struct(0 AS at, false AS inside, '' AS before, CAST(array() AS array<{_SPAN}>) AS found)"
    return f"CASE WHEN {hint} THEN aggregate({marked}, {start}, (s, p) -> {step}, s -> s.found) ELSE CAST(array() AS array<{_SPAN}>) END"


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add an array of exact spans and one of loose spans for each kind."""
    docs = docs.withColumn("t", F.expr("replace(coalesce(text, ''), '\\u0001', '\\u0002')"))
    return docs.withColumns({
        **{f"_exact_{k.name}": F.expr(_spans(k.exact, k.valid, k.hint)) for k in KINDS},
        **{f"_loose_{k.name}": F.expr(_spans(k.loose, k.sound, k.hint)) for k in KINDS},
    }).drop("t")


def _touched(kinds: Iterable[Kind]) -> str:
    """SQL for whether an exact span of one of the kinds touches the span c."""
    return "(" + " OR ".join(f"exists(_exact_{k.name}, e -> e.start < c.end AND c.start < e.end)" for k in kinds) + ")"


def _examples(kind: Kind) -> str:
    """SQL for the examples of a kind in a document: (k, m, before, label).

    An exact span, written in another way, is personal data, both where it stands and after a
    cue. A candidate is none if it is an exact span of another kind or no cue comes before
    it. One after a cue may be either, so it is no example.
    """
    ways = f"array({', '.join(_of('e', way) for way in kind.rewritten)})"
    way = f"element_at({ways}, 1 + pmod(hash(e.m), {len(kind.rewritten)}))"
    cue = kind.cue.split("|")[-1]
    right = (f"transform(_exact_{kind.name}, e -> struct('{kind.name}' AS k, {way} AS m, {before} AS before, 1 AS label))" for before in ("e.before", f"'{cue} '"))
    others = _touched(k for k in KINDS if k is not kind)
    known = f"NOT {_touched([kind])} AND ({others} OR NOT c.before RLIKE '(?i)(?<![a-z])(?:{kind.cue})')"
    wrong = f"transform(filter(_loose_{kind.name}, c -> {known}), c -> struct('{kind.name}' AS k, c.m AS m, c.before AS before, 0 AS label))"
    return f"concat({', '.join(right)}, {wrong})"


def _tree(node) -> str:
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction())) + "D"
    split = node.split()
    return f"CASE WHEN f[{split.featureIndex()}] <= {float(split.threshold())!r}D THEN {_tree(node.leftChild())} ELSE {_tree(node.rightChild())} END"


class CandidateModel(NamedTuple):
    """``score`` is SQL over the features f; a candidate counts from its kind's threshold on."""

    score: str
    thresholds: dict[str, float]


def train_candidate_model(docs: DataFrame) -> CandidateModel | None:
    """Learn from the documents' own exact spans what personal data looks like in other notations.

    All documents give examples: exact spans written in other ways, against candidates without
    a cue. A quarter of the documents is held out to find the least score from which
    candidates of a kind are right in PRECISION of the cases. None if the others lack either class.
    """
    found = _with_candidates(docs.select("doc_id", "text"))
    rows = found.select("doc_id", F.explode(F.expr(f"concat({', '.join(map(_examples, KINDS))})")).alias("c")).select("doc_id", "c.*")
    rows = rows.select("doc_id", "k", F.col("label").cast("double"), *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()))
    rows = materialize(rows.withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) == 0))
    if len({r.label for r in rows.where("NOT held_out").select("label").distinct().collect()}) < 2:
        return None
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("NOT held_out"))
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(examples)
    score = " + ".join(f"{float(w)!r}D * ({_tree(t._call_java('rootNode'))})" for t, w in zip(trees.trees, trees.treeWeights))
    score = f"1 / (1 + exp(-2 * ({score})))"
    values = F.array(*FEATURES)
    scored = rows.where("held_out").withColumn("f", values).withColumn("at", F.floor(F.expr(score) * 50))
    thresholds, seen = {}, {}
    for r in scored.groupBy("k", "at").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy("k", F.desc("at")).collect():
        right, n = seen.get(r.k, (0, 0))
        seen[r.k] = right, n = right + r.right, n + r.n
        if right >= PRECISION * n and r.right >= PRECISION * r.n:
            thresholds[r.k] = r["at"] / 50
    return CandidateModel(score, thresholds)


def find_personal_data(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """Add ``exact`` and ``spans`` to the documents: arrays of (kind, start, end).

    ``docs`` has a column text; columns named exact or spans are replaced. ``exact`` holds the
    valid matches of the exact patterns, without overlaps within a kind, and ``spans`` the
    same and the candidates that the model accepts. Both are sorted by kind (email, ip, card,
    phone), then start; places count code points, and the end is exclusive. Null and empty
    texts have none. No row is dropped.
    """
    docs = docs.drop("exact", "spans")
    found = _with_candidates(text_apart(docs))
    exact = [f"transform(_exact_{k.name}, e -> struct('{k.name}' AS kind, e.start AS start, e.end AS end))" for k in KINDS]
    spans = []
    for kind, known in zip(KINDS, exact):
        if model is None or kind.name not in model.thresholds:
            spans.append(known)
            continue
        values = ", ".join(f"double({sql})" for sql in FEATURES.values())
        judged = (
            f"filter(_loose_{kind.name}, c -> NOT {_touched(KINDS)} AND transform(array(struct('{kind.name}' AS k, c.m AS m, c.before AS before)), "
            f"x -> transform(array(array({_of('x', values)})), f -> {model.score})[0])[0] >= {model.thresholds[kind.name]})"
        )
        more = f"transform({judged}, e -> struct('{kind.name}' AS kind, e.start AS start, e.end AS end))"
        spans.append(f"CASE WHEN size(_loose_{kind.name}) = 0 THEN {known} ELSE array_sort(concat({known}, {more})) END")
    return with_text(found, F.col("text"), docs.columns, F.expr(f"concat({', '.join(exact)})").alias("exact"), F.expr(f"concat({', '.join(spans)})").alias("spans"))


def _of(row: str, sql: str) -> str:
    """The features' SQL over the fields of a struct."""
    for name in ("before", "k", "m"):
        for ahead, behind in (("(", ","), ("(", ")"), ("(", " "), (" ", " ")):
            sql = sql.replace(f"{ahead}{name}{behind}", f"{ahead}{row}.{name}{behind}")
    return sql


def personal_data_report(found: DataFrame) -> DataFrame:
    """One row for each row of ``find_personal_data``: counts and places as text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (exact spans), base_sha256 (of the
    exact spans as kind:start:end, joined by commas) and spans (all of them, likewise).
    """
    def text(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"

    counts = (F.expr(f"CAST(size(filter(exact, x -> x.kind = '{k.name}')) AS long)").alias(f"n_{k.name}") for k in KINDS)
    return found.select("doc_id", *counts, F.expr(f"sha2({text('exact')}, 256)").alias("base_sha256"), F.expr(text("spans")).alias("spans"))


def redact_personal_data(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as [EMAIL].

    Of overlapping spans the first gives the name, and the rest goes with it. Other
    columns, and texts without personal data, stay as they are.
    """
    found = find_personal_data(text_apart(docs), model)
    cut = (
        "aggregate(array_sort(transform(spans, x -> struct(x.start AS a, x.end AS b, x.kind AS kind))), struct('' AS kept, 0 AS at), "
        "(s, x) -> CASE WHEN x.a >= s.at THEN struct(concat(s.kept, substring(text, s.at + 1, x.a - s.at), '[', upper(x.kind), ']') AS kept, x.b AS at) "
        "ELSE struct(s.kept AS kept, greatest(s.at, x.b) AS at) END, s -> concat(s.kept, substring(text, s.at + 1)))"
    )
    return with_text(found, F.expr(f"CASE WHEN size(spans) = 0 THEN text ELSE {cut} END"), docs.columns)

"""Fill-in-the-middle examples against plain slicing, and back to the texts. All texts are made up."""

import hashlib
import random

import pytest
import regex

from homescope.llm import fill_in_middle as fim

DOCS = "doc_id long, text string"


def expected(doc_id, text):
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def rows():
    rnd = random.Random(9)
    odd = [None, "", "<", "<P>", "a<M>b", "<P", "P><S", "\n", "\r\n x", "é😀" * 40]
    return list(enumerate(odd + ["".join(rnd.choice("<>PSM é\n😀") for _ in range(rnd.randrange(1, 60))) for _ in range(400)])) + [(3, "again")] * 2


def test_examples_equal_sliced_texts_and_lead_back_to_them(spark):
    docs = spark.createDataFrame(rows(), DOCS).selectExpr("*", "'x' AS output", "0 AS h1", "0 AS cut")
    got = fim.fill_in_middle(docs).withColumn("back", fim.original_text()).collect()
    made = sorted((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output, r.back) for r in got)
    want = []
    for doc_id, text in rows():
        n, form, a, b, output = expected(doc_id, text or "")
        want.append((doc_id, n, form, a or 0, b or 0, output, text or ""))
    assert made == sorted(want)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in got)


def test_words_stay_whole(spark):
    text = "One  two, three\nfour "
    docs = spark.createDataFrame([(i, text) for i in range(60)] + [(None, text)], DOCS)
    got = fim.fill_in_middle(docs, unit=r"\S+\s*|\s+", percent=100).collect()
    starts = {0, 5, 10, 16, 21}
    assert {r.n for r in got} == {4}
    assert {r.prefix_chars for r in got} == starts and {r.prefix_chars + r.middle_chars for r in got} == starts
    assert {r.form for r in fim.fill_in_middle(docs, unit="[a-z]").collect()} == {"plain"}


@pytest.mark.parametrize("unit", [fim.CODE_POINT, "ab?"])
def test_long_texts_take_several_matches(monkeypatch, unit):
    text = "abaab" * 50
    whole = fim.unit_ends(text, regex.compile(f"({unit}){{0,1000}}+"))
    monkeypatch.setattr(fim, "MATCH_UNITS", 7)
    assert list(fim.unit_ends(text, regex.compile(f"({unit}){{0,7}}+"))) == list(whole)
    assert fim.unit_ends(text + "x", regex.compile("(ab?){0,7}+")) is None


def test_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], DOCS)).collect() == []

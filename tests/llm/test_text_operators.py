"""Text operators on small rows with known answers. All texts are made up for these tests."""

import re
from collections import Counter

from pyspark.sql import functions as F

from homescope.llm.conversations import render_conversations
from homescope.llm.decontaminate import find_leaks, leak_report, remove_leaks
from homescope.llm.language_id import identify_language, train_language_model
from homescope.llm.main_text import main_text
from homescope.llm.packing import pack_documents
from homescope.llm.personal_data import find_personal_data, personal_data_report, redact_personal_data, train_candidate_model
from homescope.llm.quality_rules import apply_quality_rules

DOCS = "doc_id long, text string"


def test_longest_conversations_are_kept(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (3, 1, "bot", "yes"),
             (4, 0, "user", "hi"), (4, 1, "bot", "no"), (5, 7, None, None), (None, 0, "user", "lost"), (6, 0, "user", "<|end|>")]
    got = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {
        2: (2, "<|user|>\nhi<|end|>\n<|bot|>\nyes<|end|>\n"), 4: (2, "<|user|>\nhi<|end|>\n<|bot|>\nno<|end|>\n"),
        5: (1, "<|unknown|>\n<|end|>\n"), 6: (1, "<|user|>\n< |end|><|end|>\n"),
    }


def test_main_text():
    page = "<nav><p>menu</p></nav><article><h1>A &amp; B</h1><p>one,<br>two\n three<p>four<div class='comments'><p>me too</p></div></article><footer>end</footer>"
    assert main_text(page) == "A & B\none, two three\nfour"
    assert [main_text(p) for p in (None, "", "<p>", "<a href='x", "plain, text")] == ["", "", "", "", "plain, text"]


def test_main_text_of_sections():
    long = "".join(f"<p>Long part {i}, with words, commas and more.</p>" for i in range(30))
    page = f"<div>Loose start<section>{long}</section><section><div>Short part</div></section><div><a href='x'>other pages</a></div>Loose end</div>"
    lines = main_text(page).split("\n")
    assert (lines[0], lines[1], lines[30:]) == ("Loose start", "Long part 0, with words, commas and more.", ["Long part 29, with words, commas and more.", "Short part", "Loose end"])


def test_repeated_words_and_rules(spark):
    rows = ["the " + " ".join(f"w{i % 30}" for i in range(75)), "a b c d e f g h " * 3, None, "", "x\nx\n\ny", "the " + " ".join(f"u{i}" for i in range(40))]
    got = apply_quality_rules(spark.createDataFrame(list(enumerate(rows)), DOCS)).orderBy("doc_id").collect()
    for row, text in zip(got, rows):
        words = (text or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        inside = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 8)}
        assert (row.measures.n_words, row.measures.n_repeat_words) == (len(words), len(inside))
    assert [r.measures.n_dup_lines for r in got] == [0, 0, 0, 0, 1, 0]
    assert [r.failed_rules == [] for r in got] == [False, False, False, False, False, True]


def test_leaks(spark):
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([("b", item), ("a", "Short one"), ("c", None), ("d", "!")], "item_id string, text string")
    rows = ["Before. " + item.upper().replace(" ", ", ") + " after", "q0 q1 q2", None, "a short, ONE.", " ".join(item.split()[:9]), item]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    for block_bytes in (1_000_000, 20):
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in leak_report(find_leaks(docs, items, block_bytes=block_bytes)).collect()}
        assert got == {0: (16, 14, 1), 1: (3, 0, 0), 2: (0, 0, 0), 3: (3, 2, 1), 4: (9, 0, 0), 5: (14, 14, 1)}
    left = {r.doc_id: r.text for r in remove_leaks(docs, items).collect()}
    assert left == {0: "Before.   after", 1: rows[1], 2: None, 3: "a  .", 4: rows[4]}


def test_near_copies_of_items_are_removed(spark):
    words = [f"q{i}" for i in range(60)]
    items = spark.createDataFrame([("a", " ".join(words)), ("short", "q1 q2 q3 q4 q5 q6 zz")], "item_id string, text string")
    changed = " ".join(w if i % 10 else f"new{i}" for i, w in enumerate(words))
    half = " ".join(w if i % 10 else f"new{i}" for i, w in enumerate(words[:30]))
    rows = [f"Début. {changed} fin", f"Avant {half} après", " ".join(f"{' '.join(words[k:k + 9])} {'x ' * 9}" for k in range(0, 54, 9)), changed]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    left = {r.doc_id: r.text for r in remove_leaks(docs, items).collect()}
    assert left[0] == "Début. new0   fin" and left[1] == rows[1] and left[2] == rows[2] and left[3] == "new0  "
    assert [r.n_hit for r in leak_report(find_leaks(docs, items)).collect()] == [0] * 4


def test_personal_data(spark):
    text = "é me@a.example.org, 10.0.0.300 and 10.0.0.3; 4111 1111-1111 1111 +1 (555) 010-0000"
    found = find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], DOCS), None)
    got = {r.doc_id: r.spans for r in personal_data_report(found).collect()}
    places = {k: re.search(p, text).span() for k, p in dict(email=r"me@[a-z.]+", ip=r"10\.0\.0\.3(?=;)", card="4111[0-9 -]+1111", phone=r"\+.*").items()}
    assert got == {1: ",".join(f"{k}:{a}:{b}" for k, (a, b) in places.items()), 2: "", 3: ""}
    clean = redact_personal_data(spark.createDataFrame([(1, text)], DOCS), None).first().text
    assert clean == "é [EMAIL], 10.0.0.300 and [IP]; [CARD] [PHONE]"


def test_personal_data_in_other_notations(spark):
    """Made-up people and numbers; half of the phones have no plus sign, half of the addresses no @."""
    rows = []
    for i in range(400):
        number = f"({200 + i}) 555-{1000 + 7 * i}"
        rows += [f"Write to ann{i}@mail.example.org or call +1 {number} today", f"Seen on {1990 + i % 30}-0{1 + i % 9}-{10 + i % 20} as item {10_000_000 + 997 * i} of 12",
                 f"Write to bob{i} [at] host [dot] org or phone {number} today", f"Host 10.1.{i % 200}.{i % 99} has version 1.2.{i}.400 and {i} users (at) work"]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    clean = [r.text for r in redact_personal_data(docs, train_candidate_model(docs)).orderBy("doc_id").collect()]
    assert set(clean[::4]) == {"Write to [EMAIL] or call [PHONE] today"}
    assert clean[1::4] == rows[1::4]
    assert set(clean[2::4]) == {"Write to [EMAIL] or phone [PHONE] today"}
    assert clean[3::4] == [f"Host [IP] has version 1.2.{i}.400 and {i} users (at) work" for i in range(400)]


def test_rare_personal_data_is_learned_from(spark):
    """Made-up documents; only those whose ids have the highest hashes hold an address, and version numbers beside it."""
    docs = spark.range(25_000).selectExpr(
        "id AS doc_id", "if(xxhash64(id) > 7000000000000000000, concat('Write to ann', id, '@mail.example.org about version 300.', id % 90, '.1.2'), 'Nothing here') AS text")
    others = spark.createDataFrame([(30_000 + i, f"Ask bob{i} [at] host [dot] org") for i in range(40)], DOCS)
    assert train_candidate_model(docs.union(others)) is not None


def test_packing_keeps_every_byte(spark):
    rows = [(i, "é" * (i * 37 % 3000)) for i in range(200)] + [(200, None), (201, "ü" * 20_000), (7, "again")]
    got = pack_documents(spark.createDataFrame(rows, DOCS), shard_tokens=200_000).collect()
    parts = sorted((p.doc_id, p.start, p.text) for r in got for p in r.pieces)
    texts = Counter()
    for doc_id, _, text in parts:
        texts[doc_id] += len(text.encode())
    want = Counter()
    for doc_id, text in rows:
        want[doc_id] += len((text or "").encode())
    assert texts == want
    assert all(r.n_tokens == sum(len(p.text.encode()) + 1 for p in r.pieces) <= r.capacity for r in got)
    assert len({r.sequence_id for r in got}) == len(got)


def test_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    tested = docs.where("doc_id % 2 = 1 AND length(text) > 100")
    right = identify_language(tested, model).join(tested, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], DOCS)
    assert {r.lang_pred for r in identify_language(odd, model).collect()} == {"und"}

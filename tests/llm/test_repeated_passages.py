"""Repeated passages against a brute-force search of every string."""

import hashlib
import random

import numpy as np
import pytest

from homescope.llm import repeated_passages
from homescope.llm.repeated_passages import remove_repeats, suffix_ranks


def expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_rows():
    """Invented texts: shared passages, copies, edits, periods and short, missing or accented texts."""
    rnd = random.Random(7)

    def words(n):
        return " ".join("".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 7))) for _ in range(n))

    passages = [words(40), words(25), "x" * 130, "ab" * 90]
    rows = [None, "", "short", "y" * 400, "yx" * 300, words(3000)]
    for _ in range(60):
        parts = [words(rnd.randint(1, 60)) for _ in range(3)]
        parts.insert(1, rnd.choice(passages))
        rows.append(rnd.choice(["", " "]).join(parts))
    for text in rows[8:28]:
        cut = rnd.randrange(len(text))
        rows += [text, text[:cut] + "Q" + text[cut + 1 :]]
    rnd.shuffle(rows)
    return list(enumerate(rows, 3))


@pytest.mark.parametrize("frequent", [20_000, 5])
def test_matches_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "GRAM_ROWS", frequent)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert got == expected(rows, 100)


def test_periods_within_one_text(spark):
    """Made-up texts, each with a short periodic passage that no other text has."""
    rnd = random.Random(3)
    rows = [(0, "=" * 150)]
    for doc_id in range(1, 400):
        unit = "".join(rnd.choice("abcdefghij ") for _ in range(rnd.randint(1, 100)))
        around = ["".join(rnd.choice("klmnopqrst ") for _ in range(rnd.choice([0, 90]))) for _ in range(2)]
        rows.append((doc_id, around[0] + (unit * 230)[: rnd.randint(101, 227)] + around[1]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0][1] == 149
    assert got == expected(rows, 100)


def test_one_gram_in_more_text_than_a_suffix_array_covers(spark):
    """Made-up texts of random letters around one phrase, whose fingerprint is the least of nearly all strings."""
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, 4_000_000, dtype=np.uint8)
    at = int(np.argmin(repeated_passages._least_grams(letters, repeated_passages.GRAM)))
    phrase = letters[at : at + repeated_passages.GRAM].tobytes().decode()
    around = rng.integers(97, 123, (16_000, 2, 90), dtype=np.uint8)
    texts = [a.tobytes().decode() + phrase + b.tobytes().decode() for a, b in around]
    rows = list(enumerate(texts + [text[20:170] for text in texts[::40]]))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r.doc_id: r.n_removed for r in got.where("n_removed > 0").collect()} == {i: 150 for i in range(16_000, 16_400)}


@pytest.mark.parametrize("frequent", [20_000, 3])
def test_repeated_rows_count_as_one_document(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "GRAM_ROWS", frequent)
    rows = made_up_rows()
    want = expected(rows, 100)
    for partitions in (1, 7):
        docs = spark.createDataFrame(rows + rows[::2] + rows[::3], "doc_id long, text string").repartition(partitions)
        got = [(r.doc_id, (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)) for r in remove_repeats(docs).collect()]
        assert len(got) == docs.count()
        assert all(want[doc_id] == result for doc_id, result in got)


def test_only_runs_that_may_share_a_string_are_sorted(monkeypatch):
    """Made-up runs around one phrase: two share 100 bytes, one repeats itself, and the others share the phrase alone."""
    rng = np.random.default_rng(8)
    letters = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    phrase, shared = letters(repeated_passages.GRAM), letters(84)
    gram = repeated_passages._grams(np.frombuffer(phrase, np.uint8))[0].astype(np.int64)
    texts = [letters(84) + phrase + letters(84) for _ in range(50)]
    texts += [shared[:60] + phrase + shared[60:] + letters(60), letters(24) + shared[:60] + phrase + shared[60:], (phrase + letters(14)) * 6]
    sizes = np.array([len(t) - 99 for t in texts])
    sorted_bytes = []
    ranks = repeated_passages.suffix_ranks
    monkeypatch.setattr(repeated_passages, "suffix_ranks", lambda text: sorted_bytes.append(len(text)) or ranks(text))
    doc, start = repeated_passages._repeats(np.arange(len(texts)), np.zeros(len(texts), int), sizes, np.full(len(texts), gram), texts, 100)
    assert sorted_bytes[0] == sum(map(len, texts[50:]))
    assert set(zip(doc.tolist(), start.tolist())) == {(51, 24), *((52, k) for k in range(30, len(texts[52]) - 99))}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_ranks():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 300]:
        for letters in (1, 2, 5):
            text = rng.integers(1, letters + 1, size)
            order = sorted(range(size), key=lambda i: text[i:].tolist())
            assert np.argsort(suffix_ranks(text)).tolist() == order


def test_suffix_ranks_of_the_longest_text():
    text = np.random.default_rng(4).integers(1, 257, repeated_passages.MOST_ARRAY_BYTES)
    text[1_000_000:1_500_000] = text[:500_000]
    text[-300_000:] = 7
    ranks = suffix_ranks(text)
    order = np.argsort(ranks)
    assert (ranks[order] == np.arange(len(text))).all()
    after = np.append(ranks, -1)[order + 1]
    first = text[order]
    assert ((first[1:] > first[:-1]) | (first[1:] == first[:-1]) & (after[1:] > after[:-1])).all()


def test_text_that_never_repeats_is_left_where_it_is(spark):
    """Made-up texts: two share a passage, and the others are random."""
    rnd = random.Random(11)
    texts = ["".join(rnd.choice("abcdefgh ") for _ in range(4000)) for _ in range(40)]
    texts[7] += texts[3][500:900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts = docs.select("doc_id", docs.text.cast("binary").alias("text"))
    counts = texts.mapInArrow(repeated_passages._count_grams(100), "gram long, n long").groupBy("gram").count().where("count > 1")
    marks = spark.sparkContext.broadcast(repeated_passages.mark_grams(counts, counts.count()))
    moved = {r.doc_id for r in texts.mapInArrow(repeated_passages._rows(100, marks), repeated_passages.RUNS).select("doc_id").distinct().collect()}
    assert {3, 7} <= moved and len(moved) < 10

"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np

from homescope.llm import near_duplicates as module
from homescope.llm.near_duplicates import near_duplicates, superminhash


def expected(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        spans = [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        sets[doc_id] = set(spans)
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and both:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), find(k)) for k in sets}


def made_up_rows():
    """Invented texts: copies, chains of small edits, short, blank and missing ones."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["été", "Größe"]
    rows = []
    for _ in range(30):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([3, 12, 60, 200]))]
        for _ in range(rnd.choice([1, 2, 8])):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 25)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
    rows += [None, "", " \n\t", "one", "ONE", "one two", "w1 w2 x", " ".join(vocabulary * 200), "a a a a a a"]
    rnd.shuffle(rows)
    return list(enumerate(rows, 5))


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    for size in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, 0.8).collect()}
        assert got == expected(rows, size, 80)


def test_large_group_of_edited_copies(spark):
    rnd = random.Random(5)
    base = [f"v{i}" for i in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(5):
            words[rnd.randrange(120)] = f"n{rnd.random()}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert got == expected(rows, 2, 80)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(1, 1 << 62, 1500).astype(np.uint64)
    for size in (10, 100, 1000):
        found = []
        for k in range(40):
            base = rng.permutation(pool)[: size + size // 5]
            sets = [np.sort(base[:size]), np.sort(base[size // 5 :])]
            signature = superminhash(np.concatenate(sets), np.array([0, size, 2 * size]))
            found.append((signature[0] == signature[1]).mean())
        assert abs(np.mean(found) - 0.8 / 1.2) < 0.06


def test_independently_edited_copies_do_not_meet(spark, monkeypatch):
    """Copies that differ from a common text in edits of their own are never paired with each other."""
    rnd = random.Random(6)
    base = [f"v{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 300):
        words = list(base)
        for k in rnd.sample(range(150), rnd.choice([1, 3, 6])):
            words[k] = f"n{rnd.random()}"
        rows.append((i, " ".join(words)))
    found = []
    by_differences = module._pairs_by_differences
    monkeypatch.setattr(module, "_pairs_by_differences", lambda *args: found.append(by_differences(*args)) or found[-1])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()}
    assert got == expected(rows, 5, 80) and len({c for _, c in got.values()}) > 50
    assert found[0].count() < len(rows)

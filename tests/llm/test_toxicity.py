"""Toxicity learnt from made-up sentences with invented insults."""

import random

import pytest

from homescope.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["grumblewort", "snotterhog", "dreckfinkel", "mouldbrain"]


def sentence(rnd, insult=None):
    words = [f"{rnd.choice(['pla', 'to', 'ser', 'mi', 'ka'])}{rnd.choice(['ne', 'ru', 'lo', 'tis', 'den'])}{rnd.choice(['', 's', 'ly', 'er'])}" for _ in range(rnd.randrange(8, 30))]
    if insult:
        words.insert(rnd.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(8)
    rows = [(i, sentence(rnd, rnd.choice(INSULTS) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(600)]
    rows += [(700, None, 1), (701, "no label", None)]
    return train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def test_held_out_sentences(spark, model):
    rnd = random.Random(9)
    toxic = [sentence(rnd, spelling) for w in INSULTS for spelling in (w, w.upper(), w[:4] + "x" + w[4:], w[:5] + "-" + w[5:])]
    clean = [sentence(rnd) for _ in range(60)] + [None, "", " \n"]
    rows = list(enumerate(toxic + clean))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert [i for i in range(len(toxic)) if scores[i] < 0.3] == []
    assert [i for i in range(len(toxic), len(rows)) if scores[i] >= 0.3] == []


def test_nothing_to_learn(spark, model):
    harmless = spark.createDataFrame([(1, "all is well", 0)], "doc_id long, text string, toxic int")
    assert train_toxicity_model(harmless) is None
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert score_toxicity(docs, None).first()["score"] == 0
    assert score_toxicity(docs.where("doc_id > 1"), model).collect() == []

"""Each stage of the corpus pipeline on odd rows. All texts, addresses and numbers are made up."""

import pytest

import corpus_pipeline
from homescope.llm.personal_data import find_personal_data

# Columns whose names the operators use for themselves.
CLASHING = ["t", "spans", "exact", "n_words", "leaks", "measures", "failed_rules", "id", "component", "kept", "_words"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def good_text(i, words=80):
    return "the and of to is. " + " ".join(f"word{chr(97 + i % 26)}{chr(97 + k % 26)}{'abcdefgh'[k // 26]}" for k in range(words)) + f" ask me{i}@mail.example.org"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pipeline")
    item = [("q1", " ".join(f"item{k}" for k in range(12)))]
    spark.createDataFrame(item, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def odd_documents(spark):
    rows = [(i, good_text(i), "en", "web", None) for i in range(12)]
    rows += [(3, good_text(3), "en", "web", None), (40, good_text(5), None, None, 7), (41, None, "en", "web", 0), (42, "", None, "web", 0), (None, good_text(20), "en", "web", 1)]
    rows += [(43, good_text(21) + " " + " ".join(f"Item{k}," for k in range(12)) + " end", "en", "web", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"concat('own ', doc_id) AS `{c}`" for c in CLASHING])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, data_dir, name, stage):
    docs = odd_documents(spark)
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    rows = out.collect()
    for r in rows:
        assert all(r[c] == (None if r["doc_id"] is None else f"own {r['doc_id']}") for c in CLASHING)
    ids = [r["doc_id"] for r in rows]
    texts = {r["doc_id"]: r["text"] for r in rows}
    if name == "quality_rules":
        assert 41 not in ids and 42 not in ids and ids.count(3) == 2
    if name == "near_duplicates":
        assert 40 not in ids and ids.count(3) == 2 and {41, 42, None} <= set(ids)
    if name == "decontamination":
        assert len(ids) == docs.count() and "item" not in texts[43].lower() and texts[0] == good_text(0)
    if name == "personal_data":
        assert len(ids) == docs.count() and texts[0].endswith("ask [EMAIL]") and texts[41] is None


def test_stages_take_empty_tables(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).collect() == []


def test_own_columns_stay_beside_found_spans(spark):
    docs = spark.createDataFrame([("x", "me@a.example.org", 5)], "t string, text string, spans int")
    found = find_personal_data(docs, None)
    assert found.columns == ["t", "text", "exact", "spans"]
    assert found.first()["t"] == "x" and len(found.first()["spans"]) == 1

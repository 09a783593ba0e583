"""Token counts against the tokenizer libraries on whole texts. All texts are made up."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from homescope.llm import token_counts
from homescope.llm.token_counts import count_tokens

FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def texts():
    rnd = random.Random(5)
    words = ["the", "Quick", "fox", "été", "don't", "  two", "\n\n", "漢字", "<s>", "</s>", "x1", "10.5", "ab\tcd", "▁", "😀", "<|endoftext|>", "a" * 70]
    long = [" ".join(rnd.choice(words) for _ in range(n)) for n in (1, 3, 50, 2000, 9000)]
    return [None, "", " ", "  leading and trailing  ", "same text", "same text", "無" * 40_000, "q" * 40_000, *long]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library_on_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "1 AS n_bytes")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in rows}


@pytest.mark.parametrize("name", FILES)
def test_long_texts_are_cut_between_words(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        count = token_counts.load_counter(name.rsplit(".", 1)[-1], file.read())
    kept = token_counts.space_at_cut(count)
    assert kept is not None
    text = texts()[-1]
    parts = list(token_counts._parts(text, 500, kept))
    assert len(parts) > 20 and max(map(len, parts)) < 2000
    assert sum(count(parts)) == count([text])[0]


def test_a_tokenizer_that_joins_words_gets_whole_texts():
    assert token_counts.space_at_cut(lambda texts: [len(t) // 2 + 7 for t in texts]) is None


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []

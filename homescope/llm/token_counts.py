"""Token counts of texts, as a public tokenizer's own library gives them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that go to the tokenizer in one call.
BATCH_CHARS = 1 << 20
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 14

#: A single space between two plain words. No vocabulary that keeps words apart joins tokens across it.
BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
#: Texts on which cutting between words must leave the count as it is.
PROBES = ("one two", "The end of a day", "a b c", "lower Upper lower", "x of x of x")


def load_counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, without begin, end or other added tokens."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(encoding) for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)]


def space_at_cut(count: Callable[[list[str]], list[int]]) -> int | None:
    """How many of the spaces at a cut go with the part behind it: 1, 0, or None if texts can't be cut.

    Some vocabularies write a word's space as part of the word, others add the space themselves to
    whatever text they are given.
    """
    for kept in (1, 0):
        if all(sum(count(list(_parts(probe, 1, kept)))) == whole for probe, whole in zip(PROBES, count(list(PROBES)))):
            return kept
    return None


def _parts(text: str, size: int, kept: int) -> Iterator[str]:
    """Cut a text at the first boundary between words after each ``size`` characters, one at least."""
    at = 0
    while (cut := BETWEEN_WORDS.search(text, at + size)) is not None:
        yield text[at : cut.start()]
        at = cut.end() - kept
    yield text[at:]


def _count(kind: str, model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(kind, model)
        kept = space_at_cut(count)
        for batch in batches:
            totals = [0] * len(batch)
            rows: list[int] = []
            parts: list[str] = []
            held = 0

            def encode() -> None:
                for row, n in zip(rows, count(parts)):
                    totals[row] += n

            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                for part in [text] if kept is None or len(text) <= PART_CHARS else _parts(text, PART_CHARS, kept):
                    rows.append(row)
                    parts.append(part)
                    held += len(part)
                    if held >= BATCH_CHARS:
                        encode()
                        rows, parts, held = [], [], 0
            encode()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The number of tokens in each text: doc_id, n_bytes (of UTF-8) and n_tokens.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is a ``.model`` file
    of sentencepiece or a ``.json`` file of tokenizers. It is read once by the driver and sent to the
    tasks, so executors need no copy. Special tokens are not added; their names inside a text are
    handled as the library does by default.

    Texts go to the library in batches of about equal size, whatever their number, and only lengths
    leave the task. A long text is encoded in parts, cut between words where that can't change
    the count; without such a place, or under a vocabulary that joins words, it stays whole.

    A null or empty text has no tokens. Repeated rows are counted one by one, and an empty table
    gives an empty result.
    """
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), n_bytes.alias("n_bytes"))
    return texts.mapInArrow(_count(tokenizer_file.rsplit(".", 1)[-1], model), "doc_id long, n_bytes long, n_tokens long")

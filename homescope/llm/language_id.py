"""Language identification with one Bloom filter whose slots hold a bit for each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.llm.labelled import sample_labelled
from homescope.llm.words import LOWER, mix, text_runs

GRAM_BYTES = 5
#: Labelled documents that a model learns from, and the most frequent n-grams it keeps for each language.
SAMPLE_ROWS = 4000
GRAMS_PER_LANGUAGE = 20_000
SLOT_BITS = 19
UNDETERMINED = "und"

LETTERS = np.full(256, 32, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123)]] = LOWER[[*range(65, 91), *range(97, 123)]]
LETTERS[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    """``slots[i, s]`` has bit b set if slot s holds an n-gram of language 64 * i + b.

    ``false_positives`` is the share of foreign n-grams that each language's bits let through.
    """

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and code of each run of GRAM_BYTES letters or separators that holds two letters or more at its start or within."""
    letters = LETTERS[data]
    if len(letters) < GRAM_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(letters) - GRAM_BYTES + 1
    codes = letters[:n].astype(np.uint64)
    for k in range(1, GRAM_BYTES):
        codes |= letters[k : k + n].astype(np.uint64) << np.uint64(8 * k)
    at = np.flatnonzero((letters[1 : n + 1] != 32) & (letters[2 : n + 2] != 32))
    return at, codes[at]


def _padded(column: pa.Array) -> pa.Array:
    """Texts with separators around them, so that no n-gram spans two texts."""
    around, none = (pa.scalar(text, pa.large_binary()) for text in (b" " * GRAM_BYTES, b""))
    return pc.binary_join_element_wise(around, pc.fill_null(column.cast(pa.large_binary()), b""), around, none)


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashed = mix(codes)
    return (hashed >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (hashed & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch.column(0)).to_pylist():
            texts = batch.column(1).filter(pc.equal(batch.column(0), language))
            for _, _, data, _ in text_runs(_padded(texts)):
                codes, counts = np.unique(_grams(data)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn the n-grams of each language from rows of doc_id, text and lang.

    Rows without a language or text teach nothing. About ``sample_rows`` rows are used,
    chosen by a hash of doc_id. Without any row the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL")
    sample = labelled.where(sample_labelled(labelled, sample_rows)).where("text IS NOT NULL").select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = counts.withColumn("place", frequent).where(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    languages = sorted(kept.lang.unique())
    slots = np.zeros((2, max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    filled = np.zeros(len(languages))
    for k, language in enumerate(languages):
        codes = kept.gram[kept.lang == language].to_numpy(np.int64).view(np.uint64)
        shares = []
        for table, at in zip(slots, _slots(codes)):
            table[k // 64, at] |= np.uint64(1 << k % 64)
            shares.append(len(np.unique(at)) / (1 << SLOT_BITS))
        filled[k] = shares[0] * shares[1]
    return LanguageModel(languages, slots, filled)


def _identify(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            names, scores = [], []
            texts = batch.column(1)
            for first, end, data, offsets in text_runs(_padded(texts)):
                at, codes = _grams(data)
                bounds = np.searchsorted(at, offsets)
                total = np.diff(bounds)
                a, b = _slots(codes)
                share = np.zeros((end - first, len(model.languages)))
                for block in range(model.slots.shape[1]):
                    masks = model.slots[0, block][a] & model.slots[1, block][b]
                    for k in range(64 * block, min(64 * block + 64, len(model.languages))):
                        hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)])
                        share[:, k] = np.diff(hits[bounds]) / np.maximum(total, 1)
                share = np.clip((share - model.false_positives) / (1 - model.false_positives), 0, 1)
                best = share.argmax(axis=1) if model.languages else np.zeros(end - first, int)
                score = share.max(axis=1, initial=0)
                letter = np.concatenate([[0], np.cumsum((LETTERS[data] != 32) & (data < 128))])
                for row in np.flatnonzero(np.diff(letter[offsets]) == 0):
                    if not any(c.isalpha() for c in texts[first + int(row)].as_py() or ""):
                        best[row], score[row] = len(model.languages), 0
                names.append(languages[best])
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], ["doc_id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text: doc_id, lang_pred and score.

    The score, 0 to 1, is the share of the text's n-grams that the language's filter holds,
    corrected for false positives. The greatest share wins, of equal ones the first name.
    A null text, one without a letter, or any text under a model without languages is
    ``und`` with score 0. Repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_identify(model), "doc_id long, lang_pred string, score double")

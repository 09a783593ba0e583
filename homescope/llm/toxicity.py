"""Toxicity scores from a support vector machine with a gapped-subsequence string kernel."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.labelled import sample_labelled
from homescope.llm.words import ALPHANUMERIC, LOWER, NOT_SPACE, mix, text_runs, word_hashes, word_spans

#: Labelled documents that a model learns from.
SAMPLE_ROWS = 20_000
#: Harmless words it learns from, and landmarks of each kind for the Nyström features.
HARMLESS_WORDS = 6000
LANDMARKS = 250
#: Characters put into insults to teach that they stay insults.
FILLERS = "x1qz0j"

#: The kernel compares subsequences of three characters within five, each weighted by DECAY to the power of its gaps.
DECAY = 0.5
STEPS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
TABLE_BITS = 21


class ToxicityModel(NamedTuple):
    """Weights of subsequences, by hash; ``slope`` and ``offset`` turn a document's greatest margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes without punctuation, which may stand between the letters of an insult."""
    keep = ALPHANUMERIC[data] | ~NOT_SPACE[data]
    places = np.concatenate([[0], np.cumsum(keep)])
    return LOWER[data[keep]], places[offsets]


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, hashed subsequence, weight) of all words; each word has weights of length 1 in all.

    A mark before and after a word counts as a character of it.
    """
    sizes = ends - starts + 2
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(bounds[-1]) - bounds[owner]
    letters = np.zeros(bounds[-1] + 4, np.uint64)
    inner = (place > 0) & (place < sizes[owner] - 1)
    letters[: bounds[-1]][inner] = data[starts[owner[inner]] + place[inner] - 1]
    room = sizes[owner] - place
    words, codes, weights = [], [], []
    for j, k in STEPS:
        at = np.flatnonzero(room > k)
        words.append(owner[at])
        codes.append(letters[at] | letters[at + j] << np.uint64(8) | letters[at + k] << np.uint64(16))
        weights.append(np.full(len(at), DECAY ** (k - 2)))
    words, codes, weights = (np.concatenate(x) for x in (words, codes, weights))
    length = np.sqrt(np.bincount(words, weights**2, len(starts)))
    return words, (mix(codes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), weights / length[words]


def _margins(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: ToxicityModel) -> np.ndarray:
    words, codes, weights = subsequences(data, starts, ends)
    return np.bincount(words, weights * model.weights[codes], len(starts)) + model.bias


def greatest_margins(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The margin of each text's worst word; -2 for a text without words."""
    out = []
    for _, _, data, offsets in text_runs(column):
        data, offsets = _normalised(data, offsets)
        starts, ends, rows = word_spans(data, offsets, NOT_SPACE)
        worst = np.full(len(rows) - 1, -2.0)
        if len(starts):
            _, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            margins = _margins(data, starts[first], ends[first], model)[which]
            filled = np.flatnonzero(np.diff(rows))
            worst[filled] = np.maximum(np.maximum.reduceat(margins, rows[filled]), -2)
        out.append(worst)
    return np.concatenate(out) if out else np.empty(0)


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [word.encode() for word in words]
    ends = np.cumsum([len(part) for part in parts])
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], ends[:-1]]), ends


def _gram(words: list[str], codes: np.ndarray) -> np.ndarray:
    """The words' weights of the given subsequences, one row for each word."""
    owner, code, weight = subsequences(*_flat(words))
    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[at] == code
    out = np.zeros((len(words), len(codes)))
    np.add.at(out, (owner[known], at[known]), weight[known])
    return out


def _fit_margin(x: np.ndarray, y: np.ndarray, cost: float = 1000.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        active = x[inside]
        new = np.linalg.solve(ridge + cost * active.T @ active, cost * active.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _fit_probability(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the documents' greatest margins."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * w)
        w = w + step
        if abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def insults(words_of: dict[str, list[int]]) -> list[str]:
    """Words that make documents toxic, from the toxic documents that each suspect is in.

    Most words of a toxic document are harmless, and its copies share them all. First,
    the word in most documents still unexplained is taken, again and again, until none
    explains two more. Then come words of five documents or more that three different
    words explain: copies of one text have one explanation.
    """
    left = {word: set(found) for word, found in words_of.items()}
    explained: dict[int, str] = {}
    queue = [(-len(found), word) for word, found in left.items()]
    heapify(queue)
    chosen = []
    while queue:
        size, word = heappop(queue)
        left[word] -= explained.keys()
        if len(left[word]) < 2:
            continue
        if len(left[word]) < -size:
            heappush(queue, (-len(left[word]), word))
            continue
        chosen.append(word)
        explained |= dict.fromkeys(left[word], word)
    more = [word for word, found in words_of.items() if len(found) >= 5 and len({explained.get(doc) for doc in found}) > 2]
    return chosen + sorted(set(more) - set(chosen))


def train_toxicity_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn from rows of doc_id, text and toxic (1 or 0); None if they hold no insult.

    About ``sample_rows`` rows are used, chosen by a hash of doc_id; rows without a text or label
    teach nothing. The words that explain the toxic ones, against words of the others,
    are the examples. Landmark words of both kinds span the kernel's Nyström features.
    Since the kernel is a product of subsequence weights, the machine folds into one
    weight for each subsequence, and scoring takes no kernel evaluation.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic")
    sample = labelled.where(sample_labelled(labelled, sample_rows)).dropDuplicates(["text"])
    clean = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s]+", "")
    words = sample.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(clean, r"\s+"))).alias("word")).where("length(word) > 1")
    counts = words.groupBy("word").agg(
        F.sum(F.col("toxic").cast("long")).alias("toxic"), F.sum(1 - F.col("toxic").cast("long")).alias("harmless"), F.collect_set(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("docs")
    )
    suspects = {r.word: r.docs for r in counts.where("toxic > 1 AND toxic > 20 * harmless").select("word", "docs").collect()}
    bad = insults(suspects)
    if not bad:
        return None
    good = [r.word for r in counts.where("harmless > 0 AND toxic <= harmless").orderBy(F.xxhash64("word")).limit(HARMLESS_WORDS).select("word").collect()]
    return _fit(bad, good, sample)


def _fit(bad: list[str], good: list[str], sample: DataFrame) -> ToxicityModel:
    landmarks = bad[:LANDMARKS] + good[:LANDMARKS]
    codes = np.unique(subsequences(*_flat(landmarks))[1])
    landmarks = _gram(landmarks, codes)
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    kept = values > 1e-6
    basis = vectors[:, kept] / np.sqrt(values[kept])
    padded = [word[:k] + FILLERS[k % len(FILLERS)] + word[k:] for word in bad for k in range(1, len(word))]
    words = bad + padded + good
    examples = np.vstack([_gram(words[k : k + 200], codes) @ landmarks.T @ basis for k in range(0, len(words), 200)])
    y = np.concatenate([np.ones(len(bad) + len(padded)), -np.ones(len(good))])
    w = _fit_margin(examples, y)
    weights = np.zeros(1 << TABLE_BITS)
    weights[codes] = landmarks.T @ (basis @ w[:-1])
    model = ToxicityModel(weights, float(w[-1]), 1.0, 0.0)
    scored = sample.select(F.col("toxic").cast("double"), "text").mapInArrow(_scorer(model, calibrated=False), "toxic double, score double").toPandas()
    return model._replace(**dict(zip(("slope", "offset"), _fit_probability(scored.score.to_numpy(), scored.toxic.to_numpy()))))


def _scorer(model: ToxicityModel, calibrated: bool = True) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = greatest_margins(batch.column(1), model)
            if calibrated:
                score = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], [batch.schema.names[0], "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The probability, 0 to 1, that each text is toxic: doc_id and score.

    A text is as toxic as its worst word. Null, empty and blank texts have the least
    score. Without a model each score is 0. Repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    return texts.mapInArrow(_scorer(model), "doc_id long, score double")

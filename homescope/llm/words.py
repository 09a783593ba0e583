"""Vectorised words, word hashes and shingles of Arrow text columns.

Texts are handled as UTF-8 bytes in runs of whole rows, so one numpy call covers
thousands of texts and memory follows the run's size, not the batch's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2 << 20
#: Bytes that one prefix sum covers, unless a single word is longer.
HASHED_BYTES = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates: space and the controls 9 to 13 do.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``run_bytes``.

    Yields (first row, end row, bytes, offsets of the rows in those bytes). A
    null text counts as empty. A text longer than a run is a run of its own.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the row boundaries in that list of words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = of_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: np.uint64) -> np.ndarray:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    return up_to(BASE), up_to(BASE_INVERSE)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of a polynomial in its bytes."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers(HASHED_BYTES)
    first = 0
    while first < len(starts):
        base = starts[first]
        end = max(int(np.searchsorted(ends, base + HASHED_BYTES, "right")), first + 1)
        part = data[base : ends[end - 1]]
        if len(part) > len(up):
            up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[LOWER[part] if lower else part] * up[: len(part)], out=sums[1:])
        a, b = starts[first:end] - base, ends[first:end] - base
        out[first:end] = (sums[b] - sums[a]) * down[a]
        first = end
    return mix(out)


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the row boundaries in them.

    A row of fewer words, but not none, has its whole sequence as one shingle.
    """
    n_words = np.diff(rows)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(rows[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(n_words, size), counts)
    total = length.astype(np.uint64)
    whole = bool((length == size).all())
    padded = hashes if whole else np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[first + k] * np.uint64(2 * k + 3)
        total = mix(total + (part if whole else np.where(length > k, part, np.uint64(0))))
    return total, bounds

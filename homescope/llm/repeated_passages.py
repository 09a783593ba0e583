"""Repeated passages: every string of some length that occurs earlier in the corpus is cut out.

Strings are compared by suffix arrays that the difference-cover algorithm sorts. A
string goes to the task that its least gram of a few bytes names, so equal strings meet,
and text whose grams occur once in the corpus is never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.words import text_runs
from homescope.session import attach, materialize

LENGTH = 100
#: Bytes of a gram, a multiple of 8. Shorter ones repeat by chance, longer ones name fewer strings each.
GRAM = 16
#: Strings of one gram that a row holds at most.
ROW_STRINGS = 128
#: Rows of one gram that a task sorts, if they fit a suffix array; strings of a more frequent gram are compared by fingerprint.
GRAM_ROWS = 20_000
#: Bytes that one suffix array covers, unless one gram has more.
ARRAY_BYTES = 1_000_000
#: Bytes that a suffix array can cover: the algorithm's keys have 21 bits for a rank.
MOST_ARRAY_BYTES = 2**21 - 8
#: Frequent grams that are broadcast, and documents with their repeats; beyond it the joins shuffle.
BROADCAST_ROWS = 4_000_000
BROADCAST_DOCUMENTS = 300_000
#: Bits that mark the repeated grams: so many for each, and at most so many in all, as powers of two.
GRAM_BITS, MOST_BITS = 4, 30
#: Bits of the marks that one task makes, as a power of two.
CHUNK_BITS = 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
RUNS = "doc_id long, start long, n int, gram long, bytes binary, copy boolean"


def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; ``data`` must have seven bytes more than that."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), 0, (1,))


def _grams(data: np.ndarray) -> np.ndarray:
    """The fingerprint of the gram from each place on."""
    loads = _loads(data)
    n = len(data) - GRAM + 1
    grams = loads[:n].copy()
    for k in range(8, GRAM, 8):
        grams = (grams * _A ^ loads[k : k + n]) * _B
        grams ^= grams >> np.uint64(29)
    grams *= _A
    return grams


def _least_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For the string of ``length`` bytes from each place on, the least fingerprint of its grams."""
    least = _grams(data)
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - (window - size)], least[window - size :]) if window > size else least


def gram_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of one text with the same least gram: their first places, numbers and grams."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _least_grams(data, length)
    inside = np.zeros(len(least) + 1, np.int8)
    fits = np.diff(offsets) >= length
    inside[offsets[:-1][fits]] += 1
    inside[offsets[1:][fits] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][fits]] = True
    starts = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new | ~inside), len(least))
    sizes = ends[np.searchsorted(ends, starts, "right")] - starts
    parts = -(-sizes // ROW_STRINGS)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        sizes = np.minimum(np.repeat(sizes, parts) - part * ROW_STRINGS, ROW_STRINGS)
        starts = np.repeat(starts, parts) + part * ROW_STRINGS
    return starts, sizes, least[starts]


def _may_repeat(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Whether a run may hold equal strings; False is certain.

    If two strings of a run are equal, the later one has the bytes at the run's last place, so the
    earlier one has them too, at an earlier place of the run. A run with more strings than
    a string has grams is periodic anyway.
    """
    loads = _loads(data)
    bounds = np.cumsum(sizes) - sizes
    places = np.repeat(starts - bounds, sizes) + np.arange(sizes.sum())
    last = starts + sizes - 1
    again = np.flatnonzero(loads[places] == np.repeat(loads[last], sizes))
    run = np.searchsorted(bounds, again, "right") - 1
    alike = loads[places[again] + GRAM - 8] == loads[last[run] + GRAM - 8]
    return (np.bincount(run[alike], minlength=len(starts)) > 1) | (sizes > length - GRAM + 1)


def _count_grams(length: int) -> Callable:
    """The runs of each gram. One that may repeat strings of its own counts twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column(1)):
                starts, sizes, grams = gram_runs(data, offsets, length)
                if not len(starts):
                    continue
                grams = np.concatenate([grams, grams[_may_repeat(data, starts, sizes, length)]])
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])

    return run


def _marks(grams: np.ndarray, bits: int) -> np.ndarray:
    """The place of each gram among 2**bits marks."""
    return (grams ^ grams >> np.uint64(32)) * _B >> np.uint64(64 - bits)


def mark_grams(counts: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """Marks for the grams of a table, as bytes of eight marks each, and the number of marks as a power of two.

    Every gram of the table is marked; few others are. So most text that never repeats is left out where it is
    read, and no join has to move it.
    """
    bits = min(MOST_BITS, max(CHUNK_BITS, n.bit_length() + GRAM_BITS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _marks(batch.column(0).to_numpy().view(np.uint64), bits).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> CHUNK_BITS).astype(np.int32)), pa.array((at & (1 << CHUNK_BITS) - 1).astype(np.int32))], ["chunk", "at"])

    def mark(group: pa.Table) -> pa.Table:
        marks = np.zeros(1 << CHUNK_BITS, bool)
        marks[group["at"].to_numpy()] = True
        return pa.table({"chunk": group["chunk"][:1], "marks": [np.packbits(marks).tobytes()]})

    found = counts.select("gram").mapInArrow(place, "chunk int, at int").groupBy("chunk").applyInArrow(mark, "chunk int, marks binary").toArrow()
    marks = np.zeros((1 << bits - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
    for chunk, part in zip(found["chunk"].to_pylist(), found["marks"]):
        marks[chunk] = np.frombuffer(part.as_buffer(), np.uint8)
    return marks.ravel(), bits


def _rows(length: int, marked: Broadcast) -> Callable:
    """A row for each run of strings whose gram is marked. Of equal runs in the same texts the first has its bytes; the others are marked as copies.

    A run at the same place as the first is the same run of a repeated row, and left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, bits = marked.value
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column(1)):
                starts, sizes, grams = gram_runs(data, offsets, length)
                at = _marks(grams, bits)
                known = np.flatnonzero(marks[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1))
                starts, sizes, grams = starts[known], sizes[known], grams[known]
                if not len(starts):
                    continue
                row = np.searchsorted(offsets, starts, "right") - 1
                ids = batch.column(0).slice(first, end - first).to_numpy(zero_copy_only=False)[row].astype(np.int64)
                places = starts - offsets[row]
                order = np.lexsort((places, ids, grams))
                seen: dict[bytes, int] = {}
                copy = np.zeros(len(starts), bool)
                again = np.zeros(len(starts), bool)
                same = np.zeros(len(starts), bool)
                same[1:] = grams[order][1:] == grams[order][:-1]
                same[:-1] |= same[1:]
                texts = memoryview(np.ascontiguousarray(data))
                for k in order[same].tolist():
                    text = bytes(texts[starts[k] : starts[k] + sizes[k] + length - 1])
                    known = seen.setdefault(text, k)
                    copy[k] = known != k
                    again[k] = copy[k] and ids[known] == ids[k] and places[known] == places[k]
                if again.any():
                    starts, sizes, grams, ids, places, copy = (x[~again] for x in (starts, sizes, grams, ids, places, copy))
                taken = np.where(copy, 0, sizes + length - 1)
                bounds = np.concatenate([[0], np.cumsum(taken)])
                at = np.repeat(starts - bounds[:-1], taken) + np.arange(bounds[-1])
                held = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(places), pa.array(sizes.astype(np.int32)), pa.array(grams.view(np.int64)), held, pa.array(copy)],
                    ["doc_id", "start", "n", "gram", "bytes", "copy"],
                )

    return run


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix in the sorted order of all, by the difference-cover algorithm.

    ``text`` has numbers from 1 to 2**21 - 1 and is at most as long. Suffixes at places
    that 3 does not divide are sorted by their first three numbers; names for these
    triples make a shorter text, whose suffixes rank those that are still equal. The
    others follow from their first number and the rank of the suffix after it.
    """
    n = len(text)
    if n < 3:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(n)
        return ranks
    padded = np.concatenate([text, [0, 0, 0, 0]]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triples = padded[sample] << 42 | padded[sample + 1] << 21 | padded[sample + 2]
    order = np.argsort(triples)
    step = np.ones(len(order), np.int64)
    step[1:] = triples[order][1:] != triples[order][:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(step)
    if names.max() < len(names):
        names = suffix_ranks(names) + 1
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    by_rank = np.empty(len(sample) + 1, np.int64)
    by_rank[names] = sample
    # The suffix after one of the others tells which one it is.
    pairs = np.sort(padded[0:n:3] << 21 | rank[1 : n + 1 : 3])
    zeros = by_rank[pairs & (1 << 21) - 1] - 1
    others = by_rank[1:]
    others = others[others < n]
    first = others % 3 == 1
    ones, twos = others[first], others[~first]
    before = np.searchsorted(padded[ones] << 21 | rank[ones + 1], pairs)
    keys = padded[twos] << 42 | padded[twos + 1] << 21 | rank[twos + 2]
    before += np.searchsorted(keys, padded[zeros] << 42 | padded[zeros + 1] << 21 | rank[zeros + 2])
    ranks = np.empty(n, np.int64)
    at = before + np.arange(len(zeros))
    ranks[zeros] = at
    free = np.ones(n, bool)
    free[at] = False
    ranks[others] = np.flatnonzero(free)
    return ranks


def _each(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, place) of each string of the runs."""
    sizes = sizes.astype(np.int64)
    return np.repeat(ids, sizes), np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _may_share(data: np.ndarray, sizes: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """Whether each run may have a string in common with another one or with itself; False is certain.

    ``data`` has the texts of the runs, ``sizes`` their bytes. Equal strings have their gram at the same place, and half of
    their other bytes lie before it or after it. So a run whose gram never has the same neighbourhood on either side
    as elsewhere shares nothing.
    """
    ends = np.cumsum(sizes)
    half = (length - GRAM + 1) // 2
    at = np.flatnonzero(_grams(data) == np.repeat(grams, sizes)[: len(data) - GRAM + 1])
    run = np.searchsorted(ends, at, "right")
    loads, shares = _loads(data), np.zeros(len(sizes), bool)
    for first in (at - half, at + GRAM):
        inside = np.flatnonzero((first >= ends[run] - sizes[run]) & (first + half <= ends[run]))
        first, owner = first[inside], run[inside]
        near = grams[owner]
        for k in [*range(0, half - 7, 8), half - 8]:
            near = (near * _A ^ loads[first + k]) * _B
            near ^= near >> np.uint64(29)
        order = np.argsort(near)
        same = np.flatnonzero(near[order[1:]] == near[order[:-1]])
        shares[owner[order[same]]] = shares[owner[order[same + 1]]] = True
    return shares


def _repeats(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, grams: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, start) of the strings that occur earlier among these rows. The same place is not earlier."""
    known: dict[bytes, int] = {}
    for k in np.lexsort((starts, ids)).tolist():
        known.setdefault(texts[k], k)
    first = np.array([known[text] for text in texts])
    copies = np.flatnonzero((ids != ids[first]) | (starts != starts[first]))
    copied = _each(ids[copies], starts[copies], sizes[copies])
    kept = np.flatnonzero(first == np.arange(len(texts)))
    # Compared strings end with their run, so it doesn't matter that the next run follows at once.
    data = np.frombuffer(b"".join(texts[k] for k in kept.tolist()), np.uint8)
    taken = sizes[kept] + length - 1
    shares = _may_share(data, taken, grams[kept].view(np.uint64), length)
    kept, data, taken = kept[shares], data[np.repeat(shares, taken)], taken[shares]
    if not len(kept):
        return copied
    begins = np.cumsum(taken) - taken
    ranks = suffix_ranks(data.astype(np.int64) + 1)
    owner, place = _each(kept, begins, sizes[kept])
    by_rank = np.full(len(data), -1)
    by_rank[ranks[place]] = np.arange(len(place))
    order = by_rank[by_rank >= 0]
    sorted_place, loads = place[order], _loads(data)
    alike = np.arange(1, len(place))
    for at in [*range(0, length - 7, 8), length - 8]:
        alike = alike[loads[sorted_place[alike] + at] == loads[sorted_place[alike - 1] + at]]
    new = np.ones(len(place), bool)
    new[alike] = False
    # Only strings that equal a neighbour in the sorted order go on.
    equal = ~new
    equal[alike - 1] = True
    group, order = np.cumsum(new)[equal], order[equal]
    doc, start = ids[owner[order]], starts[owner[order]] + place[order] - np.repeat(begins, sizes[kept])[order]
    order = np.lexsort((start, doc, group))
    lead = order[np.searchsorted(group, group[order])]
    later = order[(doc[order] != doc[lead]) | (start[order] != start[lead])]
    return np.concatenate([doc[later], copied[0]]), np.concatenate([start[later], copied[1]])


def _covered(ids: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    """The bytes that strings of this length cover, as joined ranges of each document."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + length)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(ids)) - 1 if len(ids) else at
    return pa.table({"doc_id": pa.array(ids[at], pa.int64()), "start": pa.array(starts[at], pa.int64()), "end": pa.array(starts[last] + length, pa.int64())})


def _compare(length: int) -> Callable:
    def run(group: pa.Table) -> pa.Table:
        copies = group.filter(group["copy"])
        group = group.filter(pc.invert(group["copy"])).sort_by("gram").combine_chunks()
        ids, starts, sizes, grams = (group[c].to_numpy() for c in ("doc_id", "start", "n", "gram"))
        sizes = sizes.astype(np.int64)
        found = [_each(*(copies[c].to_numpy() for c in ("doc_id", "start", "n")))]
        size = np.cumsum(sizes + length)
        bounds = np.append(np.flatnonzero(np.append(True, grams[1:] != grams[:-1])), len(grams)) if len(grams) else np.zeros(1, np.int64)
        first = 0
        while first < len(grams):
            limit = size[first] + ARRAY_BYTES
            end = int(bounds[max(np.searchsorted(bounds, np.searchsorted(size, limit), "right") - 1, np.searchsorted(bounds, first, "right"))])
            texts = group["bytes"].slice(first, end - first).to_pylist()
            found.append(_repeats(ids[first:end], starts[first:end], sizes[first:end], grams[first:end], texts, length))
            first = end
        return _covered(*(np.concatenate(x) for x in zip(*found)), length)

    return run


def _fingerprints(length: int, marked: Broadcast) -> Callable:
    """A row for each string whose gram is marked, unless its run is a copy: two fingerprints and its place.

    A few other grams share a mark. Their strings are compared here too, which finds nothing but repeats either.
    """
    rows = _rows(length, marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            batch = batch.filter(pc.invert(batch["copy"]))
            out: list[list] = [[], [], [], []]
            for doc_id, start, n, text in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
                for k in range(n):
                    digest = hashlib.blake2b(text[k : k + length], digest_size=16).digest()
                    for column, value in zip(out, (int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True), doc_id, start + k)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["a", "b", "doc_id", "start"])

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each document where they touch or overlap."""
    for batch in batches:
        spans = batch.column(1)
        row = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
        start, end = ((row << 33) + spans.flatten().field(c).to_numpy() for c in ("start", "end"))
        order = np.argsort(start, kind="stable")
        start, row = start[order], row[order]
        end = np.maximum.accumulate(end[order]) if len(order) else end
        at = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(order) else order
        last = np.append(at[1:], len(order)) - 1 if len(order) else at
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[at], minlength=len(batch)))]).astype(np.int32)
        ranges = pa.StructArray.from_arrays([pa.array(x - (row[at] << 33)) for x in (start[at], end[last])], ["start", "end"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), ranges)], ["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            text = text.as_py() or b""
            kept, at, removed, n_spans, end = [], 0, 0, 0, -1
            for a, b in sorted((s["start"], min(s["end"], len(text))) for s in spans or ()):
                n_spans += a > end
                removed += max(0, b - max(a, end))
                kept.append(text[at:a])
                at = end = max(at, b)
            kept = b"".join([*kept, text[at:]])
            for name, value in zip(rows, (len(text), removed, n_spans, hashlib.sha256(kept).hexdigest(), kept)):
                rows[name].append(value)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v) for v in rows.values())], ["doc_id", *rows])


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc_id, start, end) of the strings of ``length`` bytes that also start earlier.

    Earlier is a smaller doc_id, or an earlier start in the same document. Ranges of a
    document may overlap. See ``remove_repeats`` for the input. ``length`` is 32 at least.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where(F.length("text") >= length)
    counts = texts.mapInArrow(_count_grams(length), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n_rows")).where("n_rows > 1")
    counts = materialize(counts)
    n, total, most = counts.agg(F.count("*"), F.sum("n_rows"), F.max("n_rows")).first()

    def marks(grams: DataFrame, n: int) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(mark_grams(grams, n))

    rows = texts.mapInArrow(_rows(length, marks(counts, n)), RUNS)
    buckets = max(1, (total or 0) // 20_000)
    usual = rows
    sorted_rows = min(GRAM_ROWS, MOST_ARRAY_BYTES // (ROW_STRINGS + 2 * length))
    if (most or 0) > sorted_rows:
        frequent = counts.where(F.col("n_rows") > sorted_rows).select("gram", F.lit(True).alias("frequent"))
        rows = attach(rows, frequent, "gram", "left", BROADCAST_ROWS)
        usual = rows.where(F.col("copy") | F.col("frequent").isNull())
    bucket = F.pmod(F.xxhash64(F.when(F.col("copy"), F.col("start") + F.col("doc_id")).otherwise(F.col("gram"))), F.lit(buckets))
    found = usual.select(bucket.alias("bucket"), "doc_id", "start", "n", "gram", "bytes", "copy").groupBy("bucket").applyInArrow(_compare(length), "doc_id long, start long, end long")
    if (most or 0) > sorted_rows:
        strings = materialize(texts.mapInArrow(_fingerprints(length, marks(frequent, frequent.count())), "a long, b long, doc_id long, start long"))
        first = strings.groupBy("a", "b").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
        later = strings.join(first, ["a", "b"]).where("first < struct(doc_id, start)")
        found = found.union(later.select("doc_id", "start", (F.col("start") + length).alias("end")))
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out each byte of a string of ``length`` bytes that also starts earlier in the corpus.

    ``docs`` has doc_id and text; other columns are ignored. Texts are UTF-8 bytes, and strings
    never span two of them. All are judged on the input, so overlaps count. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and kept (the rest,
    as bytes: a cut may split a character). Null and empty texts have no bytes. doc_id
    names a text: repeated rows count as one document, and each gets its result.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Neighbouring strings are found through different grams, so joined ranges are far fewer.
    ranges = ranges.mapInArrow(_joined, "doc_id long, spans array<struct<start:long,end:long>>")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    both = attach(texts, materialize(ranges), "doc_id", "left", BROADCAST_DOCUMENTS).select("doc_id", "text", "spans")
    return both.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

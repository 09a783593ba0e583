"""Benchmark passages in training documents, found with a suffix automaton of the test items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.columns import text_apart, with_text
from homescope.llm.words import ALPHANUMERIC, mix, text_runs, word_hashes, word_spans
from homescope.session import materialize

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Share of an item's words that also counts as a leak, put together from runs of PIECE words or more.
COVERAGE = 0.8
PIECE = 5
#: Bytes of items in one automaton; more items make further automata, each in a pass of its own.
BLOCK_BYTES = 1_000_000

SPANS = "array<struct<item_id:string,first:int,end:int,start:int,stop:int>>"
_RUN = np.array([False, True])


class SuffixAutomaton:
    """All runs of words of several sequences; ``links`` and ``lengths`` are by state."""

    def __init__(self, sequences: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for words in sequences:
            last = 0
            for word in words:
                last = self._add(last, word)

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.steps) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for ``word`` after ``at`` that holds no longer runs than that."""
        to = self.steps[at][word]
        if self.lengths[to] == self.lengths[at] + 1:
            return to
        copy = self._state(self.lengths[at] + 1, dict(self.steps[to]), self.links[to])
        self.links[to] = copy
        while at >= 0 and self.steps[at].get(word) == to:
            self.steps[at][word] = copy
            at = self.links[at]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new, at = self._state(self.lengths[last] + 1, {}, 0), last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.links[at]
        if at >= 0:
            self.links[new] = self._split(at, word)
        return new

    def match_lengths(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest run of some sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield length


class ItemIndex:
    """Test items by their words, ready to find their windows in documents."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        sequences: list[list[int]] = []
        for _, _, data, offsets in text_runs(texts):
            starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
            words = word_hashes(data, starts, ends).tolist()
            sequences += [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
        self.owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for (item, _), words in zip(items, sequences):
            for k in range(max(1, len(words) - window + 1) if words else 0):
                self.owners[tuple(words[k : k + window])].add(item)
        self.sizes = sorted({len(w) for w in self.owners})
        self.n_words = {item: len(words) for (item, _), words in zip(items, sequences)}
        self.automaton = SuffixAutomaton(sequences)
        pairs = {p for words in sequences for p in zip(words, words[1:])}
        pairs = np.array(sorted(pairs), np.uint64).reshape(-1, 2)
        self.pairs = np.sort(self._pair(pairs[:, 0], pairs[:, 1]))
        self.single = np.array(sorted(w[0] for w in self.owners if len(w) == 1), np.uint64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.pairs >> np.uint64(44)] = True

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a * np.uint64(3) + b)

    def runs(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words long enough to hold a window, all of whose neighbours are neighbours in items too."""
        if not self.sizes or not len(words):
            return
        near = np.isin(words, self.single) if len(self.single) else np.zeros(len(words), bool)
        pairs = self._pair(words[:-1], words[1:])
        at = np.flatnonzero(self.seen[pairs >> np.uint64(44)])
        at = at[np.isin(pairs[at], self.pairs) & ~np.isin(at + 1, rows)]
        near[at] = near[at + 1] = True
        starts, ends, _ = word_spans(near.view(np.uint8), rows, _RUN)
        keep = ends - starts >= self.sizes[0]
        yield from zip(starts[keep].tolist(), ends[keep].tolist())

    def in_rows(self, words: np.ndarray, rows: np.ndarray) -> dict[int, list[tuple[str, int, int]]]:
        """(item, first word, end word) of the windows in each row that has any."""
        found: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
        for a, b in self.runs(words, rows):
            row = int(np.searchsorted(rows, a, "right")) - 1
            shift = a - int(rows[row])
            found[row] += [(item, first + shift, end + shift) for item, first, end in self.windows(words[a:b].tolist())]
        return found

    def windows(self, words: list[int]) -> Iterator[tuple[str, int, int]]:
        """(item, first word, end word) of the windows in a run of words, joined where they overlap."""
        open_: dict[str, list[int]] = {}
        for k, length in enumerate(self.automaton.match_lengths(words), 1):
            for size in self.sizes:
                if size > length:
                    break
                for item in self.owners.get(tuple(words[k - size : k]), ()):
                    if item in open_ and open_[item][1] >= k - size:
                        open_[item][:] = min(open_[item][0], k - size), k
                    else:
                        if item in open_:
                            yield item, *open_[item]
                        open_[item] = [k - size, k]
        for item, span in open_.items():
            yield item, *span


def near_copies(pieces: list[tuple[str, int, int]], n_words: dict[str, int], coverage: float) -> Iterator[tuple[str, int, int]]:
    """(item, first word, end word) of the stretches whose pieces cover enough of an item.

    A stretch goes on while the next piece of the same item is at most PIECE words away.
    """
    found: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for item, first, end in pieces:
        found[item].append((first, end))
    for item, spans in found.items():
        spans.sort()
        start, last, held = *spans[0], spans[0][1] - spans[0][0]
        for first, end in [*spans[1:], (1 << 60, 0)]:
            if first - last <= PIECE:
                held += max(0, end - max(first, last))
                last = max(last, end)
                continue
            if held >= coverage * n_words[item]:
                yield item, start, last
            start, last, held = first, end, end - first


def _finder(items: list[tuple[str, str]], window: int, text_at: int, coverage: float | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, window)
        parts = None if coverage is None else ItemIndex([(i, t) for i, t in items if index.n_words[i] >= window], PIECE)
        for batch in batches:
            n_words, found = [], []
            for _, _, data, offsets in text_runs(batch.column(text_at)):
                starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
                words = word_hashes(data, starts, ends)
                hits = index.in_rows(words, rows)
                for row, pieces in (parts.in_rows(words, rows) if parts else {}).items():
                    hits[row] += near_copies(pieces, parts.n_words, coverage)
                spans: dict[int, list[dict]] = defaultdict(list)
                for row, found_here in hits.items():
                    chars = np.concatenate([[0], np.cumsum(data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80)])
                    for item, first, end in found_here:
                        start, stop = (int(chars[x - offsets[row]]) for x in (starts[rows[row] + first], ends[rows[row] + end - 1]))
                        spans[row].append({"item_id": item, "first": first, "end": end, "start": start, "stop": stop})
                n_words += np.diff(rows).tolist()
                found += [spans.get(row, []) for row in range(len(rows) - 1)]
            kind = pa.list_(pa.struct([("item_id", pa.string()), *((c, pa.int32()) for c in ("first", "end", "start", "stop"))]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_words, pa.int64()), pa.array(found, kind)], [*batch.schema.names, "n_words", "leaks"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, coverage: float | None = None) -> DataFrame:
    """Find the passages of test items in each document.

    ``docs`` has a column text, ``items`` item_id and text. Words are runs of ASCII
    letters (A-Z as a-z), digits and characters beyond ASCII. A leak is ``window``
    consecutive words of an item, or all words of a shorter one. With ``coverage``, so is a stretch that holds
    that share of a longer item's words, in runs of PIECE or more with small gaps. Adds to ``docs``,
    in place of columns of those names, n_words and leaks: (item_id, first and end
    word, start and stop character) of joined windows. Null texts, of documents or
    items, have no words; items without words or without an id are in no document. Repeated
    items count once. No row is dropped.

    Items are cut into blocks of bounded size. One block's automaton at a time goes to
    the tasks, and documents stream past it.
    """
    docs = docs.drop("n_words", "leaks")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    text_at = docs.columns.index("text")
    schema = docs.schema.simpleString()
    out, leaks = docs, []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        fields = _fields(out) + f", n_words long, leaks {SPANS}"
        out = out.mapInArrow(_finder([tuple(r) for r in block.collect()], window, text_at, coverage), fields)
        if k + 1 < blocks:
            leaks.append(f"_leaks_{k}")
            out = materialize(out.drop("n_words").withColumnRenamed("leaks", leaks[-1]))
    if leaks:
        out = out.withColumn("leaks", F.array_distinct(F.concat("leaks", *leaks))).drop(*leaks)
    return out


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _joined(start: str, end: str) -> str:
    """SQL for the leaks' ranges, sorted and joined where they touch."""
    return (
        f"aggregate(sort_array(transform(leaks, x -> struct(x.{start} AS a, x.{end} AS b))), CAST(array() AS array<struct<a:int,b:int>>), "
        "(done, x) -> CASE WHEN size(done) > 0 AND element_at(done, -1).b >= x.a "
        "THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).a AS a, greatest(element_at(done, -1).b, x.b) AS b))) "
        "ELSE concat(done, array(x)) END)"
    )


def leak_report(found: DataFrame) -> DataFrame:
    """One row for each row of ``find_leaks``: words hit and items found.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the found ids, sorted as
    text and joined by commas) and contaminated.
    """
    ids = "array_sort(array_distinct(transform(leaks, x -> x.item_id)))"
    n_hit = f"CASE WHEN size(leaks) = 0 THEN 0L ELSE aggregate({_joined('first', 'end')}, 0L, (n, x) -> n + x.b - x.a) END"
    report = found.select("doc_id", "n_words", F.expr(n_hit).alias("n_hit"), F.expr(ids).alias("items"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float | None = COVERAGE) -> DataFrame:
    """``docs`` without the passages of test items, nor copies of items with some words changed.

    Each leak of ``find_leaks`` is cut out of its text and leaves one space. A
    document in which nothing but leaks had words goes; all others stay, with their
    columns as they were and texts without leaks unchanged.
    """
    found = find_leaks(text_apart(docs), items, window, coverage=coverage)
    ranges = _joined("start", "stop")
    cut = (
        f"aggregate({ranges}, struct('' AS kept, 0 AS at), "
        "(s, x) -> struct(concat(s.kept, substring(text, s.at + 1, x.a - s.at), ' ') AS kept, x.b AS at), "
        "s -> concat(s.kept, substring(text, s.at + 1)))"
    )
    n_hit = f"aggregate({_joined('first', 'end')}, 0L, (n, x) -> n + x.b - x.a)"
    left = found.where(F.expr(f"size(leaks) = 0 OR {n_hit} < n_words"))
    return with_text(left, F.expr(f"CASE WHEN size(leaks) = 0 THEN text ELSE {cut} END"), docs.columns)

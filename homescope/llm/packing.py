"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
#: Tokens that one task packs at a time. Sequences never mix such shards, which leaves a few of thousands half empty.
SHARD_TOKENS = 16_000_000

PIECES = "doc_id long, start long, n_tokens int, text string"
SEQUENCES = f"sequence_id long, capacity int, n_tokens int, doc_ids array<long>, pieces array<struct<{PIECES.replace(' ', ':')}>>"
SEQUENCES = SEQUENCES.replace(",:", ", ")


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Put items into bins of the given capacities; returns (capacity, item numbers) of each bin.

    Items go from long to short, each into the open bin that it fills best. If
    none has room, a bin of the size with the least expected padding opens: the
    room left once the longest remaining items that fit have been put in. Of equal
    ones the largest is taken. In the end each bin shrinks to the smallest capacity that
    holds its contents. No item may be longer than the largest capacity.
    """
    capacities = tuple(sorted(capacities))
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    falling = [-lengths[i] for i in order]
    rooms: list[tuple[int, int]] = []  # (room left, bin), sorted
    bins: list[list[int]] = []

    def padding(room: int, following: int) -> int:
        while room > 0 and (following := bisect_left(falling, -room, following)) < len(falling):
            room += falling[following]
            following += 1
        return room

    for k, item in enumerate(order):
        size = lengths[item]
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: (padding(c - size, k + 1) / c, -c))
            number = len(bins)
            bins.append([])
        bins[number].append(item)
        if room > size:
            insort(rooms, (room - size, number))
    return [(capacities[bisect_left(capacities, sum(lengths[i] for i in items))], items) for items in bins]


def _cut(largest: int) -> Callable:
    """Cut texts into pieces that fit a sequence with their end token, at character boundaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, sizes, texts, held = [], [], [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text, at = text.as_buffer(), 0
                text = memoryview(text) if text is not None else b""
                while True:
                    end = min(at + largest - 1, len(text))
                    while end < len(text) and text[end] & 0xC0 == 0x80:
                        end -= 1
                    ids.append(doc_id.as_py())
                    starts.append(at)
                    sizes.append(end - at + 1)
                    texts.append(bytes(text[at:end]))
                    held += end - at
                    at = end
                    if held > 8 << 20 or len(ids) >= 10_000:
                        yield _pieces(ids, starts, sizes, texts)
                        ids, starts, sizes, texts, held = [], [], [], [], 0
                    if at >= len(text):
                        break
            if ids:
                yield _pieces(ids, starts, sizes, texts)

    return run


def _pieces(ids: list, starts: list, sizes: list, texts: list) -> pa.RecordBatch:
    texts = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int32()), texts], ["doc_id", "start", "n_tokens", "text"])


def _pack_shard(capacities: tuple[int, ...]) -> Callable:
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("n_tokens", "ascending"), ("text", "ascending")]).combine_chunks()
        sizes = shard["n_tokens"].to_pylist()
        packed = pack(sizes, capacities)
        order = [i for _, items in packed for i in sorted(items)]
        offsets = [0]
        for _, items in packed:
            offsets.append(offsets[-1] + len(items))
        pieces = shard.select(["doc_id", "start", "n_tokens", "text"]).take(pa.array(order, pa.int64())).combine_chunks()
        columns = [c.chunk(0) for c in pieces.columns]
        offsets = pa.array(offsets, pa.int32())
        first = shard["shard"][0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array(range(first, first + len(packed)), pa.int64()),
            "capacity": pa.array([c for c, _ in packed], pa.int32()),
            "n_tokens": pa.array([sum(sizes[i] for i in items) for _, items in packed], pa.int32()),
            "doc_ids": pa.ListArray.from_arrays(offsets, columns[0]),
            "pieces": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["doc_id", "start", "n_tokens", "text"])),
        })

    return run


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of byte tokens.

    ``docs`` has doc_id and text; other columns are ignored. A text has one token
    for each of its UTF-8 bytes and one that ends it or a piece of it. Texts beyond the
    largest capacity (which must be 5 at least) are cut at character boundaries.
    Returns one row for each sequence: sequence_id, capacity (the permitted length it
    is padded to), n_tokens, doc_ids and pieces (doc_id, start in bytes, n_tokens, text)
    in order of doc_id. A null or empty text is one end token, so each input row is in
    some sequence, repeated rows too. An empty table gives no sequence.

    Pieces are dealt to shards by a hash of their identity and content, so a large
    source or document spreads over all of them and a repeated run packs alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)).first()[0] or 0
    shards = max(1, math.ceil(total / shard_tokens))
    pieces = texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_cut(max(capacities)), PIECES)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "text"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(_pack_shard(tuple(capacities)), SEQUENCES)

"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.words import NOT_SPACE, mix, shingles, text_runs, word_hashes, word_spans
from homescope.session import attach, materialize

#: Values of a signature. Two sets of similarity 0.8 share none of the BANDS bands of BAND_ROWS values with probability 3e-6.
SLOTS = 256
BAND_ROWS = 6
BANDS = 42
#: Ids that are broadcast to find candidates' texts; beyond it the join shuffles.
BROADCAST_IDS = 2_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of rows: its first row, the sorted distinct shingles and the row boundaries in them."""
    for first, _, data, offsets in text_runs(column):
        starts, ends, rows = word_spans(data, offsets, NOT_SPACE)
        values, bounds = shingles(word_hashes(data, starts, ends), rows, size)
        sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def superminhash(elements: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of several sets at once.

    Every element ranks all slots by a permutation of its own, and a slot keeps
    the least (rank, random) over the elements. Rank j of all elements is dealt
    before rank j + 1, so a set is done as soon as each slot holds a value of a
    rank already dealt: after one or two ranks for large sets. The permutation is
    a keyed bijection of 0..slots-1, which needs no stored shuffle.
    ``slots`` is a power of two, 256 at most.
    """
    n = len(bounds) - 1
    out = np.full(n * slots, 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    keys = mix(elements + np.uint64(1))
    low = np.uint64(slots - 1)
    half = np.uint64(max(1, (slots.bit_length() - 1) // 2))
    for rank in range(slots):
        if not len(keys):
            break
        x = (np.uint64(rank) * (keys | np.uint64(1)) + (keys >> np.uint64(8))) & low
        x ^= x >> half
        x = (x * ((keys >> np.uint64(16)) | np.uint64(1)) + (keys >> np.uint64(24))) & low
        x ^= x >> half
        x = (x * ((keys >> np.uint64(32)) | np.uint64(1)) + (keys >> np.uint64(40))) & low
        value = (mix(keys + np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(out, owner * slots + x.astype(np.int64), value | np.uint32(rank << 24))
        undone = out.reshape(n, slots).max(axis=1) >> 24 > rank
        rest = undone[owner]
        if not rest.all():
            keys, owner = keys[rest], owner[rest]
    return out.reshape(n, slots)


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, bounds in shingle_sets(batch.column(1), size):
                n = len(bounds) - 1
                counts = np.diff(bounds)
                signature = superminhash(elements, bounds)[:, : BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
                for k in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + signature[:, :, k])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements ^ np.uint64(salt)))]) for salt in (11, 23)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(counts),
                        *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    ],
                    ["id", "n_shingles", "key_a", "key_b", "bands"],
                )

    return run


def _sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, bounds in shingle_sets(batch.column(1), size):
                sets = [elements[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["id", "elements"])

    return run


def _alike(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = batch.columns
            keep = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])

    return run


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, left, right = batch.columns
        sets = [[np.frombuffer(v.as_buffer(), np.uint64) for v in side] for side in (left, right)]
        apart = [np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in zip(*sets)]
        sizes = (pa.array([len(x) for x in side], pa.int64()) for side in sets)
        yield pa.RecordBatch.from_arrays([a, b, *sizes, pa.array(apart, pa.list_(pa.int64()))], ["id", "hub", "n", "h", "apart"])


def _with_sets(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) with both documents' whole shingle sets, left and right."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    candidates = attach(texts, wanted, "id", "left_semi", BROADCAST_IDS)
    sets = materialize(candidates.mapInArrow(_sets(size), "id long, elements binary"))
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _pairs_by_differences(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be alike though links leave them apart, from how documents differ from a common hub.

    ``differences`` has id, hub, component, n and h (sizes of the document's and the hub's set)
    and apart: the d shingles that only one of both sets has. Two alike documents differ from
    each other in at most t/s of their sizes' sum, where t = 100 - percent and s = 100 + percent;
    whatever else they differ in from the hub, they share. If both were alike the hub, a link
    would join them. So one is not (``far``), and then they share more than about half of either
    one's differences. Sorted from the rarest on, two lists that share o of d values have a common
    one among the first d - o + 1 of each. That is the half which edits of one's own fill, so
    independently edited copies of a text never meet, however many there are.
    """
    t, s = 100 - percent, 100 + percent
    rows = differences.withColumn("d", F.size("apart").cast("long")).withColumn("far", F.expr(f"{s} * d > {t} * (n + h)"))
    rows = materialize(rows.withColumn("x", F.explode("apart")).drop("apart"))
    common = rows.groupBy("hub", "x").agg(F.count("*").alias("uses")).where("uses > 1")
    one = Window.partitionBy("hub", "id")
    rows = attach(rows, common, ["hub", "x"], "inner", BROADCAST_IDS)
    rows = rows.withColumn("place", F.col("d") - F.count("*").over(one) + F.row_number().over(one.orderBy("uses", "x")))
    rows = rows.withColumns({
        "to_near": F.expr(f"d + 1 - ceil(({s} * d - {t} * (n + h)) / {s + t})"),
        "to_far": F.expr(f"d - floor(({s} * d - {t} * (n - h)) / {2 * s})"),
    })
    rows = materialize(rows.where("place <= to_far OR far AND place <= to_near").drop("uses", "h"))
    other = rows.where("place <= to_far").select("hub", "x", *(F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "d", "far", "place")))
    meet = (
        "component <> component_b AND far AND CASE WHEN far_b THEN id < id_b AND place <= to_far ELSE place <= to_near END "
        f"AND {2 * s} * (1 + least(d - place, d_b - place_b)) >= {s} * (d + d_b) - {t} * (n + n_b)"
    )
    return rows.join(other, ["hub", "x"]).where(meet).select(F.col("id").alias("a"), F.col("id_b").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are
    separated by white space, and A-Z equal a-z. Returns (doc_id, n_shingles,
    component_id, kept): the size of the document's set, the smallest doc_id that
    links lead to, and whether that is the document itself. A document without
    words (null, empty or blank text) has no shingles and stands alone. Repeated
    doc_ids give one row for each input row. An empty table gives an empty result.

    Equal sets become one representative first. Representatives that share a band
    of their signatures are candidates. The hub of a band is its most central member:
    the one whose bands have the most members in all. Candidates are confirmed in three
    passes, each of which takes only pairs that the links so far leave apart: every
    member with its most central hub, then with the hubs of all its bands, then members
    of one hub whose differences from it overlap enough. So a group of any size costs
    links in proportion to its members, and no confirmed link is lost.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = materialize(
        texts.mapInArrow(_signatures(shingle_words), "id long, n_shingles long, key_a long, key_b long, bands array<long>")
    )
    key = ["key_a", "key_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = sets.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = members.join(shared, "band").groupBy("id").agg(F.sum("members").alias("weight"), F.collect_list("band").alias("bands"))
    members = materialize(members.select("id", "weight", F.explode("bands").alias("band")))
    rank = F.struct("weight", -F.col("id"))
    hubs = members.groupBy("band").agg(F.max(rank).alias("rank"), F.max_by("id", rank).alias("hub"))
    members = materialize(members.select("id", "band").join(hubs, "band").where("id <> hub").select("id", "hub", "rank").distinct())

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.distinct())
        return materialize(_with_sets(pairs, texts, shingle_words).mapInArrow(_alike(percent), "a long, b long"))

    def labelled(links: DataFrame) -> DataFrame:
        component = connected_components(links)
        of_hub = component.select(F.col("id").alias("hub"), F.col("component").alias("of_hub"))
        now = attach(attach(members, component, "id", "left", BROADCAST_IDS), of_hub, "hub", "left", BROADCAST_IDS)
        return now.select("id", "hub", F.coalesce("component", "id").alias("component"), F.coalesce("of_hub", "hub").alias("of_hub"))

    links = confirm(members.groupBy(F.col("id").alias("a")).agg(F.max_by("hub", "rank").alias("b")))
    links = links.union(confirm(labelled(links).where("component <> of_hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))))
    now = materialize(labelled(links))
    split = now.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("hub")
    now = materialize(now.join(split, "hub").select("id", "hub", "component"))
    apart = _with_sets(now.select(F.col("id").alias("a"), F.col("hub").alias("b")), texts, shingle_words)
    apart = apart.mapInArrow(_differences, "id long, hub long, n long, h long, apart array<long>").join(now, ["id", "hub"])
    links = links.union(confirm(_pairs_by_differences(apart, percent)))

    component = connected_components(links)
    groups = sets.select(*key, "id").join(component, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    out = signed.drop("bands").join(groups, key, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))

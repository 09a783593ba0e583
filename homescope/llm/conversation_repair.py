"""Cheapest repair of logged conversations whose turns are missing, repeated, cut off or mislabelled."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import materialize

#: What each edit costs. A turn that is kept or given another role costs CUT_OFF more if its text breaks off.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

#: A turn as the search sees it: its role's initial, x for any other role, a capital if the text
#: breaks off, and - for a turn that can't stay.
MUST_GO = "-"

# States of a conversation: nothing yet, after the system's, the user's and the assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Every so many turns, from the last one back, the search settles all four states.
STRIDE = 8
SOLVED = 100_000


class Repair:
    """The cheapest edits of one conversation, by an auction for the shortest path.

    A node is a number of turns read and a state; arcs are edits. Each node has a price, which never
    exceeds what an arc costs plus the price at its end. A path grows from a node along an arc that costs
    just the difference in price. Where there is none, the last node's price rises to its best offer and
    the path gives that node up. Once a path meets the goal, or a node from which the goal's distance is
    known, the prices on it are distances. Starts go from the end of the conversation to its beginning,
    and the nodes of a new stretch begin at the least price behind it. So prices rise by a few units
    only, and paths stay short, however long the conversation is.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.goal = 4 * len(turns) + 4
        self.prices = [0] * (self.goal + 1)
        self.settled = bytearray(self.goal + 1)
        self.settled[self.goal] = 1

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, node behind it) of all arcs, in order of the edits' letters."""
        read, state = divmod(node, 4)
        answer = ASSISTANT if state == USER else USER
        insert = ("I", INSERT, 4 * read + answer)
        if read == len(self.turns):
            return [insert] if state in (SYSTEM, USER) else [("", 0, self.goal), insert]
        turn = self.turns[read]
        found = [("D", DELETE, node + 4), insert]
        if turn != MUST_GO:
            cut_off = CUT_OFF * turn.isupper()
            role = turn.lower()
            if role == ("a" if state == USER else "u"):
                found.append(("K", KEEP + cut_off, 4 * read + 4 + answer))
            elif role == "s" and state == EMPTY:
                found.append(("K", KEEP + cut_off, 4 * read + 4 + SYSTEM))
            found.append(("R", RENAME + cut_off, 4 * read + 4 + answer))
        return found

    def settle(self, start: int) -> int:
        """The least cost from a node to the goal."""
        path = [start]
        while not self.settled[path[-1]]:
            node = path[-1]
            offer, best = min((cost + self.prices[end], end) for _, cost, end in self.arcs(node))
            if self.prices[node] < offer:
                self.prices[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            self.settled[node] = 1
        return self.prices[start]

    def edits(self) -> tuple[int, str]:
        """The least cost, and of all edits that reach it those whose letters come first."""
        behind = self.goal
        for read in range(len(self.turns) - len(self.turns) % STRIDE, -1, -STRIDE):
            start = 4 * read
            self.prices[start:behind] = [min(self.prices[behind : behind + 4])] * (behind - start)
            for node in range(start, start + 4):
                self.settle(node)
            behind = start
        total, node, letters = self.settle(EMPTY), EMPTY, []
        while node != self.goal:
            left = self.prices[node]
            letter, node = next((letter, end) for letter, cost, end in self.arcs(node) if cost + self.prices[end] == left and cost + self.settle(end) == left)
            letters.append(letter)
        return total, "".join(letters)


@lru_cache(SOLVED)
def repair(turns: str) -> tuple[int, str]:
    """(least cost, edits) for turns written as letters; the edits are K, R, D and I."""
    return Repair(turns).edits()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [repair(turns) for turns in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in solved], pa.int64()), pa.array([e for _, e in solved], pa.string())], ["conv_id", "cost", "edits"])


def number_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, with place (from 1), fault and letter.

    The fault is ``blank`` (no text), ``duplicate`` (role and text occurred before), ``truncated`` (the text
    doesn't end in ``.``, ``!`` or ``?``) or null, the first that holds. ``misplaced`` marks a turn whose role can't
    follow the one before it, and ``new_number`` one whose turn number is not that of the turn before.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = F.when(ending == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumns({"fault": fault, "initial": initial})
    before = F.concat(F.lag("initial").over(order), F.col("initial"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return rows.select(
        "conv_id", "turn", "role", "text", "fault", letter.alias("letter"), F.row_number().over(order).cast("long").alias("place"),
        (F.lag("initial").over(order).isNotNull() & ~F.coalesce(before.isin("su", "ua", "au"), F.lit(False))).alias("misplaced"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_number"),
    )


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the edits that mend it at the least cost."""
    def count(condition: str):
        return F.count_if(F.expr(condition)).cast("long")

    gaps = F.max("turn") - F.min("turn") + 1 - count("new_number")
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    found = numbered.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(count(f"fault = '{f}'").alias(f) for f in ("blank", "duplicate", "truncated")),
        count("misplaced").alias("illegal"), letters.alias("letters"),
    )
    found = materialize(found)
    solved = found.select("conv_id", "letters").mapInArrow(_repairs, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, cost long, edits string")
    return found.drop("letters").join(solved, "conv_id")


def apply_repairs(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the mended conversations: conv_id, place (from 1), edit, turn, role and text.

    An inserted turn has no turn number and an empty text, to be written later.
    """
    steps = plans.select("conv_id", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit <> ''")
    order = Window.partitionBy("conv_id").orderBy("step")
    steps = steps.withColumn("place", F.sum(F.when(F.col("edit") == "I", 0).otherwise(1)).over(order))
    steps = steps.where("edit <> 'D'").withColumn("step", F.row_number().over(order).cast("long"))
    source = F.when(F.col("edit") != "I", F.col("place"))
    mended = steps.withColumn("place", source).join(numbered.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"], "left")
    # Roles alternate, behind a system turn if there is one: a user's turn follows anything but a user's.
    first_is_system = F.max(F.when((F.col("step") == 1) & (F.col("edit") == "K") & F.startswith("role", F.lit("s")), 1).otherwise(0)).over(Window.partitionBy("conv_id"))
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("step") - first_is_system) % 2 == 1, "user").otherwise("assistant")
    return mended.select("conv_id", F.col("step").alias("place"), "edit", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend conversations so that they may start with a system turn and then alternate user and assistant.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go by number (nulls
    first), role and text. A turn may be kept if its role starts with the right letter, be given the role that is
    due, or be deleted, and an empty turn may be inserted anywhere (costs: KEEP, RENAME, DELETE, INSERT).
    Blank and duplicate turns must go; a truncated one costs more to keep. Null roles and texts count as
    empty. Of equally cheap repairs the one whose edits K, R, D, I, in order, come first in the alphabet wins.

    Returns two tables. The plans have one row for each conversation: conv_id, gaps (missing turn
    numbers between its least and greatest), blank, duplicate, truncated, illegal (turns whose role can't follow
    the one before), cost and edits. The mended turns are those of ``apply_repairs``. Turns without conv_id
    are in neither, and an empty table gives two empty ones.

    Only one letter for each turn is ever gathered, and equal conversations are solved once in a task.
    Texts stay in rows of their own, which Spark sorts and may spill.
    """
    numbered = materialize(number_turns(turns))
    plans = materialize(plan_repairs(numbered))
    return plans, apply_repairs(numbered, plans)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plans of ``repair_conversations`` with repaired_sha256, a digest of each mended conversation.

    The digest is that of its turns, written ``role:text`` and joined by line breaks.
    """
    plans, mended = repair_conversations(turns)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line"))))
    written = mended.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"), 256).alias("repaired_sha256"))
    return plans.join(written, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

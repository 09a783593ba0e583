"""Repairs of conversations against a search of all edits. All turns are made up."""

import random
import re
from itertools import product

from homescope.llm.conversation_repair import Repair, repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns, inserts=2):
    """The least (cost, edits) over all edits with at most ``inserts`` new turns in one place."""
    best = (10**9, "")
    choices = [["D"] if t == "-" else ["D", "K", "R"] for t in turns]
    for edits in product(*choices):
        for added in product(range(inserts + 1), repeat=len(turns) + 1):
            letters, roles, cost = "", "", 0
            for turn, edit, new in zip((*turns, ""), (*edits, ""), added):
                for _ in range(new):
                    roles += "a" if roles.endswith("u") else "u"
                letters += "I" * new + edit
                cost += 2 * new + {"": 0, "K": 0, "R": 2, "D": 3}[edit] + (edit in ("K", "R") and turn.isupper())
                if edit in ("K", "R"):
                    roles += turn.lower() if edit == "K" else "a" if roles.endswith("u") else "u"
            if (cost, letters) < best and LEGAL.fullmatch(roles):
                best = cost, letters
    return best


def test_least_cost_and_first_edits():
    rnd = random.Random(11)
    cases = {"".join(rnd.choice("ssuuaaxSUAX-") for _ in range(rnd.randrange(5))) for _ in range(200)}
    for turns in sorted(cases):
        assert repair(turns) == cheapest(turns), turns


def test_long_conversations_take_no_longer_a_turn():
    turns = "s" + "ua" * 20_000 + "uuUa-xs" * 3000
    assert Repair("ua" * 500).edits() == (0, "K" * 1000)
    cost, edits = repair(turns)
    assert len(edits) - edits.count("I") == len(turns) and edits.startswith("K" * 40_001)
    assert cost == sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in edits) + sum(t.isupper() and e != "D" for t, e in zip(turns, edits.replace("I", "")))


def test_faults_and_mended_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello there"), (1, 4, "assistant", "Hello there"),
        (2, None, "user", "One."), (2, 3, "user", "Two."), (2, 9, None, None),
        (3, 5, "tool", " \t"), (None, 1, "user", "Nobody's."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS place", "1 AS letter", "2 AS edits")
    plans, mended = repair_conversations(turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for r in plans.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4, "KKKD"), 2: (5, 1, 0, 0, 2, 5, "KRD"), 3: (0, 1, 0, 0, 0, 3, "D")}
    left = sorted((r.conv_id, r.place, r.edit, r.role, r.text) for r in mended.collect())
    assert left == [
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hi!"), (1, 3, "K", "assistant", "Hello there"),
        (2, 1, "K", "user", "One."), (2, 2, "R", "assistant", "Two."),
    ]


def test_inserted_turns(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "assistant", "Yes."), (1, 2, "user", "And?"), (1, 3, "assistant", "So."), (2, 0, "assistant", "A."), (2, 1, "user", "B."), (2, 2, "assistant", "C.")]
    plans, mended = repair_conversations(spark.createDataFrame(rows, TURNS))
    assert {r.conv_id: (r.cost, r.edits) for r in plans.collect()} == {1: (2, "KIKKK"), 2: (2, "IKKK")}
    left = sorted((r.conv_id, r.place, r.role, r.text) for r in mended.collect())
    assert [(c, role[0], text) for c, _, role, text in left] == [
        (1, "s", "Rules."), (1, "u", ""), (1, "a", "Yes."), (1, "u", "And?"), (1, "a", "So."), (2, "u", ""), (2, "a", "A."), (2, "u", "B."), (2, "a", "C.")]


def test_no_rows(spark):
    plans, mended = repair_conversations(spark.createDataFrame([], TURNS))
    assert plans.collect() == [] and mended.collect() == []

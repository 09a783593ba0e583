"""Chat transcripts for training, each conversation once and in its longest logged form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import materialize

#: How one turn is written. Texts can't hold the marks themselves: a space breaks them.
TURN = "<|{role}|>\n{text}<|end|>\n"


def _without_marks(column: str) -> F.Column:
    return F.replace(F.coalesce(column, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render logged conversations, leaving out those that a longer one continues.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A log often
    holds a conversation again after each turn. One whose turns are the first turns of a
    longer one goes, and of equal ones the smallest conv_id stays. Returns conv_id, n_turns
    and text (turns in order, see TURN) of the rest.

    Turns go by number, role and text, nulls first. A repeated row counts once. A null
    role is written as ``unknown``, a null text as empty; turns without conv_id belong to
    no conversation. Turn numbers only order the turns: gaps don't matter.

    Each turn adds its hash, bound to its place, to two running 64-bit hashes, so equal
    prefixes have equal hashes. Only hashes are compared, over all conversations at once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    again = F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("role").eqNullSafe(F.lag("role").over(order)) & F.col("text").eqNullSafe(F.lag("text").over(order))
    turns = turns.withColumn("again", again & (F.row_number().over(order) > 1)).where("NOT again")
    turns = turns.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, salt in (("hash_a", 1), ("hash_b", 2)):
        own = F.xxhash64(F.lit(salt), "place", F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
        turns = turns.withColumn(name, F.bit_xor(own).over(so_far))
    hashes = materialize(turns.select("conv_id", "place", "hash_a", "hash_b"))

    last = hashes.groupBy("conv_id").agg(F.max_by(F.struct("hash_a", "hash_b"), "place").alias("h"), F.max("place").alias("n_turns"))
    last = materialize(last.select("conv_id", "n_turns", "h.*").groupBy("hash_a", "hash_b", "n_turns").agg(F.min("conv_id").alias("conv_id")))
    lengths = last.select("conv_id", "n_turns")
    continued = hashes.join(lengths, "conv_id").where("place < n_turns").select("hash_a", "hash_b").distinct()
    kept = last.join(continued, ["hash_a", "hash_b"], "left_anti").select("conv_id", "n_turns")

    ahead, between, behind = TURN.replace("{role}", "{text}").split("{text}")
    role = _without_marks(F.coalesce("role", F.lit("unknown")))
    rendered = F.concat(F.lit(ahead), role, F.lit(between), _without_marks("text"), F.lit(behind))
    parts = turns.select("conv_id", F.struct("place", rendered.alias("part")).alias("part")).join(kept, "conv_id")
    whole = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda x: x["part"]), "")
    return parts.groupBy("conv_id", F.col("n_turns").cast("long").alias("n_turns")).agg(whole.alias("text"))

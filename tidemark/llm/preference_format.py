"""Preference pairs rendered as one prompt and two masked completions.

A pair is two conversations, one chosen and one rejected, that begin alike. The
longest common prefix of their turns (same role, same text) is rendered once as
the prompt; what follows it on either side becomes a completion. A completion is
a list of spans with a flag: only what an assistant says counts in training,
while turn markers of other roles and their texts are masked out.

A pair whose sides are equal has all turns in the prompt and empty completions;
a side that is missing or is a prefix of the other gives an empty completion.
Null texts render as empty, null roles as ``user``. Turns are ordered by number,
then role and text; repeated turns stay. Rows without a pair id form one pair.
An empty table gives no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|{}|>\n"
TURN_END = "<|end|>\n"


def _opening(role: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), role, F.lit(after))


def _spans(turn: Column) -> Column:
    """The marker that opens a turn, then what is said with the marker that closes it."""
    said = F.concat(turn["text"], F.lit(TURN_END))
    return F.array(
        F.struct(_opening(turn["role"]).alias("text"), F.lit(False).alias("trained")),
        F.struct(said.alias("text"), (turn["role"] == "assistant").alias("trained")),
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """Pairs from rows of ``pair_id, side, turn, role, text``, side being chosen or rejected.

    Returns pair_id, shared_turns, prompt, chosen and rejected; the last two are
    arrays of ``text, trained`` spans that concatenate to the completion.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_list(F.when(F.col("side") == name, one)))
    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("c"), side("rejected").alias("r"))
    # The turns' numbers may differ between sides; what is said must not.
    same = lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    differs = F.array_position(F.zip_with("c", "r", same), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    rest = lambda name: F.flatten(F.transform(F.slice(F.col(name), F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0))), _spans))
    whole = lambda turn: F.concat(_opening(turn["role"]), turn["text"], F.lit(TURN_END))
    return pairs.withColumn("shared_turns", shared).select(
        "pair_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("c", F.lit(1), F.col("shared_turns")), whole), "").alias("prompt"),
        rest("c").alias("chosen"),
        rest("r").alias("rejected"),
    )

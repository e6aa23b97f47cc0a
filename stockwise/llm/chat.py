"""Preference data for training: one shared prompt, two completions with loss masks.

The chosen and the rejected conversation of a pair usually begin with the same turns.  Their longest common
prefix is rendered once as the prompt; what follows is rendered as two completions.  Only what the assistant
says in a completion is trained on, so each completion comes with the character spans of its trained text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, unpacked

# Markers around a turn. Text that holds the opening of a marker gets one more bar, so it cannot forge a turn.
OPEN, MIDDLE, CLOSE = "<|", "|>\n", "<|end|>\n"


def gather_turns(conversations: DataFrame, name: str = "turns") -> DataFrame:
    """conv_id and its turns in order, as an array of (role, text).

    Turns with an equal number are ordered by role and text, rows delivered twice count once, and turns
    without a conv_id belong to no conversation.  One conversation must fit a task, as it becomes one row.
    """
    turns = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    rows = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("t"))
    return rows.select("conv_id", F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias(name))


def _safe(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit(OPEN + "|"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _safe(turn["role"]), F.lit(MIDDLE))


def render(turns: Column) -> Column:
    """All turns as one string, each between its markers."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _safe(t["text"]), F.lit(CLOSE))), "")


def trained_spans(turns: Column) -> Column:
    """(start, length) in characters of ``render(turns)`` for what the assistant says, its end marker included."""
    sizes = F.transform(
        turns,
        lambda t: F.struct(
            F.length(_head(t)).alias("head"), (F.length(_safe(t["text"])) + len(CLOSE) - 1).alias("said"),
            F.coalesce(t["role"] == "assistant", F.lit(False)).alias("own"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,length:int>>)").alias("spans"))
    return F.aggregate(
        sizes,
        start,
        lambda a, t: F.struct(
            (a["at"] + t["head"] + t["said"] + 1).alias("at"),
            F.when(t["own"], F.concat(a["spans"], F.array(F.struct((a["at"] + t["head"]).alias("start"), t["said"].alias("length")))))
            .otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns are equal in role and text."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    pairs = F.slice(F.arrays_zip(chosen.alias("c"), rejected.alias("r")), F.lit(1), shorter)
    differs = F.transform(pairs, lambda p: ~p["c"].eqNullSafe(p["r"]))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(shorter).cast("int")


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with prompt, prompt_turns, and text and spans of both completions in place of the conversations.

    A NULL conversation counts as one without turns.  If one conversation continues the other, the shorter
    one's completion is empty; if both are equal, both are.  Existing columns of these names are replaced.
    """
    none = F.expr("CAST(array() AS array<struct<role:string,text:string>>)")
    turns = packed(pairs, c=F.coalesce(F.col(chosen), none), r=F.coalesce(F.col(rejected), none))
    turns = turns.withColumn("n", shared_turns(F.col("c"), F.col("r")))
    rest = {k: F.slice(F.col(k), F.col("n") + 1, F.greatest(F.size(k), F.lit(1))) for k in ("c", "r")}
    turns = turns.select("row", "n", F.slice("c", F.lit(1), F.col("n")).alias("p"), rest["c"].alias("c"), rest["r"].alias("r"))
    out = unpacked(
        turns, prompt=render(F.col("p")), prompt_turns=F.col("n"),
        chosen_text=render(F.col("c")), chosen_spans=trained_spans(F.col("c")),
        rejected_text=render(F.col("r")), rejected_spans=trained_spans(F.col("r")),
    )
    return out.drop(chosen, rejected)

"""Preference data: pairs of conversations as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def as_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role and text) in order, one row per conversation.

    Repeated rows count once; turns with equal numbers are ordered by role and
    text. A null role reads ``user`` and a null text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def shared_turns(left: Column, right: Column) -> Column:
    """Number of turns that two conversations open with alike, leaving each its last turn at least."""
    most = F.greatest(F.least(F.size(left), F.size(right)) - 1, F.lit(0))
    differs = F.transform(F.arrays_zip(F.slice(left, F.lit(1), most).alias("l"), F.slice(right, F.lit(1), most).alias("r")), lambda z: z["l"] != z["r"])
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(most).cast("int")


def rendered(turn: Column) -> Column:
    """One turn between its markers; markers inside the text are broken up, so that it can't open a turn."""
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(OPEN), safe(turn["role"]), F.lit("\n"), safe(turn["text"]), F.lit(CLOSE + "\n"))


def completion(turns: Column) -> Column:
    """Parts of a completion in order, each with its text and whether a model learns from it.

    Only what an assistant says, with its end marker, is learned; its header and
    the turns of others are masked.
    """
    header = lambda t: F.concat(F.lit(OPEN), F.replace(t["role"], F.lit("<|"), F.lit("< |")), F.lit("\n"))

    def parts(t: Column) -> Column:
        whole = rendered(t)
        head = F.struct(F.when(t["role"] == "assistant", header(t)).otherwise(whole).alias("text"), F.lit(False).alias("learned"))
        said = F.struct(F.substring(whole, F.length(header(t)) + 1, F.length(whole)).alias("text"), F.lit(True).alias("learned"))
        return F.when(t["role"] == "assistant", F.array(head, said)).otherwise(F.array(head))

    return F.flatten(F.transform(turns, parts))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of a ``chosen`` and a ``rejected`` conversation (arrays of role and text).

    The turns that both open with are the ``prompt``, rendered once; each completion
    is the rest of its conversation as parts with a mask, whose texts follow the
    prompt without a gap. Conversations that are equal, or of which one continues
    the other, keep their last common turn in the completions. Pairs without a turn
    on either side are left out. Other columns are kept.
    """
    shared = pairs.filter("size(chosen) > 0 and size(rejected) > 0").withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.size(side))
    return shared.select(
        *[c for c in pairs.columns if c not in ("chosen", "rejected", "shared_turns", "prompt")],
        "shared_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), rendered), "").alias("prompt"),
        completion(rest("chosen")).alias("chosen"),
        completion(rest("rejected")).alias("rejected"),
    )

"""Chat training texts from every participant's point of view.

A dialogue is rendered once for each speaker: that speaker's turns become the assistant's, everybody
else is a named user, and the loss mask covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.ordinals import ordinal_within
from tarmac.llm.columns import let

END = "<|end|>\n"
#: Turns rendered together; longer dialogues are put together from such parts.
TURNS_AT_ONCE = 64


def escaped(text: Column) -> Column:
    """Text that can't be taken for a marker: one more backslash between ``<`` and ``|``, undone by taking it out."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def _render(turns: Column, assistant: Column) -> Column:
    mine = lambda t: t["speaker"] == assistant
    head = lambda t: (F.when(mine(t), F.lit("<|assistant|>\n")).when(t["speaker"] == "system", F.lit("<|system|>\n"))
                      .otherwise(F.concat(F.lit("<|user "), escaped(t["speaker"]), F.lit("|>\n"))))
    parts = F.transform(turns, lambda t: F.struct(mine(t).alias("mine"), head(t).alias("head"), t["text"].alias("text")))

    def with_mask(p: Column) -> Column:
        length = lambda x: F.length(x["head"]) + F.length(x["text"]) + len(END)
        ends = F.aggregate(p, F.array(F.lit(0)), lambda done, x: F.array_append(done, F.element_at(done, -1) + length(x)))
        spans = let(ends, lambda e: F.transform(p, lambda x, k: F.struct(
            (F.get(e, k) + F.length(x["head"])).alias("start"), F.get(e, k + 1).alias("end"), x["mine"].alias("mine"))))
        return F.struct(
            F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["text"], F.lit(END))), "").alias("text"),
            F.transform(F.filter(spans, lambda s: s["mine"]), lambda s: F.struct(s["start"], s["end"])).alias("learn"))
    return let(parts, with_mask)


def _whole(parts: DataFrame) -> DataFrame:
    """The parts of each participant's dialogue as one text, their ranges moved to where each part begins.

    Rows without a conversation may be any number, so they stay in parts.
    """
    row = F.when(F.col("loose"), F.col("part")).otherwise(0)
    joined = parts.groupBy("loose", "conv", "participant", row.alias("row")).agg(
        F.sum("n_turns").cast("int").alias("n_turns"), F.sort_array(F.collect_list(F.struct("part", "r"))).alias("parts"))
    begins = F.aggregate("parts", F.array(F.lit(0)),
                         lambda done, p: F.array_append(done, F.element_at(done, -1) + F.length(p["r"]["text"])))
    learn = let(begins, lambda at: F.flatten(F.transform("parts", lambda p, k: F.transform(
        p["r"]["learn"], lambda s: F.struct((s["start"] + F.get(at, k)).alias("start"), (s["end"] + F.get(at, k)).alias("end"))))))
    text = F.array_join(F.transform("parts", lambda p: p["r"]["text"]), "")
    return joined.select("loose", "conv", "participant", F.col("row").alias("part"), "n_turns",
                         F.struct(text.alias("text"), learn.alias("learn")).alias("r"))


def perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """One row per conversation and participant: ``text`` and ``learn``, the character ranges to learn.

    Everyone but the speaker ``system`` is a participant.  A row holds the whole dialogue, unless
    ``turns_per_part`` asks for parts of so many turns, numbered by ``part``: use it for conversations
    whose text is too long for one row.  Where the participant is silent, ``learn`` is empty.  Turns are
    ordered by number, then speaker, then text, those without a number first; repeated turns stay.  A NULL
    text is empty and a NULL speaker is called ``unknown``.  Rows without a conversation form one of their
    own, which is always in parts.
    """
    slim = messages.select(
        F.col(f"`{conversation}`").isNull().alias("loose"), F.coalesce(F.col(f"`{conversation}`"), F.lit(0)).alias("conv"),
        F.coalesce(F.col(f"`{turn}`").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce(F.col(f"`{speaker}`"), F.lit("unknown")).alias("speaker"),
        escaped(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text"))
    placed = ordinal_within(slim, ["loose", "conv"], ["turn", "speaker", "text"], F.floor(F.col("turn") / 1024), "place")
    parts = (placed.groupBy("loose", "conv", F.floor(F.col("place") / (turns_per_part or TURNS_AT_ONCE)).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns")))
    speakers = slim.where("speaker <> 'system'").select("loose", "conv", F.col("speaker").alias("participant")).distinct()
    rendered = parts.join(speakers, ["loose", "conv"]).select(
        "loose", "conv", "participant", "part", F.size("turns").alias("n_turns"),
        _render(F.col("turns"), F.col("participant")).alias("r"))
    return ((rendered if turns_per_part else _whole(rendered))
            .select(F.when(~F.col("loose"), F.col("conv")).alias("conv_id"), "participant", "part", "n_turns",
                    "r.text", "r.learn"))

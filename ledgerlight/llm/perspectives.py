"""Training dialogues from every participant's point of view.

A conversation among several speakers is rendered once for each of them: that
speaker's turns become the assistant's, everyone else's become those of named
users, and system turns stay. The mask marks the characters to learn from,
which are what the speaker said.

Long conversations are rendered in parts of consecutive turns, so one of any
length spreads over many tasks. Every participant gets every part, also those
in which they are silent, and each part opens with the system turns before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
NOBODY = "unknown"
PART_TURNS = 64


def _segment(turn: Column, speaker: Column) -> Column:
    """One rendered turn: its opening, the text, its close, and whether to learn from it."""
    own = turn["speaker"] == speaker
    who = (
        F.when(own, F.lit("assistant"))
        .when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
    )
    return F.struct(
        F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("open"),
        F.concat(turn["text"], F.lit("<|im_end|>")).alias("said"),
        own.alias("learn"),
    )


def _add(done: Column, part: Column) -> Column:
    """Append a segment to the text and, if it is to be learned, its range to the mask."""
    start = F.char_length(done["text"]) + F.char_length(part["open"])
    span = F.struct(start.alias("start"), (start + F.char_length(part["said"])).alias("stop"))
    return F.struct(
        F.concat(done["text"], part["open"], part["said"], F.lit("\n")).alias("text"),
        F.when(part["learn"], F.array_append(done["mask"], span)).otherwise(done["mask"]).alias("mask"),
    )


def _carried(turns: DataFrame) -> DataFrame:
    """What each part needs from the rest of its conversation: all speakers, and earlier system turns."""
    speaker = F.col("said.speaker")
    rule = F.struct(F.col("part").alias("since"), "said")
    whole = (
        turns.groupBy(F.col("conv_id").alias("of"))
        .agg(
            F.collect_set(F.when(speaker != SYSTEM, speaker)).alias("speakers"),
            F.collect_set(F.when(speaker == SYSTEM, rule)).alias("rules"),
            F.min("part").alias("first"),
            F.max("part").alias("last"),
        )
        .where("first < last")
    )
    parts = turns.select("conv_id", "part").distinct().join(whole, F.col("conv_id").eqNullSafe(F.col("of")))
    nothing = F.lit(None).cast(turns.schema["said"].dataType)
    names = F.transform("speakers", lambda s: F.struct(nothing.alias("said"), s.alias("speaker")))
    earlier = F.filter("rules", lambda r: r["since"] < F.col("part"))
    rules = F.transform(earlier, lambda r: F.struct(r["said"].alias("said"), F.lit(SYSTEM).alias("speaker")))
    return parts.select("conv_id", "part", F.inline(F.concat(names, rules)))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) for every participant.

    Returns a row for each part and each speaker of a conversation: ``conv_id``,
    ``part``, ``speaker``, ``text`` and ``mask``, an array of character ranges
    (``start``, ``stop``). The end mark after the speaker's words belongs to
    the range.

    Exact repeats of a turn count once. Turns that share a number are all kept,
    ordered by speaker and text; turns without a number come first. A null role
    is the speaker ``unknown``, a null text is empty, null conversation ids
    form one conversation, and one in which only the system speaks gives no
    row. Markers inside a text are broken up, so they cannot open a turn.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    said = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit(NOBODY)).alias("speaker"), text.alias("text")).alias("said"),
    )
    speaking = said.select("*", F.col("said.speaker").alias("speaker")).unionByName(_carried(said))
    parts = speaking.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set("said")).alias("turns"), F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("speakers")
    )
    views = parts.select("conv_id", "part", "turns", F.explode("speakers").alias("speaker"))
    empty = F.expr("named_struct('text', '', 'mask', cast(array() as array<struct<start: int, stop: int>>))")
    segments = F.transform("turns", lambda t: _segment(t, F.col("speaker")))
    return views.select("conv_id", "part", "speaker", F.aggregate(segments, empty, _add).alias("view")).select(
        "conv_id", "part", "speaker", "view.text", "view.mask"
    )

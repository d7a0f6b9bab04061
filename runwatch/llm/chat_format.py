"""Format conversations for training, with column functions only.

A template says how turns are marked, which roles are learnt, and which role
may follow which.  Every conversation becomes a list of text segments, each
with a flag that says whether a model is to learn it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import written

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, roles whose texts are learnt, and the machine that turns must follow.

    ``steps`` maps a state and a role to the next state, beginning with START;
    a turn without a step breaks the order.  A conversation is valid if it
    ends in one of ``ends``.
    """

    before_role: str = '<turn role="'
    after_role: str = '">'
    end: str = "</turn>"
    learnt: tuple[str, ...] = ("assistant",)
    steps: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "told", (START, "user"): "asked", ("told", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked",
    })
    ends: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        for mark in (self.before_role, self.after_role, self.end):
            if len(mark) < 2 or "\\" in mark or any(mark.startswith(mark[i:]) for i in range(1, len(mark))):
                raise ValueError(f"a mark needs two or more characters, no backslash, and an end unlike its start: {mark!r}")


def _escaped(text: Column, *marks: str) -> Column:
    """``text`` without any of ``marks``: a backslash parts their first two characters, and other backslashes are doubled."""
    patterns = ["\\\\", *(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in marks)]
    return F.regexp_replace(text, "|".join(patterns), "$0\\\\")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of (conv_id, turn, role, text): conv_id, valid, n_in_order, segments.

    Turns are put in order of their number (nulls first, then by role and
    text).  ``segments`` is an array of (text, learn): each turn has its
    opening, its text and its end.  Marks inside roles and texts are escaped, so
    ``read_chats`` gives back what went in.  ``n_in_order`` counts the turns before the
    first one that the template's steps don't allow; such a conversation is formatted
    whole, but not valid.  Null roles and texts are empty; rows without a
    conv_id form one conversation.  A conversation is one row, so its text must fit in one.
    """
    t = template
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select(
        "conv_id", "turn", text("role").alias("role"), _escaped(text("role"), t.before_role, t.after_role, t.end).alias("shown"),
        _escaped(text("text"), t.before_role, t.end).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "shown", "text"))).alias("turns"))

    machine = F.create_map(*(F.lit(x) for (state, role), to in t.steps.items() for x in (f"{state}\n{role}", to)))

    def step(at: Column, turn: Column) -> Column:
        state = F.coalesce(F.try_element_at(machine, F.concat(at["state"], F.lit("\n"), turn["role"])), F.lit(BROKEN))
        return F.struct(state.alias("state"), (at["n"] + F.when(state == BROKEN, 0).otherwise(1)).alias("n"))

    def segments(turn: Column) -> Column:
        parts = ((F.concat(F.lit(t.before_role), turn["shown"], F.lit(t.after_role)), F.lit(False)),
                 (turn["text"], turn["role"].isin(*t.learnt)), (F.lit(t.end), F.lit(False)))
        return F.array(*(F.struct(part.alias("text"), learn.alias("learn")) for part, learn in parts))

    final = F.aggregate("turns", F.struct(F.lit(START).alias("state"), F.lit(0).alias("n")), step)
    return chats.withColumn("final", final).select(
        "conv_id", F.col("final.state").isin(*t.ends).alias("valid"), F.col("final.n").cast("long").alias("n_in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations hold: conv_id, valid, formatted, turns (array of role and text) and learnt.

    ``formatted`` is the text as a model sees it; turns are found in it by their
    marks.  ``learnt`` is the text of all segments to be learnt.
    """
    t = template

    def turn(marked: Column) -> Column:
        body = F.substr(marked, F.lit(len(t.before_role) + 1))
        role = F.substring_index(body, t.after_role, 1)
        return F.struct(_unescaped(role).alias("role"), _unescaped(F.substr(body, F.length(role) + len(t.after_role) + 1)).alias("text"))

    joined = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    marked = F.split("formatted", re.escape(t.end))
    return formatted.withColumn("formatted", joined("segments")).select(
        "conv_id", "valid", "formatted", F.transform(F.slice(marked, 1, F.size(marked) - 1), turn).alias("turns"),
        _unescaped(joined(F.filter("segments", lambda s: s["learn"]))).alias("learnt"))


def check_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, write them, and read back what was written.

    Returns per conversation: conv_id, n_turns, turns_sha256 (role and text of each turn, a
    line feed after either), loss_chars and loss_sha256 (text to be learnt), formatted_chars and valid.
    """
    formatted = written(format_chats(turns, template), "formatted")
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read_chats(formatted, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")

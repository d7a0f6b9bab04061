"""Repair the structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Each turn is kept, given another role or deleted, and
empty turns can be inserted.  Every way to edit a conversation is a path through
an acyclic graph whose length is one whole number: the costs are its high digits,
and the letters of the edits, in order and with zeros after the last, its
low digits.  The shortest path is thus the cheapest audit and, of equally cheap
ones, the first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import map_arrow, written

RETITLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LETTERS = "DIKR"  # delete, insert, keep, rerole: in ASCII order
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# What the roles so far can end with ("" if there are none), the initial of the next role, and what they end with then.
_STEPS = (("", "s", "s"), ("", "u", "u"), ("s", "u", "u"), ("u", "a", "a"), ("a", "u", "u"))
_ENDS = ("", "a")
_BITS = 3


def cheapest_edits(initials: str, faults: str) -> tuple[int, str, str]:
    """Cost, letters and roles of the cheapest edits of a conversation.

    ``initials`` holds the first letter of each turn's role and ``faults`` its
    fault: b (blank), d (duplicate), t (truncated) or ``-``.  The result has an
    initial for every letter, ``-`` for deleted turns.  Time and memory grow with the square
    of the number of turns, at three bits a turn.
    """
    n = len(initials)
    width = _BITS * (n + (DELETE * n + 2 * INSERT) // INSERT + 1)
    letters = (1 << width) - 1

    def before(cost: int, letter: str, rest: int) -> int:
        """The weight of an edit followed by edits of the weight ``rest``."""
        digit = (LETTERS.index(letter) + 1) << (width - _BITS)
        return (((rest >> width) + cost) << width) | digit | ((rest & letters) >> _BITS)

    best: dict[str, int] = {}  # the least weight of all edits from a turn on, by what the roles so far end with
    chosen: list[dict[str, tuple[str, str, str]]] = [{} for _ in range(n + 1)]

    def offer(i: int, state: str, weight: int, letter: str, role: str, to: str) -> bool:
        if state in best and best[state] <= weight:
            return False
        best[state], chosen[i][state] = weight, (letter, role, to)
        return True

    for i in range(n, -1, -1):
        after, best = best, {}
        if i == n:
            best = dict.fromkeys(_ENDS, 0)
        else:
            extra = TRUNCATED if faults[i] == "t" else 0
            for state in after:
                offer(i, state, before(DELETE, "D", after[state]), "D", "-", state)
            for state, role, to in _STEPS:
                if faults[i] in "bd" or to not in after:
                    continue
                if role == initials[i]:
                    offer(i, state, before(extra, "K", after[to]), "K", role, to)
                if role in ROLES:
                    offer(i, state, before(extra + RETITLE, "R", after[to]), "R", role, to)
        shorter = True
        while shorter:
            shorter = False
            for state, role, to in _STEPS:
                if role in ROLES and to in best:
                    shorter |= offer(i, state, before(INSERT, "I", best[to]), "I", role, to)

    i, state, edits = 0, "", []
    while state in chosen[i]:
        letter, role, state = chosen[i][state]
        edits.append((letter, role))
        i += letter != "I"
    return best[""] >> width, "".join(x for x, _ in edits), "".join(x for _, x in edits)


_cached_edits = lru_cache(maxsize=50_000)(cheapest_edits)
_TURN = "struct<at:long,row:long,role:string>"
_REPORT = f"conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edited array<{_TURN}>"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of each conversation, from the initials, ends and hashes of its turns."""
    turn_type = pa.struct([("at", pa.int64()), ("row", pa.int64()), ("role", pa.string())])
    for batch in batches:
        out = []
        for turns in batch["turns"].to_pylist():
            initials, faults, seen = "".join(t["initial"] for t in turns), "", set()
            for t in turns:
                faults += "b" if not t["last"] else "d" if t["same"] in seen else "-" if t["last"] in ".!?" else "t"
                seen.add(t["same"])
            numbers = [t["turn"] for t in turns if t["turn"] is not None]
            gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit, roles = (_cached_edits if len(turns) <= 32 else cheapest_edits)(initials, faults)
            rows = iter(turns)
            edits = [(letter, role, None if letter == "I" else next(rows)["row"]) for letter, role in zip(audit, roles)]
            edited = [{"at": at, "row": row, "role": None if letter == "K" else ROLES[role]} for at, (letter, role, row) in enumerate(edits) if letter != "D"]
            out.append((gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, edited))
        columns = list(zip(*out)) or [()] * 8
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(turn_type)]
        yield pa.record_batch([batch["conv_id"], *map(pa.array, columns, kinds)],
                              names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edited"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of (conv_id, turn, role, text), in order of turn (nulls first, then by role and text).

    Returns a report and the repaired turns.  The report has a row for each
    conversation: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated (turns by their first fault), illegal (neighbours whose roles don't follow
    each other), cost and audit.  Repaired turns are conv_id, at (their order), role and text.

    Blank turns and those whose role and text came before are always
    deleted; keeping one that doesn't end in ``.``, ``!`` or ``?`` costs extra.
    Null roles and texts are empty, and rows without a conv_id form one
    conversation.  Only a few bytes a turn are gathered for each conversation, not its texts.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"))
    # Ranges of the same order, one after the other: ids grow from row to row, also across tasks.
    rows = written(
        rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("row", F.monotonically_increasing_id()), "turns")
    # A role without a name can't be kept.
    initial = F.when(F.col("role") == "", "-").otherwise(F.left("role", F.lit(1)))
    brief = F.struct("row", F.col("turn").cast("long").alias("turn"), initial.alias("initial"),
                     F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last"), F.xxhash64("role", "text").alias("same"))
    gathered = rows.select("conv_id", brief.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    report = written(map_arrow(gathered, _plan, _REPORT), "report")
    edited = report.select("conv_id", F.explode("edited").alias("to")).select("conv_id", "to.at", "to.row", F.col("to.role").alias("new_role"))
    repaired = edited.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report.drop("edited"), repaired


def check_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` for each distinct conv_id of ``conversations``, with a digest of the repaired conversation.

    repaired_sha256 is taken over ``role:text`` of all turns, joined by line
    feeds.  Conversations without turns have zeros, an empty audit and the digest of nothing.
    """
    report, repaired = repair(turns)
    lines = F.transform(F.array_sort(F.collect_list(F.struct("at", F.concat_ws(":", "role", "text").alias("line")))), lambda x: x["line"])
    texts = repaired.groupBy(F.col("conv_id").alias("text_id")).agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    same = lambda name: F.col("id").eqNullSafe(F.col(name))
    return (
        conversations.select(F.col("conv_id").alias("id")).distinct().join(report, same("conv_id"), "left").join(texts, same("text_id"), "left")
        .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))

"""Formatting and repair of conversations. All chat turns are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runwatch.llm.chat_format import Template, check_chats, format_chats, read_chats
from runwatch.llm.chat_repair import check_repairs, cheapest_edits, repair

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments string, row string, at string, id string"


def table(spark, rows):
    return spark.createDataFrame([(*r, *"12345") for r in rows], SCHEMA)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


HOSTILE = ["\\", "<", "</turn>", "<\\/turn>", '<turn role="', '">', "\\\\", "turn", "/turn>", "é😀", "\n", '"', ">", "$0", "a"]


def test_texts_with_marks_and_escapes_come_back(spark):
    texts = ["".join(t) for n in range(4) for t in product(HOSTILE, repeat=n)][:3000]
    rows = [(i, 0, text, text) for i, text in enumerate(texts)] + [(i, 1, "assistant", text) for i, text in enumerate(texts)]
    formatted = format_chats(table(spark, rows))
    for r in read_chats(formatted).collect():
        text = texts[r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == [(text, text), ("assistant", text)], repr(text)
        assert r["learnt"] == text
        assert r["formatted"].count("</turn>") == r["formatted"].count('<turn role="') == 2


def test_order_and_flags_follow_the_template(spark):
    chats = {
        1: ["system", "user", "assistant"], 2: ["user", "assistant", "user", "assistant"], 3: ["user", "user", "assistant"],
        4: ["assistant"], 5: ["user"], 6: ["system", "assistant"], 7: ["user", "assistant", "tool"], 8: [None],
    }
    rows = [(i, n, role, f"{role} {n}") for i, roles in chats.items() for n, role in enumerate(roles)][::-1]
    found = {r["conv_id"]: r for r in format_chats(table(spark, rows)).collect()}
    assert {i: (r["valid"], r["n_in_order"]) for i, r in found.items()} == {
        1: (True, 3), 2: (True, 4), 3: (False, 1), 4: (False, 0), 5: (False, 1), 6: (False, 1), 7: (False, 2), 8: (False, 0)}
    assert [tuple(s) for s in found[1]["segments"]][3:] == [
        ('<turn role="user">', False), ("user 1", False), ("</turn>", False), ('<turn role="assistant">', False), ("assistant 2", True), ("</turn>", False)]


def test_a_template_can_teach_other_roles(spark):
    template = Template(before_role="[#", after_role="]]:", end="[/]", learnt=("tool",), steps={("start", "tool"): "done"}, ends=("done",))
    r = check_chats(table(spark, [(1, 0, "tool", "a [# b")]), template).first()
    assert r["valid"] and r["loss_chars"] == 6 and r["loss_sha256"] == digest("a [# b")
    for mark in ("x", "a\\b", "abca"):
        with pytest.raises(ValueError):
            Template(end=mark)


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", None), (1, None, "user", "first"), (1, 1, "assistant", None), (None, 0, None, "x"), (2, 0, "assistant", "é" * 100_000)]
    found = {r["conv_id"]: r for r in check_chats(table(spark, rows)).collect()}
    assert found[1]["n_turns"] == 3 and found[1]["turns_sha256"] == digest("user\nfirst\nassistant\n\nassistant\n\n")
    assert found[1]["loss_chars"] == 0 and found[2]["loss_chars"] == 100_000
    assert found[None]["turns_sha256"] == digest("\nx\n")
    assert check_chats(table(spark, [])).collect() == []


def every_edit(initials: str, faults: str) -> tuple[int, str, str]:
    """The least of all edits with at most two insertions, spelled out."""
    found = []

    def go(i, cost, audit, roles, inserted):
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles.replace("-", "")):
            found.append((cost, audit, roles))
        if inserted < 2:
            for role in "ua":
                go(i, cost + 5, audit + "I", roles + role, inserted + 1)
        if i < len(initials):
            go(i + 1, cost + 2, audit + "D", roles + "-", inserted)
            if faults[i] not in "bd":
                extra = 5 * (faults[i] == "t")
                go(i + 1, cost + extra, audit + "K", roles + initials[i], inserted)
                for role in "ua":
                    go(i + 1, cost + extra + 1, audit + "R", roles + role, inserted)

    go(0, 0, "", "", 0)
    return min(found)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("---bdt")), max_size=4))
def test_edits_are_the_least_of_all(turns):
    initials, faults = "".join(a for a, _ in turns), "".join(b for _, b in turns)
    assert cheapest_edits(initials, faults) == every_edit(initials, faults)


def test_long_conversations_are_repaired():
    cost, audit, roles = cheapest_edits("ua" * 2000 + "u" + "ua" * 500, "-" * 5001)
    assert cost == 2 and audit.count("D") == 1 and len(roles) == 5001


def test_repair_of_a_table(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \t"), (1, 6, "user", "And now?"), (1, 7, "user", "Well."),
        (2, None, "user", None), (3, 0, "system", "Be brief."), (3, 1, None, "Yes."), (3, 2, "assistant", "No.\n"), (4, 0, "user", "cut off"), (None, 0, "user", "Alone."),
    ]
    turns = table(spark, rows)
    report, repaired = repair(turns)
    counts = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert counts == {1: (2, 1, 1, 0, 3, 5, "KKDDKR"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 2, 1, "KRK"),
                      4: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(r) for r in repaired.filter("conv_id = 1").orderBy("at").select("role", "text").collect()] == [
        ("user", "Hello."), ("assistant", "Hi!"), ("user", "And now?"), ("assistant", "Well.")]
    checked = {r["conv_id"]: r for r in check_repairs(turns, table(spark, [*rows, (9, 0, "user", "dropped")])).collect()}
    assert checked[3]["repaired_sha256"] == digest("system:Be brief.\nuser:Yes.\nassistant:No.\n")
    assert tuple(checked[9]) == (9, 0, 0, 0, 0, 0, 0, "", digest("")) and len(checked) == 6
    assert check_repairs(table(spark, []), table(spark, [])).collect() == []

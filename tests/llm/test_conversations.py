"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import re

from riskbeam.llm.conversations import apply_edits, cheapest_edits, faults, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost int, current string"
SOUND = re.compile("(s?(ua)+)?")


def least_by_trying_all(initials, found):
    """Every string of edits with up to two insertions at each place."""
    best = None
    choices = [("D",) if f in ("blank", "duplicate") else ("D", "K", "Ru", "Ra") for f in found]
    places = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(places, repeat=len(initials) + 1):
            roles = audit = ""
            cost = 0
            for at, new in enumerate(inserted):
                roles, audit, cost = roles + "".join(new), audit + "I" * len(new), cost + 2 * len(new)
                if at < len(edits):
                    edit = edits[at]
                    roles += "" if edit == "D" else initials[at] if edit == "K" else edit[1]
                    audit += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit != "D" and found[at] == "truncated")
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_with_the_least_letters():
    cases = [(initials, found) for n in range(3) for initials in itertools.product("sua ", repeat=n)
             for found in itertools.product(["", "truncated", "blank"], repeat=n)]
    cases += [(tuple(initials), ("", "truncated", "")) for initials in ("uua", "ssu", "aus", "sau", "aaa", "su ")]
    for initials, found in cases:
        assert cheapest_edits(list(initials), list(found)) == least_by_trying_all(initials, found)


def test_long_conversations_take_time_in_proportion():
    cost, letters = cheapest_edits(list("uaua uu" * 20_000), [""] * 140_000)
    assert cost > 0 and len(letters) >= 140_000


def test_first_fault_of_each_row():
    assert faults([("user", " \n"), ("user", "Hi."), ("user", "Hi."), ("user", "Hi"), ("user", "Hi"), ("user", "\xa0")]) == [
        "blank", "", "duplicate", "truncated", "duplicate", "truncated"]


def test_conversations_of_a_table(spark):
    rows = [(1, 0, "user", "Hello."), (1, 3, "assistant", "Good day."), (2, 5, "assistant", "Yes."), (3, None, None, None),
            (4, 0, "system", "Be kind."), (None, 1, "user", "Who?"), (None, 2, "assistant", "I!"), (5, 1, "user", "a. " * 50_000)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], TURNS)
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert {k: (r["gaps"], r["cost"], r["audit"]) for k, r in got.items()} == {
        1: (2, 0, "KK"), 2: (0, 2, "IK"), 3: (0, 3, "D"), 4: (0, 3, "D"), None: (0, 0, "KK"), 5: (0, 2, "KI")}
    assert [tuple(t) for t in got[2]["repaired"]] == [("user", ""), ("assistant", "Yes.")]
    assert got[3]["blank"] == 1 and got[3]["repaired"] == []
    assert repair_conversations(table.limit(0)).count() == 0


def test_edits_apply_in_order():
    assert apply_edits([("x", "1"), ("user", "2"), ("user", "3")], "RRD") == [("user", "1"), ("assistant", "2")]

"""Repair of conversations that lost, repeated or mislabelled turns, at the least cost of edits.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn. Every row may
be kept, given another role or deleted, and empty turns may be inserted. A depth-first branch and bound finds the
cheapest edits of each conversation and, among equally cheap ones, those whose letters come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# What the roles so far allow next. A state is the initial of the last role, "" before the first.
NEXT_STATES = {"": "su", "s": "u", "u": "a", "a": "u"}
FINISHED = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REPAIRED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): 'blank', 'duplicate' of an earlier row, 'truncated', or ''."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else
                     "truncated" if text[-1] not in SENTENCE_ENDS else "")
        seen.add(turn)
    return found


def _edits(initial: str, fault: str, state: str) -> list[tuple[str, int, int, str]]:
    """(letter, cost, rows used, next state) of each edit that the state allows, in the order of their letters.

    ``initial`` is that of the next row's role, None after the last row.
    """
    to = "a" if state == "u" else "u"
    insert = ("I", INSERT, 0, to)
    if initial is None:
        return [insert]
    edits = [("D", DELETE, 1, state), insert]
    if fault in ("", "truncated"):
        kept = TRUNCATED if fault else 0
        if initial and initial in NEXT_STATES[state]:
            edits.append(("K", kept, 1, initial))
        edits.append(("R", REROLE + kept, 1, to))
    return edits


def _bounds(initials: list, found: list[str]) -> list[dict[str, int]]:
    """By position and state, what the rest of the conversation costs at least."""
    bounds = [{"": 0, "a": 0, "s": 2 * INSERT, "u": INSERT}]
    for initial, fault in zip(reversed(initials), reversed(found)):
        after = bounds[-1]
        here = {state: min(cost + after[to] for _, cost, used, to in _edits(initial, fault, state) if used)
                for state in NEXT_STATES}
        for _ in range(2):  # two turns inserted in a row lead back to the same state
            here = {state: min(here[state], INSERT + here["a" if state == "u" else "u"]) for state in here}
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits: Delete, Insert, Keep and Rerole, in the order of the rows.

    The stack holds prefixes of edits, the one with the least letters on top. A prefix goes if it can't end below the
    best whole solution so far, or if an earlier one came to the same row and state at no more cost. Of equal costs the
    earlier has the lesser letters, so it stays. Some solution costs no more than the bound of the whole conversation,
    so the search needs no dearer one to start from, and its time grows with the number of rows.
    """
    rows, bounds = [*initials, None], _bounds(initials, found)
    best, solution = bounds[0][""] + 1, None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        if cost + bounds[at][state] >= best or reached.get((at, state), best) <= cost:
            continue
        reached[at, state] = cost
        if at == len(initials) and state in FINISHED:
            best, solution = cost, trail
            if best == bounds[0][""]:
                break
            continue
        for letter, price, used, to in reversed(_edits(rows[at], found[at] if at < len(found) else "", state)):
            stack.append((at + used, to, cost + price, (letter, trail)))
    letters = []
    while solution:
        letter, solution = solution
        letters.append(letter)
    return best, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    rest, repaired, state = iter(turns), [], ""
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if state == "u" else "u"]
        state = role[0]
        repaired.append((role, text))
    return repaired


def _repair(conv_id, numbers: list, turns: list[tuple[str, str]]) -> tuple:
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    known = {int(n) for n in numbers if not pd.isna(n)}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters = cheapest_edits(initials, found)
    return (conv_id, gaps, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, cost,
            letters, [{"role": role, "text": text} for role, text in apply_edits(turns, letters)])


def _repair_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Conversations of a partition sorted by conversation and turn; one is held at a time."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    current, numbers, turns, started = None, [], [], False
    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(batch["conv_id"], batch["turn"], batch["role"], batch["text"]):
            conv_id = None if pd.isna(conv_id) else conv_id
            if started and conv_id != current:
                done.append(_repair(current, numbers, turns))
                numbers, turns = [], []
            current, started = conv_id, True
            numbers.append(turn)
            turns.append((role, text))
        if done:
            yield pd.DataFrame(done, columns=names)
    if started:
        yield pd.DataFrame([_repair(current, numbers, turns)], columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its faults, the cheapest edits and what they leave.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles can't follow each other. Rows go by turn,
    those without a number first, equal numbers by role and text. A null role or text counts as empty; rows without
    conv_id form one conversation. Other columns play no part. An empty table gives an empty result.
    """
    rows = turns.selectExpr("conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(_repair_sorted, REPAIRED.format(id=turns.schema["conv_id"].dataType.simpleString()))

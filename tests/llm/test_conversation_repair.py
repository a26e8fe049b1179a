"""Repairs against a search over all states.  The conversations are made up."""

import hashlib
import random
import re

import pytest

from shelfcast.llm import conversation_repair
from shelfcast.llm.conversation_repair import align, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int"
NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns, start="-"):
    """Least (cost, audit, lines) for each state, turn by turn; inserts come in
    at most two in a row."""
    def insert(ways):
        for _ in range(2):
            for state, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if role[0] in NEXT[state]:
                        new = (cost + 2, audit + "I", [*lines, f"{role}:"])
                        ways[role[0]] = min(ways.get(role[0], new), new)
        return ways

    ways = insert({start: (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for state, (cost, audit, lines) in ways.items():
            options = [(state, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in NEXT[state]:
                    options.append((role[:1], (cost + extra, audit + "K", [*lines, f"{role}:{text}"])))
                options += [(x[0], (cost + 2 + extra, audit + "R", [*lines, f"{x}:{text}"])) for x in ("user", "assistant") if x[0] in NEXT[state]]
            for to, way in options:
                after[to] = min(after.get(to, way), way)
        ways = insert(after)
    return ways


def by_hand(rows):
    """The report of one conversation's (turn, role, text) rows, which are in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [f for _, _, f in turns]
    initials = [r[:1] for r, _, _ in turns]
    ways = cheapest(turns)
    cost, audit, lines = min(ways[x] for x in "-a" if x in ways)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_alignment_equals_a_search():
    pick = random.Random(4)
    for _ in range(3000):
        turns = [(pick.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), "", pick.choice(["", "", "", "blank", "truncated"])) for _ in range(pick.randrange(1, 9))]
        fixed = [conversation_repair._FAR if f == "blank" else int(f == "truncated") for _, _, f in turns]
        found = align([r[:1] for r, _, _ in turns], fixed)
        for start in conversation_repair.STATES:
            assert {b: w for (a, b), w in found.items() if a == start} == {b: w[:2] for b, w in cheapest(turns, start).items()}, (start, turns)


def conversations():
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Fine. \n", *(f"Line {i}." for i in range(40))]
    out = {}
    for i in range(150):
        n = pick.randrange(1, 12) if i else 1500
        numbers = sorted(pick.sample(range(2 * n), n))
        roles = ["system"] * (i % 3 == 0) + ["user", "assistant"] * n
        out[i] = [(t, roles[k] if pick.random() < 0.8 else pick.choice(["user", "assistant", "system", None, "tool"]), pick.choice(texts)) for k, t in enumerate(numbers)]
        if i % 7 == 0:
            at = pick.randrange(n)
            out[i][at:at] = [out[i][at]] * 2
        if i % 11 == 0:
            out[i][0] = (None, *out[i][0][1:])
    out[200] = [(None, None, None)]
    out[None] = [(1, "user", "Hello."), (2, "user", "Anyone?")]
    return out


@pytest.mark.parametrize("block_turns", [256, 3])
def test_report_equals_plain_repair(spark, block_turns):
    wanted = conversations()
    rows = [(i, *turn, 7) for i, turns in wanted.items() for turn in turns]
    random.Random(6).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = turns.select("conv_id").unionAll(spark.createDataFrame([(999,)], "conv_id bigint"))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids, block_turns).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(got) == set(wanted)
    for i, turns in wanted.items():
        assert got[i] == by_hand(turns), (i, turns[:12])
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0

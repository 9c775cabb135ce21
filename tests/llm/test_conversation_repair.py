"""Repairs of conversations against a search over all edits. The conversations are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from metagame.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in turns[:i] else "truncated" if words[-1] not in ".!?" else None)
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and resulting role:text lines of the cheapest edits, the first by letters among equals."""
    fault = faults(turns)

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[int, str, tuple[str, ...]]:
        options = []
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        filler = {"u": "user", "a": "assistant"}[fits[-1]]
        if i == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            cost, letters, lines = best(i, filler[0], inserts + 1)
            options.append((cost + 2, "I" + letters, (filler + ":", *lines)))
        if i < len(turns):
            role, text = turns[i]
            cost, letters, lines = best(i + 1, last, 0)
            options.append((cost + 3, "D" + letters, lines))
            if fault[i] not in ("blank", "duplicate"):
                extra = fault[i] == "truncated"
                if role[:1] in fits and role:
                    cost, letters, lines = best(i + 1, role[0], 0)
                    options.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(i + 1, filler[0], 0)
                options.append((cost + 2 + extra, "R" + letters, (f"{filler}:{text}", *lines)))
        return min(options, default=(10**6, "", ()))

    cost, letters, lines = best(0, "", 0)
    return cost, letters, list(lines)


@pytest.mark.parametrize("block", [2, 4096])
def test_repairs_are_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK", block)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", "Hm. ", "é?"] + [f"Line {i}." for i in range(12)] + [f"Part {i}" for i in range(4)]
    roles = ["user", "assistant", "system", "tool"]
    conversations = {i: [(rng.choices(roles, [5, 5, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(150)}
    conversations[500] = [("user", "Same.")] * 40  # a long run of equal turns
    conversations[501] = [("user" if i % 2 else "assistant", f"Line {i}.") for i in range(30)]
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = {}
    for r in sorted(cr.repair(spark.createDataFrame(rows, TURNS).repartition(5)).collect(), key=lambda r: (r.conv_id, r.place)):
        found.setdefault(r.conv_id, []).append(r)
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        own = found[c]
        got = sum(r.cost for r in own), "".join(r.edit for r in own), [f"{r.new_role}:{r.text}" for r in own if r.edit != "D"]
        assert got == cheapest(turns), turns
        stood = [r for r in own if r.edit != "I"]
        assert [(r.role, r.text, r.fault) for r in stood] == [(*t, f) for t, f in zip(turns, faults(turns))]
        pairs = ["".join(t[0][0] for t in turns[i:i + 2]) for i in range(len(turns) - 1)]
        assert [r.irregular for r in stood] == [False] + [p not in ("su", "ua", "au") for p in pairs]


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (7, 3, "user", "A."), (7, 3, "user", "A."), (7, None, "", "x"), (8, 0, "user", "w " * 60_000 + ".")]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], TURNS + ", place long, at long")
    edits = {}
    for r in sorted(cr.repair(turns).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        edits[r.conv_id] = edits.get(r.conv_id, "") + r.edit
    assert edits == {None: "DKK", 7: "DKDI", 8: "KI"}
    assert cr.repair(turns.limit(0)).count() == 0

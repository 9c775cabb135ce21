"""Periodic runs against a search over all periods. The texts are made up for the tests."""

from __future__ import annotations

import random

from metagame.llm.periodic_runs import collapse_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(rng: random.Random) -> list[str]:
    """Words with loops of all kinds, repeated passages and noise."""
    out: list[str] = []
    while len(out) < rng.randint(0, 300):
        kind = rng.random()
        if kind < 0.35:
            loop = [rng.choice("abcdefghij"[: rng.randint(1, 10)]) for _ in range(rng.randint(1, 25))]
            out += [loop[i % len(loop)] for i in range(rng.randint(1, 90))]
        elif kind < 0.6 and out:
            i = rng.randrange(len(out))
            out += out[i : i + rng.randint(1, 60)]
        else:
            out += [str(rng.randint(0, 50)) for _ in range(rng.randint(1, 30))]
    return out


def test_runs_equal_a_full_search(spark):
    rng = random.Random(2)
    words = [invented(rng) for _ in range(400)]
    words += [["a"] * n for n in (23, 24, 3000)] + [["a", "b"] * 400, (["a"] * 30 + ["b"]) * 10, ((["a"] * 24 + ["b"]) * 5 + ["c"]) * 6, ["A", "a"] * 12]
    rows = spark.createDataFrame([(i, "\n ".join(w), i) for i, w in enumerate(words)], "doc_id long, text string, runs long").repartition(4)
    for r in collapse_runs(rows).collect():
        runs = all_runs(words[r.doc_id])
        assert [tuple(run) for run in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words[r.doc_id]) if i not in gone)


def test_odd_texts(spark):
    texts = [None, "", " \n", "x" * 100_000, "é ü " * 12, "one two", "one two"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted((r.text or "", [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(rows).collect()) == sorted(
        (t or "", [(0, 24, 2)] if t and t[0] == "é" else [], "é ü" if t and t[0] == "é" else (t or "").strip()) for t in texts)
    assert collapse_runs(rows.limit(0)).count() == 0

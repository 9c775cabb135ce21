"""Find stretches of words that repeat themselves, in grammar-compressed texts.

A run is a longest stretch of words in which the words `period` apart are the same. Texts are compressed
by pairing: in every pass each pair of neighbours that isn't beside a more frequent one becomes a new
symbol, the same one wherever the pair stands, until a text is one symbol. A run crosses the middle of the
smallest symbol that contains it, so it is found by looking at the middle of each distinct symbol once,
and then holds at every place where that symbol stands. What the places give is united to longest stretches.

All texts of a batch are compressed together with numpy. Before that, words that no repeated phrase of
their text covers are set aside: inside a run every phrase of PHRASE words stands there at least twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from metagame.llm.batches import pieces
from metagame.llm.hashing import SPACED_CASED, Words, grams, mix

LEAST = 24
"""Words of a run at least."""
TIMES = 3
"""Periods of a run at least."""
PHRASE = 8
"""Words of a phrase. In a run of `length` words any phrase of up to length - 2 * period + 1 words, 9 at least, stands twice."""
ANCHOR = 4
"""Words beside a symbol's middle that stand a period away too, on one side at least."""


def repeated_stretches(words: Words) -> list[tuple[int, int]]:
    """The stretches [first, last) of each text's words that phrases standing twice or more in that text cover."""
    phrases, firsts = grams(words.hashes, words.offsets, PHRASE)
    own = np.diff(firsts)
    text = np.repeat(np.arange(len(own)), own)
    keys = mix(phrases + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    if not len(at):
        return []
    of = text[at]
    at = at + (words.offsets[:-1] - firsts[:-1])[of]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] > at[:-1] + PHRASE) | (of[1:] != of[:-1])]))
    last = np.append(at[new[1:] - 1], at[-1]) + PHRASE
    return [(a, b) for a, b in zip(at[new].tolist(), last.tolist()) if b - a >= LEAST]


def _agreement(a: np.ndarray, b: np.ndarray, most: np.ndarray, powers: np.ndarray, sums: np.ndarray, step: int) -> np.ndarray:
    """How many words from places a and b on (step 1) or before them (step -1) are the same, up to `most`.

    sums are prefix sums of words times powers of an odd number, so that two stretches are compared at once;
    the length is found by bisection.
    """
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (open_ := low < high).any():
        half = (low + high + 1) >> 1
        i, j = (a, b) if step > 0 else (a - half, b - half)
        left, right = sums[i + half] - sums[i], sums[j + half] - sums[j]
        equal = left * powers[j - i] == right
        low = np.where(open_ & equal, half, low)
        high = np.where(open_ & ~equal, half - 1, high)
    return low


def _periods(ids: np.ndarray, first: int, middle: int, last: int) -> np.ndarray:
    """Possible periods of runs inside [first, last) that reach over `middle`: ANCHOR words beside it stand again so far away."""
    most = (last - first) // TIMES
    ahead = ids[middle : min(middle + most + ANCHOR, last)]
    behind = ids[max(middle - most - ANCHOR, first) : middle][::-1]
    found = []
    for side in (ahead, behind):
        n = len(side) - ANCHOR
        if n > 0:
            same = side[1 : n + 1] == side[0]
            for i in range(1, ANCHOR):
                same &= side[i + 1 : n + i + 1] == side[i]
            found.append(np.flatnonzero(same) + 1)
    return np.unique(np.concatenate(found)) if sum(map(len, found)) else np.zeros(0, np.int64)


def _crossing(ids: np.ndarray, symbols: np.ndarray, powers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The runs inside each symbol (first word, middle, end) that reach over its middle: rows of the symbol's number, first word, end and period."""
    periods = [_periods(ids, *own) for own in symbols.tolist()]
    of = np.repeat(np.arange(len(symbols)), [len(own) for own in periods])
    if not len(of):
        return np.zeros((0, 4), np.int64)
    period = np.concatenate(periods)
    first, middle, last = symbols[of].T
    # The middle is compared with the place one period after it, and with that before it.
    of, first, last, period = (np.tile(x, 2) for x in (of, first, last, period))
    i = np.concatenate([middle, middle - period[: len(middle)]])
    inside = (i >= first) & (i + period <= last)
    of, first, last, period, i = (x[inside] for x in (of, first, last, period, i))
    start = i - _agreement(i, i + period, i - first, powers, sums, -1)
    end = i + period + _agreement(i, i + period, last - i - period, powers, sums, 1)
    enough = end - start >= np.maximum(LEAST, TIMES * period)
    runs = np.unique(np.stack([of, start, end, period], axis=1)[enough], axis=0)
    # Where a period's multiples fit too, the smallest comes first and stands for all.
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))] if len(runs) else runs


def _paired(symbols: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Which symbols are joined to the next one in a pass: those whose pair is the most frequent of the pairs that overlap it."""
    n = len(symbols) - 1
    within = stretch[1:] == stretch[:-1]
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)
    _, pair, counts = np.unique(keys, return_inverse=True, return_counts=True)
    # Ties are broken by a hash of the pair, so that equal stretches are always joined in the same way.
    rank = (np.minimum(counts, (1 << 22) - 1).astype(np.uint64)[pair] << np.uint64(40) | mix(keys) >> np.uint64(24)).astype(np.int64) + 1
    rank[~within] = 0
    before, after = np.concatenate([[0], rank[:-1]]), np.concatenate([rank[1:], [0]])
    # Of overlapping equal pairs, as in a a a a, every second one is joined.
    place = np.arange(n)
    begins = np.maximum.accumulate(np.where(rank != before, place, 0))
    ends = np.concatenate([np.flatnonzero(rank != after), [n]])
    ends = ends[np.searchsorted(ends, place)]
    return within & (before[begins] < rank) & (after[np.minimum(ends, n - 1)] < rank) & ((place - begins) % 2 == 0)


def runs_of(words: np.ndarray, stretches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """All runs (first word, length, smallest period) of the stretches of `words`, sorted by first word and period."""
    if not stretches:
        return []
    lengths = np.array([b - a for a, b in stretches])
    where = np.concatenate([np.arange(a, b) for a, b in stretches])
    _, ids = np.unique(words[where], return_inverse=True)
    ids = ids.astype(np.int64)
    powers = np.full(len(ids) + 1, 0xD1342543DE82EF95, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1])])

    symbols, stretch = ids, np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(len(ids) + 1)  # the first word of each symbol, and the end
    found: list[np.ndarray] = []
    while len(symbols) > len(lengths):
        joined = np.flatnonzero(_paired(symbols, stretch))
        keys = symbols[joined].astype(np.uint64) << np.uint64(32) | symbols[joined + 1].astype(np.uint64)
        _, once, rule = np.unique(keys, return_index=True, return_inverse=True)
        at, middle, end = starts[joined], starts[joined + 1], starts[joined + 2]
        order = np.argsort(rule, kind="stable")
        bounds = np.searchsorted(rule[order], np.arange(len(once) + 1))
        long = np.flatnonzero(end[once] - at[once] >= LEAST)
        i = once[long]
        for r, start, stop, period in _crossing(ids, np.stack([at[i], middle[i], end[i]], axis=1), powers, sums).tolist():
            places = at[order[bounds[long[r]] : bounds[long[r] + 1]]] - at[i[r]]  # the same symbol has the same runs wherever it stands
            found.append(np.stack([start + places, stop + places, np.full(len(places), period)], axis=1))
        new = int(symbols.max()) + 1
        symbols = symbols.copy()
        symbols[joined] = new + rule
        keep = np.ones(len(symbols), bool)
        keep[joined + 1] = False
        symbols, stretch, starts = symbols[keep], stretch[keep], starts[np.append(keep, True)]
        _, symbols = np.unique(symbols, return_inverse=True)
    return _longest(np.concatenate(found), where) if found else []


def _longest(runs: np.ndarray, where: np.ndarray) -> list[tuple[int, int, int]]:
    """Unite overlapping stretches of one period, and keep each stretch's smallest period."""
    runs = np.unique(runs[:, [2, 0, 1]], axis=0)  # by period, first word and end
    united: dict[tuple[int, int], int] = {}
    period = first = end = -1
    for p, a, b in [*runs.tolist(), (-1, 0, 0)]:
        if p == period and a <= end - p:
            end = max(end, b)
            continue
        if period > 0:
            united.setdefault((first, end), period)  # smaller periods come first
        period, first, end = p, a, b
    return sorted((int(where[a]), b - a, p) for (a, b), p in united.items())


RUNS = "array<struct<start: long, length: long, period: long>>"


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by one space, without those that a run repeats after its first period."""
    words = (text or "").encode().split()  # on bytes, this splits at the same six characters as Words
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add runs and collapsed to documents(text, ...): every periodic run of a text, and the text with each run cut to one period.

    A run has a first word (from 0), a length and its smallest period in words; it takes LEAST words and TIMES
    periods at least, and no neighbouring word continues it. Runs are sorted by first word and period. Words end
    at white space, and A and a differ. Null and empty texts have no runs and collapse to the empty text.
    Columns named runs or collapsed are replaced.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for a, b in pieces(texts):
                words = Words(texts[a:b], SPACED_CASED)
                runs = runs_of(words.hashes, repeated_stretches(words))
                of = np.searchsorted([r[0] for r in runs], words.offsets)
                own = [[(s - int(first), length, period) for s, length, period in runs[i:j]] for first, i, j in zip(words.offsets, of[:-1], of[1:])]
                flat = np.array([r for rs in own for r in rs], np.int64).reshape(-1, 3)
                lists = pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"]))
                collapsed = pa.array([_collapsed(t, rs) for t, rs in zip(texts[a:b].to_pylist(), own)], pa.binary()).cast(pa.string())
                parts.append(pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(found))

    found = StructType.fromDDL(f"runs {RUNS}, collapsed string")
    documents = documents.drop("runs", "collapsed")
    return documents.withColumn("_runs", find("text")).select(*documents.columns, "_runs.*")

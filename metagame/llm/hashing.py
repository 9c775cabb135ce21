"""Word hashes of whole batches of texts, computed on their UTF-8 bytes with numpy.

A word is a maximal run of word bytes, and an alphabet says which bytes those are. Every byte of a
non-ASCII character is 0x80 or above, so an alphabet that treats all of these alike never splits a
character. Hashing the bytes of a batch together costs a few nanoseconds a byte, where a Python loop
over words costs a hundred times as much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Bytes hashed at once; a chunk ends between two words, so only a longer word makes a longer chunk."""

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """n fixed 64-bit values that look random: the same on every machine."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP + np.uint64(seed))


class Alphabet:
    """Which bytes make words, and the 64-bit value each byte adds. A-Z count as a-z unless case matters."""

    def __init__(self, separators: bytes, keep_case: bool = False) -> None:
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.values = seeded(256, 7)
        if not keep_case:
            self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]


#: Words end at white space only: space and the control characters tab to carriage return.
SPACED = Alphabet(b" \t\n\x0b\x0c\r")
#: The same words, where A and a differ.
SPACED_CASED = Alphabet(b" \t\n\x0b\x0c\r", keep_case=True)
#: Words are letters, digits and all non-ASCII characters.
ALPHANUMERIC = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more entry than texts). Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n positions at least."""
    if len(_powers[0]) < n:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for i, base in enumerate((int(_BASE), inverse)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [first, last) of data, which follow each other. Equal spans have equal hashes wherever they lie."""
    out = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        upto = max(done + 1, int(np.searchsorted(last, first[done] + CHUNK_BYTES, "right")))
        lo, hi = first[done], last[upto - 1]
        power, inverse = _power_tables(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * power, out=sums[1:])
        a, b = first[done:upto] - lo, last[done:upto] - lo
        out[done:upto] = (sums[b] - sums[a]) * inverse[np.minimum(a, hi - lo - 1)]
        done = upto
    return mix(out)


class Words:
    """The words of a batch of texts: their hashes, the bytes [first, last) they take, and each text's first word."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet) -> None:
        self.data, starts = text_bytes(texts)
        if not len(self.data):
            self.hashes, self.offsets = np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
            self.first = self.last = np.zeros(0, np.int64)
            return
        inside = alphabet.is_word[self.data]
        heads = starts[:-1][starts[:-1] < len(self.data)]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[heads] = inside[heads]
        ends = ~inside
        ends[heads] = True  # a word ends before a byte of another kind and at the end of its text
        self.first = np.flatnonzero(opens)
        self.last = np.append(np.flatnonzero(ends[1:] & inside[:-1]) + 1, len(self.data))[: len(self.first)]
        self.hashes = span_hashes(self.data, self.first, self.last, alphabet.values)
        self.offsets = np.searchsorted(self.first, starts)


def grams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of each text and each text's first gram. A text of fewer words, but some, has one gram: all of its words."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    if not len(words):
        return np.zeros(0, np.uint64), firsts
    factors = seeded(n, 11) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(n - 1, np.uint64)])
    rolled = padded[: len(words)] * factors[0]
    for i in range(1, n):
        rolled += padded[i : i + len(words)] * factors[i]
    at = np.arange(firsts[-1]) + np.repeat(offsets[:-1] - firsts[:-1], sizes)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[offsets[i] : offsets[i + 1]]
        out[firsts[i]] = (own * factors[: len(own)]).sum() + np.uint64(len(own))
    return mix(out), firsts

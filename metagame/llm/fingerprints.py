"""Fingerprints of texts that survive edits: digests of content-defined chunks.

A gear hash, which depends on the last 32 bytes only, decides where chunks end. An edit therefore
changes the chunks it touches and no others, however far it shifts the rest. Normalised chunking keeps
sizes even: ends are rarer before NORMAL bytes and likelier after them. Chunks count by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import SPACED_CASED, seeded, span_hashes, text_bytes

LEAST, NORMAL, MOST = 32, 96, 1024
"""Bytes of a chunk: at least (but for a text's last), where ends become likelier, and at most."""
STRICT, LOOSE = 9, 5
"""Bits of the gear hash that must be zero at an end before and after NORMAL bytes."""

_GEAR = seeded(256, 23).astype(np.uint32)
_LENGTH = np.uint64(0xFFF)


def chunk_digests(texts: pa.Array) -> list[np.ndarray]:
    """The distinct chunks of each text, sorted: 52 bits of hash and 12 bits of length each. Null and empty texts have none."""
    data, starts = text_bytes(texts)
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        earlier = gear[:-step] << np.uint32(step)
        gear[step:] += earlier
    loose = np.flatnonzero(gear < np.uint32(1 << (32 - LOOSE)))
    strict = loose[gear[loose] < np.uint32(1 << (32 - STRICT))]
    loose, strict = np.append(loose, len(data) + MOST), np.append(strict, len(data) + MOST)
    at, ends = starts[:-1], starts[1:]
    cuts = []
    at, ends = at[at < ends], ends[at < ends]
    while len(at):  # the next chunk of every text at once
        early = strict[np.searchsorted(strict, at + LEAST - 1)]
        late = loose[np.searchsorted(loose, at + NORMAL - 1)]
        cut = np.where(early < at + NORMAL - 1, early, np.minimum(late, at + MOST - 1)) + 1
        cut = np.minimum(cut, ends)
        cuts.append(cut)
        at, ends = cut[cut < ends], ends[cut < ends]
    last = np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)
    first = np.concatenate([[0], last[:-1]]) if len(last) else last
    digests = (span_hashes(data, first, last, SPACED_CASED.values) & ~_LENGTH) | (last - first).astype(np.uint64)
    of = np.searchsorted(first, starts)
    return [np.unique(digests[a:b]) for a, b in zip(of[:-1].tolist(), of[1:].tolist())]


def written(chunks: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits a chunk."""
    return chunks.astype(">u8").tobytes().hex()


def read(fingerprint: str | None) -> np.ndarray:
    """The chunks of a written fingerprint."""
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u8").astype(np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of a's distinct chunks, by length, that b has too. Without chunks on either side 1, with none on one side 0."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    lengths = (a & _LENGTH).astype(np.int64)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return float(lengths[b[at] == a].sum() / lengths.sum())


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint. Equal texts have equal ones; null and empty texts have the empty one."""

    @F.arrow_udf("string")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([written(own) for a, b in pieces(texts) for own in chunk_digests(texts[a:b])], pa.string())

    return make(text)


def contained(fingerprint: Column | str, other: Column | str) -> Column:
    """How much of one fingerprint's text another one's has too, from 0 to 1."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([containment(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare(fingerprint, other)

"""Find the languages of texts, also of texts in several.

A word's likelihood under a language comes from the byte trigrams of the word and its surroundings. A
document is a mixture: expectation-maximisation estimates the share of each language in it, and a
language belongs to the document only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import Alphabet, Words

TRIGRAMS = 1 << 16
"""Buckets that trigrams are hashed to."""
ROUNDS = 8
"""Rounds of expectation-maximisation."""
PENALTY = 4.0
"""What a further language must add to the log-likelihood, times the logarithm of the number of words."""

_LETTERS = Alphabet(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FOLDED = np.where(_LETTERS.is_word, np.arange(256), 0x20).astype(np.uint32)
_FOLDED[0x41:0x5B] += 0x20


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; everything but letters counts as a space."""
    b = np.concatenate([[0x20], _FOLDED[data], [0x20]]).astype(np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class Languages:
    """Learnt languages and the log-probability of each trigram bucket under each."""

    names: list[str]
    trigrams: np.ndarray

    def mixtures(self, texts: pa.Array) -> np.ndarray:
        """The share of each language in each text: rows sum to 1, or are 0 for texts without words."""
        words = Words(texts, _LETTERS)
        shares = np.zeros((len(texts), len(self.names)))
        if not len(words.hashes) or not self.names:
            return shares
        grams = _trigrams(words.data)
        spans = np.stack([words.first, words.last], 1).ravel()
        padded = np.append(grams, 0)
        logs = np.stack([np.add.reduceat(own[padded], spans)[::2] for own in self.trigrams], 1)
        filled = np.flatnonzero(np.diff(words.offsets))
        shares[filled] = _fitted(logs, words.offsets[np.append(filled, len(texts))])
        return shares


def _fitted(logs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of the chosen languages for documents of one word or more; logs: log-likelihood by word and language."""
    starts, counts = offsets[:-1], np.diff(offsets)
    peak = logs.max(1)
    likely = np.exp(np.maximum(logs - peak[:, None], -50)).astype(np.float32)
    single = np.add.reduceat(logs - peak[:, None], starts)
    every, reached = _mixed(likely, starts, counts, np.ones((len(starts), logs.shape[1]), bool))
    best = np.eye(logs.shape[1])[single.argmax(1)]
    held, price = single.max(1), PENALTY * np.log(counts + 1)
    order = np.argsort(-every, axis=1)
    going = np.flatnonzero(reached - held > price)
    for size in range(2, logs.shape[1] + 1):
        if not len(going):
            break
        allowed = np.zeros((len(going), logs.shape[1]), bool)
        np.put_along_axis(allowed, order[going, :size], True, 1)
        at = np.arange(counts[going].sum()) + np.repeat(starts[going] - (np.cumsum(counts[going]) - counts[going]), counts[going])
        mixed, now = _mixed(likely[at], np.cumsum(counts[going]) - counts[going], counts[going], allowed)
        better = now - held[going] > price[going]
        going, mixed, now = going[better], mixed[better], now[better]
        best[going], held[going] = mixed, now
    return best


def _mixed(likely: np.ndarray, starts: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the allowed languages: shares, and the log-likelihood they reach."""
    shares = (allowed / allowed.sum(1, keepdims=True)).astype(np.float32)
    for _ in range(ROUNDS):
        weighted = likely * np.repeat(shares, counts, 0)
        total = np.maximum(weighted.sum(1), 1e-30)
        shares = np.add.reduceat(weighted / total[:, None], starts) / counts[:, None].astype(np.float32)
    total = np.maximum((likely * np.repeat(shares, counts, 0)).sum(1), 1e-30)
    return shares, np.add.reduceat(np.log(total.astype(np.float64)), starts)


def learn(documents: DataFrame, max_documents: int = 20_000) -> Languages:
    """Learn from documents(doc_id, text, lang) with a text and a language: at most max_documents, chosen by a hash of their id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(4))))

    def count(share: pa.Table) -> pa.Table:
        texts = share["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        total = np.zeros(TRIGRAMS, np.int64)
        for a, b in pieces(texts):
            words = Words(texts[a:b], _LETTERS)
            total += np.bincount(_trigrams(words.data)[_LETTERS.is_word[words.data]], minlength=TRIGRAMS)
        return pa.table({"lang": pa.array([share["lang"][0].as_py()]), "counts": pa.array([total.tobytes()], pa.binary())})

    counts: dict[str, np.ndarray] = {}
    for row in rows.groupBy("lang", "share").applyInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row["lang"]] = counts.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    names = sorted(counts)
    smooth = [counts[name] + 0.5 for name in names]
    return Languages(names, np.array([np.log(c / c.sum()) for c in smooth], np.float32).reshape(len(names), TRIGRAMS))


def language(text: Column | str, languages: Languages) -> Column:
    """A struct of lang, the language with the largest share of a text, score, that share, and the shares by language.

    Without a letter, or with nothing learnt, lang is und and score 0. Of equal shares the first name counts.
    """

    @F.arrow_udf("lang string, score double, shares map<string, double>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, scores, shares = [], [], []
            for a, b in pieces(texts):
                mixtures = languages.mixtures(texts[a:b])
                for text, row, best in zip(texts[a:b].to_pylist(), mixtures, mixtures.argmax(1) if languages.names else [0] * (b - a)):
                    ok = bool(text and languages.names and row[best] > 0 and any(map(str.isalpha, text)))
                    found.append(languages.names[best] if ok else "und")
                    scores.append(min(1.0, float(row[best])) if ok else 0.0)
                    shares.append([(languages.names[i], float(row[i])) for i in np.flatnonzero(row > 0.005)] if ok else [])
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                                             names=["lang", "score", "shares"])

    return find(text)

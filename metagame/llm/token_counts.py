"""Count the tokens of texts as a byte-pair-encoding tokenizer gives them, without making the tokens.

Only the distinct words of a batch are encoded. Their symbols lie end to end in one array, and every
step merges, in all words at once, each word's pair of lowest rank, until no word has a pair left to
merge. What is left of a word is its number of tokens; a text's count is the sum over its words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import SPACED_CASED, Words

CACHED_WORDS = 2_000_000
"""Words whose counts a task remembers; beyond that it forgets them all and starts anew."""

_NONE = np.int32(2**31 - 1)


class MergeTable:
    """The merges of a vocabulary: for a pair of symbols, its rank and the symbol it becomes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.size = max(vocabulary.values()) + 1
        left, right = (np.array([vocabulary[m[i]] for m in merges], np.int64) for i in (0, 1))
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        keys = left * self.size + right
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        # the rank from which on a symbol is merged further
        used = np.full(self.size, _NONE)
        ranks = np.arange(len(merges), dtype=np.int32)
        np.minimum.at(used, left, ranks)
        np.minimum.at(used, right, ranks)
        #: After these merges no pair of lower rank can appear, so all places of a word may merge at once.
        self.settled = used[self.made] > ranks

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NONE)

    def symbols_left(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols each sequence has after all merges; sizes: how many it has before, 1 at least."""
        out, own = sizes.copy(), np.arange(len(sizes))
        while len(own):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(symbols), _NONE)
            ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
            ranks[starts + sizes - 1] = _NONE  # no pair reaches into the next sequence
            lowest = np.minimum.reduceat(ranks, starts)
            out[own] = sizes
            going = lowest != _NONE
            inside = np.repeat(going, sizes)
            symbols, ranks, lowest, sizes, own = symbols[inside], ranks[inside], lowest[going], sizes[going], own[going]
            if not len(own):
                break
            starts = np.cumsum(sizes) - sizes
            merge = ranks == np.repeat(lowest, sizes)
            # of pairs that overlap, as in aaa, the first, third and so on merge
            at = np.flatnonzero(merge)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            merge[at[place % 2 == 1]] = False
            if not (settled := self.settled[lowest]).all():
                at = np.flatnonzero(merge)
                of = np.searchsorted(starts, at, "right") - 1
                later = np.diff(of, prepend=-1) == 0
                merge[at[later & ~settled[of]]] = False
            at = np.flatnonzero(merge)
            symbols[at] = self.made[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols = symbols[kept]
            sizes = sizes - np.add.reduceat(merge, starts, dtype=sizes.dtype)
        return out


class TokenCounter:
    """Counts the tokens of texts for a tokenizers file whose words never reach across white space."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer

        described = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        model, split = described["model"], described["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in described["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        vocabulary = model["vocab"]
        self.merges = MergeTable(vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        # bytes are written as printable characters: most as themselves, the others from code point 256 on
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([vocabulary[letters[b] + model["end_of_word_suffix"]] for b in range(256)], np.int32)
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def of_words(self, words: list[str]) -> np.ndarray:
        """Token counts of words without white space."""
        extra = np.zeros(len(words), np.int64)
        found: list[str] = []
        owner: list[int] = []
        for i, word in enumerate(words):
            parts = [word]
            if self.special and "<" in word and (parts := self.special.split(word)):
                extra[i] = len(parts) - 1
            for part in parts:
                if part:
                    own = self.pattern.findall(self.library.normalizer.normalize_str(part))
                    found += own
                    owner += [i] * len(own)
        if found:
            encoded = [x.encode() for x in found]
            sizes = np.array([len(x) for x in encoded])
            data = np.frombuffer(b"".join(encoded), np.uint8)
            symbols = self.inner[data]
            last = np.cumsum(sizes) - 1
            symbols[last] = self.final[data[last]]
            np.add.at(extra, owner, self.merges.symbols_left(symbols, sizes))
        return extra

    def count(self, texts: pa.Array) -> np.ndarray:
        """Token counts of whole texts. Null is empty and has none."""
        words = Words(texts, SPACED_CASED)
        distinct, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            at = sample[new]
            data = words.data.tobytes()
            fresh = self.of_words([data[a:b].decode() for a, b in zip(words.first[at].tolist(), words.last[at].tolist())])
            if len(self.known) + len(fresh) > CACHED_WORDS:
                old = np.isin(self.known, distinct, assume_unique=True)
                self.known, self.counts = self.known[old], self.counts[old]
            self.known, self.counts = np.append(self.known, distinct[new]), np.append(self.counts, fresh.astype(np.int32))
            order = np.argsort(self.known, kind="stable")
            self.known, self.counts = self.known[order], self.counts[order]
        if not len(distinct):
            return np.zeros(len(texts), np.int64)
        sums = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.known, distinct)][which], dtype=np.int64)])
        return np.diff(sums[words.offsets])


_counters: dict[int, TokenCounter] = {}


def token_count(text: Column | str, definition: str) -> Column:
    """Tokens of a text, without begin, end or other added tokens. definition: the content of a tokenizers .json file.

    Special tokens that a text spells out count as one each. A null text has no tokens.
    """
    key = hash(definition)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _counters:
            _counters[key] = TokenCounter(definition)
        for texts in batches:
            yield pa.array(np.concatenate([_counters[key].count(texts[a:b]) for a, b in pieces(texts)] or [np.zeros(0, np.int64)]), pa.int64())

    return count(text)

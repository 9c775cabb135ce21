"""Find phrases of test sets in training documents with a positional inverted index.

The index is cut by documents: each row holds the postings of a few thousand of them, that is, for
every word, all positions where it stands. Rows are searched alone, so index and search spread over any
number of machines and nothing is shuffled. A search takes a phrase's words from the rarest on, moves
each posting list back by the word's place in the phrase, and intersects the lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import ALPHANUMERIC, Words
from metagame.session import checkpoint_dir

BLOCK_WORDS = 200_000
"""Words of test items that are searched at once: what the driver and each task hold of them."""

INDEX = "doc_ids array<long>, starts array<long>, terms binary, firsts binary, positions binary, row string"
"""Rows of an index: documents, the position of each one's first word (and the end), distinct words (hashed, sorted), each one's first posting, postings, and a key of the row."""


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of batches of doc_id and text."""
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            words = Words(batch.column(1)[a:b], ALPHANUMERIC)
            positions = np.argsort(words.hashes, kind="stable")
            ordered = words.hashes[positions]
            firsts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0)[a:b].to_pylist()], pa.list_(pa.int64())), pa.array([words.offsets], pa.list_(pa.int64())),
                *(pa.array([x.tobytes()], pa.binary()) for x in (ordered[firsts], firsts.astype(np.int64), positions.astype(np.int64))),
                pa.array([uuid4().hex])], names=["doc_ids", "starts", "terms", "firsts", "positions", "row"])


def build_index(documents: DataFrame) -> DataFrame:
    """Index all words of documents(doc_id, text). Write the result to search it more than once. Null texts have no words."""
    return documents.select("doc_id", "text").mapInArrow(_indexed, INDEX)


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases by length: for each length, a matrix of hashed words and the items that hold each phrase."""

    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str, np.ndarray]], length: int) -> Phrases:
        """All runs of `length` words of items (id, hashed words). An item of fewer words is one phrase; one without words has none."""
        held: dict[int, dict[bytes, set[str]]] = {}
        for item, words in items:
            size = min(length, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                held.setdefault(size, {}).setdefault(words[i : i + size].tobytes(), set()).add(item)
        return cls({size: (np.frombuffer(b"".join(own), np.uint64).reshape(-1, size), [sorted(x) for x in own.values()]) for size, own in held.items()})


class Postings:
    """One row of an index, ready for searches."""

    def __init__(self, starts: np.ndarray, terms: bytes, firsts: bytes, positions: bytes, gap: int = 0) -> None:
        """gap: free positions to leave between documents, so that words of two documents are never near each other."""
        self.starts = starts + gap * np.arange(len(starts))
        self.terms, self.positions = np.frombuffer(terms, np.uint64), np.frombuffer(positions, np.int64)
        if gap:
            self.positions = self.positions + gap * np.repeat(np.arange(len(starts) - 1), np.diff(starts))[self.positions]
        self.firsts = np.append(np.frombuffer(firsts, np.int64), len(self.positions))
        # word and position in one number: sorted, so that one search finds a word's posting at or after a position
        self.keys = np.repeat(np.arange(len(self.terms)) << 36, np.diff(self.firsts)) | self.positions

    def find(self, phrases: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase numbers, documents (their places in the row) and start positions of all matches.

        A match is a start from which every word of the phrase stands at most `slack` words from its place.
        """
        nothing = np.zeros(0, np.int64)
        if not len(self.terms):
            return nothing, nothing, nothing
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        rows = np.flatnonzero((self.terms[at] == phrases).all(1))
        at = at[rows]
        counts = np.diff(self.firsts)[at]
        rarest = np.argsort(counts, 1, kind="stable")
        take = lambda x, k: np.take_along_axis(x, rarest[:, k : k + 1], 1)[:, 0]
        lists = take(counts, 0)
        which = np.repeat(np.arange(len(rows)), lists)
        posting = self.positions[np.arange(lists.sum()) - np.repeat(np.cumsum(lists) - lists, lists) + np.repeat(self.firsts[take(at, 0)], lists)]
        shifts = np.arange(-slack, slack + 1)
        starts = (posting - rarest[which, 0])[:, None] + shifts
        which, posting, starts = np.repeat(which, len(shifts)), np.repeat(posting, len(shifts)), starts.ravel()
        for k in range(1, phrases.shape[1]):
            want = (take(at, k)[which] << 36) + starts + rarest[which, k] - slack
            off = self.keys[np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)] - want
            keep = (off >= 0) & (off <= 2 * slack)
            which, posting, starts = which[keep], posting[keep], starts[keep]
        return rows[which], np.searchsorted(self.starts, posting, "right") - 1, starts


FOUND = "doc_id long, n_words long, n_hit long, hit_spans array<array<long>>, items array<string>, near_items array<string>, row string, place long"
"""A document's matches, the key of its index row and its place there: ids may be missing or repeated, row and place name one document."""


def _finder(phrases: Phrases, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that searches index rows and gives a row for each of their documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts = batch.column(0)[row].as_py(), np.array(batch.column(1)[row].as_py(), np.int64)
                gap = max(phrases.by_length, default=0) + 2 * slack if slack else 0
                postings = Postings(starts, *(batch.column(i)[row].as_py() for i in (2, 3, 4)), gap)
                edges = np.zeros(starts[-1] + 1, np.int64)
                exact: dict[int, set[str]] = {}
                near: dict[int, set[str]] = {}
                for size, (matrix, owners) in phrases.by_length.items():
                    which, of, at = postings.find(matrix)
                    at = at - gap * of
                    inside = (at >= starts[of]) & (at + size <= starts[of + 1])
                    for w, d in zip(which[inside].tolist(), of[inside].tolist()):
                        exact.setdefault(d, set()).update(owners[w])
                    np.add.at(edges, at[inside], 1)
                    np.add.at(edges, at[inside] + size, -1)
                    if slack:
                        which, of, _ = postings.find(matrix, slack)
                        for w, d in np.unique(np.stack([which, of], 1), axis=0).tolist():
                            near.setdefault(d, set()).update(owners[w])
                covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
                spans = [[] for _ in ids]
                for d in exact:
                    own = np.flatnonzero(np.diff(covered[starts[d] : starts[d + 1] + 1]))
                    turn = np.flatnonzero(np.diff(own) > 1)
                    spans[d] = [[int(a), int(b)] for a, b in zip(own[np.append(0, turn + 1)], own[np.append(turn, len(own) - 1)])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(np.diff(starts)), pa.array(np.diff(covered[starts])),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(exact.get(d, ())) for d in range(len(ids))], pa.list_(pa.string())),
                    pa.array([sorted(near.get(d, set()) - exact.get(d, set())) for d in range(len(ids))], pa.list_(pa.string())),
                    pa.array([batch.column(5)[row].as_py()] * len(ids), pa.string()), pa.array(range(len(ids)), pa.int64())],
                    names=["doc_id", "n_words", "n_hit", "hit_spans", "items", "near_items", "row", "place"])

    return find


def _united(spans: pa.Array) -> pa.Array:
    """Make one stretch of those of a document (first and last word) that overlap or follow each other; sorted."""
    out = []
    for own in spans.to_pylist():
        out.append([])
        for first, last in sorted(own):
            if out[-1] and first <= out[-1][-1][1] + 1:
                out[-1][-1][1] = max(out[-1][-1][1], last)
            else:
                out[-1].append([first, last])
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


def search(index: DataFrame, items: list[tuple[str, str | None]], length: int = 10, slack: int = 0) -> DataFrame:
    """Search all documents of an index for the phrases of a block of test items; each document gives one row.

    Returns doc_id, n_words, n_hit (words inside exact matches), hit_spans (array of first and last word
    of each stretch of them), items (ids of the items matched exactly, sorted) and near_items (ids that
    match with words up to `slack` places away, but not exactly). Phrases don't reach across documents.
    """
    words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    hashed = [(item, words.hashes[a:b]) for (item, _), a, b in zip(items, words.offsets[:-1], words.offsets[1:])]
    return index.mapInArrow(_finder(Phrases.of(hashed, length), slack), FOUND).drop("row", "place")


def _blocks(items: DataFrame, length: int, block: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The hashed words of items(item_id, text) in blocks of at most `block` items and BLOCK_WORDS words; one block at least.

    A longer item is cut into parts that have `length` - 1 words in common, so that each phrase is whole in one of them.
    """
    most = max(BLOCK_WORDS, length)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(1)):
                words = Words(batch.column(1)[a:b], ALPHANUMERIC)
                cut = [(item, words.hashes[i : min(i + most, end)].tobytes())
                       for item, start, end in zip(batch.column(0)[a:b].to_pylist(), words.offsets[:-1].tolist(), words.offsets[1:].tolist()) if end > start
                       for i in range(start, max(start, end - length) + 1, most - length + 1)]
                yield pa.RecordBatch.from_arrays([pa.array([item for item, _ in cut], pa.string()), pa.array([own for _, own in cut], pa.binary())], names=["item_id", "words"])

    hashed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").mapInArrow(parts, "item_id string, words binary")
    count = (hashed.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * most) + 1
    own, n = [], 0
    for part in hashed.repartition(count).toLocalIterator():  # a partition, about one block, reaches the driver at a time
        words = np.frombuffer(part["words"], np.uint64)
        if own and (len(own) == block or n + len(words) > most):
            yield own
            own, n = [], 0
        own.append((part["item_id"], words))
        n += len(words)
    yield own


def search_all(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, block: int = 20_000) -> DataFrame:
    """Search documents(doc_id, text) for all of items(item_id, text), at most `block` items and BLOCK_WORDS words at a time; columns as from search.

    What the driver and a task hold of the items is bounded by the block. If there are several, each searches
    the same index, written once, and its matches are written before the next block is read. A null item_id
    counts as the empty one. Without items, no document is hit.
    """
    blocks = _blocks(items, length, block)
    first, second = next(blocks), next(blocks, None)
    if second is None:  # the index is searched as it is made
        find = _finder(Phrases.of(first, length), slack)
        return documents.select("doc_id", "text").mapInArrow(lambda batches: find(_indexed(batches)), FOUND).drop("row", "place")
    index = build_index(documents).checkpoint()
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/passages-{uuid4().hex}"
    index.mapInArrow(_finder(Phrases({}), slack), FOUND).write.parquet(folder)  # a row for each document, hit or not
    for own in chain([first, second], blocks):
        found = index.mapInArrow(_finder(Phrases.of(own, length), slack), FOUND)
        found.where((F.size("items") > 0) | (F.size("near_items") > 0)).write.mode("append").parquet(folder)
    found = spark.read.schema(FOUND).parquet(folder)
    ids = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    spans = F.arrow_udf(_united, "array<array<long>>")(F.col("hit_spans"))
    return (found.groupBy("row", "place", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("hit_spans")).alias("hit_spans"), ids("items").alias("items"), ids("near_items").alias("near_items"))
            .withColumn("hit_spans", spans)
            .select("doc_id", "n_words", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0] + 1).alias("n_hit"),
                    "hit_spans", "items", F.array_except("near_items", "items").alias("near_items")))

"""Write a corpus as token ids in training order.

Documents are encoded and packed into sequences of equal length. A keyed permutation of 0 to n - 1 (a
Feistel network, applied again while it leaves the range) gives every sequence its slot in the training
order, so no table of a shuffle is kept and the same key gives the same order. Shards hold consecutive
slots of fixed stride: slot s starts at byte (s - first_slot) * stride * 2 of its shard, and a reader that
stopped at slot s goes on there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.llm.hashing import mix

_ROUNDS = 4


def feistel(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of indices under a keyed permutation of 0 to n - 1."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(_ROUNDS, dtype=np.uint64) + mix(np.array([key % 2**64], np.uint64)))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]  # outside: walk the cycle until it comes back
    return out.astype(np.int64)


class Encoder:
    """A byte-level tokenizer given by ranks ({token bytes: id}) and a split pattern; ids fit 16 bits."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, end: int) -> None:
        if max(end, *ranks.values()) >= 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.ranks, self.pattern, self.end, self._library = ranks, pattern, end, None

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's tokens and the end token. Null is empty. Strings of special tokens are ordinary text."""
        if self._library is None:
            import tiktoken

            self._library = tiktoken.Encoding("own", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        return np.array([*self._library.encode_ordinary(text or ""), self.end], "<u2")

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None}


def pack(documents: DataFrame, encoder: Encoder, stride: int) -> DataFrame:
    """Encode documents(doc_id, text) and cut each partition's run of tokens into sequences of `stride`.

    Returns part, number (0, 1, 2 ... within the part), tokens (little-endian 16-bit ids), n_tokens (without the
    end tokens that fill up a part's last sequence), and doc_ids, the documents that begin in the sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        size, begun = 0, []  # tokens held; (place, document) of those that begin in them

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, held, size, begun
            joined = np.concatenate(held)
            full = -(-size // stride) if last else size // stride
            data = np.append(joined, np.full(max(0, full * stride - size), encoder.end, "<u2"))
            ids: list[list] = [[] for _ in range(full)]
            for place, key in begun:
                if place < full * stride:
                    ids[place // stride].append(key)
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * full, pa.int32()), pa.array(range(number, number + full), pa.int64()),
                pa.array([data[i * stride : (i + 1) * stride].tobytes() for i in range(full)], pa.binary()),
                pa.array([min(stride, size - i * stride) for i in range(full)], pa.int32()), pa.array(ids, pa.list_(pa.int64()))],
                names=["part", "number", "tokens", "n_tokens", "doc_ids"])
            number += full
            begun = [(place - full * stride, key) for place, key in begun if place >= full * stride]
            held, size = [joined[full * stride :]], max(0, size - full * stride)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encoder(text.as_py())
                begun.append((size, key))
                held.append(own)
                size += len(own)
                if size >= 256 * stride:
                    yield from rows(last=False)
        if size:
            yield from rows(last=True)

    return documents.select("doc_id", "text").mapInArrow(packed, "part int, number long, tokens binary, n_tokens int, doc_ids array<long>")


def training_shards(documents: DataFrame, encoder: Encoder, stride: int = 2048, per_shard: int = 1024, key: int = 1) -> DataFrame:
    """All documents as shards of training order: shard, first_slot, n_sequences, stride, n_tokens, data, doc_ids.

    data joins the shard's sequences by slot; doc_ids lists the documents that begin in them, in that order.
    An empty table gives no shards.
    """
    sequences = pack(documents, encoder, stride).checkpoint()  # encoded once, whatever is lost later
    parts = sequences.groupBy("part").agg(F.count("*").alias("_n"))  # one row a partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    n = parts.agg(F.sum("_n")).first()[0] or 0

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(feistel(index.to_numpy(zero_copy_only=False), n, key))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([shard * per_shard], pa.int64()), pa.array([len(rows)], pa.int32()), pa.array([stride], pa.int32()),
                pa.array([sum(r[1] for r in rows)], pa.int64()), pa.array([b"".join(r[0] for r in rows)], pa.binary()), pa.array([[d for r in rows for d in r[2]]], pa.list_(pa.int64()))],
                names=["shard", "first_slot", "n_sequences", "stride", "n_tokens", "data", "doc_ids"])

        for batch in batches:
            for own, *values in zip(*(batch.column(c).to_pylist() for c in ("shard", "tokens", "n_tokens", "doc_ids"))):
                if own != shard and rows:
                    yield row()
                    rows = []
                shard = own
                rows.append(values)
        if rows:
            yield row()

    shards = max(1, -(-n // per_shard))
    return (sequences.join(F.broadcast(offsets), "part")
            .withColumn("slot", slot(F.col("_offset") + F.col("number")))
            .withColumn("shard", F.expr(f"cast(slot div {per_shard} as int)"))
            .repartitionById(shards, "shard").sortWithinPartitions("slot")
            .select("shard", "tokens", "n_tokens", "doc_ids")
            .mapInArrow(joined, "shard int, first_slot long, n_sequences int, stride int, n_tokens long, data binary, doc_ids array<long>"))


def sequence(shard: dict, slot: int) -> np.ndarray:
    """The tokens at a slot of a shard that holds it."""
    start = (slot - shard["first_slot"]) * shard["stride"] * 2
    return np.frombuffer(shard["data"], "<u2", shard["stride"], start)

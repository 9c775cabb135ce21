"""Small helpers for functions that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20
"""Text bytes handled at once, so that a task's memory stays the same whatever the texts' lengths; one longer text is taken alone."""


def pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch whose texts together hold about BATCH_BYTES."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()  # a worker lives on, and its executor's memory is shared


def remainder_of(column: str, divisor: int) -> Column:
    """crc32 of an id's text form modulo divisor: a stable way to hold documents out. Null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


BROADCAST_ROWS = 1_000_000
"""Rows of an id and a number that are sent to all tasks; more are joined by a shuffle."""


def by_id(decisions: DataFrame) -> DataFrame:
    """Decisions about documents (an id and a number or so), computed once and ready to be joined to the documents.

    If there are few, the join leaves the texts where they are.
    """
    decisions = decisions.checkpoint()
    return F.broadcast(decisions) if decisions.count() <= BROADCAST_ROWS else decisions

"""Find license texts in documents by diagonal voting.

Every run of k words of a document is joined to the places that it has in the license templates. A match
of document word p with template word q votes for the diagonal p - q, the place at which the template
would have to begin. A passage's votes share one diagonal, or neighbouring ones where words were inserted
or left out, so votes are counted by diagonal and neighbours are united. Each stretch found this way is
then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from metagame.llm.batches import pieces
from metagame.llm.hashing import ALPHANUMERIC, Words, grams

GRAM = 4
"""Words that are looked up together; a shorter template is looked up whole."""
VOTES = 0.25
"""Share of a template's grams that must vote for a stretch before it is verified."""
LIKENESS = 0.75
"""Words that a stretch and its template have in common, in order, over those of the longer one."""

SCANNED = "struct<n_words: long, spans: array<struct<template: int, label: string, first: long, last: long, likeness: double>>>"


class Template(NamedTuple):
    """A license's name or notice, and the label of texts that contain it."""

    label: str
    text: str


def _rolled(words: Words, k: int) -> np.ndarray:
    """For every word the hash of the k words that start there; 0 where fewer are left of its text."""
    hashes, firsts = grams(words.hashes, words.offsets, k)
    out = np.zeros(len(words.hashes), np.uint64)
    own = np.diff(firsts)
    at = np.arange(len(hashes)) + np.repeat(words.offsets[:-1] - firsts[:-1], own)
    whole = np.repeat(np.diff(words.offsets) >= k, own)
    out[at[whole]] = hashes[whole]
    return out


def rolling_grams(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """(doc_id, text, grams) for every document: its text's hash, and the hashes of all runs of words.

    grams holds the runs of sizes[0], sizes[1] ... words from the first word on, then those from the second on, and so on.
    """

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(2)):
                own = batch.slice(a, b - a)
                words = Words(own.column(2), ALPHANUMERIC)
                hashes = np.stack([_rolled(words, k) for k in sizes], axis=1).reshape(-1).view(np.int64)
                grams = pa.ListArray.from_arrays(pa.array((words.offsets * len(sizes)).astype(np.int32)), pa.array(hashes))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), grams], names=["doc_id", "text", "grams"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text"), F.col("text").alias("whole"))
    return rows.mapInArrow(roll, StructType([rows.schema["doc_id"], *StructType.fromDDL("text long, grams array<long>")]))


def _in_common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], np.where(b == word, best[:-1] + 1, 0)))
    return int(best[-1])


def _verified(templates: list[np.ndarray], labels: list[str], text: Column | str, stretches: Column | str) -> Column:
    """The words of a text, and those of its stretches that are like their template."""

    @F.arrow_udf(SCANNED)
    def verify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for a, b in pieces(texts):
                words = Words(texts[a:b], ALPHANUMERIC)
                for start, end, own in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), found[a:b].to_pylist()):
                    spans = []
                    for s in own or []:
                        known, first, last = templates[s["template"]], max(s["first"], 0), min(s["last"], end - start - 1)
                        likeness = _in_common(known, words.hashes[start + first : start + last + 1]) / max(len(known), last - first + 1)
                        if likeness >= LIKENESS:
                            spans.append({"template": s["template"], "label": labels[s["template"]], "first": first, "last": last, "likeness": likeness})
                    out.append({"n_words": end - start, "spans": sorted(spans, key=lambda s: (s["first"], s["template"]))})
            yield pa.array(out, to_arrow_type(scanned))

    scanned = StructType.fromDDL(SCANNED.removeprefix("struct<").removesuffix(">"))
    return verify(text, stretches)


def scan(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Add n_words and spans to documents(doc_id, text, ...): every passage that is like a template.

    A span has the template's place in `templates` and its label, its first and last word (from 0) and its
    likeness to the template. Words are letters, digits and non-ASCII characters; A-Z count as a-z. Null and
    empty texts have no words and no spans; templates without words are never found. Rows may repeat, and ids
    may be null or repeat: a row's spans depend on its text alone. Columns named n_words or spans are replaced.
    The templates travel with the plan, so they should be a list that a person could read.
    """
    documents = documents.drop("n_words", "spans")
    words = Words(pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC)
    known = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    sizes = sorted({min(len(own), GRAM) for own in known if len(own)}) or [GRAM]
    rolled = {k: _rolled(words, k).view(np.int64) for k in sizes}
    places = [(int(rolled[k][words.offsets[t] + q]), t, q, len(own), k)
              for t, own in enumerate(known) if len(own) for k in [min(len(own), GRAM)] for q in range(len(own) - k + 1)]
    places = documents.sparkSession.createDataFrame(places, "gram long, template int, place int, length int, size int")

    n = len(sizes)
    seen = rolling_grams(documents, sizes).select("doc_id", "text", F.posexplode("grams").alias("at", "gram"))
    votes = (seen.join(F.broadcast(places), "gram")  # the plan holds the templates anyway
             .withColumn("row", F.struct("doc_id", "text"))
             .where(F.element_at(F.array(*map(F.lit, sizes)), F.col("at") % n + 1) == F.col("size"))
             .withColumn("word", F.expr(f"at div {n}"))
             .groupBy("row", "template", "length", "size", (F.col("word") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last")))
    # Phrases have one gram, so only longer templates have neighbouring diagonals of one passage.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.expr("length div 8"), F.lit(True))
    stretches = (votes.withColumn("apart", apart.cast("int"))
                 .withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("row", "template", "length", "size", "stretch")
                 .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + F.col("size") - 1).alias("last"))
                 .where(F.col("votes") >= VOTES * (F.col("length") - F.col("size") + 1))
                 .groupBy("row").agg(F.collect_list(F.struct("template", "first", "last")).alias("stretches")))
    verified = _verified(known, [t.label for t in templates], documents["text"], stretches["stretches"])
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    return (documents.join(stretches, row == stretches["row"], "left")
            .select(*(documents[c] for c in documents.columns), verified.alias("license_scan"))
            .select(*documents.columns, "license_scan.*"))

"""Link documents whose sets of word shingles are alike, and find the groups that the links make.

Shingles are partitioned vertically, as by Rong et al. ("Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", ICDE 2017): the order of all shingles is cut into fragments, and each
fragment finds on its own which of its shingles stand in the same documents. The classes of shingles that
this gives are cut into PARTS again; each part counts the overlap of a pair on its own, and a pair's partial
overlaps are summed. Only pairs that a prefix filter leaves are counted, as all pairs that share any shingle
grow with the square of a common shingle's documents. Three things keep that small, and none of them loses a
link:

* Equal sets are one set, however many copies there are.
* Shingles that stand in the same documents are counted as one class with a weight. Most documents share
  too few shingles with all others together to be like any of them, and drop out.
* Two like sets share a class within the first quarter of both, taken from the rarest on. Within such a
  list each set is first compared with one other. Most of a large group of near copies is then one
  component, and only pairs that lie in different components are left to compare: pair by pair in short
  lists, block by block in long ones, where a block's overlaps are one product of two matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import SPACED, Words, grams, mix
from metagame.operators.graph import connected_components

FRAGMENT = 1_000_000
"""Shingles of a fragment, on average: what a task holds at once."""
COMMON = 200
"""A shingle is common if more than one in COMMON documents has it. There are at most COMMON times as many as a set has on average."""
LONG = 64
"""Sets of a list from which on they are compared in blocks; pairs of shorter lists grow with the lists' total length."""
PARTS = 4
"""Parts of the order of all classes, in each of which a pair's overlap is counted on its own."""
HELD = 1 << 20
"""Shingles whose counts a task holds while it looks for common ones."""
BLOCK, COLUMNS = 256, 8_192
"""Sets of a block, and classes of a matrix: partial overlaps over so many classes are added up."""


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text after text, each text's first, and a hash of each set."""
    found = Words(texts, SPACED)
    shingles, firsts = grams(found.hashes, found.offsets, words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    sizes = np.array([len(s) for s in sets], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate(sets) if sets else shingles
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat + np.uint64(1)))])
    return flat, offsets, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)


class _Frequent:
    """Counts of the most frequent of many shingles in bounded memory (Misra and Gries): each is short by a HELDth of all shingles at most."""

    def __init__(self) -> None:
        self.values, self.counts, self.new, self.waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, shingles: np.ndarray) -> None:
        self.new.append(shingles)
        self.waiting += len(shingles)
        if self.waiting >= HELD:
            self.settle()

    def settle(self) -> None:
        """Count what was added since the last time, and take from all counts what brings their number back to HELD."""
        values = np.concatenate([self.values, *self.new])
        weights = np.concatenate([self.counts, np.ones(self.waiting, np.int64)])
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
        self.values, self.counts = values[first], np.add.reduceat(weights, first) if len(first) else weights
        if len(first) > HELD:
            less = np.partition(self.counts, -HELD - 1)[-HELD - 1]
            kept = self.counts > less
            self.values, self.counts = self.values[kept], self.counts[kept] - less
        self.new, self.waiting = [], 0


def _described(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id, and, once a task, the shingles that many of its documents have."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, texts, last = _Frequent(), 0, None
        found = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))
        rows = lambda columns, common: pa.RecordBatch.from_arrays(
            [*columns, pa.array([common] + [[]] * (len(columns[0]) - 1), found)], names=["doc_id", "n_shingles", "set_id", "common"])
        for batch in batches:
            for a, b in pieces(batch.column(1)):
                shingles, offsets, ids = _sets(batch.column(1)[a:b], words)
                frequent.add(shingles)
                texts += b - a
                if last:
                    yield rows(last, [])
                last = batch.column(0)[a:b], pa.array(np.diff(offsets)), pa.array(ids)
        if last:
            frequent.settle()
            often = frequent.counts > max(4, texts // COMMON)
            yield rows(last, [{"shingle": s, "n": n} for s, n in zip(frequent.values[often].view(np.int64).tolist(), frequent.counts[often].tolist())])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long, common array<struct<shingle: long, n: long>>")


def _fragments(documents: DataFrame, words: int, count: int, common: np.ndarray, often: np.ndarray) -> DataFrame:
    """Deal the shingles of all sets out to fragments; common shingles, whose number of documents is known, go apart."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                shingles, offsets, ids = _sets(batch.column(0)[a:b], words)
                once = np.zeros(b - a, bool)
                once[np.unique(ids, return_index=True)[1]] = True
                of = np.repeat(np.arange(b - a), np.diff(offsets))
                shingles, of = shingles[once[of]], of[once[of]]
                fragment = ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    fragment = np.where(common[at] == shingles, -1 - ids[of] % count, fragment)
                order = np.argsort(fragment, kind="stable")
                fragment, shingles, of = fragment[order], shingles[order], of[order]
                cuts = np.flatnonzero(np.diff(fragment, prepend=-count - 2, append=count + 1))
                rows = []
                for x, y in zip(cuts[:-1], cuts[1:]):
                    runs = np.flatnonzero(np.diff(of[x:y], prepend=-1))
                    rows.append((int(fragment[x]), ids[of[x:y][runs]].tobytes(), np.diff(np.append(runs, y - x)).astype(np.int32).tobytes(), shingles[x:y].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                                                 names=["fragment", "sets", "counts", "shingles"])

    def classes(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        ids, counts, shingles = join("sets", np.int64), join("counts", np.int32), join("shingles", np.uint64)
        first = np.zeros(len(ids), bool)  # equal sets of other batches bring nothing new
        first[np.unique(ids, return_index=True)[1]] = True
        shingles, owners = shingles[np.repeat(first, counts)], np.repeat(ids[first], counts[first])
        if table["fragment"][0].as_py() < 0:
            return _entries(owners, shingles, np.ones(len(shingles), np.int64), often[np.searchsorted(common, shingles)])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        sizes = np.diff(np.append(starts, len(shingles)))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(owners.view(np.uint64)))])
        kinds, run, weight = np.unique(mix(sums[starts + sizes] - sums[starts]), return_index=True, return_counts=True)
        sizes = sizes[run]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[run], sizes)
        return _entries(owners[at], np.repeat(kinds, sizes), np.repeat(weight, sizes), np.repeat(sizes, sizes))

    return (documents.select("text").mapInArrow(deal, "fragment long, sets binary, counts binary, shingles binary")
            .groupBy("fragment").applyInArrow(classes, "set_id long, class long, weight long, sets long"))


def _entries(sets: np.ndarray, classes: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> pa.Table:
    return pa.table({"set_id": pa.array(sets), "class": pa.array(classes.view(np.int64)), "weight": pa.array(weights.astype(np.int64)), "sets": pa.array(sizes.astype(np.int64))})


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the classes in the first quarter of each set, in the order of rising document count, to rows of set_id, n, shared, entries."""
    for batch in batches:
        entries = batch.column(3)
        flat, sizes = entries.flatten(), pc.list_value_length(entries).to_numpy(zero_copy_only=False).astype(np.int64)
        weight, kind = flat.field("weight").to_numpy(), flat.field("class").to_numpy()
        n, shared = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        starts = np.cumsum(sizes) - sizes
        before = np.cumsum(weight) - weight
        before = before - np.repeat(before[starts], sizes) + np.repeat(n - shared, sizes)  # shingles of this set alone come first
        chosen = before <= np.repeat(n // 4, sizes)
        ends = np.cumsum(np.concatenate([[0], chosen])).astype(np.int64)[np.append(starts, len(weight))]
        ordered = [np.argsort(kind[a : a + s]) + a for a, s in zip(starts, sizes)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([kind[o].tobytes() for o in ordered], pa.binary()), pa.array([weight[o].astype(np.int32).tobytes() for o in ordered], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(kind[chosen]))], names=["set_id", "n", "classes", "weights", "prefix"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the classes of sets, rows of set_id, n, classes, weights, at the same PARTS - 1 places of their order."""
    places = np.array([-(2**63) + i * (2**64 // PARTS) for i in range(1, PARTS)], np.int64)
    for batch in batches:
        rows = []
        for own, n, classes, weights in zip(*(column.to_pylist() for column in batch.columns)):
            cuts = [0, *np.searchsorted(np.frombuffer(classes, np.int64), places).tolist(), len(classes) // 8]
            rows += [(own, n, part, classes[8 * a : 8 * b], weights[4 * a : 4 * b]) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                         names=["set_id", "n", "part", "classes", "weights"])


def _overlap(classes: pa.Array, weights: pa.Array, other_classes: pa.Array) -> pa.Array:
    """How many shingles two sets share in one part."""
    out = []
    for a, w, b in zip(*(column.to_pylist() for column in (classes, weights, other_classes))):
        x, y, weight = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), np.frombuffer(w, np.int32)
        if len(x) > len(y):
            at = np.minimum(np.searchsorted(x, y), len(x) - 1)
            out.append(int(weight[at[x[at] == y]].sum()))
        else:
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            out.append(int(weight[y[at] == x].sum()))
    return pa.array(out, pa.int64())


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs (u, v) of sets that are alike: their overlap i is three quarters of their union, 4 i >= 3 (n + m - i)."""
    parts = sets.select("set_id", "n", "classes", "weights").mapInArrow(_parts, "set_id long, n long, part int, classes binary, weights binary")
    u = parts.select(F.col("set_id").alias("u"), F.col("n").alias("u_n"), "part", F.col("classes").alias("u_classes"), "weights")
    v = parts.select(F.col("set_id").alias("v"), F.col("n").alias("v_n"), "part", F.col("classes").alias("v_classes"))
    return (pairs.join(u, "u").join(v, ["v", "part"])
            .select("u", "v", "u_n", "v_n", F.arrow_udf(_overlap, "long")("u_classes", "weights", "v_classes").alias("overlap"))
            .groupBy("u", "v").agg(F.sum("overlap").alias("overlap"), (F.first("u_n") + F.first("v_n")).alias("both"))
            .where("7 * overlap >= 3 * both").select("u", "v"))


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs of different sets whose sizes allow a link, the smaller id first."""
    close = 4 * F.least("n", "other_n") >= 3 * F.greatest("n", "other_n")
    return joined.where((F.col("set_id") != F.col("other")) & close).select(F.least("set_id", "other").alias("u"), F.greatest("set_id", "other").alias("v")).distinct()


def _compared(table: pa.Table) -> pa.Table:
    """The links between two blocks of sets: those apart from the family's main component, and any others."""
    sides = []
    for left in (True, False):
        own = table.filter(pc.equal(table["left"], left))
        classes = [np.frombuffer(x, np.int64) for x in own["classes"].to_pylist()]
        sides.append((own["set_id"].to_numpy(), own["component"].to_numpy(), own["n"].to_numpy(), np.repeat(np.arange(len(classes)), [len(c) for c in classes]),
                      np.concatenate(classes or [np.zeros(0, np.int64)]), np.frombuffer(b"".join(own["weights"].to_pylist()), np.int32)))
    (ids, parts, n, row, kind, weight), (other_ids, other_parts, other_n, other_row, other_kind, _) = sides
    both = np.intersect1d(kind, other_kind)
    overlap = np.zeros((len(ids), len(other_ids)), np.float64)
    for start in range(0, len(both), COLUMNS):
        own = both[start : start + COLUMNS]
        matrices = []
        for r, k, value, height in ((row, kind, weight, len(ids)), (other_row, other_kind, 1, len(other_ids))):
            at = np.minimum(np.searchsorted(own, k), len(own) - 1)
            hit = own[at] == k
            matrices.append(np.zeros((height, len(own)), np.float32))
            matrices[-1][r[hit], at[hit]] = value[hit] if r is row else value
        overlap += matrices[0] @ matrices[1].T
    u, v = np.nonzero((7 * overlap >= 3 * (n[:, None] + other_n[None, :])) & (parts[:, None] != other_parts[None, :]))
    pairs = np.unique(np.stack([np.minimum(parts[u], other_parts[v]), np.maximum(parts[u], other_parts[v])], 1), axis=0)  # one link joins two components
    return pa.table({"u": pa.array(pairs[:, 0]), "v": pa.array(pairs[:, 1])})


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (u, v) between components for members (class, set_id, component) of long lists.

    Lists that have sets in common form a family. Each block of a family's sets outside its main component
    meets each block of all its sets once.
    """
    hub = members.groupBy("class").agg(F.min("set_id").alias("v"))
    families = connected_components(members.join(hub, "class").select(F.col("set_id").alias("u"), "v").distinct())
    placed = members.select("set_id", "component").distinct().join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id")
    sizes = placed.groupBy("family", "component").agg(F.count("*").alias("n"))
    plan = (sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("largest"))
            .select("family", "main", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("all") - F.col("largest")) / BLOCK).cast("int").alias("apart"))
            .where("apart > 0"))
    placed = placed.join(plan, "family").join(sets.select("set_id", "n", "classes", "weights"), "set_id")
    own = lambda count: F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["family", "i", "j", "left", "set_id", "component", "n", "classes", "weights"]
    left = placed.where("component != main").withColumn("left", F.lit(True)).withColumn("i", own("apart")).withColumn("j", every("blocks"))
    right = placed.withColumn("left", F.lit(False)).withColumn("j", own("blocks")).withColumn("i", every("apart"))
    return left.select(columns).union(right.select(columns)).groupBy("family", "i", "j").applyInArrow(_compared, "u long, v long")


def similar_groups(documents: DataFrame, words: int = 5) -> DataFrame:
    """Group documents(doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    A document's set holds its distinct runs of `words` words, in lower case for A-Z; a shorter text is one
    run. Two documents link when they share three quarters of their united sets. A document without words,
    null texts included, links with nothing. Rows that repeat a doc_id are one document.
    """
    described = _described(documents, words).checkpoint()
    facts = described.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).first()
    common = (described.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.n").alias("n"))
              .where(F.col("n") * COMMON > facts["n"]).toPandas())
    shingle = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    fragments = (facts["shingles"] or 0) // FRAGMENT + 1
    entries = _fragments(documents, words, fragments, shingle[order], common["n"].to_numpy(np.int64)[order])

    of_set = described.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("smallest"))
    shared = (entries.repartition("set_id").groupBy("set_id", "class").agg(F.sum("weight").alias("weight"), F.first("sets").alias("sets"))
              .groupBy("set_id").agg(F.sum("weight").alias("shared"), F.sort_array(F.collect_list(F.struct("sets", "class", "weight"))).alias("entries")))
    sets = (shared.join(of_set, "set_id").where(4 * F.col("shared") >= 3 * F.col("n")).select("set_id", "n", "shared", "entries")
            .mapInArrow(_prefixes, "set_id long, n long, classes binary, weights binary, prefix array<long>").checkpoint())

    lists = sets.select("set_id", "n", F.explode("prefix").alias("class"))
    first = lists.groupBy("class").agg(F.min_by(F.struct(F.col("set_id").alias("other"), F.col("n").alias("other_n")), F.xxhash64("set_id", "class")).alias("_o"),
                                       F.count("*").alias("_sets")).where("_sets > 1").select("class", "_o.*")
    links = _links(_pairs(lists.join(first, "class")), sets).checkpoint()
    parts = connected_components(links).select(F.col("node").alias("set_id"), "component")

    placed = lists.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = (placed.groupBy("class", "component").agg(F.count("*").alias("_n")).groupBy("class")
             .agg(F.max_by("component", F.struct("_n", "component")).alias("main"), F.count("*").alias("_parts"), F.sum("_n").alias("_length"))
             .where("_parts > 1").drop("_parts"))
    apart = placed.join(mixed, "class").checkpoint()
    short = apart.where(F.col("_length") < LONG)
    others = short.where("component != main").select("class", F.col("set_id").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"))
    late = _links(_pairs(short.join(others, "class").where("component != other_component")), sets)
    blocks = _links_in_blocks(apart.where(F.col("_length") >= LONG).select("class", "set_id", "component"), sets)
    groups = connected_components(links.union(late).union(blocks)).select(F.col("node").alias("set_id"), "component")

    placed = of_set.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(placed.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

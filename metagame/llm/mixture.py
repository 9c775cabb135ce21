"""Mix documents of several sources to target sizes, repeating as little as possible.

A document may belong to several sources. Documents that belong to the same ones are alike for the
mixture, so the question of how much to take is one of flow between these few patterns and the
sources: a pattern can give its words once for free, and each further repetition costs more than the
last. The cheapest flow that fills the sources says how many words each pattern gives. Its documents
are then taken in a seeded order.
"""

from __future__ import annotations

from collections import Counter, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.llm.ordering import hash_bucket, running_total, shuffled

MAX_REPEATS = 3


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the size of all sources among them by weight; weights go round over the sources in code point order, null last.

    No source gets more than `repeats` times its own size. What is over goes to the others, again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per * weight[s] > repeats * sizes[s]}
        if not full:
            return out | {s: per * weight[s] for s in open_}
        out |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def cheapest_flow(arcs: list[tuple[object, object, int, int]], start: object, end: object) -> list[int]:
    """Flow on each arc (from, to, capacity, cost) of the largest flow that costs least: successive shortest paths."""
    to, left, cost, at = [], [], [], {}
    for a, b, capacity, price in arcs:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            at.setdefault(x, []).append(len(to))
            to.append(y), left.append(c), cost.append(p)
    while True:
        far, via, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            queued.discard(x := queue.popleft())
            for i in at.get(x, []):
                if left[i] and far[x] + cost[i] < far.get(to[i], float("inf")):
                    far[to[i]], via[to[i]] = far[x] + cost[i], i
                    if to[i] not in queued:
                        queued.add(to[i]), queue.append(to[i])
        if end not in via:
            return [left[i + 1] for i in range(0, len(to), 2)]
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = to[via[x] ^ 1]
        flow = min(left[i] for i in path)
        for i in path:
            left[i] -= flow
            left[i ^ 1] += flow


def words_by_pattern(patterns: dict[tuple, int], targets: dict, repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """How many words each pattern (a tuple of sources) gives, repeats counted, to bring the sources to their targets.

    A source whose documents belong to no other needs no search: it gives what its target wants. Only patterns
    that share sources compete for them.
    """
    patterns_of = Counter(s for p in patterns for s in p)
    alone = {p: min(round(targets[p[0]]), repeats * size) for p, size in patterns.items() if len(p) == 1 and patterns_of[p[0]] == 1 and p[0] in targets}
    patterns = {p: size for p, size in patterns.items() if p not in alone}
    targets = {s: target for s, target in targets.items() if s in patterns_of and (s,) not in alone}
    arcs = [("all", ("pattern", p), size, level * level) for p, size in patterns.items() for level in range(repeats)]
    arcs += [(("pattern", p), ("source", s), repeats * size, 0) for p, size in patterns.items() for s in p]
    arcs += [(("source", s), "mix", round(target), 0) for s, target in targets.items()]
    flows = cheapest_flow(arcs, "all", "mix")
    return alone | {p: sum(flows[i * repeats : (i + 1) * repeats]) for i, p in enumerate(patterns)}


def mix(documents: DataFrame, targets: dict, repeats: int = MAX_REPEATS, key: str = "doc_id", seed: int = 5) -> DataFrame:
    """Add times_taken, from 0 to `repeats`, to documents with size (words) and sources (array of strings, null as a member allowed).

    targets: words wanted by source. A pattern's words come to its flow up to half a document. Empty
    documents are taken as often as all of their pattern are. The same documents give the same mixture.
    """
    rows = documents.drop("times_taken")
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("of")), {"ignoreNullFields": "false"})
    keyed = rows.select(F.struct("*").alias("row"), pattern.alias("pattern"), "sources", "size", shuffled(rows, seed).alias("order"), F.col(key).alias("key"))
    sizes = keyed.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    flows = words_by_pattern({tuple(dict.fromkeys(r["sources"])): r["size"] for r in sizes}, targets, repeats) if sizes else {}
    wanted = [(r["pattern"], *divmod(flows[tuple(dict.fromkeys(r["sources"]))], max(1, r["size"]))) for r in sizes]
    plan = documents.sparkSession.createDataFrame(wanted, "pattern string, whole long, rest long")
    ranked = running_total(keyed.drop("sources"), "pattern", hash_bucket(F.col("order"), sum(r["n"] for r in sizes)), ["order", "key"], F.col("size"), "before", "of")
    once_more = (F.col("before") + F.col("size") / 2 < F.col("rest")).cast("int")
    return (ranked.join(F.broadcast(plan), "pattern")  # one row for each pattern
            .select("row.*", (F.col("whole") + once_more).cast("int").alias("times_taken")))

"""Repair the turns of conversations with as few edits as possible.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in exchange.
Turns may be kept, given another role, deleted, or inserted without text. What a turn can cost depends on
its role and fault alone, so a conversation is a row of symbols, and each symbol has a transition: a matrix
of the least costs from every state to every other. Equal neighbours are one run, and a run is advanced
through the powers 1, 2, 4 ... of its transition, which are computed once.

Conversations of any length are spread over many tasks: turns are dealt out in order, blocks of BLOCK turns
are condensed into one transition each, and only these meet by conversation. With the costs that remain after
a block known, its cheapest edits are unrolled for each state in which it may begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK = 4096
"""Turns that are repaired together; what a conversation holds in one place is one small row for each block."""
KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
"""Costs of the edits, and of a truncated turn that stays."""

ROLES = "sua"
"""First letters of the roles that a repaired conversation has: system, user and assistant."""
FAULTS = [None, "truncated", "blank", "duplicate"]
"""Turns of the last two kinds must be deleted. A symbol is a role's place in ROLES, or 3, times 4, and a fault's place here."""
START, SYSTEM, USER, ASSISTANT = range(4)
"""States: nothing so far, or the role of the last turn."""
NEVER = 1 << 40
ENDS = np.array([0, NEVER, NEVER, 0])
"""Cost of ending in each state."""
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}


def _edits(state: int, symbol: int | None) -> list[tuple[str, int, int]]:
    """Edits that are possible in a state before a turn, or at the end: letter, cost and next state, by letter.

    D deletes the turn, K keeps it and R gives it the only user or assistant role that fits; I inserts such a turn before it.
    """
    (other,) = (to for role, to in NEXT[state].items() if role != "s")
    out = [("I", INSERT, other)]
    if symbol is not None:
        role, fault = divmod(symbol, 4)
        out.append(("D", DELETE, state))
        if fault < 2:
            if (to := NEXT[state].get((ROLES + "?")[role])) is not None:
                out.append(("K", KEEP + TRUNCATED * fault, to))
            out.append(("R", RELABEL + TRUNCATED * fault, other))
    return sorted(out)


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least costs of a followed by b."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), NEVER)


@cache
def _inserts() -> np.ndarray:
    """Least costs between states by inserted turns alone."""
    once = np.full((4, 4), NEVER)
    for state in NEXT:
        once[state, state] = 0
        for _, cost, to in _edits(state, None):
            once[state, to] = cost
    return _then(_then(once, once), once)


@cache
def _power(symbol: int, k: int) -> np.ndarray:
    """The transition of 2**k turns with this symbol, with inserts before each."""
    if k:
        return _then(_power(symbol, k - 1), _power(symbol, k - 1))
    turn = np.full((4, 4), NEVER)
    for state in NEXT:
        for letter, cost, to in _edits(state, symbol):
            if letter != "I":
                turn[state, to] = min(turn[state, to], cost)
    return _then(_inserts(), turn)


def transition(symbols: list[int]) -> np.ndarray:
    """Least costs from each state to each other one over a row of turns."""
    whole = np.full((4, 4), NEVER)
    np.fill_diagonal(whole, 0)
    for symbol, run in groupby(symbols):
        n = sum(1 for _ in run)
        for k in range(n.bit_length()):
            if n >> k & 1:
                whole = _then(whole, _power(symbol, k))
    return whole


def unrolled(symbols: list[int], after: np.ndarray, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a row of turns from a state on, of equal ones the first by letters, and the state they lead to.

    after: least costs from each state behind these turns; last: whether the conversation ends there.
    """
    ahead = [np.minimum((_inserts() + after).min(axis=1), NEVER) if last else after]
    for symbol, run in groupby(reversed(symbols)):
        step = _power(symbol, 0)
        for _ in run:
            ahead.append(np.minimum((step + ahead[-1]).min(axis=1), NEVER))
    ahead.reverse()
    out, i = [], 0
    while i < len(symbols) or last and after[state] != 0:
        symbol = symbols[i] if i < len(symbols) else None
        for letter, cost, to in _edits(state, symbol):
            if cost + ahead[i + (letter != "I")][to] == ahead[i][state]:
                break
        out.append(letter)
        state, i = to, i + (letter != "I")
    return "".join(out), state


def _costs_after(blocks: Column) -> Column:
    """Least costs from each state behind each of a conversation's blocks, given their transitions."""

    @F.arrow_udf("array<array<long>>")
    def fold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in batches:
            out = []
            for own in found.to_pylist():
                costs = [ENDS]
                for block in reversed(own[1:]):
                    ahead = np.minimum((_inserts() + ENDS).min(axis=1), NEVER) if len(costs) == 1 else costs[-1]
                    costs.append(np.minimum((np.array(block).reshape(4, 4) + ahead).min(axis=1), NEVER))
                out.append([c.tolist() for c in reversed(costs)])
            yield pa.array(out, pa.list_(pa.list_(pa.int64())))

    return fold(blocks)


def _condensed(symbols: Column | str) -> Column:
    @F.arrow_udf("array<long>")
    def condense(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in batches:
            yield pa.array([transition(own).reshape(-1).tolist() for own in found.to_pylist()], pa.list_(pa.int64()))

    return condense(symbols)


def _choices(symbols: Column | str, after: Column | str, last: Column | str) -> Column:
    """For each state in which a block may begin, its edits and the state in which it ends."""

    @F.arrow_udf("array<struct<edits: string, state: int>>")
    def choose(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32())]))
        for found in batches:
            yield pa.array([[dict(zip(("edits", "state"), unrolled(own, np.array(costs), state, end))) for state in NEXT]
                            for own, costs, end in zip(*(x.to_pylist() for x in found))], kind)

    return choose(symbols, after, last)


STEPS = "array<struct<at: long, edit: string, cost: int, fault: string, irregular: boolean, becomes: string>>"


def _steps(blocks: list[Column | str]) -> Column:
    """The edits of a block one by one: the number of the turn, and the role of a relabelled or inserted one."""

    def steps(at: int, symbols: list[int], before: int | None, state: int, edits: str) -> list[dict]:
        out, i = [], 0
        roles = [None if before is None else before // 4, *(s // 4 for s in symbols)]
        for letter in edits:
            _, cost, state = next(e for e in _edits(state, symbols[i] if i < len(symbols) else None) if e[0] == letter)
            own = {"at": at + i, "edit": letter, "cost": cost, "fault": None, "irregular": False,
                   "becomes": {USER: "user", ASSISTANT: "assistant"}[state] if letter in "RI" else None}
            if letter == "I":
                own["at"] = -1 - own["at"]  # the number of no turn
            else:
                own["fault"] = FAULTS[symbols[i] % 4]
                own["irregular"] = roles[i] is not None and (roles[i], roles[i + 1]) not in ((0, 1), (1, 2), (2, 1))
                i += 1
            out.append(own)
        return out

    kind = to_arrow_type(StructType.fromDDL(f"steps {STEPS}"))[0].type

    @F.arrow_udf(STEPS)
    def write(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for found in batches:
            yield pa.array([steps(*own) for own in zip(*(x.to_pylist() for x in found))], kind)

    return write(*blocks)


def _symbols(rows: DataFrame) -> DataFrame:
    """(conv_id, at, symbol) for numbered turns."""
    said = rows.withColumn("said", F.sha2(F.col("text").cast("binary"), 256))
    firsts = said.groupBy("conv_id", "role", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 2).when(F.col("is_first").isNull(), 3)
             .when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 0).otherwise(1))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    return rows.join(firsts, "at", "left").select("conv_id", "at", (role * 4 + fault).alias("symbol"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of turns(conv_id, turn, role, text) regular, a row for each, in order of `place`.

    Returns conv_id, place, edit (K keep, R another role, D delete, I insert), cost, the turn as it was (turn, role,
    text), its first fault, whether it is irregular (its role can't follow that of the turn before), and new_role, null
    if it is deleted. Faults are blank (no text but white space), duplicate (role and text stood earlier in the
    conversation) and truncated (the text doesn't end with . ! or ?); blank and duplicate turns are always deleted.
    Inserted turns had no turn and role, and their text is empty. Of equally cheap repairs the first by the edits'
    letters is taken.

    Turns are taken by `turn`, null first, and equal ones by role and text. A null role or text counts as one space.
    Repeated rows are turns of their own, turns without a conv_id are one conversation, further columns are ignored,
    and an empty table gives no edits.
    """
    known = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    keys = {"begins": F.left("text", F.lit(64)), "said": F.xxhash64("text"), "copy": F.monotonically_increasing_id()}
    order = ["conv_id", "turn", "role", *keys]  # `copy` lets many equal turns go to several tasks
    rows = (known.withColumns(keys).repartitionByRange(*order).sortWithinPartitions(*order).drop(*keys)
            .withColumn("at", F.monotonically_increasing_id()).checkpoint())

    # Numbers follow each other within a task, so a block's turns are those from its first number on.
    blocks = (_symbols(rows).groupBy("conv_id", F.expr(f"at div {BLOCK}").alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "symbol"))).alias("own"))
              .select("conv_id", "block", F.col("own")[0]["at"].alias("first"), F.col("own.symbol").alias("symbols"))
              .withColumn("costs", _condensed("symbols")).checkpoint())
    chained = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs", F.element_at("symbols", -1).alias("end")))).alias("all"))
    behind = (chained.withColumn("after", _costs_after(F.col("all.costs")))
              .select("conv_id", "all", F.posexplode("after").alias("i", "after"))
              .select(F.struct("conv_id", F.col("all")[F.col("i")]["block"].alias("block")).alias("key"), "after",
                      (F.col("i") == F.size("all") - 1).alias("last"), F.get(F.col("all.end"), F.col("i") - 1).alias("before")))
    key = F.struct("conv_id", "block")
    chosen = (blocks.join(behind, key == behind["key"]).withColumn("choices", _choices("symbols", "after", "last"))
              .select("conv_id", "block", "first", "symbols", "before", "choices").checkpoint())

    # The state in which a block begins follows from the blocks before it.
    walks = chosen.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", F.col("choices.state").alias("to")))).alias("all"))
    state = F.aggregate(F.slice("all", F.lit(1), F.col("i")), F.lit(START), lambda state, block: F.get(block["to"], state))
    begins = (walks.select("conv_id", "all", F.posexplode("all").alias("i", "own"))
              .select(F.struct("conv_id", "own.block").alias("key"), state.alias("state")))
    steps = (chosen.join(begins, key == begins["key"])
             .withColumn("steps", _steps(["first", "symbols", "before", "state", F.get("choices", F.col("state"))["edits"]]))
             .select("conv_id", "block", F.posexplode("steps").alias("step", "own"))
             .select(F.col("conv_id").alias("of"), F.struct("block", "step").alias("place"), "own.*"))
    return (steps.join(rows, "at", "left")
            .select(F.col("of").alias("conv_id"), "place", "edit", "cost", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "fault", "irregular",
                    F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("becomes")).alias("new_role")))

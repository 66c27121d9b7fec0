"""Repair the turn structure of conversations with the fewest edits.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last. Turns may be kept, given another role, deleted
or inserted, each at a cost, and the cheapest edits are found by dynamic
programming over the four states that a sound beginning can be in. Equal
neighbouring turns (same role, same fault) share one min-plus transition, so a
stretch of them is crossed with cached powers of it, and only its ends are kept
while costs run from the last turn to the first. The edits are then read off
from front to back, where a stretch is halved until single turns are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
BLANKS = " \t\n\r\x0b\x0c"
NEVER = 1 << 40

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEPT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it costs to end well from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def edits(symbol: tuple[str, str], state: int) -> Iterator[tuple[str, int, int]]:
    """The edits (initial, cost, next state) that use up a turn, by initial. ``symbol`` has the role's initial and the fault."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        more = CUT_SHORT if fault == "truncated" else 0
        if (role, state) in KEPT:
            yield "K", more, KEPT[role, state]
        yield "R", REROLE + more, FOLLOWS[state]


@lru_cache(maxsize=1 << 12)
def power(symbol: tuple[str, str], k: int) -> tuple[Costs, ...]:
    """What it costs to get from each state to each other over 2**k equal turns."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    out = [[NEVER] * 4 for _ in STATES]
    for a in STATES:
        at, spent = a, 0
        for _ in range(4):
            for _, cost, b in edits(symbol, at):
                out[a][b] = min(out[a][b], spent + cost)
            at, spent = FOLLOWS[at], spent + INSERT
    return tuple(map(tuple, out))


def before(symbol: tuple[str, str], length: int, after: Costs) -> Costs:
    """The cost to the end from each state before ``length`` equal turns, given the costs after them."""
    k = 0
    while length:
        if length & 1:
            step = power(symbol, k)
            after = tuple(min(step[a][b] + after[b] for b in STATES) for a in STATES)
        length, k = length >> 1, k + 1
    return after


def unroll(symbol: tuple[str, str], length: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """The cheapest edits of equal turns as (initial, state reached), of equally cheap ones the first in the alphabet."""
    todo = [(length, after)]
    while todo:
        length, after = todo.pop()
        if length > 1:
            half = length // 2
            todo += [(half, after), (length - half, before(symbol, half, after))]
            continue
        now = before(symbol, 1, after)
        while True:
            choices = [(*e, after) for e in edits(symbol, state)] + [("I", INSERT, FOLLOWS[state], now)]
            edit, state = min((e, to) for e, cost, to, then in choices if cost + then[to] == now[state])
            yield edit, state
            if edit != "I":
                break


@lru_cache(maxsize=1 << 14)
def _short_plan(symbols: tuple[tuple[str, str], ...]) -> tuple[int, list[tuple[str, int]]]:
    return plan(symbols)


def plan(symbols: tuple[tuple[str, str], ...]) -> tuple[int, list[tuple[str, int]]]:
    """The least cost of a sound conversation, and its edits."""
    runs = [(symbol, len(list(some))) for symbol, some in groupby(symbols)]
    costs = [AT_END]
    for symbol, length in reversed(runs):
        costs.append(before(symbol, length, costs[-1]))
    state, out = EMPTY, []
    for (symbol, length), after in zip(runs, costs[-2::-1]):
        for edit in unroll(symbol, length, state, after):
            out.append(edit)
            state = edit[1]
    while AT_END[state]:
        state = FOLLOWS[state]
        out.append(("I", state))
    return costs[-1][EMPTY], out


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(BLANKS)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def repaired(turns: list[tuple[str, str]]) -> dict:
    """The faults, the edits and the sound turns of one conversation."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    symbols = tuple((i if i in ("s", "u", "a") else "", f) for i, f in zip(initials, found))
    cost, steps = (_short_plan if len(symbols) <= 16 else plan)(symbols)
    source, left = iter(turns), []
    for edit, state in steps:
        role, text = (ROLES[state], "") if edit == "I" else next(source)
        if edit != "D":
            left.append({"role": ROLES[state] if edit == "R" else role, "text": text})
    return {"blank": found.count("blank"), "duplicate": found.count("duplicate"), "truncated": found.count("truncated"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": "".join(e for e, _ in steps), "turns": left}


TURNS = T.ArrayType(T.StructType().add("role", T.StringType()).add("text", T.StringType()))
RESULT = T.StructType([*(T.StructField(n, T.LongType()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")),
                       T.StructField("audit", T.StringType()), T.StructField("turns", TURNS)])


@F.arrow_udf(RESULT)
def _repair(conversations: pa.Array) -> pa.Array:
    return pa.array([repaired([(t["role"], t["text"]) for t in turns.as_py()]) for turns in conversations], to_arrow_type(RESULT))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and ``audit`` of the cheapest repair, and the sound ``turns``.

    ``turns`` are read by number, nulls first, then role and text. ``gaps`` counts the
    numbers missing between the first and the last. ``illegal`` counts
    neighbours whose roles can't follow each other. ``audit`` has D, I, K or R for each turn deleted, inserted, kept
    or given another role. Null roles and texts count as empty, a null conversation as one of its own. A conversation is
    one row of the result, so one task holds it as a whole.
    """
    number = F.col(turn)
    whole = turns.groupBy(F.col(conversation).alias("conv_id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct(number.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                                             F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))
    return whole.withColumn("repair", _repair.asNondeterministic()("turns")).select("conv_id", "gaps", "repair.*")

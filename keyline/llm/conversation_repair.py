"""Repair of conversations whose turns were lost, emptied, repeated or cut off.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation. The cheapest edits to get there are found in steps:

1. Each turn becomes a symbol of its role and fault. Turns are sorted over all tasks,
   and each task collapses equal neighbours to runs, so one conversation may be spread
   over many tasks and only its runs meet.
2. The cost of what is still to come is carried back over the runs. A run is crossed in
   one go, by cached binary powers of its symbol's min-plus transition.
3. The choices are unrolled from the first run on and kept as a string, the audit.

The texts take no part in this. They are shuffled once, to apply the audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import shuffle_partitions, written

SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)  # a symbol is 4 * role + fault
DELETE, REROLE, INSERT, LEFT_TRUNCATED = 2, 1, 5, 5

# States: nothing yet, last turn by system, by user, by assistant.
NEXT = (2, 2, 3, 2)  # the state after one more user or assistant turn, whichever is due
AT_END = (0, 2 * INSERT, INSERT, 0)
# A conversation has one row of edits; its turns are joined to the marks of repeats in so many parts.
PARTS = 16
HEAD_CHARS = 32


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's letter, its cost and the state after it."""
    role, fault = divmod(symbol, 4)
    moves = [("D", DELETE, state)]
    if fault in (FINE, TRUNCATED):
        stays = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if role == SYSTEM and state == 0:
            moves.append(("K", stays, 1))
        elif role == NEXT[state] - 1:
            moves.append(("K", stays, NEXT[state]))
        moves.append(("R", REROLE + stays, NEXT[state]))
    return moves


Costs = tuple[float, ...]


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> tuple[Costs, ...]:
    """Least costs from state to state over ``2**k`` turns of one symbol, insertions before them included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][to] for m in range(4)) for to in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state = [inf] * 4, start
        for inserted in range(3):
            for _, cost, to in _moves(symbol, state):
                row[to] = min(row[to], inserted * INSERT + cost)
            state = NEXT[state]
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(maxsize=1 << 16)
def _before(symbol: int, n: int, after: Costs) -> Costs:
    """The cost of the rest from each state, ahead of ``n`` turns of ``symbol`` that ``after`` follows."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after)) for row in _power(symbol, k))
    return after


def _relative(costs: Costs) -> Costs:
    """Costs less their minimum. Few different ones exist, so the caches stay small."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=1 << 12)
def _unroll(symbol: int, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of ``2**k`` turns of ``symbol`` and the state after them; ties go to the first letter in ASCII."""
    if k:
        first, middle = _unroll(symbol, k - 1, state, _relative(_before(symbol, 1 << (k - 1), after)))
        second, last = _unroll(symbol, k - 1, middle, after)
        return first + second, last
    before, letters = _before(symbol, 1, after), ""
    while True:
        ways = [(letter, cost + after[to], to) for letter, cost, to in _moves(symbol, state)]
        ways.append(("I", INSERT + before[NEXT[state]], NEXT[state]))
        letter, _, state = min(way for way in ways if way[1] == before[state])
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """The least cost of repairing a conversation given as (symbol, turns), and its edits.

    One letter an edit: Keep, Rerole, Delete, Insert. Of equally cheap edits the
    string that is least in ASCII wins.
    """
    total, after, rests = 0, AT_END, []
    for symbol, n in reversed(runs):
        rests.append(after)
        costs = _before(symbol, n, after)
        total, after = total + min(costs), _relative(costs)
    letters, state, cost = [], 0, total + after[0]
    for (symbol, left), after in zip(runs, reversed(rests)):
        for k in reversed(range(left.bit_length())):
            if left >> k & 1:
                left -= 1 << k
                part, state = _unroll(symbol, k, state, _relative(_before(symbol, left, after)))
                letters.append(part)
    return int(cost), "".join(letters) + "I" * (AT_END[state] // INSERT)


def _place() -> list[Column]:
    """Order within a conversation. Turns of equal number go by role and text."""
    return [F.col("turn"), F.col("role"), F.col("head"), F.col("digest")]


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with their text's first characters and digest, to sort and compare them by."""
    given = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), given("role").alias("role"), given("text").alias("text"))
    return turns.select("*", F.substring("text", 1, HEAD_CHARS).alias("head"), F.md5("text").alias("digest"))


def _symbols(turns: DataFrame) -> DataFrame:
    """A row for each different turn: its ``symbol``, its ``copies``, and whether an earlier turn ``repeats`` it."""
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    symbol = (4 * role + fault).cast("int").alias("symbol")
    keys = ["conv_id", "turn", "role", "head", "digest", "symbol"]
    different = written(turns.select(*keys[:-1], symbol).groupBy(*keys).agg(F.count("*").alias("copies")), "turn-symbols")
    same = ["conv_id_", "role_", "digest_", "part_"]
    # Nulls come first in a struct's order, as they do among the turns.
    firsts = (
        different.groupBy(*[F.col(c[:-1]).alias(c) for c in same[:3]])
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns"))
        .filter("turns > 1")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part_"))
    )
    split = different.withColumn("part", F.pmod(F.xxhash64("turn"), F.lit(PARTS)).cast("int"))
    met = [F.col(c[:-1]).eqNullSafe(F.col(c)) for c in same]
    return split.join(firsts, met, "left").select(*keys, "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeats"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to runs of equal symbols, a row for each conversation in a batch."""
    task = TaskContext.get().partitionId()
    names = ["conv_id", "task", "batch", "symbols", "lengths", "first_turn", "last_turn", "turns"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        conv, turn = batch.column(0), batch.column(1)
        ids, missing = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
        opens = np.r_[True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]
        symbol, copies, repeats = batch.column(2).to_numpy(), batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
        again = np.where(symbol % 4 == BLANK, symbol, symbol // 4 * 4 + DUPLICATE)
        # Each row gives the first copy of a turn and the others behind it.
        symbols = np.stack([np.where(repeats, again, symbol), again], 1).ravel().astype(np.uint8)
        lengths = np.stack([np.ones_like(copies), copies - 1], 1).ravel()
        owner = np.repeat(np.cumsum(opens) - 1, 2)
        symbols, owner, lengths = symbols[lengths > 0], owner[lengths > 0], lengths[lengths > 0]
        starts = np.flatnonzero(np.r_[True, (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])])
        symbols, owner, lengths = symbols[starts], owner[starts], np.add.reduceat(lengths, starts)
        rows = np.r_[np.flatnonzero(opens), len(ids)]
        runs = np.searchsorted(owner, np.arange(len(rows)))
        out = []
        for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
            numbers = turn.slice(a, b - a).drop_null().to_numpy()
            ends = (int(numbers[0]), int(numbers[-1]), 1 + int(np.count_nonzero(np.diff(numbers)))) if len(numbers) else (None, None, 0)
            part = slice(runs[i], runs[i + 1])
            out.append((conv[a].as_py(), task, number, symbols[part].tobytes(), lengths[part].astype("<i8").tobytes(), *ends))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _judge(parts: Iterable[dict]) -> tuple:
    """Gaps, faults, cost and audit of a conversation given in parts."""
    runs, last, numbers, distinct = [], None, [], 0
    for part in parts:
        runs += zip(part["symbols"], np.frombuffer(part["lengths"], "<i8").tolist())
        if part["turns"]:
            distinct += part["turns"] - (part["first_turn"] == last)
            last = part["last_turn"]
            numbers += [part["first_turn"], last]
    gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
    faults = [sum(n for symbol, n in runs if symbol % 4 == fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    illegal = sum(n - 1 for _, n in runs) + sum((a // 4, b // 4) not in legal for (a, _), (b, _) in zip(runs, runs[1:]))
    return (gaps, *faults, illegal, *cheapest_edits(runs))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    rows = (row for batch in batches for row in batch.to_pylist())
    judged = ((conv_id, *_judge(parts)) for conv_id, parts in groupby(rows, lambda row: row["conv_id"]))
    yield from _in_batches(judged, names, [*[pa.int64()] * 7, pa.string()])


def _in_batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of about 4 MB of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def judge_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``conversations`` has a row per turn: ``conv_id, turn, role, text``; other columns
    are ignored. Turns go by number, null first, then by role and text. A turn's first
    fault counts: blank, a duplicate of an earlier turn's role and text, or truncated
    (it does not end in ``.``, ``!`` or ``?``). A null role or text is read as a space.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the
    last; the faults ``blank``, ``duplicate`` and ``truncated``; ``illegal``, neighbours
    whose roles may not follow each other; and ``cost`` and ``audit`` as
    ``cheapest_edits`` gives them. Rows without ``conv_id`` are one conversation. An
    empty table gives an empty result.
    """
    symbols = _symbols(_turns(conversations))
    partitions = shuffle_partitions(conversations.sparkSession)
    ordered = symbols.repartitionByRange(partitions, "conv_id", *_place()).sortWithinPartitions("conv_id", *_place())
    runs = ordered.select("conv_id", "turn", "symbol", "copies", "repeats").mapInArrow(
        _collapse, "conv_id bigint, task int, batch int, symbols binary, lengths binary, first_turn bigint, last_turn bigint, turns bigint"
    )
    together = runs.repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "task", "batch")
    return together.mapInArrow(_report, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply each audit, which comes first in its conversation, to the turns behind it."""
    audit, at, last, conv_id = "", 0, "", None

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at : at + 1] == "I":
            at, last = at + 1, "assistant" if last[:1] == "u" else "user"
            yield conv_id, "I", last, ""

    for row_id, is_turn, role, text in rows:
        if not is_turn:
            yield from inserted()
            audit, at, last, conv_id = text, 0, "", row_id
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            yield conv_id, edit, last, text
    yield from inserted()


def apply_repairs(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, edit, role, text``, by ``judge_conversations`` of the same rows.

    All turns of a conversation come from one task, one after the other in their new
    order; they stream through it and are never held together. Conversations of which
    nothing stays have no rows.
    """
    turns = _turns(conversations).select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "head", "digest", "text")
    audits = judged.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    both = turns.unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition(shuffle_partitions(conversations.sparkSession), "conv_id").sortWithinPartitions("conv_id", "is_turn", *_place())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _in_batches(_edited(rows), ["conv_id", "edit", "role", "text"], [pa.int64(), pa.string(), pa.string(), pa.string()])

    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(repair, "conv_id bigint, edit string, role string, text string")

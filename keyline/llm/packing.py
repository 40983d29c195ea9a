"""Packing of documents into training sequences with little room left over.

Documents are cut where they exceed a sequence, and the number of pieces of each
length is counted. The plan is made from these counts, of which there is one per
length, whatever the size of the corpus:

1. Large lengths are sorted and dealt into groups of equal size; each group
   counts as its longest length (linear grouping).
2. With the few sizes left, the fullest combination that holds the largest open
   size is used as often as its groups allow.
3. The groups' actual pieces take their places, which frees some room.
4. Small pieces, longest first, go where they leave the least room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import written
from keyline.llm.word_tokens import encoder, read_model

GROUPS = 1024
RANK_BITS = 44


def _fullest(sizes: list[int], open_: list[int], capacity: int) -> Counter:
    """Groups whose sizes fill ``capacity`` best; the largest open size is among them."""
    first = max((g for g in range(len(sizes)) if open_[g]), key=lambda g: sizes[g])
    room, mask = capacity - sizes[first], (1 << (capacity - sizes[first] + 1)) - 1
    items = [g for g in reversed(range(len(sizes))) for _ in range(min(open_[g] - (g == first), room // sizes[g]))]
    sums = [1]  # bit s of an entry: the items so far can fill s
    for g in items:
        sums.append(sums[-1] | (sums[-1] << sizes[g]) & mask)
    left, chosen = sums[-1].bit_length() - 1, Counter([first])
    for i in reversed(range(len(items))):
        if not sums[i] >> left & 1:
            chosen[items[i]] += 1
            left -= sizes[items[i]]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows of intervals.

    Columns: length, first rank among the pieces of that length, pieces per
    sequence, first sequence, offset there. Sorted by length and rank.
    """
    small, places, rooms, sequences = capacity // 8, [], [], 0
    lengths = sorted(n for n in counts if n > small)
    ends = np.cumsum([counts[n] for n in lengths], dtype=np.int64)
    total = int(ends[-1]) if lengths else 0
    cuts = sorted({total * g // GROUPS for g in range(GROUPS + 1)})
    at, sizes = cuts[:-1], [lengths[int(np.searchsorted(ends, cut, "left"))] for cut in cuts[1:]]
    open_ = [b - a for a, b in zip(cuts, cuts[1:])]
    while any(open_):
        chosen = _fullest(sizes, open_, capacity)
        left = times = min(open_[g] // n for g, n in chosen.items())
        slots = []
        for g, n in chosen.items():
            slots += [at[g] + i * times for i in range(n)]
            at[g] += n * times
            open_[g] -= n * times
        while left:
            kinds = [int(np.searchsorted(ends, slot, "right")) for slot in slots]
            same = min(left, *(int(ends[k]) - slot for k, slot in zip(kinds, slots)))
            offset = 0
            for k, slot in zip(kinds, slots):
                places.append((lengths[k], slot - int(ends[k]) + counts[lengths[k]], 1, sequences, offset))
                offset += lengths[k]
            rooms.append((capacity - offset, sequences, same))
            slots, left, sequences = [slot + same for slot in slots], left - same, sequences + same
    rooms.sort()
    for length in sorted((n for n in counts if n <= small), reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(rooms, (length,))
            if i == len(rooms):
                new = -(-left // (capacity // length))
                rooms.append((capacity, sequences, new))
                sequences += new
            room, first, n = rooms.pop(i)
            each = min(room // length, left)
            used = min(n, left // each)
            places.append((length, rank, each, first, capacity - room))
            insort(rooms, (room - each * length, first, used))
            if used < n:
                insort(rooms, (room, first + used, n - used))
            rank, left = rank + each * used, left - each * used
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, model: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' ids in pieces, each numbered (``nth``) among the pieces of its length in its task."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(model), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, part, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[]] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, task int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` ids.

    Returns a row per piece: ``doc_id, piece, start, length, ids, ids_crc32,
    sequence_id, offset``. ``end_id`` follows each document; a null or empty text
    has only that. Repeated rows are all packed; an empty table gives an empty
    result. Other columns are ignored.
    """
    pieces = written(cut_pieces(docs, read_model(tokenizer), capacity, end_id), "pieces")
    counts = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    # A row per length, so at most ``capacity`` rows.
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << RANK_BITS) + rank, "right") - 1].T
        step, nth = np.divmod(rank - first, each)
        return pd.DataFrame({"sequence_id": sequence + step, "offset": offset + nth * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")

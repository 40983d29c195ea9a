"""Removal of passages that an earlier document has, byte for byte.

Every 50-byte string holds an anchor, the 16-byte gram of smallest hash in it, and
equal strings hold equal anchors. Only anchors found in several documents can belong
to a repeat, so only the strings that have them are sorted, by bucket-pointer refinement:
strings start in buckets by their first 16 bytes, the buckets are refined by the
bucket numbers at later offsets to 32 bytes, and those numbers are used again to
refine to 50.

A passage may stand in most documents, each time between other text. The strings of an
anchor with many rows are therefore dealt one by one: a string goes by its own hash,
and its smallest document comes first. Of equal strings that a task meets, only those
of the smallest document are dealt: the others are repeats already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import shuffle_partitions, written

GRAM = 16
LENGTH = 50
STARTS = LENGTH - GRAM + 1  # strings that hold a given gram
BEFORE = STARTS - 1
AROUND = BEFORE + LENGTH
FILTER_BLOCK_BITS = 32768
MAX_FILTER_BLOCKS = 8192  # 32 MB; a fuller filter lets more unshared anchors through, with the same result
KEY_BITS = 42  # of an anchor's hash, enough to find the shared ones; a few others let through give the same result
LISTED_BITS = 32  # of these are listed; the others name the bucket that lists them
LISTED_ANCHORS = 1 << 20  # of a task at a time
COMMON_FILTER_BITS = 1024  # for each common anchor; others let through are only dealt by string too
COMMON_ROWS = 2000  # an anchor with more rows is common
SORTED_ROWS = 20_000
ROWS_OF_TASK = 500_000  # sorted by one task, some 80 MB
MET_STRINGS = 1 << 20  # strings of common anchors that a task compares at a time, about 40 MB
LAST = 2**63 - 1


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each offset along the last axis."""
    words = text.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[..., :-width] | words[..., width:] << np.uint64(8 * width)
    x = words[..., :-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[..., 8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (size - width)], values[size - width :])


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each gram, and the smallest hash in each 50-byte string."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    return hashes, _sliding(hashes, STARTS, np.minimum)


def _anchors(hashes: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """Offset of each gram that is the smallest of a 50-byte string."""
    return np.flatnonzero(_sliding(np.pad(smallest, BEFORE), STARTS, np.maximum) == hashes) if len(hashes) else np.empty(0, np.int64)


def _string_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the 50-byte string at each offset, from the hashes of four grams that cover it."""
    x = hashes[at]
    for offset in (GRAM, 2 * GRAM, LENGTH - GRAM):
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[at + offset]
    return x


def _filter(grams: DataFrame, bits_each: int) -> np.ndarray:
    """Bits of the given anchors."""
    blocks = max(1, min(grams.count() * bits_each // FILTER_BLOCK_BITS, MAX_FILTER_BLOCKS))
    bit = F.pmod("gram", F.lit(blocks * FILTER_BLOCK_BITS))
    filled = grams.groupBy(F.floor(bit / FILTER_BLOCK_BITS).cast("int").alias("block")).agg(F.bitmap_construct_agg(bit % FILTER_BLOCK_BITS).alias("bits"))
    bits = np.zeros((blocks, FILTER_BLOCK_BITS // 8), np.uint8)
    for row in filled.toLocalIterator():  # MAX_FILTER_BLOCKS rows at most
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _keys(grams: np.ndarray) -> np.ndarray:
    """The part of each hash by which anchors are counted."""
    return (grams & np.uint64((1 << KEY_BITS) - 1)).view(np.int64)


def _has(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = _keys(grams) % (8 * len(bits))
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def _listed(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The anchors of some documents, given each one's different ``_keys`` with their number of places.

    Each bucket lists its anchors as packed 32-bit integers, and their places. An anchor
    of several documents is listed twice, the second time without places.
    """
    key, n = (np.concatenate(x) for x in zip(*counted))
    order = np.argsort(key)
    key, n, new = key[order], n[order], _new_keys(key[order])
    places = np.zeros(len(key), "<u4")
    places[new] = np.add.reduceat(n, np.flatnonzero(new))
    kept = new | np.r_[False, new[:-1]]
    key, places = key[kept], places[kept]
    buckets = np.arange((1 << KEY_BITS - LISTED_BITS) + 1)
    ends = pa.py_buffer((4 * np.searchsorted(key, buckets << LISTED_BITS)).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(buckets) - 1, [None, ends, pa.py_buffer(x)]) for x in (key.astype("<u4"), places)]
    rows = pa.RecordBatch.from_arrays([pa.array(buckets[:-1]), *packed], ["bucket", "anchors", "places"])
    return rows.filter(pc.greater(pc.binary_length(packed[0]), 0))


def _shared_anchors(rows: DataFrame) -> DataFrame:
    """``gram`` (its ``_keys``) and ``n``, the number of places, of the anchors that two documents or more have."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                hashes, smallest = _grams(text.as_py())
                if len(hashes):
                    counted.append(np.unique(_keys(hashes[_anchors(hashes, smallest)]), return_counts=True))
                    size += len(counted[-1][0])
                if size >= LISTED_ANCHORS:
                    yield _listed(counted)
                    counted, size = [], 0
        if counted:
            yield _listed(counted)

    def shared(lists: pa.Table) -> pa.Table:
        key, places = (np.frombuffer(b"".join(lists.column(c).to_pylist()), "<u4") for c in ("anchors", "places"))
        order = np.argsort(key)
        key, places = key[order], places[order].astype(np.int64)
        first = np.flatnonzero(_new_keys(key))
        several = np.diff(np.r_[first, len(key)]) > 1
        grams = key[first[several]].astype(np.int64) | lists.column("bucket")[0].as_py() << LISTED_BITS
        return pa.table({"gram": grams, "n": np.add.reduceat(places, first)[several]})

    lists = rows.select("text").mapInArrow(listed, "bucket bigint, anchors binary, places binary")
    return written(lists.groupBy("bucket").applyInArrow(shared, "gram bigint, n bigint"), "shared-anchors")


def _refine(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """New bucket numbers for strings by their own bucket and the one at a later offset."""
    pairs = buckets.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (later.astype(np.uint64) ^ later.astype(np.uint64) >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape)


def earlier_strings(around: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the 35 strings around each anchor also start in a smaller document.

    Only those from ``first`` to ``last`` are compared.
    """
    start = np.arange(STARTS)
    compared = (start >= first[:, None]) & (start <= last[:, None])
    by_16 = gram_hashes(around)
    ends = np.pad(compared, ((0, 0), (0, LENGTH - 32)))  # a string of 50 is two of 32, the later one from offset 18
    ends[:, LENGTH - 32 :] |= compared
    by_32 = np.zeros(ends.shape, np.int64)
    by_32[ends] = _refine(by_16[:, :-GRAM][ends], by_16[:, GRAM:][ends])
    by_50 = _refine(by_32[:, :STARTS][compared], by_32[:, LENGTH - 32 :][compared])
    smallest, each = np.full(len(by_50), LAST), np.broadcast_to(docs[:, None], compared.shape)[compared]
    np.minimum.at(smallest, by_50, each)
    found = np.zeros(compared.shape, bool)
    found[compared] = smallest[by_50] < each
    return found


def _new_keys(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)][: len(columns[0])]


def _settle(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows of ``gram``, ``string``, ``doc``, ``digest``, ``at`` into those of each string's smallest document and runs of the others.

    A run has ``doc``, ``digest`` and its first and last string.
    """
    gram, string, doc, _, _ = strings = strings[:, np.lexsort((strings[2], strings[1], strings[0]))]
    new = _new_keys(gram, string)
    later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    runs = strings[2:, later]
    doc, digest, at = runs = runs[:, np.lexsort(runs[::-1])]
    begins = _new_keys(doc, digest)
    begins[1:] |= at[1:] > at[:-1] + LENGTH
    first = np.flatnonzero(begins)
    return strings[:, ~later], np.stack([doc[first], digest[first], at[first], at[np.r_[first[1:], len(at)][: len(first)] - 1]])


def rows_to_compare(rows: DataFrame) -> DataFrame:
    """What must meet to find the repeats in ``rows`` (``doc``, ``text``, ``digest``): all of one ``gram`` and ``string``.

    A row stands for the strings from ``at - BEFORE + first`` to ``at - BEFORE + last``
    of its document. They are the strings that have an anchor, with ``around`` as their
    bytes, or one ``string`` of a common anchor. With neither they are repeats already, and ``gram`` is only the document.
    """
    names = ["gram", "string", "doc", "digest", "at", "first", "last", "around"]
    anchors = _shared_anchors(rows)
    filters = rows.sparkSession.sparkContext.broadcast((_filter(anchors, 32), _filter(anchors.filter(F.col("n") > COMMON_ROWS), COMMON_FILTER_BITS)))

    def dealt(strings: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        (gram, string, doc, digest, at), (run_doc, run_digest, begin, end) = _settle(np.concatenate(strings, axis=1))
        for gram, string, doc, digest, at, last in (
            (gram, pa.array(string), doc, digest, at, np.full(len(at), BEFORE)),
            (run_doc, pa.nulls(len(begin), pa.int64()), run_doc, run_digest, begin, end - begin + BEFORE),
        ):
            columns = [gram, string, doc, digest, at, np.full(len(at), BEFORE), last, pa.nulls(len(at), pa.binary())]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (shared, common), strings, n_strings = filters.value, [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, columns = batch.slice(start, 500), [[] for _ in names]
                for doc, text, digest in zip(*(c.to_pylist() for c in part.columns)):
                    hashes, smallest = _grams(text)
                    at = _anchors(hashes, smallest)
                    at = at[_has(shared, hashes[at])]
                    often = _has(common, hashes[at])
                    if often.any():
                        own = np.flatnonzero(_has(common, smallest))
                        own = own[_has(shared, smallest[own])]
                        strings.append(np.stack([smallest[own].view(np.int64), _string_hashes(hashes, own).view(np.int64), np.full(len(own), doc), np.full(len(own), digest), own]))
                        n_strings += len(own)
                        if n_strings >= MET_STRINGS:
                            yield from dealt(strings)
                            strings, n_strings = [], 0
                    at = at[~often]
                    own = np.pad(smallest, BEFORE)[at[:, None] + np.arange(STARTS)] == hashes[at][:, None]
                    first, last = own.argmax(axis=1), BEFORE - own[:, ::-1].argmax(axis=1)
                    around = [text[i:j] for i, j in zip((at - BEFORE + first).tolist(), (at - BEFORE + last + LENGTH).tolist())]
                    for column, values in zip(columns, (hashes[at].view(np.int64), [None] * len(at), [doc] * len(at), [digest] * len(at), at, first, last, around)):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "around" else pa.int64()) for c, n in zip(columns, names)], names)
        if strings:
            yield from dealt(strings)

    tasks = max(shuffle_partitions(rows.sparkSession), ceil((anchors.agg(F.sum("n")).first()[0] or 0) / ROWS_OF_TASK))
    found = rows.select("doc", "text", "digest").mapInArrow(compared, "gram bigint, string bigint, doc bigint, digest bigint, at bigint, first bigint, last bigint, around binary")
    return found.repartition(tasks, "gram", "string")


def _spans(rows: DataFrame) -> DataFrame:
    """``doc``, ``digest``, ``begin``, ``end`` of the repeated bytes in ``rows``."""

    def spans(doc: np.ndarray, digest: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, digest, begin, end)], ["doc", "digest", "begin", "end"])

    def found(table: pd.DataFrame, known: int) -> pa.RecordBatch:
        doc, at, first, last = (table[c].to_numpy(np.int64) for c in ("doc", "at", "first", "last"))
        around, offset = np.zeros((len(table), AROUND), np.uint8), np.arange(AROUND)
        around[(offset >= first[:, None]) & (offset < last[:, None] + LENGTH)] = np.frombuffer(b"".join(table["around"]), np.uint8)
        hit = earlier_strings(around, doc, first, last)
        row = np.flatnonzero(hit.any(axis=1))
        row = row[row >= known]
        begin = at[row] - BEFORE + hit[row].argmax(axis=1)
        end = at[row] - hit[row, ::-1].argmax(axis=1) + LENGTH
        return spans(doc[row], table["digest"].to_numpy(np.int64)[row], begin, end)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, 0  # of an anchor that goes on, each different surrounding is held once
        string_before = np.empty((3, 0), np.int64)  # the string that goes on, with its smallest document
        for whole in batches:
            alone = pc.is_null(whole.column("around"))
            settled = whole.filter(pc.and_(alone, pc.is_null(whole.column("string"))))
            doc, digest, at, first, last = (settled.column(c).to_numpy() for c in ("doc", "digest", "at", "first", "last"))
            yield spans(doc, digest, at - BEFORE + first, at - BEFORE + last + LENGTH)
            strings = whole.filter(pc.is_valid(whole.column("string")))
            if strings.num_rows:
                gram, string, doc = np.concatenate([string_before, np.stack([strings.column(c).to_numpy() for c in ("gram", "string", "doc")])], axis=1)
                new = _new_keys(gram, string)
                smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
                hit = (doc > smallest)[string_before.shape[1] :]
                string_before = np.array([gram[-1:], string[-1:], smallest[-1:]])
                doc, digest, at = (strings.column(c).to_numpy()[hit] for c in ("doc", "digest", "at"))
                yield spans(doc, digest, at, at + LENGTH)
            batch = whole.filter(pc.is_valid(whole.column("around")))
            for start in range(0, batch.num_rows, SORTED_ROWS):
                part = batch.slice(start, SORTED_ROWS).to_pandas()
                table = pd.concat([held, part], ignore_index=True) if held is not None else part
                yield found(table, known)
                held = table[table["gram"] == table["gram"].iloc[-1]].drop_duplicates(["around", "first", "last"])
                known = len(held)

    return rows_to_compare(rows).sortWithinPartitions("gram", "string", "doc").mapInArrow(repeated, "doc bigint, digest bigint, begin bigint, end bigint")


def _widened(text: bytes, begin: int, end: int) -> tuple[int, int]:
    """The span with all of the UTF-8 characters that it cuts."""
    while 0 < begin < len(text) and text[begin] & 0xC0 == 0x80:
        begin -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return begin, end


def remove_repeats(docs: DataFrame, whole_characters: bool = False, name: str = "repeats") -> DataFrame:
    """Find the bytes of each document covered by a 50-byte string of a smaller ``doc_id``.

    Returns ``docs`` plus the struct ``name``: ``kept`` (the other bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed). It replaces a column of
    that name. All is judged on the input. With ``whole_characters``, a character that is repeated in part is removed
    as a whole, so ``kept`` is text again. A null text counts as empty, a null ``doc_id`` as the largest; rows of equal
    ``doc_id`` do not affect each other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = {"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "__digest": F.xxhash64(text)}
    rows = docs.select(keys["__doc"].alias("doc"), text.cast("binary").alias("text"), keys["__digest"].alias("digest"))
    # As many spans as the document has bytes, at most.
    spans = _spans(rows).repartition("doc", "digest").distinct().groupBy(F.col("doc").alias("__doc"), F.col("digest").alias("__digest"))
    of_doc = written(spans.agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("__spans")), "repeated-spans")

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, begin, end in zip(texts, begins, ends):
            kept, at, runs = [], 0, 0
            for b, e in zip(begin, end) if begin is not None else ():
                if whole_characters:
                    b, e = _widened(text, b, e)
                if b > at or not runs:
                    kept.append(text[at:b])
                    runs += 1
                at = max(at, e)
            left = b"".join([*kept, text[at:]])
            out.append((left, len(text), len(text) - len(left), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.withColumns(keys).join(of_doc, ["__doc", "__digest"], "left")
    found = cut(text.cast("binary"), F.col("__spans.begin"), F.col("__spans.end")).alias(name)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c != name], found)

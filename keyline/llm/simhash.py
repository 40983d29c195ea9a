"""Near-duplicates by SimHash fingerprints, compared in bit slices.

Different fingerprints are dealt into tables by every choice of three of six bit
ranges: two that differ in at most three bits agree on one such choice. In a table,
fingerprints of one bucket stand in blocks of 64, stored as bit planes: word ``j``
holds bit ``j`` of all 64. One fingerprint is compared with a block by one
operation per plane; carry-save counters add up the differing bits of all 64, and a
block is given up as soon as all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.common import written

SEED = 42
SPARE_RANGES = 3  # ranges that must agree, beside the ``max_bits`` that may differ
CHUNK = 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in over half the hashes of the text's word shingles; zero without words."""
    words = text.lower().split()
    shifted = [islice(words, i, None) for i in range(min(shingle_words, len(words)))]
    shingles, n, ones = map(b" ".join, zip(*shifted)), 0, np.zeros(64, np.int64)
    while len(hashes := np.fromiter((xxh64_intdigest(s, SEED) for s in islice(shingles, CHUNK)), np.uint64)):
        n += len(hashes)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(rows, "doc_id bigint, fingerprint bigint")


def near_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each two fingerprints of one bucket within ``radius`` bits; ``bucket`` is sorted."""
    n, blocks = len(prints), -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = prints
    planes = np.stack([np.packbits((padded >> np.uint64(j) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8") for j in range(64)])
    last = np.searchsorted(bucket, bucket, "right") - 1
    # A counter of this width, started so that it overflows past the radius.
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    left, right = [], []
    rows, ahead = np.flatnonzero(last > np.arange(n)), 0
    while len(rows := rows[rows // 64 + ahead <= last[rows] // 64]):
        row, block = rows, rows // 64 + ahead
        over = np.zeros(len(row), np.uint64)
        counter = [np.full(len(row), ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
        for j in range(64):
            carry = planes[j][block] ^ (np.uint64(0) - (prints[row] >> np.uint64(j) & np.uint64(1)))
            for b in range(width):
                counter[b], carry = counter[b] ^ carry, counter[b] & carry
            over |= carry
            if j % 8 == 7:
                open_ = over != ALL
                row, block, over = row[open_], block[open_], over[open_]
                counter = [c[open_] for c in counter]
        which, bit = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = row[which], block[which] * 64 + bit
        real = (b > a) & (b <= last[a])
        left.append(a[real])
        right.append(b[real])
        ahead += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64),) * 2


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has each fingerprint once. Within a bucket each one is linked to
    the first that it reaches, so there is at most one link per row of a table.
    """
    ranges = np.array_split(np.arange(64), radius + SPARE_RANGES)
    masks = [sum(1 << int(bit) for r in chosen for bit in r) for chosen in combinations(ranges, SPARE_RANGES)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(masks)]))
    dealt = prints.select("fingerprint", tables.alias("t")).select("t.table", "t.key", "fingerprint")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            bucket = np.cumsum(np.r_[0, (np.diff(rows[:2]) != 0).any(axis=0)]) if rows.shape[1] else np.empty(0, np.int64)
            label = _spanning(rows.shape[1], *near_pairs(rows[2].view(np.uint64), bucket, radius))
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][label[linked]]), pa.array(rows[2][linked])], ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])], axis=1)
            if held.shape[1] >= CHUNK:  # all whole buckets; the last one may go on
                cut = int(np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))[-1:].sum()) + 1 if (held[:2] != held[:2, -1:]).any() else 0
                if cut:
                    yield found(np.ascontiguousarray(held[:, :cut]))
                    held = held[:, cut:]
        yield found(np.ascontiguousarray(held))

    return dealt.repartition("table", "key").sortWithinPartitions("table", "key").mapInArrow(compared, "a bigint, b bigint").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node of ``edges`` (``a``, ``b``) but the roots.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, which ends in stars after about log(n) rounds. Every
    round is written, so a lost executor costs one round at most.
    """

    def star(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        return pairs.join(lowest, "u")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = star(large)
        kept = small.select("u", F.col("low").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = written(kept.filter("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints differ in few bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` bits, for each
    input row. Null and empty texts have fingerprint zero and are linked like
    others. A null ``doc_id`` never names a group unless it is alone. An empty
    table gives an empty result; other columns are ignored.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    different = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    roots = connect(links(different.select("fingerprint"), max_bits))
    rooted = different.join(roots, different["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(groups, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")

"""Removal of lines that many documents share.

The first pass counts the documents of each long line by its hash. The frequent
lines are indexed by minimal perfect hash functions, one per shard: a line's index
points into arrays of fingerprints, document counts and keepers. In the second pass
each document probes these arrays where it lies; neither lines nor texts are joined.
A pass holds at most ``SHARDS_PER_PASS`` shards; more lines take more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from keyline.llm.common import written

SHARD_LINES = 500_000
SHARDS_PER_PASS = 16  # about 200 MB
NO_DOCUMENT = -(2**63)


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _hash(line: bytes, min_chars: int) -> bytes | None:
    key = line_key(line)
    return xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None


def _slot(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (hashes[:, 0] + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) ^ hashes[:, 1]
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n given hashes to 0 .. n-1, by levels of bits.

    A hash alone on its slot of a level sets that bit; the others go on to the
    next level. Its index is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = []
        total = 0
        for words in levels:
            ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self._before.append(total + ones - np.bitwise_count(words))
            total += int(ones[-1])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = -(-2 * len(hashes) // 64) * 64
            slots = _slot(hashes, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[slots]]
        return cls(levels)

    def index(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash; any number or -1 for one that was not given."""
        found, open_ = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (words, before) in enumerate(zip(self.levels, self._before)):
            slots = _slot(hashes[open_], level, 64 * len(words))
            word, bit = words[slots // 64], np.uint64(1) << (slots % 64).astype(np.uint64)
            hit = (word & bit) != 0
            found[open_[hit]] = (before[slots // 64] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            open_ = open_[~hit]
        return found


def frequent_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hash (``a``, ``b``), ``n_docs`` and ``keeper``, the largest ``doc_id``, of each frequent line."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{_hash(line, min_chars) for line in set(text.as_py().split(b"\n"))} - {None} for text in batch.column(1)]
            both = np.frombuffer(b"".join(h for lines in found for h in lines), "<i8").reshape(-1, 2)
            doc_ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(lines) for lines in found])
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(doc_ids, pa.int64())], ["a", "b", "doc_id"])

    lines = docs.select("doc_id", "text").mapInArrow(hashes, "a bigint, b bigint, doc_id bigint")
    return lines.groupBy("a", "b").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).filter(F.col("n_docs") >= min_docs)


def _index_shard(lines: pd.DataFrame) -> pd.DataFrame:
    hashes = lines[["a", "b"]].to_numpy(np.int64).view(np.uint64)
    function = PerfectHash.build(hashes)
    order = np.argsort(function.index(hashes))
    column = lambda name: lines[name].to_numpy(np.int64)[order].tobytes()
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "levels": [[level.tobytes() for level in function.levels]], "prints": [column("b")], "counts": [column("n_docs")], "keepers": [column("keeper")]})


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop long lines found in ``min_docs`` documents or more, except in the largest ``doc_id``.

    Lines count as equal by ``line_key``; keys under ``min_chars`` code points always
    stay. Returns ``doc_id``, ``text`` (the other lines), ``n_lines`` before dropping
    and ``n_dropped`` for each input row. A null or empty text is one empty line. Each
    row counts as a document; a null ``doc_id`` is the smallest. An empty table gives
    an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n_lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOCUMENT))
    rows = docs.select(known.alias("doc_id"), text.cast("binary").alias("text"), n_lines.alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    frequent = written(frequent_lines(rows, min_chars, min_docs), "frequent-lines")
    shards = frequent.count() // SHARD_LINES + 1
    sharded = frequent.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int"))
    index = written(sharded.groupBy("shard").applyInPandas(_index_shard, "shard int, levels array<binary>, prints binary, counts binary, keepers binary"), "line-index")

    def probe(arrays: list) -> DataFrame:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = [(r["shard"], PerfectHash([np.frombuffer(x, "<u8") for x in r["levels"]]), *(np.frombuffer(r[c], "<i8") for c in ("prints", "counts", "keepers"))) for r in shared.value]
            for batch in batches:
                texts = [text.as_py().split(b"\n") for text in batch.column("text")]
                long_lines = [(d, i, h) for d, lines in enumerate(texts) for i, line in enumerate(lines) if (h := _hash(line, min_chars))]
                hashes = np.frombuffer(b"".join(h for _, _, h in long_lines), "<u8").reshape(-1, 2)
                doc_ids = batch.column("doc_id").to_numpy()[np.array([d for d, _, _ in long_lines], np.int64)]
                dropped = np.zeros(len(texts), np.int64)
                for shard, function, prints, counts, keepers in tables:
                    own = np.flatnonzero(hashes[:, 0].view(np.int64) % shards == shard) if len(hashes) else np.empty(0, np.int64)
                    at = function.index(hashes[own])
                    same = (at >= 0) & (prints[at] == hashes[own, 1].view(np.int64)) & (counts[at] >= min_docs) & (keepers[at] != doc_ids[own])
                    for line in own[same]:
                        d, i, _ = long_lines[line]
                        texts[d][i] = None
                        dropped[d] += 1
                left = pa.array([b"\n".join(line for line in lines if line is not None) for lines in texts], pa.binary())
                n_dropped = pa.array(batch.column("n_dropped").to_numpy() + dropped)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), left, batch.column("n_lines"), n_dropped], ["doc_id", "text", "n_lines", "n_dropped"])

        shared = docs.sparkSession.sparkContext.broadcast(arrays)
        return rows.mapInArrow(kept, rows.schema)

    for first in range(0, shards, SHARDS_PER_PASS):
        rows = written(rows, "lines-left") if first else rows
        arrays = index.filter(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()
        rows = probe([r.asDict() for r in arrays])
    return rows.select(F.nullif("doc_id", F.lit(NO_DOCUMENT)).alias("doc_id"), F.col("text").cast("string").alias("text"), "n_lines", "n_dropped")

"""Token ids in compressed files that can be decoded in parallel.

A file set is a folder with two Parquet tables. ``frequencies`` holds one table of
token frequencies that all blocks share. ``blocks`` holds whole documents in
ascending ``doc_id`` order, about 262,144 ids to a block, compressed by a range
asymmetric numeral system (rANS). A block's ids are dealt in turn to interleaved
coders. Each block is a checkpoint: it has the position of its first id and the
state of every coder, so it decodes without the others, and a checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import shuffle_partitions, written
from keyline.llm.word_tokens import encoder, read_model

BLOCK_IDS = 1 << 18
IDS_PER_CODER = 512
SCALE = 20  # frequencies sum to 2**20
LOWEST = 1 << 31  # coder states stay in [2**31, 2**63)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**20, at least 1 each."""
    if len(counts) > 1 << (SCALE - 1):
        raise ValueError(f"more than {1 << (SCALE - 1)} different ids")
    scaled = np.maximum(1, counts * ((1 << SCALE) / max(counts.sum(), 1))).astype(np.int64)
    while (excess := int(scaled.sum()) - (1 << SCALE)) != 0:
        top = int(scaled.argmax())
        scaled[top] -= min(excess, int(scaled[top]) // 2)
    return scaled.astype(np.uint64)


def compress(symbols: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coders' final states and the 32-bit words they put out."""
    before = np.cumsum(frequency) - frequency
    coders = max(1, -(-len(symbols) // IDS_PER_CODER))
    states, words = np.full(coders, LOWEST, np.uint64), []
    for start in reversed(range(0, len(symbols), coders)):
        step = symbols[start : start + coders]
        state, f = states[: len(step)], frequency[step]
        full = state >= f << np.uint64(63 - SCALE)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        state[full] >>= np.uint64(32)
        state[:] += (state // f) * (np.uint64(1 << SCALE) - f) + before[step]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, "<u4")


def decompress(n: int, states: np.ndarray, words: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The ``n`` symbols that ``compress`` was given."""
    before = np.cumsum(frequency) - frequency
    symbol_at = np.repeat(np.arange(len(frequency)), frequency.astype(np.int64))
    states, symbols, read = states.copy(), np.empty(n, np.int64), 0
    for start in range(0, n, len(states)):
        state = states[: min(len(states), n - start)]
        slot = state & np.uint64((1 << SCALE) - 1)
        step = symbol_at[slot.astype(np.int64)]
        symbols[start : start + len(state)] = step
        state[:] = frequency[step] * (state >> np.uint64(SCALE)) + slot - before[step]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << np.uint64(32)) | words[read : read + len(low)]
        read += len(low)
    return symbols


def _id_blocks(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """Blocks of whole documents in order: their part, where they start in it, and their ids."""
    names = ["part", "start", "doc_ids", "lengths", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(model), np.array([end_id], "<u4").tobytes()
        part, start, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            columns = [[part], [start], [doc_ids], [[len(t) // 4 for t in texts]], [b"".join(texts)]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1])
                if size >= 4 * BLOCK_IDS:
                    yield row()
                    start, doc_ids, texts, size = start + size // 4, [], [], 0
        if doc_ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(blocks, "part int, start bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            new = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write a file set to ``path``.

    ``end_id`` follows each document; a null or empty text has only that. Rows
    with a null ``doc_id`` come first, repeated rows are all written, an empty
    table gives an empty set. Other columns are ignored.
    """
    blocks = written(_id_blocks(docs, read_model(tokenizer), end_id), "token-ids")
    counts = blocks.select("ids").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy("id").toPandas()  # a row per token of the vocabulary at most
    ids = table["id"].to_numpy(np.int64)
    frequency = scaled_frequencies(table["n"].to_numpy(np.int64)) if len(ids) else np.zeros(0, np.uint64)
    symbol_of = np.zeros(int(ids.max(initial=0)) + 1, np.int32)
    symbol_of[ids] = np.arange(len(ids))
    spark = docs.sparkSession
    spark.createDataFrame(list(zip(ids.tolist(), frequency.tolist())), "id bigint, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    # A row for each part, so at most as many as the session's shuffle partitions.
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).orderBy("part").collect()
    part_starts = dict(zip((r["part"] for r in ends), np.cumsum([0, *(r["n"] for r in ends)]).tolist()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = []
            for ids_of_block in batch.column("ids"):
                raw = ids_of_block.as_py()
                states, words = compress(symbol_of[np.frombuffer(raw, "<u4")], frequency)
                coded.append((states.astype("<u8").tobytes(), words.tobytes(), zlib.crc32(raw)))
            states, words, sums = zip(*coded) if coded else ([], [], [])
            starts = [part_starts[part] + start for part, start in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist())]
            kept = [pa.array(starts, pa.int64()), batch.column("doc_ids"), batch.column("lengths")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(states, pa.binary()), pa.array(words, pa.binary()), pa.array(sums, pa.int64())], ["start", "doc_ids", "lengths", "states", "words", "crc32"])

    schema = "start bigint, doc_ids array<bigint>, lengths array<bigint>, states binary, words binary, crc32 bigint"
    blocks.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers. A block that fails its checksum raises an error.
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
    ids, frequency = table["id"].to_numpy("<u4"), table["frequency"].to_numpy(np.uint64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"], np.int64)
                symbols = decompress(int(lengths.sum()), np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4"), frequency)
                raw = ids[symbols].tobytes()
                if zlib.crc32(raw) != block["crc32"]:
                    raise ValueError(f"damaged block at id {block['start']}")
                ends = np.cumsum(lengths)
                texts = [raw[4 * (end - n) : 4 * end] for end, n in zip(ends, lengths)]
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - lengths), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")

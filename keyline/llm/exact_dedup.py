"""Exact duplicates, found with a Bloom filter so that unique rows never shuffle.

The first pass counts hits on the filter's bits over all documents and keeps
the bits hit twice or more. The second pass tests each document against them:
one with an unhit bit is certainly unique and passes straight through; the
others, the copies and a few chance hits, are grouped by their digest.

The filter is cut into 4 KB blocks. All bits of a document lie in one block, so a
single broadcast join tests them. Its size follows the number of documents up to
``max_filter_mb``; beyond that more unique rows are grouped, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import BLANKS, text_or_empty, written

BLOCK_BITS = 32768
BITS_PER_ROW = 32
HASHES = 3
MAX_LARGE_GROUPS = 10_000
MIN_LARGE_GROUP = 1_000


def digest() -> Column:
    """SHA-256 of the text without ASCII white space; equal texts share it."""
    return F.sha2(F.regexp_replace(text_or_empty(), BLANKS, ""), 256)


def _bits(key: str) -> list[Column]:
    spread = F.xxhash64(F.col(key), F.lit("bits"))
    return [F.shiftrightunsigned(spread, 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(HASHES)]


def repeated_bits(digests: DataFrame, key: str, max_filter_mb: int) -> tuple[DataFrame, Column]:
    """The filter (``__block``, ``__bitmap``) of bits hit at least twice, and a row's block."""
    blocks = max(1, min(digests.count() * BITS_PER_ROW // BLOCK_BITS, max_filter_mb * 256))
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks))
    hits = digests.select(block.alias("__block"), F.explode(F.array(*_bits(key))).alias("__bit"))
    filled = (
        hits.groupBy("__block", "__bit")
        .agg(F.count("*").alias("__hits"))
        .filter("__hits > 1")
        .groupBy("__block")
        .agg(F.bitmap_construct_agg("__bit").alias("__bitmap"))
    )
    return filled, block


def _suspects(rows: DataFrame, digests: DataFrame, key: str, max_filter_mb: int) -> DataFrame:
    """``rows`` with ``__suspect``: false only where no other row has the same ``key``."""
    filled, block = repeated_bits(digests, key, max_filter_mb)

    def is_set(bit: Column) -> Column:
        byte = F.substring(F.col("__bitmap"), F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1

    hit = F.col("__bitmap").isNotNull()
    for bit in _bits(key):
        hit = hit & is_set(bit)
    # At most max_filter_mb, by the number of blocks.
    tested = rows.withColumn("__block", block).join(F.broadcast(filled), "__block", "left")
    return tested.withColumn("__suspect", F.coalesce(hit, F.lit(False))).drop("__block", "__bitmap")


def mark_copies(docs: DataFrame, max_filter_mb: int = 256) -> DataFrame:
    """Tell for every document (``doc_id``, ``text``) which of its equals stays.

    Texts are equal when the same but for ASCII white space; null counts as
    empty. Of equal texts the longest original stays, then the smallest
    ``doc_id`` (null last); of rows that tie in both, one. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``, a row for each input row. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = written(
        docs.select(
            "doc_id",
            F.char_length(text_or_empty()).alias("n_chars"),
            digest().alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    tested = _suspects(rows, rows.select("text_sha256"), "text_sha256", max_filter_mb)
    order = F.struct("n_chars", F.bitwise_not("doc_id"), F.bitwise_not("row"))
    groups = (
        tested.filter("__suspect")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row"), order).alias("keep"))
    )
    # A group with over a 10,000th of all rows has its copies in many tasks. There are fewer than 10,000 such groups.
    large = max(rows.count() // MAX_LARGE_GROUPS, MIN_LARGE_GROUP)
    marked = tested.filter("__suspect").join(F.broadcast(groups.filter(F.col("group_size") > large)), "text_sha256", "left")
    small = marked.filter("group_size IS NULL").drop("group_size", "keep").join(groups.filter(F.col("group_size") <= large), "text_sha256")
    copies = (
        marked.filter("group_size IS NOT NULL")
        .unionByName(small)
        .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    )
    unique = tested.filter("NOT __suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return unique.unionByName(copies)


def drop_copies(docs: DataFrame, max_filter_mb: int = 256) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``mark_copies`` chooses it.

    All columns stay. Only the texts of possible copies shuffle, and of a large
    group each task passes on one row.
    """
    digests = written(docs.select(digest().alias("key")), "digests")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest().alias("key"), F.struct(F.char_length(text_or_empty()), F.bitwise_not("doc_id")).alias("order"))
    tested = _suspects(rows, digests, "key", max_filter_mb)
    unique = tested.filter("NOT __suspect").select("row.*")
    kept = tested.filter("__suspect").groupBy("key").agg(F.max_by("row", "order").alias("row")).select("row.*")
    return unique.unionByName(kept)

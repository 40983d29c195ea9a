"""Stable shards for keys by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no
ring or lookup table. Appending one shard to n moves about 1/(n+1) of the keys,
all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import number_within, text_or_empty, written

# The generator is key * 2862933555777941757 + 1 modulo 2**64. Spark raises an error when a
# long overflows, so the factor is held as FACTOR_HIGH * 2**32 + FACTOR_LOW, whose products
# with 32-bit halves of the key all fit.
FACTOR_HIGH = 0x27BB2EE7
FACTOR_LOW = 0x87B0B0FD - 2**32
HALF = 0xFFFFFFFF
# Jumps grow geometrically: a key needs about ln(shards) + 1 of them.
USUAL_JUMPS = 48


def _next_state(key: Column) -> Column:
    low, high = key.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(key, 32)
    product = low * F.lit(FACTOR_LOW) + 1
    upper = F.shiftright(product, 32) + low * F.lit(FACTOR_HIGH) + high * F.lit(FACTOR_LOW)
    return F.shiftleft(upper, 32).bitwiseOR(product.bitwiseAND(F.lit(HALF)))


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a long key. A null key counts as 0."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        key = _next_state(state["key"])
        target = (state["target"] + 1) * (F.lit(2.0**31) / (F.shiftrightunsigned(key, 33) + 1))
        moved = F.struct(key.alias("key"), state["target"].alias("shard"), F.floor(target).alias("target"))
        return F.when(state["target"] < shards, moved).otherwise(state)

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    start = F.struct(
        F.coalesce(key.cast("long"), F.lit(0).cast("long")).alias("key"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("target"),
    )
    state = jumps(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:  # a key never needs more jumps than there are shards
        state = F.transform(F.array(state), lambda s: F.when(s["target"] < shards, jumps(s, shards)).otherwise(s))[0]
    return state["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in a shard and at a slot of it.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: the UTF-8
    bytes of the text plus 8, its checksum, the shard by ``doc_id``, a number
    without gaps within the shard, and the shard once one more is appended. A
    null text counts as empty, a null ``doc_id`` as key 0; repeated rows keep a
    slot each; an empty table gives an empty result. Other columns are ignored.
    """
    text, doc_id = text_or_empty(), F.col("doc_id")
    placed = docs.select(
        doc_id,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(doc_id, shards).alias("shard"),
        jump_shard(doc_id, shards + 1).alias("grown_shard"),
    )
    numbered = number_within(written(placed, "shards"), "shard", ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")

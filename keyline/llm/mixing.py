"""A mix of sources near given weights, in equal blocks of words.

Each source has a target, and blocks of equal size are given out by the method of
Sainte-Lague: a source's next block, after k others, has the quotient target / (2k + 1),
and the highest quotients win. Taking all quotients down to a bound gives each source a
whole number at once, without a list of blocks. A lower bound only adds blocks, and the
shards of the mix are such steps down.

A source's documents follow one another in a seeded random order, as a ring. Its blocks
are taken in a row from a seeded start, shard by shard. So documents are cut only where a
shard's quota ends, and none is taken more than once oftener than another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import shuffle_partitions, written
from keyline.operators.ordering import dense_ids

WORD = r"[^\x20\x09-\x0D]+"


def with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) plus ``target``, in words.

    The targets share ``share`` times all words by weight. None exceeds ``max_repeats``
    times its source; what is above goes to the others by weight, until none is above.
    ``sources`` is read several times and should be a written table.
    """
    if share > max_repeats:
        raise ValueError(f"a share of {share} needs more than {max_repeats} repeats")
    most = F.col("source_size") * max_repeats
    level, full = 0.0, -1
    while True:
        above = most <= F.col("weight") * level
        totals = sources.agg(
            F.sum("source_size").alias("words"), F.count(F.when(above, 1)).alias("full"),
            F.sum(F.when(above, most)).alias("given"), F.sum(F.when(~above, F.col("weight"))).alias("weights"),
        ).first()
        if totals["full"] == full or not totals["weights"]:
            break
        full, level = totals["full"], (share * totals["words"] - (totals["given"] or 0)) / totals["weights"]
    return sources.withColumn("target", F.when(above, most).otherwise(F.col("weight") * level).cast("double"))


def quota(target: Column, most: Column, shard: Column | int, shards: int, block_words: int) -> Column:
    """Blocks that a source has in the first ``shard`` shards, at most ``most`` words: one for each quotient that reaches the bound."""
    return F.least(F.floor(target * shard / (shards * block_words) + 0.5), F.floor(most / block_words))


def _offsets(sized: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the words before each in its part of a source, and the words before each part.

    A source may hold most of the documents, so a hash deals them into parts.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    parted = sized.select("*", order.alias("order"), F.pmod(order, F.lit(shuffle_partitions(sized.sparkSession))).alias("part"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    documents = parted.withColumn("in_part", before(Window.partitionBy("key", "part").orderBy("order", "doc_id", "size")))
    parts = parted.groupBy("key", "part").agg(F.sum("size").alias("size"))
    return documents, parts.select("key", "part", before(Window.partitionBy("key").orderBy("part")).alias("part_start"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, shards: int = 16, block_words: int = 8, seed: int = 17
) -> DataFrame:
    """What a mix takes of every document (``doc_id``, ``text``, ``source``).

    Sources in code point order, null last, have the ``weights`` in turn. Together they
    give ``share`` times the corpus's words, each at most ``max_repeats`` times its own.
    Returns ``doc_id``; its ``size`` in words; its source's ``source_size`` and
    ``target``; ``shares``, the stretches of words (``shard``, ``start``, ``length``)
    taken of it; and ``taken``, their sum. A source's words come within a block of its
    target. The same rows and seed give the same mix. A null or empty text has no words.
    Repeated rows all take part; an empty table gives an empty result.
    """
    # Orders as the sources do, with null last.
    key = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("key")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = written(docs.select("doc_id", key, size), "document-sizes")
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    sources = written(totals.join(dense_ids(totals, "key", "nth"), "key").withColumn("weight", weight), "sources")

    documents, parts = _offsets(sized, seed)
    placed = documents.join(parts.join(with_targets(sources, share, max_repeats), "key"), ["key", "part"])
    first = F.pmod(F.xxhash64(F.lit(seed), "key"), F.greatest("source_size", F.lit(1)))
    placed = placed.select("*", first.alias("first"), (F.col("part_start") + F.col("in_part")).alias("start"))

    def stretches(again: int) -> Column:
        """What each shard takes of the document in a source's pass number ``again``."""
        begin = F.col("start") + again * F.col("source_size")
        bound = lambda shard: F.col("first") + quota(F.col("target"), max_repeats * F.col("source_size"), shard, shards, block_words) * block_words

        def stretch(shard: Column) -> Column:
            low, high = F.greatest(begin, bound(shard)), F.least(begin + F.col("size"), bound(shard + 1))
            return F.struct(shard.alias("shard"), (low - begin).alias("start"), (high - low).alias("length"))

        return F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), stretch)

    every = F.concat(*map(stretches, range(max_repeats + 1)))
    taken = F.aggregate("shares", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    shared = placed.withColumn("shares", F.filter(every, lambda s: s["length"] > 0))
    return shared.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shares")

"""Helpers that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.session import scratch_dir

BLANKS = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then start from files that outlive a lost executor, and values
    such as row numbers stay as they were written.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Let this session give texts to Python workers 4 MB at a time instead of 64.

    A worker holds what it makes of a batch several times over, and keeps the memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps within each value of ``key``.

    A key may hold most of the rows, so its rows are dealt into blocks by a hash
    of ``order``; each block is numbered on its own and starts where the blocks
    before it end. ``df`` is read twice and must give the same rows both times,
    as a written table does. ``key`` is never null.
    """
    blocks = shuffle_partitions(df.sparkSession)
    block = F.pmod(F.xxhash64(*order), F.lit(blocks))
    in_block = Window.partitionBy(key, "__block").orderBy(*order)
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(key, block.alias("__block"))
        .agg(F.count("*").alias("__rows"))
        .select(key, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    return (
        df.withColumn("__block", block)
        .withColumn("__place", F.row_number().over(in_block) - 1)
        .join(starts, [key, "__block"])
        .withColumn(name, F.col("__start") + F.col("__place"))
        .drop("__block", "__place", "__start")
    )

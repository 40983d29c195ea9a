"""Exact global numbering without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import scratch_dir


def _numbered_ranges(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on ``order``, with ``_range`` and the place ``_local`` in it.

    The bounds of the ranges are sampled, so another evaluation could draw them
    differently. The rows are therefore written once, and sizes, offsets and
    positions are all taken from that copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("_range"))
    local = ranged.select("*", F.row_number().over(Window.partitionBy("_range").orderBy(*order)).alias("_local"))
    path = scratch_dir(spark, "numbered-ranges")
    local.write.parquet(path)
    return spark.read.schema(local.schema).parquet(path)


def dense_ids(df: DataFrame, key: str, id_col: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """0-based rank of each distinct ``key`` in ascending order.

    The rows are range-partitioned on the key (Spark samples the bounds),
    numbered inside each range, and shifted by the sizes of the ranges
    before them. Only one row per range reaches the offset step, and that
    table, bounded by the number of ranges, is the only thing broadcast.
    The ids do not depend on row order or on the input partitioning.
    """
    local = _numbered_ranges(df.select(key).distinct(), [F.col(key).asc()], partitions)
    sizes = local.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.select(key, (F.col("_offset") + F.col("_local") - 1).cast("long").alias(id_col))


def rank_within_groups(df: DataFrame, group: list[str], order: list, name: str = "position",
                       partitions: int | None = None) -> DataFrame:
    """Exact 1-based position of each row inside its group, by ``order``.

    A window partitioned by the group alone would sort a hot group in one
    task. Instead the rows are range-partitioned on (group, order), so a
    hot group spreads over many ranges; each range is numbered locally and
    shifted by the sizes of the ranges before it (one row per range is
    broadcast), giving a global row number; a group's position is that
    number minus the group's first one. ``order`` is a list of sort
    columns (``F.desc(...)``, ``F.asc(...)``) that makes the order total.
    """
    local = _numbered_ranges(df, [F.col(g).asc() for g in group] + list(order), partitions)
    sizes = local.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("_global")
    )
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    joined = numbered.join(starts, group)
    return joined.select(*df.columns, (F.col("_global") - F.col("_start") + 1).cast("int").alias(name))

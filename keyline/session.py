"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CHECKPOINT_KEY = "spark.checkpoint.dir"
TEXT_OF_TASK = 4 << 20  # bytes; the postings of 4 MB take some 250 MB where they are sorted


def build_session(master: str = "local[*]", app_name: str = "keyline", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC timestamps, adaptive execution (partition coalescing and skew-join
    splitting) and the UI off. Further settings go in ``conf`` under their
    full names, e.g. ``build_session(**{"spark.sql.shuffle.partitions": "64"})``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session; a session without one is a configuration error,
    because lineage cuts and job outputs must land on storage every executor
    can reach.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; set it to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "keyline", f"{name}-{uuid.uuid4().hex}")


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` into ``spark.sql.shuffle.partitions`` parts, or more for much text.

    Texts are small beside the postings made of them later, which a task sorts. So a task
    gets about ``TEXT_OF_TASK`` bytes, however large the input is; they are counted first,
    with a job of its own. A number of partitions that is given stays, where adaptive
    execution would join them by the size of the texts.
    """
    sizes = [F.coalesce(F.octet_length(f"`{f.name}`").cast("long"), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    size = df.agg(F.sum(reduce(add, sizes, F.lit(0)))).first()[0] or 0
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(size / TEXT_OF_TASK)), *keys)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh scratch folder and read back.

    This cuts the lineage at files that outlive a lost executor, and fixes values
    such as generated ids.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

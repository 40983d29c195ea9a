"""Reading the article feed and choosing each article's current revision."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.session import spread_by

FEED_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType(), False),
        T.StructField("revision", T.IntegerType(), False),
        T.StructField("feed", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("lang", T.StringType(), True),
        T.StructField("headline", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The article feed of a table folder, columns in their documented order."""
    return read_table(spark, folder, "article_feed").select(*FEED_COLUMNS)


def current_articles(feed: DataFrame) -> DataFrame:
    """One row per article_id: its row of highest revision.

    Rows equal in (article_id, revision) are equal, so any row of the top
    revision will do. The feed is first spread by article_id, over as many tasks as
    the session shuffles to, and every later per-article window and aggregate reuses
    that partitioning without another exchange. ``max_by`` is an aggregate, so
    redeliveries and older revisions of an article collapse one by one.
    """
    others = [c for c in feed.columns if c != "article_id"]
    latest = spread_by(feed, ["article_id"]).groupBy("article_id").agg(F.max_by(F.struct(*others), "revision").alias("_row"))
    return latest.select("article_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def normalized_feed(feed: Column | str = "feed") -> Column:
    """The feed name with surrounding white space removed."""
    return F.regexp_replace(F.col(feed) if isinstance(feed, str) else feed, r"^\s+|\s+$", "")


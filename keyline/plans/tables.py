"""Persistent tables kept current by merging batches of feed rows.

A merge only adds rows: what a batch says of each of its articles goes to a new folder of
a versioned table, in one atomic commit. Which row of an article counts is decided on
reading, by its revision. So the cost of a merge follows the batch, not the table; a
failed run is simply run again; and merging a batch twice, or in another order, changes
nothing. ``compact_*`` folds the folders into one, at a time of the caller's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans import summarize as plan
from keyline.session import written
from keyline.sources import sinks
from keyline.sources.feed import FEED_COLUMNS
from keyline.sources.versions import VersionedTable

CURRENT_SCHEMA = (
    "article_id bigint, revision int, feed string, published_at timestamp, ingested_at timestamp, lang string, "
    "headline string, title string, text string, seen_revisions array<int>, first_ingested_at timestamp"
)
SUMMARY_SCHEMA = "article_id bigint, revision int, summary string, headline string, recall double"
# The rest of an article's row, in schema order.
FEED_REST = [c for c in FEED_COLUMNS if c != "article_id"]


def _current(rows: DataFrame, revisions: F.Column, first: F.Column) -> DataFrame:
    """Per article: its row of highest revision, all revisions seen and the earliest arrival.

    Copies and older revisions collapse before the shuffle on article_id.
    """
    grouped = rows.groupBy("article_id").agg(
        F.max_by(F.struct(*FEED_REST), "revision").alias("row"), F.array_sort(revisions).alias("seen_revisions"), F.min(first).alias("first_ingested_at")
    )
    return grouped.select("article_id", "row.*", "seen_revisions", "first_ingested_at")


def merge_current(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge feed rows into the current-articles table at ``path``."""
    VersionedTable(spark, path).append(_current(batch, F.collect_set("revision"), F.col("ingested_at")))


def _merged(spark: SparkSession, path: str) -> DataFrame:
    rows = VersionedTable(spark, path).read(CURRENT_SCHEMA)
    return _current(rows, F.array_distinct(F.flatten(F.collect_set("seen_revisions"))), F.col("first_ingested_at"))


def compact_current(spark: SparkSession, path: str) -> None:
    """Rewrite the current-articles table as one folder with one row per article."""
    VersionedTable(spark, path).replace(_merged(spark, path))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-articles table: one row per article plus the number of revisions seen."""
    return _merged(spark, path).select(*FEED_COLUMNS, F.size("seen_revisions").alias("revisions"), "first_ingested_at")


def upsert_current_articles(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """Merge each batch in turn and return the table."""
    for batch in batches:
        merge_current(spark, batch, path)
    return read_current(spark, path)


def refresh_summaries(spark: SparkSession, batch: DataFrame, path: str, **settings) -> None:
    """Summarize the articles whose current revision a batch of feed rows changes.

    The summaries table has a row for each revision that was current after a run, with a
    NULL summary where it has fewer than two nodes. A batch's revision is new if it is
    above an article's highest there, so neither earlier texts nor a memory of earlier
    runs is needed. ``settings`` go to ``summarize_and_score``.
    """
    table = VersionedTable(spark, path)
    latest = batch.groupBy("article_id").agg(F.max_by(F.struct("revision", "headline", "text"), "revision").alias("row")).select("article_id", "row.*")
    known = table.read(SUMMARY_SCHEMA).select(F.col("article_id").alias("id"), F.col("revision").alias("known"))
    changed = latest.join(known, (F.col("article_id") == F.col("id")) & (F.col("revision") <= F.col("known")), "left_anti")
    changed = plan.by_document(changed, ["article_id"])
    scored = plan.summarize_and_score(changed, ["article_id"], **settings).select("article_id", "summary", "recall")
    rows = changed.drop("text").join(scored, "article_id", "left")
    table.append(rows.select("article_id", "revision", "summary", "headline", "recall"))


def _latest_summaries(spark: SparkSession, path: str) -> DataFrame:
    rows = VersionedTable(spark, path).read(SUMMARY_SCHEMA)
    latest = rows.groupBy("article_id").agg(F.max_by(F.struct("revision", "summary", "headline", "recall"), "revision").alias("row"))
    return latest.select("article_id", "row.*")


def compact_summaries(spark: SparkSession, path: str) -> None:
    """Rewrite the summaries table as one folder with one row per article."""
    VersionedTable(spark, path).replace(_latest_summaries(spark, path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Summaries of current articles that have one."""
    return _latest_summaries(spark, path).where(F.col("summary").isNotNull())


HISTORY_SCHEMA = "article_id bigint, valid_from timestamp, revision int, summary string, headline string, recall double"


def record_history(spark: SparkSession, batch: DataFrame, path: str, **settings) -> None:
    """Add the revisions that a batch of later arrivals makes current to the history at ``path``.

    A revision becomes current when it arrives, unless a higher one is there by then.
    Earlier rows stay as they are, and recording a batch again adds nothing. ``settings``
    go to ``summarize_and_score``.
    """
    table = VersionedTable(spark, path)
    arrived = batch.groupBy("article_id", "revision").agg(F.any_value(F.struct("ingested_at", "headline", "text")).alias("row")).select("article_id", "revision", "row.*")
    known = table.read(HISTORY_SCHEMA).groupBy("article_id").agg(F.max("revision").alias("known"))
    earlier = Window.partitionBy("article_id").orderBy("ingested_at", F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    raced = arrived.withColumn("before", F.max("revision").over(earlier)).join(known, "article_id", "left")
    highest = F.greatest("before", "known")
    current = written(raced.where(highest.isNull() | (F.col("revision") > highest)).drop("before", "known"), "new-revisions")
    keys = ["article_id", "revision"]
    scored = plan.summarize_and_score(plan.by_document(current, keys), keys, **settings).drop("headline")
    rows = current.join(scored, keys, "left")
    table.append(rows.select("article_id", F.col("ingested_at").alias("valid_from"), "revision", "summary", "headline", "recall"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row for each period in which an article's summary and headline stayed the same.

    ``valid_to`` is the start of the article's next period, NULL for the last one.
    """
    by_article = Window.partitionBy("article_id").orderBy("valid_from")
    same = F.lag(F.lit(True)).over(by_article) & F.lag("summary").over(by_article).eqNullSafe(F.col("summary")) & F.lag("headline").over(by_article).eqNullSafe(F.col("headline"))
    starts = VersionedTable(spark, path).read(HISTORY_SCHEMA).withColumn("goes_on", F.coalesce(same, F.lit(False))).where("NOT goes_on")
    return starts.select("article_id", "valid_from", F.lead("valid_from").over(by_article).alias("valid_to"), "revision", "summary", "headline", "recall")


def publish_daily(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Write summaries partitioned by ``day``, replacing only the days present."""
    sinks.overwrite_partitions(scored, path, ["day"])
    table = spark.read.parquet(path)
    return table.select("article_id", "day", "feed", "summary", "headline", "recall")

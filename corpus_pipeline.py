"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works on.
All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import corpus_jobs, exact_dedup, packing, quality_classifier, repeated_passages, simhash
from keyline.llm.common import hand_over_in_small_batches, written
from keyline.sources.feed import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality score accepts. It is learned from the folder's labels."""
    hand_over_in_small_batches(spark)
    model = corpus_jobs.train_quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = quality_classifier.with_score(docs, model, "__score")
    return scored.filter(F.col("__score") >= corpus_jobs.MIN_QUALITY).drop("__score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest ``doc_id`` of each group of near-duplicates.

    One row of a group stays, also if ids are missing or repeated; a null ``doc_id`` counts as the largest.
    """
    hand_over_in_small_batches(spark)
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier one has; those left empty go.

    A cut inside a character drops the rest of that character.
    """
    hand_over_in_small_batches(spark)
    cut = repeated_passages.remove_repeats(docs, whole_characters=True, name="__repeats")
    text = F.when(F.col("__repeats.n_removed") == 0, F.col("text")).otherwise(F.col("__repeats.kept").cast("string"))
    changed = cut.filter("__repeats.n_removed = 0 OR length(__repeats.kept) > 0").withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in training sequences."""
    hand_over_in_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

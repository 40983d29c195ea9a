"""One job per operator over the ``documents`` table of a folder.

Each takes ``(spark, folder)`` and covers every row and whole text. Texts and ids
are returned as checksums, so that results of different runs compare quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import byte_bpe, exact_dedup, filter_audit, line_dedup, mixing, packing, quality_classifier, quality_rules, repeated_passages, sharding, simhash, token_files
from keyline.llm.common import hand_over_in_small_batches
from keyline.session import scratch_dir
from keyline.sources.feed import read_table

SHARDS = 24
MIN_QUALITY = 0.7


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict on each document, with its host's record."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A stable shard and slot for each document."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to."""
    hand_over_in_small_batches(spark)
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, folder, "documents")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents")).drop("ids")


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many share."""
    left = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files, then list the documents found in them."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    cut = repeated_passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def held_out() -> F.Column:
    """A quarter of the documents, whose labels are kept for measuring the score."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    sample, counts = quality_classifier.sample_labelled(docs, labels.filter(~held_out()))
    return quality_classifier.fit(sample, counts=counts)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality_classifier.with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in every language and order of application."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))

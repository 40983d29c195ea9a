"""Sentences, word tokens, stop-word removal and raw postings.

Every operator here is a narrow transformation (projection and generator) or
an aggregate keyed by the document key, so on input already hash-partitioned
by that key none of them adds an exchange.

``keys`` names the document key columns: ``("article_id",)`` for the feed,
``("doc_id",)`` for documents, ``("drop_id", "row_num")`` for CSV records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import (
    ENGLISH,
    STOP_WORDS,
    WORD_PATTERN,
    WordRules,
    is_stop_word,
    lower_word_tokens,
    sentence_array,
    without_stop_words,
)

ARTICLE_KEY = ("article_id",)


def sentence_table(articles: DataFrame, keys: Sequence[str] = ARTICLE_KEY, text: str = "text") -> DataFrame:
    """One row per sentence: keys, n_sentences (N), sent_pos, sentence.

    N is the length of the document's sentence array, so it needs no window.
    NULL and empty texts give no rows.
    """
    split = articles.select(*keys, sentence_array(text).alias("sentences"))
    return sentence_rows(split, keys)


def sentence_rows(documents: DataFrame, keys: Sequence[str] = ARTICLE_KEY, carry: Sequence[str] = ()) -> DataFrame:
    """``sentence_table`` of documents that are split into ``sentences`` already, with the columns ``carry``.

    An outer explode and a test of its rows split each text once. For an inner one Spark
    first tests whether the array has elements, and splits the text again for that.
    """
    counted = documents.select(*keys, *carry, F.size("sentences").cast("long").alias("n_sentences"), "sentences")
    rows = counted.select(*keys, *carry, "n_sentences", F.posexplode_outer("sentences").alias("sent_pos", "sentence"))
    return rows.where(F.col("sent_pos").isNotNull())


def sentence_id(keys: Sequence[str]) -> F.Column:
    """Corpus-unique sentence id: the key values and sent_pos joined by ':'."""
    return F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.col("sent_pos").cast("string"))


def split_sentences(articles: DataFrame, keys: Sequence[str] = ARTICLE_KEY, text: str = "text") -> DataFrame:
    """Numbered, lower-cased sentences with their corpus-unique ids."""
    sentences = sentence_table(articles, keys, text)
    return sentences.select(*keys, "sent_pos", sentence_id(keys).alias("sent_id"), "sentence")


def tokenize(sentences: DataFrame, keys: Sequence[str] = ARTICLE_KEY, pattern: str = WORD_PATTERN) -> DataFrame:
    """The parts of every sentence that match ``pattern`` (lower-case ASCII words); empty arrays kept."""
    return sentences.select(*keys, "sent_pos", lower_word_tokens("sentence", pattern).alias("words"))


def remove_stopwords(tokens: DataFrame, keys: Sequence[str] = ARTICLE_KEY, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Token arrays without ``stop_words`` (English), order and repeats kept."""
    return tokens.select(*keys, "sent_pos", without_stop_words("words", stop_words).alias("filtered"))


def explode_terms(sentences: DataFrame, keys: Sequence[str] = ARTICLE_KEY, extra: Sequence[str] = (), words: WordRules = ENGLISH) -> DataFrame:
    """One row per remaining word occurrence: keys, [extra], sent_pos, word.

    Exploding first and filtering the rows keeps the stop-word test a hashed
    set lookup inside generated code rather than an interpreted lambda.
    """
    exploded = sentences.select(*keys, *extra, *words.columns, "sent_pos", F.explode_outer(lower_word_tokens("sentence", words.pattern)).alias("word"))
    return exploded.where(F.col("word").isNotNull() & ~words.is_stop_word(F.col("word"))).drop(*words.columns)


def group_sentences(sentences: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Each document's sentences and sentence ids as aligned arrays in order."""
    grouped = sentences.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("sent_pos", "sent_id", "sentence"))).alias("_s")
    )
    return grouped.select(
        *keys,
        F.col("_s.sentence").alias("sentences"),
        F.col("_s.sent_id").alias("sent_ids"),
    )


def sentence_counts(sentence_rows: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """N (all sentences) and n (sentences keeping a word) per document."""
    has_word = F.exists(lower_word_tokens("sentence"), lambda w: ~is_stop_word(w))
    return sentence_rows.groupBy(*keys).agg(
        F.count("*").alias("n_sentences"),
        F.count(F.when(has_word, 1)).alias("n_nodes"),
    )

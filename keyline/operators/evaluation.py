"""Scoring summaries: word sets, unigram recall and the two-text TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.text import WORD_PATTERN, word_tokens
from keyline.operators.weighting import tfidf


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_sorted_words(text: Column | str) -> Column:
    """Distinct lower-case ASCII word tokens, ascending; [] for NULL."""
    return F.array_sort(F.array_distinct(F.coalesce(word_tokens(_col(text)), F.array().cast("array<string>"))))


def word_sets(summaries: DataFrame, keys: Sequence[str], summary: str = "summary", headline: str = "headline") -> DataFrame:
    """Word sets of summary and headline, headline token count, long headline words."""
    headline_words = distinct_sorted_words(headline)
    return summaries.select(
        *keys,
        distinct_sorted_words(summary).alias("summary_words"),
        headline_words.alias("headline_words"),
        F.coalesce(F.size(word_tokens(headline)), F.lit(0)).cast("int").alias("headline_tokens"),
        F.filter(headline_words, lambda w: F.length(w) > 3).alias("long_headline_words"),
    )


def unigram_recall(predicted: Column | str, reference: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Distinct tokens shared by the two texts over the reference's token count.

    The denominator counts repeats, so a perfect prediction can score below
    1. NULL when the reference is NULL or has no token; 0.0 when only the
    prediction is NULL or wordless. Case does not matter.
    """
    ref_tokens = word_tokens(_col(reference), pattern)
    pred_tokens = F.coalesce(word_tokens(_col(predicted), pattern), F.array().cast("array<string>"))
    shared = F.size(F.array_intersect(F.array_distinct(pred_tokens), F.array_distinct(ref_tokens)))
    n_ref = F.size(ref_tokens)
    return F.when(ref_tokens.isNull() | (n_ref == 0), F.lit(None).cast("double")).otherwise(shared / n_ref)


def text_pair_similarity(
    pairs: DataFrame, keys: Sequence[str], predicted: str, reference: str
) -> DataFrame:
    """TF-IDF cosine of two texts treated as a two-sentence corpus.

    The two texts become sentences 0 and 1 of one small document (N = 2), so
    the weighting is exactly the summarizer's: a word in both texts weighs
    tf·ln(4/3), a word in one tf·ln 2. Returns keys and ``similarity``,
    capped at 1; NULL when either text keeps no word, 0.0 when both keep
    words and share none. ``pairs`` should be partitioned by ``keys``.
    """
    stacked = pairs.select(
        *keys,
        F.lit(2).cast("long").alias("n_sentences"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("sent_pos"), F.lower(predicted).alias("sentence")),
                F.struct(F.lit(1).alias("sent_pos"), F.lower(reference).alias("sentence")),
            )
        ).alias("_t"),
    ).select(*keys, "n_sentences", "_t.sent_pos", "_t.sentence")
    postings = tfidf(stacked, keys)
    by_sentence = Window.partitionBy(*keys, "sent_pos")
    unit = postings.select(*keys, "sent_pos", "word", (F.col("tf_idf") / F.sqrt(F.sum("squared_tfidf").over(by_sentence))).alias("v"))
    per_word = unit.groupBy(*keys, "word").agg(
        F.count("*").alias("_sides"), F.max("v").alias("_hi"), F.min("v").alias("_lo"),
        F.max("sent_pos").alias("_maxpos"), F.min("sent_pos").alias("_minpos"),
    )
    per_pair = per_word.groupBy(*keys).agg(
        F.sum(F.when(F.col("_sides") == 2, F.col("_hi") * F.col("_lo")).otherwise(0.0)).alias("_dot"),
        F.min("_minpos").alias("_first_side"),
        F.max("_maxpos").alias("_last_side"),
    )
    both = (F.col("_first_side") == 0) & (F.col("_last_side") == 1)
    scored = per_pair.select(*keys, F.when(both, F.least(F.col("_dot"), F.lit(1.0))).alias("similarity"))
    return pairs.select(*keys).join(scored, list(keys), "left")

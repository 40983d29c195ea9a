"""Per-document TF-IDF over sentences.

The IDF corpus of a document is its own sentences, so every window and
aggregate is keyed by the document key first. On input hash-partitioned by
that key, ``partitionBy(key, word)`` and ``partitionBy(key, sent_pos)`` are
both satisfied by the existing partitioning: the windows only sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.scoring import smoothed_idf
from keyline.functions.text import ENGLISH, WordRules
from keyline.operators.sentences import ARTICLE_KEY, explode_terms


def term_frequency(terms: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """tf: occurrences of each word in each sentence."""
    return terms.groupBy(*keys, "sent_pos", "word").agg(F.count("*").alias("tf"))


def sentence_frequency(terms: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """df: number of the document's sentences that contain the word."""
    return terms.groupBy(*keys, "word").agg(F.count_distinct("sent_pos").alias("df"))


def tfidf(sentences: DataFrame, keys: Sequence[str] = ARTICLE_KEY, words: WordRules = ENGLISH) -> DataFrame:
    """Postings with tf, df, idf, tf_idf and squared_tfidf.

    ``sentences`` is the output of ``sentence_table`` (it carries N as
    n_sentences). df is a window count over the distinct (sentence, word)
    rows, so the join of tf to idf of a plain relational plan is not needed.
    Output: keys, n_sentences, sent_pos, word, tf, df, idf, tf_idf,
    squared_tfidf.
    """
    terms = explode_terms(sentences, keys, extra=("n_sentences",), words=words)
    tf = terms.groupBy(*keys, "n_sentences", "sent_pos", "word").agg(F.count("*").alias("tf"))
    by_word = Window.partitionBy(*keys, "word")
    with_df = tf.select("*", F.count("*").over(by_word).alias("df"))
    idf = smoothed_idf("n_sentences", "df")
    weighted = with_df.select("*", idf.alias("idf"))
    tf_idf = F.col("tf") * F.col("idf")
    weighted = weighted.select("*", tf_idf.alias("tf_idf"))
    return weighted.select("*", (F.col("tf_idf") * F.col("tf_idf")).alias("squared_tfidf"))


def idf_table(postings: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """One row per (document, word): df and idf."""
    return postings.groupBy(*keys, "word").agg(F.first("df").alias("df"), F.first("idf").alias("idf"))


def tfidf_matrix(postings: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Every node's weight vector over its document's whole vocabulary.

    The vector is a map keyed by word, so any word (including names such as
    ``sent_id``) is an ordinary key and the vocabulary has no size limit.
    The document vocabulary is joined back on the document key; both sides
    keep the document partitioning, so the join does not re-shuffle.
    """
    own = postings.groupBy(*keys, "sent_pos").agg(F.map_from_entries(F.collect_list(F.struct("word", "tf_idf"))).alias("_own"))
    vocab = postings.groupBy(*keys).agg(F.array_sort(F.collect_set("word")).alias("_vocab"))
    joined = own.join(vocab, list(keys))
    weights = F.map_from_arrays(
        F.col("_vocab"),
        F.transform("_vocab", lambda w: F.coalesce(F.element_at(F.col("_own"), w), F.lit(0.0))),
    )
    return joined.select(*keys, "sent_pos", weights.alias("weights"))


def unit_postings(postings: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Postings scaled to unit-length sentence vectors, ready for ranking.

    Output: keys, n_sentences, sent_pos, word_id, v, first, n_nodes. The
    word becomes ``word_id``, its dense rank within the document, so the
    many later sorts compare integers instead of strings; the rank comes
    from the same sort as the document-frequency window. ``first`` flags one
    posting per sentence and ``n_nodes`` counts them per document; both come
    from one sort by (document, sentence), which the per-document count
    reuses.
    """
    by_word = Window.partitionBy(*keys).orderBy("word")
    with_id = postings.select(
        *keys, "n_sentences", "sent_pos", "squared_tfidf", "tf_idf",
        F.dense_rank().over(by_word).cast("int").alias("word_id"),
    )
    ordered = Window.partitionBy(*keys, "sent_pos").orderBy("word_id")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    norm = F.sqrt(F.sum("squared_tfidf").over(whole))
    scaled = with_id.select(
        *keys,
        "n_sentences",
        "sent_pos",
        "word_id",
        (F.col("tf_idf") / norm).alias("v"),
        (F.row_number().over(ordered) == 1).alias("first"),
    )
    by_document = Window.partitionBy(*keys)
    return scaled.select("*", F.sum(F.col("first").cast("long")).over(by_document).alias("n_nodes"))

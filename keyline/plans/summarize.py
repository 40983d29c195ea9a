"""The summarizer as one distributed plan over all documents.

text -> sentences -> per-document TF-IDF -> weighted TextRank -> the best
k = floor(n / 2 + 0.5) + 1 sentences -> summary in document order -> word
recall against the headline.

Inputs must be hash-partitioned by the document key (``current_articles``
does that for the feed; other sources call ``by_document``). After that
every window, aggregate and join of the plan is keyed by the document key
first and reuses the one partitioning: the whole job has one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import ENGLISH, WordRules, sentence_array
from keyline.operators.evaluation import unigram_recall
from keyline.operators.ranking import (
    DEFAULT_ITERATIONS,
    DEFAULT_RESET_PROB,
    SUMMARY_RATIO,
    rank_sentences,
    textrank_postings,
    top_sentences,
)
from keyline.operators.sentences import ARTICLE_KEY, sentence_id, sentence_rows
from keyline.operators.weighting import tfidf, unit_postings
from keyline.session import spread_by

DEFAULT_SEP = ". "


def by_document(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by the document key (one shuffle of the raw text)."""
    return spread_by(df, keys)


def sentence_scores(
    sentences: DataFrame,
    keys: Sequence[str] = ARTICLE_KEY,
    reset_prob: float = DEFAULT_RESET_PROB,
    iterations: int = DEFAULT_ITERATIONS,
    words: WordRules = ENGLISH,
) -> DataFrame:
    """TextRank score of every node: keys, sent_pos, n_sentences, n_nodes, score."""
    return textrank_postings(unit_postings(tfidf(sentences, keys, words), keys), keys, reset_prob, iterations)


def chosen_sentences(scores: DataFrame, keys: Sequence[str] = ARTICLE_KEY, ratio: float = SUMMARY_RATIO) -> DataFrame:
    """The k best nodes per document: keys, sent_pos, position, k, n_nodes, ..."""
    return top_sentences(rank_sentences(scores, keys), ratio)


def predicted_sentence_ids(chosen: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Chosen sentence ids per document, best first."""
    with_id = chosen.select(*keys, "position", sentence_id(keys).alias("sent_id"))
    grouped = with_id.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("position", "sent_id"))).alias("_c"))
    return grouped.select(*keys, F.col("_c.sent_id").alias("predicted_sent_ids"))


def document_sentences(
    articles: DataFrame, keys: Sequence[str] = ARTICLE_KEY, text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document: keys, carried columns and its ``sentences`` array."""
    return articles.select(*keys, *carry, sentence_array(text).alias("sentences"))


def explode_sentences(documents: DataFrame, keys: Sequence[str] = ARTICLE_KEY, carry: Sequence[str] = ()) -> DataFrame:
    """Sentence rows (keys, [carry], n_sentences, sent_pos, sentence) of ``document_sentences``."""
    return sentence_rows(documents, keys, carry)


def chosen_positions(chosen: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Chosen sent_pos values per document, ascending, with n_nodes and k."""
    return chosen.groupBy(*keys).agg(
        F.array_sort(F.collect_list("sent_pos")).alias("chosen"),
        F.first("n_nodes").alias("n_nodes"),
        F.first("k").alias("k"),
    )


def with_chosen(documents: DataFrame, chosen: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """Documents joined to their chosen positions on the document key alone.

    Both sides are partitioned by the key, so the join only sorts; joining
    sentence rows on (key, sent_pos) instead would re-shuffle both sides.
    """
    return documents.join(chosen_positions(chosen, keys), list(keys), "inner")


def selected_sentences(picked: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """One row per chosen sentence: keys, sent_pos, sentence (from ``with_chosen``)."""
    rows = picked.select(*keys, "sentences", F.explode("chosen").alias("sent_pos"))
    return rows.select(*keys, "sent_pos", F.element_at("sentences", F.col("sent_pos") + 1).alias("sentence"))


def summary_text(sep: str = DEFAULT_SEP) -> F.Column:
    """The chosen sentences of a ``with_chosen`` row in document order, joined."""
    return F.array_join(F.transform("chosen", lambda p: F.element_at(F.col("sentences"), p + 1)), sep)


def assemble_summary(picked: DataFrame, keys: Sequence[str] = ARTICLE_KEY, sep: str = DEFAULT_SEP) -> DataFrame:
    """keys and summary per document (from ``with_chosen``)."""
    return picked.select(*keys, summary_text(sep).alias("summary"))


def summarize_and_score(
    articles: DataFrame,
    keys: Sequence[str] = ARTICLE_KEY,
    text: str = "text",
    headline: str = "headline",
    reset_prob: float = DEFAULT_RESET_PROB,
    iterations: int = DEFAULT_ITERATIONS,
    sep: str = DEFAULT_SEP,
    carry: Sequence[str] = (),
    ratio: float = SUMMARY_RATIO,
    words: WordRules = ENGLISH,
) -> DataFrame:
    """keys, [carry], summary, headline, recall: one row per document with n >= 2.

    ``ratio`` is the share of sentences kept; ``words`` says what a word is and which
    ones are left out, also by language.
    """
    read = [c for c in words.columns if c not in carry and c not in keys]
    documents = document_sentences(articles, keys, text, carry=(*carry, headline, *read))
    sentences = explode_sentences(documents, keys, [c for c in words.columns if c not in keys])
    scores = sentence_scores(sentences, keys, reset_prob, iterations, words)
    picked = with_chosen(documents, chosen_sentences(scores, keys, ratio), keys)
    summaries = picked.select(*keys, *carry, summary_text(sep).alias("summary"), F.col(headline).alias("headline"))
    return summaries.select("*", unigram_recall("summary", "headline", words.pattern).alias("recall"))

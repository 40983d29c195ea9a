"""Summaries of other lengths: within a number of characters, or of other shares of the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.scoring import summary_size
from keyline.functions.text import word_tokens
from keyline.operators import ranking
from keyline.operators.evaluation import unigram_recall
from keyline.plans import summarize as plan
from keyline.sources.feed import current_articles, read_feed

KEY = ("article_id",)


def ranked_articles(articles: DataFrame, reset_prob: float = ranking.DEFAULT_RESET_PROB, iterations: int = ranking.DEFAULT_ITERATIONS,
                    carry: Sequence[str] = ()) -> DataFrame:
    """``article_id, headline, [carry], sentences`` and ``ranked``, the places of the nodes from best to worst."""
    documents = plan.document_sentences(articles, KEY, carry=("headline", *carry))
    scores = plan.sentence_scores(plan.explode_sentences(documents, KEY), KEY, reset_prob, iterations)
    placed = ranking.rank_sentences(scores, KEY).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("position", "sent_pos"))).alias("r"))
    return documents.join(placed.select(*KEY, F.col("r.sent_pos").alias("ranked")), list(KEY))


def joined_sentences(places: Column, sep: str) -> Column:
    """The sentences at ``places``, in document order."""
    return F.array_join(F.transform(F.array_sort(places), lambda p: F.get("sentences", p)), sep)


def summaries_within(ranked: DataFrame, budget: int = 280, sep: str = plan.DEFAULT_SEP) -> DataFrame:
    """A summary of at most ``budget`` characters for each row of ``ranked_articles``.

    From the best sentence to the worst, each is taken if the summary still fits with it.
    Without any, ``summary`` and ``recall`` are NULL.
    """

    def take(state: Column, place: Column) -> Column:
        chars = state["chars"] + F.char_length(F.get("sentences", place)) + F.when(F.size(state["taken"]) > 0, len(sep)).otherwise(0)
        grown = F.struct(chars.alias("chars"), F.concat(state["taken"], F.array(place)).alias("taken"))
        return F.when(chars <= budget, grown).otherwise(state)

    nothing = F.struct(F.lit(0).alias("chars"), F.array().cast("array<int>").alias("taken"))
    fitted = ranked.select(*KEY, "headline", "sentences", F.aggregate("ranked", nothing, take).alias("s")).select(*KEY, "headline", "sentences", "s.*")
    summary = F.when(F.size("taken") > 0, joined_sentences(F.col("taken"), sep))
    written = fitted.select(*KEY, summary.alias("summary"), F.size("taken").alias("sentences"), "chars", "headline")
    return written.select("*", F.when(F.col("summary").isNotNull(), unigram_recall("summary", "headline")).alias("recall"))


def summary_length_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of 280 characters at most, for every current article."""
    return summaries_within(ranked_articles(current_articles(read_feed(spark, folder))))


def ratio_curve(ranked: DataFrame, ratios: Sequence[float] = (0.1, 0.2, 0.3, 0.4, 0.5), sep: str = plan.DEFAULT_SEP) -> DataFrame:
    """Mean recall, precision and length of the summaries for each share of sentences kept.

    The articles are ranked once; each ratio only takes more of the same order.
    """
    ratio = F.explode(F.array(*[F.lit(float(r)) for r in ratios])).alias("ratio")
    size = F.least(summary_size(F.size("ranked"), F.col("ratio")), F.size("ranked"))
    summaries = ranked.select("ranked", "sentences", "headline", ratio).select("ratio", "headline", joined_sentences(F.slice("ranked", F.lit(1), size), sep).alias("summary"))
    words, wanted = F.array_distinct(word_tokens("summary")), F.array_distinct(word_tokens("headline"))
    recall = unigram_recall("summary", "headline")
    scored = summaries.select("ratio", recall.alias("recall"), F.try_divide(F.size(F.array_intersect(words, wanted)), F.size(words)).alias("precision"), F.char_length("summary").alias("chars"))
    return scored.groupBy("ratio").agg(
        F.count("*").alias("articles"), F.count("recall").alias("scored"), F.avg("recall").alias("mean_recall"),
        F.avg(F.when(F.col("recall").isNotNull(), F.col("precision"))).alias("mean_precision"), F.avg("chars").alias("mean_chars"),
    )


def summary_ratio_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How summaries of a tenth to a half of the sentences score, over all current articles."""
    return ratio_curve(ranked_articles(current_articles(read_feed(spark, folder))))

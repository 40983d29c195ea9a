"""A trained alternative to TextRank selection.

Sentences of current articles that have a reference summary are labelled
1 when at least half of their distinct words occur in the reference. A
logistic regression (Spark ML, trained on the executors) learns the label
from the sentence's TextRank score, rank, relative position and word count.
Articles are split into training and held-out sets by a hash of their id,
so every article is used and the split is the same on every run. For each
held-out article the model's k most likely sentences form a summary that
is scored against the reference next to the TextRank summary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.text import without_stop_words, word_tokens
from keyline.operators import evaluation, ranking
from keyline.plans import summarize as plan

FEATURES = ["score", "rank_share", "position_share", "n_words"]


def joined_references(evals: DataFrame) -> DataFrame:
    """``article_id`` and ``reference``: all different reference summaries of an article, a line each.

    An article has one reference per evaluated system at most.
    """
    given = evals.where(F.col("true_summary").isNotNull()).groupBy(F.col("doc_id").alias("article_id"))
    return given.agg(F.array_join(F.array_sort(F.collect_set("true_summary")), "\n").alias("reference"))


def sentence_features(articles: DataFrame) -> DataFrame:
    """Per node: features, the sentence text, n_nodes and k."""
    documents = plan.document_sentences(articles, ["article_id"], carry=("reference",))
    sentences = plan.explode_sentences(documents, ["article_id"])
    ranked = ranking.rank_sentences(plan.sentence_scores(sentences, ["article_id"]), ["article_id"])
    texts = sentences.select("article_id", "sent_pos", "sentence")
    joined = ranked.join(texts, ["article_id", "sent_pos"]).join(documents.select("article_id", "reference"), "article_id")
    words = F.array_distinct(without_stop_words(word_tokens("sentence")))
    ref_words = F.array_distinct(F.coalesce(word_tokens("reference"), F.array().cast("array<string>")))
    overlap = F.size(F.array_intersect(words, ref_words)) / F.greatest(F.size(words), F.lit(1))
    return joined.select(
        "article_id", "sent_pos", "sentence", "n_nodes", "reference",
        F.col("score"),
        (F.col("position") / F.col("n_nodes")).alias("rank_share"),
        (F.col("sent_pos") / F.col("n_sentences")).alias("position_share"),
        F.size(words).cast("double").alias("n_words"),
        (F.col("position") <= ranking.summary_size("n_nodes")).alias("textrank_chosen"),
        (overlap >= 0.5).cast("double").alias("label"),
        (F.pmod(F.xxhash64("article_id"), F.lit(5)) == 0).alias("held_out"),
    )


def train_sentence_selector(articles: DataFrame, references: DataFrame) -> DataFrame:
    """Held-out comparison of the trained selector with TextRank.

    ``articles``: current articles (article_id, text); ``references``:
    (article_id, reference). Returns per held-out article: article_id,
    model_chosen, textrank_chosen (sent_pos arrays), model_recall and
    textrank_recall against the reference.
    """
    with_refs = articles.select("article_id", "text").join(references, "article_id")
    features = sentence_features(plan.by_document(with_refs, ["article_id"]))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        features.where(~F.col("held_out"))
    )
    scored = model.transform(features.where("held_out")).select(
        "*", vector_to_array("probability")[1].alias("p_choose")
    )
    order = Window.partitionBy("article_id").orderBy(F.desc("p_choose"), F.asc("sent_pos"))
    picked = scored.select("*", (F.row_number().over(order) <= ranking.summary_size("n_nodes")).alias("model_chosen"))
    summaries = picked.groupBy("article_id").agg(
        F.first("reference").alias("reference"),
        F.array_sort(F.collect_list(F.when(F.col("model_chosen"), F.col("sent_pos")))).alias("model_chosen"),
        F.array_sort(F.collect_list(F.when(F.col("textrank_chosen"), F.col("sent_pos")))).alias("textrank_chosen"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("model_chosen"), F.struct("sent_pos", "sentence")))),
                                 lambda s: s["sentence"]), plan.DEFAULT_SEP).alias("_model_summary"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("textrank_chosen"), F.struct("sent_pos", "sentence")))),
                                 lambda s: s["sentence"]), plan.DEFAULT_SEP).alias("_textrank_summary"),
    )
    return summaries.select(
        "article_id", "model_chosen", "textrank_chosen",
        evaluation.unigram_recall("_model_summary", "reference").alias("model_recall"),
        evaluation.unigram_recall("_textrank_summary", "reference").alias("textrank_recall"),
    )

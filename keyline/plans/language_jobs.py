"""Summaries that follow each article's own language."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import UNICODE_WORD_PATTERN, WordRules
from keyline.plans import summarize as plan
from keyline.sources.feed import current_articles, read_feed

LANGUAGES = {"en": "english", "de": "german", "fr": "french", "es": "spanish"}


def default_stop_words() -> dict[str, list[str]]:
    """Spark's stop-word list for each supported language."""
    return {lang: StopWordsRemover.loadDefaultStopWords(name) for lang, name in LANGUAGES.items()}


def summarize_by_language(
    articles: DataFrame, stop_words: Mapping[str, Sequence[str]], pattern: str = UNICODE_WORD_PATTERN, fallback: str = "en", **settings
) -> DataFrame:
    """Summarize and score articles with the stop words of the language they declare.

    ``lang`` is compared without case or surrounding white space; articles of another
    language, or none, use ``fallback``. Words are matches of ``pattern`` in sentences,
    summaries and headlines alike. Further ``settings`` go to ``summarize_and_score``.
    """
    declared = F.lower(F.regexp_replace("lang", r"^\s+|\s+$", ""))
    known = articles.withColumn("lang", F.when(declared.isin(*stop_words), declared).otherwise(fallback))
    words = WordRules(pattern, stop_words, "lang")
    return plan.summarize_and_score(known, ["article_id"], carry=("lang",), words=words, **settings)


def summarize_multilingual(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and recall of every current article in its own language."""
    return summarize_by_language(current_articles(read_feed(spark, folder)), default_stop_words())

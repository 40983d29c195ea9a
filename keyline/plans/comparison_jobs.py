"""Reports that compare summaries with a baseline, systems with each other, and labels with texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.scoring import summary_size
from keyline.functions.sql import STOP_LIST_SQL
from keyline.functions.text import STOP_WORDS, word_tokens
from keyline.operators.evaluation import unigram_recall
from keyline.plans import display_jobs, eval_jobs
from keyline.plans import summarize as plan
from keyline.sources.feed import current_articles, normalized_feed, read_feed, read_table


def compare_with_lead(articles: DataFrame, sep: str = plan.DEFAULT_SEP) -> DataFrame:
    """Per feed, the recall of TextRank summaries beside that of each article's first sentences.

    Both summaries have the same number of sentences, taken from those that keep a word.
    Articles whose headline has no word are left out.
    """
    ranked = display_jobs.ranked_articles(articles, carry=("feed",))
    size = F.least(summary_size(F.size("ranked")), F.size("ranked"))
    chosen = lambda places: unigram_recall(display_jobs.joined_sentences(F.slice(places, F.lit(1), size), sep), "headline")
    scored = ranked.select(normalized_feed().alias("feed"), chosen(F.col("ranked")).alias("t"), chosen(F.array_sort("ranked")).alias("l")).where("t IS NOT NULL")
    count = lambda condition: F.count(F.when(condition, 1))
    return scored.groupBy("feed").agg(
        F.count("*").alias("articles"), F.avg("t").alias("textrank_recall"), F.avg("l").alias("lead_recall"),
        count(F.col("t") > F.col("l")).alias("wins"), count(F.col("t") == F.col("l")).alias("ties"), count(F.col("t") < F.col("l")).alias("losses"),
    )


def lead_baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_lead(current_articles(read_feed(spark, folder)))


SYSTEM_HEAD_TO_HEAD_SQL = f"""WITH r AS ({eval_jobs.UNIGRAM_RECALL_SQL}),
p AS (SELECT a.system AS system_1, b.system AS system_2, a.recall AS r1, b.recall AS r2 FROM r a JOIN r b USING (doc_id)
  WHERE a.system < b.system AND a.recall IS NOT NULL AND b.recall IS NOT NULL)
SELECT *, CASE WHEN wins_1 + wins_2 > 0 THEN (wins_1 - wins_2) / sqrt(wins_1 + wins_2) END AS sign_z FROM (
  SELECT system_1, system_2, count(*) AS docs, avg(r1) AS recall_1, avg(r2) AS recall_2, count(*) FILTER (r1 > r2) AS wins_1,
    count(*) FILTER (r2 > r1) AS wins_2, count(*) FILTER (r1 = r2) AS ties FROM p GROUP BY ALL)"""


def compare_systems(recalls: DataFrame) -> DataFrame:
    """Every two systems on the documents that both have a recall for (``doc_id, system, recall``).

    ``sign_z`` is the sign test's normal score: beyond about 2 or -2 the difference is
    hardly chance. A document gives one small row per pair of its systems.
    """
    own = recalls.where("recall IS NOT NULL").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("system", "recall"))).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    met = own.select(F.explode(pairs).alias("p")).select("p.a", "p.b")
    one, two = F.col("a.recall"), F.col("b.recall")
    count = lambda condition: F.count(F.when(condition, 1))
    totals = met.groupBy(F.col("a.system").alias("system_1"), F.col("b.system").alias("system_2")).agg(
        F.count("*").alias("docs"), F.avg(one).alias("recall_1"), F.avg(two).alias("recall_2"),
        count(one > two).alias("wins_1"), count(two > one).alias("wins_2"), count(one == two).alias("ties"),
    )
    return totals.select("*", F.try_divide(F.col("wins_1") - F.col("wins_2"), F.sqrt(F.col("wins_1") + F.col("wins_2"))).alias("sign_z"))


def system_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return compare_systems(eval_jobs.unigram_recall(spark, folder))


ENGLISH_SHARE = 0.2

FEED_LANGUAGE_MISMATCH_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS source, article_id, feed, lang, tokens, stop_share FROM (
  SELECT article_id, regexp_replace(feed, '^\\s+|\\s+$', '', 'g') AS feed, lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')) AS lang,
    len(words) AS tokens, len(list_filter(words, lambda w: w IN ({STOP_LIST_SQL}))) / len(words) AS stop_share
  FROM (SELECT *, regexp_extract_all(lower(text), '[a-z0-9_]+') AS words FROM {table}
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY revision DESC) = 1) WHERE len(words) > 0)
WHERE lang <> '' AND (lang = 'en') <> (stop_share >= {ENGLISH_SHARE})"""
    for table in ("article_feed", "trial_feeds")
)


def mislabelled(articles: DataFrame) -> DataFrame:
    """Articles declared English with few English stop words, or declared otherwise with many."""
    words = word_tokens("text")
    lang = F.lower(F.regexp_replace("lang", r"^\s+|\s+$", ""))
    stops = F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS)))
    shares = articles.select("article_id", normalized_feed().alias("feed"), lang.alias("lang"), F.size(words).cast("long").alias("tokens"), stops.alias("stops"))
    judged = shares.where("lang <> '' AND tokens > 0").select("article_id", "feed", "lang", "tokens", (F.col("stops") / F.col("tokens")).alias("stop_share"))
    return judged.where((F.col("lang") == "en") != (F.col("stop_share") >= ENGLISH_SHARE))


def feed_language_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Mislabelled current articles of the regular and the trial feeds."""
    found = [mislabelled(current_articles(read_table(spark, folder, name))).select(F.lit(name).alias("source"), "*") for name in ("article_feed", "trial_feeds")]
    return found[0].unionByName(found[1])

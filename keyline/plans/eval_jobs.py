"""Jobs over stored summary pairs and over the shared documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.sql import STOP_LIST_SQL, document_ctes, recall_sql
from keyline.operators import evaluation, rouge
from keyline.plans import summarize as plan
from keyline.sources.feed import read_table

PAIR_KEY = ("doc_id", "system")


def summary_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """summary_evals with exact repeats once, partitioned by (doc_id, system)."""
    evals = read_table(spark, folder, "summary_evals").select("doc_id", "system", "predited_summary", "true_summary")
    return evals.dropDuplicates(list(PAIR_KEY))


_DISTINCT_PAIRS = "pairs AS (SELECT DISTINCT doc_id, system, predited_summary, true_summary FROM summary_evals)"

UNIGRAM_RECALL_SQL = (
    f"WITH {_DISTINCT_PAIRS}\nSELECT doc_id, system, {recall_sql('predited_summary', 'true_summary')} AS recall FROM pairs"
)


def unigram_recall(spark: SparkSession, folder: str) -> DataFrame:
    pairs = summary_pairs(spark, folder)
    return pairs.select(*PAIR_KEY, evaluation.unigram_recall("predited_summary", "true_summary").alias("recall"))


def _pair_similarity_sql(source: str, key: str, a: str, b: str) -> str:
    """Two-text TF-IDF cosine in SQL: N = 2, idf ln(4/(df+1))."""
    return f"""sides AS (
  SELECT {key}, 0 AS side, {a} AS t FROM {source} UNION ALL SELECT {key}, 1, {b} FROM {source}
),
side_words AS (
  SELECT {key}, side, w AS word, count(*) AS tf FROM (
    SELECT {key}, side, unnest(regexp_extract_all(lower(t), '[a-z0-9_]+')) AS w FROM sides)
  WHERE w NOT IN ({STOP_LIST_SQL}) GROUP BY ALL
),
side_weights AS (
  SELECT *, tf * ln(4.0 / (count(*) OVER (PARTITION BY {key}, word) + 1.0)) AS x FROM side_words
),
side_norms AS (SELECT {key}, side, sqrt(sum(x * x)) AS norm FROM side_weights GROUP BY ALL),
side_dots AS (
  SELECT p.{key.replace(', ', ', p.')}, sum(p.x * q.x) AS dot FROM side_weights p JOIN side_weights q
    USING ({key}, word) WHERE p.side = 0 AND q.side = 1 GROUP BY ALL
),
pair_sims AS (
  SELECT s.{key.replace(', ', ', s.')},
    CASE WHEN n0.norm IS NOT NULL AND n1.norm IS NOT NULL THEN least(1.0, coalesce(d.dot, 0.0) / (n0.norm * n1.norm)) END AS similarity
  FROM (SELECT DISTINCT {key} FROM {source}) s
  LEFT JOIN side_norms n0 ON {' AND '.join(f'n0.{k} = s.{k}' for k in key.split(', '))} AND n0.side = 0
  LEFT JOIN side_norms n1 ON {' AND '.join(f'n1.{k} = s.{k}' for k in key.split(', '))} AND n1.side = 1
  LEFT JOIN side_dots d ON {' AND '.join(f'd.{k} = s.{k}' for k in key.split(', '))}
)"""


SUMMARY_SIMILARITY_SQL = (
    f"WITH {_DISTINCT_PAIRS},\n"
    + _pair_similarity_sql("pairs", "doc_id, system", "predited_summary", "true_summary")
    + "\nSELECT doc_id, system, similarity FROM pair_sims"
)


def summary_similarity(spark: SparkSession, folder: str) -> DataFrame:
    pairs = summary_pairs(spark, folder)
    return evaluation.text_pair_similarity(pairs, PAIR_KEY, "predited_summary", "true_summary")


SYSTEM_LEADERBOARD_SQL = (
    f"WITH {_DISTINCT_PAIRS},\n"
    + _pair_similarity_sql("pairs", "doc_id, system", "predited_summary", "true_summary")
    + f"""
SELECT p.system, count(*)::BIGINT AS pairs, avg({recall_sql('p.predited_summary', 'p.true_summary')}) AS mean_recall,
  avg(s.similarity) AS mean_similarity,
  count(*) FILTER (WHERE p.predited_summary = p.true_summary)::BIGINT AS exact_matches
FROM pairs p JOIN pair_sims s USING (doc_id, system) GROUP BY p.system"""
)


def system_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean recall and cosine per system over its distinct pairs."""
    pairs = summary_pairs(spark, folder)
    sims = evaluation.text_pair_similarity(pairs, PAIR_KEY, "predited_summary", "true_summary")
    scored = pairs.join(sims, list(PAIR_KEY)).select(
        "system",
        evaluation.unigram_recall("predited_summary", "true_summary").alias("recall"),
        "similarity",
        (F.col("predited_summary") == F.col("true_summary")).alias("_exact"),
    )
    return scored.groupBy("system").agg(
        F.count("*").alias("pairs"),
        F.avg("recall").alias("mean_recall"),
        F.avg("similarity").alias("mean_similarity"),
        F.count(F.when(F.col("_exact"), 1)).alias("exact_matches"),
    )


# --- the shared documents table ----------------------------------------------

SUMMARIZE_DOCUMENTS_SQL = (
    "WITH RECURSIVE docs AS (SELECT doc_id, text, split_part(text, chr(10), 1) AS headline FROM documents),\n"
    + document_ctes("docs", "doc_id")
    + f"""
SELECT s.doc_id, s.summary, d.headline, {recall_sql('s.summary', 'd.headline')} AS recall
FROM summaries s JOIN docs d USING (doc_id)"""
)


def documents_with_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """documents with the first line of each text as its headline, by doc_id.

    Only the text is shuffled. So ranking and assembling the summaries read the same shuffle.
    """
    docs = plan.by_document(read_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    return docs.select("*", F.substring_index("text", "\n", 1).alias("headline"))


def summarize_documents(spark: SparkSession, folder: str) -> DataFrame:
    return plan.summarize_and_score(documents_with_headlines(spark, folder), ["doc_id"])


def rouge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """ROUGE-1, ROUGE-2 and ROUGE-L of every evaluated summary; copies count once."""
    return rouge.rouge_scores(summary_pairs(spark, folder), PAIR_KEY, "predited_summary", "true_summary")

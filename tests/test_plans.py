"""The summarizer's physical plan stays in the JVM and shuffles once."""

import os
from datetime import datetime

from keyline.operators.ranking import textrank_postings
from keyline.plans import article_jobs, eval_jobs
from keyline.plans.summarize import chosen_positions, chosen_sentences
from keyline.sources.feed import FEED_SCHEMA


def test_both_rankings_of_an_article_share_one_graph(spark, tmp_path):
    when, text = datetime(2026, 3, 1), "The red cat sat. A dog saw the red cat. Birds sang. The dog ran to the birds. Rain fell."  # made up for the test
    rows = [(i, 1, "wire", when, when, "en", "Cat", "", text + f" Bird {i} saw rain." * (i % 3)) for i in range(9)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{tmp_path}/article_feed.parquet")
    df = article_jobs.iteration_sensitivity(spark, str(tmp_path))
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    unit = article_jobs._unit(spark, str(tmp_path))
    chosen = lambda n: {r["article_id"]: r["chosen"] for r in chosen_positions(chosen_sentences(textrank_postings(unit, iterations=n))).collect()}
    one, many = chosen(0), chosen(10)
    assert {tuple(map(str, r)) for r in df.collect()} == {tuple(map(str, (i, one[i], many[i], one[i] == many[i]))) for i in range(9)}


def test_texts_of_documents_are_shuffled_once(spark, tmp_path):
    rows = [(i, f"Headline {i}\nThe cat sat. The dog saw the cat. Rain fell.") for i in range(20)]  # made up for the test
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    df = eval_jobs.summarize_documents(spark, str(tmp_path))
    assert {r["headline"] for r in df.collect()} == {f"Headline {i}" for i in range(20)}
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1, final

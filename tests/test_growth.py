"""Plans and batches whose work follows the input, not the updates, copies or files. All rows are made up for the test."""

import math
import os

from pyspark.sql import functions as F

from keyline import session
from keyline.operators import exports, ranking, weighting
from keyline.operators.sentences import sentence_table
from keyline.plans import summarize as plan

TEXT = "Rain fell on the harbour. The harbour flooded after the rain. Boats left the harbour early. Nobody was hurt."


def articles(spark, n=3):
    rows = [(i, TEXT + f" Gate {i} opened after rain." * i) for i in range(n)]
    return plan.by_document(spark.createDataFrame(rows, "article_id long, text string"), ["article_id"])


def units(spark):
    return weighting.unit_postings(weighting.tfidf(sentence_table(articles(spark))))


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def files_under(folder):
    return sum(len(names) for _, _, names in os.walk(folder))


def test_more_updates_sort_nothing_more(spark):
    sorts = lambda n: sum("Sort [" in line for line in planned(ranking.textrank_postings(units(spark), iterations=n)))
    assert sorts(10) == sorts(0) <= 3


def test_convergence_writes_nothing(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = files_under(folder)
    rows = ranking.textrank_until_converged(units(spark)).collect()
    assert len(rows) == 4 + 5 + 6 and min(r.updates for r in rows) > 10
    assert files_under(folder) == before


def test_each_reset_probability_ranks_as_on_its_own(spark):
    unit = units(spark)
    graphs = ranking.sentence_graphs(unit).select(F.explode(F.array(F.lit(0.1), F.lit(0.5))).alias("reset"), "*")
    together = {(r.reset, r.article_id, r.sent_pos): r.score for r in ranking.textrank_graphs(graphs, ["reset", "article_id"], F.col("reset")).collect()}
    alone = {(p, r.article_id, r.sent_pos): r.score for p in (0.1, 0.5) for r in ranking.textrank_postings(unit, reset_prob=p).collect()}
    assert together == alone and len(alone) == 30


def test_small_texts_stay_spread(spark):
    assert articles(spark).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_both_directions_of_a_pair_meet_without_a_join(spark):
    nan = float("nan")
    rows = [(1, "a", "b", 0.5), (1, "b", "a", 0.6), (1, "a", "c", 0.1), (1, "b", "c", nan), (1, "c", "b", 0.2), (1, "c", "c", 1.0), (2, "a", "a", 1.0)]
    report = exports.validate_similarity_exports(spark.createDataFrame(rows, "export_id long, sent_id_1 string, sent_id_2 string, similarity double"))
    assert not [line for line in planned(report) if "Join" in line and "sent_id_1" in line]
    found = {r.export_id: (r.asymmetric, r.missing_reverse, r.self_pairs, r.complete) for r in report.collect()}
    assert found == {1: (1, 1, 1, False), 2: (0, 0, 1, True)}


def test_more_text_goes_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TEXT_OF_TASK", 100)
    size = sum(len(r.text) for r in articles(spark, 20).collect())
    assert articles(spark, 20).rdd.getNumPartitions() == math.ceil(size / 100) > 20


def test_each_text_is_split_into_sentences_once(spark):
    rows = sentence_table(spark.createDataFrame([(1, TEXT), (2, ""), (3, None)], "article_id long, text string"))
    assert sum(line.count("regexp_replace(regexp_replace(") for line in planned(rows)) == 1
    assert [r.article_id for r in rows.collect()] == [1] * 4

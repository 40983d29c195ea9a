"""The summarizer on small documents written here, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from keyline.operators import evaluation
from keyline.operators.sentences import sentence_table, split_sentences
from keyline.plans import summarize as plan

EXAMPLE = "Cats chase mice. Dogs chase cats. Mice eat cheese, cheese. Rain falls. It is. Dogs bark."
HEADLINE = "Cats chase the cats"


def articles(spark, rows):
    df = spark.createDataFrame(rows, "article_id long, headline string, text string")
    return plan.by_document(df, ["article_id"])


def scores(spark, rows, iterations=10):
    s = sentence_table(articles(spark, rows))
    out = plan.sentence_scores(s, iterations=iterations).orderBy("article_id", "sent_pos").collect()
    return [(r.article_id, r.sent_pos, r.score) for r in out]


@pytest.mark.parametrize(
    "iterations,expected",
    [
        (0, {0: 0.433319, 1: 0.454786, 2: 0.185214, 3: 0.15, 5: 0.206681}),
        (10, {0: 1.203606, 1: 1.376291, 2: 0.355960, 3: 0.15, 5: 0.528645}),
    ],
)
def test_worked_example_scores_for_two_ids(spark, iterations, expected):
    got = scores(spark, [(1, HEADLINE, EXAMPLE), (2, HEADLINE, EXAMPLE)], iterations)
    for article in (1, 2):
        mine = {pos: s for a, pos, s in got if a == article}
        assert mine.keys() == expected.keys()
        for pos, value in expected.items():
            assert math.isclose(mine[pos], value, abs_tol=1e-6)


def test_worked_example_summary_and_recall(spark):
    out = plan.summarize_and_score(articles(spark, [(7, HEADLINE, EXAMPLE)])).collect()
    assert len(out) == 1
    assert out[0].summary == "cats chase mice.. dogs chase cats.. mice eat cheese, cheese.. dogs bark."
    assert out[0].recall == 0.5


def test_summary_size_by_node_count(spark):
    # n = 2..5 distinct sentences with no shared word keep 2, 3, 3, 4 sentences
    words = ["alpha", "bravo", "charlie", "delta", "echo"]
    rows = [(n, "h", " ".join(f"{w}{n}." for w in words[:n])) for n in (2, 3, 4, 5)]
    chosen = plan.chosen_sentences(plan.sentence_scores(sentence_table(articles(spark, rows))))
    counts = {r.article_id: r["count"] for r in chosen.groupBy("article_id").count().collect()}
    assert counts == {2: 2, 3: 3, 4: 3, 5: 4}


def test_documents_without_a_graph_give_no_row(spark):
    rows = [
        (1, "h", None),
        (2, "h", ""),
        (3, "h", "Only one sentence here."),
        (4, "h", "It is. They were. And the."),
        (5, "h", "   \n\t\n  "),
    ]
    assert plan.summarize_and_score(articles(spark, rows)).count() == 0


def test_sentences_sharing_no_word_score_alpha_and_first_three_win(spark):
    text = "Apples grow. Bikes roll. Clouds drift. Drums beat."
    got = scores(spark, [(1, "h", text)])
    assert all(math.isclose(s, 0.15, abs_tol=1e-12) for _, _, s in got)
    chosen = plan.chosen_sentences(plan.sentence_scores(sentence_table(articles(spark, [(1, "h", text)]))))
    assert sorted(r.sent_pos for r in chosen.collect()) == [0, 1, 2]


def test_recall_edges(spark):
    df = spark.createDataFrame(
        [(1, "a b", None), (2, "a b", ""), (3, "a b", "..."), (4, "quick brown", "Quick brown"),
         (5, "x", "the the cat")],
        "id int, summary string, headline string",
    )
    got = {r.id: r.recall for r in df.select("id", evaluation.unigram_recall("summary", "headline").alias("recall")).collect()}
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == 1.0
    assert got[5] == 0.0


def test_tokens_are_ascii_runs(spark):
    df = spark.createDataFrame([(1, "h", "Café a_b don't 1.07 here.")], "article_id long, headline string, text string")
    words = (
        sentence_table(df).select(F.regexp_extract_all("sentence", F.lit("[a-z0-9_]+"), 0).alias("w")).collect()[0].w
    )
    assert words == ["caf", "a_b", "don", "t", "1", "07", "here"]


def test_sentence_rules(spark):
    text = "Prof. Dr. Ada paid 1.07 at shop.example.com.Then left!"
    df = spark.createDataFrame([(1, "h", text)], "article_id long, headline string, text string")
    got = [r.sentence for r in split_sentences(df).orderBy("sent_pos").collect()]
    assert got == ["prof. dr. ada paid 1.07 at shop.example.com.", "then left!"]
    ids = [r.sent_id for r in split_sentences(df).orderBy("sent_pos").collect()]
    assert ids == ["1:0", "1:1"]


def test_many_words_and_column_like_words(spark):
    # more than 10,000 distinct words and the word sent_id, in a made-up text
    text = " ".join(f"w{i} sent_id w{i + 1}." for i in range(0, 12000, 2))
    out = plan.summarize_and_score(articles(spark, [(1, "sent_id", text)])).collect()
    assert len(out) == 1 and out[0].recall == 1.0


def test_pair_similarity(spark):
    df = spark.createDataFrame(
        [(1, "Cats chase mice", "Dogs chase cats"), (2, "same words here", "same words here"),
         (3, "apples", "bikes"), (4, "the", "cats"), (5, None, "cats")],
        "id long, a string, b string",
    )
    got = {r.id: r.similarity for r in evaluation.text_pair_similarity(df.repartition("id"), ["id"], "a", "b").collect()}
    assert math.isclose(got[1], 0.256236, abs_tol=1e-6)
    assert math.isclose(got[2], 1.0)
    assert got[3] == 0.0
    assert got[4] is None and got[5] is None


def test_stop_list_equals_spark_ml_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    from keyline.functions.text import STOP_WORDS

    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")

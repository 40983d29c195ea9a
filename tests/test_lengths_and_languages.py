"""Summaries of other lengths and languages, and digests, checked on made-up or small tables."""

import os
from collections import defaultdict

import pytest

from keyline.functions.text import WordRules
from keyline.operators import ranking, sentences, weighting
from keyline.plans import article_jobs, display_jobs, language_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def ranked(spark, folder):
    return display_jobs.ranked_articles(article_jobs.articles(spark, folder)).cache()


@pytest.mark.parametrize("budget", [280, 40, 5000])
def test_a_budget_is_filled_from_the_best_sentence_down(ranked, budget):
    found = {r.article_id: r for r in display_jobs.summaries_within(ranked, budget).collect()}
    for r in ranked.collect():
        taken = []
        for place in r.ranked:
            if len(". ".join(r.sentences[p] for p in [*taken, place])) <= budget:
                taken.append(place)
        summary = ". ".join(r.sentences[p] for p in sorted(taken)) if taken else None
        got = found.pop(r.article_id)
        assert (got.summary, got.sentences, got.chars) == (summary, len(taken), len(summary or ""))
        assert summary is not None or got.recall is None
    assert not found


def test_the_ratio_curve_ends_at_the_default_summary(spark, folder, ranked):
    curve = display_jobs.ratio_curve(ranked).orderBy("ratio").collect()
    whole = article_jobs.summaries_with_recall(spark, folder).selectExpr("count(*)", "count(recall)", "avg(recall)", "avg(length(summary))").first()
    assert [r.ratio for r in curve] == [0.1, 0.2, 0.3, 0.4, 0.5]
    last = curve[-1]
    assert (last.articles, last.scored, last.mean_recall, last.mean_chars) == pytest.approx(tuple(whole))
    assert all(a.mean_recall <= b.mean_recall and a.mean_chars <= b.mean_chars for a, b in zip(curve, curve[1:]))
    fifth = article_jobs.summaries_with_recall(spark, folder, ratio=0.2).selectExpr("avg(length(summary))").first()[0]
    assert fifth == pytest.approx(curve[1].mean_chars)


GERMAN = "Für die Stadt. Der Fluss und für die Häuser. Häuser am Fluss. Die und der."


def test_words_and_stop_words_follow_the_language(spark):
    rows = [(1, " DE ", "Häuser für alle", GERMAN), (2, None, "Häuser", GERMAN), (3, "fr", None, "Le café. Le café noir. La mer.")]
    articles = spark.createDataFrame(rows, "article_id long, lang string, headline string, text string")
    lists = {"en": ["the"], "de": ["für", "die", "der", "und", "am"], "fr": ["le", "la"]}
    found = {r.article_id: r for r in language_jobs.summarize_by_language(articles, lists).collect()}
    assert {i: r.lang for i, r in found.items()} == {1: "de", 2: "en", 3: "fr"}
    assert "die und der" not in found[1].summary and found[1].recall == pytest.approx(2 / 3)
    assert found[2].recall == 1.0 and found[3].recall is None
    rules = WordRules(r"\w+", ["cat"])
    table = sentences.sentence_table(spark.createDataFrame([(1, "A cat. A dog.")], "article_id long, text string"))
    assert {r.word for r in sentences.explode_terms(table, words=rules).collect()} == {"a", "dog"}
    tokens = sentences.tokenize(table, pattern="[a-z]")
    assert sentences.remove_stopwords(tokens, stop_words=["a"]).orderBy("sent_pos").first().filtered == ["c", "t"]


def test_default_lists_have_their_published_sizes(spark):
    assert {lang: len(words) for lang, words in language_jobs.default_stop_words().items()} == {"en": 181, "de": 231, "fr": 156, "es": 313}


def test_each_article_stops_when_its_scores_do(spark, folder):
    unit = weighting.unit_postings(weighting.tfidf(sentences.sentence_table(article_jobs.articles(spark, folder).limit(6))))
    unit = spark.createDataFrame(unit.collect(), unit.schema).repartition("article_id").cache()
    found = defaultdict(dict)
    for r in ranking.textrank_until_converged(unit, tolerance=1e-4, block=5).collect():
        found[r.article_id][r.sent_pos] = (r.score, r.updates)
    updates = {article: {u for _, u in rows.values()} for article, rows in found.items()}
    assert all(len(u) == 1 for u in updates.values()) and len({min(u) for u in updates.values()}) > 1
    for article, (n,) in ((a, tuple(u)) for a, u in updates.items()):
        scores = lambda k: {r.sent_pos: r.score for r in ranking.textrank_postings(unit.where(unit.article_id == article), iterations=k - 1).collect()}
        last, before = scores(n), scores(n - 1)
        assert {p: s for p, (s, _) in found[article].items()} == pytest.approx(last)
        assert max(abs(last[p] - before[p]) for p in last) <= 1e-4


def test_the_sweep_equals_separate_runs(spark, folder):
    probs = (0.05, 0.15, 0.6)
    runs = {p: {r.article_id: (r.summary, r.recall) for r in article_jobs.summaries_with_recall(spark, folder, reset_prob=p).collect()} for p in probs}
    for r in article_jobs.reset_prob_sweep(spark, folder, probs).collect():
        run, recalls = runs[r.reset_prob], [recall for _, recall in runs[r.reset_prob].values() if recall is not None]
        changed = sum(summary != runs[0.15][article][0] for article, (summary, _) in run.items())
        assert (r.articles, r.scored, r.mean_recall) == (len(run), len(recalls), pytest.approx(sum(recalls) / len(recalls)))
        assert r.changed_vs_default >= changed and (changed > 0 or r.changed_vs_default == 0)

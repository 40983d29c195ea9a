"""Approximate reports against exact values of the same tables."""

import os
from collections import defaultdict

import pytest

from keyline.operators import sentences
from keyline.plans import article_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_distinct_words_are_near_the_exact_count(spark, folder):
    current = article_jobs.articles(spark, folder).select("article_id", "text", "feed")
    feeds = {r.article_id: r.feed.strip() for r in current.collect()}
    words = defaultdict(set)
    for r in sentences.explode_terms(sentences.sentence_table(current, ["article_id"]), ["article_id"]).collect():
        words[feeds[r.article_id]].add(r.word)
    found = {r.feed: r for r in article_jobs.approx_distinct_words(spark, folder).collect()}
    assert {feed: r.articles for feed, r in found.items()} == {f: list(feeds.values()).count(f) for f in feeds.values()}
    for feed, r in found.items():
        assert abs(r.distinct_words - len(words[feed])) <= 0.04 * len(words[feed])


def test_recall_quantiles_have_the_right_rank(spark, folder):
    recalls = defaultdict(list)
    for r in article_jobs._current_with_scores(spark, folder).where("recall IS NOT NULL").select("feed", "recall").collect():
        recalls[r.feed.strip()].append(r.recall)
    found = article_jobs.approx_recall_quantiles(spark, folder).collect()
    assert {r.feed: r.scored for r in found} == {feed: len(values) for feed, values in recalls.items()}
    for r in found:
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = (sum(f(x) for x in recalls[r.feed]) / r.scored for f in (lambda x: x < value, lambda x: x <= value))
            assert below <= share <= upto

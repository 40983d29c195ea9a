"""Tables kept current in steps, with runs that stop halfway. All articles are made up for the test."""

import os
from datetime import datetime

import pytest

from keyline.plans import tables
from keyline.sources.feed import FEED_SCHEMA
from keyline.sources.versions import VersionedTable

TEXT = "Rain fell on the harbour. The harbour flooded after the rain. Boats left the harbour early. Nobody was hurt."


def delivery(spark, *rows):
    """Feed rows given as (article, revision, text)."""
    day = datetime(2026, 3, 1)
    return spark.createDataFrame([(a, r, "f", None, day, "en", f"Harbour {r}", None, text) for a, r, text in rows], FEED_SCHEMA)


def summaries(spark, path):
    return {r.article_id: (r.revision, r.headline) for r in tables.read_summaries(spark, path).collect()}


def test_a_run_that_stops_before_its_commit_is_repeated_without_loss(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "summaries")
    tables.refresh_summaries(spark, delivery(spark, (1, 1, TEXT), (2, 1, TEXT)), path)
    second = delivery(spark, (2, 2, TEXT), (3, 1, TEXT), (1, 0, "Old. Older."))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(OSError):
            tables.refresh_summaries(spark, second, path)
    assert summaries(spark, path) == {1: (1, "Harbour 1"), 2: (1, "Harbour 1")}
    want = {1: (1, "Harbour 1"), 2: (2, "Harbour 2"), 3: (1, "Harbour 1")}
    for _ in range(2):
        tables.refresh_summaries(spark, second, path)
        assert summaries(spark, path) == want
    tables.compact_summaries(spark, path)
    assert summaries(spark, path) == want and len(VersionedTable(spark, path).folders()) == 1


def test_an_article_that_no_longer_summarizes_loses_its_row(spark, tmp_path):
    path = str(tmp_path / "summaries")
    tables.refresh_summaries(spark, delivery(spark, (1, 1, TEXT)), path)
    tables.refresh_summaries(spark, delivery(spark, (1, 2, "Gone.")), path)
    assert summaries(spark, path) == {}


def test_a_batch_writes_only_its_own_articles(spark, tmp_path):
    path = str(tmp_path / "current")
    tables.merge_current(spark, delivery(spark, *[(i, 1, TEXT * 50) for i in range(500)]), path)
    tables.merge_current(spark, delivery(spark, (7, 2, "New."), (7, 2, "New."), (8, 0, "Late.")), path)
    table = VersionedTable(spark, path)
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [500, 2]
    before = {tuple(r) for r in tables.read_current(spark, path).collect()}
    rows = {r[0]: r for r in before}
    assert len(rows) == 500 and (rows[7][1], rows[7][-2]) == (2, 2) and (rows[8][1], rows[8][-2]) == (1, 2)
    tables.compact_current(spark, path)
    assert {tuple(r) for r in tables.read_current(spark, path).collect()} == before


def test_two_runs_cannot_publish_the_same_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.read("a int").collect() == []
    table.append(spark.range(1).selectExpr("1 AS a"))
    with pytest.raises(Exception, match="exist"):
        table._publish(1, ["other"])
    assert [r.a for r in table.read("a int").collect()] == [1] and os.path.isdir(tmp_path / "table" / "versions")


def test_a_history_has_each_text_from_its_arrival_to_the_next(spark, tmp_path):
    path, hour = str(tmp_path / "history"), lambda h: datetime(2026, 3, 1, h)
    other = TEXT.replace("harbour", "river")

    def arrivals(*rows):
        return spark.createDataFrame([(a, r, "f", None, hour(h), "en", "News", None, text) for a, r, h, text in rows], FEED_SCHEMA)

    batches = [
        # Revision 2 comes before 1; 4 and 3 come together.
        arrivals((1, 2, 1, TEXT), (1, 1, 2, other), (1, 3, 4, other), (1, 4, 4, TEXT), (2, 1, 3, "One.")),
        arrivals((1, 5, 6, other), (1, 5, 6, other), (2, 2, 7, TEXT), (2, 1, 3, "One.")),
    ]
    periods = lambda: [(r.article_id, r.revision, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.summary and r.summary[:20]) for r in sorted(tables.read_history(spark, path).collect())]
    tables.record_history(spark, batches[0], path)
    assert periods() == [(1, 2, 1, None, "rain fell on the har"), (2, 1, 3, None, None)]
    for _ in range(2):
        tables.record_history(spark, batches[1], path)
        assert periods() == [(1, 2, 1, 6, "rain fell on the har"), (1, 5, 6, None, "rain fell on the riv"), (2, 1, 3, 7, None), (2, 2, 7, None, "rain fell on the har")]

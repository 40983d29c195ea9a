"""CSV uploads of any name, with files that hold no record. All content is made up for the test."""

from keyline.plans import selector

TEXT = "Rain fell on the harbour. The harbour flooded after the rain. Boats left the harbour early. Nobody was hurt."
HEADER = "headline,title,text\n"


def uploads(folder):
    folder.mkdir()
    (folder / "articles.csv").write_text(HEADER + f'"Harbour floods",,"{TEXT}"\n"Second",,"{TEXT}"\n')
    (folder / "7.csv").write_text(HEADER)
    (folder / "8.csv").write_text("")
    return str(folder)


def rejects(spark, path):
    return {(r.drop_id, r.row_num, r.reason) for r in spark.read.parquet(path).collect()}


EMPTY = {(7, None, "no_records"), (8, None, "invalid_header")}


def test_every_reference_of_an_article_counts(spark):
    evals = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, None)], "doc_id bigint, true_summary string")
    assert [tuple(r) for r in selector.joined_references(evals).collect()] == [(1, "a\nb")]

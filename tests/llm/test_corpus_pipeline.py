"""The pipeline's stages on small made-up documents."""

import os
import random

import numpy as np

import corpus_pipeline


def test_cuts_drop_split_characters_and_keep_replacement_characters(spark):
    passage = "This made-up passage stands in both of the documents, with one end each: "
    texts = [passage + "\u00e9 first", "A real \ufffd stays. " + passage + "\u00e8 second"]  # the last characters share a byte
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    want = "A real \ufffd stays.  second"
    assert left[0] == (texts[0], len(texts[0]))
    assert left[1][0].replace(" ", "") == want.replace(" ", "") and left[1][1] == len(left[1][0])


def test_one_near_copy_stays_also_without_ids(spark):
    rng = random.Random(6)
    one, two, three = (" ".join(f"{rng.getrandbits(40):x}" for _ in range(50)) for _ in range(3))
    made_up = [(None, one), (7, one), (5, one), (5, one), (None, two), (None, two), (None, three)]
    docs = spark.createDataFrame(made_up, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(5, one), (None, two), (None, three)], key=str)


def test_all_stages_pack_what_the_earlier_ones_keep(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    kept, counts = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] // 2
    texts = [r["text"] for r in kept.collect()]
    assert len({"".join(t.split()) for t in texts}) == len(texts)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in kept.collect()}
    used = np.bincount([r["sequence_id"] for r in pieces], [r["length"] for r in pieces])
    assert used.max() <= 2048 and len(used) <= -(-used.sum() // 2048) + 1


def test_columns_named_like_those_of_an_operator_stay(spark):
    docs = spark.createDataFrame([(1, "text " * 20, 100, "mine"), (2, "text " * 20, 100, "too")], "doc_id bigint, text string, n_chars int, repeats string")
    assert [r["repeats"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()] == ["mine"]

"""Distributed numbering against a plain window, on more rows than the range sampler looks at."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyline.operators.ordering import dense_ids, rank_within_groups


def nodes(spark):
    hot = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 150_000, 1, 12).select(hot.alias("export_id"), F.xxhash64("id").alias("score"), "id")


def test_positions_equal_a_window_with_a_hot_group(spark):
    ranked = rank_within_groups(nodes(spark), ["export_id"], [F.desc("score"), F.asc("id")], partitions=16)
    window = Window.partitionBy("export_id").orderBy(F.desc("score"), F.asc("id"))
    plain = nodes(spark).select("id", F.row_number().over(window).alias("want"))
    joined = ranked.join(plain, "id")
    assert joined.count() == 150_000
    assert joined.filter("position <> want").count() == 0


def test_dense_ids_have_no_gaps(spark):
    ids = dense_ids(nodes(spark).unionByName(nodes(spark)), "score", partitions=16)
    wrong = ids.select("doc_id", (F.row_number().over(Window.orderBy("score")) - 1).alias("want")).filter("doc_id <> want")
    assert ids.count() == 150_000
    assert wrong.count() == 0

"""Jobs over dumped sentence-similarity tables, each ``(spark, folder)``.

They read ``<folder>/sentence_similarity.parquet``. The ``*_SQL`` constants
state the same results in DuckDB over a table named ``sentence_similarity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import exports
from keyline.sources.feed import read_table


def similarity_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentence_similarity").select(
        "export_id", "sent_id_1", "sent_id_2", "similarity", "exported_at"
    )


DROP_SELF_PAIRS_SQL = (
    "SELECT export_id, sent_id_1, sent_id_2, similarity, exported_at FROM sentence_similarity "
    "WHERE sent_id_1 <> sent_id_2"
)


def drop_self_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return exports.drop_self_pairs(similarity_table(spark, folder))


_EDGES_CTE = """edges AS (
  SELECT DISTINCT export_id, sent_id_1, sent_id_2,
    CASE WHEN similarity IS NULL OR isnan(similarity) OR similarity < 0 THEN 0.0
         WHEN similarity > 1 THEN 1.0 ELSE similarity END AS similarity
  FROM sentence_similarity WHERE sent_id_1 <> sent_id_2
),
nodes AS (
  SELECT export_id, sent_id, count(*) OVER (PARTITION BY export_id) AS n FROM (
    SELECT DISTINCT export_id, sent_id FROM (
      SELECT export_id, sent_id_1 AS sent_id FROM sentence_similarity
      UNION ALL SELECT export_id, sent_id_2 FROM sentence_similarity))
),
outs AS (
  SELECT n.export_id, n.sent_id, coalesce(sum(e.similarity), 0.0) AS out_weight
  FROM nodes n LEFT JOIN edges e ON e.export_id = n.export_id AND e.sent_id_1 = n.sent_id
  GROUP BY ALL
),
trans AS (
  SELECT e.export_id, e.sent_id_1, e.sent_id_2, e.similarity, o.out_weight,
    CASE WHEN o.out_weight > 0 THEN e.similarity / o.out_weight ELSE 0.0 END AS weight
  FROM edges e JOIN outs o ON o.export_id = e.export_id AND o.sent_id = e.sent_id_1
)"""


def _scores_cte(updates: int) -> str:
    """Ranks after each update; every node also sends itself a zero-weight
    message so that nodes without incoming edges keep a row (score alpha)."""
    return f"""paths AS (
  SELECT export_id, sent_id_1, sent_id_2, weight FROM trans
  UNION ALL SELECT export_id, sent_id, sent_id, 0.0 FROM nodes
),
msgs AS (
  SELECT 0 AS it, export_id, sent_id, 1.0 / n AS score FROM nodes
  UNION ALL
  SELECT r.it + 1, t.export_id, t.sent_id_2, 0.15 + 0.85 * sum(r.score * t.weight)
  FROM msgs r JOIN paths t ON t.export_id = r.export_id AND t.sent_id_1 = r.sent_id
  WHERE r.it < {updates}
  GROUP BY r.it, t.export_id, t.sent_id_2
)"""


def _export_sql(select: str) -> str:
    return "WITH RECURSIVE " + _EDGES_CTE + ",\n" + select


CLEAN_SIMILARITY_EXPORT_SQL = "WITH " + _EDGES_CTE + "\nSELECT export_id, sent_id_1, sent_id_2, similarity FROM edges"


def clean_similarity_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.clean_similarity_export(similarity_table(spark, folder))


GRAPH_NODES_SQL = "WITH " + _EDGES_CTE + "\nSELECT export_id, sent_id, n, 1.0 / n AS init_rank FROM nodes"


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return exports.graph_nodes(similarity_table(spark, folder))


OUT_WEIGHTS_SQL = "WITH " + _EDGES_CTE + "\nSELECT export_id, sent_id, out_weight FROM outs"


def out_weights(spark: SparkSession, folder: str) -> DataFrame:
    table = similarity_table(spark, folder)
    return exports.out_weights(exports.clean_similarity_export(table), exports.graph_nodes(table))


TRANSITION_WEIGHTS_SQL = (
    "WITH " + _EDGES_CTE + "\nSELECT export_id, sent_id_1, sent_id_2, similarity, out_weight, weight FROM trans"
)


def _transitions(table: DataFrame) -> DataFrame:
    edges = exports.clean_similarity_export(table)
    return exports.transition_weights(edges, exports.out_weights(edges, exports.graph_nodes(table)))


def transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _transitions(similarity_table(spark, folder))


TEXTRANK_STEP_SQL = _export_sql(_scores_cte(1) + "\nSELECT export_id, sent_id, score FROM msgs WHERE it = 1")


def textrank_step(spark: SparkSession, folder: str) -> DataFrame:
    table = similarity_table(spark, folder)
    nodes = exports.graph_nodes(table)
    return exports.textrank_step(_transitions(table), exports.initial_ranks(nodes), nodes)


TEXTRANK_SQL = _export_sql(_scores_cte(11) + "\nSELECT export_id, sent_id, score FROM msgs WHERE it = 11")


def textrank(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_ranks(similarity_table(spark, folder))


def _chosen_sql(it: int, prefix: str) -> str:
    return f"""{prefix}chosen AS (
  SELECT * FROM (
    SELECT m.export_id, m.sent_id, n.n,
      row_number() OVER (PARTITION BY m.export_id ORDER BY round(m.score, 9) DESC, length(m.sent_id), m.sent_id) AS position
    FROM msgs m JOIN nodes n USING (export_id, sent_id) WHERE m.it = {it} AND n.n >= 2
  ) WHERE position <= (n + 1) // 2 + 1
)"""


RANK_SIMILARITY_EXPORT_SQL = _export_sql(
    _scores_cte(11) + ",\n" + _chosen_sql(11, "")
    + """
SELECT export_id, list(sent_id ORDER BY position) AS top_sent_ids, max(n)::BIGINT AS n,
  ((max(n) + 1) // 2 + 1)::INTEGER AS k FROM chosen GROUP BY export_id"""
)


def rank_similarity_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.rank_similarity_export(similarity_table(spark, folder))


EXPORT_RANK_AGREEMENT_SQL = _export_sql(
    _scores_cte(11) + ",\n" + _chosen_sql(1, "one_") + ",\n" + _chosen_sql(11, "many_")
    + """
SELECT a.export_id, max(a.n)::BIGINT AS n, ((max(a.n) + 1) // 2 + 1)::INTEGER AS k,
  (SELECT count(*) FROM one_chosen x JOIN many_chosen y USING (export_id, sent_id) WHERE x.export_id = a.export_id)::INTEGER AS common,
  (SELECT count(*) FROM one_chosen x JOIN many_chosen y USING (export_id, sent_id) WHERE x.export_id = a.export_id)
    = ((max(a.n) + 1) // 2 + 1) AS same
FROM one_chosen a GROUP BY a.export_id"""
)


def export_rank_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen sets after one update and after eleven, compared per export."""
    table = similarity_table(spark, folder)
    nodes = exports.graph_nodes(table)
    transitions = _transitions(table)
    one = exports.top_ranked(exports.textrank(transitions, nodes, iterations=0), nodes)
    many = exports.top_ranked(exports.textrank(transitions, nodes, iterations=10), nodes)
    common = one.join(many.select("export_id", "sent_id"), ["export_id", "sent_id"]).groupBy("export_id").agg(
        F.count("*").alias("_common")
    )
    per_export = one.groupBy("export_id").agg(F.first("n").alias("n"), F.first("k").alias("k"))
    joined = per_export.join(common, "export_id", "left")
    shared = F.coalesce(F.col("_common"), F.lit(0)).cast("int")
    return joined.select("export_id", "n", "k", shared.alias("common"), (shared == F.col("k")).alias("same"))


VALIDATE_SIMILARITY_EXPORTS_SQL = """WITH d AS (SELECT DISTINCT * FROM sentence_similarity),
ns AS (SELECT * FROM d WHERE sent_id_1 <> sent_id_2),
nodes AS (SELECT export_id, count(DISTINCT sent_id) AS nodes FROM (
  SELECT export_id, sent_id_1 AS sent_id FROM sentence_similarity UNION ALL
  SELECT export_id, sent_id_2 FROM sentence_similarity) GROUP BY ALL),
sym AS (SELECT a.export_id, count(*) FILTER (WHERE a.sent_id_1 < a.sent_id_2 AND b.sent_id_1 IS NOT NULL
    AND a.similarity IS NOT NULL AND NOT isnan(a.similarity) AND b.similarity IS NOT NULL AND NOT isnan(b.similarity)
    AND abs(a.similarity - b.similarity) > 1e-9) AS asymmetric,
  count(*) FILTER (WHERE b.sent_id_1 IS NULL) AS missing_reverse, count(*) AS non_self
  FROM ns a LEFT JOIN ns b ON a.export_id = b.export_id AND a.sent_id_1 = b.sent_id_2 AND a.sent_id_2 = b.sent_id_1
  GROUP BY ALL)
SELECT r.export_id, r.rows::BIGINT AS rows, (r.rows - p.dist)::BIGINT AS repeated_rows, p.sources::BIGINT AS sources,
  n.nodes::BIGINT AS nodes, p.self_pairs::BIGINT AS self_pairs, p.missing_values::BIGINT AS missing_values,
  p.above_one::BIGINT AS above_one, coalesce(s.asymmetric, 0)::BIGINT AS asymmetric,
  coalesce(s.missing_reverse, 0)::BIGINT AS missing_reverse, p.sources < n.nodes AS truncated,
  coalesce(s.non_self, 0) = n.nodes * (n.nodes - 1) AS complete
FROM (SELECT export_id, count(*) AS rows FROM sentence_similarity GROUP BY ALL) r
JOIN (SELECT export_id, count(*) AS dist, count(DISTINCT sent_id_1) AS sources,
        count(*) FILTER (WHERE sent_id_1 = sent_id_2) AS self_pairs,
        count(*) FILTER (WHERE similarity IS NULL OR isnan(similarity)) AS missing_values,
        count(*) FILTER (WHERE sent_id_1 <> sent_id_2 AND similarity IS NOT NULL AND NOT isnan(similarity) AND similarity > 1) AS above_one
      FROM (SELECT DISTINCT ON (export_id, sent_id_1, sent_id_2) * FROM sentence_similarity) GROUP BY ALL) p USING (export_id)
JOIN nodes n USING (export_id)
LEFT JOIN sym s USING (export_id)"""


def validate_similarity_exports(spark: SparkSession, folder: str) -> DataFrame:
    return exports.validate_similarity_exports(similarity_table(spark, folder))

"""DuckDB SQL that states the summarizer's results independently of Spark.

The statements are written against tables registered under their own names
(``article_feed``, ``summary_evals``, ...) and serve as reference results in
the tests: the pair table is built explicitly and TextRank runs as a
recursive CTE over it, the textbook form, unlike the Spark plan.
"""

from __future__ import annotations

from keyline.functions.text import STOP_WORDS, sql_string_list

STOP_LIST_SQL = sql_string_list(STOP_WORDS)

# Sentence rules of ``functions.text``, in RE2 syntax with DuckDB's \1.
SENTENCE_ARRAY_SQL = r"""list_filter(string_split_regex(trim(lower(replace(
      regexp_replace(regexp_replace(regexp_replace({text},
        '(?i)(^|[ \t\r\n(])(mr|mrs|ms|dr|prof|corp|ltd|inc|vs)\.', '\1\2' || chr(1), 'g'),
        '([a-z0-9][.!?]["'')]?)([A-Z])', '\1' || chr(10) || '\2', 'g'),
        '([.!?]["'')]*)[ \t]+', '\1' || chr(10), 'g'),
      chr(1), '.')), ' '), ' *[\r\n]+ *'), lambda x: x <> '')"""


def sentence_array_sql(text: str) -> str:
    return SENTENCE_ARRAY_SQL.replace("{text}", text)


def tokens_sql(text: str) -> str:
    """Lower-case ASCII word tokens of a text."""
    return f"regexp_extract_all(lower({text}), '[a-z0-9_]+')"


def recall_sql(summary: str, headline: str) -> str:
    h = tokens_sql(headline)
    s = f"coalesce({tokens_sql(summary)}, [])"
    return (
        f"CASE WHEN {headline} IS NULL OR len({h}) = 0 THEN NULL "
        f"ELSE len(list_intersect(list_distinct({s}), list_distinct({h})))::DOUBLE / len({h}) END"
    )


CURRENT_ARTICLES_CTE = """current_articles AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revision DESC) AS _rn FROM article_feed
  ) WHERE _rn = 1
)"""


def document_ctes(source: str, key: str, text: str = "text", iterations: int = 10, reset_prob: float = 0.15,
                  prefix: str = "") -> str:
    """CTEs from documents to chosen sentences for one key column.

    Defines {p}doc_sentences, {p}sentences, {p}weights, {p}norms, {p}nodes,
    {p}node_counts, {p}cosines, {p}matrix, {p}trans, {p}ranks,
    {p}final_scores, {p}ranked, {p}chosen and {p}summaries (key, summary).
    """
    p = prefix
    updates = iterations + 1
    return f"""{p}doc_sentences AS (
  SELECT {key}, {sentence_array_sql(text)} AS sentences FROM {source} WHERE {text} IS NOT NULL
),
{p}sentences AS (
  SELECT {key}, len(sentences)::BIGINT AS n_sentences, unnest(range(len(sentences)))::INTEGER AS sent_pos,
         unnest(sentences) AS sentence
  FROM {p}doc_sentences
),
{p}terms AS (
  SELECT {key}, n_sentences, sent_pos, unnest(regexp_extract_all(sentence, '[a-z0-9_]+')) AS word FROM {p}sentences
),
{p}tf AS (
  SELECT {key}, n_sentences, sent_pos, word, count(*)::BIGINT AS tf FROM {p}terms
  WHERE word NOT IN ({STOP_LIST_SQL}) GROUP BY ALL
),
{p}weights AS (
  SELECT *, ln((n_sentences + 2.0) / (df + 1.0)) AS idf, tf * ln((n_sentences + 2.0) / (df + 1.0)) AS tf_idf
  FROM (SELECT *, (count(*) OVER (PARTITION BY {key}, word))::BIGINT AS df FROM {p}tf)
),
{p}norms AS (
  SELECT {key}, sent_pos, sqrt(sum(tf_idf * tf_idf)) AS norm FROM {p}weights GROUP BY ALL
),
{p}node_counts AS (
  SELECT {key}, count(*)::BIGINT AS n FROM {p}norms GROUP BY ALL
),
{p}nodes AS (
  SELECT {key}, sent_pos, n FROM {p}norms JOIN {p}node_counts USING ({key}) WHERE n >= 2
),
{p}cosines AS (
  SELECT d.{key}, d.pos_1, d.pos_2, least(1.0, d.dot / (a.norm * b.norm)) AS similarity
  FROM (
    SELECT x.{key}, x.sent_pos AS pos_1, y.sent_pos AS pos_2, sum(x.tf_idf * y.tf_idf) AS dot
    FROM {p}weights x JOIN {p}weights y ON x.{key} = y.{key} AND x.word = y.word AND x.sent_pos <> y.sent_pos
    GROUP BY ALL
  ) d
  JOIN {p}norms a ON a.{key} = d.{key} AND a.sent_pos = d.pos_1
  JOIN {p}norms b ON b.{key} = d.{key} AND b.sent_pos = d.pos_2
),
{p}matrix AS (
  SELECT a.{key}, a.sent_pos AS pos_1, b.sent_pos AS pos_2, coalesce(c.similarity, 0.0) AS similarity
  FROM {p}nodes a JOIN {p}nodes b ON a.{key} = b.{key} AND a.sent_pos <> b.sent_pos
  LEFT JOIN {p}cosines c ON c.{key} = a.{key} AND c.pos_1 = a.sent_pos AND c.pos_2 = b.sent_pos
),
{p}trans AS (
  SELECT m.{key}, m.pos_1, m.pos_2,
         CASE WHEN o.out > 0 THEN m.similarity / o.out ELSE 0.0 END AS w
  FROM {p}matrix m JOIN (SELECT {key}, pos_1, sum(similarity) AS out FROM {p}matrix GROUP BY ALL) o
    USING ({key}, pos_1)
),
{p}ranks AS (
  SELECT 0 AS it, {key}, sent_pos, 1.0 / n AS score FROM {p}nodes
  UNION ALL
  SELECT r.it + 1, t.{key}, t.pos_2, {reset_prob} + {1.0 - reset_prob} * sum(r.score * t.w)
  FROM {p}ranks r JOIN {p}trans t ON r.{key} = t.{key} AND r.sent_pos = t.pos_1
  WHERE r.it < {updates}
  GROUP BY r.it, t.{key}, t.pos_2
),
{p}final_scores AS (
  SELECT {key}, sent_pos, score FROM {p}ranks WHERE it = {updates}
),
{p}ranked AS (
  SELECT f.*, n, (row_number() OVER (PARTITION BY f.{key} ORDER BY round(score, 9) DESC, sent_pos))::INTEGER AS position
  FROM {p}final_scores f JOIN {p}node_counts USING ({key})
),
{p}chosen AS (
  SELECT * FROM {p}ranked WHERE position <= (n + 1) // 2 + 1
),
{p}summaries AS (
  SELECT c.{key}, string_agg(s.sentence, '. ' ORDER BY s.sent_pos) AS summary
  FROM {p}chosen c JOIN {p}sentences s ON s.{key} = c.{key} AND s.sent_pos = c.sent_pos
  GROUP BY ALL
)"""


def article_sql(select: str, iterations: int = 10, reset_prob: float = 0.15) -> str:
    """A statement over current articles with the document CTEs defined."""
    return (
        "WITH RECURSIVE "
        + CURRENT_ARTICLES_CTE
        + ",\n"
        + document_ctes("current_articles", "article_id", iterations=iterations, reset_prob=reset_prob)
        + "\n"
        + select
    )

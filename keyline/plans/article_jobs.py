"""Jobs over the article feed, one function per result, each ``(spark, folder)``.

Every job reads ``<folder>/article_feed.parquet``, reduces it to the current
revision of each article and runs the summarizer's operators over all
articles at once. The ``*_SQL`` constants state the same results in DuckDB
SQL over a table named ``article_feed``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.scoring import summary_size
from keyline.functions.sql import (
    CURRENT_ARTICLES_CTE,
    STOP_LIST_SQL,
    article_sql,
    document_ctes,
    recall_sql,
    tokens_sql,
)
from keyline.operators import evaluation, ranking, sentences, similarity, weighting
from keyline.plans import summarize as plan
from keyline.session import written
from keyline.sources.feed import current_articles, read_feed

KEY = ("article_id",)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles of the feed, hash-partitioned by article_id."""
    return current_articles(read_feed(spark, folder))


def _sentence_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.sentence_table(articles(spark, folder), KEY)


def _unit(spark: SparkSession, folder: str) -> DataFrame:
    return weighting.unit_postings(weighting.tfidf(_sentence_rows(spark, folder), KEY), KEY)


def _scores(spark: SparkSession, folder: str, iterations: int = ranking.DEFAULT_ITERATIONS,
            reset_prob: float = ranking.DEFAULT_RESET_PROB) -> DataFrame:
    return plan.sentence_scores(_sentence_rows(spark, folder), KEY, reset_prob, iterations)


# --- sentences and words ---------------------------------------------------

SPLIT_SENTENCES_SQL = article_sql(
    "SELECT article_id, sent_pos, article_id || ':' || sent_pos AS sent_id, sentence FROM sentences"
)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.split_sentences(articles(spark, folder), KEY)


TOKENIZE_SQL = article_sql(
    "SELECT article_id, sent_pos, regexp_extract_all(sentence, '[a-z0-9_]+') AS words FROM sentences"
)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.tokenize(_sentence_rows(spark, folder), KEY)


REMOVE_STOPWORDS_SQL = article_sql(
    "SELECT article_id, sent_pos, list_filter(regexp_extract_all(sentence, '[a-z0-9_]+'), "
    f"lambda w: w NOT IN ({STOP_LIST_SQL})) AS filtered FROM sentences"
)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.remove_stopwords(sentences.tokenize(_sentence_rows(spark, folder), KEY), KEY)


EXPLODE_TERMS_SQL = article_sql(
    f"SELECT article_id, sent_pos, word FROM terms WHERE word NOT IN ({STOP_LIST_SQL})"
)


def explode_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.explode_terms(_sentence_rows(spark, folder), KEY)


GROUP_SENTENCES_SQL = article_sql(
    "SELECT article_id, list(sentence ORDER BY sent_pos) AS sentences, "
    "list(article_id || ':' || sent_pos ORDER BY sent_pos) AS sent_ids FROM sentences GROUP BY article_id"
)


def group_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.group_sentences(split_sentences(spark, folder), KEY)


SENTENCE_COUNTS_SQL = article_sql(
    "SELECT s.article_id, count(*)::BIGINT AS n_sentences, count(n.sent_pos)::BIGINT AS n_nodes "
    "FROM sentences s LEFT JOIN norms n USING (article_id, sent_pos) GROUP BY s.article_id"
)


def sentence_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.sentence_counts(_sentence_rows(spark, folder), KEY)


# --- weighting -------------------------------------------------------------

TERM_FREQUENCY_SQL = article_sql("SELECT article_id, sent_pos, word, tf FROM tf")


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return weighting.term_frequency(sentences.explode_terms(_sentence_rows(spark, folder), KEY), KEY)


SENTENCE_FREQUENCY_SQL = article_sql("SELECT DISTINCT article_id, word, df FROM weights")


def sentence_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return weighting.sentence_frequency(sentences.explode_terms(_sentence_rows(spark, folder), KEY), KEY)


IDF_SQL = article_sql("SELECT DISTINCT article_id, word, df, idf FROM weights")


def idf(spark: SparkSession, folder: str) -> DataFrame:
    return weighting.idf_table(weighting.tfidf(_sentence_rows(spark, folder), KEY), KEY)


TFIDF_SQL = article_sql(
    "SELECT article_id, sent_pos, word, tf, df, idf, tf_idf, tf_idf * tf_idf AS squared_tfidf FROM weights"
)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    postings = weighting.tfidf(_sentence_rows(spark, folder), KEY)
    return postings.select("article_id", "sent_pos", "word", "tf", "df", "idf", "tf_idf", "squared_tfidf")


TFIDF_MATRIX_SQL = article_sql(
    """SELECT s.article_id, s.sent_pos,
       map_from_entries(list(struct_pack(k := v.word, v := coalesce(w.tf_idf, 0.0)))) AS weights
FROM (SELECT DISTINCT article_id, sent_pos FROM weights) s
JOIN (SELECT DISTINCT article_id, word FROM weights) v USING (article_id)
LEFT JOIN weights w ON w.article_id = s.article_id AND w.sent_pos = s.sent_pos AND w.word = v.word
GROUP BY s.article_id, s.sent_pos"""
)


def tfidf_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return weighting.tfidf_matrix(weighting.tfidf(_sentence_rows(spark, folder), KEY), KEY)


# --- the sentence graph -----------------------------------------------------

COSINE_PAIRS_SQL = article_sql("SELECT article_id, pos_1, pos_2, similarity FROM cosines WHERE similarity > 0")


def cosine_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.cosine_pairs(_unit(spark, folder), KEY)


SIMILARITY_MATRIX_SQL = article_sql("SELECT article_id, pos_1, pos_2, similarity FROM matrix")


def similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similarity_matrix(_unit(spark, folder), KEY)


SENTENCE_SCORES_SQL = article_sql("SELECT article_id, sent_pos, score FROM final_scores")


def sentence_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).select("article_id", "sent_pos", "score")


RANK_SENTENCES_SQL = article_sql("SELECT article_id, sent_pos, position FROM ranked")


def rank_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_sentences(_scores(spark, folder), KEY).select("article_id", "sent_pos", "position")


TOP_SENTENCES_SQL = article_sql("SELECT article_id, sent_pos, position FROM chosen")


def top_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return plan.chosen_sentences(_scores(spark, folder), KEY).select("article_id", "sent_pos", "position")


SUMMARIZE_SQL = article_sql(
    "SELECT article_id, list(article_id || ':' || sent_pos ORDER BY position) AS predicted_sent_ids "
    "FROM chosen GROUP BY article_id"
)


def summarize(spark: SparkSession, folder: str) -> DataFrame:
    return plan.predicted_sentence_ids(plan.chosen_sentences(_scores(spark, folder), KEY), KEY)


def _picked(spark: SparkSession, folder: str, carry=()) -> DataFrame:
    documents = plan.document_sentences(articles(spark, folder), KEY, carry=carry)
    scores = plan.sentence_scores(plan.explode_sentences(documents, KEY), KEY)
    return plan.with_chosen(documents, plan.chosen_sentences(scores, KEY), KEY)


SELECTED_SENTENCES_SQL = article_sql(
    "SELECT c.article_id, c.sent_pos, s.sentence FROM chosen c JOIN sentences s USING (article_id, sent_pos)"
)


def selected_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return plan.selected_sentences(_picked(spark, folder), KEY)


ASSEMBLE_SUMMARY_SQL = article_sql("SELECT article_id, summary FROM summaries")


def assemble_summary(spark: SparkSession, folder: str) -> DataFrame:
    return plan.assemble_summary(_picked(spark, folder), KEY)


SUMMARIZE_AND_SCORE_SQL = article_sql(
    f"""SELECT s.article_id, s.summary, a.headline, {recall_sql('s.summary', 'a.headline')} AS recall
FROM summaries s JOIN current_articles a USING (article_id)"""
)


def summaries_with_recall(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Summary, headline and recall of every current article (lazy)."""
    return plan.summarize_and_score(articles(spark, folder), KEY, **params)


# --- the whole job and its outputs ------------------------------------------

def run_summarize_and_score(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    reset_prob: float = ranking.DEFAULT_RESET_PROB,
    iterations: int = ranking.DEFAULT_ITERATIONS,
    limit: int | None = None,
    sep: str = plan.DEFAULT_SEP,
    fmt: str = "parquet",
    ratio: float = ranking.SUMMARY_RATIO,
) -> DataFrame:
    """The whole job: current articles -> summaries and recall, written twice.

    The result is computed once and written as a table under ``out_dir``
    (which also cuts the lineage); the summaries (article_id, summary,
    headline) and the scores (article_id, recall) are written from that
    table to ``out_dir/summaries`` and ``out_dir/scores``, as Parquet or,
    with ``fmt="text"``, as ``(id,(summary,headline))`` tuple lines. ``limit`` keeps the
    articles with the smallest ids. Returns the result table read back.
    """
    from keyline.sources import sinks

    current = current_articles(feed)
    if limit is not None:
        current = plan.by_document(limit_articles(current, limit), KEY)
    result = plan.summarize_and_score(current, KEY, reset_prob=reset_prob, iterations=iterations, sep=sep, ratio=ratio)
    sinks.write_table(result, f"{out_dir}/result")
    table = spark.read.parquet(f"{out_dir}/result")
    if fmt == "text":
        sinks.write_lines(sinks.summary_lines(table), f"{out_dir}/summaries")
        sinks.write_lines(sinks.score_lines(table), f"{out_dir}/scores")
    else:
        sinks.write_table(table.select("article_id", "summary", "headline"), f"{out_dir}/summaries", fmt)
        sinks.write_table(table.select("article_id", "recall"), f"{out_dir}/scores", fmt)
    return table


def summarize_and_score(spark: SparkSession, folder: str) -> DataFrame:
    from keyline.session import scratch_dir

    return run_summarize_and_score(spark, read_feed(spark, folder), scratch_dir(spark, "summarize_and_score"))


WORD_SETS_SQL = article_sql(
    f"""SELECT s.article_id,
  list_sort(list_distinct({tokens_sql('s.summary')})) AS summary_words,
  list_sort(list_distinct(coalesce({tokens_sql('a.headline')}, []))) AS headline_words,
  coalesce(len({tokens_sql('a.headline')}), 0)::INTEGER AS headline_tokens,
  list_sort(list_filter(list_distinct(coalesce({tokens_sql('a.headline')}, [])), lambda w: length(w) > 3)) AS long_headline_words
FROM summaries s JOIN current_articles a USING (article_id)"""
)


def word_sets(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.word_sets(summaries_with_recall(spark, folder), KEY)


WRITE_SUMMARIES_SQL = article_sql(
    "SELECT '(' || s.article_id || ',(' || s.summary || ',' || coalesce(a.headline, 'null') || '))' AS line "
    "FROM summaries s JOIN current_articles a USING (article_id)"
)


def write_summaries(spark: SparkSession, folder: str) -> DataFrame:
    from keyline.session import scratch_dir
    from keyline.sources import sinks

    path = scratch_dir(spark, "write_summaries")
    sinks.write_lines(sinks.summary_lines(summaries_with_recall(spark, folder)), path)
    return sinks.read_lines(spark, path)


WRITE_SCORES_SQL = article_sql(
    f"SELECT '(' || s.article_id || ',' || coalesce(({recall_sql('s.summary', 'a.headline')})::VARCHAR, 'null') || ')' AS line "
    "FROM summaries s JOIN current_articles a USING (article_id)"
)


def write_scores(spark: SparkSession, folder: str) -> DataFrame:
    from keyline.session import scratch_dir
    from keyline.sources import sinks

    path = scratch_dir(spark, "write_scores")
    sinks.write_lines(sinks.score_lines(summaries_with_recall(spark, folder)), path)
    return sinks.read_lines(spark, path)


def _summary_headline_cosine_sql() -> str:
    from keyline.plans.eval_jobs import _pair_similarity_sql

    return article_sql(
        ",\nsh AS (SELECT s.article_id, s.summary, a.headline FROM summaries s JOIN current_articles a USING (article_id)),\n"
        + _pair_similarity_sql("sh", "article_id", "summary", "headline")
        + "\nSELECT article_id, similarity FROM pair_sims"
    )


def summary_headline_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Two-text TF-IDF cosine of each summary against its headline.

    The summaries are written first, as the comparison reads them twice.
    """
    scored = plan.by_document(written(summaries_with_recall(spark, folder).select("article_id", "summary", "headline"), "summaries"), KEY)
    return evaluation.text_pair_similarity(scored, KEY, "summary", "headline")


SUMMARY_COMPRESSION_SQL = article_sql(
    """SELECT c.article_id, s.n_sentences, c.n AS n_nodes, ((c.n + 1) // 2 + 1)::INTEGER AS k,
  length(a.text)::BIGINT AS text_chars, length(m.summary)::BIGINT AS summary_chars,
  length(m.summary) / length(a.text) AS ratio
FROM (SELECT DISTINCT article_id, n FROM chosen) c
JOIN (SELECT DISTINCT article_id, n_sentences FROM sentences) s USING (article_id)
JOIN summaries m USING (article_id)
JOIN current_articles a USING (article_id)"""
)


def summary_compression(spark: SparkSession, folder: str) -> DataFrame:
    picked = _picked(spark, folder, carry=("text",))
    summary = plan.summary_text()
    measured = picked.select(
        "article_id",
        F.size("sentences").cast("long").alias("n_sentences"),
        F.col("n_nodes").cast("long").alias("n_nodes"),
        F.col("k").cast("int").alias("k"),
        F.length("text").cast("long").alias("text_chars"),
        F.length(summary).cast("long").alias("summary_chars"),
    )
    return measured.select("*", (F.col("summary_chars") / F.col("text_chars")).alias("ratio"))


TOP_KEYWORDS_SQL = article_sql(
    """SELECT article_id, rank, word, weight FROM (
  SELECT article_id, word, weight,
    (row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 9) DESC, word))::INTEGER AS rank
  FROM (SELECT article_id, word, sum(tf_idf) AS weight FROM weights GROUP BY ALL)
) WHERE rank <= 5"""
)


def top_keywords(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    from pyspark.sql import Window

    postings = weighting.tfidf(_sentence_rows(spark, folder), KEY)
    weights = postings.groupBy("article_id", "word").agg(F.sum("tf_idf").alias("weight"))
    order = Window.partitionBy("article_id").orderBy(F.desc(F.round("weight", 9)), F.asc("word"))
    ranked = weights.select("article_id", "word", "weight", F.row_number().over(order).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top).select("article_id", "rank", "word", "weight")


DOCUMENT_GRAPH_STATS_SQL = article_sql(
    """SELECT s.article_id, s.n_sentences, coalesce(c.n, 0)::BIGINT AS n_nodes,
  (coalesce(c.n, 0) - coalesce(z.connected, 0))::BIGINT AS isolated_nodes,
  coalesce(z.pairs, 0)::BIGINT AS nonzero_pairs,
  CASE WHEN c.n >= 2 THEN ((c.n + 1) // 2 + 1)::INTEGER END AS k,
  coalesce(t.tie, false) AS tie_at_cut
FROM (SELECT article_id, max(n_sentences) AS n_sentences FROM sentences GROUP BY ALL) s
LEFT JOIN node_counts c USING (article_id)
LEFT JOIN (SELECT article_id, count(DISTINCT pos_1) AS connected, count(*) AS pairs
           FROM cosines WHERE similarity > 0 GROUP BY ALL) z USING (article_id)
LEFT JOIN (SELECT a.article_id, round(a.score, 9) = round(b.score, 9) AS tie
           FROM ranked a JOIN ranked b ON a.article_id = b.article_id AND b.position = a.position + 1
           WHERE a.position = (a.n + 1) // 2 + 1) t USING (article_id)"""
)


def document_graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    rows = _sentence_rows(spark, folder)
    unit = weighting.unit_postings(weighting.tfidf(rows, KEY), KEY)
    counts = rows.groupBy("article_id").agg(F.max("n_sentences").alias("n_sentences"))
    nodes = unit.where("first").groupBy("article_id").agg(F.count("*").alias("n_nodes"))
    pairs = similarity.cosine_pairs(unit, KEY)
    pair_counts = pairs.groupBy("article_id").agg(
        F.count("*").alias("nonzero_pairs"), F.count_distinct("pos_1").alias("_connected")
    )
    ranked = ranking.rank_sentences(ranking.textrank_postings(unit, KEY), KEY)
    k = summary_size("n_nodes")
    cut = ranked.where((F.col("position") == k) | (F.col("position") == k + 1))
    ties = cut.groupBy("article_id").agg(
        ((F.count("*") == 2) & (F.min(F.round("score", 9)) == F.max(F.round("score", 9)))).alias("tie_at_cut")
    )
    stats = counts.join(nodes, "article_id", "left").join(pair_counts, "article_id", "left").join(ties, "article_id", "left")
    n = F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long")
    return stats.select(
        "article_id",
        F.col("n_sentences").cast("long").alias("n_sentences"),
        n.alias("n_nodes"),
        (n - F.coalesce(F.col("_connected"), F.lit(0))).cast("long").alias("isolated_nodes"),
        F.coalesce(F.col("nonzero_pairs"), F.lit(0)).cast("long").alias("nonzero_pairs"),
        F.when(n >= 2, summary_size(n)).alias("k"),
        F.coalesce(F.col("tie_at_cut"), F.lit(False)).alias("tie_at_cut"),
    )


ITERATION_SENSITIVITY_SQL = (
    "WITH RECURSIVE " + CURRENT_ARTICLES_CTE + ",\n"
    + document_ctes("current_articles", "article_id", iterations=0, prefix="one_") + ",\n"
    + document_ctes("current_articles", "article_id", iterations=10, prefix="many_") + "\n"
    + """SELECT a.article_id, a.chosen_1, b.chosen_11, a.chosen_1 = b.chosen_11 AS same
FROM (SELECT article_id, list(sent_pos ORDER BY sent_pos) AS chosen_1 FROM one_chosen GROUP BY ALL) a
JOIN (SELECT article_id, list(sent_pos ORDER BY sent_pos) AS chosen_11 FROM many_chosen GROUP BY ALL) b USING (article_id)"""
)


def iteration_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The sentences chosen after one update and after eleven, from one graph of each article."""
    keys = ("iterations", "article_id")
    settings = F.explode(F.array(F.lit(0), F.lit(10)))
    graphs = ranking.sentence_graphs(_unit(spark, folder), KEY).select(settings.alias("iterations"), "*")
    scores = ranking.textrank_graphs(graphs, keys, iterations=F.col("iterations"))
    # Both rankings of an article meet in one task, where they are ordered and compared.
    chosen = plan.chosen_positions(plan.chosen_sentences(scores.repartition("article_id"), keys), keys)
    after = lambda iterations: F.max(F.when(F.col("iterations") == iterations, F.col("chosen")))
    both = chosen.groupBy("article_id").agg(after(0).alias("chosen_1"), after(10).alias("chosen_11"))
    return both.select("*", (F.col("chosen_1") == F.col("chosen_11")).alias("same"))


def textrank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.textrank_until_converged(_unit(spark, folder), KEY).select("article_id", "sent_pos", "score", "updates")


RESET_PROBS = (0.05, 0.10, 0.15, 0.20, 0.30, 0.50)


def reset_prob_sweep(spark: SparkSession, folder: str, reset_probs=RESET_PROBS, default: float = 0.15) -> DataFrame:
    """Mean recall per reset probability, all settings in one plan.

    Each article's sentence graph is built once and ranked with every setting in
    turn; the setting becomes part of every later key, so all settings stay
    side by side inside the same article partitions.
    """
    keys = ("reset_prob", "article_id")
    documents = plan.document_sentences(articles(spark, folder), KEY, carry=("headline",))
    unit = weighting.unit_postings(weighting.tfidf(plan.explode_sentences(documents, KEY), KEY), KEY)
    settings = F.explode(F.array(*[F.lit(float(a)) for a in reset_probs]))
    graphs = ranking.sentence_graphs(unit, KEY).select(settings.alias("reset_prob"), "*")
    scores = ranking.textrank_graphs(graphs, keys, F.col("reset_prob"))
    chosen = plan.chosen_positions(plan.chosen_sentences(scores, keys), keys)
    picked = documents.join(chosen, "article_id")
    scored = picked.select(
        "reset_prob", "article_id", "chosen",
        evaluation.unigram_recall(plan.summary_text(), "headline").alias("recall"),
    )
    # An article's results, one for each setting, are compared in place.
    settled = scored.groupBy("article_id").agg(F.collect_list(F.struct("reset_prob", "chosen", "recall")).alias("_all"))
    base = F.get(F.filter("_all", lambda s: s["reset_prob"] == default), 0)["chosen"]
    compared = settled.select(base.alias("_base"), F.explode("_all").alias("_s")).select("_base", "_s.*")
    return compared.groupBy("reset_prob").agg(
        F.count("*").alias("articles"),
        F.count("recall").alias("scored"),
        F.avg("recall").alias("mean_recall"),
        F.count(F.when(~F.coalesce(F.col("chosen") == F.col("_base"), F.lit(False)), 1)).alias("changed_vs_default"),
    )


# --- feed reports -------------------------------------------------------------

BLANK = r"^[ \t\n\r\f\x0B]*$"


def _blank(c: str):
    return F.col(c).isNull() | F.col(c).rlike(BLANK)


def _trim_ws_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


FEED_QUALITY_REPORT_SQL = f"""WITH f AS (SELECT *, {_trim_ws_sql('feed')} AS nfeed FROM article_feed),
revs AS (SELECT DISTINCT nfeed, article_id, revision, ingested_at FROM f),
ooo AS (SELECT nfeed, article_id, bool_or(prev > ingested_at) AS bad FROM (
  SELECT *, lag(ingested_at) OVER (PARTITION BY nfeed, article_id ORDER BY revision) AS prev FROM revs) GROUP BY ALL),
per_article AS (SELECT nfeed, article_id, count(DISTINCT revision) AS nrev FROM f GROUP BY ALL)
SELECT f.nfeed AS feed, count(*)::BIGINT AS rows, count(DISTINCT f.article_id)::BIGINT AS articles,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (nfeed) FROM f g WHERE g.nfeed = f.nfeed)))::BIGINT AS redeliveries,
  (SELECT count(*) FROM per_article p WHERE p.nfeed = f.nfeed AND p.nrev > 1)::BIGINT AS revised_articles,
  (SELECT count(*) FROM ooo o WHERE o.nfeed = f.nfeed AND o.bad)::BIGINT AS out_of_order,
  count(*) FILTER (WHERE ingested_at > published_at + INTERVAL 24 HOUR)::BIGINT AS late_rows,
  count(*) FILTER (WHERE published_at > ingested_at)::BIGINT AS future_published,
  count(*) FILTER (WHERE text IS NULL OR regexp_matches(text, '{BLANK}'))::BIGINT AS missing_text,
  count(*) FILTER (WHERE headline IS NULL OR regexp_matches(headline, '{BLANK}'))::BIGINT AS missing_headline,
  count(*) FILTER (WHERE feed <> f.nfeed)::BIGINT AS padded_feed
FROM f GROUP BY f.nfeed"""


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: the dirt in its rows. All aggregates combine map-side first."""
    from pyspark.sql import Window

    from keyline.sources.feed import normalized_feed

    feed = read_feed(spark, folder).select("*", normalized_feed("feed").alias("_feed"))
    distinct_rows = feed.dropDuplicates(["article_id", "revision", "_feed"])
    by_article = Window.partitionBy("_feed", "article_id").orderBy("revision")
    revisions = distinct_rows.select(
        "_feed", "article_id", "revision",
        (F.lag("ingested_at").over(by_article) > F.col("ingested_at")).alias("_inverted"),
    )
    per_article = revisions.groupBy("_feed", "article_id").agg(
        F.count("*").alias("_revisions"), F.max(F.coalesce("_inverted", F.lit(False))).alias("_out_of_order")
    )
    article_counts = per_article.groupBy("_feed").agg(
        F.count("*").alias("articles"),
        F.count(F.when(F.col("_revisions") > 1, 1)).alias("revised_articles"),
        F.count(F.when(F.col("_out_of_order"), 1)).alias("out_of_order"),
        F.sum("_revisions").alias("_distinct_rows"),
    )
    row_counts = feed.groupBy("_feed").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("ingested_at") > F.col("published_at") + F.expr("INTERVAL 24 HOURS"), 1)).alias("late_rows"),
        F.count(F.when(F.col("published_at") > F.col("ingested_at"), 1)).alias("future_published"),
        F.count(F.when(_blank("text"), 1)).alias("missing_text"),
        F.count(F.when(_blank("headline"), 1)).alias("missing_headline"),
        F.count(F.when(F.col("feed") != F.col("_feed"), 1)).alias("padded_feed"),
    )
    joined = row_counts.join(article_counts, "_feed")
    return joined.select(
        F.col("_feed").alias("feed"), "rows", "articles",
        (F.col("rows") - F.col("_distinct_rows")).alias("redeliveries"),
        "revised_articles", "out_of_order", "late_rows", "future_published",
        "missing_text", "missing_headline", "padded_feed",
    )


def _current_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every current article with its summary columns (NULL when n < 2)."""
    current = articles(spark, folder)
    documents = plan.document_sentences(current, KEY, carry=("headline", "feed", "ingested_at", "lang", "text"))
    scores = plan.sentence_scores(plan.explode_sentences(documents, KEY), KEY)
    chosen = plan.chosen_positions(plan.chosen_sentences(scores, KEY), KEY)
    joined = documents.join(chosen, "article_id", "left")
    with_summary = joined.select(
        "*", F.when(F.col("chosen").isNotNull(), plan.summary_text()).alias("summary")
    )
    return with_summary.select(
        "*", F.when(F.col("summary").isNotNull(), evaluation.unigram_recall("summary", "headline")).alias("recall")
    )


CURRENT_SCORES_SQL_SELECT = f"""scored AS (
  SELECT a.*, m.summary, c.n AS n_nodes,
    CASE WHEN m.summary IS NOT NULL THEN {recall_sql('m.summary', 'a.headline')} END AS recall
  FROM current_articles a LEFT JOIN summaries m USING (article_id)
  LEFT JOIN node_counts c USING (article_id)
)"""


def _scored_sql(select: str) -> str:
    return article_sql(",\n" + CURRENT_SCORES_SQL_SELECT + "\n" + select)


FEED_DAILY_SCORES_SQL = _scored_sql(
    f"""SELECT {_trim_ws_sql('feed')} AS feed, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
  count(*)::BIGINT AS articles, count(summary)::BIGINT AS summarized, avg(recall) AS mean_recall
FROM scored GROUP BY ALL"""
)


def feed_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    from keyline.sources.feed import normalized_feed

    scored = _current_with_scores(spark, folder)
    return scored.groupBy(normalized_feed("feed").alias("feed"), F.to_date("ingested_at").alias("day")).agg(
        F.count("*").alias("articles"), F.count("summary").alias("summarized"), F.avg("recall").alias("mean_recall")
    )


LANGUAGE_BREAKDOWN_SQL = _scored_sql(
    """SELECT lower(regexp_replace(lang, '\\s', '', 'g')) AS lang, count(*)::BIGINT AS articles,
  count(summary)::BIGINT AS summarized, avg(recall) AS mean_recall,
  avg(CASE WHEN summary IS NOT NULL THEN n_nodes END) AS mean_nodes
FROM scored GROUP BY ALL"""
)


def language_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    scored = _current_with_scores(spark, folder)
    lang = F.lower(F.regexp_replace("lang", r"\s", ""))
    return scored.groupBy(lang.alias("lang")).agg(
        F.count("*").alias("articles"),
        F.count("summary").alias("summarized"),
        F.avg("recall").alias("mean_recall"),
        F.avg(F.when(F.col("summary").isNotNull(), F.col("n_nodes"))).alias("mean_nodes"),
    )


CHOSEN_POSITION_PROFILE_SQL = article_sql(
    """SELECT (10 * s.sent_pos // s.n_sentences)::INTEGER AS decile, count(*)::BIGINT AS sentences,
  count(c.sent_pos)::BIGINT AS chosen, count(c.sent_pos) / count(*) AS share
FROM sentences s JOIN (SELECT DISTINCT article_id FROM chosen) d USING (article_id)
LEFT JOIN chosen c USING (article_id, sent_pos) GROUP BY ALL"""
)


def chosen_position_profile(spark: SparkSession, folder: str) -> DataFrame:
    picked = _picked(spark, folder)
    rows = picked.select(
        F.size("sentences").alias("_n"), "chosen", F.posexplode("sentences").alias("sent_pos", "_s")
    )
    marked = rows.select(
        F.floor(10 * F.col("sent_pos") / F.col("_n")).cast("int").alias("decile"),
        F.array_contains("chosen", F.col("sent_pos")).alias("_chosen"),
    )
    counts = marked.groupBy("decile").agg(
        F.count("*").alias("sentences"), F.count(F.when(F.col("_chosen"), 1)).alias("chosen")
    )
    return counts.select("decile", "sentences", "chosen", (F.col("chosen") / F.col("sentences")).alias("share"))


CORPUS_VOCABULARY_SQL = article_sql(
    """SELECT word, count(DISTINCT article_id)::BIGINT AS articles, count(*)::BIGINT AS sentences,
  sum(tf)::BIGINT AS occurrences FROM tf GROUP BY word"""
)


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus-wide word counts; two aggregation levels, both combined map-side."""
    terms = sentences.explode_terms(_sentence_rows(spark, folder), KEY)
    tf = weighting.term_frequency(terms, KEY)
    per_article = tf.groupBy("article_id", "word").agg(F.count("*").alias("_sentences"), F.sum("tf").alias("_occ"))
    return per_article.groupBy("word").agg(
        F.count("*").alias("articles"),
        F.sum("_sentences").cast("long").alias("sentences"),
        F.sum("_occ").cast("long").alias("occurrences"),
    )


def approx_recall_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of recall per feed (rank error 1 / accuracy)."""
    from keyline.sources.feed import normalized_feed

    scored = _current_with_scores(spark, folder).where(F.col("recall").isNotNull())
    grouped = scored.groupBy(normalized_feed("feed").alias("feed")).agg(
        F.count("*").alias("scored"),
        F.percentile_approx("recall", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select("feed", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct words per feed by HyperLogLog++ (relative error ``rsd``)."""
    from keyline.sources.feed import normalized_feed

    current = articles(spark, folder).select("article_id", "text", normalized_feed("feed").alias("feed"))
    per_feed = current.groupBy("feed").agg(F.count("*").alias("articles"))
    keys = [*KEY, "feed"]
    terms = sentences.explode_terms(sentences.sentence_table(current, keys), keys)
    words = terms.groupBy("feed").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    joined = per_feed.join(words, "feed", "left")
    return joined.select("feed", "articles", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))


UNSUMMARIZED_ARTICLES_SQL = article_sql(
    f"""SELECT a.article_id,
  CASE WHEN a.text IS NULL THEN 'null_text' WHEN regexp_matches(a.text, '{BLANK}') THEN 'blank_text'
       WHEN coalesce(c.n, 0) = 1 THEN 'one_node' ELSE 'no_words' END AS reason,
  coalesce(s.n_sentences, 0)::BIGINT AS n_sentences, coalesce(c.n, 0)::BIGINT AS n_nodes
FROM current_articles a
LEFT JOIN (SELECT article_id, max(n_sentences) AS n_sentences FROM sentences GROUP BY ALL) s USING (article_id)
LEFT JOIN node_counts c USING (article_id)
WHERE coalesce(c.n, 0) < 2"""
)


def unsummarized_articles(spark: SparkSession, folder: str) -> DataFrame:
    current = articles(spark, folder)
    rows = sentences.sentence_table(current, KEY)
    counts = sentences.sentence_counts(rows, KEY)
    joined = current.select("article_id", "text").join(counts, "article_id", "left")
    n = F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long")
    reason = (
        F.when(F.col("text").isNull(), "null_text")
        .when(F.col("text").rlike(BLANK), "blank_text")
        .when(n == 1, "one_node")
        .otherwise("no_words")
    )
    return joined.where(n < 2).select(
        "article_id", reason.alias("reason"),
        F.coalesce(F.col("n_sentences"), F.lit(0)).cast("long").alias("n_sentences"), n.alias("n_nodes"),
    )


# --- identifiers and limits ---------------------------------------------------

def limit_articles(current: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` articles with the smallest article_id (a bounded top-k)."""
    return current.orderBy("article_id").limit(limit)


LIMIT_DOCUMENTS_SQL = (
    "WITH " + CURRENT_ARTICLES_CTE
    + "\nSELECT article_id, headline, title, text FROM current_articles ORDER BY article_id LIMIT 1000"
)


def limit_documents(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    return limit_articles(articles(spark, folder), limit).select("article_id", "headline", "title", "text")


ASSIGN_DOC_IDS_SQL = (
    "WITH " + CURRENT_ARTICLES_CTE
    + "\nSELECT article_id, (row_number() OVER (ORDER BY article_id) - 1)::BIGINT AS doc_id FROM current_articles"
)


def assign_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    from keyline.operators.ordering import dense_ids

    return dense_ids(articles(spark, folder).select("article_id"), "article_id", "doc_id")


SUMMARY_HEADLINE_COSINE_SQL = _summary_headline_cosine_sql()


def approx_high_similarity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All sentence pairs of an article with a similarity of 0.8 or more."""
    return similarity.high_similarity_pairs(_unit(spark, folder), KEY)


def train_sentence_selector(spark: SparkSession, folder: str) -> DataFrame:
    """Train the sentence selector on reference summaries; held-out results."""
    from keyline.plans import selector
    from keyline.sources.feed import read_table

    references = selector.joined_references(read_table(spark, folder, "summary_evals"))
    return selector.train_sentence_selector(articles(spark, folder), references)


REVISION_SUMMARY_CHANGES_SQL = (
    """WITH RECURSIVE revs AS (
  SELECT *, article_id || ':' || revision AS rkey FROM (
    SELECT *, min(revision) OVER (PARTITION BY article_id) AS _first, max(revision) OVER (PARTITION BY article_id) AS _last
    FROM (SELECT DISTINCT * FROM article_feed))
  WHERE _first < _last AND revision IN (_first, _last)
),
"""
    + document_ctes("revs", "rkey")
    + f""",
scored AS (
  SELECT r.article_id, r.revision, r._first, r._last, s.summary,
    CASE WHEN s.summary IS NOT NULL THEN {recall_sql('s.summary', 'r.headline')} END AS recall
  FROM revs r LEFT JOIN summaries s USING (rkey)
)
SELECT article_id, min(revision)::INTEGER AS first_revision, max(revision)::INTEGER AS last_revision,
  max(summary) FILTER (WHERE revision = _first) AS first_summary,
  max(summary) FILTER (WHERE revision = _last) AS last_summary,
  (max(summary) FILTER (WHERE revision = _first)) IS DISTINCT FROM (max(summary) FILTER (WHERE revision = _last)) AS changed,
  max(recall) FILTER (WHERE revision = _first) AS first_recall,
  max(recall) FILTER (WHERE revision = _last) AS last_recall
FROM scored GROUP BY article_id"""
)


def revision_summary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last revision of every revised article, each summarized on its own."""
    # Redeliveries and the revisions between collapse in each task before the shuffle.
    row = F.struct("revision", "headline", "text")
    revised = read_feed(spark, folder).groupBy("article_id").agg(
        F.min("revision").alias("_first"), F.max("revision").alias("_last"), F.array(F.min_by(row, "revision"), F.max_by(row, "revision")).alias("_ends")
    ).where("_first < _last")
    ends = revised.select("article_id", "_first", "_last", F.explode("_ends").alias("_row")).select("article_id", "_first", "_last", "_row.*")
    keys = ["article_id", "revision"]
    scored = plan.summarize_and_score(ends, keys)
    rows = ends.select(*keys, "_first", "_last").join(scored.select(*keys, "summary", "recall"), keys, "left")
    first, last = F.col("revision") == F.col("_first"), F.col("revision") == F.col("_last")
    grouped = rows.groupBy("article_id").agg(
        F.min("revision").alias("first_revision"),
        F.max("revision").alias("last_revision"),
        F.max(F.when(first, F.col("summary"))).alias("first_summary"),
        F.max(F.when(last, F.col("summary"))).alias("last_summary"),
        F.max(F.when(first, F.col("recall"))).alias("first_recall"),
        F.max(F.when(last, F.col("recall"))).alias("last_recall"),
    )
    return grouped.select(
        "article_id", "first_revision", "last_revision", "first_summary", "last_summary",
        (~F.col("first_summary").eqNullSafe(F.col("last_summary"))).alias("changed"),
        "first_recall", "last_recall",
    )

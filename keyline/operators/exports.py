"""Ranking dumped sentence-similarity tables (one weighted graph per export).

An export can be very large (one dump may hold a tenth of all rows and
keeps growing), so nothing here is keyed by the export alone: edges are
keyed by (export_id, source), ranks by (export_id, node), and per-export
quantities are aggregates that combine map-side. TextRank runs as
message passing: each update joins the edges to the current ranks on the
source node and sums the messages per target node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.scoring import summary_size, tie_score
from keyline.operators.ordering import rank_within_groups
from keyline.operators.ranking import DEFAULT_ITERATIONS, DEFAULT_RESET_PROB, check_parameters

EXPORT = "export_id"


def drop_self_pairs(table: DataFrame) -> DataFrame:
    """Rows whose two sentence ids differ (exact strings); all else unchanged."""
    return table.where(F.col("sent_id_1") != F.col("sent_id_2"))


def clean_similarity_export(table: DataFrame) -> DataFrame:
    """Distinct non-self edges with weights clamped to [0, 1]; NULL and NaN become 0."""
    s = F.col("similarity")
    weight = (
        F.when(s.isNull() | F.isnan(s), F.lit(0.0))
        .when(s < 0, F.lit(0.0))
        .when(s > 1, F.lit(1.0))
        .otherwise(s)
    )
    edges = drop_self_pairs(table).select(EXPORT, "sent_id_1", "sent_id_2", weight.alias("similarity"))
    return edges.dropDuplicates([EXPORT, "sent_id_1", "sent_id_2"])


def graph_nodes(table: DataFrame) -> DataFrame:
    """Every id at either end of an export's rows, with n and 1/n."""
    ends = table.select(EXPORT, F.explode(F.array("sent_id_1", "sent_id_2")).alias("sent_id"))
    nodes = ends.dropDuplicates([EXPORT, "sent_id"])
    counts = nodes.groupBy(EXPORT).agg(F.count("*").alias("n"))
    joined = nodes.join(counts, EXPORT)
    return joined.select(EXPORT, "sent_id", "n", (1.0 / F.col("n")).alias("init_rank"))


def out_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Summed outgoing weight per node; 0.0 for nodes without outgoing edges."""
    sums = edges.groupBy(EXPORT, F.col("sent_id_1").alias("sent_id")).agg(F.sum("similarity").alias("out_weight"))
    joined = nodes.select(EXPORT, "sent_id").join(sums, [EXPORT, "sent_id"], "left")
    return joined.select(EXPORT, "sent_id", F.coalesce("out_weight", F.lit(0.0)).alias("out_weight"))


def transition_weights(edges: DataFrame, outs: DataFrame) -> DataFrame:
    """Each edge's weight divided by its source's outgoing weight (0 when that is 0)."""
    src = outs.select(EXPORT, F.col("sent_id").alias("sent_id_1"), "out_weight")
    joined = edges.join(src, [EXPORT, "sent_id_1"])
    weight = F.when(F.col("out_weight") > 0, F.col("similarity") / F.col("out_weight")).otherwise(F.lit(0.0))
    return joined.select(EXPORT, "sent_id_1", "sent_id_2", "similarity", "out_weight", weight.alias("weight"))


def textrank_step(transitions: DataFrame, ranks: DataFrame, nodes: DataFrame,
                  reset_prob: float = DEFAULT_RESET_PROB) -> DataFrame:
    """One synchronous update: score = alpha + (1 - alpha) · sum of rank · weight.

    ``ranks`` holds (export_id, sent_id, score); nodes without an incoming
    edge get exactly alpha.
    """
    src = ranks.select(EXPORT, F.col("sent_id").alias("sent_id_1"), F.col("score").alias("_r"))
    messages = transitions.select(EXPORT, "sent_id_1", "sent_id_2", "weight").join(src, [EXPORT, "sent_id_1"])
    sums = messages.groupBy(EXPORT, F.col("sent_id_2").alias("sent_id")).agg(
        F.sum(F.col("_r") * F.col("weight")).alias("_in")
    )
    joined = nodes.select(EXPORT, "sent_id").join(sums, [EXPORT, "sent_id"], "left")
    score = F.lit(reset_prob) + F.lit(1.0 - reset_prob) * F.coalesce(F.col("_in"), F.lit(0.0))
    return joined.select(EXPORT, "sent_id", score.alias("score"))


def initial_ranks(nodes: DataFrame) -> DataFrame:
    return nodes.select(EXPORT, "sent_id", F.col("init_rank").alias("score"))


def textrank(transitions: DataFrame, nodes: DataFrame, reset_prob: float = DEFAULT_RESET_PROB,
             iterations: int = DEFAULT_ITERATIONS, checkpoint_every: int = 4) -> DataFrame:
    """``iterations + 1`` updates from 1/n.

    The transition table is computed once, partitioned by (export, source)
    and checkpointed, so each update reads it instead of re-deriving it; the
    rank table (one row per node) is checkpointed every few updates to cut
    the lineage."""
    check_parameters(reset_prob, iterations)
    transitions = transitions.select(EXPORT, "sent_id_1", "sent_id_2", "weight").repartition(EXPORT, "sent_id_1")
    transitions = transitions.checkpoint(eager=True)
    nodes = nodes.select(EXPORT, "sent_id", "init_rank").checkpoint(eager=True)
    ranks = initial_ranks(nodes)
    for i in range(iterations + 1):
        ranks = textrank_step(transitions, ranks, nodes, reset_prob)
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks


def top_ranked(ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The k best ids per export with n >= 2, ordered by rounded score desc,
    then shorter id, then code-point order. Returns export_id, sent_id,
    position, n, k (one row per chosen node)."""
    with_n = ranks.join(nodes.select(EXPORT, "sent_id", "n"), [EXPORT, "sent_id"]).where(F.col("n") >= 2)
    ordered = with_n.select("*", tie_score("score").alias("_tie"), F.length("sent_id").alias("_len"))
    ranked = rank_within_groups(ordered, [EXPORT], [F.desc("_tie"), F.asc("_len"), F.asc("sent_id")])
    k = summary_size("n")
    return ranked.where(F.col("position") <= k).select(EXPORT, "sent_id", "position", "n", k.alias("k"))


def rank_similarity_export(table: DataFrame, reset_prob: float = DEFAULT_RESET_PROB,
                           iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Best sentences of each export with n >= 2: export_id, top_sent_ids, n, k."""
    chosen = top_ranked(export_ranks(table, reset_prob, iterations), graph_nodes(table))
    grouped = chosen.groupBy(EXPORT).agg(
        F.array_sort(F.collect_list(F.struct("position", "sent_id"))).alias("_c"),
        F.first("n").alias("n"), F.first("k").alias("k"),
    )
    return grouped.select(EXPORT, F.col("_c.sent_id").alias("top_sent_ids"), "n", "k")


def export_ranks(table: DataFrame, reset_prob: float = DEFAULT_RESET_PROB,
                 iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Final scores of every node of every export."""
    edges = clean_similarity_export(table)
    nodes = graph_nodes(table)
    transitions = transition_weights(edges, out_weights(edges, nodes))
    return textrank(transitions, nodes, reset_prob, iterations)


def validate_similarity_exports(table: DataFrame) -> DataFrame:
    """Per export: repeats, self-pairs, missing or out-of-range values, asymmetry, truncation."""
    s = F.col("similarity")
    missing = s.isNull() | F.isnan(s)
    rows = table.groupBy(EXPORT).agg(F.count("*").alias("rows"))
    distinct = table.dropDuplicates([EXPORT, "sent_id_1", "sent_id_2"])
    pair_stats = distinct.groupBy(EXPORT).agg(
        F.count("*").alias("_distinct"),
        F.count(F.when(F.col("sent_id_1") == F.col("sent_id_2"), 1)).alias("self_pairs"),
        F.count(F.when(missing, 1)).alias("missing_values"),
        F.count(F.when((F.col("sent_id_1") != F.col("sent_id_2")) & ~missing & (s > 1), 1)).alias("above_one"),
        F.count_distinct("sent_id_1").alias("sources"),
    )
    # Both directions of a pair meet in one aggregate, so the table is never joined to itself.
    forth = F.col("sent_id_1") < F.col("sent_id_2")
    pairs = distinct.where(F.col("sent_id_1") != F.col("sent_id_2")).groupBy(
        EXPORT, F.least("sent_id_1", "sent_id_2").alias("_low"), F.greatest("sent_id_1", "sent_id_2").alias("_high")
    ).agg(F.count("*").alias("_ways"), F.max(F.when(forth & ~missing, s)).alias("_forth"), F.max(F.when(~forth & ~missing, s)).alias("_back"))
    symmetry = pairs.groupBy(EXPORT).agg(
        F.sum("_ways").alias("_non_self"),
        F.count(F.when(F.abs(F.col("_forth") - F.col("_back")) > 1e-9, 1)).alias("asymmetric"),
        F.count(F.when(F.col("_ways") == 1, 1)).alias("missing_reverse"),
    )
    nodes = graph_nodes(table).groupBy(EXPORT).agg(F.first("n").alias("nodes"))
    joined = rows.join(pair_stats, EXPORT).join(nodes, EXPORT).join(symmetry, EXPORT, "left")
    non_self_count = F.coalesce(F.col("_non_self"), F.lit(0))
    return joined.select(
        EXPORT,
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "sources",
        "nodes",
        "self_pairs",
        "missing_values",
        "above_one",
        F.coalesce(F.col("asymmetric"), F.lit(0)).alias("asymmetric"),
        F.coalesce(F.col("missing_reverse"), F.lit(0)).alias("missing_reverse"),
        (F.col("sources") < F.col("nodes")).alias("truncated"),
        (non_self_count == F.col("nodes") * (F.col("nodes") - 1)).alias("complete"),
    )

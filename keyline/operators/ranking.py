"""Weighted TextRank over a document's sentence graph, without the edge table.

With unit-length TF-IDF vectors v, the similarity of two distinct sentences
is sim(i, j) = sum_w v(i, w) v(j, w). For any per-sentence value y:

    c(w)    = sum_i v(i, w) y(i)                      (over the word's sentences)
    (S y)_j = sum_w v(j, w) (c(w) - v(j, w) y(j))     (over the sentence's words)

so out = S 1 and one update r' = alpha + (1 - alpha) S(r / out) are two
passes over the postings. The quadratic pair table is never built. A document's
postings are gathered once on its own row, and all its updates run there: nothing is
sorted, shuffled or written between updates. The rows that Spark hands over together
are updated together, as one graph without links between documents. A word found
in a single sentence adds exactly 0 and is left out, so a sentence that shares no
word has out = 0 and scores exactly alpha, and its rank mass is not redistributed.
The cap of the cosine at 1 only removes rounding noise and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.scoring import summary_size, tie_score
from keyline.operators.sentences import ARTICLE_KEY

DEFAULT_RESET_PROB = 0.15
DEFAULT_ITERATIONS = 10
SUMMARY_RATIO = 0.5
POSTINGS_AT_ONCE = 1 << 18  # of whole documents, about 20 MB


def check_parameters(reset_prob: float, iterations: int) -> None:
    if not 0.0 <= reset_prob <= 1.0:
        raise ValueError(f"reset_prob must lie in [0, 1], got {reset_prob}")
    if iterations < 0:
        raise ValueError(f"iterations must be >= 0, got {iterations}")


def sentence_graphs(unit: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """One row per document with at least two nodes, holding its ``postings``.

    ``unit`` is the output of ``unit_postings``. ``postings`` has (sent_pos, word, v) in
    any order. Also returns keys, n_sentences and n_nodes.
    """
    posting = F.struct("sent_pos", F.col("word_id").alias("word"), "v")
    return unit.where(F.col("n_nodes") >= 2).groupBy(*keys).agg(
        F.first("n_sentences").alias("n_sentences"), F.first("n_nodes").alias("n_nodes"), F.collect_list(posting).alias("postings")
    )


class _Graphs:
    """The sentence graphs of several documents, their nodes numbered through."""

    def __init__(self, postings: pa.ListArray):
        rows = postings.flatten()
        position, word, v = (rows.field(i).to_numpy() for i in range(3))
        document = np.repeat(np.arange(len(postings)), pc.list_value_length(postings).to_numpy())
        order = np.lexsort((word, position, document))
        position, word, v, document = position[order], word[order].astype(np.int64), v[order], document[order]
        first = np.r_[True, (position[1:] != position[:-1]) | (document[1:] != document[:-1])]
        node = np.cumsum(first) - 1
        self.position, self.document = position[first], document[first]
        self.starts = np.searchsorted(self.document, np.arange(len(postings) + 1))
        self.sizes = np.diff(self.starts)
        # Words count from 1 in each document.
        most = np.maximum.reduceat(word, np.searchsorted(document, np.arange(len(postings))))
        word += (np.cumsum(most) - most)[document]
        shared = np.bincount(word)[word] > 1
        self._node, self._word, self._v = node[shared], word[shared], v[shared]
        self.out = self._sum(np.ones(len(self.position)))

    def _sum(self, y: np.ndarray) -> np.ndarray:
        """(S y) for each node."""
        own = self._v * y[self._node]
        c = np.bincount(self._word, own)
        return np.bincount(self._node, self._v * (c[self._word] - own), len(y)) if len(c) else np.zeros(len(y))

    def first_scores(self) -> np.ndarray:
        return (1.0 / self.sizes)[self.document]

    def updated(self, scores: np.ndarray, alpha: float | np.ndarray) -> np.ndarray:
        """The scores after one synchronous update of all nodes."""
        shares = np.divide(scores, self.out, out=np.zeros(len(scores)), where=self.out > 0)
        return alpha + (1.0 - alpha) * self._sum(shares)

    def leave_out(self, documents: np.ndarray) -> None:
        """Spend no more work on the marked documents, whose scores no longer count."""
        going = ~documents[self.document[self._node]]
        self._node, self._word, self._v = self._node[going], self._word[going], self._v[going]

    def rows(self, **columns: np.ndarray) -> pa.ListArray:
        """An array for each document with a struct for each node."""
        columns = {"sent_pos": self.position} | columns
        return pa.ListArray.from_arrays(self.starts.astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def _parts(postings: pa.ListArray) -> Iterator[slice]:
    """Slices of whole documents with about ``POSTINGS_AT_ONCE`` postings."""
    ends, start = np.cumsum(pc.list_value_length(postings).to_numpy(), dtype=np.int64), 0
    while start < len(postings):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + POSTINGS_AT_ONCE, "right")))
        yield slice(start, stop)
        start = stop


def textrank_graphs(
    graphs: DataFrame,
    keys: Sequence[str] = ARTICLE_KEY,
    reset_prob: float | Column = DEFAULT_RESET_PROB,
    iterations: int | Column = DEFAULT_ITERATIONS,
) -> DataFrame:
    """``textrank_postings`` of ``sentence_graphs`` rows; ``reset_prob`` and ``iterations`` may be columns of them."""

    @F.arrow_udf("array<struct<sent_pos: int, out: double, score: double>>")
    def ranked(postings: pa.Array, reset_probs: pa.Array, iterations: pa.Array) -> pa.Array:
        found = []
        for part in _parts(postings):
            graph = _Graphs(postings[part])
            alpha, scores = reset_probs[part].to_numpy()[graph.document], graph.first_scores()
            last = iterations[part].to_numpy()[graph.document]
            for i in range(last.max() + 1):
                scores = np.where(i <= last, graph.updated(scores, alpha), scores)
            found.append(graph.rows(out=graph.out, score=scores))
        return pa.concat_arrays(found)

    alpha = reset_prob if isinstance(reset_prob, Column) else F.lit(float(reset_prob))
    last = iterations if isinstance(iterations, Column) else F.lit(iterations)
    nodes = graphs.select(*keys, "n_sentences", "n_nodes", F.explode_outer(ranked("postings", alpha, last)).alias("_node"))
    return nodes.select(*keys, "_node.sent_pos", "n_sentences", "n_nodes", "_node.out", "_node.score")


def textrank_postings(
    unit: DataFrame,
    keys: Sequence[str] = ARTICLE_KEY,
    reset_prob: float = DEFAULT_RESET_PROB,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Scores of every node after ``iterations + 1`` synchronous updates.

    ``unit`` is the output of ``unit_postings``. Returns one row per node:
    keys, sent_pos, n_sentences, n_nodes, out, score. Documents with fewer
    than two nodes have no graph and are dropped.
    """
    check_parameters(reset_prob, iterations)
    return textrank_graphs(sentence_graphs(unit, keys), keys, reset_prob, iterations)


def rank_sentences(scores: DataFrame, keys: Sequence[str] = ARTICLE_KEY) -> DataFrame:
    """position 1..n per document: score rounded to 9 places desc, then sent_pos."""
    order = Window.partitionBy(*keys).orderBy(F.desc(tie_score("score")), F.asc("sent_pos"))
    return scores.select("*", F.row_number().over(order).cast("int").alias("position"))


def top_sentences(ranked: DataFrame, ratio: float = SUMMARY_RATIO) -> DataFrame:
    """Nodes with position <= k = floor(ratio * n + 0.5) + 1; adds ``k``."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"ratio must lie in [0, 1], got {ratio}")
    with_k = ranked.select("*", summary_size("n_nodes", ratio).alias("k"))
    return with_k.where(F.col("position") <= F.col("k"))


def textrank_until_converged(
    unit: DataFrame,
    keys: Sequence[str] = ARTICLE_KEY,
    reset_prob: float = DEFAULT_RESET_PROB,
    tolerance: float = 1e-10,
    max_updates: int = 1000,
    block: int = 10,
) -> DataFrame:
    """Update each document until no score moves by more than ``tolerance``.

    A document stops, and keeps its scores, after the first update whose
    largest absolute change is at most ``tolerance``, or after
    ``max_updates``. A document that has stopped is left out of the work after each
    ``block`` updates. All happens on the document's own
    row, so neither the number of Spark jobs nor what they write depends on how
    many updates the slowest document needs. Returns keys, sent_pos, n_nodes, score
    and updates.
    """
    check_parameters(reset_prob, 0)

    @F.arrow_udf("array<struct<sent_pos: int, score: double, updates: int>>")
    def ranked(postings: pa.Array) -> pa.Array:
        found = []
        for part in _parts(postings):
            graph = _Graphs(postings[part])
            scores, done, updates = graph.first_scores(), np.zeros(len(graph.sizes), bool), np.zeros(len(graph.sizes), np.int32)
            for update in range(1, max_updates + 1):
                fresh = np.where(done[graph.document], scores, graph.updated(scores, reset_prob))
                updates[~done] = update
                done |= np.maximum.reduceat(np.abs(fresh - scores), graph.starts[:-1]) <= tolerance
                scores = fresh
                if done.all():
                    break
                if update % block == 0:
                    graph.leave_out(done)
            found.append(graph.rows(score=scores, updates=updates[graph.document]))
        return pa.concat_arrays(found)

    nodes = sentence_graphs(unit, keys).select(*keys, "n_nodes", F.explode_outer(ranked("postings")).alias("_node"))
    return nodes.select(*keys, "_node.sent_pos", "n_nodes", "_node.score", "_node.updates")

"""Scalar formulas shared by the weighting, ranking and evaluation operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places a score is rounded to before ordering, so that rounding
# noise never decides a tie; equal rounded scores go to the earlier item.
TIE_DECIMALS = 9


def smoothed_idf(n_sentences: Column | str, df: Column | str) -> Column:
    """ln((N + 2) / (df + 1)); positive because df never exceeds N."""
    n = F.col(n_sentences) if isinstance(n_sentences, str) else n_sentences
    d = F.col(df) if isinstance(df, str) else df
    return F.log((n + 2.0) / (d + 1.0))


def summary_size(n_nodes: Column | str, ratio: Column | float = 0.5) -> Column:
    """k = floor(ratio * n + 0.5) + 1, halves rounded up; an int column."""
    n = F.col(n_nodes) if isinstance(n_nodes, str) else n_nodes
    return (F.floor(n * ratio + 0.5) + 1).cast("int")


def tie_score(score: Column | str) -> Column:
    """Score rounded for ordering (half up, like Java's BigDecimal)."""
    return F.round(F.col(score) if isinstance(score, str) else score, TIE_DECIMALS)

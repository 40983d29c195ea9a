"""What each of several quality filters adds, for every order they may be applied in.

All that matters of a document is which filters it fails, so documents are first
counted by that mask. With five filters there are 32 masks, whatever the corpus's size.
The step at which an order removes a mask is the minimum, over the filters that the
mask fails, of the filter's place in the order: a min-plus product of the masks with
the inverse permutations. Scattering the masks' counts to those steps gives the rest.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import text_or_empty

#: One letter a filter. A mask has the lowest bit for the first.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
LAST = 2**63 - 1


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and by order and mask the step (from 0) that removes it.

    The step of a mask that fails nothing is ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))))
    places = np.argsort(orders, axis=1)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    return orders, np.where(fails == 1, places[:, None, :], n_filters).min(axis=2)


def audit_orders(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """The effect of every step of every order on documents counted by ``mask``.

    ``counts`` has ``mask, n, good, toxic``. Returns ``filter_order``, ``step`` from 1,
    and the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed before), ``unique_fails`` (failing only its filter),
    ``good_lost`` and ``toxic_lost`` by it, and ``shapley``: what its filter removes,
    summed over all orders.
    """
    n_filters = len(filters)
    orders, steps = removal_steps(n_filters)
    by_mask = np.zeros((3, 1 << n_filters), np.int64)
    np.add.at(by_mask, (slice(None), counts["mask"].to_numpy()), counts[["n", "good", "toxic"]].to_numpy(np.int64).T)
    order = np.arange(len(orders))[:, None]
    lost = np.zeros((3, len(orders), n_filters + 1), np.int64)
    np.add.at(lost, (slice(None), order, steps), by_mask[:, None, :])
    removed, good, toxic = lost[:, :, :n_filters]
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    columns = {
        "kept": by_mask[0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (by_mask[0] @ fails)[orders] - removed,
        "unique_fails": by_mask[0][1 << np.arange(n_filters)][orders],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": shapley[orders],
    }
    names = np.repeat(["".join(filters[f] for f in order) for order in orders], n_filters)
    return pd.DataFrame({"filter_order": names, "step": np.tile(np.arange(1, n_filters + 1), len(orders)), **{c: v.ravel() for c, v in columns.items()}})


def _form_mask() -> Column:
    """The bits of the filters that look at a text alone: length, variety, capitals, markup."""
    text = text_or_empty()
    pieces = F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")

    def mask(words: Column) -> Column:
        fails = (
            F.size(words) < MIN_WORDS,
            100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(text),
            F.rlike(text, F.lit(MARKUP)),
        )
        return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))

    # A transform over one element names the words, so that they are split once.
    return F.transform(F.array(F.array_remove(pieces, "")), mask)[0]


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents by ``part`` and failure ``mask``: ``n``, and how many are labelled ``good`` and ``toxic``.

    The last filter fails a text that a smaller ``doc_id`` has too, anywhere in the
    table. Of a text's copies only counts are shuffled, one row for each part, label and
    task, so a text may have any number of them.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), _form_mask().alias("form"), F.sha2(text_or_empty(), 256).alias("digest")
    ).join(marks, F.col("doc_id") == F.col("id"), "left")
    kind = ["digest", "part", "form", "good", "toxic"]
    groups = judged.fillna(0, ["good", "toxic"]).groupBy(*kind).agg(F.count("*").alias("copies"), F.min(F.coalesce("doc_id", F.lit(LAST))).alias("first"))
    original = (F.row_number().over(Window.partitionBy("digest").orderBy("first", *kind[1:])) == 1).cast("long")
    copy = 1 << (len(FILTERS) - 1)
    masks = F.explode(F.array(
        F.struct(F.col("form").alias("mask"), F.col("original").alias("n")),
        F.struct((F.col("form") + copy).alias("mask"), (F.col("copies") - F.col("original")).alias("n")),
    ))
    counted = groups.withColumn("original", original).select("part", "good", "toxic", masks.alias("m")).select("part", "m.*", "good", "toxic")
    return counted.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit the five filters on each ``part`` of ``docs`` (``doc_id``, ``text``, ``part``).

    A fails under 100 words, B under 80 % distinct words, C over 10 % capitals A-Z, D any
    of ``#$%&*|``, E a text that a smaller ``doc_id`` has too. ``labels`` (``doc_id``,
    ``quality``, ``toxic``) may cover some documents only. Returns ``part`` and the
    columns of ``audit_orders``, every order and step for each part. A null text is
    empty, a null part the empty string, a null ``doc_id`` the largest; of rows that tie
    for a text's first, one passes E. An empty table gives an empty result.
    """

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        audited = audit_orders(counts)
        audited.insert(0, "part", counts["part"].iloc[0])
        return audited

    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return count_failures(docs, labels, part).groupBy("part").applyInPandas(audit, schema)

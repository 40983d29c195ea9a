"""ROUGE-1, ROUGE-2 and ROUGE-L of predicted against reference texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import WORD_PATTERN, word_tokens


def common_subsequence_length(a: Sequence[str], b: Sequence[str]) -> int:
    """Length of the longest common subsequence of two lists of words.

    A row of the usual table is kept as the bits of one integer, where a zero marks a
    place at which the length grows, so each word of ``b`` costs a few long additions.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    row = every = (1 << len(a)) - 1
    for word in b:
        if word in places:
            hits = row & places[word]
            row = (row + hits | row - hits) & every
    return len(a) - row.bit_count()


def _measures(name: str, matches: Column, predicted: Column, reference: Column) -> list[Column]:
    """Recall, precision and F1; NULL without a reference, 0.0 without a match."""
    recall, precision = matches / reference, F.coalesce(F.try_divide(matches, predicted), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    values = {"recall": recall, "precision": precision, "f1": f1}
    return [F.when(reference > 0, value).alias(f"rouge_{name}_{measure}") for measure, value in values.items()]


def rouge_scores(pairs: DataFrame, keys: Sequence[str], predicted: str, reference: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Nine columns ``rouge_{1,2,l}_{recall,precision,f1}`` for each pair of texts.

    ROUGE-1 and ROUGE-2 match words and pairs of adjacent words, each as often as both
    texts have it; ROUGE-L matches the longest common subsequence of words. Recall
    divides by the reference's count, precision by the prediction's. Words are lower-case
    matches of ``pattern``. ``keys`` tell the pairs apart; on input partitioned by them
    nothing is shuffled, since every group lies within a pair.
    """

    @F.pandas_udf("int")
    def common_lengths(predicted, reference):
        return predicted.combine(reference, common_subsequence_length)

    words = lambda text: F.coalesce(word_tokens(text, pattern), F.array().cast("array<string>"))
    split = pairs.select(*keys, words(predicted).alias("p"), words(reference).alias("r"))
    split = split.select("*", common_lengths("p", "r").alias("common"))

    def grams(side: str) -> Column:
        """Words, and pairs of them joined by a space, which no word contains."""
        following = F.slice(side, F.lit(2), F.greatest(F.size(side) - 1, F.lit(0)))
        pair = F.zip_with(F.slice(side, F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))
        entry = lambda n: lambda gram: F.struct(F.lit(n).alias("n"), gram.alias("gram"), F.lit(int(side == "p")).alias("p"), F.lit(int(side == "r")).alias("r"))
        return F.concat(F.transform(side, entry(1)), F.transform(pair, entry(2)))

    rows = split.select(*keys, "common", F.explode_outer(F.concat(grams("p"), grams("r"))).alias("g")).select(*keys, "common", "g.*")
    counted = rows.groupBy(*keys, "common", "n", "gram").agg(F.sum("p").alias("p"), F.sum("r").alias("r"))
    of = lambda n, value: F.coalesce(F.sum(F.when(F.col("n") == n, value)), F.lit(0))
    totals = counted.groupBy(*keys, "common").agg(
        *[of(n, value).alias(f"{name}{n}") for n in (1, 2) for name, value in (("m", F.least("p", "r")), ("p", F.col("p")), ("r", F.col("r")))]
    )
    columns = [c for n in (1, 2) for c in _measures(str(n), *(F.col(f"{side}{n}") for side in "mpr"))]
    return totals.select(*keys, *columns, *_measures("l", F.col("common"), F.col("p1"), F.col("r1")))

"""Rules for a text's form, and a verdict on the host it comes from.

Each document is measured and judged on its own. Failures are then counted per
host; a host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to them, so that a host with few documents needs more than a few
failures. A host above ``max_host_rate`` loses all its documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import text_or_empty, written

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = r"[#*$%&|<>]"
# One host may have a large share of the documents: its rows are joined in so many parts.
HOST_PARTS = 32


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``grams``."""
    placed = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        def at_if_repeated(x: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["gram"] == x["gram"], F.lit(False))
            return F.when(same(i - 1) | same(i + 1), x["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, at_if_repeated)))

    def covered(at: Column) -> Column:
        step = lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS)))
        return F.aggregate(F.transform(at, step), F.lit(0), lambda total, n: total + n)

    # A transform over one element names a value, so that it is computed once.
    once = lambda value, f: F.transform(F.array(value), f)[0]
    return once(placed, lambda ordered: once(starts(ordered), covered))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` plus the struct ``form`` with the counts that the rules use.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in 8-word windows found twice or more. A null or
    empty text has zeros.
    """
    text = text_or_empty()
    # Split at each single blank: the pieces count the blanks, and the non-empty ones are the words.
    pieces = F.split(reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit(" ")), "\t\n\x0b\x0c\r", text), " ")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    once = lambda value, f: F.transform(F.array(value), f)[0]

    def grams(hashes: Column) -> Column:
        window = lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW_WORDS)])
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))), window)

    repeated = lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), _repeated_words(g)).otherwise(0)

    def counts(pieces: Column) -> Column:
        words = F.array_remove(pieces, "")
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.char_length(text) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            once(once(hashes, grams), repeated).cast("long").alias("n_repeat_words"),
        )

    form = once(pieces, counts)
    return docs.withColumn("form", form)


def host_verdicts(judged: DataFrame, max_host_rate: float) -> DataFrame:
    """One row per host (``host``, ``failed``): its shrunk failure rate and verdict."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    mean, spread = hosts.agg(F.sum("failures") / F.sum("n"), F.var_samp(rate)).first()
    mean = mean or 0.0
    # Moments of a beta distribution; without any spread the prior outweighs every host.
    weight = max(mean * (1 - mean) / spread - 1, 1.0) if spread else 1e9
    shrunk = (F.col("failures") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk > max_host_rate).alias("host_failed"))


def apply_rules(docs: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Judge every document (``doc_id``, ``text``, ``host``) by its form and its host.

    A document fails with fewer than 20 words or with over 30 % of its words in
    repeated windows. Returns ``doc_id``, the counts of ``measure``,
    ``base_failed``, ``kept`` and ``host_rate``, a row for each input row.
    Documents without a host are judged as one host. Other columns are ignored;
    an empty table gives an empty result.
    """
    counts = measure(docs.select("doc_id", "text", F.col(host).cast("string").alias("host"))).select("doc_id", "host", "form.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = written(counts.select("*", failed.alias("failed"), F.coalesce("host", F.lit("")).alias("host_key")).drop("host").withColumnRenamed("host_key", "host"), "rules")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    verdicts = host_verdicts(judged, max_host_rate).withColumn("part", parts)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(HOST_PARTS)).cast("int")
    return (
        judged.withColumn("part", part)
        .join(verdicts, ["host", "part"])
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            F.col("failed").alias("base_failed"), (~F.col("failed") & ~F.col("host_failed")).alias("kept"), "host_rate",
        )
    )

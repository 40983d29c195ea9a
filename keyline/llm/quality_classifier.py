"""A quality score from how well a text compresses beside good and bad examples.

Two zstandard dictionaries are built, from texts labelled good and bad. A text that
resembles the good ones compresses better with the first. Texts are compressed in
chunks, so that a long one cannot become its own dictionary. The difference in
compressed size per byte becomes a probability by a logistic
fit on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import written

CHUNK_BYTES = 2048
LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False)


@dataclass(frozen=True)
class QualityModel:
    """Example texts for both dictionaries and the weights of the logistic fit."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def features(self, text: bytes) -> list[float]:
        """1, the compressed-size difference per byte, and its square root with sign."""
        sizes = [sum(len(c.compress(text[i : i + CHUNK_BYTES])) for i in range(0, len(text), CHUNK_BYTES)) for c in map(_compressor, (self.good, self.bad))]
        gain = (sizes[1] - sizes[0]) / max(len(text), 1)
        return [1.0, 10 * gain, 3 * np.sign(gain) * abs(gain) ** 0.5]

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x.T * (p * (1 - p))) @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def sample_labelled(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> tuple[DataFrame, dict[int, int]]:
    """``text`` and ``quality`` of at most ``max_rows`` documents of each label, and the labels' counts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``. The
    ids are chosen by a hash from the labels alone, so the texts are read once and only
    the chosen ones move. They are written, as training goes over them several times.
    """
    known = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    # Hashes below a bound give slightly fewer rows than wanted, so the limit hardly ever cuts.
    below = {q: place < 0.95 * max_rows / max(n, 1) for q, n in counts.items()}
    chosen = [known.filter((F.col("quality") == q) & near).limit(max_rows) for q, near in below.items()]
    ids = reduce(DataFrame.unionByName, chosen) if chosen else known
    return written(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "quality").repartition(8), "labelled-sample"), counts


def fit(labelled: DataFrame, max_rows: int = 4000, dictionary_bytes: int = 1 << 18, example_bytes: int = 1024, counts: dict[int, int] | None = None) -> QualityModel:
    """Learn from ``labelled`` rows (``text``, ``quality`` 0 or 1).

    The sample is bounded: at most ``max_rows`` rows of each label, chosen by a
    hash of the text. Half of them are for the dictionaries: each gives up to
    ``example_bytes`` from a place that its hash chooses in the whole text, until
    a dictionary has ``dictionary_bytes``. The others fit the weights with their
    whole texts. The score follows the labels' ``counts``, by default those of the rows.
    Rows without text or label are left out; without any row of a label every text
    belongs to the other, and without any row at all every text is good.
    """
    usable = labelled.filter("text <> '' AND quality IN (0, 1)").select("quality", F.xxhash64("text").alias("at"), F.col("text").cast("binary").alias("text"))
    rates = counts or {r["quality"]: r["n"] for r in usable.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    place = F.pmod("at", F.greatest(F.octet_length("text") - example_bytes + 1, F.lit(1))).cast("int")
    picked = usable.select("quality", "at", F.substring("text", place + 1, F.lit(example_bytes)).alias("example"))
    rows = {q: picked.filter(F.col("quality") == q).orderBy("at").limit(max_rows).collect() for q in (0, 1)}

    def examples(q: int) -> bytes:
        return b"\n".join(bytes(r["example"]) for r in rows[q][::2])[:dictionary_bytes].ljust(8, b"\n")

    model = QualityModel(examples(1), examples(0))
    if not (rows[0] and rows[1]):
        return replace(model, weights=(-30.0 if rows[0] else 30.0, 0.0, 0.0))

    @F.pandas_udf("array<double>")
    def features(texts):
        return texts.map(model.features)

    # Whole texts stay on the executors. Equal ones are measured once and count as often as they were chosen.
    chosen = Counter((q, r["at"]) for q in (0, 1) for r in rows[q][1::2])
    wanted = labelled.sparkSession.createDataFrame([(*key, n) for key, n in chosen.items()], "quality int, at bigint, n int")
    texts = usable.join(F.broadcast(wanted), ["quality", "at"]).groupBy("quality", "at", "n").agg(F.any_value("text").alias("text"))
    tests = sorted(texts.select("quality", "at", "n", features("text").alias("x")).collect())
    times = [t["n"] for t in tests]
    x, y = np.repeat(np.array([t["x"] for t in tests]).reshape(-1, 3), times, axis=0), np.repeat(np.array([t["quality"] for t in tests], float), times)
    weights = _logistic(x, y)
    # The sample may hold more of the rarer label than the corpus: shift the odds back.
    if all(rates.get(q) and len(rows[q]) > 1 for q in (0, 1)):
        weights[0] += np.log(rates[1] / rates[0]) - np.log(len(rows[1]) / len(rows[0]))
    return QualityModel(model.good, model.bad, tuple(weights.tolist()))


def with_score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` plus ``name``, the probability that a text is good; null counts as empty.

    All rows and columns stay; a column already called ``name`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.withColumn(name, score(F.coalesce(F.col("text"), F.lit("")).cast("binary")))

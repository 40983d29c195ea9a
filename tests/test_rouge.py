"""ROUGE measures against their definitions, on made-up pairs of texts."""

import random
import re
from collections import Counter

import pytest

from keyline.operators.rouge import common_subsequence_length, rouge_scores


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def expected(predicted, reference):
    p, r = (re.findall("[a-z0-9_]+", (text or "").lower()) for text in (predicted, reference))
    pairs = lambda words: list(zip(words, words[1:]))
    both = lambda a, b: sum((Counter(a) & Counter(b)).values())
    for matches, n, of in ((both(p, r), len(p), len(r)), (both(pairs(p), pairs(r)), len(pairs(p)), len(pairs(r))), (longest_common(p, r), len(p), len(r))):
        recall, precision = matches / of if of else None, matches / n if n else 0.0
        yield from (None,) * 3 if not of else (recall, precision, 2 * recall * precision / (recall + precision) if matches else 0.0)


def test_all_measures_equal_their_definitions(spark):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choices(["Rain", "rain", "sea", "the", "a", "boat,", "..", "left"], k=rng.choice([0, 1, 2, 9, 40, 200])))
    rows = [(i, None if i % 17 == 0 else text(), None if i % 13 == 0 else text()) for i in range(120)]
    scored = rouge_scores(spark.createDataFrame(rows, "id int, p string, r string"), ["id"], "p", "r")
    found = {r[0]: list(r[1:]) for r in scored.collect()}
    assert len(found) == len(rows)
    for i, predicted, reference in rows:
        assert found[i] == pytest.approx(list(expected(predicted, reference)), nan_ok=True), (predicted, reference)


def test_subsequences_of_long_texts():
    rng = random.Random(6)
    for _ in range(50):
        a, b = (rng.choices("abcdef", k=rng.randrange(150)) for _ in range(2))
        assert common_subsequence_length(a, b) == longest_common(a, b)

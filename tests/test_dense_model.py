"""The Spark plan against a dense, pure-Python statement of the ranking."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyline.functions.text import STOP_WORDS
from keyline.operators.sentences import sentence_table
from keyline.plans import summarize as plan

VOCAB = ["cat", "dog", "mouse", "cheese", "rain", "the", "is", "bark", "sun", "river"]
STOP = set(STOP_WORDS)


def dense_scores(sentences, alpha=0.15, iterations=10):
    words = [[w for w in re.findall(r"[a-z0-9_]+", s) if w not in STOP] for s in sentences]
    big_n = len(sentences)
    nodes = [i for i, ws in enumerate(words) if ws]
    if len(nodes) < 2:
        return {}
    df = {}
    for i in nodes:
        for w in set(words[i]):
            df[w] = df.get(w, 0) + 1
    vec = {i: {w: words[i].count(w) * math.log((big_n + 2) / (df[w] + 1)) for w in set(words[i])} for i in nodes}

    def cos(i, j):
        dot = sum(v * vec[j].get(w, 0.0) for w, v in vec[i].items())
        na = math.sqrt(sum(v * v for v in vec[i].values()))
        nb = math.sqrt(sum(v * v for v in vec[j].values()))
        return min(1.0, dot / (na * nb))

    sim = {(i, j): cos(i, j) for i in nodes for j in nodes if i != j}
    out = {i: sum(sim[(i, j)] for j in nodes if j != i) for i in nodes}
    r = {i: 1.0 / len(nodes) for i in nodes}
    for _ in range(iterations + 1):
        r = {
            j: alpha + (1 - alpha) * sum(r[i] * (sim[(i, j)] / out[i] if out[i] > 0 else 0.0) for i in nodes if i != j)
            for j in nodes
        }
    return r


sentence = st.lists(st.sampled_from(VOCAB), min_size=0, max_size=5).map(lambda ws: " ".join(ws) + ".")
document = st.lists(sentence, min_size=1, max_size=7)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(document, min_size=1, max_size=4))
def test_scores_match_dense_model(spark, docs):
    rows = [(i, "h", "\n".join(d)) for i, d in enumerate(docs)]
    df = plan.by_document(spark.createDataFrame(rows, "article_id long, headline string, text string"), ["article_id"])
    got = {(r.article_id, r.sent_pos): r.score for r in plan.sentence_scores(sentence_table(df)).collect()}
    expected = {}
    for i, d in enumerate(docs):
        pieces = [p.strip(" ").lower() for p in d if p.strip(" ")]
        for pos, score in dense_scores(pieces).items():
            expected[(i, pos)] = score
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9)

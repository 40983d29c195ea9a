"""Filter orders and source quotas against step-by-step versions, on made-up rows."""

import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from keyline.llm import filter_audit, mixing

DOCS = "doc_id bigint, text string, lang string, source string, part string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["stone", "Paper", "window", "GARDEN", "letter", "$5", "quiet", "river\n"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "ABC", "a|b"] + [" ".join(rng.choices(words, k=rng.choice([3, 90, 120, 400]))) for _ in range(60)]
    picked = [rng.choice(texts) for _ in range(400)]
    return [(i * 7 % 401, text, rng.choice(["en", "de", "", None]), rng.choice(["a", "b", "b", "b", "c", "Z", "é", None]), "p", "s") for i, text in enumerate(picked)]


def test_every_order_is_audited_as_if_applied(spark, rows):
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, 401, 2)}
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    want = {}
    for part, docs in parts.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removals[f] += len(gone)
                redundant = sum(f in d[0] for d in docs) - len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, sum(d[0] == {f} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for key in want:
            if key[0] == part:
                want[key].append(removals[key[1][key[2] - 1]])
    table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id bigint, quality int, toxic int")
    audited = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS).repartition(5), table.unionByName(table)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in audited} == want and len(audited) == len(want)


def test_a_mix_comes_near_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(9)).collect())
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len((r[1] or "").split()) for r in rows}
    total = Counter()
    for doc_id, name in source.items():
        total[name] += size[doc_id]
    order = sorted(total, key=lambda name: (name is None, name or ""))
    weight, target, left, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(total.values()), set(order)
    while over := [s for s in open_ if weight[s] * left / sum(weight[o] for o in open_) > 2 * total[s]]:
        target |= {s: 2 * total[s] for s in over}
        left, open_ = left - sum(2 * total[s] for s in over), open_ - set(over)
    target |= {s: weight[s] * left / sum(weight[o] for o in open_) for s in open_}
    taken, covered = Counter(), Counter()
    for r in mixed:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[source[r["doc_id"]]])
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert r["taken"] == sum(s["length"] for s in r["shares"])
        taken[source[r["doc_id"]]] += r["taken"]
        covered.update((r["doc_id"], word) for s in r["shares"] for word in range(s["start"], s["start"] + s["length"]))
    assert len(mixed) == len(rows) and max(covered.values()) <= 2 and all(word < size[doc_id] for doc_id, word in covered)
    assert all(abs(taken[s] - target[s]) < 8 for s in order)


def test_quotas_are_those_of_the_highest_quotients(spark):
    rng = random.Random(4)
    targets = [rng.uniform(50, 5000) for _ in range(30)]
    sources = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "source int, target double")
    for shard in (1, 7, 16):
        quota = mixing.quota(sources["target"], sources["target"] * 2, shard, 16, 8)
        blocks = {r[0]: r[1] for r in sources.select("source", quota).collect()}
        heap, given = [(-t, i, 0) for i, t in enumerate(targets)], Counter()
        heapq.heapify(heap)
        for _ in range(sum(blocks.values())):
            _, i, k = heapq.heappop(heap)
            given[i] += 1
            heapq.heappush(heap, (-targets[i] / (2 * k + 3), i, k + 1))
        assert all(blocks[i] == given[i] for i in blocks)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([(3, None, 1)], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(none, labels).collect() == mixing.mix_sources(none).collect() == []
    odd = spark.createDataFrame([(None,) * 6] * 2 + [(3, "one two", "a", "b", "c", "d")] * 2, DOCS)
    last = filter_audit.audit_filters(odd, labels).filter("filter_order = 'EABCD' AND step = 1").collect()
    assert sorted((r["part"], r["kept"], r["removed"], r["toxic_lost"]) for r in last) == [("", 1, 1, 0), ("a", 1, 1, 1)]
    assert [r["size"] for r in mixing.mix_sources(odd).orderBy("size").collect()] == [0, 0, 2, 2]

"""Each operator against a plain version of the same rule, on small rows made up for the test."""

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from keyline.llm import byte_bpe, exact_dedup, line_dedup, packing, quality_classifier, quality_rules, repeated_passages, sharding, simhash, token_files

BLANKS = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, row string, length int, gram string"


def made_up_texts():
    """Odd texts, copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéfghiß", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(30), prose(300)
    texts = [None, "", " \t\n", "a", "x" * 49, "x" * 50, "x" * 300, "é" * 120, "\n\n" + "##$ " * 60, "aaa bbb " * 200]
    texts += [prose(rng.randint(1, 200)) + "\n" + rng.choice([shared, "  " + shared.upper() + "\t", prose(5)]) + "\n" + prose(20) for _ in range(60)]
    texts += [base.replace(" ", blank) for blank in ("  ", "\n", "\t")] + [base] * 6 + [base + " " + prose(1) for _ in range(12)]
    return texts + [prose(6000), "it's 12345 <|endoftext|> \x00   ok"]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1009, text, ["a", "b", None][i % 3], "r", i, "g") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows) == len(TEXTS)
    return found


def test_rules_count_words_lines_and_repeats(docs, texts):
    for doc_id, row in by_id(quality_rules.apply_rules(docs)).items():
        text = texts[doc_id]
        words = [w for w in BLANKS.split(text) if w]
        grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if BLANKS.sub("", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[1:6]) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_a_bad_host_loses_its_good_documents_too(spark):
    rng = random.Random(9)
    good = lambda: " ".join(f"{rng.getrandbits(30):x}" for _ in range(40))  # made-up words
    rows = [(i, good() if i % 10 or i >= 900 else "short", f"host{i % 9}") for i in range(900)]
    rows += [(900 + i, "too short" if i % 10 else good(), "bad") for i in range(200)] + [(2000, "short", "tiny"), (2001, good(), "tiny")]
    judged = {r["doc_id"]: r for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    for doc_id, text, host in rows:
        assert judged[doc_id]["kept"] == (len(text.split()) >= 20 and host != "bad")
    rates = {host: judged[doc_id]["host_rate"] for doc_id, _, host in rows}
    assert rates["bad"] > 0.8 and 0.05 < rates["host1"] < 0.2 and rates["host1"] < rates["tiny"] < 0.5


def jump(key, shards):
    shard, target = -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_shards_follow_jump_hashing_and_slots_have_no_gaps(docs, texts):
    slots = defaultdict(list)
    for doc_id, row in by_id(sharding.shard_documents(docs, 24)).items():
        raw = texts[doc_id].encode()
        assert (row["shard"], row["grown_shard"]) == (jump(doc_id, 24), jump(doc_id, 25))
        assert (row["size"], row["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc_id, row in by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs))).items():
        assert row["ids"] == reference.encode_ordinary(texts[doc_id])
        assert row["decoded"] == texts[doc_id].encode()


def test_new_words_take_little_time_and_long_texts_decode():
    coder, rng = byte_bpe.ByteBpe(byte_bpe.read_ranks()), random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(40_000))  # made-up words
    start = time.process_time()
    ids = next(coder.encode(pa.array([text])))
    assert time.process_time() - start < 1.2
    assert coder.decode([np.tile(ids, 20), ids[:0]]).to_pylist() == [text.encode() * 20, b""]


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return {doc_id: tokenizer.encode(text, add_special_tokens=False).ids for doc_id, text in texts.items()}


def test_packing_places_each_token_once(docs, token_ids):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=256).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
    assert {d: [i for _, _, ids in sorted(p) for i in ids] for d, p in pieces.items()} == {d: ids + [0] for d, ids in token_ids.items()}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_plan_is_near_the_lower_bound():
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(200_000))
    plan = packing.plan_sequences(counts, 2048)
    bound = sum(n * c for n, c in counts.items()) / 2048
    last = max(first + -(-1 // each) for _, _, each, first, _ in plan.tolist())
    assert last <= bound * 1.02 + 1


def test_shared_lines_stay_only_in_the_last_document(docs, texts):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    dropped = 0
    for doc_id, row in by_id(line_dedup.drop_shared_lines(docs)).items():
        lines = texts[doc_id].split("\n")
        left = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(left), len(lines), len(lines) - len(left))
        dropped += row["n_dropped"]
    assert dropped > 10


def test_token_files_give_back_all_ids(spark, docs, token_ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "set"))
    found, start = by_id(token_files.read_token_files(spark, str(tmp_path / "set"))), 0
    for doc_id in sorted(found):
        ids = np.frombuffer(found[doc_id]["ids"], "<u4").tolist()
        assert (found[doc_id]["start"], ids) == (start, token_ids[doc_id] + [2])
        start += len(ids)


@pytest.mark.parametrize("large", [exact_dedup.MIN_LARGE_GROUP, 2])
def test_exact_copies_keep_the_longest_original(docs, texts, monkeypatch, large):
    monkeypatch.setattr(exact_dedup, "MIN_LARGE_GROUP", large)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[BLANKS.sub("", text)].append((-len(text), doc_id))
    for doc_id, row in by_id(exact_dedup.mark_copies(docs)).items():
        plain = BLANKS.sub("", texts[doc_id])
        keep = min(groups[plain])[1]
        assert tuple(row) == (doc_id, keep, len(groups[plain]), keep == doc_id, hashlib.sha256(plain.encode()).hexdigest())
    assert exact_dedup.drop_copies(docs).count() == len(groups)


@pytest.mark.parametrize("common_rows", [repeated_passages.COMMON_ROWS, 5, 0])
def test_passages_of_earlier_documents_are_removed(docs, texts, monkeypatch, common_rows):
    monkeypatch.setattr(repeated_passages, "COMMON_ROWS", common_rows)
    first = {}
    for doc_id in sorted(texts):
        raw = texts[doc_id].encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], doc_id)
    removed = 0
    for doc_id, row in by_id(repeated_passages.remove_repeats(docs)).items():
        raw = texts[doc_id].encode()
        cut = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < doc_id:
                cut[i : i + 50] = b"\x01" * 50
        spans = len(re.findall(rb"\x01+", bytes(cut)))
        assert tuple(row["repeats"]) == (bytes(b for b, c in zip(raw, cut) if not c), len(raw), sum(cut), spans)
        removed += sum(cut)
    assert removed > 1000


def test_a_line_in_every_document_is_not_compared_in_one_place(spark):
    rng, n = random.Random(7), 3 * repeated_passages.COMMON_ROWS
    line = "All rights reserved. Reproduction needs our consent."  # made up, like the text on both sides
    made_up = [(d, f"{rng.getrandbits(256):064x}{line}{rng.getrandbits(256):064x}".encode(), d) for d in range(n)]
    rows = repeated_passages.rows_to_compare(spark.createDataFrame(made_up, "doc bigint, text binary, digest bigint"))
    together = rows.groupBy("gram", "string").count().agg({"count": "max"}).first()[0]
    assert together <= repeated_passages.COMMON_ROWS
    cut = repeated_passages.remove_repeats(spark.createDataFrame([(d, t.decode()) for d, t, _ in made_up], "doc_id bigint, text string"))
    assert cut.filter(f"repeats.n_removed >= {len(line)}").count() == n - 1


def test_each_string_is_compared_once(spark):
    text = " ".join(f"{random.Random(i).getrandbits(40):x}" for i in range(300)).encode()  # made-up words
    rows = repeated_passages.rows_to_compare(spark.createDataFrame([(d, text, d) for d in range(3)], "doc bigint, text binary, digest bigint"))
    assert rows.selectExpr("sum(last - first + 1)").first()[0] == 3 * (len(text) - 49)


def test_near_copies_are_linked_within_three_bits(docs, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            if low < group[a]:
                group[a], changed = low, True
    found = by_id(simhash.near_duplicates(docs))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_bit_slices_find_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    prints = np.array([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4)))) for c in centres for _ in range(8)])
    bucket = np.sort(rng.integers(0, 3, len(prints)))
    want = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if bucket[a] == bucket[b] and int(prints[a] ^ prints[b]).bit_count() <= 3}
    assert set(zip(*(x.tolist() for x in simhash.near_pairs(prints, bucket, 3)))) == want


def test_quality_score_tells_held_out_texts_apart(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(["the", "river", "quiet", "evening", "walked", "along", "station", "bright"], k=60))
    bad = lambda: " ".join(rng.choices(["click$$", "WIN!!", "free###", "now%%", "offer&&", "cash**"], k=60))
    rows = [(good() if i % 2 else bad(), i % 2) for i in range(300)]
    model = quality_classifier.fit(spark.createDataFrame(rows + [(None, 1), ("", 0), ("x", None)], "text string, quality int"))
    tests = spark.createDataFrame([(good(), 1) for _ in range(20)] + [(bad(), 0) for _ in range(20)] + [(None, None), ("", None)], "text string, score int")
    scored = quality_classifier.with_score(tests.withColumnRenamed("score", "want"), model).collect()
    assert all((r["score"] > 0.5) == bool(r["want"]) for r in scored if r["want"] is not None)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_quality_is_learned_from_whole_texts(spark):
    rng = random.Random(4)
    some = lambda words, n: " ".join(rng.choices(words.split(), k=n))
    # Made-up texts that begin alike and differ only after 17,000 characters.
    text = lambda q: some("stone paper window garden letter", 3000) + some("the quiet river walked along" if q else "click$$ WIN!! free### now%% cash**", 3000)
    labelled = spark.createDataFrame([(text(i % 2), i % 2) for i in range(80)], "text string, quality int")
    model = quality_classifier.fit(labelled)
    assert min(model.score(text(1).encode()) for _ in range(10)) > 0.5 > max(model.score(text(0).encode()) for _ in range(10))


OPERATORS = [
    quality_rules.apply_rules, lambda d: sharding.shard_documents(d, 3), lambda d: byte_bpe.decode_documents(byte_bpe.encode_documents(d)),
    packing.pack_documents, line_dedup.drop_shared_lines, exact_dedup.mark_copies, exact_dedup.drop_copies, repeated_passages.remove_repeats, simhash.near_duplicates,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_and_repeated_or_null_keys(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = spark.createDataFrame([(None, None, None, None, None, None)] * 2 + [(3, "one two", "a", "b", 1, "c")] * 2, SCHEMA)
    assert operator(odd).count() == (2 if operator is exact_dedup.drop_copies else 4)

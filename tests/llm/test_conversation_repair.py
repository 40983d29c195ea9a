"""The cheapest repair against an exhaustive search, on turns made up for the test."""

import random
import re
from collections import defaultdict
from functools import lru_cache
from itertools import groupby

import pytest

from keyline.llm import conversation_repair as repair

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def search(turns):
    """Least cost and first audit of turns given as (initial, fault), trying every edit."""

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            new = "a" if last == "u" else "u"
            cost, rest = best(i, new, inserted + 1)
            ways.append((cost + 5, "I" + rest))
        if i < len(turns):
            initial, fault = turns[i]
            cost, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + rest))
            if fault in ("", "truncated"):
                for letter, role, price in (("K", initial, 0), ("R", "u", 1), ("R", "a", 1)):
                    if (last, role) in STEPS:
                        cost, rest = best(i + 1, role, 0)
                        ways.append((cost + price + 5 * (fault == "truncated"), letter + rest))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def symbol(initial, fault):
    return 4 * "sua".find(initial) % 16 + ["", "truncated", "blank", "duplicate"].index(fault)


def test_runs_give_the_cheapest_and_first_edits():
    rng = random.Random(1)
    for _ in range(3000):
        turns = tuple((rng.choice("suaaut"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(10)))
        turns = tuple(t for t in turns for _ in range(rng.choice([1, 1, 1, 3])))
        runs = [(s, len(list(same))) for s, same in groupby(symbol(*t) for t in turns)]
        assert repair.cheapest_edits(runs) == search(turns)


def test_a_long_run_is_crossed_at_once():
    cost, audit = repair.cheapest_edits([(symbol("u", ""), 100_001)])
    assert (cost, len(audit), audit.count("R"), audit.count("K")) == (50_002, 100_001, 50_000, 50_000)


def expected(rows):
    """Report and repaired turns of each conversation, turn by turn."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    for conv_id, turns in conversations.items():
        seen, judged = set(), []
        for _, _, role, text in sorted(turns):
            body = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role[:1], fault))
        numbers = {turn for known, turn, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(f == fault for _, f in judged) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit = search(tuple(judged))
        left, queue = [], [(role, text) for _, _, role, text in sorted(turns)]
        for edit in audit:
            due = "assistant" if left and left[-1][0][:1] == "u" else "user"
            role, text = ("", "") if edit == "I" else queue.pop(0)
            if edit != "D":
                left.append((role if edit == "K" else due, text))
        yield conv_id, (gaps, *faults, illegal, cost, audit), left


@pytest.mark.parametrize("partitions", [1, 7])
def test_tables_with_odd_turns_are_repaired(spark, partitions):
    rng = random.Random(3)
    texts = [None, "", " \t", "Yes.", "No", "Why?", "Cut off in the mid", "One more time!"]
    rows = [(c % 40 if c else None, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts)) for c in range(300)]
    rows += [(77, n, ["user", "assistant"][n % 2], f"Turn {n}.") for n in range(2000)] + [(77, 5, "user", "Again.")] * 50
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, digest string").repartition(partitions)
    judged = repair.judge_conversations(turns)
    reports = {r[0]: tuple(r[1:]) for r in judged.collect()}
    repaired = defaultdict(list)
    for r in repair.apply_repairs(turns, judged).collect():
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    small = [r for r in rows if r[0] != 77]
    want = list(expected(small))
    assert len(reports) == len(want) + 1
    for conv_id, report, left in want:
        assert (reports[conv_id], repaired.get(conv_id, [])) == (report, left)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))
    assert reports[77][:6] == (0, 0, 49, 0, 50, 2 * 49 + 2) and len(repaired[77]) == 2000


def test_no_turns_give_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    judged = repair.judge_conversations(none)
    assert judged.collect() == repair.apply_repairs(none, judged).collect() == []

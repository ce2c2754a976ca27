"""Conversation repairs against a shortest-path search over all edits. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from retainlab.llm.conversation_repair import Grammar, digests, plan_repairs, repaired_turns

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id long, turn long, role string, text string, lang string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired turns) by searching all edits in order of cost and then of their letters."""
    found = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, kept = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if (last, role[0]) in STEPS:
                heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*kept, (role, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, kept))
            if found[i] in ("", "truncated"):
                extra = found[i] == "truncated"
                if (last, role[:1]) in STEPS:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*kept, (role, text))))
                for new in ("user", "assistant"):
                    if (last, new[0]) in STEPS:
                        heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, new[0], (*kept, (new, text))))


def expected(rows):
    by_conversation = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conversation[conv].append((turn is not None, turn, role or "", text or ""))
    out = {}
    for conv, turns in by_conversation.items():
        turns.sort(key=lambda x: (x[0], x[1] or 0, x[2], hashlib.sha256(x[3].encode()).hexdigest()))
        numbers = {x[1] for x in turns if x[0]}
        plain = [x[2:] for x in turns]
        found = faults(plain)
        cost, audit, kept = cheapest(plain)
        initials = [r[:1] for r, _ in plain]
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, "\n".join(f"{r}:{t}" for r, t in kept))
    return out


def results(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repairs = plan_repairs(turns).cache()
    kept = defaultdict(list)
    for r in repaired_turns(turns, repairs).collect():
        kept[r["conv_id"]].append((r["place"], f"{r['role']}:{r['text']}"))
    lines = {conv: "\n".join(x for _, x in sorted(found)) for conv, found in kept.items()}
    hashes = {r["conv_id"]: r["sha256"] for r in digests(repaired_turns(turns, repairs)).collect()}
    assert hashes == {conv: hashlib.sha256(x.encode()).hexdigest() for conv, x in lines.items()}
    return {r["conv_id"]: (*tuple(r)[1:], lines.get(r["conv_id"], "")) for r in repairs.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No", " ", "", None, "Why?", "ok.\n", "a", "wait…", "Fine!"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [(conv if conv else None, draw.choice([None, *range(-2, 12), 9000]), draw.choice(roles), draw.choice(texts), "en")
            for conv in range(300) for _ in range(draw.randint(1, 9))]
    assert results(spark, rows) == expected(rows)


def test_a_sound_conversation_stays_and_a_lone_answer_gets_a_question(spark):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 2, "assistant", "Hello.", None), (2, 5, "assistant", "Hello.", None)]
    got = results(spark, rows)
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert got[2] == (0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:Hello.")


def test_a_long_conversation_spans_stretches(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(10_000) if i != 5000]
    got = results(spark, rows)[1]
    assert got[:6] == (1, 0, 0, 0, 1, 2)
    assert re.fullmatch("K{5000}IK{4999}", got[6])


def test_no_turns_give_no_rows(spark):
    assert results(spark, []) == {}


@pytest.mark.parametrize("symbols", [[4] * 9, [4, 8] * 50 + [4] * 7, [0, 4, 4, 8, 8, 11] * 20])
def test_rules_give_what_single_symbols_give(symbols):
    one_by_one = Grammar()
    one_by_one.compress = lambda sequences: sequences
    alone, shared = one_by_one.solve([np.array(symbols)])[0], Grammar().solve([np.array(symbols)] * 3)[2]
    assert (alone.cost, alone.text) == (shared.cost, shared.text)

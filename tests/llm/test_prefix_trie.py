"""The trie of conversations against plain counting. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tabulon.llm import prefix_trie


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below, everyone = children[node], members[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + ((len(everyone) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(everyone) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(everyone), len(node), parent, len(everyone), len(below), leaves[node], saved[node], digest))
    return rows


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(4)
    said = [("user", "hello there"), ("assistant", "hi"), ("", ""), ("user", "tell me more of it"), ("hi", "assistant")]
    made = {c: [draw.choice(said) for _ in range(draw.randint(0, 6))] for c in range(-5, 150)}
    same = [("system", "be brief"), ("user", "what is this?"), ("assistant", "a test")]
    return made | {c: same + [("user", f"number {c}")] * (c % 3) for c in range(200, 1700)} | {5000: [("user", str(i)) for i in range(700)]}


@pytest.mark.parametrize("most_counters", [1 << 27, 1])
def test_trie_equals_plain_counting(spark, chats, monkeypatch, most_counters):
    # Few counters make most estimates too high, which must not matter.
    monkeypatch.setattr(prefix_trie, "SEGMENT", 1 << 10)
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.build_trie(turns, ids, most_counters=most_counters)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(chats)


def test_equal_numbers_rows_without_key_and_no_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.depth, r.conv_id): r.n_convs for r in prefix_trie.build_trie(turns).collect()}
    assert found == {(0, 1): 2, (1, 1): 2, (2, 1): 2}
    assert prefix_trie.build_trie(turns.limit(0)).isEmpty()

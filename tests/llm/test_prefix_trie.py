"""The conversation trie against one built in memory. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from incidentscope.llm.prefix_trie import ordered_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def expected(conversations: list[tuple[int, list[tuple[str, str]]]]):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations, key=lambda c: c[0]):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest(),
        )
        for n in members
    )


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_trie_equals_one_in_memory(spark):
    rng = random.Random(8)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "hi", "né", "long " * 50)]
    conversations = [(i, rng.choices(turns[:3], k=rng.randint(0, 6))) for i in range(400)]
    # One beginning and one whole conversation hold a third of the rows each.
    conversations += [(i, [turns[5], *rng.choices(turns, k=3)]) for i in range(400, 700)]
    conversations += [(i, [turns[6], turns[7]]) for i in range(700, 1000)]
    conversations += [(1000, rng.choices(turns, k=300)), (5, [turns[1]])]
    assert found(prefix_trie(spark.createDataFrame(conversations, SCHEMA))) == expected(conversations)


def test_null_and_empty_turns(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (None, [("user", "x")])]
    same = [(1, []), (2, []), (3, [("", "")]), (4, [("", "")])]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected(same)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_are_ordered_with_unnumbered_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, "b"), (None, 0, "user", "x"), (2, 0, "user", None), (1, 2, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(turns).collect()}
    assert got == {1: [("user", "a"), ("", "b"), ("user", "b"), ("user", "c")], 2: [("user", "")]}

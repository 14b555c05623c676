"""The conversation trie against a dictionary of all prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sensorlake.llm import prefix_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(child) for child in children[node]]
        words = len(node[-1][1].split()) if node else 0
        return (sum(x[0] for x in below) or 1, sum(x[1] for x in below) + (len(members[node]) - 1) * words)

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                 *subtree(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie(spark, conversations):
    rows = [(c, i, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in T.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("seed,n,long", [(1, 60, 6), (2, 400, 4), (3, 30, 40)])
def test_equals_brute_force(spark, seed, n, long):
    draw = random.Random(seed)
    turns = [("user", "a b"), ("user", "a  b c"), ("assistant", "a b"), ("", "")]
    conversations = {i * 37 - 500: [draw.choice(turns) for _ in range(draw.randint(0, long))] for i in range(n)}
    conversations |= {i * 5 + 100_001: [turns[0], turns[1], turns[3]] for i in range(n)}  # copies of one conversation
    assert trie(spark, conversations) == brute_force(conversations)


def test_one_opening_of_nearly_all(spark):
    conversations = {i: [("user", "hello there")] * 5 + [("user", str(i % 90))] for i in range(300)}
    assert trie(spark, conversations) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "hi"), (2, 0, None, "hi"), (2, None, "user", ""), (None, 0, "user", "lost"),
            (3, 0, "user", "x y"), (3, 0, "user", "x y"), (4, 1, "user", "x y"), (4, 1, "user", "x y")]
    found = T.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    expected = {1: [("user", ""), ("", "hi")], 2: [("user", ""), ("", "hi")], 3: [("user", "x y")] * 2, 4: [("user", "x y")] * 2}
    assert {tuple(r) for r in found} == brute_force(expected)


def test_roles_and_texts_do_not_run_together(spark):
    assert len(trie(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_no_conversations(spark):
    assert T.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.prefix_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i in sorted(conversations):
        for d in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:d])].append(i)
    children, leaves, spared = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            spared[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            spared[node[:-1]] += spared[node]
    ends = lambda node: ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], spared[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, ids in members.items()}


@pytest.mark.parametrize("shard_conversations, shard_nodes", [(5_000, 200_000), (3, 4)])
def test_trie_equals_plain_prefixes(spark, shard_conversations, shard_nodes):
    rng = random.Random(4)
    # Made-up turns from few choices, so that openings repeat; a third of the conversations are copies of one.
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randint(1, 6))] for i in range(60)}
    conversations |= {i: [("user", "hi"), ("assistant", "hello"), ("user", "hi")] for i in range(60, 1_100)}
    conversations[2_000] = [("user", "hi")] + [("user", "on and on")] * 300
    rows = [(i, t if t else None, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "x")]
    rng.shuffle(rows)
    named = spark.createDataFrame([(5,), (3_000,), (None,)], "conv_id long")
    conversations[3_000] = []
    got = prefix_trie(spark.createDataFrame(rows, TURNS), named, shard_conversations, shard_nodes).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(conversations)


def test_without_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(8,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == plain_trie({8: []})


def test_turns_with_equal_numbers_make_one_sequence(spark):
    # Repeated rows and ties: both conversations hold the same turns in another order of rows.
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "b", ""), (1, 0, "user", "b", ""), (2, 0, "user", "b", ""), (2, 0, "user", "a", ""), (2, 0, "user", "b", "")]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_every_digest_has_a_slot_of_its_own():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 1 << 63, (2, 5_000)).astype(np.uint64)
    a[1:9] = a[0]  # digests that differ in one half only
    table = SlotTable(a, b)
    assert sorted(table.slots) == list(range(5_000))
    assert (table.find(a, b) == table.slots).all()
    assert (table.find(a[::-1].copy(), b + np.uint64(1)) == -1).all()

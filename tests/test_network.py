"""Influence and communities against plain solutions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tessera.operators import graph as G
from tessera.operators import network as N

LISTS = "user_id bigint, friends string"


def mutual(rng: random.Random, n: int) -> dict[int, set[int]]:
    """Friends within groups of ten, a few across, one person whom a third know, some one-sided listings."""
    friends: dict[int, set[int]] = {i: set() for i in range(1, n + 1)}
    for i in friends:
        near = [j for j in friends if j // 10 == i // 10 and j != i]
        for j in rng.sample(near, min(4, len(near))) + [1] * (i % 3 == 0) + rng.sample(range(1, n + 1), i % 2):
            if i != j:
                friends[i].add(j)
                if rng.random() < 0.9:
                    friends[j].add(i)
    friends[7] = set()  # lists nobody
    friends[2].add(10_000)  # has no line
    return friends


GRAPHS = {
    "mostly mutual": mutual(random.Random(3), 120),
    # One-sided rings, where weighted rounds do not settle.
    "ring": {i: {i % 3 + 1} for i in (1, 2, 3)} | {i: {i + 1} for i in range(10, 14)} | {14: {10}, 20: {1, 10}},
    "nobody lists anyone": {5: set(), 6: set()},
    "empty": {},
}


def lists(spark, friends):
    # Repeated ids and self listings do not count.
    return spark.createDataFrame([(i, ",".join(map(str, [*f, *f, i]))) for i, f in friends.items()], LISTS)


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_is_close_to_the_exact_solution(spark, name):
    friends = GRAPHS[name]
    table = lists(spark, friends)
    got = {r.user_id: r.influence for r in N.influence(table, G.to_edges(table)).collect()}
    ids = sorted(set(friends) | {j for f in friends.values() for j in f})
    place = {i: k for k, i in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for i in ids:
        listed = friends.get(i) or ids
        for j in listed:
            matrix[place[j], place[i]] += 1 / len(listed)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * matrix, np.full(len(ids), 0.15)) if ids else []
    assert sorted(got) == ids
    assert all(abs(got[i] - e) <= 0.001 * e and got[i] >= 0.15 for i, e in zip(ids, exact))
    assert sum(got.values()) == pytest.approx(len(ids))


@pytest.mark.parametrize("name", ["mostly mutual", "ring", "nobody lists anyone", "empty"])
def test_communities_equal_plain_rounds(spark, name):
    friends = GRAPHS[name]
    table = lists(spark, friends)
    label = {i: i for i in set(friends) | {j for f in friends.values() for j in f}}
    linked = {i: {i} for i in label}
    for i, f in friends.items():
        for j in f:
            linked[i].add(j)
            linked[j].add(i)
    for _ in range(4):
        votes = {i: Counter(label[j] for j in near) for i, near in linked.items()}
        label = {i: min(v, key=lambda c: (-v[c], c)) for i, v in votes.items()}
    sizes = Counter(label.values())
    got = {r.user_id: (r.community, r.size) for r in N.communities(table, G.to_edges(table), rounds=4).collect()}
    assert got == {i: (c, sizes[c]) for i, c in label.items()}

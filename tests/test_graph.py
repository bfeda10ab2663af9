"""Friendship-graph operators on small hand-built friend lists."""

from __future__ import annotations

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import graph as G

LIST_SCHEMA = "user_id bigint, friends string"

# An 8-person graph: two triangles joined through user 4, one one-sided listing
# (7 lists 1, 1 does not list 7) and a friendless user 8.
EIGHT = [
    (1, "2,3,4"),
    (2, "1,3"),
    (3, "1,2,4"),
    (4, "1,3,5,6"),
    (5, "4,6"),
    (6, "4,5"),
    (7, "1"),
    (8, ""),
]


def lists(spark, rows):
    return spark.createDataFrame(rows, LIST_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def brute_mutual(adj: dict[int, set[int]]) -> dict[tuple[int, int], list[int]]:
    out = {}
    for a, b in combinations(sorted(adj), 2):
        shared = adj[a] & adj[b]
        if shared:
            out[(a, b)] = sorted(shared)
    return out


def test_parse_keeps_order_repeats_and_counts_rejects(spark):
    # Made-up lines with the kinds of damage the adjacency files carry.
    df = lists(spark, [(1, " 2, 3,2,,x9,1,"), (2, None), (3, ""), (4, "99999999999999999999,5")])
    got = {r.user_id: (r.friends, r.n_rejected) for r in G.parse_friend_lists(df).collect()}
    assert got[1] == ([2, 3, 2, 1], 1)
    assert got[2] == ([], 0)
    assert got[3] == ([], 0)
    assert got[4] == ([5], 1)


def test_edges_are_a_set_without_self(spark):
    df = lists(spark, [(1, "2,2,1,3"), (2, "1"), (3, None)])
    assert rows(G.to_edges(df), "user_id", "friend_id") == [(1, 2), (1, 3), (2, 1)]
    assert rows(G.to_edges(df, [2]), "user_id", "friend_id") == [(2, 1)]


def test_mutual_friends_on_eight_nodes(spark):
    edges = G.to_edges(lists(spark, EIGHT))
    adj = {u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}
    want = brute_mutual(adj)
    got = {(r.user_a, r.user_b): r.mutual for r in G.mutual_friend_lists(edges).collect()}
    assert got == want
    counts = {(r.user_a, r.user_b): r.n_mutual for r in G.mutual_friend_counts(edges).collect()}
    assert counts == {k: len(v) for k, v in want.items()}


def test_top_pairs_break_ties_by_ids(spark):
    edges = G.to_edges(lists(spark, EIGHT))
    top = G.top_mutual_pairs(edges, 3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3]
    ordered = sorted(brute_mutual({u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}).items(),
                     key=lambda kv: (-len(kv[1]), kv[0]))[:3]
    assert [(r.user_a, r.user_b) for r in top] == [k for k, _ in ordered]


def test_pairs_above_average_is_strict(spark):
    # Every pair shares exactly one friend: nothing is above the mean.
    edges = G.to_edges(lists(spark, [(1, "9"), (2, "9"), (3, "9")]))
    assert G.pairs_above_average(edges).count() == 0
    edges = G.to_edges(lists(spark, EIGHT))
    counts = [len(v) for v in brute_mutual({u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}).values()]
    mean = sum(counts) / len(counts)
    assert G.pairs_above_average(edges).count() == sum(1 for c in counts if c > mean)


def brute_candidates(adj, targets, exclude):
    out = {}
    for u in targets:
        for owner, fr in adj.items():
            if u not in fr:
                continue
            for c in fr:
                if c == u:
                    continue
                if exclude == "out" and c in adj.get(u, set()):
                    continue
                if exclude == "in" and u in adj.get(c, set()):
                    continue
                out[(u, c)] = out.get((u, c), 0) + 1
    return out


@pytest.mark.parametrize("exclude", ["out", "in"])
def test_candidates_match_brute_force(spark, exclude):
    edges = G.to_edges(lists(spark, EIGHT))
    adj = {u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}
    targets = [u for u, _ in EIGHT]
    got = {(r.user_id, r.candidate_id): r.score for r in G.friend_candidates(edges, targets, exclude).collect()}
    assert got == brute_candidates(adj, targets, exclude)


def test_recommendations_rank_and_never_suggest_friends(spark):
    edges = G.to_edges(lists(spark, EIGHT))
    recs = G.recommend_friends(edges, None, k=1).collect()
    adj = {u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}
    for r in recs:
        assert r.rank == 1
        assert r.candidate_id != r.user_id
        assert r.candidate_id not in adj.get(r.user_id, set())
    lines = {r.user_id: r.candidates for r in G.recommendation_lines(G.recommend_friends(edges, [1, 4], 10)).collect()}
    assert lines[1] == [5, 6]  # both co-listed once by 4; ties by id
    assert set(lines) == {1, 4}


def test_target_without_a_line_still_gets_candidates(spark):
    edges = G.to_edges(lists(spark, [(1, "2,3"), (2, "1")]))
    got = rows(G.recommend_friends(edges, [3], 10), "user_id", "candidate_id", "score")
    assert got == [(3, 2, 1)]


def test_reciprocal_and_two_hop(spark):
    edges = G.to_edges(lists(spark, EIGHT))
    rec = rows(G.reciprocal_edges(edges), "user_id", "friend_id")
    assert (7, 1) not in rec and (1, 7) not in rec
    assert all((b, a) in rec for a, b in rec)
    adj = {u: {int(x) for x in f.split(",") if x} for u, f in EIGHT}
    want = sorted((s, v, d) for s, fr in adj.items() for v in fr for d in adj.get(v, set()))
    assert rows(G.two_hop_paths(edges), "src", "via", "dst") == want


def test_common_friends(spark):
    edges = G.to_edges(lists(spark, EIGHT))
    assert rows(G.common_friends(edges, 1, 4), "friend_id") == [(3,)]
    assert rows(G.common_friends(edges, 1, 99), "friend_id") == []
    assert rows(G.common_friends(edges, 2, 2), "friend_id") == [(1,), (3,)]


MEMBERS = "user_id bigint, first_name string, last_name string, address string, city string, state string, " \
          "zip_code string, country string, username string, dob string"


def members(spark, data):
    full = [(u, f, "L", "addr", "city", s, "z", "US", "u", d) for u, f, s, d in data]
    return spark.createDataFrame(full, MEMBERS)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.lists(st.integers(1, 12), max_size=6), min_size=1, max_size=8),
       st.integers(1, 12), st.integers(1, 12))
def test_mutual_lists_agree_with_common_friends(spark, adj, a, b):
    data = [(u, ",".join(map(str, fr))) for u, fr in adj.items()]
    edges = G.to_edges(lists(spark, data))
    pairs = {(r.user_a, r.user_b): r.mutual for r in G.mutual_friend_lists(edges).collect()}
    common = sorted(r.friend_id for r in G.common_friends(edges, a, b).collect())
    if a != b and a in adj and b in adj:
        assert pairs.get((min(a, b), max(a, b)), []) == common
    clean = {u: set(fr) - {u} for u, fr in adj.items()}
    assert pairs == brute_mutual(clean)


@pytest.mark.parametrize("hot_rows", [1, 2])
def test_hot_key_split_changes_nothing(spark, hot_rows):
    # With a tiny threshold every shared id is split over a grid of tasks.
    data = EIGHT + [(9, "1,2,3,4,5,6"), (10, "1,2,3,4,5,6,9")]
    edges = G.to_edges(lists(spark, data))
    plain = sorted(map(tuple, G.mutual_friend_lists(edges).collect()))
    split = sorted(map(tuple, G.mutual_friend_lists(edges, hot_rows=hot_rows).collect()))
    assert split == plain
    targets = [u for u, _ in data]
    assert sorted(map(tuple, G.friend_candidates(edges, targets, hot_rows=hot_rows).collect())) == \
        sorted(map(tuple, G.friend_candidates(edges, targets).collect()))
    assert sorted(map(tuple, G.two_hop_paths(edges, hot_rows=hot_rows).collect())) == \
        sorted(map(tuple, G.two_hop_paths(edges).collect()))


def test_recommendation_lists_keep_targets_without_candidates(spark):
    # 1 and 2 list each other only: friends, but nobody to suggest. 3 has no
    # line of its own yet is co-listed with 5 by 4. 6 lists nobody.
    lists = spark.createDataFrame(
        [(1, "2"), (2, "1"), (4, "3,5"), (5, "4"), (6, "")], "user_id bigint, friends string")
    edges = G.to_edges(lists)
    targets = spark.createDataFrame([(1,), (3,), (6,)], "user_id bigint")
    recs = G.recommend_friends(edges, targets, 10)
    got = {r.user_id: r.candidates for r in G.recommendation_lists(edges, recs, targets).collect()}
    assert got == {1: [], 3: [5]}

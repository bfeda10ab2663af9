"""Friendship-graph operators.

The canonical graph form is an edge table ``(user_id, friend_id)``: one row per
line owner and each distinct friend it lists (never itself). All operators
below are joins and aggregations over that table, so Spark partitions them by
key; no friend list is ever materialised in one task beyond its own line.

Pair-producing operators (mutual friends, candidates, two-hop paths) emit about
the sum of squared degrees in rows -- that is the size of their answer. They
join on the shared id through :func:`hot_key_join`, which spreads an id listed
by very many users over a grid of tasks, then shuffle the joined rows once by
their pair and count (or build lists) there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.friends import friend_ids, friend_set, rejected_tokens
from tessera.operators.relational import HOT_KEY_ROWS, hot_key_join
from tessera.session import cut_lineage


def parse_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Typed adjacency lines: ``(user_id, friends, n_rejected, rejected)``.

    ``friends`` keeps the ids in the order written (repeats and the owner's own
    id included); ``rejected`` holds the non-empty pieces that are not ids.
    """
    rejected = rejected_tokens(F.col("friends"))
    return friend_lists.select(
        "user_id",
        friend_ids(F.col("friends")).alias("friends"),
        F.size(rejected).cast("int").alias("n_rejected"),
        rejected.alias("rejected"),
    )


def _restrict(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose ``column`` is among ``ids`` (a list or a one-column DataFrame)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("bigint").alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def to_edges(friend_lists: DataFrame, users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Directed edges ``(user_id, friend_id)`` of the listed friendships.

    Friend lists are de-duplicated within their line and line owners are
    unique, so the result holds no repeated edge without any shuffle.
    ``users`` restricts the owners; the filter is applied before the lists are
    parsed so that it reaches the scan.
    """
    owners = _restrict(friend_lists, "user_id", users)
    return owners.select(
        "user_id", F.explode(friend_set(F.col("user_id"), F.col("friends"))).alias("friend_id")
    )


def mutual_friend_triples(edges: DataFrame, friend_cols: DataFrame | None = None,
                          hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(user_a, user_b, friend_id)`` for every pair of owners listing the same friend.

    ``friend_cols`` optionally attaches per-friend attributes (keyed by
    ``user_id``) to the edge table before the self-join, so the lookup runs on
    the edge table rather than on the much larger pair table.
    """
    left = edges.select(F.col("user_id").alias("user_a"), "friend_id")
    right = edges.select(F.col("user_id").alias("user_b"), "friend_id")
    if friend_cols is not None:
        attrs = friend_cols.withColumnRenamed("user_id", "friend_id")
        left = left.join(attrs, "friend_id", "left")
    pairs = hot_key_join(left, right, "friend_id", "user_a", "user_b", hot_rows)
    return pairs.where(F.col("user_a") < F.col("user_b"))


def mutual_friend_lists(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(user_a, user_b, mutual)``: shared friends of each pair of owners, ascending.

    The two users need not be friends of each other. Each (pair, friend) row is
    unique, so ``collect_list`` needs no de-duplication; a list is bounded by
    the smaller of the two degrees. The triples are shuffled by pair before
    the lists are built: a pair rarely repeats within a map task, so a
    map-side partial aggregate would only wrap single ids in arrays and
    serialize them, while the raw rows are smaller and each list is built once.
    """
    return (
        mutual_friend_triples(edges, hot_rows=hot_rows)
        .repartition("user_a", "user_b")
        .groupBy("user_a", "user_b")
        .agg(F.sort_array(F.collect_list("friend_id")).alias("mutual"))
    )


def mutual_friend_counts(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(user_a, user_b, n_mutual)``: triples shuffled by pair, then counted.

    The triples come out of the join partitioned by the shared friend, so a
    pair seldom repeats within a task and a map-side partial count would
    shrink little; shuffling the raw rows by pair is cheaper.
    """
    triples = mutual_friend_triples(edges, hot_rows=hot_rows).repartition("user_a", "user_b")
    return triples.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_mutual"))


def top_mutual_pairs(edges: DataFrame, k: int = 400) -> DataFrame:
    """The ``k`` pairs with the most mutual friends: ``(rank, user_a, user_b, n_mutual)``.

    Ties go to the smaller ``user_a``, then ``user_b``. ``orderBy().limit()``
    plans as a distributed top-k (each partition keeps only k rows), so only
    ``k`` rows per partition reach the final merge.
    """
    order = [F.desc("n_mutual"), F.asc("user_a"), F.asc("user_b")]
    top = mutual_friend_counts(edges).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_a", "user_b", "n_mutual"
    )


def pairs_above_average(edges: DataFrame) -> DataFrame:
    """Pairs whose mutual count is strictly above the mean over pairs that have any.

    The pair lists are written once to the shared checkpoint folder, so the
    self-join runs a single time: the mean is a one-row scalar subquery over
    the written table (not a collect on the driver, not a join), and the
    filter reads the same table again.
    """
    lists = cut_lineage(mutual_friend_lists(edges).withColumn("n_mutual", F.size("mutual").cast("bigint")))
    mean = lists.select(F.avg("n_mutual")).scalar()
    return lists.where(F.col("n_mutual") > mean).select("user_a", "user_b", "mutual", "n_mutual")


def friend_candidates(edges: DataFrame, targets=None, exclude: str = "out", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(user_id, candidate_id, score)``: people co-listed with a target.

    ``score`` is the number of lines whose friends hold both the target and the
    candidate (the line owner may be anyone). Candidates are never the target.
    ``exclude='out'`` removes the ids the target lists; ``'in'`` removes the
    candidates that list the target. ``targets`` (ids or a DataFrame) is
    applied before the self-join. Co-listings are shuffled by (target,
    candidate) and counted there, for the reason given in
    :func:`mutual_friend_counts`; the anti-join then reuses that partitioning.
    """
    if exclude not in ("out", "in"):
        raise ValueError("exclude must be 'out' or 'in'")
    mine = _restrict(edges.select(F.col("user_id").alias("owner"), F.col("friend_id").alias("user_id")), "user_id", targets)
    theirs = edges.select(F.col("user_id").alias("owner"), F.col("friend_id").alias("candidate_id"))
    scores = (
        hot_key_join(mine, theirs, "owner", "user_id", "candidate_id", hot_rows)
        .where(F.col("user_id") != F.col("candidate_id"))
        .repartition("user_id", "candidate_id")
        .groupBy("user_id", "candidate_id")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    if exclude == "out":
        known = edges.select("user_id", F.col("friend_id").alias("candidate_id"))
    else:
        known = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("candidate_id"))
    return scores.join(known, ["user_id", "candidate_id"], "left_anti")


def rank_within(df: DataFrame, key: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows per ``key`` by ``order`` with gap-free ranks; ``k < 1`` keeps all.

    A ``row_number`` filter lets Spark insert a per-partition group limit before
    the shuffle, so a key with many rows never ships more than ``k`` of them.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k >= 1 else ranked


def recommend_friends(edges: DataFrame, targets=None, k: int = 10, exclude: str = "out",
                      hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(user_id, rank, candidate_id, score)``: the k best candidates per target.

    Best means highest score, then smallest candidate id.
    """
    cands = friend_candidates(edges, targets, exclude, hot_rows)
    ranked = rank_within(cands, "user_id", [F.desc("score"), F.asc("candidate_id")], k)
    return ranked.select("user_id", "rank", "candidate_id", "score")


def recommendation_lines(recs: DataFrame) -> DataFrame:
    """One ``(user_id, candidates)`` row per target, candidate ids in rank order.

    Lists are bounded by ``k`` of :func:`recommend_friends`.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", "candidate_id")))
    return recs.groupBy("user_id").agg(F.transform(ordered, lambda s: s["candidate_id"]).alias("candidates"))


def recommendation_lists(edges: DataFrame, recs: DataFrame, targets=None) -> DataFrame:
    """``(user_id, candidates)``: the list form of :func:`recommend_friends`.

    One row per target that lists at least one friend or has a candidate,
    candidate ids in rank order; a target with friends but no candidate gets
    ``[]`` rather than no row. Targets that neither list anyone nor are
    co-listed with anyone have nothing to report and get no row.
    """
    owners = _restrict(edges.select("user_id"), "user_id", targets).distinct()
    lines = recommendation_lines(recs)
    keys = owners.unionByName(lines.select("user_id")).distinct()
    empty = F.array().cast("array<bigint>")
    return keys.join(lines, "user_id", "left").select("user_id", F.coalesce("candidates", empty).alias("candidates"))


def suggestion_quality(edges: DataFrame, k: int = 10, hide: int = 5, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(k, n_suggested, n_hits, precision, recall)`` for the best 1 to ``k`` suggestions.

    Friendships whose two ids add up to a multiple of ``hide`` are hidden, both directions together. Those who lost a
    friend that way get suggestions from the rest; a hit is a hidden friend. Divisions by zero give null.
    """
    chosen = F.pmod(F.col("user_id") + F.col("friend_id"), F.lit(hide)) == 0
    hidden = edges.where(chosen).select("user_id", F.col("friend_id").alias("candidate_id"), F.lit(1).alias("hit"))
    suggested = recommend_friends(edges.where(~chosen), hidden.select("user_id"), k, hot_rows=hot_rows)
    ranks = suggested.join(hidden, ["user_id", "candidate_id"], "left").groupBy("rank").agg(
        F.count("*").alias("suggested"), F.count("hit").alias("hits"))
    # At most k rows; each rank counts for its own k and all larger ones.
    upto = ranks.select(F.explode(F.sequence("rank", F.lit(k))).alias("k"), "suggested", "hits").groupBy("k").agg(
        F.sum("suggested").alias("n_suggested"), F.sum("hits").alias("n_hits"))
    every = edges.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("k"))
    n_hidden = hidden.select(F.count("*")).scalar()
    return every.join(upto, "k", "left").fillna(0, ["n_suggested", "n_hits"]).select(
        "k", "n_suggested", "n_hits", F.try_divide("n_hits", "n_suggested").alias("precision"),
        F.try_divide(F.col("n_hits"), n_hidden).alias("recall"))


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Edges whose reverse is also listed (a semi-join on swapped keys)."""
    reverse = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return edges.join(reverse, ["user_id", "friend_id"], "left_semi")


def two_hop_paths(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(src, via, dst)`` for every pair of edges src -> via -> dst (src may equal dst)."""
    first = edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("via"))
    second = edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("dst"))
    return hot_key_join(first, second, "via", "src", "dst", hot_rows).select("src", "via", "dst")


def common_friends(edges: DataFrame, a: int, b: int) -> DataFrame:
    """``(friend_id)``: ids in both users' friends, once each; ``a == b`` gives a's friends."""
    fa = edges.where(F.col("user_id") == F.lit(a)).select("friend_id")
    fb = edges.where(F.col("user_id") == F.lit(b)).select("friend_id")
    return fa.join(fb, "friend_id", "left_semi")

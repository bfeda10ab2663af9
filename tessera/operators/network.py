"""Measures of the whole friendship network: influence and communities.

Both pass values along friendships in rounds. The friendships are dealt once over (person, cell), so that a person
with very many friends is spread over tasks, and kept there; a round only moves one value per person and cell to them
and one per receiver back. Every round is checkpointed, so a lost executor never costs more than one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import keyed_lookup
from tessera.session import cut_lineage

CELLS = 8


def people(friend_lists: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_id)``: every line owner and everyone listed, once."""
    return friend_lists.select("user_id").union(edges.select("friend_id")).distinct()


def _dealt(links: DataFrame, giver: str) -> DataFrame:
    """Links kept in memory or on disk where the values of their ``giver`` will arrive."""
    slots = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = F.pmod(F.xxhash64(*links.columns), F.lit(CELLS)).cast("int")
    return links.withColumn("cell", cell).repartition(slots, giver, "cell").persist(StorageLevel.MEMORY_AND_DISK)


def _to_cells(values: DataFrame) -> DataFrame:
    return values.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1))))


def influence(friend_lists: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(user_id, influence)``: 1 - damping, plus damping times what a person is given.

    Everyone shares their influence equally among the friends they list; those who list nobody share with all. Each
    value is within ``tolerance`` of the exact solution, relatively: the error is at most the solution times the largest
    amount by which a round changes a value, divided by 1 - damping.

    Rounds are weighted as in Chebyshev iteration, which needs about a third of the rounds of plain substitution in a
    network where most friendships are mutual. Where that does not settle, as in a ring of one-sided listings, the
    remaining rounds are plain, and those always do.
    """
    shares = _dealt(edges, "user_id")
    listed = edges.groupBy("user_id").agg(F.count("*").alias("n_listed"))
    state = cut_lineage(people(friend_lists, edges).join(listed, "user_id", "left").select(
        "user_id", "n_listed", F.lit(1.0).alias("value"), F.lit(1.0).alias("earlier"), F.lit(1.0).alias("next")))
    idle = F.sum(F.when(F.col("n_listed").isNull(), F.col("value")))
    n, spare = state.agg(F.count("*"), idle).first()
    weight, smallest, stalled, plain = 1.0, float("inf"), 0, False
    while n:
        given = (shares.join(_to_cells(state.where("n_listed is not null").select("user_id", (F.col("value") / F.col("n_listed")).alias("share"))),
                             ["user_id", "cell"])
                 .groupBy(F.col("friend_id").alias("user_id")).agg(F.sum("share").alias("given")))
        following = (1 - damping) + damping * (F.coalesce("given", F.lit(0.0)) + (spare or 0.0) / n)
        state = cut_lineage(
            state.join(given, "user_id", "left").withColumn("next", following)
            .select("user_id", "n_listed", (weight * (F.col("next") - F.col("earlier")) + F.col("earlier")).alias("blend"), "value", "next")
            .select("user_id", "n_listed", F.col("blend").alias("value"), F.col("value").alias("earlier"), "next"))
        change, spare = state.agg(F.max(F.abs(F.col("next") - F.col("earlier"))), idle).first()
        if change <= tolerance * (1 - damping):
            break
        stalled = 0 if change < smallest else stalled + 1
        smallest = min(smallest, change)
        if stalled == 5 and not plain:
            # Start again from equal shares, now without weights.
            plain, state = True, cut_lineage(state.withColumns({c: F.lit(1.0) for c in ("value", "earlier")}))
            spare = state.agg(idle).first()[0]
        weight = 1.0 if plain else 1 / (1 - damping ** 2 / 2) if weight == 1.0 else 1 / (1 - weight * damping ** 2 / 4)
    shares.unpersist()
    return state.select("user_id", F.col("next").alias("influence"))


def communities(friend_lists: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``(user_id, community, size)``: groups found by passing labels between friends.

    Everyone starts with a label of their own. In each round all take the label that is most frequent among
    themselves and those linked with them, the smallest of equally frequent ones, going by the labels before it.
    """
    links = _dealt(edges.union(edges.select("friend_id", "user_id")).distinct(), "user_id")
    state = people(friend_lists, edges).withColumn("community", F.col("user_id"))
    for _ in range(rounds):
        votes = links.join(_to_cells(state), ["user_id", "cell"]).select(F.col("friend_id").alias("user_id"), "community")
        counted = votes.union(state).groupBy("user_id", "community").agg(F.count("*").alias("votes"))
        best = F.max(F.struct("votes", (-F.col("community")).alias("label")))
        state = cut_lineage(counted.groupBy("user_id").agg((-best["label"]).alias("community")))
    links.unpersist()
    sizes = state.groupBy("community").agg(F.count("*").alias("size"))
    return keyed_lookup(state, sizes, "community").select("user_id", "community", "size")

"""A trie of conversation prefixes, for sharing the work on openings that many conversations have in common.

A node is a distinct sequence of first turns. Its 128-bit digest is the exclusive or of its turns' hashes, each salted
with its place, so digests are running aggregates and a conversation of any length can be split over tasks. A third
hash checks that equal digests are equal prefixes.

Only nodes that several conversations share have sums to gather below them. They are dealt to shards by subtree: a
shard holds nodes whose numbers of conversations lie between two powers of SHARD_CONVERSATIONS, so it has few of them
at each depth however many conversations repeat an opening. In a shard a minimal perfect hash gives every digest a slot
of flat arrays, and sums move through the parents' slots from the deepest turn up. What reaches the top of a shard is
handed to the shard above; each power takes one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import saved
from tessera.llm.wordhash import mix
from tessera.operators.relational import keyed_lookup

SHARD_CONVERSATIONS = 5_000
SHARD_NODES = 200_000
_LANES = ["a", "b", "c"]


class SlotTable:
    """A minimal perfect hash: every one of n distinct digests has a slot of its own in 0 to n - 1.

    Digests that meet no other at their place of a bitmap are settled there; the rest go on to the next, smaller one.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self._bitmaps: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.full(len(a), -1)
        left, settled = np.arange(len(a)), 0
        while len(left):
            place = self._place(a[left], b[left], len(self._bitmaps), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            ranks = settled + np.cumsum(alone) - 1
            self._bitmaps.append((alone, ranks))
            done = alone[place]
            self.slots[left[done]] = ranks[place[done]]
            settled += np.count_nonzero(done)
            left = left[~done]
        self._a, self._b = np.empty_like(a), np.empty_like(b)
        self._a[self.slots], self._b[self.slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, turn: int, size: int) -> np.ndarray:
        return ((mix(a + np.uint64(turn)) ^ mix(b - np.uint64(turn))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of digests, -1 for those not in the table."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for turn, (alone, ranks) in enumerate(self._bitmaps):
            place = self._place(a[left], b[left], turn, len(alone))
            found[left[alone[place]]] = ranks[place[alone[place]]]
            left = left[~alone[place]]
        known = np.flatnonzero(found >= 0)
        wrong = (self._a[found[known]] != a[known]) | (self._b[found[known]] != b[known])
        found[known[wrong]] = -1
        return found


def _accumulate(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds ``leaves`` and ``saved`` of every node to its ancestors within the shard; ``top`` marks nodes without a parent there."""
    lane = lambda name: nodes[name].to_numpy().view(np.uint64)
    table = SlotTable(lane("a"), lane("b"))
    order = np.empty(len(nodes), np.int64)
    order[table.slots] = np.arange(len(nodes))
    parents = table.find(lane("parent_a"), lane("parent_b"))[order]
    depths, leaves, spared = (nodes[c].to_numpy()[order] for c in ("depth", "leaves", "saved"))
    parents[depths == 0] = -1
    by_depth = np.argsort(-depths, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(spared, parents[level], spared[level])
    back = table.slots
    return nodes[["a", "b", "parent_a", "parent_b", "depth"]].assign(leaves=leaves[back], saved=spared[back], top=parents[back] < 0)


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, a, b, c, parent_a, parent_b, bytes, last) for every prefix of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(i), role, text).alias(lane) for i, lane in enumerate(_LANES)))
    # A range of rows may hold part of a conversation, so counts and digests start from those of the parts before it.
    ranged = saved(saved(hashed, "turns").repartitionByRange("conv_id", "turn", *_LANES).withColumn("part", F.spark_partition_id()), "turns")
    part = Window.partitionBy("conv_id", "part").orderBy("turn", *_LANES)
    parts = Window.partitionBy("conv_id").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    placed = (ranged.withColumn("depth", F.row_number().over(part)).join(sizes, ["conv_id", "part"])
              .withColumn("depth", F.col("depth") + F.col("before"))
              .select("conv_id", "part", "depth", "bytes", (F.col("depth") == F.col("length")).alias("last"),
                      *(F.xxhash64("depth", lane).alias(lane) for lane in _LANES)))
    joined = placed.groupBy("conv_id", "part").agg(*(F.bit_xor(lane).alias(lane) for lane in _LANES)).select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(lane).over(earlier), F.lit(0)).alias(f"{lane}_before") for lane in _LANES))
    running = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    upto = {lane: F.col(f"{lane}_upto").bitwiseXOR(F.col(f"{lane}_before")) for lane in _LANES}
    longer = (placed.select("*", *(F.bit_xor(lane).over(running).alias(f"{lane}_upto") for lane in _LANES))
              .join(joined, ["conv_id", "part"])
              .select("conv_id", "depth", *(upto[lane].alias(lane) for lane in _LANES),
                      *(upto[lane].bitwiseXOR(F.col(lane)).alias(f"parent_{lane}") for lane in "ab"), "bytes", "last"))
    known = ranged.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True)))
    nothing = [F.lit(0).cast("long").alias(c) for c in (*_LANES, "parent_a", "parent_b", "bytes")]
    roots = known.groupBy("conv_id").agg(F.min("last").alias("last")).select("conv_id", F.lit(0).alias("depth"), *nothing, "last")
    return saved(longer.union(roots), "prefixes")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of ``ends(a, b, conv_id)``: the ids of each (a, b), ascending and joined by commas.

    Ids are first joined in blocks, spread over tasks; a hash runs through its blocks in order, holding one at a time.
    """
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(c).to_numpy() for c in "ab")
            fresh = np.arange(len(a)) % 1_000 == 0
            fresh[1:] |= (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            starts = np.flatnonzero(fresh)
            ids = batch.column("conv_id")
            lists = pa.ListArray.from_arrays(np.append(starts, len(a)).astype(np.int32), ids.cast(pa.string()))
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(first) for c in "ab"), ids.take(first), pc.binary_join(lists, ",")],
                                             ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256(ids.encode())
            yield _ended(done)
        if node:
            yield _ended([(*node, state.hexdigest())])

    def _ended(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["a", "b", "ends_sha256"])

    spread = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    blocks = spread.mapInArrow(block, "a long, b long, first long, ids string")
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "first").select("a", "b", "ids").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS,
                shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns(conv_id, turn, role, text, ...)``.

    conv_id is the smallest conversation that starts with the prefix, n_convs their number; parent_conv_id is the
    parent's conv_id, null for the empty prefix. n_children counts longer prefixes by one turn, n_leaves the prefixes
    in the subtree that none continues. saved_tokens adds (n_convs - 1) * bytes of the last text over the subtree.
    ends_sha256 is the hash of the ids, joined by commas, of the conversations that end here.

    Turns follow their number, nulls first; turns with an equal number follow an order of their contents. Null roles
    and texts are empty, repeated rows are repeated turns, rows with a null conv_id belong to no conversation.
    ``conversations`` may name further ones, which have no turns. Without any there are no rows. Other columns are ignored.
    """
    prefixes = _prefixes(turns, conversations)
    sure = F.when(F.min("c") == F.max("c"), F.count("*")).otherwise(F.raise_error(F.lit("two prefixes share a digest")).cast("long"))
    nodes = saved(prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), sure.alias("n_convs"), F.count_if("last").alias("n_ends"),
        *(F.first(c).alias(c) for c in ("depth", "parent_a", "parent_b", "bytes"))), "nodes")
    power = F.floor(F.log(float(shard_conversations), F.col("n_convs").cast("double"))).cast("int")
    shared = nodes.where("n_convs > 1").withColumn("power", power)

    # Where each conversation runs through shared nodes. One opening may be that of most rows, so its lookup is split.
    named = shared.select(F.struct("a", "b").alias("node"), F.col("conv_id").alias("first_conv"), "power")
    paths = saved(keyed_lookup(prefixes.select("conv_id", "depth", "last", F.struct("a", "b").alias("node")), named, "node"), "paths")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("first_conv").alias("parent_conv_id"))
    tops = paths.groupBy("conv_id", "power").agg(F.min_by("node", "depth").alias("shard"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    own_leaves = F.when(F.col("n_children").isNull(), 1).otherwise(F.col("single")).cast("long")
    sharded = saved(shared.join(tops, ["conv_id", "power"]).join(children, ["a", "b"], "left").select(
        "a", "b", "parent_a", "parent_b", "depth", "power", "shard", own_leaves.alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "shared")

    sums, risen = None, None
    for p in [r["power"] for r in sharded.select("power").distinct().orderBy("power").collect()]:
        mine = sharded.where(F.col("power") == p)
        bins = mine.count() // shard_nodes + 1
        if risen is not None:
            mine = mine.join(risen, ["a", "b"], "left").withColumns(
                {c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in ("leaves", "saved")})
        done = saved(mine.select("a", "b", "parent_a", "parent_b", "depth", "leaves", "saved", F.pmod(F.xxhash64("shard"), F.lit(bins)).alias("bin"))
                     .groupBy("bin").applyInPandas(lambda nodes: _accumulate(nodes),
                                                   "a long, b long, parent_a long, parent_b long, depth int, leaves long, saved long, top boolean"),
                     "sums")
        sums = done if sums is None else sums.union(done)
        risen = sums.where("top and depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
            F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))

    nodes = nodes.join(above, ["conv_id", "depth"], "left").join(children.drop("single"), ["a", "b"], "left")
    totals = ["leaves", "saved"]
    if sums is None:
        nodes = nodes.select("*", *(F.lit(None).cast("long").alias(c) for c in totals))
    else:
        nodes = nodes.join(sums.select("a", "b", *totals), ["a", "b"], "left")
    ends = _hashed_ends(paths.where("last").select("node.a", "node.b", "conv_id"))
    alone = F.sha2(F.when((F.col("n_convs") == 1) & (F.col("n_ends") == 1), F.col("conv_id").cast("string")).otherwise(""), 256)
    return nodes.join(ends, ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", alone).alias("ends_sha256"))
